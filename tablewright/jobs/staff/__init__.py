"""Staff jobs over the ``employees`` register and the ``salaries`` pay table.

Parameters default to: employee 1001 retitled Senior Salesman, employee 1009
removed and added back, age 30, ages 30 to 40, title Salesman, top 5, and
lookups of employee 1001.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans import staff as st
from tablewright.sources import create_table, drop_table, insert_select, new_location, read_table, temp_table
from tablewright.sources.schemas import PAY, PEOPLE

TITLE_ID = 1001
NEW_TITLE = "Senior Salesman"
REMOVE_ID = 1009
AGE = 30
AGE_RANGE = (30, 40)
TITLE = "Salesman"
TOP_K = 5
LOOKUP_ID = 1001
ROUTINE = "employee_details"


def _people(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "employees")


def _pay(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "salaries")


def _name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the two typed tables empty, append the source rows by position, list both."""
    people_name, pay_name = _name("people"), _name("pay")
    create_table(spark, people_name, PEOPLE)
    create_table(spark, pay_name, PAY)
    insert_select(people_name, _people(spark, tables_dir).select(*st.PEOPLE_COLUMNS))
    insert_select(pay_name, _pay(spark, tables_dir).select(*st.PAY_COLUMNS))
    return st.tagged(spark.table(people_name), spark.table(pay_name))


def roster_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retitle one employee, remove one person, add one back; store both tables as new snapshots."""
    pay = st.change_title(_pay(spark, tables_dir), TITLE_ID, NEW_TITLE)
    people = st.add(st.remove(_people(spark, tables_dir), REMOVE_ID), st.RESTORED_PERSON)
    people_path, pay_path = new_location(spark, "people_snapshot"), new_location(spark, "pay_snapshot")
    people.write.mode("overwrite").parquet(people_path)
    pay.write.mode("overwrite").parquet(pay_path)
    return st.tagged(spark.read.parquet(people_path), spark.read.parquet(pay_path))


def change_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pay table with one employee retitled."""
    return st.change_title(_pay(spark, tables_dir), TITLE_ID, NEW_TITLE)


def remove(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The register without one person."""
    return st.remove(_people(spark, tables_dir), REMOVE_ID)


def add(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The register with one person appended by column name."""
    return st.add(_people(spark, tables_dir), st.RESTORED_PERSON)


def older_than(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People older than 30."""
    return st.older_than(_people(spark, tables_dir), AGE)


def snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy people older than 30 to a temporary table, read it back, drop the name."""
    name = _name("older_people")
    copy = temp_table(st.older_than(_people(spark, tables_dir), AGE), name)
    drop_table(spark, name)
    return copy


def define_details_routine(spark: SparkSession, people_view: str, pay_view: str, name: str = ROUTINE) -> str:
    """Create or replace a SQL table function ``name(id BIGINT)`` returning both lookups tagged."""
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(id BIGINT)
        RETURNS TABLE (result_set STRING, employee_id BIGINT, first_name STRING, last_name STRING,
                       age INT, gender STRING, job_title STRING, salary INT)
        RETURN
          SELECT 'people', employee_id, first_name, last_name, age, gender,
                 CAST(NULL AS STRING), CAST(NULL AS INT)
          FROM {people_view} WHERE employee_id = {name}.id
          UNION ALL
          SELECT 'pay', employee_id, CAST(NULL AS STRING), CAST(NULL AS STRING), CAST(NULL AS INT),
                 CAST(NULL AS STRING), job_title, salary
          FROM {pay_view} WHERE employee_id = {name}.id
        """
    )
    return name


def details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register and pay rows of employee 1001 through the typed lookup routine."""
    people_view, pay_view = _name("people"), _name("pay")
    _people(spark, tables_dir).createOrReplaceTempView(people_view)
    _pay(spark, tables_dir).createOrReplaceTempView(pay_view)
    routine = define_details_routine(spark, people_view, pay_view)
    return spark.sql(f"SELECT * FROM {routine}(id => :id)", args={"id": LOOKUP_ID})


def above_average_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People older than the whole-number mean age."""
    return st.above_average_age(_people(spark, tables_dir))


def in_age_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People aged 30 to 40."""
    return st.in_age_range(_people(spark, tables_dir), *AGE_RANGE)


def names_and_pay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names beside salaries."""
    return st.names_and_pay(_people(spark, tables_dir), _pay(spark, tables_dir))


def rank_in_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary rank within job title."""
    return st.rank_in_title(_people(spark, tables_dir), _pay(spark, tables_dir))


def top_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees with a company-wide salary rank of 5 or better."""
    return st.top_ranked(_people(spark, tables_dir), _pay(spark, tables_dir), TOP_K)


def name_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full names and capitalised first names."""
    return st.name_formats(_people(spark, tables_dir))


def profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register and pay columns side by side."""
    return st.profiles(_people(spark, tables_dir), _pay(spark, tables_dir))


def pay_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-number mean salary per job title."""
    return st.pay_by_title(_pay(spark, tables_dir))


def with_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pay rows titled exactly Salesman."""
    return st.with_title(_pay(spark, tables_dir), TITLE)


def pay_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-number mean salary per age."""
    return st.pay_by_age(_people(spark, tables_dir), _pay(spark, tables_dir))


def total_pay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total salary expenditure."""
    return st.total_pay(_pay(spark, tables_dir))


def age_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Head count per age."""
    return st.age_distribution(_people(spark, tables_dir))


def highest_paid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One top earner."""
    return st.highest_paid(_people(spark, tables_dir), _pay(spark, tables_dir))


def lowest_paid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One bottom earner."""
    return st.lowest_paid(_people(spark, tables_dir), _pay(spark, tables_dir))


def pay_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-number mean salary per gender value."""
    return st.pay_by_gender(_people(spark, tables_dir), _pay(spark, tables_dir))


def missing_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People with a missing first or last name."""
    return st.missing_names(_people(spark, tables_dir))


def duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee ids on more than one row."""
    return st.duplicate_ids(_people(spark, tables_dir))


def pay_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pay rows per job title and salary band of 5,000."""
    return st.pay_band_counts(_pay(spark, tables_dir))


def payroll_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee ids on which the register and the pay table disagree."""
    return st.payroll_reconciliation(_people(spark, tables_dir), _pay(spark, tables_dir))


def pay_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pay gap between men and women per job title, also among those of the same age."""
    return st.pay_gap(_people(spark, tables_dir), _pay(spark, tables_dir))
