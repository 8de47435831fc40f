"""Staff register and pay: lookups, joins, ranks, whole-number averages and quality checks.

``people`` has one row per person (employee_id, names, age, gender) and
``pay`` one row per pay record (employee_id, job_title, salary). "Joined"
means their inner join on the id, every matching pair a row. Averages of the
integer columns are whole numbers truncated toward zero.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions import concat_skip_null, int_mean, percent
from tablewright.functions._col import lit
from tablewright.operators import append_named, delete_where, dense_top_values, rank_desc, update_where

PEOPLE_COLUMNS = ["employee_id", "first_name", "last_name", "age", "gender"]
PAY_COLUMNS = ["employee_id", "job_title", "salary"]
# The person the roster changes add back by default: the one they remove.
RESTORED_PERSON = {"employee_id": 1009, "first_name": "Kevin", "last_name": "Malone", "age": 31, "gender": "Male"}


def joined(people: DataFrame, pay: DataFrame) -> DataFrame:
    """People beside their pay rows: every matching pair of rows."""
    return people.join(pay, "employee_id", "inner")


def older_than(people: DataFrame, age) -> DataFrame:
    """People strictly older than ``age``."""
    return people.filter(F.col("age") > lit(age))


def change_title(pay: DataFrame, employee_id, title: str) -> DataFrame:
    """Give every pay row of one id a new job title."""
    return update_where(pay, F.col("employee_id") == lit(employee_id), {"job_title": lit(title)})


def remove(people: DataFrame, employee_id) -> DataFrame:
    """Delete every register row of one id; pay rows are not touched."""
    return delete_where(people, F.col("employee_id") == lit(employee_id))


def add(people: DataFrame, row: Mapping[str, object]) -> DataFrame:
    """Append one person by column name."""
    return append_named(people, row)


def above_average_age(people: DataFrame) -> DataFrame:
    """People older than the whole-number mean age (a scalar subquery, no join)."""
    mean = people.agg(int_mean("age").alias("m"))
    return people.filter(F.col("age") > mean.scalar())


def in_age_range(people: DataFrame, lo, hi) -> DataFrame:
    """People with ``lo <= age <= hi``."""
    return people.filter(F.col("age").between(lit(lo), lit(hi)))


def names_and_pay(people: DataFrame, pay: DataFrame) -> DataFrame:
    """First and last name beside salary."""
    return joined(people, pay).select(
        F.col("first_name").alias("first"), F.col("last_name").alias("last"), "salary"
    )


def rank_in_title(people: DataFrame, pay: DataFrame) -> DataFrame:
    """Salary rank within job title, highest first, ties sharing a rank."""
    ranked = rank_desc(joined(people, pay), "salary", ["job_title"], "salary_rank")
    return ranked.select("first_name", "last_name", "job_title", "salary", "salary_rank")


def top_ranked(people: DataFrame, pay: DataFrame, k: int = 5) -> DataFrame:
    """Joined rows whose company-wide salary rank is at most ``k``, ties included."""
    ranked = dense_top_values(joined(people, pay), "salary", k, "salary_rank")
    return ranked.select("first_name", "last_name", "salary", "job_title", "salary_rank")


def name_formats(people: DataFrame) -> DataFrame:
    """Full name (a NULL part counts as empty) and the first name in capitals."""
    return people.select(
        "employee_id",
        concat_skip_null("first_name", F.lit(" "), "last_name").alias("full_name"),
        F.upper("first_name").alias("first_name_upper"),
    )


def profiles(people: DataFrame, pay: DataFrame) -> DataFrame:
    """Register and pay columns side by side."""
    return joined(people, pay).select(*PEOPLE_COLUMNS, "job_title", "salary")


def pay_by_title(pay: DataFrame) -> DataFrame:
    """Whole-number mean salary per exact job title."""
    return pay.groupBy("job_title").agg(int_mean("salary").alias("average_salary"))


def with_title(pay: DataFrame, title: str) -> DataFrame:
    """Pay rows whose title equals ``title`` byte for byte."""
    return pay.filter(F.col("job_title") == lit(title))


def pay_by_age(people: DataFrame, pay: DataFrame) -> DataFrame:
    """Whole-number mean salary per age, by age."""
    return (
        joined(people, pay).groupBy("age").agg(int_mean("salary").alias("average_salary")).orderBy("age")
    )


def total_pay(pay: DataFrame) -> DataFrame:
    """One row: total salary as a 64-bit sum."""
    return pay.agg(F.sum(F.col("salary").cast("bigint")).alias("total_salary_expenditure"))


def age_distribution(people: DataFrame) -> DataFrame:
    """Head count per age, by age (NULL first)."""
    return people.groupBy("age").agg(F.count(F.lit(1)).alias("employee_count")).orderBy("age")


def _one_paid(people: DataFrame, pay: DataFrame, highest: bool) -> DataFrame:
    sal = F.col("salary").desc() if highest else F.col("salary").asc()
    return (
        joined(people, pay)
        .filter(F.col("salary").isNotNull())
        .orderBy(sal, F.col("employee_id").asc(), F.col("first_name").asc_nulls_first(), F.col("last_name").asc_nulls_first())
        .limit(1)
        .select("first_name", "last_name", "salary")
    )


def highest_paid(people: DataFrame, pay: DataFrame) -> DataFrame:
    """Name and salary of one top earner (ties to the lower id)."""
    return _one_paid(people, pay, highest=True)


def lowest_paid(people: DataFrame, pay: DataFrame) -> DataFrame:
    """Name and salary of one bottom earner (ties to the lower id)."""
    return _one_paid(people, pay, highest=False)


def pay_by_gender(people: DataFrame, pay: DataFrame) -> DataFrame:
    """Whole-number mean salary per exact gender value."""
    return joined(people, pay).groupBy("gender").agg(int_mean("salary").alias("average_salary"))


def missing_names(people: DataFrame) -> DataFrame:
    """Quality check: people with a NULL first or last name."""
    return people.filter(F.col("first_name").isNull() | F.col("last_name").isNull())


def duplicate_ids(people: DataFrame) -> DataFrame:
    """Quality check: ids on more than one row, with their row counts."""
    return (
        people.groupBy("employee_id")
        .agg(F.count(F.lit(1)).alias("id_count"))
        .filter(F.col("id_count") > 1)
    )


def tagged(people: DataFrame | None, pay: DataFrame | None, tag: str = "table_name") -> DataFrame:
    """Both tables as one: a tag column, then every column, the other table's ones NULL."""
    null = {c: F.lit(None).cast(t) for c, t in
            [("first_name", "string"), ("last_name", "string"), ("age", "int"), ("gender", "string"),
             ("job_title", "string"), ("salary", "int")]}
    order = ["employee_id", "first_name", "last_name", "age", "gender", "job_title", "salary"]
    parts = []
    if people is not None:
        cols = {c: F.col(c) for c in PEOPLE_COLUMNS}
        parts.append(people.select(F.lit("people").alias(tag), *[cols.get(c, null.get(c)).alias(c) for c in order]))
    if pay is not None:
        cols = {c: F.col(c) for c in PAY_COLUMNS}
        parts.append(pay.select(F.lit("pay").alias(tag), *[cols.get(c, null.get(c)).alias(c) for c in order]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Width of a salary band in pay planning.
PAY_BAND_WIDTH = 5000


def pay_band_counts(pay: DataFrame, width: int = PAY_BAND_WIDTH) -> DataFrame:
    """Pay rows per exact job title and salary band (``band_start`` = salary rounded down to ``width``).

    Rows without a salary are left out; NULL titles are one group.
    """
    band = (F.floor(F.col("salary") / F.lit(width)) * width).cast("int")
    return (
        pay.filter(F.col("salary").isNotNull())
        .groupBy("job_title", band.alias("band_start"))
        .agg(F.count(F.lit(1)).alias("employee_count"))
        .orderBy("job_title", "band_start")
    )


def payroll_reconciliation(people: DataFrame, pay: DataFrame) -> DataFrame:
    """Ids that a join of both tables would lose or repeat, with a row for each reason; equal rows count once."""
    register, paid = (
        df.distinct().groupBy("employee_id").agg(F.count(F.lit(1)).alias(name))
        for df, name in ((people, "register_rows"), (pay, "pay_rows"))
    )
    both = register.join(paid, "employee_id", "full").fillna(0, ["register_rows", "pay_rows"])
    issues = {
        "no_pay": F.col("pay_rows") == 0,
        "not_in_register": F.col("register_rows") == 0,
        "conflicting_register": F.col("register_rows") > 1,
        "conflicting_pay": F.col("pay_rows") > 1,
    }
    found = F.array_compact(F.array(*[F.when(applies, F.lit(name)) for name, applies in issues.items()]))
    return both.select("employee_id", F.explode(found).alias("issue"), "register_rows", "pay_rows")


def pay_gap(people: DataFrame, pay: DataFrame) -> DataFrame:
    """Per job title, how much less women earn than men, over all and among those of the same age.

    Only ids with one row in each table count. Pay is added up by title, age
    and gender first; a woman is compared with the mean of the men of her title
    and age. NULL where there is nobody to compare.
    """
    people, pay = (df.distinct() for df in (people, pay))
    single = [df.groupBy("employee_id").agg(F.count(F.lit(1)).alias("n"), *[F.first(c).alias(c) for c in columns]).filter("n = 1").drop("n")
              for df, columns in ((people, ["age", "gender"]), (pay, ["job_title", "salary"]))]
    sex, title = F.lower(F.trim("gender")), F.upper(F.trim("job_title")).alias("job_title")
    man = F.when(sex.isin("male", "m"), True).when(sex.isin("female", "f"), False)
    staff = single[0].join(single[1], "employee_id").select(title, "age", "salary", man.alias("man")).dropna()

    def over(who, value) -> Column:
        return F.sum(F.when(who, value).otherwise(0))

    ages = staff.groupBy("job_title", "age").agg(
        *[over(who, value).alias(name) for who, value, name in (
            (F.col("man"), 1, "men"), (~F.col("man"), 1, "women"), (F.col("man"), F.col("salary"), "men_pay"), (~F.col("man"), F.col("salary"), "women_pay"),
        )]
    )
    matched = F.col("men") > 0
    titles = ages.groupBy("job_title").agg(
        *[F.sum(c).alias(c) for c in ("men", "women", "men_pay", "women_pay")],
        over(matched, F.col("women")).alias("matched_women"),
        F.sum(F.when(matched, F.col("women") * F.col("men_pay") / F.col("men"))).alias("expected"),
        over(matched, F.col("women_pay")).alias("matched_pay"),
    )
    of_men, of_women = (F.try_divide(f"{c}_pay", c) for c in ("men", "women"))
    return titles.select(
        "job_title", "men", "women", F.round(percent(of_men - of_women, of_men), 9).alias("pay_gap"), "matched_women",
        F.round(percent(F.col("expected") - F.col("matched_pay"), "expected"), 9).alias("matched_pay_gap"),
    )
