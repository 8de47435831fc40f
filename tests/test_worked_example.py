"""The nine-employee worked example through its three states: loaded, changed, restored.

Names are made up for the test; no result below depends on them.
"""

import pytest

from tablewright.plans import staff as st

ROWS = [
    (1001, 30, "Male", "Salesman", 45000),
    (1002, 30, "Female", "Receptionist", 36000),
    (1003, 29, "Male", "Salesman", 63000),
    (1004, 31, "Female", "Accountant", 47000),
    (1005, 32, "Male", "HR", 50000),
    (1006, 35, "Male", "Regional Manager", 65000),
    (1007, 32, "Female", "Supplier Relations", 41000),
    (1008, 38, "Male", "Salesman", 48000),
    (1009, 31, "Male", "Accountant", 42000),
]


@pytest.fixture(scope="module")
def loaded(spark):
    people = spark.createDataFrame(
        [(i, f"First{i}", f"Last{i}", age, g) for i, age, g, _, _ in ROWS],
        "employee_id bigint, first_name string, last_name string, age int, gender string",
    )
    pay = spark.createDataFrame([(i, t, s) for i, _, _, t, s in ROWS], "employee_id bigint, job_title string, salary int")
    return people, pay


@pytest.fixture(scope="module")
def changed(loaded):
    people, pay = loaded
    return st.remove(people, 1009), st.change_title(pay, 1001, "Senior Salesman")


@pytest.fixture(scope="module")
def restored(changed, loaded):
    people, pay = changed
    p1009 = [r for r in loaded[0].collect() if r.employee_id == 1009][0].asDict()
    return st.add(people, p1009), pay


def ids(df):
    return sorted(r.employee_id for r in df.collect())


def test_loaded_older_than(loaded):
    assert ids(st.older_than(loaded[0], 30)) == [1004, 1005, 1006, 1007, 1008, 1009]


def test_changed_state(changed):
    people, pay = changed
    assert st.names_and_pay(people, pay).count() == 8
    ranks = {r.salary: r.salary_rank for r in st.rank_in_title(people, pay).collect()}
    assert ranks[48000] == 2 and sum(1 for v in ranks.values() if v == 1) == 7
    top = st.top_ranked(people, pay, 5).collect()
    assert [r.salary for r in sorted(top, key=lambda r: r.salary_rank)] == [65000, 63000, 50000, 48000, 47000]
    assert ids(st.above_average_age(people)) == [1006, 1008]
    assert [r.job_title for r in pay.filter("employee_id = 1001").collect()] == ["Senior Salesman"]


def test_restored_state(restored):
    people, pay = restored
    ranks = sorted((r.salary, r.salary_rank) for r in st.rank_in_title(people, pay).collect())
    assert [s for s, rank in ranks if rank == 2] == [42000, 48000]
    by_title = {r.job_title: r.average_salary for r in st.pay_by_title(pay).collect()}
    assert len(by_title) == 7 and by_title["Salesman"] == 55500 and by_title["Accountant"] == 44500
    assert ids(st.in_age_range(people, 30, 40)) == [1001, 1002, 1004, 1005, 1006, 1007, 1008, 1009]
    assert ids(st.with_title(pay, "Salesman")) == [1003, 1008]
    by_age = {r.age: r.average_salary for r in st.pay_by_age(people, pay).collect()}
    assert by_age == {29: 63000, 30: 40500, 31: 44500, 32: 45500, 35: 65000, 38: 48000}
    assert st.total_pay(pay).first()[0] == 437000
    assert {r.age: r.employee_count for r in st.age_distribution(people).collect()} == {29: 1, 30: 2, 31: 2, 32: 2, 35: 1, 38: 1}
    assert st.highest_paid(people, pay).first().salary == 65000
    assert st.lowest_paid(people, pay).first().salary == 36000
    assert {r.gender: r.average_salary for r in st.pay_by_gender(people, pay).collect()} == {"Female": 41333, "Male": 52166}
    assert st.missing_names(people).count() == 0 and st.duplicate_ids(people).count() == 0


def test_add_rejects_unknown_columns(loaded):
    with pytest.raises(ValueError):
        st.add(loaded[0], {"employee_id": 1, "nickname": "x"})
