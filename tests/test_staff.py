"""Workforce analyses against DuckDB statements, plus property checks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.plans import staff
from quarry.queries import staff as q
from tests.oracle import assert_matches_sql, duck_rows

CASES = [
    (q.staff_max_salary, q.MAX_SALARY_SQL),
    (q.staff_never_managers, q.NEVER_MANAGERS_SQL),
    (q.staff_ever_managers, q.EVER_MANAGERS_SQL),
    (q.staff_top_paid_all_titles, q.TOP_PAID_ALL_TITLES_SQL),
    (q.staff_top_paid_current, q.TOP_PAID_CURRENT_SQL),
    (q.staff_hired_between, q.HIRED_BETWEEN_SQL),
    (q.staff_dept_avg_salary, q.COHORT_DEPT_AVG_SQL),
    (q.staff_best_paying_dept, q.BEST_PAYING_DEPT_SQL),
    (q.staff_latest_salary, q.LATEST_SALARY_SQL),
    (q.staff_senior_manager, q.SENIOR_MANAGER_SQL),
    (q.staff_title_pay, q.TITLE_PAY_SQL),
    (q.staff_tenure_years, q.TENURE_SQL),
    (q.staff_dept_array_join, q.DEPT_ARRAY_JOIN_SQL),
    (q.staff_dept_array_full_join, q.DEPT_ARRAY_FULL_JOIN_SQL),
    (q.staff_dept_coverage, q.DEPT_COVERAGE_SQL),
    (q.dept_title_grid, q.DEPT_TITLE_GRID_SQL),
    (q.staff_name_cleanup, q.NAME_CLEANUP_SQL),
    (q.staff_probation_end, q.PROBATION_SQL),
    (q.staff_salary_history, q.SALARY_HISTORY_SQL),
    (q.staff_dept_pairs, q.DEPT_PAIRS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_matches_sql(query(spark, base), sql, base)


def test_managers_partition_employees(spark, odd):
    ever = {r[0] for r in q.staff_ever_managers(spark, odd).collect()}
    never = {r[0] for r in q.staff_never_managers(spark, odd).collect()}
    _, rows = duck_rows("SELECT emp_no FROM employees", odd)
    assert ever.isdisjoint(never) and ever | never == {r[0] for r in rows}


def test_age_today(spark, small):
    rows = q.staff_age_today(spark, small).collect()
    assert len({(r.today, r.now) for r in rows}) == 1
    today = rows[0].today
    for r in rows:
        assert r.age_years == pytest.approx((today - r.birth_date).days / 365)
        assert abs(r.age_years * 365 - round(r.age_years * 365)) < 1e-6


def test_dept_pairs_keep_records_whole(spark, odd):
    df = q.staff_dept_pairs(spark, odd)
    assert df.schema.simpleString() == (
        "struct<member:struct<emp_no:bigint,dept_no:string,from_date:date,to_date:date>,"
        "department:struct<dept_no:string,dept_name:string>>"
    )
    _, rows = duck_rows(
        """SELECT de.emp_no, de.dept_no, d.dept_name FROM dept_emp de
           LEFT JOIN departments d ON d.dept_no = de.dept_no WHERE de.to_date = DATE '9999-01-01'""",
        odd,
    )
    got = sorted(
        (r.member.emp_no, r.member.dept_no, r.department.dept_name if r.department else None) for r in df.collect()
    )
    assert got == sorted(rows, key=lambda r: (r[0], r[1], r[2] or ""))


def test_head_of_line(spark, small):
    rows = q.staff_head_of_line(spark, small).collect()
    assert len(rows) == 20 and len({r.emp_no for r in rows}) == 20


def test_array_joins_on_invented_rows(spark):
    """Repeated elements, empty and NULL lists, and a dangling key."""
    employees = spark.createDataFrame([(1,), (2,), (3,), (4,)], "emp_no bigint")
    dept_emp = spark.createDataFrame(
        [(1, "d1"), (1, "d1"), (1, "d2"), (2, "d9"), (3, "d2")], "emp_no bigint, dept_no string"
    )
    departments = spark.createDataFrame([("d1", "One"), ("d2", "Two"), ("d3", "Three")], "dept_no string, dept_name string")
    inner = sorted(tuple(r) for r in staff.dept_array_join(employees, dept_emp, departments).collect())
    assert inner == [(1, "d1", "One"), (1, "d2", "Two"), (3, "d2", "Two")]
    full = staff.dept_array_full_join(employees, dept_emp, departments).collect()
    assert sorted(full, key=str) == sorted(
        [(1, "d1", "One"), (1, "d2", "Two"), (3, "d2", "Two"), (2, None, None), (4, None, None), (None, "d3", "Three")],
        key=str,
    )
    plan = staff.dept_array_full_join(employees, dept_emp, departments)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_latest_keeps_ties(spark):
    salaries = spark.createDataFrame(
        [(1, 10, dt.date(2000, 1, 1), dt.date(2001, 1, 1)), (1, 20, dt.date(2000, 6, 1), dt.date(2001, 1, 1)),
         (1, 5, dt.date(1999, 1, 1), dt.date(2000, 1, 1)), (2, 7, dt.date(1999, 1, 1), dt.date(9999, 1, 1)),
         (2, 7, dt.date(1999, 1, 1), dt.date(9999, 1, 1))],
        "emp_no bigint, salary bigint, from_date date, to_date date",
    )
    got = sorted((r.emp_no, r.salary) for r in staff.latest_salaries(salaries).collect())
    assert got == [(1, 10), (1, 20), (2, 7), (2, 7)]


def test_cohort_bounds(spark):
    employees = spark.createDataFrame(
        [(1, dt.date(1999, 1, 1)), (2, dt.date(2000, 1, 1)), (3, dt.date(1999, 6, 1)), (4, None)],
        "emp_no bigint, hire_date date",
    )
    assert staff.hired_between(employees).first().hired == 3
    assert staff.hired_between(employees, inclusive=False).first().hired == 1
    assert staff.hired_between(employees.where(F.lit(False))).first().hired == 0
