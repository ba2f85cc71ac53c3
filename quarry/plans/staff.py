"""Workforce analyses: pay, titles, departments and managers.

The tables grow with head count, so joins between them are large-to-large
joins on ``emp_no`` that Spark plans as shuffle joins; the only fixed-size
table is ``departments``.  Per-employee groups (pay history, titles) are
bounded by one person's records.  One department may hold a third of all
staff, so per-department figures are always built from built-in aggregates
that Spark pre-aggregates before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import days_over_365, title_words
from quarry.operators.aggregates import latest_per_key, sorted_records, top_k
from quarry.operators.joins import array_member_full_join, array_member_join, nested_pair_join

CURRENT = dt.date(9999, 1, 1)
COHORT = (dt.date(1999, 1, 1), dt.date(2000, 1, 1))


def is_current(col: str = "to_date") -> Column:
    """Open-ended record: its end date is the 9999-01-01 marker."""
    return F.col(col) == F.lit(CURRENT)


def max_salaries(employees: DataFrame, salaries: DataFrame) -> DataFrame:
    """Each employee with a salary record, with their highest-ever salary."""
    best = salaries.groupBy("emp_no").agg(F.max("salary").alias("max_salary"))
    return employees.join(best, "emp_no")


def never_managers(employees: DataFrame, managers: DataFrame) -> DataFrame:
    """Employees with no manager record at any date."""
    return employees.join(managers.select("emp_no"), "emp_no", "left_anti")


def ever_managers(employees: DataFrame, managers: DataFrame) -> DataFrame:
    """Employees with at least one manager record, each once."""
    return employees.join(managers.select("emp_no"), "emp_no", "left_semi")


def top_paid_with_titles(employees: DataFrame, salaries: DataFrame, titles: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-ever earners, with every title each held and when it last ended.

    Only (emp_no, max_salary) pairs of known employees are ranked; names are
    joined to the k winners alone, so no name column rides through the
    large join.
    """
    pay = salaries.groupBy("emp_no").agg(F.max("salary").alias("max_salary"))
    known = pay.join(employees.select("emp_no"), "emp_no", "left_semi")
    winners = top_k(known, k, [F.desc("max_salary"), F.asc("emp_no")])
    best = winners.join(employees.select("emp_no", "first_name", "last_name"), "emp_no")
    held = titles.join(best.select("emp_no"), "emp_no", "left_semi").groupBy("emp_no", "title").agg(
        F.max("to_date").alias("last_to_date")
    )
    return best.join(held, "emp_no").select("emp_no", "first_name", "last_name", "max_salary", "title", "last_to_date")


def top_paid_current(employees: DataFrame, salaries: DataFrame, titles: DataFrame, k: int = 10) -> DataFrame:
    """The k best-paid latest salary records, with name and latest title(s)."""
    latest_pay = latest_per_key(salaries, ["emp_no"], "to_date")
    best = top_k(latest_pay, k, [F.desc("salary"), F.asc("emp_no"), F.asc("from_date")])
    latest_titles = latest_per_key(titles.join(best.select("emp_no"), "emp_no", "left_semi"), ["emp_no"], "to_date")
    return (
        best.join(employees, "emp_no")
        .join(latest_titles.select("emp_no", "title"), "emp_no")
        .select("emp_no", "first_name", "last_name", "title", "salary")
    )


def in_range(col: str, start: dt.date, end: dt.date, inclusive: bool = True) -> Column:
    c = F.col(col)
    if inclusive:
        return (c >= F.lit(start)) & (c <= F.lit(end))
    return (c > F.lit(start)) & (c < F.lit(end))


def hired_between(employees: DataFrame, start: dt.date = COHORT[0], end: dt.date = COHORT[1], inclusive: bool = True) -> DataFrame:
    """Head count of employees hired between two dates."""
    return employees.agg(F.count_if(in_range("hire_date", start, end, inclusive)).alias("hired"))


def cohort_dept_avg_salary(
    employees: DataFrame,
    dept_emp: DataFrame,
    salaries: DataFrame,
    start: dt.date = COHORT[0],
    end: dt.date = COHORT[1],
    inclusive: bool = True,
) -> DataFrame:
    """Mean salary per department over every (membership, salary record) pair of the cohort.

    The pairs are never materialised: each employee's salaries are first
    reduced to (sum, count), joined to their memberships, and the department
    mean is sum of sums over sum of counts, which equals the mean over pairs.
    """
    cohort = employees.where(in_range("hire_date", start, end, inclusive)).select("emp_no")
    pay = salaries.join(cohort, "emp_no", "left_semi").groupBy("emp_no").agg(
        F.sum("salary").alias("_pay"), F.count(F.lit(1)).alias("_n")
    )
    members = dept_emp.join(cohort, "emp_no", "left_semi").select("emp_no", "dept_no")
    return members.join(pay, "emp_no").groupBy("dept_no").agg(
        (F.sum("_pay") / F.sum("_n")).alias("avg_salary")
    )


# How many people each department has in each title today, and what they earn.
TITLE_PAY = """
WITH today AS (
  SELECT emp_no, max(salary) AS pay FROM {salaries} WHERE to_date = DATE '9999-01-01' GROUP BY emp_no
)
SELECT dept_name, title, count(DISTINCT member.emp_no) AS people, max(pay) AS top_pay
FROM {dept_emp} AS member
JOIN {departments} USING (dept_no)
JOIN {titles} AS held ON held.emp_no = member.emp_no AND held.to_date = member.to_date
LEFT JOIN today ON today.emp_no = member.emp_no
WHERE member.to_date = DATE '9999-01-01'
GROUP BY dept_name, title
"""


def title_pay(salaries: DataFrame, dept_emp: DataFrame, departments: DataFrame, titles: DataFrame) -> DataFrame:
    """People and highest current pay per department and title, asked in SQL text over several tables."""
    tables = {"salaries": salaries, "dept_emp": dept_emp, "departments": departments, "titles": titles}
    return salaries.sparkSession.sql(TITLE_PAY, **tables)


def best_paying_dept(
    employees: DataFrame, dept_emp: DataFrame, salaries: DataFrame, departments: DataFrame, inclusive: bool = True
) -> DataFrame:
    """The department with the highest cohort mean salary; ties go to the smallest dept_no."""
    avg = cohort_dept_avg_salary(employees, dept_emp, salaries, inclusive=inclusive)
    named = avg.join(departments, "dept_no").select("dept_no", "dept_name", F.col("avg_salary").alias("payments"))
    return top_k(named, 1, [F.desc("payments"), F.asc("dept_no")])


def latest_salaries(salaries: DataFrame) -> DataFrame:
    """Each employee's salary rows with their greatest to_date (ties and copies kept)."""
    return latest_per_key(salaries, ["emp_no"], "to_date")


def members_with_senior_manager(employees: DataFrame, dept_emp: DataFrame, dept_manager: DataFrame) -> DataFrame:
    """Each current membership with the department's longest-serving current manager.

    Managers who started on the same day are told apart by number.  One
    manager per department keeps the result as long as the memberships.
    """
    first = F.min(F.struct("from_date", "emp_no"))["emp_no"].alias("manager_no")
    senior = dept_manager.where(is_current()).groupBy("dept_no").agg(first)
    names = employees.select(F.col("emp_no").alias("manager_no"), F.col("last_name").alias("manager_last_name"))
    members = dept_emp.where(is_current()).select("emp_no", "dept_no")
    return members.join(senior.join(names, "manager_no"), "dept_no").select("emp_no", "dept_no", "manager_no", "manager_last_name")


def tenure_years(employees: DataFrame, as_of: dt.date = dt.date(2002, 8, 1)) -> DataFrame:
    """Years of service at ``as_of`` as days / 365; negative if hired later."""
    return employees.select("emp_no", "hire_date", days_over_365("hire_date", F.lit(as_of)).alias("tenure_years"))


def age_today(employees: DataFrame) -> DataFrame:
    """Run date and time, and age in years (days / 365) on the run date.

    ``current_date`` and ``current_timestamp`` are fixed once per query, so
    every row carries the same values.
    """
    return employees.select(
        "emp_no",
        "birth_date",
        F.current_date().alias("today"),
        F.current_timestamp().alias("now"),
        days_over_365("birth_date", F.current_date()).alias("age_years"),
    )


def salary_history(salaries: DataFrame) -> DataFrame:
    """Each employee's salary records as one list ordered by from_date, to_date, salary.

    One person's records bound the size of a list.
    """
    return salaries.groupBy("emp_no").agg(
        F.count(F.lit(1)).alias("n"), sorted_records(["from_date", "to_date", "salary"]).alias("history")
    )


def dept_lists(employees: DataFrame, dept_emp: DataFrame, keep_unlisted: bool = False) -> DataFrame:
    """Each employee with the list of their department numbers.

    With ``keep_unlisted`` employees without memberships stay, with a NULL list.
    """
    lists = dept_emp.groupBy("emp_no").agg(F.collect_list("dept_no").alias("dept_list"))
    return employees.select("emp_no").join(lists, "emp_no", "left" if keep_unlisted else "inner")


def dept_array_join(employees: DataFrame, dept_emp: DataFrame, departments: DataFrame) -> DataFrame:
    """Departments matched to employees whose department list contains them."""
    return array_member_join(dept_lists(employees, dept_emp), "dept_list", departments, "dept_no").select(
        "emp_no", "dept_no", "dept_name"
    )


def dept_array_full_join(employees: DataFrame, dept_emp: DataFrame, departments: DataFrame) -> DataFrame:
    """Full outer array-membership join of employees' department lists and departments."""
    lists = dept_lists(employees, dept_emp, keep_unlisted=True)
    return array_member_full_join(lists, "dept_list", departments, "dept_no", left_key="emp_no").select(
        "emp_no", "dept_no", "dept_name"
    )


def current_dept_pairs(dept_emp: DataFrame, departments: DataFrame) -> DataFrame:
    """Current memberships joined to departments, each side kept whole as a record."""
    return nested_pair_join(
        dept_emp.where(is_current()), departments, "dept_no", "dept_no", "left", "member", "department"
    )


def dept_coverage(dept_emp: DataFrame, departments: DataFrame) -> DataFrame:
    """Current head count per department from either side of a full outer join."""
    counts = dept_emp.where(is_current()).groupBy("dept_no").agg(F.count(F.lit(1)).alias("headcount"))
    return counts.join(departments, "dept_no", "full").select(
        "dept_no", "dept_name", F.coalesce("headcount", F.lit(0)).alias("headcount")
    )


def dept_title_grid(departments: DataFrame, titles: DataFrame, dept_emp: DataFrame) -> DataFrame:
    """Head count for every (department, current title), zeros included.

    The few departments form one list (a scalar subquery); exploding it on
    each distinct title lays out the grid without a cross join, however many
    titles there are, and the counts of distinct employees are left-joined
    onto it.
    """
    current_titles = titles.where(is_current()).select("emp_no", "title")
    members = dept_emp.where(is_current()).select("emp_no", "dept_no")
    counts = (
        members.join(current_titles, "emp_no")
        .groupBy("dept_no", "title")
        .agg(F.count_distinct("emp_no").alias("headcount"))
    )
    dept_list = departments.agg(F.collect_set(F.struct("dept_no", "dept_name")).alias("depts")).scalar()
    every_title = current_titles.select("title").where(F.col("title").isNotNull()).distinct()
    grid = every_title.withColumn("dept", F.explode(dept_list)).select("dept.*", "title")
    return grid.join(counts, ["dept_no", "title"], "left").select(
        "dept_no", "dept_name", "title", F.coalesce("headcount", F.lit(0)).cast("long").alias("headcount")
    )


def clean_names(employees: DataFrame) -> DataFrame:
    """Trimmed, title-cased names and the upper-case full name."""
    first = title_words(F.trim("first_name"))
    last = title_words(F.trim("last_name"))
    return employees.select(
        "emp_no",
        first.alias("first_name"),
        last.alias("last_name"),
        F.upper(F.concat_ws(" ", first, last)).alias("full_name_upper"),
    )


def probation_and_notice(employees: DataFrame, salaries: DataFrame, probation_days: int = 90, notice_days: int = 30) -> DataFrame:
    """Per salary record: probation end after hiring and a notice date before the record ends."""
    return salaries.join(employees.select("emp_no", "hire_date"), "emp_no").select(
        "emp_no",
        "hire_date",
        F.date_add("hire_date", probation_days).alias("probation_end"),
        "to_date",
        F.date_sub("to_date", notice_days).alias("notice_date"),
    )


def staff_on(
    employees: DataFrame, dept_emp: DataFrame, departments: DataFrame, titles: DataFrame, salaries: DataFrame, as_of: dt.date
) -> DataFrame:
    """Everyone in a department on ``as_of``, with the departments, titles and pay of that day.

    A record holds from its first day up to, not including, its last; one
    without a last day doesn't count.  Lists hold each value once, in order.
    """
    day = F.lit(as_of)
    valid = (F.col("from_date") <= day) & (F.col("to_date") > day)
    named = F.sort_array(F.collect_set("dept_name")).alias("departments")
    members = dept_emp.where(valid).join(departments, "dept_no", "left").groupBy("emp_no").agg(named)
    held = titles.where(valid).groupBy("emp_no").agg(F.sort_array(F.collect_set("title")).alias("titles"))
    pay = salaries.where(valid).groupBy("emp_no").agg(F.max_by("salary", "from_date").alias("salary"))
    return (
        employees.join(members, "emp_no")
        .join(held, "emp_no", "left")
        .join(pay, "emp_no", "left")
        .select(
            day.alias("snapshot_date"),
            "emp_no",
            "first_name",
            "last_name",
            "departments",
            F.coalesce("titles", F.array().cast("array<string>")).alias("titles"),
            "salary",
        )
    )


def paid_above_head(employees: DataFrame, dept_emp: DataFrame, dept_manager: DataFrame, salaries: DataFrame) -> DataFrame:
    """Current members who earn more than the head of their department, each beside that head.

    The head is the longest-serving current manager; of several who started
    on the same day, the one with the smallest number.  The table of people
    and their pay is joined to itself through the heads.
    """
    pay = salaries.where(is_current()).groupBy("emp_no").agg(F.max_by("salary", "from_date").alias("salary"))
    people = employees.select("emp_no", "first_name", "last_name").join(pay, "emp_no")
    first = F.min(F.struct("from_date", "emp_no"))["emp_no"].alias("manager_no")
    heads = dept_manager.where(is_current()).groupBy("dept_no").agg(first)
    heads = heads.join(people.toDF("manager_no", "manager_first_name", "manager_last_name", "manager_salary"), "manager_no")
    members = dept_emp.where(is_current()).select("emp_no", "dept_no").join(people, "emp_no")
    return members.join(heads, "dept_no").where("salary > manager_salary").select(
        "dept_no", *people.columns, "manager_no", "manager_first_name", "manager_last_name", "manager_salary"
    )


def managers_from_within(dept_manager: DataFrame, dept_emp: DataFrame) -> DataFrame:
    """The departments that each manager ever led, those they were staff of, and those in both lists."""
    depts = F.sort_array(F.collect_set("dept_no"))
    led = dept_manager.groupBy("emp_no").agg(depts.alias("led"))
    member = dept_emp.join(dept_manager, "emp_no", "left_semi").groupBy("emp_no").agg(depts.alias("member_of"))
    both = led.join(member, "emp_no", "left").withColumn("member_of", F.coalesce("member_of", F.array().cast("array<string>")))
    return both.withColumn("from_within", F.array_intersect("led", "member_of"))
