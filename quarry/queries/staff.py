"""Named workforce queries over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import staff
from quarry.tables import read_table


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def _tables(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base, n) for n in names]


def staff_max_salary(spark: SparkSession, base: str) -> DataFrame:
    """Each employee with their highest-ever salary."""
    return staff.max_salaries(*_tables(spark, base, "employees", "salaries"))


MAX_SALARY_SQL = """
SELECT e.*, m.max_salary FROM employees e
JOIN (SELECT emp_no, max(salary) AS max_salary FROM salaries GROUP BY emp_no) m ON e.emp_no = m.emp_no
"""


def staff_never_managers(spark: SparkSession, base: str) -> DataFrame:
    """Employees who never managed a department."""
    return staff.never_managers(*_tables(spark, base, "employees", "dept_manager"))


NEVER_MANAGERS_SQL = """
SELECT * FROM employees e WHERE NOT EXISTS (SELECT 1 FROM dept_manager m WHERE m.emp_no = e.emp_no)
"""


def staff_ever_managers(spark: SparkSession, base: str) -> DataFrame:
    """Employees who manage or once managed a department."""
    return staff.ever_managers(*_tables(spark, base, "employees", "dept_manager"))


EVER_MANAGERS_SQL = "SELECT * FROM employees e WHERE EXISTS (SELECT 1 FROM dept_manager m WHERE m.emp_no = e.emp_no)"


def staff_top_paid_all_titles(spark: SparkSession, base: str) -> DataFrame:
    """Top ten highest-ever earners with every title held."""
    return staff.top_paid_with_titles(*_tables(spark, base, "employees", "salaries", "titles"))


TOP_PAID_ALL_TITLES_SQL = """
WITH best AS (
  SELECT e.emp_no, e.first_name, e.last_name, max(s.salary) AS max_salary
  FROM employees e JOIN salaries s ON e.emp_no = s.emp_no
  GROUP BY e.emp_no, e.first_name, e.last_name
  ORDER BY max_salary DESC, e.emp_no LIMIT 10)
SELECT b.emp_no, b.first_name, b.last_name, b.max_salary, t.title, max(t.to_date) AS last_to_date
FROM best b JOIN titles t ON b.emp_no = t.emp_no
GROUP BY b.emp_no, b.first_name, b.last_name, b.max_salary, t.title
"""


def staff_top_paid_current(spark: SparkSession, base: str) -> DataFrame:
    """Top ten latest salary records with name and latest title."""
    return staff.top_paid_current(*_tables(spark, base, "employees", "salaries", "titles"))


TOP_PAID_CURRENT_SQL = """
WITH latest_pay AS (
  SELECT * FROM salaries s WHERE s.to_date = (SELECT max(to_date) FROM salaries x WHERE x.emp_no = s.emp_no)),
best AS (SELECT * FROM latest_pay ORDER BY salary DESC, emp_no, from_date LIMIT 10),
latest_title AS (
  SELECT * FROM titles t WHERE t.to_date = (SELECT max(to_date) FROM titles x WHERE x.emp_no = t.emp_no))
SELECT b.emp_no, e.first_name, e.last_name, t.title, b.salary
FROM best b JOIN employees e ON b.emp_no = e.emp_no JOIN latest_title t ON b.emp_no = t.emp_no
"""


def staff_hired_between(spark: SparkSession, base: str) -> DataFrame:
    """Head count of the 1999 hiring cohort (both bounds included)."""
    return staff.hired_between(_t(spark, base, "employees"))


HIRED_BETWEEN_SQL = """
SELECT count(*) AS hired FROM employees WHERE hire_date BETWEEN DATE '1999-01-01' AND DATE '2000-01-01'
"""

_COHORT_PAIRS = """
WITH cohort AS (SELECT emp_no FROM employees WHERE hire_date BETWEEN DATE '1999-01-01' AND DATE '2000-01-01'),
avg_by_dept AS (
  SELECT d.dept_no, avg(s.salary) AS avg_salary
  FROM cohort c JOIN dept_emp d ON c.emp_no = d.emp_no JOIN salaries s ON c.emp_no = s.emp_no
  GROUP BY d.dept_no)
"""


def staff_dept_avg_salary(spark: SparkSession, base: str) -> DataFrame:
    """Cohort mean salary per department."""
    return staff.cohort_dept_avg_salary(*_tables(spark, base, "employees", "dept_emp", "salaries"))


COHORT_DEPT_AVG_SQL = _COHORT_PAIRS + "SELECT * FROM avg_by_dept"


def staff_best_paying_dept(spark: SparkSession, base: str) -> DataFrame:
    """The department with the highest cohort mean salary."""
    return staff.best_paying_dept(
        *_tables(spark, base, "employees", "dept_emp", "salaries", "departments")
    )


BEST_PAYING_DEPT_SQL = _COHORT_PAIRS + """
SELECT a.dept_no, d.dept_name, a.avg_salary AS payments
FROM avg_by_dept a JOIN departments d ON a.dept_no = d.dept_no
ORDER BY payments DESC, a.dept_no LIMIT 1
"""


def staff_latest_salary(spark: SparkSession, base: str) -> DataFrame:
    """Each employee's latest salary record(s)."""
    return staff.latest_salaries(_t(spark, base, "salaries"))


LATEST_SALARY_SQL = """
SELECT * FROM salaries s WHERE s.to_date = (SELECT max(to_date) FROM salaries x WHERE x.emp_no = s.emp_no)
"""


def staff_senior_manager(spark: SparkSession, base: str) -> DataFrame:
    """Current memberships with their department's longest-serving current manager."""
    return staff.members_with_senior_manager(*_tables(spark, base, "employees", "dept_emp", "dept_manager"))


SENIOR_MANAGER_SQL = """
WITH senior AS (
  SELECT dept_no, emp_no AS manager_no FROM dept_manager WHERE to_date = DATE '9999-01-01'
  QUALIFY row_number() OVER (PARTITION BY dept_no ORDER BY from_date, emp_no) = 1
)
SELECT m.emp_no, m.dept_no, s.manager_no, e.last_name AS manager_last_name
FROM dept_emp m JOIN senior s ON s.dept_no = m.dept_no JOIN employees e ON e.emp_no = s.manager_no
WHERE m.to_date = DATE '9999-01-01'
"""


def staff_title_pay(spark: SparkSession, base: str) -> DataFrame:
    """People and highest current pay per department and title."""
    return staff.title_pay(*_tables(spark, base, "salaries", "dept_emp", "departments", "titles"))


TITLE_PAY_SQL = staff.TITLE_PAY.format(salaries="salaries", dept_emp="dept_emp", departments="departments", titles="titles")


def staff_tenure_years(spark: SparkSession, base: str) -> DataFrame:
    """Years of service at 2002-08-01."""
    return staff.tenure_years(_t(spark, base, "employees"))


TENURE_SQL = """
SELECT emp_no, hire_date, datediff('day', hire_date, DATE '2002-08-01') / 365.0 AS tenure_years FROM employees
"""


def staff_age_today(spark: SparkSession, base: str) -> DataFrame:
    """Run date and time with each employee's age on that date."""
    return staff.age_today(_t(spark, base, "employees"))


def staff_salary_history(spark: SparkSession, base: str) -> DataFrame:
    """Each employee's salary records as one ordered list."""
    return staff.salary_history(_t(spark, base, "salaries"))


SALARY_HISTORY_SQL = """
SELECT emp_no, count(*) AS n,
       list({'from_date': from_date, 'to_date': to_date, 'salary': salary} ORDER BY from_date, to_date, salary)
         AS history
FROM salaries GROUP BY emp_no
"""


def staff_dept_array_join(spark: SparkSession, base: str) -> DataFrame:
    """Departments matched to employees by membership in their department list."""
    return staff.dept_array_join(*_tables(spark, base, "employees", "dept_emp", "departments"))


DEPT_ARRAY_JOIN_SQL = """
SELECT DISTINCT e.emp_no, d.dept_no, d.dept_name
FROM employees e JOIN dept_emp de ON e.emp_no = de.emp_no JOIN departments d ON d.dept_no = de.dept_no
"""


def staff_dept_array_full_join(spark: SparkSession, base: str) -> DataFrame:
    """Full outer array-membership join of employees and departments."""
    return staff.dept_array_full_join(*_tables(spark, base, "employees", "dept_emp", "departments"))


DEPT_ARRAY_FULL_JOIN_SQL = DEPT_ARRAY_JOIN_SQL + """
UNION ALL
SELECT e.emp_no, NULL, NULL FROM employees e
WHERE NOT EXISTS (SELECT 1 FROM dept_emp de JOIN departments d ON d.dept_no = de.dept_no WHERE de.emp_no = e.emp_no)
UNION ALL
SELECT NULL, d.dept_no, d.dept_name FROM departments d
WHERE NOT EXISTS (SELECT 1 FROM dept_emp de JOIN employees e ON e.emp_no = de.emp_no WHERE de.dept_no = d.dept_no)
"""


def staff_dept_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Current memberships and departments as nested record pairs."""
    return staff.current_dept_pairs(*_tables(spark, base, "dept_emp", "departments"))


DEPT_PAIRS_SQL = """
SELECT {'emp_no': de.emp_no, 'dept_no': de.dept_no, 'from_date': de.from_date, 'to_date': de.to_date} AS member,
       CASE WHEN d.dept_no IS NOT NULL THEN {'dept_no': d.dept_no, 'dept_name': d.dept_name} END AS department
FROM dept_emp de LEFT JOIN departments d ON de.dept_no = d.dept_no
WHERE de.to_date = DATE '9999-01-01'
"""


def staff_dept_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Current head count per department, from either side."""
    return staff.dept_coverage(*_tables(spark, base, "dept_emp", "departments"))


DEPT_COVERAGE_SQL = """
SELECT coalesce(c.dept_no, d.dept_no) AS dept_no, d.dept_name, coalesce(c.headcount, 0) AS headcount
FROM (SELECT dept_no, count(*) AS headcount FROM dept_emp WHERE to_date = DATE '9999-01-01' GROUP BY dept_no) c
FULL OUTER JOIN departments d ON c.dept_no = d.dept_no
"""


def dept_title_grid(spark: SparkSession, base: str) -> DataFrame:
    """Head count for every department and current title."""
    return staff.dept_title_grid(*_tables(spark, base, "departments", "titles", "dept_emp"))


DEPT_TITLE_GRID_SQL = """
WITH cur_titles AS (SELECT emp_no, title FROM titles WHERE to_date = DATE '9999-01-01'),
names AS (SELECT DISTINCT title FROM cur_titles),
counts AS (
  SELECT de.dept_no, t.title, count(DISTINCT de.emp_no) AS headcount
  FROM dept_emp de JOIN cur_titles t ON de.emp_no = t.emp_no
  WHERE de.to_date = DATE '9999-01-01' GROUP BY 1, 2)
SELECT d.dept_no, d.dept_name, n.title, coalesce(c.headcount, 0) AS headcount
FROM departments d CROSS JOIN names n
LEFT JOIN counts c ON c.dept_no = d.dept_no AND c.title = n.title
"""


def staff_name_cleanup(spark: SparkSession, base: str) -> DataFrame:
    """Employee names in consistent case and spacing."""
    return staff.clean_names(_t(spark, base, "employees"))


NAME_CLEANUP_SQL = """
WITH c AS (
  SELECT emp_no,
    array_to_string(list_transform(string_split(lower(trim(first_name)), ' '),
                                   lambda w: upper(w[1:1]) || w[2:]), ' ') AS first_name,
    array_to_string(list_transform(string_split(lower(trim(last_name)), ' '),
                                   lambda w: upper(w[1:1]) || w[2:]), ' ') AS last_name
  FROM employees)
SELECT emp_no, first_name, last_name, upper(first_name || ' ' || last_name) AS full_name_upper FROM c
"""


def staff_probation_end(spark: SparkSession, base: str) -> DataFrame:
    """Probation end and notice dates per salary record."""
    return staff.probation_and_notice(*_tables(spark, base, "employees", "salaries"))


PROBATION_SQL = """
SELECT s.emp_no, e.hire_date, CAST(e.hire_date + INTERVAL 90 DAY AS DATE) AS probation_end, s.to_date,
       CAST(s.to_date - INTERVAL 30 DAY AS DATE) AS notice_date
FROM salaries s JOIN employees e ON s.emp_no = e.emp_no
"""


def staff_head_of_line(spark: SparkSession, base: str) -> DataFrame:
    """The first twenty employee records, in no particular order."""
    return _t(spark, base, "employees").limit(20)


def staff_paid_above_manager(spark: SparkSession, base: str) -> DataFrame:
    """Employees who earn more than the head of their department, each beside that head."""
    return staff.paid_above_head(*_tables(spark, base, "employees", "dept_emp", "dept_manager", "salaries"))


PAID_ABOVE_HEAD_SQL = """
WITH pay AS (SELECT emp_no, arg_max(salary, from_date) AS salary FROM salaries WHERE to_date = DATE '9999-01-01' GROUP BY emp_no),
people AS (SELECT e.emp_no, first_name, last_name, salary FROM employees e JOIN pay USING (emp_no)),
heads AS (
  SELECT dept_no, emp_no FROM dept_manager WHERE to_date = DATE '9999-01-01'
  QUALIFY row_number() OVER (PARTITION BY dept_no ORDER BY from_date, emp_no) = 1
)
SELECT d.dept_no, p.*, h.emp_no AS manager_no, m.first_name AS manager_first_name, m.last_name AS manager_last_name, m.salary AS manager_salary
FROM dept_emp d JOIN people p ON p.emp_no = d.emp_no JOIN heads h ON h.dept_no = d.dept_no JOIN people m ON m.emp_no = h.emp_no
WHERE d.to_date = DATE '9999-01-01' AND p.salary > m.salary
"""


def staff_managers_from_within(spark: SparkSession, base: str) -> DataFrame:
    """For each manager, the departments they led and also belonged to as staff."""
    return staff.managers_from_within(*_tables(spark, base, "dept_manager", "dept_emp"))


MANAGERS_FROM_WITHIN_SQL = """
WITH led AS (SELECT emp_no, list_sort(list(DISTINCT dept_no)) AS led FROM dept_manager GROUP BY emp_no),
staffed AS (SELECT emp_no, list_sort(list(DISTINCT dept_no)) AS member_of FROM dept_emp GROUP BY emp_no)
SELECT emp_no, led, coalesce(member_of, []) AS member_of, list_sort(list_intersect(led, coalesce(member_of, []))) AS from_within
FROM led LEFT JOIN staffed USING (emp_no)
"""
