"""Staff analyses over ``employees`` (id, nom, prenom, depno, ville, salaire) and
``departments`` (depno, depname).

Repeated employee rows count each time; null and unknown department numbers
form groups of their own where a query groups by department.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.skew import salted_join
from quarry.plans.common import write_result
from quarry.sources.text import write_delimited
from quarry.tables import read_table

# First names searched for by default by emp_departments_with_names.
DEFAULT_FIRST_NAMES = ["Sophie", "Marie", "Claire", "Anne", "Julie", "Emma", "Chloé", "Léa",
                       "Camille", "Manon"]


def average_salary(emp: DataFrame) -> DataFrame:
    """Mean of the non-null salaries per department number."""
    return emp.groupBy("depno").agg(F.avg("salaire").cast("double").alias("avg_salary"))


def headcount(emp: DataFrame) -> DataFrame:
    """Rows with a non-null id per department number."""
    return emp.groupBy("depno").agg(F.count("id").alias("nb_emp"))


def with_department(emp: DataFrame, dept: DataFrame) -> DataFrame:
    """Employees with their department name; unknown or null departments drop."""
    return salted_join(emp, dept, "depno").select(
        "id", "nom", "prenom", F.col("depname").alias("departement"), "ville", "salaire"
    )


def high_earners(emp: DataFrame, above: float = 60000) -> DataFrame:
    """Employees paid strictly more than ``above``."""
    return emp.where(F.col("salaire") > F.lit(above))


def top_department(emp: DataFrame, dept: DataFrame) -> DataFrame:
    """The department with the highest mean salary, with its name.

    The best group is chosen first (null means last, ties to the smallest
    number) and only then matched to the departments, so an unknown best
    group gives no row.
    """
    best = average_salary(emp).orderBy(
        F.col("avg_salary").desc_nulls_last(), F.col("depno").asc_nulls_last()
    ).limit(1)
    return best.join(dept, "depno", "inner").select(
        F.col("depname").alias("departement"), F.col("avg_salary").alias("salaire_moyen")
    )


def empty_departments(emp: DataFrame, dept: DataFrame) -> DataFrame:
    """Departments no employee row belongs to."""
    staffed = emp.select("depno").distinct()
    return dept.join(staffed, "depno", "left_anti").select("depno", "depname")


def total_employees(emp: DataFrame) -> DataFrame:
    """One row: employee rows with a non-null id (0 on an empty table)."""
    return emp.agg(F.count("id").alias("total_employees"))


def in_city(emp: DataFrame, city: str = "Paris") -> DataFrame:
    """Employees whose city equals ``city`` exactly."""
    return emp.where(F.col("ville") == F.lit(city))


def payroll_by_city(emp: DataFrame) -> DataFrame:
    """Sum of the non-null salaries per city as written."""
    return emp.groupBy("ville").agg(F.sum("salaire").cast("double").alias("total_salary"))


def departments_with_names(emp: DataFrame, dept: DataFrame,
                           names: Sequence[str] = DEFAULT_FIRST_NAMES) -> DataFrame:
    """Departments employing anyone whose first name is in ``names`` (exact match)."""
    matching = emp.where(F.col("prenom").isin(list(names))).select("depno").distinct()
    return dept.join(matching, "depno", "left_semi").select(
        "depno", F.col("depname").alias("departement")
    )


# Jobs over the input tables -------------------------------------------------

def _emp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "employees")


def _dept(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "departments")


def emp_avg_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return average_salary(_emp(spark, tables_dir))


def emp_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return headcount(_emp(spark, tables_dir))


def emp_with_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_department(_emp(spark, tables_dir), _dept(spark, tables_dir))


def emp_high_earners(spark: SparkSession, tables_dir: str, above: float = 60000) -> DataFrame:
    return high_earners(_emp(spark, tables_dir), above)


def emp_top_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_department(_emp(spark, tables_dir), _dept(spark, tables_dir))


def emp_empty_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return empty_departments(_emp(spark, tables_dir), _dept(spark, tables_dir))


def emp_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return total_employees(_emp(spark, tables_dir))


def emp_in_city(spark: SparkSession, tables_dir: str, city: str = "Paris") -> DataFrame:
    return in_city(_emp(spark, tables_dir), city)


def emp_payroll_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payroll_by_city(_emp(spark, tables_dir))


def emp_departments_with_names(spark: SparkSession, tables_dir: str,
                               names: Sequence[str] = DEFAULT_FIRST_NAMES,
                               output: str | None = None) -> DataFrame:
    """Matching departments, also written as ``depno,departement`` lines to ``output``."""
    result = departments_with_names(_emp(spark, tables_dir), _dept(spark, tables_dir), names)
    return write_result(result, "emp_departments_with_names", write_delimited, output)


# SQL statements of the same results, for checking --------------------------

EMP_AVG_SALARY_SQL = "SELECT depno, avg(salaire) AS avg_salary FROM employees GROUP BY depno"
EMP_HEADCOUNT_SQL = "SELECT depno, count(id) AS nb_emp FROM employees GROUP BY depno"
EMP_WITH_DEPARTMENT_SQL = """
SELECT e.id, e.nom, e.prenom, d.depname AS departement, e.ville, e.salaire
FROM employees e JOIN departments d ON e.depno = d.depno"""
EMP_HIGH_EARNERS_SQL = "SELECT * FROM employees WHERE salaire > 60000"
EMP_TOP_DEPARTMENT_SQL = """
WITH best AS (
  SELECT depno, avg(salaire) AS a FROM employees GROUP BY depno
  ORDER BY a DESC NULLS LAST, depno ASC NULLS LAST LIMIT 1)
SELECT d.depname AS departement, best.a AS salaire_moyen FROM best JOIN departments d USING (depno)"""
EMP_EMPTY_DEPARTMENTS_SQL = """
SELECT depno, depname FROM departments d
WHERE NOT EXISTS (SELECT 1 FROM employees e WHERE e.depno = d.depno)"""
EMP_TOTAL_SQL = "SELECT count(id) AS total_employees FROM employees"
EMP_IN_CITY_SQL = "SELECT * FROM employees WHERE ville = 'Paris'"
EMP_PAYROLL_BY_CITY_SQL = "SELECT ville, sum(salaire) AS total_salary FROM employees GROUP BY ville"
EMP_DEPARTMENTS_WITH_NAMES_SQL = """
SELECT depno, depname AS departement FROM departments d
WHERE depno IN (SELECT depno FROM employees WHERE prenom IN
  ('Sophie', 'Marie', 'Claire', 'Anne', 'Julie', 'Emma', 'Chloé', 'Léa', 'Camille', 'Manon'))"""
