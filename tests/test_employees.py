import pytest

from quarry.plans import employees as E
from tests.support import check_against_sql, duck

CASES = [
    (E.emp_avg_salary, E.EMP_AVG_SALARY_SQL),
    (E.emp_headcount, E.EMP_HEADCOUNT_SQL),
    (E.emp_with_department, E.EMP_WITH_DEPARTMENT_SQL),
    (E.emp_high_earners, E.EMP_HIGH_EARNERS_SQL),
    (E.emp_top_department, E.EMP_TOP_DEPARTMENT_SQL),
    (E.emp_empty_departments, E.EMP_EMPTY_DEPARTMENTS_SQL),
    (E.emp_total, E.EMP_TOTAL_SQL),
    (E.emp_in_city, E.EMP_IN_CITY_SQL),
    (E.emp_payroll_by_city, E.EMP_PAYROLL_BY_CITY_SQL),
    (E.emp_departments_with_names, E.EMP_DEPARTMENTS_WITH_NAMES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables_dir, job, sql):
    check_against_sql(job(spark, tables_dir), duck(tables_dir), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_tables_dir, job, sql):
    check_against_sql(job(spark, odd_tables_dir), duck(odd_tables_dir), sql)


def test_rules_on_invented_rows(spark):
    emp = spark.createDataFrame(
        [(1, "A", "Léa", 10, "Paris", 60000.0), (1, "A", "Léa", 10, "Paris", 60000.0),
         (2, "B", "lea", 20, "paris", None), (3, "C", "Marie", None, "Paris ", 70000.0),
         (None, "D", "X", 99, None, 100000.0)],
        "id long, nom string, prenom string, depno int, ville string, salaire double",
    )
    dept = spark.createDataFrame([(10, "Ten"), (20, "Twenty"), (30, "Thirty")],
                                 "depno int, depname string")
    assert sorted(E.in_city(emp).select("id").collect()) == [(1,), (1,)]
    assert E.high_earners(emp).count() == 2
    assert {tuple(r) for r in E.headcount(emp).collect()} == {(10, 2), (20, 1), (None, 1), (99, 0)}
    assert E.total_employees(emp).collect()[0][0] == 4
    assert E.total_employees(emp.limit(0)).collect()[0][0] == 0
    assert [r.depno for r in E.empty_departments(emp, dept).collect()] == [30]
    # The best mean belongs to unknown department 99, so no row comes back.
    assert E.top_department(emp, dept).count() == 0
    assert [r.depno for r in E.departments_with_names(emp, dept).collect()] == [10]
