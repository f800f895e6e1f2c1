import pytest

from quarry.plans import hotels as H
from tests.support import check_against_sql, duck

CASES = [
    (H.hotel_list_clients, H.HOTEL_LIST_CLIENTS_SQL, False),
    (H.hotel_in_city, H.HOTEL_IN_CITY_SQL, False),
    (H.hotel_stays_by_city_month, H.HOTEL_STAYS_BY_CITY_MONTH_SQL, False),
    (H.hotel_partitioned_load, H.HOTEL_PARTITIONED_LOAD_SQL, False),
    (H.hotel_bucketed_load, H.HOTEL_BUCKETED_LOAD_SQL, False),
    (H.hotel_load_audit, H.HOTEL_LOAD_AUDIT_SQL, False),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=IDS)
def test_matches_sql(spark, tables_dir, job, sql, ordered):
    check_against_sql(job(spark, tables_dir), duck(tables_dir), sql, ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_tables_dir, job, sql, ordered):
    check_against_sql(job(spark, odd_tables_dir), duck(odd_tables_dir), sql, ordered=ordered)
