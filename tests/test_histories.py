"""Route changes, connections, occupancy, word index and sales history against their statements."""

import pytest

from quarry.plans import connections, flights, hotels, sales, text
from tests.support import check_against_sql, duck

CASES = [
    (flights.flight_network_changes, flights.FLIGHT_NETWORK_CHANGES_SQL),
    (connections.flight_one_stop_connections, connections.FLIGHT_ONE_STOP_CONNECTIONS_SQL),
    (hotels.hotel_occupancy_by_city_month, hotels.HOTEL_OCCUPANCY_BY_CITY_MONTH_SQL),
    (text.text_search_index, text.TEXT_SEARCH_INDEX_SQL),
    (sales.sales_history, sales.SALES_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables_dir, odd_tables_dir, job, sql):
    for folder in (tables_dir, odd_tables_dir):
        assert check_against_sql(job(spark, folder), duck(folder), sql)
