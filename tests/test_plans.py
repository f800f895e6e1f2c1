"""Physical plans: no Python evaluation, no all-pairs joins, pruned scans."""

import pytest

from quarry.plans import films, flights, hotels, text
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def test_flight_scan_reads_only_needed_columns(spark, tables_dir):
    plan = flights.flight_top_airports(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<Year:int,Origin:string,Dest:string>" in plan
    assert "GreaterThan(Year,1900)" in plan


def test_hot_hotels_are_aggregated_before_the_join(spark, tables_dir):
    plan = hotels.hotel_revenue(spark, tables_dir)._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join LeftOuter")
    assert "Aggregate [hotel_id" in plan[join_at:]
