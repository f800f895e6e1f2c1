import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from quarry.operators import warehouse as W
from quarry.plans import hotels as H
from quarry.session import new_folder, run_token


def _db(spark):
    name = f"wh_{run_token()}"
    W.create_database(spark, name, new_folder(spark, name))
    return name


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_partition_overwrite_replaces_only_present_cities(spark):
    db = _db(spark)
    table = f"{db}.hotels_partitioned"
    first = spark.createDataFrame([(1, "A", 3, "Paris"), (2, "B", 4, "Lyon"), (3, "C", 2, None),
                                   (5, "E", 2, ""), (6, "F", 2, "\x01")],
                                  "hotel_id long, nom string, etoiles int, ville string")
    W.overwrite_partitions(first, table, "ville")
    second = spark.createDataFrame([(4, "D", 5, "Paris")],
                                   "hotel_id long, nom string, etoiles int, ville string")
    got = W.overwrite_partitions(second, table, "ville")
    rows = sorted((r.hotel_id, r.ville) for r in got.collect())
    assert rows == [(2, "Lyon"), (3, None), (4, "Paris"), (5, ""), (6, "\x01")]
    again = W.overwrite_partitions(second, table, "ville")
    assert sorted((r.hotel_id, r.ville) for r in again.collect()) == rows
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"
    pruned = got.where(F.col("ville") == "Lyon")
    assert [r.hotel_id for r in pruned.collect()] == [2]
    plan = _plan(pruned)
    assert "PartitionFilters: [CASE WHEN" in plan or "PartitionFilters: [(CASE WHEN" in plan


def test_bucketed_table_groups_without_exchange(spark, tables_dir):
    db = _db(spark)
    r = spark.read.parquet(f"{tables_dir}/reservations.parquet")
    table = H.load_bucketed_reservations(r, db)
    assert table.count() == r.count()
    grouped = table.groupBy("client_id").agg(F.count(F.lit(1)))
    plan = grouped._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(client_id" not in plan
    assert table.count() == H.load_bucketed_reservations(r, db).count()


def test_upsert_is_idempotent_and_keyed(spark):
    db = _db(spark)
    root = new_folder(spark, "keyed")
    schema = "reservation_id long, client_id long, hotel_id long, date_debut date, " \
             "date_fin date, prix_total decimal(10,2)"
    d = dt.date(2023, 1, 1)
    b1 = spark.createDataFrame([(1, 10, 100, d, d, Decimal("1.00")), (2, 20, 200, d, None, None),
                                (2, 20, 200, d, None, None)], schema)
    b2 = spark.createDataFrame([(2, 21, 201, d, d, Decimal("2.00")), (3, None, 300, d, d, None)], schema)
    table = f"{db}.keyed"
    got = sorted(tuple(r) for r in H.upsert_reservations(spark, [b1, b2], table, root).collect())
    again = sorted(tuple(r) for r in H.upsert_reservations(spark, [b2], table, root).collect())
    assert got == again
    assert [r[0] for r in got] == [1, 2, 3]
    assert got[1][1] == 21
    stored = spark.table(table)
    assert stored.select("_bucket").distinct().count() <= 3
    files = set(stored.inputFiles())
    H.upsert_reservations(spark, [b1.where("reservation_id = 1"), b2], table, root)
    assert set(spark.table(table).inputFiles()) == files
    b3 = spark.createDataFrame([(4, 1, 1, d, d, None), (None, 1, 1, d, d, None)], schema)
    assert H.upsert_reservations(spark, [b3, b3], table, root).count() == 5
    assert set(spark.table(table).inputFiles()) > files
    plan = stored.where(F.col("_bucket") == 1)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan


def test_upsert_keeps_bookings_without_a_start_date(spark, tmp_path):
    d = dt.date(2023, 1, 1)
    rows = [(1, 10, 100, d, d, Decimal("1.00")), (2, 20, 200, None, d, Decimal("2.00")), (3, 30, 300, None, None, None)]
    spark.createDataFrame(rows, "reservation_id long, client_id long, hotel_id long, date_debut date, date_fin date, "
                                "prix_total decimal(10,2)").write.parquet(f"{tmp_path}/reservations.parquet")
    assert sorted(tuple(r) for r in H.reservations_upsert(spark, str(tmp_path)).collect()) == rows


def test_warehouse_files_append_twice_doubles(spark, scratch):
    db = f"hb_{run_token()}"
    loc = new_folder(spark, db)
    with open(f"{scratch}/clients.txt", "w") as f:
        f.write("1,Adam Noé,j@example.org,0612345678\n2,Martin Anne,,\n")
    with open(f"{scratch}/hotels.txt", "w") as f:
        f.write("10,Grand,Paris,5\n11,Petit,,\n")
    with open(f"{scratch}/res.txt", "w") as f:
        f.write("100,1,10,2023-01-01,2023-01-03,120.50\n101,2,11,2023-02-01,,\n")
    paths = [f"{scratch}/clients.txt", f"{scratch}/hotels.txt", f"{scratch}/res.txt"]
    counts = {r.table_name: r.n_rows for r in H.load_warehouse_files(spark, db, loc, *paths).collect()}
    assert counts == {"clients": 2, "hotels": 2, "reservations": 2}
    counts = {r.table_name: r.n_rows for r in H.load_warehouse_files(spark, db, loc, *paths).collect()}
    assert counts == {"clients": 4, "hotels": 4, "reservations": 4}
    c = {r.client_id: r for r in spark.table(f"{db}.clients").collect()}
    assert c[1].telephone == "0612345678" and c[2].email is None
    res = {r.reservation_id: r for r in spark.table(f"{db}.reservations").collect()}
    assert res[100].prix_total == Decimal("120.50") and res[101].date_fin is None
    assert W.list_tables(spark, db) == ["clients", "hotels", "reservations"]
    W.drop_database(spark, db)
    assert not spark.catalog.databaseExists(db)
