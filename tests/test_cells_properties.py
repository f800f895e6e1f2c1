from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.operators.cells import current_cells, lookup, merge_writes

SCHEMA = "row_key string, family string, qualifier string, cell_value binary, version long"

writes_strategy = st.lists(
    st.tuples(st.sampled_from(["r1", "r2", "r3"]), st.sampled_from(["cf", "meta"]),
              st.sampled_from(["price", "town"]),
              st.binary(min_size=0, max_size=3).map(lambda b: bytes(x % 128 for x in b)),
              st.integers(min_value=0, max_value=3)),
    min_size=1, max_size=25)


def _brute_force(writes):
    best = {}
    for row_key, family, qualifier, value, version in writes:
        cell = (row_key, family, qualifier)
        if cell not in best or (version, value) > best[cell]:
            best[cell] = (version, value)
    return {cell: (v.decode("utf-8"), ver) for cell, (ver, v) in best.items()}


def _as_dict(df):
    return {(r.row_key, r.family, r.qualifier): (r.cell_value, r.version) for r in df.collect()}


@settings(max_examples=25, deadline=None)
@given(writes_strategy, st.randoms())
def test_upsert_matches_brute_force_in_any_order(spark, writes, rnd):
    shuffled = list(writes)
    rnd.shuffle(shuffled)
    df = spark.createDataFrame(shuffled, SCHEMA)
    assert _as_dict(current_cells(df)) == _brute_force(writes)


@settings(max_examples=15, deadline=None)
@given(writes_strategy, st.data())
def test_reapplying_any_subset_changes_nothing(spark, writes, data):
    subset = data.draw(st.lists(st.sampled_from(writes), max_size=len(writes)))
    base = spark.createDataFrame(writes, SCHEMA)
    again = merge_writes(base, spark.createDataFrame(subset, SCHEMA)) if subset else current_cells(base)
    assert _as_dict(again) == _as_dict(current_cells(base))
    keys = {r.row_key: r.cell_value for r in lookup(base, "cf", "price").collect()}
    want = _brute_force(writes)
    for row_key in {w[0] for w in writes}:
        cell = want.get((row_key, "cf", "price"))
        assert keys[row_key] == (cell[0] if cell else None)


def test_replace_cells_table_twice_leaves_same_cells(spark):
    import pytest

    from quarry.operators.cells import replace_cells_table, rows_to_cells
    from quarry.session import new_folder, run_token

    # Made-up staff rows; the second row repeats the first whole.
    staff = spark.createDataFrame(
        [(1, "Roy", "Ana", 10, 61000.5), (1, "Roy", "Ana", 10, 61000.5), (2, None, "Bo", None, 0.0)],
        "id long, nom string, prenom string, depno int, salaire double")
    families = {"PersonalData": ["nom", "prenom"], "ProfessionalData": ["depno", "salaire"]}
    cells = rows_to_cells(staff, "id", families, 7)
    db = f"cells_{run_token()}"
    loc = new_folder(spark, db)
    spark.sql(f"CREATE DATABASE {db} LOCATION '{loc}'")
    first = sorted(tuple(r) for r in replace_cells_table(
        spark, cells, f"{db}.staff", list(families), f"{loc}/staff").collect())
    second = sorted(tuple(r) for r in replace_cells_table(
        spark, cells, f"{db}.staff", list(families), f"{loc}/staff").collect())
    assert first == second
    assert len(first) == 6
    bad = cells.withColumn("family", F.lit("Other"))
    with pytest.raises(Exception, match="undeclared family"):
        replace_cells_table(spark, bad, f"{db}.other", list(families), f"{loc}/other")
