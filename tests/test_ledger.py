"""The records in these tests are made up."""

import os
import random

from quarry.streaming import ledger
from quarry.streaming.ledger import remember, unseen

COLUMNS = "topic string, partition_id int, stream_offset long"


def test_every_record_is_new_once(spark, scratch, monkeypatch):
    monkeypatch.setattr(ledger, "MERGED", 3)
    rnd, known = random.Random(6), set()
    for batch in range(8):
        rows = [("t", rnd.randrange(2), rnd.choice([rnd.randrange(40), 32_767, 32_768, 10**9])) for _ in range(25)]
        new = unseen(spark.createDataFrame(rows, COLUMNS), scratch, batch)
        got = [tuple(r) for r in new.collect()]
        assert len(got) == len(set(got)) and set(got) == set(rows) - known
        if batch == 4:
            # The batch is cut off after it has noted its records, and runs again.
            remember(new, scratch, batch)
            assert {tuple(r) for r in unseen(spark.createDataFrame(rows, COLUMNS), scratch, batch).collect()} == set(got)
        remember(spark.createDataFrame(got, COLUMNS), scratch, batch)
        known |= set(rows)


def test_a_bit_for_each_record(spark, scratch):
    records = spark.range(2_000_000).selectExpr("'t' as topic", "0 as partition_id", "id as stream_offset")
    remember(records, scratch, 0)
    size = sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(scratch) for f in files)
    assert size < 2_000_000 / 8
    assert unseen(records, scratch, 1).count() == 0
