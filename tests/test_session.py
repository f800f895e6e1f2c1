from quarry import session


def test_one_call_removes_what_a_run_wrote(spark, scratch, monkeypatch):
    monkeypatch.setattr(session, "RUN", "run-of-this-test")
    kept = f"{scratch}/kept"
    spark.range(3).write.parquet(kept)
    stage = session.materialize(spark.range(5))
    assert stage.count() == 5
    (written,) = {f.rsplit("/", 1)[0] for f in stage.inputFiles()}
    path = spark._jvm.org.apache.hadoop.fs.Path(written)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    assert files.exists(path)
    session.remove_run_files(spark)
    assert not files.exists(path)
    assert spark.read.parquet(kept).count() == 3
