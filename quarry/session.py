"""Session helpers: where jobs keep their outputs and checkpoints.

Jobs never invent machine-local folders on a cluster.  Every folder a job
creates lives under the shared checkpoint folder the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session without that setting
gets a private temporary folder, which is what tests and notebooks use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Folder that holds everything this process writes under the shared root.
RUN = f"run-{uuid.uuid4().hex}"


_local_root: list[str] = []


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session runs in local mode, one temporary folder per process is used; on
    a cluster an unset value is an error, because a folder local to the
    driver is invisible to executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not spark.conf.get("spark.master", "").startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} must name a folder shared by all executors"
            )
        if not _local_root:
            _local_root.append(tempfile.mkdtemp(prefix="quarry-"))
        root = _local_root[0]
    return root.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A folder path under the shared root that no earlier run has used."""
    return f"{shared_root(spark)}/quarry/{RUN}/{label}-{uuid.uuid4().hex[:12]}"


def remove_run_files(spark: SparkSession) -> None:
    """Delete all stages, tables and outputs that this process wrote to new folders.

    Call it when their results have been read or stored elsewhere: DataFrames
    and tables that jobs returned read these files.  Folders that a caller
    named stay.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{shared_root(spark)}/quarry/{RUN}")
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def run_token() -> str:
    """Short unique token for names (databases, queries) scoped to one run."""
    return uuid.uuid4().hex[:10]


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Compute ``df`` once into a Parquet table under the shared folder and read it back.

    This cuts the lineage: later steps, and a retry after an executor is
    lost, read the written files instead of recomputing the plan.  Unlike
    an eager ``checkpoint()`` of an uncached plan, the plan runs once, the
    files are compressed, and the planner sees their real size.
    """
    spark = df.sparkSession
    path = new_folder(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class session_conf:
    """Context manager that sets session settings and restores them after."""

    def __init__(self, spark: SparkSession, settings: dict[str, str]):
        self.spark = spark
        self.settings = dict(settings)
        self.saved: dict[str, str | None] = {}

    def __enter__(self):
        for key, value in self.settings.items():
            self.saved[key] = self.spark.conf.get(key, None)
            self.spark.conf.set(key, value)
        return self

    def __exit__(self, *exc):
        for key, value in self.saved.items():
            if value is None:
                self.spark.conf.unset(key)
            else:
                self.spark.conf.set(key, value)
        return False
