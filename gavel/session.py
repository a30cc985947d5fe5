"""Spark session settings and the shared working folder of a job."""

from __future__ import annotations

import gc
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: runtime re-planning with skew handling,
# UTC timestamps and Arrow transfer for the few pandas steps.
JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # The per-listing aggregation produces about ninety columns; above the
    # default of 100 fields Spark would leave it out of generated code.
    "spark.sql.codegen.maxFields": "400",
}


def build_session(app_name: str = "gavel", master: str | None = None, **extra: str) -> SparkSession:
    """Create or get a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_SETTINGS, **extra}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_settings(spark)
    return spark


def apply_job_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings of JOB_SETTINGS to an existing session."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name reliable shared storage.  Only a local
    session without the setting gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="gavel-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A path under the checkpoint folder; ``fresh`` appends a unique run id."""
    root = checkpoint_root(spark).rstrip("/")
    segments = [root, "gavel", *parts]
    if fresh:
        segments.append(uuid.uuid4().hex)
    return "/".join(segments)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps then read only the columns they need, and a lost executor costs
    no recomputation.
    """
    path = work_path(df.sparkSession, name, fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_broadcasts(spark: SparkSession) -> None:
    """Let the executors drop what was broadcast for plans that nothing refers to any more.

    Spark removes such data only once the driver collects its garbage, which a driver with
    memory to spare puts off for long while the executors fill up.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
