"""The cutoff-day counter snapshot, maintained from the counter feed read as a stream.

The stream keeps, per listing, the largest value of each counter seen on the
cutoff day.  State and progress live in the checkpoint location (RocksDB state
store by default, so state larger than memory spills to local disk and is
snapshotted to the checkpoint), and a restart resumes where the last committed
batch ended.  Each micro-batch merges the listings it changed into a table
partitioned by auction, rewriting only the auctions in the batch.  The merge
takes maxima, so a batch replayed after a failure changes nothing, and late
and repeated rows give the same final table whatever their arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gavel import config
from gavel.sources.schemas import KPI_DAILY
from gavel.sources.sinks import AuctionPartitionedTable

LISTING = ["auction_id", "plate"]


def snapshot_stream(spark: SparkSession, source: str, cutoff_day: int, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running per-listing maxima of the counters on the cutoff day, over a folder of Parquet deliveries."""
    config.check_cutoff(cutoff_day)
    reader = spark.readStream.schema(KPI_DAILY).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.load(source)
    return rows.filter(F.col("day") == cutoff_day).groupBy(*LISTING).agg(
        *[F.max(c).alias(c) for c in config.SNAPSHOT_ORDER]
    )


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _max_merge(df: DataFrame) -> DataFrame:
    return df.groupBy(*LISTING).agg(*[F.max(c).alias(c) for c in config.SNAPSHOT_ORDER])


def _upsert_batch(table: AuctionPartitionedTable):
    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # the merge reads it several times, and each read would rerun the stateful plan
        table.merge(batch, _max_merge)
        batch.unpersist()

    return apply


def run_snapshot_stream(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    cutoff_day: int = config.DEFAULT_CUTOFF_DAY,
    max_files_per_trigger: int | None = None,
    continuous: bool = False,
    state_store: str | None = ROCKSDB,
) -> StreamingQuery:
    """Start the stream; with ``continuous`` off it processes what is available and stops.

    A checkpoint must always be resumed with the state store it was made with.
    """
    if state_store:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", state_store)
    table = AuctionPartitionedTable(spark, table_path)
    writer = (
        snapshot_stream(spark, source, cutoff_day, max_files_per_trigger)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_upsert_batch(table))
    )
    writer = writer.trigger(processingTime="1 minute") if continuous else writer.trigger(availableNow=True)
    return writer.start()


def current_snapshot(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The snapshot table as of the last committed batch."""
    df = AuctionPartitionedTable(spark, table_path).read()
    return None if df is None else df.select(*LISTING, *config.SNAPSHOT_ORDER)
