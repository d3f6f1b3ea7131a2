"""Streaming load: pick up newly landed feed files and append only unseen sales.

The feed lands one JSON document per response, ``{"data": [record, ...]}``, in folders that name the
request and, if the fetcher knows it, the arrival (see :func:`raw_feed.landed_texts`). Files are read
as strictly as in the batch loads.

Each micro-batch runs the same :func:`load_batch` as the batch loads, so records are typed,
checked, deduplicated first-wins and appended. There is no watermark: the publisher revises
history, and a lateness limit would drop those rows. The stored sales are the deduplication
state, which makes a replayed micro-batch (after a failure or restart) append nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelytics.operators import raw_feed
from parcelytics.plans.loading import load_batch
from parcelytics.sources.store import TableStore

def landed_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of the records of landed response files, oldest files first."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return raw_feed.as_landed(raw_feed.parsed_files(raw_feed.landed_texts(reader, landing_dir)))


def start_stream_ingest(
    store: TableStore,
    landing_dir: str,
    checkpoint_dir: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the load stream; progress is checkpointed so a restart resumes where it stopped."""
    checkpoint_dir = checkpoint_dir or f"{store.warehouse}/_checkpoints/stream_ingest"

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        load_batch(store, batch, f"stream-batch-{batch_id:09d}", provenance=True)

    writer = (
        landed_stream(store.spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(ingest_batch)
        .option("checkpointLocation", checkpoint_dir)
        .queryName("parcelytics_stream_ingest")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


STREAMED_COLUMNS = (
    "source_hash", "response_id", "record_pos", "prefecture_code", "municipality_code",
    "transaction_year", "transaction_quarter", "trade_price", "unit_price",
)


def streamed_sales(store: TableStore) -> DataFrame:
    """Sales the stream appended, each with the landed record it came from."""
    spark = store.spark
    prov = spark.createDataFrame([], "source_hash string, response_id long, record_pos int")
    if store.keyed_paths("provenance"):
        prov = spark.read.schema(prov.schema).parquet(*store.keyed_paths("provenance"))
    appended = store.read("transactions").limit(0)
    if store.append_paths("transactions"):
        appended = store.read_appends("transactions", store.append_paths("transactions"))
    return appended.join(prov, "source_hash", "inner").select(
        *STREAMED_COLUMNS[:-2],
        F.col("trade_price").cast("long").alias("trade_price"),
        F.col("unit_price").cast("long").alias("unit_price"),
    )
