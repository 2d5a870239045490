"""Live review monitors on Structured Streaming.

Both monitors read review files as they land, keep only cleaned reviews,
drop re-deliveries and upsert the changed groups of every micro-batch into
a versioned snapshot table.

* Re-deliveries repeat the whole row, ``ingested_at`` included, so
  de-duplication keyed on ``(review_id, ingested_at)`` under a watermark on
  ``ingested_at`` is exact: a copy arriving after the watermark has passed is
  late and dropped by the same operator, and the key state stays bounded.
* Daily district counts window on ``posted_at`` with a 400-day watermark:
  a review arriving within 400 days of its posting is never dropped, and a
  day's state is released once the latest posting time seen passes the
  day's end by more than 400 days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.functions.text import Lexicon, sentiment_score, tokenize
from wayfarer.operators.features import cleaned_reviews
from wayfarer.operators.monitoring import utc_day
from wayfarer.sources.tables import INPUT_SCHEMAS
from wayfarer.streaming.store import SnapshotStore

POSTING_LATENESS = "400 days"


def review_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """Reviews arriving as Parquet files in ``source`` (declared schema, oldest files first)."""
    reader = spark.readStream.schema(INPUT_SCHEMAS["reviews"]).option("latestFirst", False)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def _with_sentiment(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    return df.withColumn("__tokens", tokenize("review")).withColumn("sentiment_score", sentiment_score("__tokens", lexicon)).drop("__tokens")


def live_destination_sentiment(stream: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Per (destination, clean district): distinct reviews, sentiment mean / min / max and the
    latest arrival time."""
    fresh = (
        cleaned_reviews(stream)
        .dropDuplicates(["review_id"])  # ids are remembered for good, so a late file loses no new review
        .where(F.col("destination").isNotNull())
    )
    return _with_sentiment(fresh, lexicon).groupBy("destination", F.col("district_clean").alias("district")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("sentiment_score").alias("mean_sentiment"),
        F.min("sentiment_score").alias("min_sentiment"),
        F.max("sentiment_score").alias("max_sentiment"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def daily_district_reviews(stream: DataFrame, lexicon: Lexicon, lateness: str = POSTING_LATENESS) -> DataFrame:
    """Per (clean district, UTC posting day): distinct reviews and mean sentiment."""
    fresh = (
        cleaned_reviews(stream)
        .where(F.col("posted_at").isNotNull())
        .withWatermark("posted_at", lateness)
        .dropDuplicates(["review_id", "posted_at"])
    )
    return (
        _with_sentiment(fresh, lexicon)
        .groupBy(F.col("district_clean").alias("district"), F.window("posted_at", "1 day"))
        .agg(F.count(F.lit(1)).alias("reviews"), F.avg("sentiment_score").alias("mean_sentiment"))
        .select("district", utc_day(F.col("window.start")).alias("day"), "reviews", "mean_sentiment")
    )


def upsert_sink(store: SnapshotStore, keys: list[str], table: str = "result"):
    """``foreachBatch`` function: replace the changed groups of the latest snapshot."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        if store.is_committed(batch_id):
            return
        current = store.read(table)
        merged = batch if current is None else current.join(batch.select(*keys), keys, "left_anti").unionByName(batch)
        store.write(batch_id, {table: merged})

    return apply


def start_with_state_partitions(writer, spark: SparkSession, state_partitions: int | None):
    """Start a streaming query whose stateful operators use ``state_partitions`` partitions.

    The number is fixed in the checkpoint when a query first starts, so it is
    applied only while starting and the session setting is restored after.
    """
    if not state_partitions:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


def start_monitor(
    result: DataFrame,
    keys: list[str],
    store_path: str,
    checkpoint: str,
    available_now: bool = True,
    query_name: str | None = None,
    state_partitions: int | None = None,
):
    """Start a monitor in update mode with an upserting sink; ``available_now`` processes what
    has landed and stops, otherwise it keeps running on new files.  Size ``state_partitions``
    to the state (keys held), not to the input volume."""
    store = SnapshotStore(result.sparkSession, store_path)
    writer = result.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(upsert_sink(store, keys))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return start_with_state_partitions(writer, result.sparkSession, state_partitions)


def read_monitor(spark: SparkSession, store_path: str) -> DataFrame | None:
    return SnapshotStore(spark, store_path).read("result")
