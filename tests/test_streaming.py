"""Streaming monitors and the snapshot sink on small made-up review files."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from wayfarer.functions.text import Lexicon
from wayfarer.sources.tables import INPUT_SCHEMAS
from wayfarer.streaming import monitors
from wayfarer.streaming.store import SnapshotStore

# Made-up lexicon and reviews for these tests.
LEX = Lexicon.of(positive=["good"], negative=["bad"], negations=["not"])
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _row(rid, dest, district, text, posted_days, ingested_days):
    return (rid, dest, district, text, T0 + dt.timedelta(days=posted_days), T0 + dt.timedelta(days=ingested_days))


def _land(spark, landing, rows):
    spark.createDataFrame(rows, INPUT_SCHEMAS["reviews"]).coalesce(1).write.mode("append").parquet(landing)


def test_live_sentiment_resumes_and_ignores_redeliveries(spark):
    base = tempfile.mkdtemp(prefix="wayfarer-stream-")
    landing, ckpt, store = f"{base}/landing", f"{base}/ckpt", f"{base}/store"
    first = [
        _row(1, "Blue Cove", " North\t", "good", 0, 1),
        _row(2, "Blue Cove", "north", "not good", 0, 1),
        _row(2, "Blue Cove", "north", "not good", 0, 1),  # re-delivered copy
        _row(3, "Red Fort", 'no"rth', "good", 0, 1),  # malformed district
        _row(4, None, "north", "good", 0, 1),
    ]
    second = [_row(5, "Blue Cove", "NORTH", "bad bad good", 0, 30), _row(2, "Blue Cove", "north", "not good", 0, 1)]

    def start():
        result = monitors.live_destination_sentiment(monitors.review_stream(spark, landing, 1), LEX)
        return monitors.start_monitor(result, ["destination", "district"], store, ckpt, state_partitions=2)

    _land(spark, landing, first)
    start().awaitTermination()
    _land(spark, landing, second)
    start().awaitTermination()
    rows = monitors.read_monitor(spark, store).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["destination"], r["district"], r["reviews"]) == ("Blue Cove", "north", 3)
    assert abs(r["mean_sentiment"] - (1 - 1 - 1 / 3) / 3) < 1e-12
    assert r["min_sentiment"] == -1.0 and r["max_sentiment"] == 1.0


def test_daily_counts_accept_late_rows(spark):
    base = tempfile.mkdtemp(prefix="wayfarer-daily-")
    landing, ckpt, store = f"{base}/landing", f"{base}/ckpt", f"{base}/store"
    _land(spark, landing, [_row(1, "A", "x", "good", 0, 0), _row(2, "A", "x", "bad", 500, 500)])
    # Posted on day 200, arriving 350 days later: within the 400-day allowance.
    _land(spark, landing, [_row(3, "A", "x", "good", 200, 550), _row(4, "A", "x", "good", 0, 560)])

    def start():
        result = monitors.daily_district_reviews(monitors.review_stream(spark, landing, 1), LEX)
        return monitors.start_monitor(result, ["district", "day"], store, ckpt, state_partitions=2)

    start().awaitTermination()
    got = {(r["day"].isoformat(), r["reviews"]) for r in monitors.read_monitor(spark, store).collect()}
    assert ("2024-07-19", 1) in got  # day 200, 350 days late: kept
    assert ("2025-05-15", 1) in got  # day 500
    # The row posted on day 0 arrives 560 days later, beyond the allowance: it may be
    # dropped.  With chained stateful operators Spark filters late rows by the previous
    # batch's watermark, so it can still be counted once before day 0 is released.
    day0 = [n for d, n in got if d == "2024-01-01"]
    assert day0 in ([1], [2])


def test_snapshot_store_applies_each_batch_once(spark):
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="wayfarer-store-") + "/s")
    sink = monitors.upsert_sink(store, ["k"])
    b0 = spark.createDataFrame([(1, 10), (2, 20)], "k int, v int")
    b1 = spark.createDataFrame([(2, 21), (3, 30)], "k int, v int")
    sink(b0, 0)
    sink(b1, 1)
    sink(b1.withColumn("v", F.lit(99)), 1)  # a replay of batch 1 after a restart
    assert sorted(tuple(r) for r in store.read("result").collect()) == [(1, 10), (2, 21), (3, 30)]
    assert store.committed() == [0, 1]
