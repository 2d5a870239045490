"""Incremental refresh of the scored destination table as review batches arrive.

Per-destination review statistics are kept as mergeable partials (count,
mean and sum of squared deviations for Chan's parallel update, minimum,
maximum and sums), so each batch touches only its own rows; the district
and national tables are read whole.  Scaling is global, so after every
batch the whole (destination-sized) table is rescored from the partials.
State and scored table are written as one committed version per batch id,
which makes replays after a restart no-ops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.functions.text import Lexicon
from wayfarer.operators import features as feat
from wayfarer.operators import scoring
from wayfarer.operators.scoring import KEYS
from wayfarer.streaming.store import SnapshotStore

MEANS = ("s", "len")
SUMS = ("pos", "neg", "words", "excl", "quest", "caps")


def batch_partials(enriched: DataFrame) -> DataFrame:
    keyed = enriched.where(F.col("destination").isNotNull() & F.col("district_clean").isNotNull())
    n = F.count(F.lit(1))
    return keyed.groupBy("destination", F.col("district_clean").alias("district")).agg(
        n.alias("n"),
        F.avg("sentiment_score").alias("mean_s"), (F.var_pop("sentiment_score") * n).alias("m2_s"),
        F.min("sentiment_score").alias("min_s"), F.max("sentiment_score").alias("max_s"),
        F.avg("review_length").alias("mean_len"), (F.var_pop("review_length") * n).alias("m2_len"),
        F.sum("positive_word_count").cast("bigint").alias("sum_pos"), F.sum("negative_word_count").cast("bigint").alias("sum_neg"),
        F.sum("word_count").cast("double").alias("sum_words"), F.sum("exclamation_count").cast("double").alias("sum_excl"),
        F.sum("question_count").cast("double").alias("sum_quest"), F.sum("caps_ratio").alias("sum_caps"),
    )


def merge_partials(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Chan's parallel merge of two partial tables (full outer join on the key)."""
    if state is None:
        return batch
    a, b = state.alias("a"), batch.alias("b")
    j = a.join(b, [a[k] == b[k] for k in KEYS], "full_outer")
    key_cols = [F.coalesce(F.col(f"a.{k}"), F.col(f"b.{k}")).alias(k) for k in KEYS]
    n1, n2 = F.coalesce(F.col("a.n"), F.lit(0)), F.coalesce(F.col("b.n"), F.lit(0))
    n = n1 + n2

    def mean_m2(name: str) -> list[Column]:
        m1, m2 = F.col(f"a.mean_{name}"), F.col(f"b.mean_{name}")
        q1, q2 = F.col(f"a.m2_{name}"), F.col(f"b.m2_{name}")
        delta = m2 - m1
        mean = F.when(n1 == 0, m2).when(n2 == 0, m1).otherwise(m1 + delta * n2 / n)
        m2sum = F.when(n1 == 0, q2).when(n2 == 0, q1).otherwise(q1 + q2 + delta * delta * n1 * n2 / n)
        return [mean.alias(f"mean_{name}"), m2sum.alias(f"m2_{name}")]

    sums = [(F.coalesce(F.col(f"a.sum_{s}"), F.lit(0)) + F.coalesce(F.col(f"b.sum_{s}"), F.lit(0))).alias(f"sum_{s}") for s in SUMS]
    return j.select(
        *key_cols, n.alias("n"), *mean_m2("s"),
        F.least(F.col("a.min_s"), F.col("b.min_s")).alias("min_s"), F.greatest(F.col("a.max_s"), F.col("b.max_s")).alias("max_s"),
        *mean_m2("len"), *sums,
    ).select(*batch.columns)


def stats_from_partials(state: DataFrame) -> DataFrame:
    n = F.col("n")

    def std(m2: str) -> Column:
        return F.when(n > 1, F.sqrt(F.greatest(F.col(m2), F.lit(0.0)) / (n - 1))).otherwise(F.lit(0.0))

    return state.select(
        *KEYS,
        F.col("mean_s").alias("avg_sentiment"), std("m2_s").alias("sentiment_std"),
        F.col("min_s").alias("min_sentiment"), F.col("max_s").alias("max_sentiment"), n.cast("bigint").alias("review_count"),
        (F.col("sum_pos") / n).alias("avg_positive_words"), F.col("sum_pos").cast("bigint").alias("total_positive_words"),
        (F.col("sum_neg") / n).alias("avg_negative_words"), F.col("sum_neg").cast("bigint").alias("total_negative_words"),
        F.col("mean_len").alias("avg_review_length"), std("m2_len").alias("review_length_std"),
        (F.col("sum_words") / n).alias("avg_word_count"), (F.col("sum_excl") / n).alias("avg_exclamation"),
        (F.col("sum_quest") / n).alias("avg_question"), (F.col("sum_caps") / n).alias("avg_caps_ratio"),
    )


class ScoredRefresher:
    """``foreachBatch`` handler keeping the scored table current."""

    def __init__(self, spark: SparkSession, store_path: str, lexicon: Lexicon, district_tables: dict[str, DataFrame], cutoff=None):
        self.store = SnapshotStore(spark, store_path)
        self.lexicon = lexicon
        self.cutoff = cutoff
        acc = feat.accommodation_stats(district_tables["accommodations"])
        places = feat.place_profile(district_tables["places"])
        national = feat.national_context(district_tables["listings"], district_tables["arrivals"])
        self.acc, self.places, self.national = acc.cache(), places.cache(), national.cache()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.store.is_committed(batch_id):
            return
        if self.cutoff is not None:
            batch = batch.where(F.col("ingested_at") <= F.lit(self.cutoff))
        partials = batch_partials(feat.enrich_reviews(batch, self.lexicon))
        state = merge_partials(self.store.read("state"), partials)
        attempt = self.store.new_attempt()
        state_path = self.store.table_path(batch_id, "state", attempt)
        state.write.parquet(state_path)
        state = batch.sparkSession.read.parquet(state_path)
        wide = scoring.wide_feature_table(stats_from_partials(state), self.acc, self.places, self.national)
        scored = scoring.experience_classes(wide)
        self.store.write(batch_id, {"scored": scored}, attempt)

    def scored(self) -> DataFrame | None:
        return self.store.read("scored")


def start_refresh(stream: DataFrame, refresher: ScoredRefresher, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(refresher)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
