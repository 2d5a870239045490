"""Review monitoring: trends, duplicates, sketches and late arrivals.

Sketch-backed reports (distinct counts, quantiles) use Spark's mergeable
HyperLogLog++ and quantile summaries, so a district with a third of all
reviews is pre-aggregated in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.cleaning import WHITE_SPACE
from wayfarer.functions.text import Lexicon, tokenize
from wayfarer.operators.ordering import max_before
from wayfarer.sources.tables import spread_small_input

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.01
LATE_SLACK = "7 days"


def utc_day(ts: Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_month(ts: Column) -> Column:
    return F.trunc(utc_day(ts), "month")


def destination_monthly_sentiment(enriched: DataFrame) -> DataFrame:
    """Reviews and mean sentiment per destination, clean district and UTC posting month."""
    rows = enriched.where(F.col("district_clean").isNotNull() & F.col("destination").isNotNull() & F.col("posted_at").isNotNull())
    return rows.groupBy("destination", F.col("district_clean").alias("district"), utc_month(F.col("posted_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("sentiment_score").alias("mean_sentiment")
    )


def duplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Review ids delivered more than once or whose exact text also appears under another id.

    Only SHA-256 digests of the texts are shuffled to find texts shared by
    several ids; the full text of just those candidate rows then goes through
    an exact grouping, so a digest collision can never merge two texts.
    """
    deliveries = reviews.groupBy("review_id").agg(F.count(F.lit(1)).alias("deliveries"))
    texts = reviews.select("review_id", "review").where(
        F.col("review").isNotNull() & ~F.col("review").rlike(f"^{WHITE_SPACE}*$")
    ).withColumn("__h", F.sha2("review", 256))
    shared = (
        texts.select("review_id", "__h").distinct()
        .groupBy("__h").agg(F.count(F.lit(1)).alias("__ids"))
        .where(F.col("__ids") > 1)
        .select("__h")
    )
    candidates = texts.join(shared, "__h", "left_semi").select("review_id", "review").distinct()
    exact = candidates.groupBy("review").agg(F.count(F.lit(1)).alias("copies"))
    copies = candidates.join(exact, "review").groupBy("review_id").agg(F.max("copies").alias("copies"))
    j = deliveries.join(copies, "review_id", "left").withColumn("copies", F.coalesce("copies", F.lit(1)).cast("bigint"))
    return j.where((F.col("deliveries") > 1) | (F.col("copies") > 1)).select("review_id", "deliveries", "copies")


def approx_destinations_per_district(cleaned: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return cleaned.groupBy(F.col("district_clean").alias("district")).agg(
        F.approx_count_distinct("destination", rsd).alias("destinations")
    )


def review_length_quantiles(cleaned_lengths: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx("review_length", [0.5, 0.9, 0.99], accuracy)
    return cleaned_lengths.groupBy(F.col("district_clean").alias("district")).agg(
        F.count(F.lit(1)).alias("reviews"), q.alias("__q")
    ).select(
        "district", "reviews",
        F.col("__q")[0].cast("int").alias("p50"), F.col("__q")[1].cast("int").alias("p90"), F.col("__q")[2].cast("int").alias("p99"),
    )


def heavy_hitter_destinations(cleaned: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Destinations drawing at least ``share`` of the cleaned reviews with a destination.
    Counts are exact (partial aggregation absorbs the popular names)."""
    named = cleaned.where(F.col("destination").isNotNull())
    per = named.groupBy("destination").agg(F.count(F.lit(1)).alias("__n"))
    total = named.agg(F.count(F.lit(1)).alias("__total"))
    return (
        per.crossJoin(total)
        .withColumn("share", F.col("__n") / F.col("__total"))
        .where(F.col("share") >= share)
        .select("destination", "share")
    )


def late_review_audit(reviews: DataFrame, slack: str = LATE_SLACK) -> DataFrame:
    """Reviews that arrived after the event-time watermark (the latest posting time seen
    before them in arrival order, minus ``slack``) had passed their posting time."""
    reviews = reviews.select("review_id", "destination", "district", "posted_at", "ingested_at")  # the text stays out of all shuffles
    rows = reviews.dropDuplicates(["review_id"]).where(F.col("posted_at").isNotNull())
    order = [F.col("ingested_at"), F.col("review_id")]
    seen = max_before(rows, order, "posted_at", "__seen")
    mark = F.col("__seen") - F.expr(f"INTERVAL {slack}")
    late = seen.withColumn("watermark", mark).where(F.col("posted_at") < F.col("watermark"))
    delay = (F.unix_micros("ingested_at") - F.unix_micros("posted_at")) / 3.6e9
    return late.select("review_id", "destination", "district", "posted_at", "ingested_at", "watermark", delay.alias("delay_hours"))


def district_sentiment_drift(enriched: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Monthly mean sentiment per clean district, its change from the district's previous
    reported month, and a flag for drops larger than ``threshold`` sample standard deviations
    of that district's month-to-month changes.

    The windows run per district over monthly aggregates, so each holds at
    most one row per month whatever the review volume.
    """
    from pyspark.sql import Window

    rows = enriched.where(F.col("district_clean").isNotNull() & F.col("posted_at").isNotNull())
    monthly = rows.groupBy(F.col("district_clean").alias("district"), utc_month(F.col("posted_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("sentiment_score").alias("mean_sentiment")
    )
    by_month = Window.partitionBy("district").orderBy("month")
    changed = monthly.withColumn("change", F.col("mean_sentiment") - F.lag("mean_sentiment").over(by_month))
    spread = F.stddev_samp("change").over(Window.partitionBy("district"))
    return changed.withColumn("__sd", spread).select(
        "district", "month", "reviews", "mean_sentiment", "change",
        F.coalesce((F.col("__sd") > 0) & (F.col("change") < -threshold * F.col("__sd")), F.lit(False)).alias("drop_flag"),
    )


def utc_week(ts: Column) -> Column:
    """Monday of the UTC calendar week of an instant."""
    day = utc_day(ts)
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def destination_review_velocity(enriched: DataFrame, weeks: int = 8) -> DataFrame:
    """Reviews per destination and UTC posting week, the mean of the previous ``weeks``
    calendar weeks (weeks without reviews count as 0) and their ratio, to spot sudden
    surges or silences.  The window is a range over week numbers per destination, so it
    holds at most one row per week."""
    from pyspark.sql import Window

    rows = enriched.where(F.col("district_clean").isNotNull() & F.col("destination").isNotNull() & F.col("posted_at").isNotNull())
    weekly = rows.groupBy("destination", F.col("district_clean").alias("district"), utc_week(F.col("posted_at")).alias("week")).agg(
        F.count(F.lit(1)).alias("reviews")
    )
    index = F.floor(F.datediff("week", F.lit("1970-01-05").cast("date")) / 7)
    w = Window.partitionBy("destination", "district").orderBy("__w").rangeBetween(-weeks, -1)
    trailing = F.coalesce(F.sum("reviews").over(w), F.lit(0)) / float(weeks)
    return (
        weekly.withColumn("__w", index)
        .withColumn("trailing_mean", trailing)
        .select(
            "destination", "district", "week", "reviews", "trailing_mean",
            F.when(F.col("trailing_mean") > 0, F.col("reviews") / F.col("trailing_mean")).alias("ratio"),
        )
    )


def complaints_of(tokens: Column, lexicon: Lexicon) -> Column:
    """Distinct words a text complains with: negative ones as they stand, positive ones after a negation
    (``negated``)."""
    positive = sorted(lexicon.positive - lexicon.negations)
    negative = sorted(lexicon.negative - lexicon.positive - lexicon.negations)
    negations = sorted(lexicon.negations)
    before = F.concat(F.array(F.lit("")), tokens)
    pairs = F.arrays_zip(tokens.alias("word"), before.alias("before"))
    pair = lambda p: F.struct(p["word"].alias("word"), p["before"].isin(negations).alias("negated"))
    counts = lambda p: F.when(p["negated"], p["word"].isin(positive)).otherwise(p["word"].isin(negative))
    return F.array_distinct(F.filter(F.transform(F.slice(pairs, F.lit(1), F.size(tokens)), pair), counts))


def destination_complaints(cleaned: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Words that reviews of a destination complain with: how many reviews, their share, and how often the
    word is used there compared with all reviews (``lift``). Each review counts once."""
    rows = spread_small_input(cleaned).where("destination is not null").withColumn("tokens", tokenize("review"))
    rows = rows.select("review_id", "destination", F.col("district_clean").alias("district"), complaints_of(F.col("tokens"), lexicon).alias("complaints"))
    rows = rows.dropDuplicates(["review_id"])
    totals = rows.groupBy("destination", "district").agg(F.count(F.lit(1)).alias("all_reviews"))
    used = rows.select("destination", "district", F.inline("complaints")).groupBy("destination", "district", "word", "negated").agg(F.count(F.lit(1)).alias("reviews"))
    everywhere = used.groupBy("word").agg(F.sum("reviews").alias("word_reviews")).crossJoin(totals.agg(F.sum("all_reviews").alias("total")))
    share = F.col("reviews") / F.col("all_reviews")
    return used.join(totals, ["destination", "district"]).join(everywhere, "word").select(
        "destination", "district", "word", "negated", "reviews", share.alias("share"), (share / (F.col("word_reviews") / F.col("total"))).alias("lift")
    )
