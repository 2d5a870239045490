"""Review enrichment, per-destination and per-district aggregates, and the
national figures every scored row carries.

Aggregations group on the clean keys and rely on Spark's partial (map-side)
aggregation, so a destination holding a tenth of all reviews costs one
pre-aggregated row per task in the shuffle, not a hot partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.sources.tables import spread_small_input
from wayfarer.functions.cleaning import WHITE_SPACE, clean_key, grade_code, is_malformed_key, month_number, parse_decimal
from wayfarer.functions.text import (
    Lexicon,
    caps_ratio,
    char_count,
    exclamation_count,
    lexicon_hits,
    question_count,
    sentiment_score,
    tokenize,
    word_count,
)

MAX_PLACE_TYPES = 1_000

TEXT_FEATURES = (
    "sentiment_score", "positive_word_count", "negative_word_count", "review_length",
    "word_count", "exclamation_count", "question_count", "caps_ratio",
)

REVIEW_STATS = (
    "avg_sentiment", "sentiment_std", "min_sentiment", "max_sentiment", "review_count",
    "avg_positive_words", "total_positive_words", "avg_negative_words", "total_negative_words",
    "avg_review_length", "review_length_std", "avg_word_count", "avg_exclamation",
    "avg_question", "avg_caps_ratio",
)

ACCOMMODATION_STATS = (
    "num_accommodations", "total_rooms", "avg_rooms_per_hotel", "rooms_std",
    "avg_accommodation_grade", "grade_std", "accommodation_diversity",
)

NATIONAL_CONTEXT = (
    "rental_avg_rating", "rental_total_listings", "rental_avg_guests", "rental_rating_std",
    "rental_total_capacity", "national_tourism_index", "tourism_seasonality", "avg_exchange_rate",
)


def _zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


def with_text_features(reviews: DataFrame, lexicon: Lexicon, text: str = "review") -> DataFrame:
    """Append the eight text features of each review, sharing one token column."""
    tok = spread_small_input(reviews).withColumn("__tokens", tokenize(text))
    return tok.withColumns(
        {
            "sentiment_score": sentiment_score("__tokens", lexicon),
            "positive_word_count": lexicon_hits("__tokens", lexicon.positive),
            "negative_word_count": lexicon_hits("__tokens", lexicon.negative),
            "review_length": char_count(text),
            "word_count": word_count(text),
            "exclamation_count": exclamation_count(text),
            "question_count": question_count(text),
            "caps_ratio": caps_ratio(text),
        }
    ).drop("__tokens")


def review_tokens(reviews: DataFrame, text: str = "review", key: str = "review_id") -> DataFrame:
    """One row per review and token, with the token's 1-based position."""
    return spread_small_input(reviews).select(key, F.posexplode(tokenize(text)).alias("pos", "token")).select(
        key, (F.col("pos") + 1).cast("int").alias("pos"), "token"
    )


def with_clean_district(df: DataFrame, raw: str = "district", out: str = "district_clean") -> DataFrame:
    return df.withColumn(out, clean_key(raw))


def enrich_reviews(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Cleaned reviews with their text features.

    Drops rows whose clean district holds a double quote; NULL districts and
    repeated rows stay.  The text features are computed after the filter so
    that dropped rows are never tokenised.
    """
    cleaned = with_clean_district(reviews).where(~is_malformed_key("district_clean"))
    return with_text_features(cleaned, lexicon)


def cleaned_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with a non-null, well-formed clean district (the monitoring input)."""
    return with_clean_district(reviews).where(F.col("district_clean").isNotNull() & ~is_malformed_key("district_clean"))


def destination_review_stats(enriched: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Fifteen review aggregates per (destination, clean district) and the columns ``by``; sample
    deviations, 0 for one row."""
    keyed = enriched.where(F.col("destination").isNotNull() & F.col("district_clean").isNotNull())
    return keyed.groupBy("destination", F.col("district_clean").alias("district"), *by).agg(
        F.avg("sentiment_score").alias("avg_sentiment"),
        _zero(F.stddev_samp("sentiment_score")).alias("sentiment_std"),
        F.min("sentiment_score").alias("min_sentiment"),
        F.max("sentiment_score").alias("max_sentiment"),
        F.count(F.lit(1)).alias("review_count"),
        F.avg("positive_word_count").alias("avg_positive_words"),
        F.sum("positive_word_count").cast("bigint").alias("total_positive_words"),
        F.avg("negative_word_count").alias("avg_negative_words"),
        F.sum("negative_word_count").cast("bigint").alias("total_negative_words"),
        F.avg("review_length").alias("avg_review_length"),
        _zero(F.stddev_samp("review_length")).alias("review_length_std"),
        F.avg("word_count").alias("avg_word_count"),
        F.avg("exclamation_count").alias("avg_exclamation"),
        F.avg("question_count").alias("avg_question"),
        F.avg("caps_ratio").alias("avg_caps_ratio"),
    )


def sentiment_indicators(stats: DataFrame) -> DataFrame:
    """Adds consistency = 1 - clip(std, 0, 1) and ratio = (pos + 1) / (neg + 1)."""
    return stats.withColumns(
        {
            "sentiment_consistency": 1.0 - F.least(F.greatest(F.col("sentiment_std"), F.lit(0.0)), F.lit(1.0)),
            "sentiment_ratio": (F.col("total_positive_words") + 1.0) / (F.col("total_negative_words") + 1.0),
        }
    )


def accommodation_stats(accommodations: DataFrame) -> DataFrame:
    """Lodging supply per clean district; empty means, sums and deviations give 0."""
    acc = accommodations.select(
        clean_key("District").alias("district"), "Name", "Type", "Rooms", grade_code("Grade").alias("grade")
    ).where(F.col("district").isNotNull())
    return acc.groupBy("district").agg(
        F.count("Name").alias("num_accommodations"),
        _zero(F.sum("Rooms")).cast("double").alias("total_rooms"),
        _zero(F.avg("Rooms")).alias("avg_rooms_per_hotel"),
        _zero(F.stddev_samp("Rooms")).alias("rooms_std"),
        _zero(F.avg("grade")).cast("double").alias("avg_accommodation_grade"),
        _zero(F.stddev_samp("grade")).alias("grade_std"),
        F.count_distinct("Type").alias("accommodation_diversity"),
    )


def place_type_column(place_type: str) -> str:
    """Column name of a venue type: lower-cased, spaces to underscores, & to 'and'."""
    return "places_" + place_type.lower().replace(" ", "_").replace("&", "and")


def discover_place_types(places: DataFrame) -> list[str]:
    """The distinct non-null venue types, checked for size and for clashing column names."""
    rows = places.select("Type").where(F.col("Type").isNotNull()).distinct().limit(MAX_PLACE_TYPES + 1).collect()
    if len(rows) > MAX_PLACE_TYPES:
        raise ValueError(f"more than {MAX_PLACE_TYPES} venue types; pass the types to pivot explicitly")
    return sorted(r[0] for r in rows)


def place_type_columns(types: Sequence[str]) -> list[tuple[str, str]]:
    """(column name, type) pairs in column-name order; two types sharing a name are an error."""
    named: dict[str, str] = {}
    for t in types:
        name = place_type_column(t)
        if name in named and named[name] != t:
            raise ValueError(f"venue types {named[name]!r} and {t!r} both map to column {name}")
        named[name] = t
    return sorted(named.items())


def place_profile(places: DataFrame, types: Sequence[str] | None = None) -> DataFrame:
    """Venue supply per clean district with one zero-filled count column per venue type.

    The pivot is a set of conditional counts inside the same aggregation, so
    counts and statistics cost one shuffle.
    """
    if types is None:
        types = discover_place_types(places)
    cols = place_type_columns(types)
    pl = places.select(
        clean_key("District").alias("district"), "Name", "Type", grade_code("Grade").alias("grade")
    ).where(F.col("district").isNotNull())
    return pl.groupBy("district").agg(
        F.count("Name").alias("total_places"),
        F.avg("grade").cast("double").alias("avg_place_grade"),
        _zero(F.stddev_samp("grade")).alias("place_grade_std"),
        *[F.count_if(F.col("Type") == F.lit(t)).cast("bigint").alias(name) for name, t in cols],
    )


def place_type_counts(places: DataFrame, types: Sequence[str] | None = None) -> DataFrame:
    prof = place_profile(places, types)
    return prof.select("district", *[c for c in prof.columns if c.startswith("places_")])


def listing_numbers(listings: DataFrame) -> DataFrame:
    """Stars and guest counts parsed from text; unreadable values become NULL."""
    return listings.select(
        "listing_id", "roomType",
        parse_decimal("stars").alias("stars_value"),
        parse_decimal("numberOfGuests").alias("guests_value"),
    )


def listing_stats_by_room_type(listings: DataFrame) -> DataFrame:
    parsed = listing_numbers(listings).where(F.col("roomType").isNotNull())
    return parsed.groupBy("roomType").agg(
        F.avg("stars_value").alias("avg_stars"),
        F.count("stars_value").alias("rated_listings"),
        F.avg("guests_value").alias("avg_guests"),
        _zero(F.sum("guests_value")).cast("double").alias("total_guests"),
    )


def district_rental_supply(listings: DataFrame, locations: DataFrame) -> DataFrame:
    """Rental listings per clean district: ratings, number and capacity. Listings without a known
    district count nowhere."""
    placed = locations.select("listing_id", clean_key("district").alias("district")).where("district is not null")
    return listing_numbers(listings).join(placed, "listing_id").groupBy("district").agg(
        F.avg("stars_value").alias("rental_avg_rating"),
        F.count(F.lit(1)).alias("rental_total_listings"),
        F.avg("guests_value").alias("rental_avg_guests"),
        F.stddev_samp("stars_value").alias("rental_rating_std"),
        _zero(F.sum("guests_value")).cast("double").alias("rental_total_capacity"),
    )


def destination_name_variants(reviews: DataFrame) -> DataFrame:
    """Spellings of one destination that differ only in letter case or white space, which would split
    its score, with the most reviewed spelling of each as the one to prefer."""
    rows = cleaned_reviews(reviews).where("destination is not null")
    counts = rows.groupBy("destination", F.col("district_clean").alias("district")).agg(F.count_distinct("review_id").alias("reviews"))
    counts = counts.withColumn("name", F.regexp_replace(clean_key("destination"), WHITE_SPACE + "+", " "))
    groups = counts.groupBy("district", "name").agg(
        F.count(F.lit(1)).alias("spellings"), F.min(F.struct(-F.col("reviews"), "destination"))["destination"].alias("preferred")
    )
    return counts.join(groups.where("spellings > 1"), ["district", "name"]).select("destination", "district", "preferred", "reviews")


def arrival_months(arrivals: DataFrame) -> DataFrame:
    """Arrivals rows with their month number; NULL where the month name cannot be read."""
    return arrivals.withColumn("month_num", month_number("month"))


def arrival_monthly_totals(arrivals: DataFrame) -> DataFrame:
    """Arrivals per (year, month as written)."""
    return arrivals.groupBy("year", "month").agg(
        _zero(F.sum("totalCount")).cast("bigint").alias("total_arrivals"),
        F.count_distinct("originCountry").alias("countries"),
    )


def arrival_totals(arrivals: DataFrame) -> DataFrame:
    return arrivals.agg(
        _zero(F.sum("totalCount")).cast("bigint").alias("total_arrivals"),
        F.avg("dollarRate").alias("avg_dollar_rate"),
        F.avg("apparent_temperature_mean_celcius").alias("avg_temperature"),
    )


def tourist_by_country(arrivals: DataFrame) -> DataFrame:
    """Per origin country: total arrivals, mean per reported row, mean home price index."""
    return (
        arrivals.where(F.col("originCountry").isNotNull())
        .groupBy(F.col("originCountry").alias("country"))
        .agg(
            _zero(F.sum("totalCount")).cast("bigint").alias("total_tourists"),
            F.avg("totalCount").alias("avg_monthly_tourists"),
            F.avg("consumerPriceIndex").alias("home_cpi"),
        )
    )


def top_source_countries(arrivals: DataFrame, k: int = 5) -> DataFrame:
    """The k origins with most arrivals; a top-k sort, so only k rows per task are shuffled."""
    from pyspark.sql import Window

    top = (
        tourist_by_country(arrivals)
        .select("country", "total_tourists")
        .orderBy(F.desc("total_tourists"), F.asc("country"))
        .limit(k)
    )
    w = Window.orderBy(F.desc("total_tourists"), F.asc("country"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "country", "total_tourists")


def arrival_seasonality(arrivals: DataFrame) -> DataFrame:
    """Arrivals per calendar month (years pooled) with their coefficient of variation."""
    monthly = (
        arrival_months(arrivals)
        .where(F.col("month_num").isNotNull())
        .groupBy("month_num")
        .agg(_zero(F.sum("totalCount")).cast("bigint").alias("arrivals"))
    )
    cv = monthly.agg((F.stddev_samp("arrivals") / F.avg("arrivals")).alias("seasonality"))
    return monthly.crossJoin(F.broadcast(cv))


def national_context(listings: DataFrame, arrivals: DataFrame) -> DataFrame:
    """One row of national figures: rental statistics, tourism index, seasonality, exchange rate."""
    rentals = listing_numbers(listings).agg(
        F.avg("stars_value").alias("rental_avg_rating"),
        F.count(F.lit(1)).alias("rental_total_listings"),
        F.avg("guests_value").alias("rental_avg_guests"),
        F.stddev_samp("stars_value").alias("rental_rating_std"),
        _zero(F.sum("guests_value")).cast("double").alias("rental_total_capacity"),
    )
    index = arrival_monthly_totals(arrivals).agg(
        (F.avg("total_arrivals") / 100000.0).alias("national_tourism_index")
    )
    season = arrival_seasonality(arrivals).agg(F.first("seasonality").alias("tourism_seasonality"))
    rate = arrivals.agg(F.avg("dollarRate").alias("avg_exchange_rate"))
    return rentals.crossJoin(index).crossJoin(season).crossJoin(rate).select(*NATIONAL_CONTEXT)


def join_district_features(stats: DataFrame, accommodation: DataFrame, places: DataFrame) -> DataFrame:
    """Left-join district supply onto destinations; unmatched districts keep their rows.

    Both right sides have one row per district; the join strategy (broadcast
    or shuffle) is left to adaptive execution, which measures their size.
    """
    acc = accommodation.withColumn("__has_acc", F.lit(True))
    pl = places.withColumn("__has_places", F.lit(True))
    return (
        stats.join(acc, "district", "left")
        .join(pl, "district", "left")
        .withColumn("has_accommodations", F.coalesce(F.col("__has_acc"), F.lit(False)))
        .withColumn("has_places", F.coalesce(F.col("__has_places"), F.lit(False)))
        .drop("__has_acc", "__has_places")
    )


def destination_district_features(stats: DataFrame, accommodation: DataFrame, places: DataFrame) -> DataFrame:
    j = join_district_features(stats, accommodation, places)
    return j.select(
        "destination", "district",
        _zero(F.col("num_accommodations")).cast("bigint").alias("num_accommodations"),
        _zero(F.col("avg_accommodation_grade")).cast("double").alias("avg_accommodation_grade"),
        _zero(F.col("total_places")).cast("bigint").alias("total_places"),
        "has_accommodations", "has_places",
    )


def dataset_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and columns of each input, and a total row."""
    from functools import reduce

    parts = [
        t.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(len(t.columns)).cast("int").alias("columns")
        )
        for name, t in tables.items()
    ]
    each = reduce(DataFrame.unionByName, parts)
    total = each.agg(F.sum("rows").cast("bigint").alias("rows")).select(
        F.lit("total").alias("table_name"), "rows", F.lit(None).cast("int").alias("columns")
    )
    return each.unionByName(total)
