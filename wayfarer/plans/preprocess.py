"""Raw tables -> enriched reviews and the scored destination table.

The stage reads the five raw inputs with declared schemas, scores every
review in one narrow pass, aggregates per destination and per district,
attaches the national figures and scores each destination.  The wide
feature table is cut from its lineage (reliable checkpoint in the cluster's
checkpoint folder) before the global scaling reads it a second time, so a
lost executor never re-scans the reviews.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.functions.text import Lexicon
from wayfarer.operators import features as feat
from wayfarer.operators import scoring
from wayfarer.session import checkpoint_dir, output_dir
from wayfarer.sources.tables import read_input, write_table

log = logging.getLogger(__name__)


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the session's checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def load_lexicon(spark: SparkSession, root: str) -> Lexicon:
    return Lexicon.from_table(read_input(spark, root, "lexicon"))


@dataclass
class ScoringInputs:
    reviews: DataFrame
    accommodations: DataFrame
    places: DataFrame
    listings: DataFrame
    arrivals: DataFrame
    lexicon: Lexicon

    @classmethod
    def read(cls, spark: SparkSession, root: str, fmt: str = "parquet") -> "ScoringInputs":
        """The five raw inputs and the lexicon, as Parquet or headered CSV files."""
        return cls(
            read_input(spark, root, "reviews", fmt),
            read_input(spark, root, "accommodations", fmt),
            read_input(spark, root, "places", fmt),
            read_input(spark, root, "listings", fmt),
            read_input(spark, root, "arrivals", fmt),
            Lexicon.from_table(read_input(spark, root, "lexicon", fmt)),
        )


def wide_features(inputs: ScoringInputs, place_types: list[str] | None = None, enriched: DataFrame | None = None) -> DataFrame:
    """The zero-filled feature table, one row per (destination, clean district).
    ``enriched`` reuses an already enriched review table instead of scoring the text again."""
    if enriched is None:
        enriched = feat.enrich_reviews(inputs.reviews, inputs.lexicon)
    stats = feat.destination_review_stats(enriched)
    acc = feat.accommodation_stats(inputs.accommodations)
    places = feat.place_profile(inputs.places, place_types)
    national = feat.national_context(inputs.listings, inputs.arrivals)
    return scoring.wide_feature_table(stats, acc, places, national)


def score_destinations(
    inputs: ScoringInputs, place_types: list[str] | None = None, cut_lineage: bool = True, enriched: DataFrame | None = None
) -> DataFrame:
    """The scored destination table: features, experience score, category and class."""
    wide = wide_features(inputs, place_types, enriched)
    if cut_lineage:
        wide = materialize(wide)
    return scoring.experience_classes(wide)


def class_distribution(scored: DataFrame) -> DataFrame:
    """Destinations and share per category, every category listed even when empty."""
    spark = scored.sparkSession
    cats = spark.createDataFrame(list(scoring.CATEGORIES), "experience_category string, experience_class int")
    counts = scored.groupBy("experience_category").agg(F.count(F.lit(1)).alias("destinations"))
    total = scored.agg(F.count(F.lit(1)).alias("__total"))
    return (
        cats.join(counts, "experience_category", "left")
        .crossJoin(total)
        .select(
            "experience_category",
            "experience_class",
            F.coalesce("destinations", F.lit(0)).cast("bigint").alias("destinations"),
            F.coalesce(F.try_divide(F.coalesce("destinations", F.lit(0)) * 100.0, F.col("__total")), F.lit(0.0)).alias("percent"),
        )
    )


def run_preprocessing(spark: SparkSession, input_root: str, output_root: str | None = None, fmt: str = "parquet") -> dict[str, str]:
    """Run the whole stage and write its outputs; returns the written folders.

    Outputs: ``enriched_reviews``, ``scored`` (Parquet and headered CSV),
    ``tourist_by_country`` (CSV), ``listings`` (parsed numbers) and
    ``class_distribution``.  The class distribution is also logged.
    """
    root = output_root or output_dir(spark, "preprocess")
    inputs = ScoringInputs.read(spark, input_root, fmt)
    paths = {
        "enriched_reviews": f"{root}/enriched_reviews",
        "scored": f"{root}/scored",
        "scored_csv": f"{root}/scored_csv",
        "tourist_by_country": f"{root}/tourist_by_country",
        "arrivals": f"{root}/arrivals",
        "listings": f"{root}/listings",
        "class_distribution": f"{root}/class_distribution",
    }
    write_table(feat.enrich_reviews(inputs.reviews, inputs.lexicon), paths["enriched_reviews"])
    enriched = spark.read.parquet(paths["enriched_reviews"])
    scored = score_destinations(inputs, enriched=enriched)
    write_table(scored, paths["scored"])
    scored = spark.read.parquet(paths["scored"])
    write_table(scored, paths["scored_csv"], fmt="csv")
    write_table(feat.tourist_by_country(inputs.arrivals), paths["tourist_by_country"], fmt="csv")
    write_table(feat.arrival_months(inputs.arrivals), paths["arrivals"])
    write_table(feat.listing_numbers(inputs.listings), paths["listings"])
    dist = class_distribution(scored)
    write_table(dist, paths["class_distribution"])
    for r in spark.read.parquet(paths["class_distribution"]).orderBy(F.desc("experience_class")).collect():
        log.info("class %s: %d destinations (%.1f%%)", r["experience_category"], r["destinations"], r["percent"])
    return paths
