"""Ready-to-run queries over a folder of input tables.

Each function takes ``(spark, root)``, where ``root`` holds one Parquet file
per input table, and returns a DataFrame.  The scored destination table is
built once per session and folder and then shared, because most reports and
models start from it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.functions.cleaning import clean_key, grade_code, is_malformed_key
from wayfarer.functions.text import caps_ratio, char_count, exclamation_count, question_count, word_count
from wayfarer.operators import balancing, ml, monitoring, planner, reports, scoring, standing, wording, yearly
from wayfarer.operators import features as feat
from wayfarer.operators.planner import Taxonomy
from wayfarer.plans import preprocess, training
from wayfarer.plans.preprocess import ScoringInputs, load_lexicon, materialize
from wayfarer.session import folder_state, output_dir
from wayfarer.sources.tables import COUNTRY_SCHEMA, RAW_INPUTS, read_csv_table, read_input, spread_small_input, write_table

_SCORED: dict[tuple[str, str, str], DataFrame] = {}


def _key(spark: SparkSession, root: str) -> tuple[str, str, str]:
    """Session, folder and state of its files: new files give new results."""
    return (spark.sparkContext.applicationId, root.rstrip("/"), folder_state(spark, root))


def scored_table(spark: SparkSession, root: str) -> DataFrame:
    """The scored table of ``root``, built once per session (checkpointed)."""
    key = _key(spark, root)
    if key not in _SCORED:
        scored = preprocess.score_destinations(ScoringInputs.read(spark, root))
        _SCORED[key] = preprocess.materialize(scored)
    return _SCORED[key]


def _reviews(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "reviews")


def _text_features(spark: SparkSession, root: str) -> DataFrame:
    return feat.with_text_features(_reviews(spark, root), load_lexicon(spark, root))


# Text features -------------------------------------------------------------

def review_tokens(spark: SparkSession, root: str) -> DataFrame:
    return feat.review_tokens(_reviews(spark, root))


def review_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return _text_features(spark, root).select("review_id", "sentiment_score")


def lexicon_hits(spark: SparkSession, root: str) -> DataFrame:
    return _text_features(spark, root).select("review_id", "positive_word_count", "negative_word_count")


def text_lengths(spark: SparkSession, root: str) -> DataFrame:
    return spread_small_input(_reviews(spark, root)).select(
        "review_id", char_count("review").alias("review_length"), word_count("review").alias("word_count")
    )


def review_style(spark: SparkSession, root: str) -> DataFrame:
    return spread_small_input(_reviews(spark, root)).select(
        "review_id", exclamation_count("review").alias("exclamation_count"), question_count("review").alias("question_count"),
        caps_ratio("review").alias("caps_ratio"),
    )


def sentiment_summary(spark: SparkSession, root: str) -> DataFrame:
    return _text_features(spark, root).agg(
        F.min("sentiment_score").alias("min_sentiment"),
        F.max("sentiment_score").alias("max_sentiment"),
        F.avg("sentiment_score").alias("mean_sentiment"),
        F.count(F.lit(1)).alias("reviews"),
    )


def enriched_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Writes the enriched review table and returns it as read back."""
    path = output_dir(spark, "enriched_reviews")
    write_table(feat.enrich_reviews(_reviews(spark, root), load_lexicon(spark, root)), path)
    return spark.read.parquet(path)


# Cleaning ------------------------------------------------------------------

def clean_districts(spark: SparkSession, root: str) -> DataFrame:
    parts = [
        read_input(spark, root, name).select(F.lit(name).alias("source"), F.col(col).alias("district_raw"))
        for name, col in (("reviews", "district"), ("accommodations", "District"), ("places", "District"))
    ]
    raw = reduce(DataFrame.unionByName, parts).where(F.col("district_raw").isNotNull())
    counted = raw.groupBy("source", "district_raw").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(
        "source", "district_raw",
        clean_key("district_raw").alias("district_clean"),
        is_malformed_key(clean_key("district_raw")).alias("malformed"),
        "rows",
    )


def grade_codes(spark: SparkSession, root: str) -> DataFrame:
    parts = [read_input(spark, root, n).select(F.lit(n).alias("source"), F.col("Grade").alias("grade")) for n in ("accommodations", "places")]
    counted = reduce(DataFrame.unionByName, parts).groupBy("source", "grade").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("source", "grade", grade_code("grade").alias("grade_numeric"), "rows")


def listing_numbers(spark: SparkSession, root: str) -> DataFrame:
    return feat.listing_numbers(read_input(spark, root, "listings"))


def arrival_months(spark: SparkSession, root: str) -> DataFrame:
    """Month numbers of the arrivals rows; unreadable months are also written to a quarantine folder."""
    months = feat.arrival_months(read_input(spark, root, "arrivals")).select("originCountry", "year", "month", "month_num")
    write_table(months.where(F.col("month_num").isNull()).withColumn("reason", F.lit("unreadable month name")),
                output_dir(spark, "arrivals_quarantine"))
    return months


def dashboard_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals with month numbers, written as a stage output and loaded back for the dashboards."""
    path = write_table(feat.arrival_months(read_input(spark, root, "arrivals")), output_dir(spark, "arrivals"))
    return spark.read.parquet(path)


def district_rental_supply(spark: SparkSession, root: str) -> DataFrame:
    return feat.district_rental_supply(read_input(spark, root, "listings"), read_input(spark, root, "listing_locations"))


def destination_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return feat.destination_name_variants(read_input(spark, root, "reviews"))


# Aggregates ----------------------------------------------------------------

def destination_review_stats(spark: SparkSession, root: str) -> DataFrame:
    enriched = feat.enrich_reviews(_reviews(spark, root), load_lexicon(spark, root))
    return feat.destination_review_stats(enriched)


def sentiment_indicators(spark: SparkSession, root: str) -> DataFrame:
    return feat.sentiment_indicators(destination_review_stats(spark, root)).select(
        "destination", "district", "sentiment_consistency", "sentiment_ratio"
    )


def accommodation_stats(spark: SparkSession, root: str) -> DataFrame:
    return feat.accommodation_stats(read_input(spark, root, "accommodations"))


def place_type_counts(spark: SparkSession, root: str) -> DataFrame:
    return feat.place_type_counts(read_input(spark, root, "places"))


def place_profile(spark: SparkSession, root: str) -> DataFrame:
    return feat.place_profile(read_input(spark, root, "places"))


def listing_stats_by_room_type(spark: SparkSession, root: str) -> DataFrame:
    return feat.listing_stats_by_room_type(read_input(spark, root, "listings"))


def arrival_monthly_totals(spark: SparkSession, root: str) -> DataFrame:
    return feat.arrival_monthly_totals(read_input(spark, root, "arrivals"))


def arrival_totals(spark: SparkSession, root: str) -> DataFrame:
    return feat.arrival_totals(read_input(spark, root, "arrivals"))


def top_source_countries(spark: SparkSession, root: str) -> DataFrame:
    return feat.top_source_countries(read_input(spark, root, "arrivals"))


def arrival_seasonality(spark: SparkSession, root: str) -> DataFrame:
    return feat.arrival_seasonality(read_input(spark, root, "arrivals"))


def tourist_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Writes the country table as headered CSV and returns it as read back."""
    path = output_dir(spark, "tourist_by_country")
    write_table(feat.tourist_by_country(read_input(spark, root, "arrivals")), path, fmt="csv")
    return read_csv_table(spark, path, COUNTRY_SCHEMA)


def national_context(spark: SparkSession, root: str) -> DataFrame:
    return feat.national_context(read_input(spark, root, "listings"), read_input(spark, root, "arrivals"))


def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    return feat.dataset_profile({n: read_input(spark, root, n) for n in RAW_INPUTS})


def destination_district_features(spark: SparkSession, root: str) -> DataFrame:
    return feat.destination_district_features(
        destination_review_stats(spark, root),
        feat.accommodation_stats(read_input(spark, root, "accommodations")),
        feat.place_profile(read_input(spark, root, "places")),
    )


# Scoring -------------------------------------------------------------------

def scored_destinations(spark: SparkSession, root: str) -> DataFrame:
    """Runs the preprocessing stage (all its writes) and returns the written scored table."""
    paths = preprocess.run_preprocessing(spark, root)
    return spark.read.parquet(paths["scored"])


def min_max_scaled(spark: SparkSession, root: str) -> DataFrame:
    wide = preprocess.wide_features(ScoringInputs.read(spark, root))
    return scoring.scaled_factors(wide)


def experience_classes(spark: SparkSession, root: str) -> DataFrame:
    return scored_table(spark, root).select("destination", "district", *scoring.TARGETS)


def scored_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    scored = scored_table(spark, root)
    path = output_dir(spark, "scored_csv")
    write_table(scored, path, fmt="csv")
    return read_csv_table(spark, path, scored.schema)


# Reports, search and advice -------------------------------------------------

def category_distribution(spark: SparkSession, root: str) -> DataFrame:
    return preprocess.class_distribution(scored_table(spark, root))


def category_by_district(spark: SparkSession, root: str) -> DataFrame:
    return reports.category_by_district(scored_table(spark, root))


def score_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.score_summary(scored_table(spark, root))


def score_histogram(spark: SparkSession, root: str) -> DataFrame:
    return reports.score_histogram(scored_table(spark, root))


def overview_kpis(spark: SparkSession, root: str) -> DataFrame:
    enriched = feat.enrich_reviews(_reviews(spark, root), load_lexicon(spark, root))
    return reports.overview_kpis(scored_table(spark, root), enriched)


def dashboard_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.dashboard_kpis(scored_table(spark, root))


def district_performance(spark: SparkSession, root: str) -> DataFrame:
    return reports.district_performance(scored_table(spark, root))


def district_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return reports.district_scorecard(scored_table(spark, root))


def distinct_districts(spark: SparkSession, root: str) -> DataFrame:
    return reports.distinct_values(scored_table(spark, root))


def destination_search(spark: SparkSession, root: str) -> DataFrame:
    return reports.search_destinations(scored_table(spark, root))


def destination_lookup(spark: SparkSession, root: str) -> DataFrame:
    return reports.lookup_destinations(scored_table(spark, root))


def needs_attention(spark: SparkSession, root: str) -> DataFrame:
    return reports.needs_attention(scored_table(spark, root))


def select_exemplars(spark: SparkSession, root: str) -> DataFrame:
    return reports.select_exemplars(scored_table(spark, root))


def feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    return reports.feature_matrix(scored_table(spark, root))


def class_certainty(spark: SparkSession, root: str) -> DataFrame:
    return standing.class_certainty(scored_table(spark, root))


def next_class_targets(spark: SparkSession, root: str) -> DataFrame:
    return standing.next_class_targets(scored_table(spark, root))


# Tagging and trip planning --------------------------------------------------

_PLANS: dict[tuple[str, str], object] = {}


def _taxonomy(spark: SparkSession, root: str):
    return Taxonomy.from_table(read_input(spark, root, "taxonomy"))


def trip_plan(spark: SparkSession, root: str):
    """All planning tables for the trip requests of ``root`` (built once per session)."""
    key = _key(spark, root)
    if key not in _PLANS:
        _PLANS[key] = planner.plan_trips(scored_table(spark, root), read_input(spark, root, "trip_requests"), _taxonomy(spark, root))
    return _PLANS[key]


def destination_tags(spark: SparkSession, root: str) -> DataFrame:
    return planner.destination_tags(scored_table(spark, root), _taxonomy(spark, root))


def district_zones(spark: SparkSession, root: str) -> DataFrame:
    return planner.district_zones(scored_table(spark, root), _taxonomy(spark, root))


def trip_candidates(spark: SparkSession, root: str) -> DataFrame:
    plan = trip_plan(spark, root)
    return plan.requests.select("request_id", "profile_id").join(plan.candidates, "profile_id").select(
        "request_id", "destination", "district", "by_interest"
    )


def hidden_gems(spark: SparkSession, root: str) -> DataFrame:
    plan = trip_plan(spark, root)
    return (
        plan.requests.where(F.col("hidden_gems"))
        .select("request_id", "profile_id")
        .join(plan.gems, "profile_id")
        .select("request_id", "destination", "district", "is_gem")
    )


def stop_budget(spark: SparkSession, root: str) -> DataFrame:
    plan = trip_plan(spark, root)
    return plan.requests.select("request_id", "candidates", F.col("n").alias("stops_target"))


def diverse_stops(spark: SparkSession, root: str) -> DataFrame:
    plan = trip_plan(spark, root)
    return plan.per_request(plan.diverse).select("request_id", "pick_no", "destination", "district", "zone")


def gem_backfill(spark: SparkSession, root: str) -> DataFrame:
    plan = trip_plan(spark, root)
    return plan.per_request(plan.stops).select("request_id", "pick_no", "destination", "district", "zone", "source")


def ordered_stops(spark: SparkSession, root: str) -> DataFrame:
    plan = trip_plan(spark, root)
    return plan.per_request(plan.stops).select("request_id", "stop_no", "pick_no", "destination", "district", "zone")


def _stop_days(plan) -> DataFrame:
    counts = plan.stops.groupBy("plan_id").agg(F.count(F.lit(1)).cast("int").alias("m"))
    per = plan.requests.select("request_id", "plan_id", "days").join(counts, "plan_id")
    alloc = per.select("request_id", "plan_id", F.posexplode(planner.allocate_days(F.col("days"), F.col("m"))).alias("i", "a"))
    return alloc.select(
        "request_id", (F.col("i") + 1).cast("int").alias("stop_no"),
        F.col("a.start").alias("start_day"), F.col("a.end").alias("end_day"),
        F.col("a.nights").alias("nights"), F.col("a.overflow").alias("overflow"),
    )


def day_allocation(spark: SparkSession, root: str) -> DataFrame:
    return _stop_days(trip_plan(spark, root))


def stop_annotations(spark: SparkSession, root: str) -> DataFrame:
    plan = trip_plan(spark, root)
    tax = _taxonomy(spark, root)
    return plan.per_request(plan.stops).select(
        "request_id", "stop_no",
        planner.sentiment_label(F.col("avg_sentiment")).alias("sentiment_label"),
        planner.activity_list(F.col("tags"), tax).alias("activities"),
        planner.grade_letter(F.col("avg_accommodation_grade")).alias("grade_letter"),
    )


def _legs(plan, tax) -> DataFrame:
    w = Window.partitionBy("plan_id").orderBy("stop_no")
    legs = plan.stops.select(
        "plan_id", "stop_no", "zone",
        F.lead("stop_no").over(w).alias("next_stop_no"), F.lead("zone").over(w).alias("next_zone"),
    ).where(F.col("next_stop_no").isNotNull())
    return legs.withColumn("travel_time", planner.travel_time(F.col("zone"), F.col("next_zone"), tax.hub))


def travel_legs(spark: SparkSession, root: str) -> DataFrame:
    plan = trip_plan(spark, root)
    return plan.per_request(_legs(plan, _taxonomy(spark, root))).select(
        "request_id", "stop_no", F.col("next_stop_no").cast("int"), "travel_time"
    )


def route_changes(spark: SparkSession, root: str) -> DataFrame:
    plan = trip_plan(spark, root)
    legs = _legs(plan, _taxonomy(spark, root))
    changes = legs.groupBy("plan_id").agg(F.count_if(F.col("zone") != F.col("next_zone")).cast("int").alias("zone_changes"))
    planned = plan.stops.select("plan_id").distinct().join(changes, "plan_id", "left")
    planned = planned.select("plan_id", F.coalesce("zone_changes", F.lit(0)).cast("int").alias("zone_changes"))
    return plan.per_request(planned).select("request_id", "zone_changes")


def trip_summary(spark: SparkSession, root: str) -> DataFrame:
    plan = trip_plan(spark, root)
    per = plan.stops.groupBy("plan_id").agg(
        F.count(F.lit(1)).alias("stops"), F.avg("experience_score").alias("mean_score"), F.count_distinct("zone").alias("zones")
    )
    return plan.per_request(per).select("request_id", "days", "stops", "mean_score", "zones")


def trip_breakdown(spark: SparkSession, root: str) -> DataFrame:
    plan = trip_plan(spark, root)
    tags = plan.stops.select("plan_id", "stop_no", F.posexplode("tags").alias("i", "label")).select(
        "plan_id", F.lit("tag").alias("kind"), "label", (F.col("stop_no") * 1000 + F.col("i")).alias("seen")
    )
    zones = plan.stops.select("plan_id", F.lit("zone").alias("kind"), F.col("zone").alias("label"), (F.col("stop_no") * 1000).alias("seen"))
    counts = tags.unionByName(zones).groupBy("plan_id", "kind", "label").agg(F.count(F.lit(1)).alias("stops"), F.min("seen").alias("seen"))
    w = Window.partitionBy("plan_id", "kind").orderBy(F.desc("stops"), F.asc("seen"))
    ranked = counts.withColumn("position", F.row_number().over(w).cast("int"))
    return plan.per_request(ranked).select("request_id", "kind", "position", "label", "stops")


def trip_budget(spark: SparkSession, root: str) -> DataFrame:
    return planner.trip_budget(read_input(spark, root, "trip_requests"))


def trip_plans(spark: SparkSession, root: str) -> DataFrame:
    """One row per planned stop with its days, annotations, next leg and the trip budget."""
    plan = trip_plan(spark, root)
    tax = _taxonomy(spark, root)
    stops = plan.per_request(plan.stops).select(
        "request_id", "stop_no", "pick_no", "destination", "district", "zone", "source", "experience_score",
        planner.sentiment_label(F.col("avg_sentiment")).alias("sentiment_label"),
        planner.activity_list(F.col("tags"), tax).alias("activities"),
        planner.grade_letter(F.col("avg_accommodation_grade")).alias("grade_letter"),
    )
    legs = plan.per_request(_legs(plan, tax)).select("request_id", "stop_no", "travel_time")
    return (
        stops.join(_stop_days(plan), ["request_id", "stop_no"])
        .join(legs, ["request_id", "stop_no"], "left")
        .join(planner.trip_budget(read_input(spark, root, "trip_requests")), "request_id")
    )


def balanced_trip_plans(spark: SparkSession, root: str) -> DataFrame:
    found = planner.requests_and_candidates(scored_table(spark, root), read_input(spark, root, "trip_requests"), _taxonomy(spark, root))
    return balancing.balanced_stops(*found)


# Models ---------------------------------------------------------------------

_TRAINED: dict[tuple[str, ...], object] = {}


def trained(spark: SparkSession, root: str):
    """Split, search, fitted models and predictions for ``root``, trained once per session
    and saved under the output folder."""
    key = _key(spark, root)
    if key not in _TRAINED:
        _TRAINED[key] = training.train_models(scored_table(spark, root), output=output_dir(spark, "training"))
    return _TRAINED[key]


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    return ml.stratified_split(scored_table(spark, root))


def stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    return ml.stratified_folds(ml.stratified_split(scored_table(spark, root)), k=5, seed=42, rows=("train",))


def random_search(spark: SparkSession, root: str) -> DataFrame:
    return trained(spark, root).search


def tuning_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return trained(spark, root).leaderboard


def train_classifier(spark: SparkSession, root: str) -> DataFrame:
    return trained(spark, root).predictions.select(
        "destination", "district", "split", "label", "prediction", "p_poor", "p_average", "p_good", "p_excellent", "confidence"
    )


def train_regressor(spark: SparkSession, root: str) -> DataFrame:
    return trained(spark, root).predictions.select("destination", "district", "split", "score", "predicted_score")


def cross_validate(spark: SparkSession, root: str) -> DataFrame:
    t = trained(spark, root)
    return training.cross_validate(scored_table(spark, root), t.split, t.bundle.setting, k=5)


def predict_destinations(spark: SparkSession, root: str) -> DataFrame:
    """Loads the saved bundle (models and feature order) and scores the scored table."""
    t = trained(spark, root)
    bundle = ml.ModelBundle.load(spark, f"{t.path}/models")
    return ml.predict(bundle, scored_table(spark, root)).select(
        "destination", "district", "prediction", "prediction_label", *ml.PROB_COLS, "confidence", "predicted_score"
    )


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    return ml.classification_metrics(trained(spark, root).predictions)


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    return ml.regression_metrics(trained(spark, root).predictions)


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    return ml.classification_report(trained(spark, root).predictions.where(F.col("split") == "test"))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return ml.confusion_matrix(trained(spark, root).predictions.where(F.col("split") == "test"))


def prediction_residuals(spark: SparkSession, root: str) -> DataFrame:
    p = trained(spark, root).predictions.where(F.col("split") == "test")
    resid = F.col("score") - F.col("predicted_score")
    return p.select(
        "destination", "district", F.col("score").alias("actual"), F.col("predicted_score").alias("predicted"),
        resid.alias("residual"), (F.abs(resid) <= 0.1).alias("within_band"),
    )


def experience_model_training(spark: SparkSession, root: str) -> DataFrame:
    """Runs the whole training stage (search, fits, evaluation, saved bundle and tables)
    and returns its metrics per split."""
    return trained(spark, root).metrics


# Explanations ---------------------------------------------------------------

_EXPLAINED: dict[tuple[str, ...], DataFrame] = {}


def _explanation(spark: SparkSession, root: str, part: str, build) -> DataFrame:
    """One explanation table, built on first use and kept for the session."""
    key = (*_key(spark, root), part)
    if key not in _EXPLAINED:
        _EXPLAINED[key] = materialize(build())
    return _EXPLAINED[key]


# Monitoring -----------------------------------------------------------------

def _cleaned_features(spark: SparkSession, root: str) -> DataFrame:
    enriched = feat.enrich_reviews(_reviews(spark, root), load_lexicon(spark, root))
    return enriched.where(F.col("district_clean").isNotNull())


def destination_monthly_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.destination_monthly_sentiment(_cleaned_features(spark, root))


def duplicate_reviews(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.duplicate_reviews(_reviews(spark, root))


def approx_destinations_per_district(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.approx_destinations_per_district(feat.cleaned_reviews(_reviews(spark, root)))


def review_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    cleaned = feat.cleaned_reviews(_reviews(spark, root)).withColumn("review_length", char_count("review"))
    return monitoring.review_length_quantiles(cleaned)


def heavy_hitter_destinations(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.heavy_hitter_destinations(feat.cleaned_reviews(_reviews(spark, root)))


def late_review_audit(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.late_review_audit(_reviews(spark, root))


def reset_cache() -> None:
    """Forget the tables and models built for earlier folders in this process."""
    for cache in (_SCORED, _PLANS, _TRAINED, _EXPLAINED):
        cache.clear()


def district_sentiment_drift(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.district_sentiment_drift(_cleaned_features(spark, root))


def destination_review_velocity(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.destination_review_velocity(_cleaned_features(spark, root))


def destination_complaints(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.destination_complaints(feat.cleaned_reviews(_reviews(spark, root)), load_lexicon(spark, root))


def lexicon_suggestions(spark: SparkSession, root: str) -> DataFrame:
    return wording.lexicon_suggestions(_reviews(spark, root), read_input(spark, root, "lexicon"))


def similar_destinations(spark: SparkSession, root: str) -> DataFrame:
    return wording.similar_destinations(_reviews(spark, root))


# Years ----------------------------------------------------------------------

def _yearly_features(spark: SparkSession, root: str) -> DataFrame:
    enriched = feat.enrich_reviews(_reviews(spark, root), load_lexicon(spark, root))
    return yearly.yearly_features(enriched, read_input(spark, root, "accommodations"), read_input(spark, root, "places"))


def yearly_experience(spark: SparkSession, root: str) -> DataFrame:
    return yearly.yearly_experience(_yearly_features(spark, root))


def next_year_class_forecast(spark: SparkSession, root: str) -> DataFrame:
    return yearly.next_year_classes(materialize(_yearly_features(spark, root)))
