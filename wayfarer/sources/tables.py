"""Declared schemas of the inputs, and table readers and writers.

Every input is read with an explicit schema, never inferred: a job that
runs daily over new files must not change its column types because one file
happens to hold only integers.  Parquet is the format between stages; CSV is
supported for the raw drops and for dashboards that load stage outputs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer.sources.raw_csv import MISSING, read_raw_csv

S, L, D, I, TS, B = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType(), T.TimestampType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


INPUT_SCHEMAS: dict[str, T.StructType] = {
    "reviews": _schema(
        ("review_id", L), ("destination", S), ("district", S), ("review", S),
        ("posted_at", TS), ("ingested_at", TS),
    ),
    "accommodations": _schema(
        ("accommodation_id", L), ("Name", S), ("Type", S), ("District", S), ("Grade", S), ("Rooms", D),
    ),
    "places": _schema(("place_id", L), ("Name", S), ("Type", S), ("District", S), ("Grade", S)),
    "listings": _schema(("listing_id", L), ("roomType", S), ("stars", S), ("numberOfGuests", S)),
    "listing_locations": _schema(("listing_id", L), ("district", S)),
    "arrivals": _schema(
        ("originCountry", S), ("year", I), ("month", S), ("totalCount", L),
        ("consumerPriceIndex", D), ("dollarRate", D), ("apparent_temperature_mean_celcius", D),
    ),
    "lexicon": _schema(("word", S), ("polarity", S)),
    "taxonomy": _schema(("kind", S), ("label", S), ("rank", I), ("keyword", S)),
    "scenarios": _schema(
        ("scenario_id", L), ("review_quality", S), ("review_count", I), ("consistency", S),
        ("size", S), ("accommodation_quality", S), ("facilities", S),
    ),
    "trip_requests": _schema(
        ("request_id", L), ("submitted_at", TS), ("days", I), ("style", S),
        ("interests", T.ArrayType(S)), ("pace", S), ("min_class", I), ("hidden_gems", B),
    ),
}

# The five raw inputs of the scoring stage, in the order they are profiled.
RAW_INPUTS = ("reviews", "accommodations", "places", "listings", "arrivals")

# What the CSV parser substitutes for an unquoted empty field when reading typed tables.
CSV_NULL_MARKER = "\u0000"

def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_input(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one input table from ``root`` with its declared schema.

    ``fmt`` is ``parquet`` (``<root>/<name>.parquet``) or ``csv`` for headered
    CSV drops (``<root>/<name>.csv``, a file or a folder of part files); CSV
    cannot hold the array column of ``trip_requests``.
    """
    schema = INPUT_SCHEMAS[name]
    if fmt == "csv":
        if any(isinstance(f.dataType, T.ArrayType) for f in schema.fields):
            raise ValueError(f"{name} has array columns and cannot be read from CSV")
        return read_raw_csv(spark, table_path(root, name, "csv"), schema)
    return spark.read.schema(schema).parquet(table_path(root, name))


def read_inputs(spark: SparkSession, root: str, names: Iterable[str] | None = None, fmt: str = "parquet") -> dict[str, DataFrame]:
    names = list(names) if names is not None else list(INPUT_SCHEMAS)
    return {n: read_input(spark, root, n, fmt) for n in names}


def clean_headers(df: DataFrame) -> DataFrame:
    """Strip white space and byte-order marks from column names."""
    return df.toDF(*[c.strip().replace("﻿", "").strip() for c in df.columns])


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    null_markers: Iterable[str] = ("", *MISSING),
) -> DataFrame:
    """Read a stage output in CSV: quoted fields may hold commas, quotes and line breaks.

    With a schema the columns are typed on read; without one every column is
    text.  Text cells equal to a null marker become NULL, as a pandas reader
    would treat them.  Raw drops go through ``read_raw_csv``, which also splits
    large files.
    """
    reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"')
    reader = reader.option("mode", "FAILFAST")
    if schema is not None:
        # Unquoted empty fields are NULL and quoted ones empty strings (see write_table): the
        # parser hands an unquoted empty field over as the null marker, a quoted one as "".
        raw = reader.csv(path).columns
        names = [c.strip().replace("\ufeff", "").strip() for c in raw]
        if missing := [f.name for f in schema if f.name not in names]:
            raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
        types = {f.name: f.dataType for f in schema}
        found = T.StructType([T.StructField(c, types.get(n, T.StringType())) for c, n in zip(raw, names)])
        reader = (
            reader.schema(found)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", CSV_NULL_MARKER)
            .option("emptyValue", "")
        )
        return reader.csv(path).toDF(*names).select(schema.names)
    df = clean_headers(reader.csv(path))
    markers = list(null_markers)
    return df.select(
        [F.when(F.col(c).isin(markers), F.lit(None)).otherwise(F.col(c)).alias(c) for c in df.columns]
    )


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> str:
    """Write a stage output.  CSV is headered, keeps outer white space and keeps
    NULL apart from the empty string, so that a read with the declared schema
    gives back exactly the same rows."""
    writer = df.write.mode(mode)
    if fmt == "csv":
        # NULL is an unquoted empty field, the empty string a quoted one; outer white space is kept.
        writer = (
            writer.option("header", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
        )
        writer.csv(path)
    else:
        writer.format(fmt).save(path)
    return path


COUNTRY_SCHEMA = T.StructType(
    [T.StructField("country", S), T.StructField("total_tourists", L), T.StructField("avg_monthly_tourists", D), T.StructField("home_cpi", D)]
)


def _exists(spark: SparkSession, path: str) -> bool:
    from wayfarer.session import hadoop_path

    p, fs = hadoop_path(spark, path)
    return bool(fs.exists(p))


def load_outputs(spark: SparkSession, preprocess_dir: str, explanations_dir: str | None = None) -> dict[str, DataFrame | None]:
    """Load what the dashboards read from the stage outputs.

    The scored table is required.  The enriched reviews, the arrivals with month numbers, the
    country table (CSV) and the importance table are optional: a missing folder gives
    ``None``, any other error is raised.
    """
    root = preprocess_dir.rstrip("/")
    out: dict[str, DataFrame | None] = {"scored": spark.read.parquet(f"{root}/scored")}
    out["reviews"] = spark.read.parquet(f"{root}/enriched_reviews") if _exists(spark, f"{root}/enriched_reviews") else None
    countries = f"{root}/tourist_by_country"
    out["countries"] = read_csv_table(spark, countries, COUNTRY_SCHEMA) if _exists(spark, countries) else None
    out["arrivals"] = spark.read.parquet(f"{root}/arrivals") if _exists(spark, f"{root}/arrivals") else None
    importance = f"{explanations_dir.rstrip('/')}/importance" if explanations_dir else None
    out["importance"] = spark.read.parquet(importance) if importance and _exists(spark, importance) else None
    return out


SMALL_INPUT_BYTES = 1 << 30


def input_bytes(df: DataFrame) -> int | None:
    """Total size of the files behind ``df`` (None when it reads no files)."""
    files = df.inputFiles()
    if not files:
        return None
    from wayfarer.session import hadoop_path

    total = 0
    for f in files:
        p, fs = hadoop_path(df.sparkSession, f)
        total += fs.getFileStatus(p).getLen()
    return total


def spread_small_input(df: DataFrame, max_bytes: int = SMALL_INPUT_BYTES) -> DataFrame:
    """Round-robin a small input over all cores before CPU-heavy row work.

    A file with a single row group is read by one task whatever the split
    size, which leaves the other cores idle during text scoring.  Only inputs
    under ``max_bytes`` held in fewer files than cores are redistributed;
    large inputs already arrive in many splits and are never reshuffled.
    """
    files = df.inputFiles()
    cores = df.sparkSession.sparkContext.defaultParallelism
    if not files or len(files) >= cores:
        return df
    size = input_bytes(df)
    if size is None or size > max_bytes:
        return df
    return df.repartition(cores)
