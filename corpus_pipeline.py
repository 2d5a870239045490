"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes the documents that its predecessor kept, with the columns of ``documents``, and its
result is written to the shared folder before the next one reads it. The last returns the pieces of
the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.decontamination import benchmark_hits
from wayfarer.llm.language import UNDETERMINED, fit_languages, identify
from wayfarer.llm.line_dedup import remove_duplicate_lines
from wayfarer.llm.near_duplicates import near_duplicates
from wayfarer.llm.packing import pack_documents
from wayfarer.llm.tables import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without any text in a language, and sets ``lang`` to the language found."""
    found = docs.withColumn("lang", identify(fit_languages(docs), F.col("text"), spark)["lang"])
    return found.where(F.col("lang") != UNDETERMINED)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes lines that nearly repeat an earlier one, and documents that have no line left."""
    left = remove_duplicate_lines(docs)
    left = left.where("removed_lines = 0 or trim(text) <> ''")
    return left.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def _keyed(docs: DataFrame) -> DataFrame:
    """``row`` with all columns, its ``text``, and ``row_key``, which tells rows apart by id and text. Rows
    with an id sort first."""
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.unhex(F.md5("text")).alias("digest"))
    return docs.select(F.struct(docs.columns).alias("row"), "text", key.alias("row_key"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of near duplicates, and one of several equal rows. Null and
    empty texts are no duplicates of each other unless their whole rows have the same id."""
    keyed = _keyed(docs)
    judged = near_duplicates(keyed, "row_key").groupBy("row_key").agg(F.first("kept").alias("kept"), F.count(F.lit(1)).alias("n"))
    special = stored(judged.where("not kept or n > 1"), "copies")
    unique = keyed.join(special, "row_key", "left_anti").select("row.*")
    repeated = keyed.join(special.where("kept"), "row_key", "left_semi")
    return unique.unionByName(repeated.groupBy("row_key").agg(F.min("row").alias("row")).select("row.*"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that repeat a passage of the benchmark. A null text repeats nothing and stays."""
    keyed = _keyed(docs)
    hits = benchmark_hits(keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), "row_key")
    return keyed.join(hits.where("n_hit > 0").select("row_key"), "row_key", "left_anti").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs what is left into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("near dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
