"""Reads raw CSV drops of any size by column name.

Quoted fields may hold line breaks, so a file can't simply be cut at line breaks, and Spark's own reader
gives such a file to one task. Here the file is read in blocks of lines. A line break ends a row if the
quotes up to it are even in number, which the sums of the earlier blocks tell. Rows of several lines are then
put together, and every row is parsed on its own.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Texts that stand for a missing value, beside an empty field.
MISSING = (
    "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "<NA>", "None",
    "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)
_PARSER = {"escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "maxCharsPerColumn": "-1", "mode": "FAILFAST"}


def csv_rows(spark: SparkSession, path: str) -> DataFrame:
    """``file``, ``row`` (its number in the file, from 0) and ``text`` of every row, the header included."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at")
    )
    lines = lines.withColumn("quotes", F.length("value") - F.length(F.translate("value", '"', "")))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("file", "block").orderBy("at")

    def sums_before(df: DataFrame, value: str, name: str) -> DataFrame:
        """Sum of ``value`` over the earlier blocks of the file: one row per block."""
        total = df.groupBy("file", "block").agg(F.sum(value).alias("total"))
        return total.select("file", "block", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias(name))

    lines = lines.join(sums_before(lines, "quotes", "open"), ["file", "block"])
    upto = F.col("open") + F.sum("quotes").over(within)
    lines = lines.withColumn("upto", upto).withColumn("ends", ((F.col("upto") % 2) == 0).cast("int"))
    lines = lines.join(sums_before(lines, "ends", "rows_before"), ["file", "block"])
    lines = lines.withColumn("row", F.col("rows_before") + F.sum("ends").over(within) - F.col("ends"))
    whole = (F.col("ends") == 1) & (F.col("quotes") % 2 == 0)
    parts = lines.where(~whole).groupBy("file", "row").agg(F.array_sort(F.collect_list(F.struct("block", "at", "value"))).alias("parts"))
    joined = parts.select("file", "row", F.array_join(F.transform("parts", lambda p: p["value"]), "\n").alias("text"))
    rows = lines.where(whole).select("file", "row", F.col("value").alias("text")).unionByName(joined)
    return rows.withColumn("text", F.regexp_replace("text", "\r$", ""))


def _typed(text: Column, name: str, kind: T.DataType) -> Column:
    """A field as its type; text that can't be read as it stops the import."""
    if isinstance(kind, T.StringType):
        return text
    unreadable = F.raise_error(F.concat(F.lit(f"column {name} can't hold "), text)).cast(kind)
    return F.when(text.isNotNull(), F.coalesce(text.try_cast(kind), unreadable))


def read_raw_csv(spark: SparkSession, path: str, schema: T.StructType, missing: Iterable[str] = MISSING) -> DataFrame:
    """A headered CSV file, or a folder of such files, as a typed table.

    Columns are found by name, whatever their order, white space around names and a byte-order mark.
    A declared column that a file lacks is an error, and other columns are left out. An empty field,
    quoted or not, and any text in ``missing`` is NULL. All other text is kept as it is. Blank lines are
    skipped, and an empty file gives no rows.
    """
    rows = csv_rows(spark, path)
    headers = rows.where("row = 0").groupBy("text").agg(F.collect_list("file").alias("files")).collect()
    tables = [spark.createDataFrame([], schema)]
    for header in headers:
        names = [n.replace("﻿", "").strip() for n in next(csv.reader([header["text"]]))]
        if lacking := [f.name for f in schema if f.name not in names]:
            raise ValueError(f"{path} lacks the columns {', '.join(lacking)}")
        fields = ", ".join(f"c{i} string" for i in range(len(names)))
        own = rows if len(headers) == 1 else rows.where(F.col("file").isin(header["files"]))
        parsed = own.where("row > 0 and text <> ''").select(F.from_csv("text", fields, _PARSER).alias("r"))

        def field(f: T.StructField) -> Column:
            text = F.col(f"r.c{names.index(f.name)}")
            return _typed(F.when(~text.isin("", *missing), text), f.name, f.dataType).alias(f.name)

        tables.append(parsed.select(*[field(f) for f in schema]))
    return reduce(DataFrame.unionByName, tables[1:] or tables)


def column_report(df: DataFrame, name: str) -> DataFrame:
    """Rows, missing values and different values of every column. Values are compared by digest, so long
    texts are not shuffled."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.unhex(F.sha2(F.col(c).cast("string"), 256)).alias("value")) for c in df.columns])
    found = df.select(F.inline(cells)).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("value").isNull()).alias("missing"), F.count_distinct("value").alias("distinct_values")
    )
    every = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "missing", "distinct_values")]
    return every.join(found, "column_name", "left").select(F.lit(name).alias("table_name"), "column_name", *counts)
