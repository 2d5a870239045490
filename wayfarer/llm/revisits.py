"""Resolves "not modified" captures of a web archive to the full response that they confirm.

A revisit record says that a page had not changed, and carries no content. The operator finds the latest
earlier full response of the same canonical URL, checks that the validators agree, and gives the revisit
that response's headers, updated as a cache would do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.llm.tables import stored

# Headers that describe the transfer or the stored content; a "not modified" answer never replaces them.
KEPT_HEADERS = (
    "connection content-encoding content-length content-range content-type keep-alive proxy-authenticate "
    "proxy-authentication-info proxy-authorization te trailer transfer-encoding upgrade"
).split()


def canonical_url(url: Column) -> Column:
    """A key under which spellings of one address agree: no scheme, ``www.``, default port, fragment or
    trailing slash; the host in lower case; query parameters in order."""
    bare = F.regexp_replace(F.trim(url), r"#.*$", "")
    rest = F.regexp_replace(bare, r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.lower(F.regexp_extract(rest, r"^[^/?]*", 0))
    host = F.regexp_replace(F.regexp_replace(host, r":(80|443)$", ""), r"^www\.", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.regexp_extract(rest, r"\?(.*)$", 1)
    query = F.array_join(F.array_sort(F.split(query, "&")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _latest_before(captures: DataFrame, value: str, name: str) -> DataFrame:
    """Adds the latest non-null ``value`` among earlier rows of the same ``key``.

    Rows are split by ranges of key and time, so a key with most of the rows fills many tasks. Each
    range looks back within itself; what it needs from before comes from a table with one row per range.
    """
    order = ["key", "captured_at", "rank", "record_id"]
    ranged = stored(captures.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "captures")
    place = F.struct("captured_at", "rank", "record_id")
    ends = ranged.groupBy("part").agg(F.min("key").alias("first_key"), F.max("key").alias("last_key"))
    latest = ranged.where(F.col(value).isNotNull()).join(F.broadcast(ends), "part").where(F.col("key") == F.col("last_key"))
    latest = latest.groupBy("part").agg(F.max_by(value, place).alias(name))
    ends = ends.join(latest, "part", "left")
    gives = ends.select(F.col("last_key").alias("key"), "part", F.lit(1).alias("gives"), name)
    takes = ends.select(F.col("first_key").alias("key"), "part", F.lit(0).alias("gives"), F.lit(None).cast(ranged.schema[value].dataType).alias(name))
    seen = Window.partitionBy("key").orderBy("part", "gives")  # one or two rows per range
    carried = gives.unionByName(takes).withColumn("carried", F.last(name, ignorenulls=True).over(seen))
    carried = carried.where("gives = 0").select("part", "key", "carried")
    inside = F.last(value, ignorenulls=True).over(
        Window.partitionBy("part", "key").orderBy("captured_at", "rank", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    )
    return ranged.withColumn(name, inside).join(F.broadcast(carried), ["part", "key"], "left").withColumn(name, F.coalesce(name, "carried")).drop("part", "carried")


def _header(headers: str, name: str) -> Column:
    return F.element_at(F.col(headers), name)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Resolves every revisit among captures (``record_id``, ``url``, ``captured_at``, ``kind``, ``headers``).

    ``kind`` is ``response`` or ``revisit``. Returns one row per capture with ``refers_to`` (the record
    whose content applies; its own for a response), ``headers`` with lower-case names, and ``outcome``:

    * ``response``: a full response, left as it is.
    * ``resolved``: the entity tags agree, or without a pair of tags the modification dates.
    * ``changed``: the latest earlier response has another validator, so its content is not the one confirmed.
    * ``unverified``: the two have no validator in common.
    * ``missing``: there is no earlier response of that URL, or the capture has no URL or time.

    Only resolved revisits get a reference and merged headers. Of captures at the same instant, responses
    come first. Other kinds and null kinds count as revisits without a match; null headers are empty.
    """
    lowered = F.map_from_entries(
        F.array_distinct(F.transform(F.array_sort(F.map_entries(F.coalesce("headers", F.create_map().cast("map<string,string>")))), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value"))))
    )
    full = F.coalesce(F.col("kind") == "response", F.lit(False))
    rows = captures.select("record_id", "url", "captured_at", "kind", lowered.alias("headers"), canonical_url(F.col("url")).alias("key"))
    rows = rows.withColumn("rank", F.when(full, 0).otherwise(1))
    usable = F.col("key").isNotNull() & F.col("captured_at").isNotNull()
    rows = rows.withColumn("response", F.when(full & usable, F.struct("record_id", "headers")))
    found = _latest_before(rows.where(usable), "response", "earlier")
    found = found.unionByName(rows.where(~usable), allowMissingColumns=True)

    tag = lambda headers: F.regexp_replace(F.element_at(headers, "etag"), "^W/", "")
    ours, theirs = F.col("headers"), F.col("earlier.headers")
    same_tag = tag(ours) == tag(theirs)
    same_date = F.element_at(ours, "last-modified") == F.element_at(theirs, "last-modified")
    agrees = F.coalesce(same_tag, same_date)
    outcome = (
        F.when(full, "response")
        .when(F.col("earlier").isNull() | F.coalesce(F.col("kind") != "revisit", F.lit(True)), "missing")
        .when(agrees, "resolved")
        .when(~agrees, "changed")
        .otherwise("unverified")
    )
    permitted = F.map_filter(ours, lambda k, v: ~k.isin(KEPT_HEADERS))
    merged = F.map_concat(F.map_filter(theirs, lambda k, v: ~F.map_contains_key(permitted, k)), permitted)
    found = found.withColumn("outcome", outcome)
    return found.select(
        "record_id",
        "url",
        "captured_at",
        "outcome",
        F.when(full, F.col("record_id")).when(F.col("outcome") == "resolved", F.col("earlier.record_id")).alias("refers_to"),
        F.when(F.col("outcome") == "resolved", merged).otherwise(ours).alias("headers"),
    )
