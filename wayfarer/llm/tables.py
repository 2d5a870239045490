"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame

from wayfarer.session import hadoop_path, output_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a new folder beside the session's checkpoints and reads it back.

    The table cuts the lineage and survives the loss of an executor, and later steps see its
    real size when they choose between join strategies. Nothing reads the shuffle files of the
    write again, so Spark removes them when it ends.
    """
    spark = df.sparkSession
    path = output_dir(spark, name)
    if _made.get() is not None:
        _made.get().append(path)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def settled(build: Callable[[], DataFrame], name: str) -> DataFrame:
    """Stores what ``build`` returns, then removes the tables that ``stored`` wrote for it on the way."""
    made: list[str] = []
    token = _made.set(made)
    try:
        out = build()
    except BaseException:
        _made.reset(token)
        raise
    _made.reset(token)
    out = stored(out, name)
    for path in made:
        folder, files = hadoop_path(out.sparkSession, path)
        files.delete(folder, True)
    return out
