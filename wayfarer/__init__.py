"""Destination analytics on Spark.

Turns visitor reviews and regional supply and demand tables into scored,
explained and actionable destination data: lexicon sentiment and text
features, per-destination aggregates, a weighted experience score and class,
boosted-tree models with their explanations, gap recommendations and batch
trip planning.  Every operator is a ``Column -> Column`` or
``DataFrame -> DataFrame`` function; the jobs in :mod:`wayfarer.plans` chain
them over the raw tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
