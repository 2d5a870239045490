"""Stops for all trip requests together, so that a few destinations don't fill every plan.

No destination may be in more plans than a common limit, and the summed score of all stops is to be the
highest that this allows.  Requests with the same candidates and number of stops are alike; they form a
*pool*.  Destinations that the same pools may visit, with scores at most half a percent apart, are alike too;
they form a *shelf*.  How many stops each pool takes from each shelf is decided on these counts alone, whose
number follows from the tags and classes in use and not from the number of requests or destinations.  Spark
then deals the stops out: arithmetic on running numbers tells for each destination which requests visit it.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.operators.ordering import global_row_number
from wayfarer.operators.planner import group_key

SHELF_RATIO = 0.995
LOWEST_SCORE = 0.001


def _path(flow: np.ndarray, room: np.ndarray, wanted: np.ndarray, shelf: int) -> list[tuple[int, int]] | None:
    """Pools and shelves to change so that a pool which wants more stops gets one through ``shelf``: each pool
    takes from the shelf beside it and frees a place on the next one. None if there is no such chain."""
    shelf_before, pool_before = {}, {shelf: None}
    reached = np.zeros(len(wanted), dtype=bool)
    frontier = [shelf]
    while frontier:
        following = []
        for s in frontier:
            for p in np.flatnonzero((flow[:, s] < room[:, s]) & ~reached):
                reached[p] = True
                shelf_before[p] = s
                if wanted[p] > 0:
                    chain = [(p, s)]
                    while (q := pool_before[chain[-1][1]]) is not None:
                        chain.append((q, shelf_before[q]))
                    return chain
                for t in np.flatnonzero(flow[p]):
                    if t not in pool_before:
                        pool_before[t] = p
                        following.append(t)
        frontier = following
    return None


def share_out(wanted: np.ndarray, supply: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Stops of each pool (row) from each shelf (column), with the highest summed score.

    Shelves come best first. Each gives away as much as any arrangement of the pools allows without taking
    from better ones, which is the best choice because a stop's worth depends on its destination alone."""
    flow, wanted = np.zeros_like(room), wanted.copy()
    for shelf, left in enumerate(supply):
        while left > 0 and wanted.any() and (chain := _path(flow, room, wanted, shelf)):
            # A pool in the middle of the chain gives up its place on the shelf of the pool before it.
            freed = [(q, s) for (_, s), (q, _) in zip(chain, chain[1:])]
            amount = min(left, wanted[chain[0][0]], *(room[c] - flow[c] for c in chain), *(flow[c] for c in freed))
            for c in chain:
                flow[c] += amount
            for c in freed:
                flow[c] -= amount
            wanted[chain[0][0]] -= amount
            left -= amount
    return flow


def _shares(pools: list, shelves: list, allowed: set[tuple[str, str]]) -> list[tuple]:
    """Rows of (profile, stops, group, level, amount, stops of the shelf given to earlier pools, stops of the
    pool from earlier shelves, all stops of the shelf)."""
    wanted = np.array([p["requests"] * p["stops"] for p in pools], dtype=np.int64)
    sizes = np.array([s["size"] for s in shelves], dtype=np.int64)
    if not len(wanted) or not len(sizes):
        return []
    limit = -(-2 * int(wanted.sum()) // int(sizes.sum()))
    open_to = np.array([[(p["profile_id"], s["group"]) in allowed for s in shelves] for p in pools])
    visits = np.minimum([p["requests"] for p in pools], limit)
    flow = share_out(wanted, sizes * limit, np.where(open_to, visits[:, None] * sizes, 0))
    in_shelf, in_pool, all_shelf = np.cumsum(flow, axis=0) - flow, np.cumsum(flow, axis=1) - flow, flow.sum(axis=0)
    return [
        (pools[p]["profile_id"], pools[p]["stops"], shelves[s]["group"], shelves[s]["level"], int(flow[p, s]), int(in_shelf[p, s]), int(in_pool[p, s]), int(all_shelf[s]))
        for p, s in zip(*np.nonzero(flow))
    ]


def balanced_stops(catalogue: DataFrame, groups: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per request and stop, with the number of plans (``plans``) that visit the destination.

    A destination is in at most twice as many plans as it would be if all candidates were visited alike. The
    summed score is at least 99.5 % of the highest possible. A request may get fewer stops than it asks for
    when its candidates are all taken. Takes the tables of :func:`planner.requests_and_candidates`."""
    from wayfarer.plans.preprocess import materialize

    spark = catalogue.sparkSession
    asking = requests.where("candidates > 0").select("request_id", "profile_id", F.least("n", "candidates").cast("int").alias("stops"))
    pool, shelf = ["profile_id", "stops"], ["group", "level"]
    asking = materialize(global_row_number(asking, [F.col(c) for c in (*pool, "request_id")], "number"))
    pools = asking.groupBy(*pool).agg(F.count(F.lit(1)).alias("requests"), F.min("number").alias("first"))

    level = F.floor(F.log(F.greatest("experience_score", F.lit(LOWEST_SCORE))) / math.log(SHELF_RATIO)).cast("int")
    places = catalogue.select(group_key().alias("group"), level.alias("level"), "destination", "district", "experience_score")
    places = places.join(groups.select("group").distinct(), "group", "left_semi")
    places = materialize(global_row_number(places, [F.col(c) for c in (*shelf, "destination", "district")], "number"))
    shelves = places.groupBy(*shelf).agg(F.count(F.lit(1)).alias("size"), F.min("number").alias("first"))

    allowed = {(r["profile_id"], r["group"]) for r in groups.select("profile_id", "group").distinct().collect()}
    shares = spark.createDataFrame(
        _shares(pools.orderBy(*pool).collect(), shelves.orderBy("level", "group").collect(), allowed),
        "profile_id string, stops int, group string, level int, amount bigint, in_shelf bigint, in_pool bigint, all_shelf bigint",
    )
    # The stops of a shelf go round its destinations, so each gets as many as the next, give or take one.
    numbered = places.join(shelves, shelf).withColumn("i", F.col("number") - F.col("first")).drop("number", "first")
    turn = F.pmod(F.col("i") - F.col("in_shelf"), F.col("size"))
    each, rest = F.floor(F.col("amount") / F.col("size")), F.col("amount") % F.col("size")
    visits = shares.join(numbered, shelf).withColumns({
        "visits": each + (turn < rest).cast("int"),
        "start": F.col("in_pool") + turn * each + F.least(turn, rest),
        "plans": F.floor(F.col("all_shelf") / F.col("size")) + (F.col("i") < F.col("all_shelf") % F.col("size")).cast("int"),
    }).where("visits > 0")
    # The visits to one destination follow each other and go round the requests of the pool, so none gets it twice.
    stops = visits.withColumn("slot", F.explode(F.sequence(F.col("start"), F.col("start") + F.col("visits") - 1)))
    stops = stops.join(pools, pool).withColumn("number", (F.col("first") + F.col("slot") % F.col("requests")).cast("int"))
    return stops.join(asking.select("number", "request_id"), "number").select(
        "request_id", "destination", "district", "experience_score", F.col("plans").cast("bigint").alias("plans")
    )
