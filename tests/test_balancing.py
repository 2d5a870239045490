"""Balanced trip plans keep their limits and reach the best summed score, on made-up pools and on a whole folder."""

from __future__ import annotations

import itertools
import random

import numpy as np

from wayfarer.operators import balancing, planner
from wayfarer.operators.planner import Taxonomy
from wayfarer.plans import queries as q


def best_by_trying(wanted, supply, room, scores):
    """Highest summed score over all ways to fill the shelves."""
    cells = [(p, s) for p in range(len(wanted)) for s in range(len(supply))]
    best = 0
    for amounts in itertools.product(*[range(room[c] + 1) for c in cells]):
        flow = np.array(amounts).reshape(room.shape)
        if (flow.sum(axis=1) <= wanted).all() and (flow.sum(axis=0) <= supply).all():
            best = max(best, float(flow.sum(axis=0) @ scores))
    return best


def test_share_out_is_the_best_arrangement():
    rng = random.Random(5)
    for _ in range(60):
        pools, shelves = rng.choice([(2, 3), (3, 2)])
        wanted, supply = np.array([rng.randint(1, 4) for _ in range(pools)]), np.array([rng.randint(1, 3) for _ in range(shelves)])
        room = np.array([[rng.choice([0, 1, 2]) for _ in range(shelves)] for _ in range(pools)])
        scores = np.array(sorted((rng.random() for _ in range(shelves)), reverse=True))
        flow = balancing.share_out(wanted, supply, room)
        assert (flow >= 0).all() and (flow <= room).all() and (flow.sum(axis=1) <= wanted).all() and (flow.sum(axis=0) <= supply).all()
        assert abs(float(flow.sum(axis=0) @ scores) - best_by_trying(wanted, supply, room, scores)) < 1e-9


def check_limits(stops, requests, candidates):
    """Every stop is a candidate and nobody gets more than asked for; returns stops asked for and given."""
    asked = {r["request_id"]: min(r["n"], r["candidates"]) for r in requests if r["candidates"]}
    limit = -(-2 * sum(asked.values()) // len({c[1:] for c in candidates}))
    keys = [(r["request_id"], r["destination"], r["district"]) for r in stops]
    assert len(keys) == len(set(keys)) and set(keys) <= candidates
    for name, allowed in ((0, asked), (slice(1, 3), None)):
        counts = {}
        for k in keys:
            counts[k[name]] = counts.get(k[name], 0) + 1
        assert all(n <= (allowed[k] if allowed else limit) for k, n in counts.items())
    assert all(counts[r["destination"], r["district"]] == r["plans"] for r in stops)
    return sum(asked.values()), len(keys)


def test_plans_of_a_folder(spark, odd):
    scored = q.scored_table(spark, odd)
    tax = Taxonomy.from_table(spark.read.parquet(f"{odd}/taxonomy.parquet"))
    cat, groups, requests = planner.requests_and_candidates(scored, spark.read.parquet(f"{odd}/trip_requests.parquet"), tax)
    pairs = requests.select("request_id", "profile_id").join(planner.profile_candidates(cat, groups), "profile_id")
    candidates = {tuple(r) for r in pairs.select("request_id", "destination", "district").collect()}
    stops = balancing.balanced_stops(cat, groups, requests).collect()
    asked, given = check_limits(stops, requests.collect(), candidates)
    assert 0 < given <= asked
    assert balancing.balanced_stops(cat, groups, requests.limit(0)).count() == 0
