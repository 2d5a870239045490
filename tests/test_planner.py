"""Trip planning against a direct, row-by-row Python version of the same rules."""

from __future__ import annotations

import dataclasses
import statistics

import pytest

from pyspark.sql import functions as F

from wayfarer.operators import planner
from wayfarer.plans import queries as q
from wayfarer.sources.tables import read_input


def _brute_force(cat_rows, requests, tax):
    labels = set(tax.labels)
    out = {}
    for r in requests:
        days = r["days"]
        if days is None or not 3 <= days <= 14:
            continue
        floor = r["min_class"] if r["min_class"] in (1, 2, 3) else 0

        def passes(c):
            return floor == 0 or (c >= floor if floor < 3 else c == 3)

        floor_rows = [c for c in cat_rows if passes(c["experience_class"])]
        interests = r["interests"] or []
        known = {x for x in interests if x in labels}
        matches = [c for c in floor_rows if known & set(c["tags"])]
        cands = matches if interests and len(matches) >= 3 else floor_rows
        rate = {"relaxed": 0.5, "moderate": 0.75}.get(r["pace"], 1.0)
        n = max(3, min(int(days * rate), len(cands), 10))
        walk = sorted(cands, key=lambda c: (-c["experience_score"], c["destination"], c["district"]))
        picks, zones, dists = [], set(), set()
        for c in walk:
            p = len(picks)
            if p >= n:
                break
            if (len(zones) < 3 or c["zone"] not in zones or p > n // 2) and (c["district"] not in dists or p > 0.7 * n):
                picks.append((c["destination"], c["district"], c["zone"], "diverse"))
                zones.add(c["zone"])
                dists.add(c["district"])
        if r["hidden_gems"] and len(picks) < n and cands:
            med = statistics.median([c["review_count"] for c in cands])
            gems = sorted(
                [c for c in cands if c["experience_class"] >= 2 and c["review_count"] < med],
                key=lambda c: (c["destination"], c["district"]),
            )[:2]
            names = {p[0] for p in picks}
            for g in gems:
                if len(picks) >= n:
                    break
                if g["destination"] not in names:
                    picks.append((g["destination"], g["district"], g["zone"], "gem"))
                    names.add(g["destination"])
        ranks = {c["destination"] + "\u0000" + c["district"]: c["route_rank"] for c in cat_rows}
        ordered = sorted(enumerate(picks, 1), key=lambda t: (ranks[t[1][0] + "\u0000" + t[1][1]], t[0]))
        out[r["request_id"]] = [(i, pk, p[0], p[1], p[2], p[3]) for i, (pk, p) in enumerate(ordered, 1)]
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_plans_match_brute_force(spark, request, folder):
    sf001 = request.getfixturevalue(folder)
    tax = q._taxonomy(spark, sf001)
    cat = planner.catalogue(q.scored_table(spark, sf001), tax).collect()
    requests = read_input(spark, sf001, "trip_requests").collect()
    want = _brute_force(cat, requests, tax)
    assert _stops(q.trip_plan(spark, sf001)) == {k: v for k, v in want.items() if v}


def test_taxonomy_with_many_labels(spark, sf0001):
    tax = q._taxonomy(spark, sf0001)
    tax = dataclasses.replace(tax, tags=tax.tags + tuple((f"Theme {c}", (c,)) for c in "bcdfghjklmnpqr"))
    scored = q.scored_table(spark, sf0001)
    asked = F.concat(F.coalesce("interests", F.array().cast("array<string>")), F.array(F.lit("Theme k")))
    requests = read_input(spark, sf0001, "trip_requests").withColumn("interests", asked).limit(40).cache()
    want = _brute_force(planner.catalogue(scored, tax).collect(), requests.collect(), tax)
    assert _stops(planner.plan_trips(scored, requests, tax)) == {k: v for k, v in want.items() if v}


def _stops(plan):
    got: dict = {}
    rows = plan.per_request(plan.stops).select("request_id", "stop_no", "pick_no", "destination", "district", "zone", "source").collect()
    for r in rows:
        got.setdefault(r["request_id"], []).append((r["stop_no"], r["pick_no"], r["destination"], r["district"], r["zone"], r["source"]))
    return {k: sorted(v) for k, v in got.items()}


def test_day_allocation_examples(spark):
    df = spark.createDataFrame([(7, 5), (6, 3), (3, 1)], "days int, m int")
    got = [r[0] for r in df.select(planner.allocate_days(F.col("days"), F.col("m"))).collect()]
    as_tuples = [[(a["start"], a["end"], a["nights"], a["overflow"]) for a in g] for g in got]
    assert as_tuples[0] == [(1, 2, 2, False), (3, 4, 2, False), (5, 6, 2, False), (7, 7, 1, False), (8, 7, 1, True)]
    assert as_tuples[1] == [(1, 2, 2, False), (3, 4, 2, False), (5, 6, 2, False)]
    assert as_tuples[2] == [(1, 3, 3, False)]


def test_stop_budget_examples(spark):
    df = spark.createDataFrame([(7, "moderate", 100), (7, "moderate", 2), (10, None, 50), (14, "relaxed", 4)], "days int, pace string, c long")
    got = [r[0] for r in df.select(planner.stop_target(F.col("days"), F.col("pace"), F.col("c"))).collect()]
    assert got == [5, 3, 10, 4]


def test_tags_match_substrings(spark):
    # A made-up taxonomy: substrings count anywhere in the name or the district.
    tax = planner.Taxonomy(tags=(("Plantations", ("tea",)), ("Shoreline", ("bay",))), default_tags={"glen": "Peaks"})
    df = spark.createDataFrame([("Steamer Pier", "north"), ("Old Fort", "glen"), ("Quiet Spot", "east"), ("Tea Bay", "x")], "destination string, district string")
    got = [r[0] for r in df.select(planner.tags_of(F.col("destination"), F.col("district"), tax)).collect()]
    assert got == [["Plantations"], ["Peaks"], ["General"], ["Plantations", "Shoreline"]]


def test_gems_of_one_name_are_added_once(spark):
    from wayfarer.operators.planner import backfill

    picks = spark.createDataFrame([(1, 1, "Bay", "north", "N")], "plan_id int, pick_no int, destination string, district string, zone string")
    plans = spark.createDataFrame([(1, "p", 4)], "plan_id int, profile_id string, n int")
    gems = spark.createDataFrame([("p", 1, "Cove", "east", "E"), ("p", 2, "Cove", "west", "W")], "profile_id string, gem_no int, destination string, district string, zone string")
    got = backfill(picks, plans, gems).collect()
    assert [(r.pick_no, r.destination, r.district, r.source) for r in got] == [(1, "Bay", "north", "diverse"), (2, "Cove", "east", "gem")]
