"""Theme tags, travel zones and batch trip planning for a table of requests.

Planning works per request *profile*, not per request: candidates depend
only on the class floor and on which known tags a request asks for, and the
plan only on the profile and the number of stops.  Profiles are the
combinations that occur in the requests, however many labels the taxonomy
has; their number has no bound, so no join relies on a broadcast.  Results
are joined back to the requests on the profile key.

The greedy stop choice walks the candidates by descending score once and
never revisits a skipped row.  Its state changes only on a pick, so it is
computed in at most ``MAX_STOPS`` rounds.  The catalogue is numbered in walk
order once and cut into blocks of equal class, tags, zone and district; a round
looks up the next free place in the blocks, and lineage is cut after it.
Candidate counts and medians come from counts per class and tags.  A table of
profiles x catalogue exists only where a report asks for it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.operators.ordering import global_row_number

MAX_STOPS = 10
MIN_STOPS = 3
MIN_INTEREST_MATCHES = 3
UNROUTED_RANK = 99
GENERAL = "General"
OTHER_ZONE = "Other"
MAX_TAXONOMY_ROWS = 10_000
BLOCK_PLACES = 4096
GEM_BACKFILL = 2

# Pace -> share of days that get their own stop; anything else plans a stop a day.
PACE_RATES = {"relaxed": 0.5, "moderate": 0.75}
# Daily budget range per travel style; any other style uses the default.
STYLE_BUDGETS = {"budget": (30, 50), "luxury": (300, 500), "adventure": (50, 100)}
DEFAULT_BUDGET = (80, 150)
# Travel time between consecutive stops.
SAME_ZONE_TIME, HUB_TIME, OTHER_TIME = "1-2 hours", "3-4 hours", "4-6 hours"


@dataclass(frozen=True)
class Taxonomy:
    """Tagging and routing configuration (compiled from the taxonomy table)."""

    tags: tuple[tuple[str, tuple[str, ...]], ...]
    default_tags: dict[str, str] = field(default_factory=dict)
    zones: tuple[tuple[str, tuple[str, ...]], ...] = ()
    route: dict[str, int] = field(default_factory=dict)
    activities: dict[str, tuple[str, ...]] = field(default_factory=dict)

    @classmethod
    def from_table(cls, df: DataFrame) -> "Taxonomy":
        rows = df.select("kind", "label", "rank", "keyword").limit(MAX_TAXONOMY_ROWS + 1).collect()
        if len(rows) > MAX_TAXONOMY_ROWS:
            raise ValueError("taxonomy is configuration and must stay small")

        def ordered(kind: str) -> list[tuple[int, str, str]]:
            picked = [(r["rank"], r["label"], r["keyword"]) for r in rows if r["kind"] == kind and r["label"] is not None]
            return sorted(picked, key=lambda t: (t[0], t[1], t[2] is None, t[2] or ""))

        def grouped(kind: str) -> tuple[tuple[str, tuple[str, ...]], ...]:
            out: dict[str, list[str]] = {}
            for _, label, kw in ordered(kind):
                out.setdefault(label, [])
                if kw is not None and kw not in out[label]:
                    out[label].append(kw)
            return tuple((k, tuple(v)) for k, v in out.items())

        defaults: dict[str, str] = {}
        for _, label, kw in ordered("default_tag"):
            if kw is not None:
                defaults.setdefault(kw, label)
        route: dict[str, int] = {}
        for rank, label, _ in ordered("route"):
            route.setdefault(label, rank)
        acts: dict[str, list[str]] = {}
        for _, label, kw in ordered("activity"):
            if kw is not None:
                acts.setdefault(label, []).append(kw)
        return cls(grouped("tag"), defaults, grouped("zone"), route, {k: tuple(v) for k, v in acts.items()})

    @property
    def labels(self) -> list[str]:
        """Every label a destination can carry as a tag."""
        out = [t for t, _ in self.tags]
        for v in self.default_tags.values():
            if v not in out:
                out.append(v)
        if GENERAL not in out:
            out.append(GENERAL)
        return out

    @property
    def hub(self) -> str | None:
        hubs = [z for z, r in self.route.items() if r == 1]
        return hubs[0] if hubs else None


def _arr(values: Sequence[str]) -> Column:
    return F.array(*[F.lit(v) for v in values]) if values else F.array().cast("array<string>")


def _map(d: dict, value=lambda v: F.lit(v)) -> Column:
    if not d:
        return F.create_map().cast("map<string,string>")
    return F.create_map(*[x for k, v in sorted(d.items()) for x in (F.lit(k), value(v))])


def tags_of(destination: Column, district: Column, tax: Taxonomy) -> Column:
    """Tags in taxonomy order: a keyword inside the lower-cased name or the clean district;
    else the district's default tag; else General."""
    name = F.lower(destination)
    hits = [
        F.when(F.exists(_arr(kws), lambda k: (F.instr(name, k) > 0) | (F.instr(district, k) > 0)), F.lit(label))
        for label, kws in tax.tags if kws
    ]
    found = F.array_distinct(F.array_compact(F.array(*hits))) if hits else F.array().cast("array<string>")
    default = F.coalesce(F.try_element_at(_map(tax.default_tags), district), F.lit(GENERAL))
    return F.when(F.size(found) > 0, found).otherwise(F.array(default))


def zone_of(district: Column, tax: Taxonomy) -> Column:
    expr = None
    for label, kws in tax.zones:
        if not kws:
            continue
        cond = F.exists(_arr(kws), lambda k: F.instr(district, k) > 0)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(OTHER_ZONE) if expr is None else expr.otherwise(F.lit(OTHER_ZONE))


def route_rank(zone: Column, tax: Taxonomy) -> Column:
    return F.coalesce(F.try_element_at(_map(tax.route, lambda v: F.lit(int(v))), zone), F.lit(UNROUTED_RANK)).cast("int")


def destination_tags(scored: DataFrame, tax: Taxonomy) -> DataFrame:
    return scored.select("destination", "district", tags_of(F.col("destination"), F.col("district"), tax).alias("tags"))


def district_zones(scored: DataFrame, tax: Taxonomy) -> DataFrame:
    d = scored.select("district").where(F.col("district").isNotNull()).distinct()
    z = zone_of(F.col("district"), tax)
    return d.select("district", z.alias("zone"), route_rank(z, tax).alias("route_rank"))


def catalogue(scored: DataFrame, tax: Taxonomy) -> DataFrame:
    """Scored rows with tags, zone and route rank: the planner's view of a destination."""
    z = zone_of(F.col("district"), tax)
    return scored.select(
        "destination", "district", "experience_class", "experience_score", "review_count",
        "avg_sentiment", "avg_accommodation_grade",
        tags_of(F.col("destination"), F.col("district"), tax).alias("tags"),
        z.alias("zone"), route_rank(z, tax).alias("route_rank"),
    )


def valid_requests(requests: DataFrame) -> DataFrame:
    return requests.where(F.col("days").between(3, 14))


def with_profile(requests: DataFrame, tax: Taxonomy) -> DataFrame:
    """Adds the candidate profile: class floor, whether interests were given, and the known
    interest labels (sorted, distinct).  Unknown interests can never match a tag."""
    labels = tax.labels
    interests = F.coalesce(F.col("interests"), F.array().cast("array<string>"))
    known = F.array_sort(F.array_distinct(F.filter(interests, lambda x: F.array_contains(_arr(labels), x))))
    floor = F.when(F.col("min_class").isin(1, 2, 3), F.col("min_class")).otherwise(F.lit(0)).cast("int")
    return requests.withColumns(
        {
            "floor": floor,
            "asked": F.size(interests) > 0,
            "known_interests": known,
            "profile_id": F.concat_ws("\u001f", floor.cast("string"), (F.size(interests) > 0).cast("string"), F.array_join(known, "\u001e")),
        }
    )


def _floors_passed(cls: Column) -> Column:
    return F.array_compact(F.array(F.lit(0), F.when(cls >= 1, F.lit(1)), F.when(cls >= 2, F.lit(2)), F.when(cls == 3, F.lit(3))))


def group_key() -> Column:
    """Class and tags of a destination. A profile takes all destinations of a group or none."""
    return F.concat_ws("\u001f", F.col("experience_class").cast("string"), F.array_join("tags", "\u001e"))


def profile_groups(cat: DataFrame, profiles: DataFrame) -> DataFrame:
    """The groups of destinations that are candidates of each profile, with their sizes: those that match
    the interests when interests were given and at least three destinations match, else all that pass
    the floor.  Matches are counted by group, so no profile meets the catalogue row by row."""
    groups = cat.groupBy(group_key().alias("group"), "experience_class", "tags").agg(F.count(F.lit(1)).alias("rows"))
    floored = groups.withColumn("floor", F.explode(_floors_passed(F.col("experience_class"))))
    pairs = floored.join(profiles, "floor").withColumn("is_match", F.arrays_overlap("tags", "known_interests") & (F.size("known_interests") > 0))
    matches = pairs.groupBy("profile_id").agg(F.sum(F.when(F.col("is_match"), F.col("rows")).otherwise(0)).alias("matches"))
    by_interest = F.col("asked") & (F.col("matches") >= MIN_INTEREST_MATCHES)
    judged = pairs.join(matches, "profile_id").withColumn("by_interest", by_interest)
    return judged.where(~F.col("by_interest") | F.col("is_match")).select("profile_id", "group", "rows", "by_interest")


def profile_candidates(cat: DataFrame, groups: DataFrame) -> DataFrame:
    """Every candidate of every profile."""
    return groups.drop("rows").join(cat.withColumn("group", group_key()), "group").drop("group")


def stop_target(days: Column, pace: Column, candidates: Column) -> Column:
    rate = F.coalesce(F.try_element_at(_map(PACE_RATES, lambda v: F.lit(float(v))), pace), F.lit(1.0))
    return F.greatest(F.lit(MIN_STOPS), F.least(F.floor(days * rate), candidates, F.lit(MAX_STOPS))).cast("int")


def walk_index(numbered: DataFrame) -> DataFrame:
    """Destinations in walk order (``place``), cut into blocks of one group, zone and district each, with
    the first and last place of each block."""
    block = F.floor(F.col("place") / BLOCK_PLACES)
    blocks = numbered.groupBy(group_key().alias("group"), "zone", "district", block.alias("block")).agg(F.array_sort(F.collect_list("place")).alias("places"))
    return blocks.select("group", "zone", "district", "places", F.array_min("places").alias("low"), F.array_max("places").alias("high"))


def greedy_picks(index: DataFrame, groups: DataFrame, plans: DataFrame, max_rounds: int = MAX_STOPS) -> DataFrame:
    """Diverse picks per plan ``(plan_id, profile_id, n)``: ``pick_no`` and ``place``, one row per pick.

    A round looks up the next place after the last pick in every block whose zone and district are
    free.  Only the block in which the last pick lies is searched inside."""
    from wayfarer.plans.preprocess import materialize

    state = materialize(
        plans.select(
            "plan_id", "profile_id", "n", F.lit(0).alias("p"), F.lit(0).alias("last"),
            F.array().cast("array<string>").alias("zones"), F.array().cast("array<string>").alias("dists"),
        )
    )
    picks = state.select("plan_id", F.col("p").alias("pick_no"), F.col("last").alias("place")).where("pick_no > 0")
    p, n = F.col("p"), F.col("n")
    free = ((F.size("zones") < 3) | ~F.array_contains("zones", F.col("zone")) | (p > F.floor(n / 2))) & (
        ~F.array_contains("dists", F.col("district")) | (p > 0.7 * n)
    )
    following = F.when(F.col("low") > F.col("last"), F.col("low")).otherwise(F.array_min(F.filter("places", lambda x: x > F.col("last"))))
    for _ in range(max_rounds):
        active = state.where(p < n)
        met = active.join(groups.select("profile_id", "group"), "profile_id").join(index, "group").where((F.col("high") > F.col("last")) & free)
        chosen = met.select("plan_id", F.struct(following.alias("place"), "zone", "district").alias("c")).groupBy("plan_id").agg(F.min("c").alias("c"))
        state = materialize(
            active.join(chosen, "plan_id").select(
                "plan_id", "profile_id", "n", (p + 1).alias("p"), F.col("c.place").alias("last"),
                F.array_distinct(F.concat("zones", F.array("c.zone"))).alias("zones"),
                F.array_distinct(F.concat("dists", F.array("c.district"))).alias("dists"),
            )
        )
        if state.isEmpty():
            break
        picks = picks.unionByName(state.select("plan_id", F.col("p").alias("pick_no"), F.col("last").alias("place")))
    return materialize(picks)


def median_reviews(cat: DataFrame, groups: DataFrame) -> DataFrame:
    """Exact median ``review_count`` of the candidates of each profile, from counts per group and value."""
    counts = cat.where("review_count is not null").groupBy(group_key().alias("group"), "review_count").agg(F.count(F.lit(1)).alias("n"))
    merged = groups.join(counts, "group").groupBy("profile_id", "review_count").agg(F.sum("n").alias("n"))
    by_profile = Window.partitionBy("profile_id")
    ranked = merged.withColumn("upto", F.sum("n").over(by_profile.orderBy("review_count"))).withColumn("all", F.sum("n").over(by_profile))
    # The middle ranks are (all + 1) / 2, rounded down and up.
    middle = (F.col("upto") >= F.floor((F.col("all") + 1) / 2)) & (F.col("upto") - F.col("n") < F.floor(F.col("all") / 2) + 1)
    return ranked.where(middle).groupBy("profile_id").agg(((F.min("review_count") + F.max("review_count")) / 2).alias("median"))


def gem_flags(candidates: DataFrame, medians: DataFrame) -> DataFrame:
    """is_gem per profile candidate: class >= 2 and fewer reviews than the profile's median candidate."""
    gem = (F.col("experience_class") >= 2) & (F.col("review_count") < F.col("median"))
    return candidates.join(medians, "profile_id").withColumn("is_gem", gem).drop("median")


def _least_reviewed_so_far(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows, in table order, that have fewer reviews than all rows before them."""
    before = Window.partitionBy(*by).orderBy("destination", "district").rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("__low", F.min("review_count").over(before)).where("__low is null or review_count < __low").drop("__low")


def first_gems(cat: DataFrame, groups: DataFrame, medians: DataFrame, k: int = GEM_BACKFILL) -> DataFrame:
    """The first k gems of each profile in table order (destination, district).

    Whatever the median, the first gem of a group has fewer reviews than all rows before it; the second
    is such a row once these are taken away, and so on.  Only these few rows meet the profiles."""
    left = cat.where("experience_class >= 2 and review_count is not null").select(group_key().alias("group"), "destination", "district", "zone", "review_count")
    left = left.withColumn("__part", F.pmod(F.hash("destination", "district"), F.lit(64)))
    keys = ["group", "destination", "district"]
    layers = []
    for _ in range(k):
        layer = _least_reviewed_so_far(_least_reviewed_so_far(left, ["group", "__part"]), ["group"])
        layers.append(layer)
        left = left.join(layer.select(keys), keys, "left_anti")
    few = reduce(DataFrame.unionByName, layers)
    gems = groups.join(few, "group").join(medians, "profile_id").where(F.col("review_count") < F.col("median"))
    w = Window.partitionBy("profile_id").orderBy("destination", "district")
    return gems.withColumn("gem_no", F.row_number().over(w)).where(F.col("gem_no") <= k).select("profile_id", "gem_no", "destination", "district", "zone")


def backfill(picks: DataFrame, plans: DataFrame, gems: DataFrame) -> DataFrame:
    """Plans with gem backfill: for plans short of n, append gems whose destination name is
    not yet picked, in gem order, until n stops.  Plans and their picks are small (at most
    n + 2 rows each), so they are handled as arrays per plan."""
    stop = F.struct("pick_no", "destination", "district", "zone")
    per_plan = picks.groupBy("plan_id").agg(F.array_sort(F.collect_list(stop)).alias("stops"))
    gem_lists = gems.groupBy("profile_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("gem_no", "destination", "district", "zone"))),
                    lambda g: F.struct(g["destination"].alias("destination"), g["district"].alias("district"), g["zone"].alias("zone"))).alias("gems")
    )
    j = plans.join(per_plan, "plan_id", "left").join(gem_lists, "profile_id", "left")
    stops = F.coalesce(F.col("stops"), F.array().cast(per_plan.schema["stops"].dataType))
    names = F.transform(stops, lambda s: s["destination"])
    offered = F.coalesce(F.col("gems"), F.array().cast(gem_lists.schema["gems"].dataType))
    offered_before = lambda g, i: F.exists(F.slice(offered, F.lit(1), i), lambda x: x["destination"] == g["destination"])
    fresh = F.filter(offered, lambda g, i: ~F.array_contains(names, g["destination"]) & ~offered_before(g, i))
    room = F.greatest(F.col("n") - F.size(stops), F.lit(0))
    added = F.slice(fresh, 1, room)
    tagged_added = F.transform(added, lambda g, i: F.struct((F.size(stops) + i + 1).alias("pick_no"), g["destination"].alias("destination"), g["district"].alias("district"), g["zone"].alias("zone"), F.lit("gem").alias("source")))
    tagged_stops = F.transform(stops, lambda s: F.struct(s["pick_no"].alias("pick_no"), s["destination"].alias("destination"), s["district"].alias("district"), s["zone"].alias("zone"), F.lit("diverse").alias("source")))
    return j.select("plan_id", F.inline(F.concat(tagged_stops, tagged_added)))


def allocate_days(days: Column, stops: Column) -> Column:
    """Array of (start, end, nights, overflow) for ``stops`` stops over ``days`` days:
    end = min(round_half_even(start + days / stops - 0.5), days), the last stop ends on the
    last day, nights = max(1, end - start + 1), next start = end + 1."""
    init = F.array().cast("array<struct<start:int,end:int,nights:int,overflow:boolean>>")

    def step(acc: Column, i: Column) -> Column:
        start = F.when(F.size(acc) == 0, F.lit(1)).otherwise(F.element_at(acc, -1)["end"] + 1)
        raw = F.least(F.bround(start + days / stops - 0.5, 0).cast("int"), days)
        end = F.when(i == stops, days).otherwise(raw).cast("int")
        nights = F.greatest(F.lit(1), end - start + 1).cast("int")
        return F.concat(acc, F.array(F.struct(start.cast("int").alias("start"), end.alias("end"), nights.alias("nights"), (start > end).alias("overflow"))))

    return F.aggregate(F.sequence(F.lit(1), F.greatest(stops, F.lit(1))), init, step)


def activity_list(tags: Column, tax: Taxonomy, k: int = 4) -> Column:
    lookup = _map({t: list(v) for t, v in tax.activities.items()}, lambda v: _arr(v))
    general = _arr(list(tax.activities.get(GENERAL, ())))
    per_tag = F.flatten(F.transform(tags, lambda t: F.coalesce(F.try_element_at(lookup, t), F.array().cast("array<string>"))))
    chosen = F.when(F.size(per_tag) > 0, per_tag).otherwise(general)
    return F.slice(chosen, 1, k)


def sentiment_label(avg_sentiment: Column) -> Column:
    return F.when(avg_sentiment > 0.2, "positive").when(avg_sentiment > -0.1, "mixed").otherwise("needs_attention")


def grade_letter(avg_grade: Column) -> Column:
    r = F.bround(avg_grade, 0)
    return F.when(avg_grade > 0, F.when(r == 4, "A").when(r == 3, "B").when(r == 2, "C").when(r == 1, "D"))


def travel_time(zone: Column, next_zone: Column, hub: str | None) -> Column:
    in_hub = (zone == F.lit(hub)) | (next_zone == F.lit(hub)) if hub is not None else F.lit(False)
    return F.when(zone == next_zone, SAME_ZONE_TIME).when(in_hub, HUB_TIME).otherwise(OTHER_TIME)


def trip_budget(requests: DataFrame) -> DataFrame:
    lows = _map({k: v[0] for k, v in STYLE_BUDGETS.items()}, lambda v: F.lit(int(v)))
    highs = _map({k: v[1] for k, v in STYLE_BUDGETS.items()}, lambda v: F.lit(int(v)))
    lo = F.coalesce(F.try_element_at(lows, F.col("style")), F.lit(DEFAULT_BUDGET[0])).cast("int")
    hi = F.coalesce(F.try_element_at(highs, F.col("style")), F.lit(DEFAULT_BUDGET[1])).cast("int")
    return valid_requests(requests).select(
        "request_id", lo.alias("daily_low"), hi.alias("daily_high"),
        (lo * F.col("days")).cast("int").alias("total_low"), (hi * F.col("days")).cast("int").alias("total_high"),
    )


@dataclass
class TripPlan:
    """All planning tables of one batch of requests.

    ``requests``: valid requests with profile, candidate count, n and plan_id.
    ``candidates``: per profile.  ``stops``: ordered stops per plan.
    """

    requests: DataFrame
    candidates: DataFrame
    gems: DataFrame
    diverse: DataFrame
    stops: DataFrame
    catalogue: DataFrame

    def per_request(self, plan_table: DataFrame) -> DataFrame:
        return self.requests.select("request_id", "plan_id", "days", "hidden_gems").join(plan_table, "plan_id")


def requests_and_candidates(scored: DataFrame, requests: DataFrame, tax: Taxonomy) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The catalogue numbered in walk order, the groups of destinations that each profile may visit, and the
    valid requests with their profile, number of candidates and stops to plan (``n``)."""
    from wayfarer.plans.preprocess import materialize

    order = [F.desc("experience_score"), F.asc("destination"), F.asc("district")]
    cat = materialize(global_row_number(catalogue(scored, tax), order, "place"))
    reqs = with_profile(valid_requests(requests), tax)
    profiles = materialize(reqs.select("profile_id", "floor", "asked", "known_interests").distinct())
    groups = materialize(profile_groups(cat, profiles))
    counts = groups.groupBy("profile_id").agg(F.sum("rows").alias("candidates"))
    reqs = reqs.join(counts, "profile_id", "left").withColumn("candidates", F.coalesce("candidates", F.lit(0)).cast("bigint"))
    return cat, groups, reqs.withColumn("n", stop_target(F.col("days"), F.col("pace"), F.col("candidates")))


def plan_trips(scored: DataFrame, requests: DataFrame, tax: Taxonomy) -> TripPlan:
    """Plans every valid request against the whole catalogue (see the module notes)."""
    from wayfarer.plans.preprocess import materialize

    cat, groups, reqs = requests_and_candidates(scored, requests, tax)
    gems_wanted = F.coalesce(F.col("hidden_gems"), F.lit(False))
    reqs = reqs.withColumn("plan_id", F.concat_ws("\u001d", "profile_id", F.col("n").cast("string"), gems_wanted.cast("string")))
    reqs = materialize(reqs)
    plans = reqs.select("plan_id", "profile_id", "n", gems_wanted.alias("gems")).distinct()
    # The greedy pick depends on (profile, n) only; plans with and without gem backfill share it.
    walk_key = F.concat_ws("\u001d", "profile_id", F.col("n").cast("string"))
    walks = plans.select(walk_key.alias("plan_id"), "profile_id", "n").distinct()
    picks = greedy_picks(materialize(walk_index(cat)), groups, walks)
    shared = picks.join(cat.select("place", "destination", "district", "zone"), "place").drop("place").withColumnRenamed("plan_id", "__walk")
    diverse = materialize(plans.select("plan_id", walk_key.alias("__walk")).join(shared, "__walk").drop("__walk"))
    medians = materialize(median_reviews(cat, groups))
    gems = first_gems(cat, groups, medians)
    candidates = profile_candidates(cat.drop("place"), groups)
    gem_plans = plans.where("gems")
    plain = diverse.join(plans.where(~F.col("gems")).select("plan_id"), "plan_id").withColumn("source", F.lit("diverse"))
    filled = backfill(diverse.join(gem_plans.select("plan_id"), "plan_id"), gem_plans.select("plan_id", "profile_id", "n"), gems)
    stops = plain.unionByName(filled)
    w = Window.partitionBy("plan_id").orderBy("route_rank", "pick_no")
    facts = cat.select("destination", "district", "route_rank", "tags", "experience_score", "avg_sentiment", "avg_accommodation_grade")
    ordered = stops.join(facts, ["destination", "district"])
    ordered = materialize(ordered.withColumn("stop_no", F.row_number().over(w).cast("int")))
    return TripPlan(reqs, candidates, gem_flags(candidates, medians), diverse, ordered, cat)
