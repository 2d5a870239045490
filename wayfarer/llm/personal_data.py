"""Finds personal data in texts and hides it: mail addresses, IP addresses, card and phone numbers.

Fixed patterns find what is written by the book. Looser ones then propose overlapping spans in what is left:
addresses with ``(at)`` or ``dot``, and every row of up to ``MAX_WORDS`` words within a stretch of digits.
Boosted trees score each proposal by its format and the text around it, and spans above the threshold of
their kind are added. The trees learn from a fixed number of made-up sentences, and the thresholds are set
on sentences kept apart from these.

Everything runs on array functions inside the row of a text, so nothing is shuffled, and repeated rows are
independent. A null or empty text has no spans.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.boosting import BoostedTrees, fit_boosted_trees
from wayfarer.llm.personal_examples import laid_out_sentences

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)
# Each run of name characters is tried once, from its start or from the end of the previous match.
_NAME = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++"
BASE = {
    EMAIL: _NAME + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    IP: r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    CARD: r"[0-9](?:[ -]?[0-9])++",
    PHONE: r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE_EMAIL = r"(?i)" + _NAME + r"(?: ?(?:@|\(at\)|\[at\]) ?| at )[a-z0-9-]++(?:(?:\.| \. | ?(?:\(dot\)|\[dot\]) ?| dot )[a-z0-9-]++)++"
LOOSE_IP = r"(?<![0-9A-Za-z:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![0-9A-Za-z:])"
NUMBERS = r"[+(]?[0-9](?:[ ()./-]{0,3}[0-9])++"
MIN_DIGITS, MAX_DIGITS, MAX_WORDS = 7, 19, 8
CONTEXT = 16
CONTACT = r"(?i)(?:tel|phone|telefon|call|mobile|fax|mail|contact|courriel|correo|card|account|kart|konto|carte|tarjeta|appel|llam|paid|host|server|login)[a-zé]*[.:]? ?\S{0,4} ?$"
OTHER = r"(?i)(?:version|isbn|no\.|nr\.|invoice|order|page|total|about|since|[$€£§#=\"]) ?$"
HIDDEN = "\u0001"
EXAMPLES = 6000
PRECISION = 0.99
_NOTHING = "array<struct<start: bigint, end: bigint, value: string, before: string, after: string>>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once."""
    return F.transform(F.array(value), body)[0]


def _running_sums(values: Column) -> Column:
    """Sums of an array up to each of its elements. Blocks keep the copying small in long arrays."""
    block = 256

    def within(part: Column) -> Column:
        start = F.array(F.lit(0).cast("bigint"))
        return F.aggregate(part, start, lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x)))

    firsts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(block))
    parts = F.transform(firsts, lambda i: within(F.slice(values, i, block)))

    def joined(p: Column) -> Column:
        totals = within(F.transform(p, lambda s: F.element_at(s, -1)))
        moved = lambda t: F.transform(p, lambda s, i: F.transform(F.slice(s, F.lit(2), F.lit(block)), lambda x: x + t[i]))
        return F.flatten(_let(totals, moved))

    return _let(parts, joined)


def _matches(text: Column, pattern: str, body: Callable[[Column, Column], Column], empty: Column) -> Column:
    """``body`` of the matches of a pattern and the pieces of text around them, if there are any."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    split = lambda m: _let(F.split(text, pattern, -1), lambda pieces: body(m, pieces))
    return _let(found, lambda m: F.when(F.size(m) > 0, split(m)).otherwise(empty))


def located(text: Column, pattern: str) -> Column:
    """All matches with their place in code points and the text on both sides."""

    def place(m: Column, pieces: Column) -> Column:
        ends = _running_sums(F.transform(m, lambda x, i: (F.length(pieces[i]) + F.length(x)).cast("bigint")))
        span = lambda end: lambda x, i: F.struct(
            (end[i] - F.length(x)).alias("start"), end[i].alias("end"), x.alias("value"),
            F.right(pieces[i], F.lit(CONTEXT)).alias("before"), F.left(pieces[i + 1], F.lit(CONTEXT)).alias("after"),
        )
        return _let(ends, lambda end: F.transform(m, span(end)))

    return _matches(text, pattern, place, F.array().cast(_NOTHING))


def _masked(text: Column, pattern: str, hide: Callable[[Column], Column]) -> Column:
    """The text with chosen matches blotted out, each character by one."""

    def blot(m: Column, pieces: Column) -> Column:
        kept = F.transform(m, lambda x, i: F.concat(pieces[i], F.when(hide(x), F.repeat(F.lit(HIDDEN), F.length(x))).otherwise(x)))
        return F.concat(F.array_join(kept, ""), F.element_at(pieces, -1))

    return _matches(text, pattern, blot, text)


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_check_digit(digits: Column) -> Column:
    """The Luhn test: every second digit from the right counts double, less 9 where that exceeds 9."""

    def worth(i: Column) -> Column:
        x = F.substr(digits, -i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, x).otherwise(2 * x - F.when(x > 4, 9).otherwise(0))

    places = F.sequence(F.lit(1), F.length(digits))
    return F.aggregate(places, F.lit(0), lambda total, i: total + worth(i)) % 10 == 0


def _is_base(kind: int) -> Callable[[Column], Column]:
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
    return {
        EMAIL: lambda value: F.lit(True),
        IP: lambda value: value.rlike(rf"^{part}(?:\.{part}){{3}}$"),
        CARD: lambda value: _let(digits_of(value), lambda d: F.length(d).between(12, 19) & F.when(F.length(d).between(12, 19), passes_check_digit(d)).otherwise(False)),
        PHONE: lambda value: F.length(digits_of(value)).between(9, 15),
    }[kind]


def _spans(found: Column, kind: int, base: bool) -> Column:
    return F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end"), F.lit(base).alias("base")))


def base_spans(text: Column) -> Column:
    """Spans that the fixed patterns find: start, kind, end and ``base``."""

    def of(kind: int) -> Column:
        return _spans(F.filter(located(text, BASE[kind]), lambda s: _is_base(kind)(s["value"])), kind, True)

    return F.concat(*[of(kind) for kind in BASE])


# Proposals --------------------------------------------------------------------


def _format(value: Column, before: Column, after: Column, source: int) -> Column:
    """Format and context of a proposal as small whole numbers."""
    count = lambda chars: F.length(value) - F.length(F.translate(value, chars, ""))
    first = F.left(value, F.lit(1))

    def with_digits(digits: Column, groups: Column) -> Column:
        sizes = F.transform(groups, lambda g: F.length(g))
        lucky = F.length(digits).between(12, 19)
        flags = [
            F.when(lucky, passes_check_digit(digits)).otherwise(False), before.rlike(CONTACT), before.rlike(OTHER), before.rlike(r"[A-Za-z0-9_.,:/=-]$"),
            after.rlike(r"^[A-Za-z0-9_:/=-]|^[.,][0-9]"), after.rlike(r"^ ?(?:[$€£%]|km|people)"), value.rlike(r"(?:^|[^0-9])(?:19|20)[0-9]{2}(?:[^0-9]|$)"),
            value.rlike(r"(?i)(?:com|org|net|[^a-z][a-z]{2})$"), value.rlike(r"\. [A-Z]"), value.rlike("^978"),
        ]
        numbers = [
            F.lit(source), F.length(value), F.length(digits), F.size(groups), F.coalesce(F.array_max(sizes), F.lit(0)), F.coalesce(F.get(sizes, F.lit(0)), F.lit(0)),
            F.coalesce(F.array_min(sizes), F.lit(0)), F.coalesce(F.get(sizes, F.size(sizes) - 1), F.lit(0)), count(" "), count("."), count("-"), count("/"), count("()"),
            count(":"), F.when(first == "0", 1).when(first == "+", 2).when(first == "(", 3).otherwise(0), count("@([")
        ]
        return F.transform(F.array(*[n.cast("int") for n in numbers], *[f.cast("int") for f in flags]), lambda n: F.least(n, F.lit(40)))

    return _let(digits_of(value), lambda d: _let(F.regexp_extract_all(value, F.lit("[0-9]+"), F.lit(0)), lambda g: with_digits(d, g)))


def _proposal(start: Column, value: Column, before: Column, after: Column, kind: Column, source: int) -> Column:
    return F.struct(
        start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"), kind.alias("kind"), _format(value, before, after, source).alias("format")
    )


def _whole(text: Column, pattern: str, kind: int) -> Column:
    """One proposal for each match."""
    return F.transform(located(text, pattern), lambda s: _proposal(s["start"], s["value"], s["before"], s["after"], F.lit(kind), kind))


def _number_rows(text: Column) -> Column:
    """For each word in a stretch of digits, the proposals that start there: rows of one to ``MAX_WORDS`` words."""

    def rows(stretch: Column) -> Column:
        def at(words: Column, ends: Column) -> Callable[[Column, Column], Column]:
            def propose(word: Column, i: Column) -> Column:
                def row(n: Column) -> Column:
                    value = F.array_join(F.slice(words, i + 1, n), " ")
                    before = F.when(i > 0, F.concat(F.get(words, i - 1), F.lit(" "))).otherwise(stretch["before"])
                    after = F.coalesce(F.concat(F.lit(" "), F.get(words, i + n)), stretch["after"])
                    start = stretch["start"] + ends[i] - F.length(word) - 1
                    kind = F.when(F.length(digits_of(value)) >= 12, CARD).otherwise(PHONE)
                    return _let(value, lambda v: _proposal(start, v, before, after, kind, CARD))

                def fits(n: Column) -> Column:
                    size = F.length(digits_of(F.array_join(F.slice(words, i + 1, n), "")))
                    return size.between(MIN_DIGITS, MAX_DIGITS) & (word != "") & (F.get(words, i + n - 1) != "")

                most = F.least(F.lit(MAX_WORDS), F.size(words) - i)
                return F.transform(F.filter(F.sequence(F.lit(1), most), fits), row)

            return propose

        lengths = lambda words: F.transform(words, lambda w: (F.length(w) + 1).cast("bigint"))
        return _let(F.split(stretch["value"], " ", -1), lambda words: _let(_running_sums(lengths(words)), lambda ends: F.transform(words, at(words, ends))))

    stretches = F.filter(located(text, NUMBERS), lambda s: F.length(digits_of(s["value"])) >= MIN_DIGITS)
    return F.flatten(F.transform(stretches, rows))


def _without_base(text: Column) -> Column:
    def hide(t: Column, kind: int) -> Column:
        return _let(t, lambda bound: _masked(bound, BASE[kind], _is_base(kind)))

    return reduce(hide, BASE, text)


def all_proposals(text: Column) -> Column:
    """Every span that the loose patterns propose outside the base spans."""
    return _let(_without_base(text), lambda t: F.concat(_whole(t, LOOSE_EMAIL, EMAIL), _whole(t, LOOSE_IP, IP), F.flatten(_number_rows(t))))


# The model --------------------------------------------------------------------


@dataclass
class PersonalDataModel:
    """Trees over the format of a proposal, and the score that each kind must reach."""

    trees: BoostedTrees
    thresholds: dict[int, float]

    def score(self, form: Column) -> Column:
        """Log odds that a proposal is personal."""

        def node(tree: int, place: int) -> Column:
            features, cuts, leaves = self.trees.features[tree], self.trees.cuts[tree], self.trees.leaves[tree]
            if place >= len(features):
                return F.lit(float(leaves[place - len(features)]))
            low, high = node(tree, 2 * place + 1), node(tree, 2 * place + 2)
            return F.when(form[int(features[place])] <= int(cuts[place]), low).otherwise(high)

        values = F.array(*[node(t, 0) for t in range(len(self.trees.features))])
        return F.aggregate(values, F.lit(self.trees.base), lambda total, v: total + v)

    def accepted(self, proposals: Column) -> Column:
        """Proposals above their threshold, with their score."""
        limit = F.create_map(*[F.lit(x) for pair in self.thresholds.items() for x in pair])
        scored = F.transform(proposals, lambda p: F.struct(
            self.score(p["format"]).alias("score"), p["end"].alias("end"), p["start"].alias("start"), p["kind"].alias("kind")
        ))
        return F.filter(scored, lambda p: p["score"] >= limit[p["kind"]])


def fit_personal_data(spark: SparkSession, examples: int = EXAMPLES, precision: float = PRECISION) -> PersonalDataModel:
    """Learns from three quarters of ``examples`` made-up sentences. On the rest, each kind gets the lowest
    threshold, but no less than even odds, from which on at least ``precision`` of its proposals are personal."""
    sentences = [(i, *s) for i, s in enumerate(laid_out_sentences(examples))]
    df = spark.createDataFrame(sentences, "id int, text string, starts array<int>, ends array<int>")
    rows = df.select("id", "starts", "ends", F.explode(all_proposals(F.col("text"))).alias("p"))
    right = F.array_contains(F.arrays_zip("starts", "ends"), F.struct(F.col("p.start").cast("int").alias("starts"), F.col("p.end").cast("int").alias("ends")))
    found = rows.select("id", "p.kind", "p.format", right.alias("label")).collect()
    forms, labels = np.array([r["format"] for r in found]), np.array([r["label"] for r in found], float)
    kinds, test = np.array([r["kind"] for r in found]), np.array([r["id"] % 4 == 0 for r in found])
    trees = fit_boosted_trees(forms[~test], labels[~test])
    scores = trees.log_odds(forms)
    thresholds = {}
    for kind in range(len(KINDS)):
        own = np.flatnonzero(test & (kinds == kind))
        own = own[np.argsort(-scores[own], kind="stable")]
        share = np.cumsum(labels[own]) / np.arange(1, len(own) + 1)
        enough = np.flatnonzero(share >= precision)
        thresholds[kind] = max(0.0, float(scores[own[enough[-1]]])) if len(enough) else float("inf")
    return PersonalDataModel(trees, thresholds)


def personal_spans(text: Column, model: PersonalDataModel) -> Column:
    """Personal data of a text by start: structs of ``start``, ``kind`` (a place in ``KINDS``), ``end``
    (exclusive) and ``base``, whether a fixed pattern found it.

    Where proposals for one stretch of digits overlap, the best one of the leftmost word wins, then the search
    goes on after it."""

    def chosen(t: Column) -> Column:
        best = F.transform(_number_rows(t), lambda row: F.array_max(model.accepted(row)))
        start = F.struct(F.lit(0).cast("bigint").alias("free"), F.array().cast("array<struct<score: double, end: bigint, start: bigint, kind: int>>").alias("kept"))
        take = lambda done, p: F.when(
            p.isNotNull() & (p["start"] >= done["free"]), F.struct(p["end"].alias("free"), F.concat(done["kept"], F.array(p)).alias("kept"))
        ).otherwise(done)
        numbers = F.aggregate(best, start, take, lambda done: done["kept"])
        added = F.concat(model.accepted(_whole(t, LOOSE_EMAIL, EMAIL)), model.accepted(_whole(t, LOOSE_IP, IP)), numbers)
        return F.transform(added, lambda p: F.struct(p["start"].alias("start"), p["kind"].alias("kind"), p["end"].alias("end"), F.lit(False).alias("base")))

    known = F.coalesce(text, F.lit(""))
    return _let(known, lambda t: F.array_sort(F.concat(base_spans(t), _let(_without_base(t), chosen))))


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets. Overlapping spans leave one mark each."""
    names = F.array(*[F.lit(f"[{k}]") for k in KINDS])

    def hide(t: Column) -> Column:
        start = F.struct(F.lit("").alias("tail"), F.length(t).cast("bigint").alias("at"))

        def step(done: Column, s: Column) -> Column:
            between = F.substr(t, (s["end"] + 1).cast("int"), F.greatest(done["at"] - s["end"], F.lit(0)).cast("int"))
            return F.struct(F.concat(names[s["kind"]], between, done["tail"]).alias("tail"), s["start"].alias("at"))

        return F.aggregate(F.reverse(spans), start, step, lambda done: F.concat(F.left(t, done["at"].cast("int")), done["tail"]))

    return _let(text, hide)


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what fixed patterns find, and all spans."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = docs.select("doc_id", personal_spans(F.col("text"), fit_personal_data(spark)).alias("spans"))
    names = F.array(*[F.lit(k) for k in KINDS])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    def columns(spans: Column) -> Column:
        base = F.filter(spans, lambda s: s["base"])
        count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("bigint")
        counts = [count(kind).alias(f"n_{name}") for kind, name in enumerate(KINDS)]
        return F.struct(*counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(spans).alias("spans"))

    return found.select("doc_id", _let(F.col("spans"), columns).alias("c")).select("doc_id", "c.*")
