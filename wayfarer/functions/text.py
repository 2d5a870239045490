"""Lexicon sentiment and text-style features as Column expressions.

All features run inside the JVM: tokens come from one regular expression,
and the negation / intensifier walk is a ``zip_with`` of each token with its
predecessor, so no Python touches a review.  Project the token array once
(``tokenize``) and feed the column to the other functions; Catalyst keeps the
projection instead of re-running the regular expression per use.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.cleaning import WHITE_SPACE

# A token: a run of a-z that touches no other letter, digit or underscore.
# The class repeats one letter from outside the Basic Multilingual Plane
# (U+1D41A, already covered by \p{L}): a pattern holding such a character
# makes Java's look-behind step back over whole code points, so a letter
# written as a surrogate pair before a token is seen as a letter.
TOKEN_PATTERN = "(?<![\\p{L}\\p{N}_\U0001D41A])[a-z]+(?![\\p{L}\\p{N}_])"
# A word for word counts: a run of anything but white space.
WORD_PATTERN = "[^" + WHITE_SPACE[1:] + "+"
NOT_UPPERCASE_PATTERN = r"[^\p{IsUppercase}]"

# Polarity codes packed into one int per token: low two bits the polarity,
# +4 when the word is also an intensifier.
_NONE, _POSITIVE, _NEGATIVE, _NEGATION, _INTENSIFIER = 0, 1, 2, 3, 4

MAX_LEXICON_WORDS = 100_000



@dataclass(frozen=True)
class Lexicon:
    """Sentiment word lists.  A word may sit in several lists; for scoring it
    is a negation first, then positive, then negative."""

    positive: frozenset[str]
    negative: frozenset[str]
    negations: frozenset[str]
    intensifiers: frozenset[str]

    @classmethod
    def of(cls, positive: Iterable[str], negative: Iterable[str], negations: Iterable[str] = (), intensifiers: Iterable[str] = ()) -> "Lexicon":
        return cls(frozenset(positive), frozenset(negative), frozenset(negations), frozenset(intensifiers))

    @classmethod
    def from_table(cls, df: DataFrame, word: str = "word", polarity: str = "polarity") -> "Lexicon":
        """Compile a ``(word, polarity)`` table.  It is configuration, so its size
        is checked before it is brought to the driver and turned into literals."""
        rows = df.select(word, polarity).where(F.col(word).isNotNull()).distinct().limit(MAX_LEXICON_WORDS + 1).collect()
        if len(rows) > MAX_LEXICON_WORDS:
            raise ValueError(f"lexicon larger than {MAX_LEXICON_WORDS} entries; load it as a join table instead")
        lists: dict[str, set[str]] = {"positive": set(), "negative": set(), "negation": set(), "intensifier": set()}
        for r in rows:
            if r[1] in lists:
                lists[r[1]].add(r[0])
        return cls.of(lists["positive"], lists["negative"], lists["negation"], lists["intensifier"])

    def codes(self) -> dict[str, int]:
        out: dict[str, int] = {}
        for w in self.positive | self.negative | self.negations | self.intensifiers:
            if w in self.negations:
                code = _NEGATION
            elif w in self.positive:
                code = _POSITIVE
            elif w in self.negative:
                code = _NEGATIVE
            else:
                code = _NONE
            if w in self.intensifiers:
                code += _INTENSIFIER
            out[w] = code
        return out


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(text: Column | str) -> Column:
    """Lower-case a-z tokens of a text in order; NULL text gives an empty array."""
    lowered = F.lower(_col(text))
    return F.coalesce(F.regexp_extract_all(lowered, F.lit(TOKEN_PATTERN), 0), F.array().cast("array<string>"))


def sentiment_score(tokens: Column | str, lexicon: Lexicon) -> Column:
    """(pos - neg) / (pos + neg) over the tokens, in [-1, 1]; 0 without hits.

    A negation scores nothing and flips the next token only; a token after
    an intensifier weighs 1.5.  The flag is set only by the token right
    before, so one left-to-right ``aggregate`` whose accumulator carries the
    previous token's code scores the whole review in a single pass.
    """
    toks = _col(tokens)
    codes = lexicon.codes()
    if not codes:
        return F.lit(0.0)
    by_code: dict[int, list[str]] = {}
    for w, c in codes.items():
        by_code.setdefault(c, []).append(w)
    known = sorted(codes)
    start = F.struct(F.lit(_NONE).alias("prev"), F.lit(0.0).alias("net"), F.lit(0.0).alias("total"))

    def code_of(tok: Column) -> Column:
        # IN-lists of more than a few literals become hash-set lookups.
        expr = None
        for c, ws in sorted(by_code.items()):
            cond = tok.isin(sorted(ws))
            expr = F.when(cond, F.lit(c)) if expr is None else expr.when(cond, F.lit(c))
        return F.when(tok.isin(known), expr.otherwise(F.lit(_NONE))).otherwise(F.lit(_NONE))

    def step(acc: Column, code: Column) -> Column:
        pol, prev = code % 4, acc["prev"]
        base = F.when(pol == _POSITIVE, 1.0).when(pol == _NEGATIVE, -1.0).otherwise(0.0)
        weight = F.when(prev >= _INTENSIFIER, 1.5).otherwise(1.0)
        flip = F.when(prev % 4 == _NEGATION, -1.0).otherwise(1.0)
        signed = base * weight * flip
        return F.struct(code.alias("prev"), (acc["net"] + signed).alias("net"), (acc["total"] + F.abs(signed)).alias("total"))

    def finish(acc: Column) -> Column:
        return F.when(acc["total"] > 0, acc["net"] / acc["total"]).otherwise(F.lit(0.0))

    # Look each token up once, then walk the small integer codes.
    return F.aggregate(F.transform(toks, code_of), start, step, finish)


def lexicon_hits(tokens: Column | str, words: Iterable[str]) -> Column:
    """Number of distinct tokens that are in ``words``."""
    listed = sorted(words)
    return F.size(F.array_distinct(F.filter(_col(tokens), lambda t: t.isin(listed)))).cast("int") if listed else F.lit(0)


def char_count(text: Column | str) -> Column:
    """Length in Unicode code points; NULL gives 0."""
    return F.coalesce(F.length(_col(text)), F.lit(0)).cast("int")


def word_count(text: Column | str) -> Column:
    """Pieces left when splitting on white space (any Unicode White_Space, U+001C..U+001F)."""
    return F.coalesce(F.regexp_count(_col(text), F.lit(WORD_PATTERN)), F.lit(0)).cast("int")


def _occurrences(text: Column, ch: str) -> Column:
    return F.coalesce(F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit(""))), F.lit(0)).cast("int")


def exclamation_count(text: Column | str) -> Column:
    return _occurrences(_col(text), "!")


def question_count(text: Column | str) -> Column:
    return _occurrences(_col(text), "?")


def caps_ratio(text: Column | str) -> Column:
    """Code points with the Unicode Uppercase property over max(length, 1); NULL gives 0."""
    t = _col(text)
    upper = F.length(F.regexp_replace(t, NOT_UPPERCASE_PATTERN, "")).cast("double")
    return F.coalesce(upper / F.greatest(F.length(t), F.lit(1)), F.lit(0.0))
