"""Language identification by cross-parsing entropy.

Each language is known by a reference text. A document is parsed from left to right into the longest
phrases that occur in the reference; the fewer phrases it takes, for the length of the reference, the
closer the two are. A suffix automaton of the reference finds the longest phrases in one step per
character. Automata are stored as dense tables, so many passages advance together in numpy.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.window import Window

UNDETERMINED = "und"
PASSAGE = 512  # characters parsed as one lane; every passage of a text is parsed
CHUNK_CHARS = 1 << 20
LETTERS = 96  # frequent letters with a code of their own; rarer ones share a code per Unicode block
BLOCK_CODES = 16
FIRST_LETTER = 2  # code 0 pads a lane, code 1 stands for any run of characters that are no letters


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``codes``."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for code in codes:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and code not in moves[p]:
            moves[p][code] = new
            p = link[p]
        if p >= 0:
            q = moves[p][code]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and moves[p].get(code) == q:
                    moves[p][code] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return moves


def letter_codes(letters: str) -> np.ndarray:
    """The code of every Unicode character, given the frequent letters."""
    table = np.ones(0x110000, np.uint8)
    for point in range(0x110000):
        if chr(point).isalpha():
            table[point] = FIRST_LETTER + len(letters) + (point >> 7) % BLOCK_CODES
    for i, letter in enumerate(letters):
        table[ord(letter)] = FIRST_LETTER + i
    return table


def encode(text: str, table: np.ndarray) -> np.ndarray:
    """Codes of the lower-cased text, with one code for each run of characters that are no letters."""
    codes = table[np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)]
    keep = codes != 1
    keep[1:] |= codes[:-1] != 1
    return codes[keep]


@dataclass
class LanguageModel:
    """Suffix automata of all languages in one table.

    ``steps[state + code]`` is twice the next state, plus 1 if a new phrase had to begin. States are
    multiples of the number of codes.
    """

    languages: list[str]
    letters: str
    roots: np.ndarray
    weights: np.ndarray
    steps: np.ndarray

    @classmethod
    def fit(cls, references: dict[str, str]) -> LanguageModel:
        languages = sorted(references)
        counts = Counter("".join(references[x].lower() for x in languages))
        letters = "".join(c for c, _ in sorted(counts.items(), key=lambda x: (-x[1], x[0])) if c.isalpha())[:LETTERS]
        table = letter_codes(letters)
        n_codes = FIRST_LETTER + len(letters) + BLOCK_CODES
        steps, roots, weights, base = [], [], [], 0
        for language in languages:
            codes = encode(references[language], table).tolist()
            moves = suffix_automaton(codes)
            root = np.full(n_codes, base * n_codes * 2 + 1, np.int64)
            for code, state in moves[0].items():
                root[code] = (base + state) * n_codes * 2 + 1
            own = np.tile(root, (len(moves), 1))
            own[:, 0] = (base + np.arange(len(moves))) * n_codes * 2
            for state, known in enumerate(moves[1:], 1):  # at the root every step begins a phrase
                for code, after in known.items():
                    own[state, code] = (base + after) * n_codes * 2
            roots.append(base * n_codes)
            weights.append(math.log2(len(codes) + 2))
            steps.append(own.ravel())
            base += len(moves)
        if base * n_codes * 2 >= 1 << 31:
            raise ValueError("the reference texts are too long for one table")
        return cls(languages, letters, np.array(roots, np.int32), np.array(weights), np.concatenate(steps or [np.zeros(0)]).astype(np.int32))

    def phrases(self, lanes: np.ndarray) -> np.ndarray:
        """Number of phrases per language (rows) and lane (columns); ``lanes`` holds one step per row."""
        state = np.repeat(self.roots[:, None], lanes.shape[1], axis=1)
        count = np.zeros(state.shape, np.int32)
        for codes in lanes:
            after = self.steps[state + codes]
            count += after & 1
            state = after >> 1
        return count

    def predict(self, texts: list[str | None], table: np.ndarray) -> list[tuple[str, float]]:
        """Language and confidence of each text."""
        out: list[tuple[str, float]] = [(UNDETERMINED, 0.0)] * len(texts)
        held: list[tuple[int, np.ndarray]] = []
        size = 0
        for i, text in enumerate(texts):
            codes = encode(text, table) if text else np.zeros(0, np.uint8)
            if len(self.languages) and (codes > 1).any():
                held.append((i, codes))
                size += len(codes)
            if held and (size >= CHUNK_CHARS or i == len(texts) - 1):
                self._settle(held, out)
                held, size = [], 0
        if held:
            self._settle(held, out)
        return out

    def _settle(self, held: list[tuple[int, np.ndarray]], out: list[tuple[str, float]]) -> None:
        widths = np.array([-(-len(codes) // PASSAGE) for _, codes in held])
        first = np.r_[0, np.cumsum(widths)]
        lanes = np.zeros((first[-1], PASSAGE), np.uint8)
        flat = lanes.ravel()
        for (_, codes), start in zip(held, first):
            flat[start * PASSAGE : start * PASSAGE + len(codes)] = codes
        phrases = np.add.reduceat(self.phrases(np.ascontiguousarray(lanes.T).astype(np.int32)), first[:-1], axis=1)
        cost = phrases * self.weights[:, None]
        best = cost.argmin(axis=0)
        confidence = 1 / ((cost.min(axis=0) / cost) ** 8).sum(axis=0)
        for (i, _), language, score in zip(held, best, confidence):
            out[i] = (self.languages[language], float(score))


def reference_texts(labelled: DataFrame, passages: int = 80, passage_chars: int = 300) -> dict[str, str]:
    """A reference text per language from rows (``id``, ``text``, ``lang``).

    The sample is bounded: ``passages`` documents per language, picked by a hash of their id, give
    one passage of ``passage_chars`` characters each, at a hashed position of the text.
    """
    order = F.xxhash64("id", F.length("text"))
    place = F.pmod(order, F.greatest(F.length("text") - passage_chars, F.lit(0)) + 1).cast("int") + 1
    ranked = labelled.where("lang is not null and text is not null").select(
        "lang", order.alias("h"), F.substring("text", place, F.lit(passage_chars)).alias("passage")
    )
    first = F.row_number().over(Window.partitionBy("lang").orderBy("h", "passage"))
    rows = ranked.withColumn("n", first).where(F.col("n") <= passages).select("lang", "n", "passage").collect()
    out: dict[str, list[str]] = {}
    for row in sorted(rows):
        out.setdefault(row.lang, []).append(row.passage)
    return {lang: "\n".join(parts) for lang, parts in out.items() if any(map(str.isalpha, "".join(parts)))}


def identify(model: LanguageModel, text: Column, spark) -> Column:
    """``struct<lang, score>`` of a text column. A null text, or one without a letter, is ``und``
    with score 0; otherwise the score runs from 1 / languages (no preference) to 1."""
    shared = spark.sparkContext.broadcast(model)

    @pandas_udf("lang string, score double")
    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        table = letter_codes(model.letters)
        for texts in batches:
            yield pd.DataFrame(model.predict(texts.tolist(), table), columns=["lang", "score"])

    return identified(text)


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a row is set aside for tests: a quarter of all ids, by their checksum."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 4 == 2, F.lit(False))


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Learns the languages of documents (``doc_id``, ``text``, ``lang``) that are not held out."""
    known = docs.where(~held_out()).select(F.col("doc_id").alias("id"), "text", "lang")
    return LanguageModel.fit(reference_texts(known))


def document_languages(spark, sf_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = docs.select("doc_id", identify(fit_languages(docs), F.col("text"), spark).alias("found"))
    return found.select("doc_id", held_out().alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score")
