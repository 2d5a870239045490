"""Document quality by a byte-level convolutional network in numpy.

The bytes of a text are cut into overlapping chunks that cover all of it. Learned filters respond to
each chunk, the strongest response of each filter is kept, and a small dense layer turns these into one
probability. The network is trained on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from wayfarer.llm.language import held_out

CHUNK, STEP = 16, 8  # bytes of a chunk, and from one to the next
EMBEDDING, FILTERS, HIDDEN = 8, 32, 16
BLOCK = 1 << 14  # chunks handled at once


def chunk_bytes(text: str | None) -> np.ndarray:
    """The overlapping chunks of a text, as rows of bytes; zeros fill the last one. An empty text is one
    chunk of zeros."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    rows = max(1, -(-(len(data) - CHUNK) // STEP) + 1)
    padded = np.zeros((rows - 1) * STEP + CHUNK, np.uint8)
    padded[: len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::STEP]


@dataclass
class QualityNetwork:
    """Weights: byte embedding, filters, dense layer and output."""

    weights: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, seed: int) -> QualityNetwork:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        zeros = lambda *shape: np.zeros(shape, np.float32)
        return cls(
            {
                "embedding": rng.standard_normal((256, EMBEDDING)).astype(np.float32) * 0.5,
                "filters": draw(CHUNK * EMBEDDING, FILTERS),
                "filter_bias": zeros(FILTERS),
                "dense": draw(FILTERS, HIDDEN),
                "dense_bias": zeros(HIDDEN),
                "out": draw(HIDDEN, 1),
                "out_bias": zeros(1),
            }
        )

    def pooled(self, chunks: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Strongest response of each filter per text; ``starts`` has the first chunk of each."""
        w = self.weights
        out = np.full((len(starts), FILTERS), -np.inf, np.float32)
        for low in range(0, len(chunks), BLOCK):
            high = min(low + BLOCK, len(chunks))
            response = w["embedding"][chunks[low:high]].reshape(high - low, -1) @ w["filters"]
            first = np.searchsorted(starts, low, "right") - 1
            last = np.searchsorted(starts, high, "left")
            cuts = np.maximum(starts[first:last] - low, 0)
            out[first:last] = np.maximum(out[first:last], np.maximum.reduceat(response, cuts))
        return out

    def head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        w = self.weights
        active = np.maximum(pooled + w["filter_bias"], 0)
        hidden = np.maximum(active @ w["dense"] + w["dense_bias"], 0)
        return active, hidden, 1 / (1 + np.exp(-(hidden @ w["out"] + w["out_bias"])[:, 0]))

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        """Probability of good quality for each text."""
        out = []
        held, size = [], 0
        for i, text in enumerate(texts):
            held.append(chunk_bytes(text))
            size += len(held[-1])
            if size >= BLOCK or i == len(texts) - 1:
                starts = np.r_[0, np.cumsum([len(c) for c in held])[:-1]]
                out.append(self.head(self.pooled(np.concatenate(held), starts))[2])
                held, size = [], 0
        return np.concatenate(out) if out else np.zeros(0)

    def gradients(self, texts: list[np.ndarray], labels: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        """Of the logistic loss. Only the chunk that a filter responds to most takes part."""
        w = self.weights
        strongest = np.empty((len(texts), FILTERS, CHUNK), np.uint8)
        pooled = np.empty((len(texts), FILTERS), np.float32)
        for i, chunks in enumerate(texts):
            response = w["embedding"][chunks].reshape(len(chunks), -1) @ w["filters"]
            best = response.argmax(axis=0)
            strongest[i], pooled[i] = chunks[best], response[best, np.arange(FILTERS)]
        active, hidden, chance = self.head(pooled)
        d_out = ((chance - labels) * weight / len(texts)).astype(np.float32)[:, None]
        d_hidden = (d_out @ w["out"].T) * (hidden > 0)
        d_pooled = (d_hidden @ w["dense"].T) * (active > 0)
        embedded = w["embedding"][strongest].reshape(len(texts), FILTERS, -1)
        d_embedded = (d_pooled[:, :, None] * w["filters"].T).reshape(-1, EMBEDDING)
        d_embedding = np.zeros_like(w["embedding"])
        np.add.at(d_embedding, strongest.ravel(), d_embedded)
        return {
            "embedding": d_embedding,
            "filters": np.einsum("nf,nfc->cf", d_pooled, embedded),
            "filter_bias": d_pooled.sum(axis=0),
            "dense": active.T @ d_hidden,
            "dense_bias": d_hidden.sum(axis=0),
            "out": hidden.T @ d_out,
            "out_bias": d_out.sum(axis=0),
        }


def fit_quality(texts: list[str], labels: np.ndarray, epochs: int = 20, batch: int = 32, rate: float = 0.004, seed: int = 3) -> QualityNetwork:
    """Trains with Adam on whole texts; both labels weigh the same in total."""
    network = QualityNetwork.fresh(seed)
    if not len(texts):
        return network
    chunks = [chunk_bytes(text) for text in texts]
    share = np.clip(labels.mean(), 0.01, 0.99)
    weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    rng = np.random.default_rng(seed)
    mean = {k: np.zeros_like(v) for k, v in network.weights.items()}
    square = {k: np.zeros_like(v) for k, v in network.weights.items()}
    step, steps = 0, epochs * -(-len(texts) // batch)
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for low in range(0, len(order), batch):
            own = order[low : low + batch]
            step += 1
            for k, g in network.gradients([chunks[i] for i in own], labels[own], weight[own]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                ahead = (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)
                network.weights[k] -= (rate * (1 - step / (steps + 1)) * ahead).astype(np.float32)
    return network


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int = 800, longest: int = 20_000) -> tuple[list[str], np.ndarray]:
    """Texts and 0/1 labels of at most ``per_label`` documents of each label, picked by a hash of their
    id. Only documents of up to ``longest`` characters are used for training, which bounds the sample."""
    order = Window.partitionBy("quality").orderBy(F.xxhash64("doc_id"), "doc_id")
    known = labels.where("quality is not null and doc_id is not null").select("doc_id", F.col("quality").cast("int"))
    picked = known.withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_label).select("doc_id", "quality")
    texts = docs.select("doc_id", "text").where(F.length("text") <= longest)
    rows = texts.join(F.broadcast(picked), "doc_id").collect()  # two labels, so the picked rows have a bound
    rows.sort(key=lambda r: (r.doc_id, r.text))
    return [r.text for r in rows], np.array([r.quality for r in rows], float)


def quality_score(network: QualityNetwork, text: Column, spark) -> Column:
    """Probability, 0 to 1, that a whole text is of good quality. Null counts as empty, and empty texts
    get a score like all others."""
    shared = spark.sparkContext.broadcast(network)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.scores(texts.tolist()), dtype="float64")

    score.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return pandas_udf(score, DoubleType())(text.cast("string"))


def document_quality(spark, sf_dir: str) -> DataFrame:
    """Quality of every document, learned from labelled documents that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out())
    network = fit_quality(*labelled_sample(docs, labels))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score(network, F.col("text"), spark).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.7, 1).otherwise(0))
