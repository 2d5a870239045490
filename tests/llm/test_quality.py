"""The quality network: chunks, gradients, odd texts and held-out accuracy."""

import numpy as np
from pyspark.sql import functions as F

from wayfarer.llm.quality import CHUNK, STEP, QualityNetwork, chunk_bytes, document_quality, fit_quality, quality_score


def test_chunks_cover_every_byte():
    for n in (0, 1, CHUNK - 1, CHUNK, CHUNK + 1, 1000):
        text = "".join(chr(33 + i % 90) for i in range(n))
        chunks = chunk_bytes(text)
        joined = b"".join(c[:STEP].tobytes() for c in chunks[:-1]) + chunks[-1].tobytes()
        assert joined.rstrip(b"\0").decode() == text


def test_gradients_equal_differences():
    network = QualityNetwork.fresh(1)
    for k in network.weights:
        network.weights[k] = network.weights[k].astype(np.float64)
    texts, labels = ["some text, not long", "ANOTHER!! text" * 9], np.array([1.0, 0.0])
    chunks = [chunk_bytes(t) for t in texts]
    loss = lambda: -np.log(np.abs(1 - labels - network.scores(texts))).mean()
    for name, gradient in network.gradients(chunks, labels, np.ones(2)).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        value = network.weights[name][at]
        network.weights[name][at] = value + 1e-3
        high = loss()
        network.weights[name][at] = value - 1e-3
        low = loss()
        network.weights[name][at] = value
        assert abs((high - low) / 2e-3 - gradient[at]) < 0.02 * abs(gradient[at]) + 1e-4


def test_odd_texts(spark):
    network = fit_quality(["good words here", "BAD!! ###"] * 20, np.array([1.0, 0.0] * 20))
    df = spark.createDataFrame([(1, None), (2, ""), (3, "good words here" * 5000)], "i int, t string")
    got = {r.i: r.s for r in df.select("i", quality_score(network, F.col("t"), spark).alias("s")).collect()}
    assert got[1] == got[2] and all(0 <= s <= 1 for s in got.values()) and got[3] > 0.5


def test_held_out_accuracy(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    got = document_quality(spark, sf001).where("held_out").join(labels, "doc_id")
    assert got.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.9
