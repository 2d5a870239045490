"""Cross-parsing against a plain search for the longest phrases, and held-out accuracy."""

import random

from pyspark.sql import functions as F

from wayfarer.llm.language import PASSAGE, LanguageModel, document_languages, encode, identify, letter_codes


def _phrases(codes, reference):
    count = at = 0
    text = lambda x: "".join(chr(c + 64) for c in x)
    codes, reference = text(codes), text(reference)
    while at < len(codes):
        end = at + 1
        while end < len(codes) and codes[at : end + 1] in reference:
            end += 1
        count, at = count + 1, end
    return count


def test_phrase_counts_equal_search():
    rng = random.Random(9)
    references = {"x": "".join(rng.choice("abc d") for _ in range(300)), "y": "".join(rng.choice("bcde .") for _ in range(500))}
    model = LanguageModel.fit(references)
    table = letter_codes(model.letters)
    for _ in range(20):
        codes = encode("".join(rng.choice("abcdez! ") for _ in range(rng.randrange(1, PASSAGE))), table)
        lanes = codes.astype("int32")[:, None]
        assert model.phrases(lanes)[:, 0].tolist() == [_phrases(codes, encode(references[x], table)) for x in model.languages]


def test_odd_texts(spark):
    model = LanguageModel.fit({"aa": "la vie est belle", "bb": "das ist ein haus"})
    rows = [(1, None), (2, ""), (3, "12 !? 34"), (4, "Das Haus"), (5, "est belle " * 2000), (6, "漢字")]
    df = spark.createDataFrame(rows, "i int, t string").select("i", identify(model, F.col("t"), spark).alias("f"))
    got = {r.i: r.f for r in df.collect()}
    assert [got[i].lang for i in (1, 2, 3, 4, 5)] == ["und", "und", "und", "bb", "aa"]
    assert got[6].lang in ("aa", "bb") and got[1].score == 0 and 0.5 <= got[5].score <= 1
    none = spark.createDataFrame([(1, "some text")], "i int, t string").select(identify(LanguageModel.fit({}), F.col("t"), spark).alias("f"))
    assert none.first().f.lang == "und"


def test_held_out_accuracy(spark, sf001):
    langs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    got = document_languages(spark, sf001).where("held_out").join(langs, "doc_id")
    assert got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
