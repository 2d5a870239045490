"""Stages that drop documents judge each row by its own text, whatever its id."""

import corpus_pipeline

COPIED = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen"
LEAKED = "red orange yellow green blue indigo violet black white grey pink brown"
CLEAN = "a text that stands nowhere else and repeats no passage of any test"


def _kept(stage, spark, rows, folder):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    return sorted(map(tuple, stage(spark, docs, folder).collect()), key=repr)


def test_near_copies_without_or_with_repeated_ids(spark):
    rows = [(None, COPIED), (1, COPIED), (2, COPIED + "."), (2, CLEAN), (3, LEAKED), (3, LEAKED), (None, LEAKED + " x"), (None, "alone"), (None, "alone")]
    kept = _kept(corpus_pipeline.keep_one_of_each_group, spark, rows, "")
    assert kept == [(1, COPIED), (2, CLEAN), (3, LEAKED), (None, "alone")]


def test_contaminated_rows_without_or_with_repeated_ids(spark, tmp_path):
    spark.createDataFrame([(1, LEAKED)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, LEAKED), (None, CLEAN), (4, LEAKED), (4, CLEAN), (5, COPIED)]
    kept = _kept(corpus_pipeline.drop_contaminated, spark, rows, str(tmp_path))
    assert kept == [(4, CLEAN), (5, COPIED), (None, CLEAN)]


def test_clashing_column_names(spark, tmp_path):
    spark.createDataFrame([(1, LEAKED)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, CLEAN, "a", "b"), (2, CLEAN, "c", "d")], "doc_id bigint, text string, row_key string, `row` string")
    assert [tuple(r) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()] == [(1, CLEAN, "a", "b")]
    assert len(corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()) == 2
