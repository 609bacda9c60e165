"""The pipeline keeps the documents' columns up to its last stage and packs what is left."""

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, odd):
    docs, left = odd, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").cache()
        assert docs.columns == odd.columns
        left[name] = {row.doc_id for row in docs.collect()}
    assert {1, 2, 8, 11} <= left["identify language"] and not left["identify language"] & {3, 4, 5}
    assert 2 not in left["remove exact copies"]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert {row.doc_id for row in packed.collect()} == left["mix by weight"]


def test_stages_tell_rows_with_one_id_or_none_apart(spark):
    """Rows made up for the test: different texts share an id, others have none, and one has a copy without an id."""
    first = "The quick brown fox jumps over the lazy dog near the old mill by the river today."
    second = "Nobody in the village had seen such floods since their grandparents were very young."
    third = "Every morning a small boat carries letters and bread across the bay to the lighthouse."
    rows = [(1, first, "en", "a"), (1, second, "en", "a"), (None, third, "en", None), (None, first, "en", "a"), (2, third + " Today.", "en", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").cache()
        found[name] = sorted((r.doc_id or 0, r.text) for r in docs.collect())
    assert found["identify language"] == sorted((i or 0, t) for i, t, *_ in rows)
    assert found["remove exact copies"] == sorted([(1, first), (1, second), (0, third), (2, third + " Today.")])
    assert found["remove near copies"] == sorted([(1, first), (1, second), (2, third + " Today.")])
    assert {text for _, text in found["mix by weight"]} <= {text for _, text in found["remove near copies"]} and found["mix by weight"]


def test_stages_take_no_documents(spark, odd):
    docs = odd.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert docs.isEmpty()
