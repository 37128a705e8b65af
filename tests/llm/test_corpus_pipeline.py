"""The corpus pipeline end to end, on stored and on odd documents."""

import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))


def test_stages_keep_their_promises(spark, data_dir):
    import corpus_pipeline
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data_dir).cache()
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3]
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert tokens.count() == counts[-1] and "ids" in tokens.columns


def test_odd_and_empty_documents(spark):
    import corpus_pipeline
    rows = [(None, None, None, None, None), (1, "", "en", "a", 0), (1, "", "en", "a", 0), (2, " ".join(f"word{i}" for i in range(90)), None, None, 5)]
    for docs in (rows, []):
        frame = spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string, n_chars bigint")
        for _, stage in corpus_pipeline.STAGES:
            frame = stage(spark, frame, "").cache()
            frame.count()
