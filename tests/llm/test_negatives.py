"""Mining of hard negatives against a plain search over all rows."""

import math
import random

import numpy as np
import pytest

SCHEMA = "vec_id bigint, label int, embedding array<float>, score string"


def plain(rows, anchors, positives=5, negatives=5):
    """The same result with Python integers, row by row."""
    kept = {}
    for vec_id, label, vector, _ in rows:
        if vec_id is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            kept[vec_id] = label, [math.floor(256 * float(np.float32(x))) for x in vector]
    out = []
    for a in sorted(set(anchors) & set(kept)):
        label, vector = kept[a]
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, own) for i, (own, v) in kept.items() if len(v) == len(vector))
        for high, p in [(s, i) for s, i, own in scored if own == label and i != a][:positives]:
            fitting = [(s, i) for s, i, own in scored if own != label and 80 * -high <= 100 * -s <= 100 * -high]
            out += [(a, p, rank, n, -high, -s) for rank, (s, n) in enumerate(fitting[:negatives], 1)]
    return sorted(out)


def test_products_are_exact():
    from shopfuse.llm.negatives import inner_products
    rng = np.random.default_rng(1)
    for width, most in ((0, 1), (1, 3), (64, 300), (65, 5000), (3, 10 ** 7)):
        left, right = rng.integers(-most, most + 1, (5, width)), rng.integers(-most, most + 1, (8, width))
        assert (inner_products(left, right) == left @ right.T).all()
    with pytest.raises(ValueError):
        inner_products(np.full((1, 2), 2 ** 30), np.full((1, 2), 2 ** 30))


def test_negatives_equal_plain_search(spark, monkeypatch):
    from shopfuse.llm import negatives
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 50)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 7)
    rng = random.Random(2)
    rows = [(i, rng.randrange(4), [rng.uniform(-1, 1) for _ in range(6)], "x") for i in range(300)]
    rows += [(1000 + i, i % 3, [0.5] * 6, "x") for i in range(40)]  # ties
    rows += [(2000, 1, [0.0] * 6, "x"), (2001, 2, [0.0] * 6, "x"), (2002, 1, [0.5, 0.5], "x"), (2003, 2, [0.5, 0.5], "x"), (2004, 1, [0.5, 0.5], "x"), (2005, 1, [], "x"),
             (2006, None, [1.0] * 6, "x"), (None, 1, [1.0] * 6, "x"), (2007, 1, None, "x"), (2008, 1, [None] + [1.0] * 5, "x"),
             (2009, 1, [float("nan")] * 6, "x"), (2010, 1, [float("inf")] * 6, "x")]
    stored = spark.createDataFrame(rows + rows[:60] + rows[300:330], SCHEMA).repartition(5)  # some rows are stored again
    got = sorted(tuple(r) for r in negatives.hard_negatives(stored, stored.filter("vec_id % 4 = 0")).collect())
    assert got == plain(rows, [r[0] for r in rows if r[0] is not None and r[0] % 4 == 0])
    assert negatives.hard_negatives(stored.limit(0), stored).count() == negatives.hard_negatives(stored, stored.limit(0)).count() == 0


def test_mined_negatives_of_a_stored_table(spark, data_dir):
    from shopfuse.llm.negatives import mined_negatives
    rows = [(r.vec_id, (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label, r.embedding, "")
            for r in spark.read.parquet(f"{data_dir}/sf0.001/embeddings.parquet").collect()]
    got = mined_negatives(spark, f"{data_dir}/sf0.001")
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(tuple(r) for r in got.collect()) == plain(rows, [r[0] for r in rows if r[0] % 100 == 0])
