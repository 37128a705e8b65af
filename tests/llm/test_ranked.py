"""Ranked search against scoring every document in plain Python."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id bigint, text string, rank string", "item_id bigint, text string, n int"


def terms(text):
    return Counter(TERM.findall((text or "").translate({i: i + 32 for i in range(65, 91)})))


def plain(docs, items, k=20):
    docs = [(i, terms(t)) for i, t in docs if i is not None]
    filled, words = sum(1 for _, c in docs if c), sum(sum(c.values()) for _, c in docs)
    holding = Counter(t for _, c in docs for t in c)
    asked = defaultdict(Counter)
    for i, t in {(i, t) for i, t in items if i is not None}:
        asked[i] += terms(t)
    out = []
    for item, query in asked.items():
        scores = []
        for doc, own in docs:
            m = 75 + 25 * sum(own.values()) * filled // max(words, 1)
            score = sum(n * math.floor(1000 * math.log((2 * filled + 2) / (2 * holding[t] + 1))) * (10 ** 9 * own[t] // (1000 * own[t] + 12 * m))
                        for t, n in query.items() if own[t])
            scores += [(-score, doc)] if score > 0 else []
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_reading_stops_only_when_scores_are_final():
    from shopfuse.llm.ranked import resolved
    rng = np.random.default_rng(7)
    for _ in range(200):
        docs, count, k = int(rng.integers(1, 60)), int(rng.integers(1, 6)), int(rng.integers(1, 8))
        once = rng.integers(1, 20, docs)
        weights, total, lists = rng.integers(1, 4, count), np.zeros(docs, np.int64), []
        for weight in weights:
            places = rng.permutation(docs)[:rng.integers(0, docs + 1)]
            gains = once[places] + rng.integers(0, 4, len(places))
            order = np.argsort(-gains, kind="stable")
            lists.append((places[order], gains[order]))
            total[places] += weight * gains
        found, scores = resolved(lists, weights, once, k, 1, step=int(rng.integers(1, 9)))
        assert (total[found] == scores).all()
        bar = max(1, np.sort(total)[-min(k, docs)])
        assert set(np.flatnonzero(total >= bar)) <= set(found.tolist())


def test_search_equals_scoring_everything(spark, monkeypatch):
    from shopfuse.llm import ranked
    monkeypatch.setattr(ranked, "BLOCK_DOCS", 40)
    rng = random.Random(6)
    words = [f"w{i}" for i in range(60)] + ["é", "ÉÉ", "Ab", "aB", "1"]
    prose = lambda n: rng.choice([" ", "-", "\n"]).join(rng.choices(words, weights=[1 / (i + 1) for i in range(65)], k=n))
    docs = [(i, prose(rng.choice([0, 1, 5, 40, 400]))) for i in range(500)]
    docs += [(600 + i, "w5 w9 same text") for i in range(60)] + [(700, None), (None, "w1 w2"), (701, "  ..\t"), (702, "w3 " * 30_000), (3, docs[3][1])]
    items = [(i, prose(rng.choice([1, 3, 20]))) for i in range(30)] + [(40, None), (41, ""), (42, "unknown"), (43, "w5 w5 w9"), (43, "w5 w5 w9"), (43, "w7"), (None, "w1")]
    stored = spark.createDataFrame([(*d, "") for d in docs], DOCS).repartition(4)
    asked = spark.createDataFrame([(*i, 0) for i in items], ITEMS)
    want = plain(docs, items)
    assert sorted(tuple(r) for r in ranked.search(stored, asked).collect()) == want
    monkeypatch.setattr(ranked, "QUERY_TERMS", 60)  # several turns
    assert sorted(tuple(r) for r in ranked.search(stored, asked).collect()) == want
    assert ranked.search(stored.limit(0), asked).count() == ranked.search(stored, asked.limit(0)).count() == 0


def test_matching_documents_of_stored_tables(spark, data_dir):
    from shopfuse.llm.ranked import matching_documents
    read = lambda name: [tuple(r)[:2] for r in spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").collect()]
    got = matching_documents(spark, f"{data_dir}/sf0.001")
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(tuple(r) for r in got.collect()) == plain(read("documents"), read("benchmark"))
