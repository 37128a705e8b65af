"""Prefix-filtered similarity join and connected components against brute force."""

import datetime
import math
import random

DAY = datetime.date(2026, 3, 1)
FIELDS = ["product", "cpu", "ram", "storage", "graphics", "screen"]
import regex


def _tokens(row):
    out = set()
    for i, f in enumerate(FIELDS):
        if row[f] is not None:
            out |= {f"{i}:{t}" for t in regex.findall(r"[\p{L}\p{N}]+", row[f].lower())}
    return out


def _brute(left, right, t):
    rows = left + right
    n = len(rows)
    toks = [_tokens(r) for r in rows]
    df = {}
    for ts in toks:
        for x in ts:
            df[x] = df.get(x, 0) + 1
    w = {x: math.floor(1000 * math.log(1 + n / d) + 0.5) for x, d in df.items()}
    out = {}
    for i, l in enumerate(left):
        best = None
        for j, r in enumerate(right):
            a, b = toks[i], toks[len(left) + j]
            union = sum(w[x] for x in a | b)
            if union == 0:
                continue
            s = sum(w[x] for x in a & b) / union
            if s >= t and (best is None or s > best[0] or (s == best[0] and r["row_id"] < best[1])):
                best = (s, r["row_id"])
        out[l["row_id"]] = best[1] if best else None
    return out


def _rows(rng, n, start):
    models = ["Acme 14 A1", "Acme 15 B2", "Zen Pro 13", "Zen Pro 14", "Orbis Air"]
    rows = []
    for i in range(n):
        m = rng.choice(models)
        # "16gb" in a title must not count as the ram token: tokens are tagged by field.
        rows.append({"row_id": start + i, "product": rng.choice([m, m + " 2023", None, m.upper(), m + " 16GB"]),
                     "cpu": rng.choice(["i5 1135G7", "i7 1165G7", None]), "ram": rng.choice(["8GB", "16GB"]),
                     "storage": rng.choice(["512GB SSD", "1TB SSD", None]), "graphics": None,
                     "screen": rng.choice(["14 inch", None])})
    # an odd row: all match fields empty
    rows.append({"row_id": start + n, **{f: None for f in FIELDS}})
    return rows


def test_minhash_pairs_are_exact_and_recall_high(spark, data_dir):
    import os
    from itertools import combinations
    from shopfuse.plans.catalog import conform_listings
    from shopfuse.plans.matching import approx_similar_listings
    base = os.path.join(data_dir, "sf0.001")
    listings = conform_listings(spark, base).toPandas()
    by_day = {}
    for r in listings.to_dict("records"):
        by_day.setdefault(r["crawl_day"], []).append((r["source_rank"], r["source"], r["row_id"], _tokens(r)))
    exact = {}
    for day, rows in by_day.items():
        for a, b in combinations(sorted(rows, key=lambda x: (x[0], x[2])), 2):
            if a[0] == b[0] or not (a[3] | b[3]):
                continue
            j = len(a[3] & b[3]) / len(a[3] | b[3])
            if j >= 0.6:
                exact[(day, a[1], a[2], b[1], b[2])] = j
    got = {(r.crawl_day, r.left_source, r.left_row_id, r.right_source, r.right_row_id): r.similarity
           for r in approx_similar_listings(spark, base).collect()}
    assert set(got) <= set(exact)
    assert all(abs(got[k] - exact[k]) < 1e-12 for k in got)
    strong = [k for k, v in exact.items() if v >= 0.8]
    assert strong and sum(k in got for k in strong) >= 0.9 * len(strong)
