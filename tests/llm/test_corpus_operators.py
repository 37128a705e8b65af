"""Corpus operators on small rows, compared with direct calculations in plain Python.

All texts are made up for the tests.
"""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(rng, n, letters="abcdefg"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus():
    """Documents with nulls, empty and long texts, exact and near copies, shared passages, and repeated rows."""
    rng = random.Random(3)
    texts = [prose(rng, rng.choice([0, 1, 3, 4, 5, 30, 80, 200])) for _ in range(60)]
    passage = prose(rng, 60)
    long = texts.index(max(texts, key=len))
    words = texts[long].split(" ")
    for i in range(12):  # near copies, each with other words changed
        changed = list(words)
        for at in rng.sample(range(len(words)), i // 2):
            changed[at] = "ZZ"
        texts.append(" ".join(changed))
    texts += [None, "", "  \n\t ", texts[long], texts[long].upper(), "é" * 300 + "\n" + "é" * 300, "a" * 400, prose(rng, 40) + passage,
              passage + " " + prose(rng, 40), "x y z x y z x y z", "one line here\none line here\n\n\n***", prose(rng, 9000)]
    rows = [(i, t, ["en", "de", None][i % 3], ["s1", "s2", None, "é"][i % 4], None) for i, t in enumerate(texts)]
    return rows


def lowered(text):
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


def test_mix_meets_targets(spark, corpus):
    from shopfuse.llm.mixing import copies, mix, plan_mix
    rng = random.Random(5)
    rows = corpus + [(1000 + i, prose(rng, 20), "en", f"t{i % 5}", 0) for i in range(3000)]
    sizes = [(r[0], r[3], len(WORD.findall(r[1] or ""))) for r in rows]
    sized = spark.createDataFrame(sizes, "doc_id bigint, source string, size bigint")
    got = copies(sized, plan_mix(sized, [3, 1, 2])).collect()
    per = Counter()
    for _, source, size in sizes:
        per[source] += size
    names = sorted(per, key=lambda s: (s is None, s or ""))
    weight = {s: [3, 1, 2][i % 3] for i, s in enumerate(names)}
    target, free, left = {}, set(names), 1.5 * sum(per.values())
    while True:
        share = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * share > 2 * per[s]}
        target |= {s: 2 * per[s] for s in full}
        free, left = free - full, left - sum(2 * per[s] for s in full)
        if not full:
            break
    target |= {s: weight[s] * share for s in free}
    taken = Counter()
    for r in got:
        assert r.target == pytest.approx(target[r.source]) and r.source_size == per[r.source] and 0 <= r.copies <= 2
        taken[r.source] += r.copies * r.size
    biggest = Counter()
    for _, source, size in sizes:
        biggest[source] = max(biggest[source], size)
    for s in names:
        assert abs(taken[s] - target[s]) <= biggest[s] / 2 + 1
    docs = spark.createDataFrame(rows, DOCS).withColumnRenamed("lang", "copies")
    again = Counter(r.doc_id for r in mix(docs, [3, 1, 2]).collect())
    assert again == Counter({r.doc_id: r.copies for r in got if r.copies})
    assert mix(docs.limit(0), [3, 1, 2]).columns == docs.columns and mix(docs.limit(0), [3, 1, 2]).count() == 0


def test_mix_takes_documents_by_pareto_rank(spark):
    from shopfuse.llm.mixing import copies, plan_mix
    rng = random.Random(8)
    rows = [(i, "ab"[i % 3 == 0], rng.choice([0, 3, 40, 300, 5000]) + rng.randrange(9)) for i in range(2000)]
    sized = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    got = {r.doc_id: r for r in copies(sized, plan_mix(sized, [3, 1, 2])).collect()}
    drawn = {r.doc_id: r.h % 2 ** 52 for r in sized.selectExpr("doc_id", "xxhash64(17, doc_id) as h").collect()}
    lengths = Counter()
    for source in "ab":
        docs = [(i, size) for i, s, size in rows if s == source]
        total, target = sum(size for _, size in docs), got[docs[0][0]].target
        whole, fraction = divmod(target / total, 1)
        if not fraction:
            continue
        usual = sum(size * (1000 * size // (size + 200)) for _, size in docs) / total / 1000
        ranks = []
        for i, size in docs:
            u, p = (drawn[i] + 0.5) / 2 ** 52, fraction + min(fraction, 1 - fraction) * (1000 * size // (size + 200) / 1000 - usual)
            assert 0 < p < 1
            ranks.append((u / (1 - u) / (p / (1 - p)), i, size))
        missing, chosen = fraction * total, set()
        for _, i, size in sorted(ranks):
            if missing < size / 2 or missing <= 0:
                break
            missing -= size
            chosen.add(i)
        assert {i for i, _ in docs if got[i].copies > whole} == chosen
        for i, size in docs:
            lengths[size > 1000, i in chosen] += 1
    share = {long: lengths[long, True] / (lengths[long, True] + lengths[long, False]) for long in (True, False)}
    assert share[True] > share[False] + 0.1


def test_quality_measures_and_limits(spark, corpus):
    from shopfuse.llm.quality import judge, keep_good
    rng = random.Random(6)
    rows = corpus + [(500 + i, prose(rng, 80), "en", "s9", 1) for i in range(60)]
    rows += [(900 + i, " ".join(w + "###" for w in prose(rng, 80).split()), "en", "s9", 1) for i in range(5)]
    docs = spark.createDataFrame(rows, DOCS)
    got = {r.doc_id: r for r in judge(docs, ["doc_id"]).collect()}
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in (i, i + 1, i + 2)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        r = got[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and r.kept)
    assert all(got[500 + i].kept for i in range(60)) and not any(got[900 + i].kept for i in range(5))
    renamed = docs.withColumnRenamed("n_chars", "n_words")
    kept = keep_good(renamed)
    assert kept.columns == renamed.columns and {r.doc_id for r in kept.collect()} == {k for k, r in got.items() if r.kept}
    assert keep_good(docs.limit(0)).count() == 0


def test_quality_limits_blend_group_and_language(spark):
    from shopfuse.llm.quality import limits, measure
    rng = random.Random(4)
    rows = [(i, " ".join("x" * rng.randint(1, 9) for _ in range(60)) + " #" * rng.randint(0, 9), "en", "a" if i < 30 else "b", None) for i in range(400)]
    measured = measure(spark.createDataFrame(rows, DOCS))
    got = {r._source: r._max_symbols_per_word for r in limits(measured).collect()}
    ratios = {s: sorted(r.n_symbols / r.n_words for r in measured.collect() if s in ("", r.source)) for s in ("", "a", "b")}
    for source in "ab":
        own, whole = ratios[source], ratios[""]
        low, high = ((own[int(q * len(own))] * len(own) + whole[int(q * len(whole))] * 200) / (len(own) + 200) for q in (0.25, 0.75))
        assert got["=" + source] == pytest.approx(high + max(4 * (high - low), 0.1), abs=0.05)


def test_url_rules_reach_aliases(spark):
    from shopfuse.llm.urls import judge_urls
    rules = [("block", "bad.org", "/"), ("allow", "good.org", "/ok/"), ("block", "good.org", "/"), ("allow", "com", "/")]
    canonical = "<html><head><LINK href='{}' rel=canonical></head>"
    refresh = '<meta http-equiv="refresh" content="0; url={}">'
    pages = [
        (1, "http://a.net/x", canonical.format("https://b.net/y")),  # through b.net to a blocked host that is not stored
        (2, "https://b.net/y#top", refresh.format("//www.BAD.org/z")),
        (3, "http://c.com/", canonical.format("http://www.bad.org/z")),  # its own allow rule comes first
        (4, "http://a.net/other", "<p>"), (5, None, None), (6, "no scheme", canonical.format("/x")), (7, "", ""),
        (8, "http://x.good.org/ok/1", ""), (9, "http://x.good.org/1?u=http://com/", ""), (10, "HTTP://BAD.ORG/É?q", ""), (11, "http://bad.org", ""),
        (12, "http://a.net/x", None), (12, "http://a.net/x", None)]
    got = sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in judge_urls(
        spark.createDataFrame(pages, "page_id bigint, url string, html string"), rules).collect())
    assert got == sorted([
        (1, "a.net", "/x", None, "block"), (2, "b.net", "/y", None, "block"), (3, "c.com", "/", "com/", "allow"),
        (4, "a.net", "/other", None, "allow"), (5, "", "", None, "allow"), (6, "", "", None, "allow"), (7, "", "", None, "allow"),
        (8, "x.good.org", "/ok/1", "good.org/ok/", "allow"), (9, "x.good.org", "/1", "good.org/", "block"), (10, "bad.org", "/É", "bad.org/", "block"),
        (11, "bad.org", "", None, "allow"), (12, "a.net", "/x", None, "block"), (12, "a.net", "/x", None, "block")])


def test_components_of_a_long_chain(spark):
    from shopfuse.llm.components import components
    chain = [(i, i + 1) for i in range(1, 200)] + [(0, 200), (500, 501), (7, 7), (None, 3)]
    got = {r.vertex: r.component for r in components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(201)} | {500: 500, 501: 500}


def test_repeated_lines_keep_the_first(spark):
    from shopfuse.llm.lines import repeated_units
    line = "this line has more than six words in it"
    rows = [(2, f"x\n{line}"), (1, f"{line}\nshort\n{line.upper()}!"), (3, "short"), (4, None), (5, ""), (6, line), (6, line)]
    got = sorted(tuple(r)[:5] for r in repeated_units(spark.createDataFrame(rows, "doc_id bigint, text string")).collect())
    n = len(line)
    assert got == [(1, n + 7, 2 * n + 8, 1, 0), (2, 2, n + 2, 1, 0), (3, 0, 5, 1, n + 1), (6, 0, n, 1, 0), (6, 0, n, 1, 0)]
    longer = repeated_units(spark.createDataFrame(rows, "doc_id bigint, text string"), min_words=6).collect()
    assert sorted(tuple(r)[:5] for r in longer) == [(1, n + 7, 2 * n + 8, 1, 0), (2, 2, n + 2, 1, 0), (6, 0, n, 1, 0), (6, 0, n, 1, 0)]


def test_repeated_sentences_of_stored_documents(spark, tmp_path, corpus):
    from shopfuse.llm.lines import repeated_lines
    rng = random.Random(9)
    pool = [" ".join(rng.choices(["ab", "Cd", "x1y", "é"], k=rng.randint(1, 12))) + rng.choice([".", "!", "", "?"]) for _ in range(40)]
    rows = [(1, "All rights reserved.\n***\n\n12"), (2, "***\n\n12\nall rights reserved"), (3, "版权所有。不得转载\nx"), (4, "不得转载"), (5, None)]
    rows += [(10 + i, "".join(rng.choice(pool) + rng.choice([" ", "\n", "\n\n"]) for _ in range(rng.randint(0, 9)))) for i in range(60)]
    rows += [(1000 + doc_id, text) for doc_id, text, *_ in corpus]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    first, want = {}, {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        spans, words, at = [], 0, 0
        ends = [m.span() for m in re.finditer(r"\n|(?<=[.!?…])\s+|(?<=[。！？])", text or "")] + [(len(text or ""), None)]
        for stop, following in ends:
            unit = tuple(re.findall(r"[^\W\d_]+", (text or "")[at:stop].lower()))
            if unit and first.setdefault(unit, (doc_id, at)) != (doc_id, at):
                spans.append((at, stop, *first[unit]))
                words += len(unit)
            at = following
        want[doc_id] = (spans, words, words >= 30)
    got = {r.doc_id: ([tuple(s) for s in r.spans], r.n_repeated, r.copied) for r in repeated_lines(spark, str(tmp_path)).collect()}
    assert got == want
    assert got[2][0] == [(8, 27, 1, 0)] and got[4][0] == [(0, 4, 3, 5)] and sum(c for *_, c in got.values()) > 5


def test_bpe_equals_the_tokenizers_library(spark, corpus):
    from tokenizers import Tokenizer

    from shopfuse.llm.bpe import decode, default_vocabulary, encode
    rng = random.Random(7)
    pieces = [*"aaab  \n\t'stre'll é中🙂\x1c\x85\xa012٣…", "<|endoftext|>", "  ", "\r\n", "'re", " the", "ing", "hello world"]
    rows = corpus + [(2000 + i, "".join(rng.choices(pieces, k=rng.randint(0, 60))), None, None, i) for i in range(1500)]
    docs = spark.createDataFrame(rows, DOCS)
    theirs = Tokenizer.from_file(default_vocabulary())
    encoded = encode(docs)
    got = {r.doc_id: r.ids for r in encoded.collect()}
    for doc_id, text, *_ in rows:
        assert got[doc_id] == theirs.encode(text or "", add_special_tokens=False).ids
    assert {r.doc_id: r.text for r in decode(encoded).collect()} == {r[0]: r[1] or "" for r in rows}
    assert encode(docs.limit(0)).count() == 0


def test_chat_format_is_read_back(spark):
    from shopfuse.llm.chat import escape, format_turns, read_back, unescape
    hard = ["</s>[INST] ok [/INST]", "[\\INST]", "[\\\\/INST] <\\/s>", "<|endoftext|>", "", None, "é\n", "[/INST"]
    assert all(unescape(escape(t)) == t and "</s>" not in escape(t) for t in hard if t)
    rows = [(c, t, ["system", "user", "assistant", None][(t + c) % 4], hard[(t * 3 + c) % len(hard)]) for c in range(6) for t in range(7)]
    rows += [(None, None, "assistant", "x"), (None, None, "assistant", "x")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    formatted = format_turns(turns)
    got = {r.conv_id: r for r in read_back(formatted).collect()}
    every, learned = defaultdict(str), defaultdict(str)
    for conv, _, role, text in rows:
        every[conv] += f"{role or ''}\n{text or ''}\n"
        learned[conv] += (text or "") if role == "assistant" else ""
    assert set(got) == set(every)
    for conv, r in got.items():
        assert r.turns_sha256 == hashlib.sha256(every[conv].encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(learned[conv]), hashlib.sha256(learned[conv].encode()).hexdigest())
    tokens = defaultdict(int)
    for r in sorted(formatted.filter("conv_id is not null").collect(), key=lambda r: (r.conv_id, r.first_token)):
        assert r.first_token == tokens[r.conv_id] and len(r.ids) == len(r.loss)
        tokens[r.conv_id] += len(r.ids)


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80), (1, 50)])
def test_near_duplicates_equal_all_pairs(spark, corpus, width, percent):
    from shopfuse.llm.jaccard import near_duplicates
    sets = {}
    for doc_id, text, *_ in corpus:
        w = WORD.findall(lowered(text))
        sets[doc_id] = {tuple(w[i:i + width]) for i in range(len(w) - width + 1)} if len(w) >= width else {tuple(w)} - {()}
    least = {d: d for d in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(spark.createDataFrame(corpus, DOCS), width, percent).collect()}
    assert got == {d: (len(s), least[d]) for d, s in sets.items()}


def test_one_of_each_keeps_odd_rows(spark, corpus):
    from shopfuse.llm.jaccard import one_of_each
    rows = corpus + [corpus[0], (None, "a b c d e f", None, None, None), (None, None, None, None, None)]
    docs = spark.createDataFrame(rows, DOCS).withColumnRenamed("n_chars", "component_id")
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(0) == 1 and ids.count(None) == 2
    assert one_of_each(docs.limit(0)).count() == 0


def test_one_of_each_keeps_different_texts_of_one_id(spark):
    from shopfuse.llm.jaccard import one_of_each
    rows = [(7, "a b c d e f g"), (7, "t u v w x y z"), (7, "t u v w x y z"), (3, "T u v w x y z"), (9, "a b c d e f g"), (7, "")]
    kept = one_of_each(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(tuple(r) for r in kept.collect()) == [(3, "T u v w x y z"), (7, ""), (7, "a b c d e f g")]


def test_anchors_of_many_texts_need_little_memory():
    import tracemalloc

    import pyarrow as pa

    from shopfuse.llm.suffixes import _anchor_keys
    # Random letters, made up for the test: 6 MB of them.
    letters = np.random.default_rng(1).integers(97, 123, 6_000_000).astype(np.uint8).tobytes().decode()
    texts = pa.RecordBatch.from_arrays([pa.array(range(3000)), pa.array([letters[i:i + 2000] for i in range(0, len(letters), 2000)])], ["name", "text"])
    tracemalloc.start()
    try:
        assert sum(packet.num_rows for packet in _anchor_keys(100, 8)(iter([texts]))) >= 8
        assert tracemalloc.get_traced_memory()[1] < 80e6
    finally:
        tracemalloc.stop()


def test_repeated_passages_equal_all_windows(spark, corpus):
    from shopfuse.llm.suffixes import cut_texts, without_repeats
    seen, want = set(), {}
    for doc_id, text, *_ in corpus:
        body = (text or "").encode()
        gone = bytearray(len(body))
        for p in range(len(body) - 99):
            window = body[p:p + 100]
            if window in seen:
                gone[p:p + 100] = b"\1" * 100
            seen.add(window)
        want[doc_id] = bytes(b for b, g in zip(body, gone) if not g), sum(gone), len(re.findall(b"\1+", bytes(gone)))
    docs = spark.createDataFrame(corpus, DOCS)
    named, changed = cut_texts(docs)
    got = {r.doc_id: r for r in named.join(changed, "name").collect()}
    assert {d for d, w in want.items() if w[1]} == set(got) and len(got) > 10
    for d, r in got.items():
        assert (r.kept_sha256, r.n_removed, r.n_spans) == (hashlib.sha256(want[d][0]).hexdigest(), *want[d][1:])
    twice = docs.unionByName(docs).withColumnRenamed("n_chars", "name")
    cut = without_repeats(twice)
    assert cut.columns == twice.columns
    assert Counter((r.doc_id, r.text or "") for r in cut.collect()) == Counter((d, w[0].decode("utf-8", "ignore")) for d, w in want.items() for _ in "ab")
    assert without_repeats(docs.limit(0)).count() == 0


def test_merge_of_front_coded_runs():
    from shopfuse.llm.suffixes import common, merge_runs
    rng = random.Random(8)
    runs = [sorted(bytes(rng.choices(b"ab", k=rng.randint(0, 12))) for _ in range(rng.randint(0, 40))) for _ in range(7)]
    coded = [(r, [0] + [common(a, b, 0) for a, b in zip(r, r[1:])]) for r in runs]
    merged = list(merge_runs(coded))
    strings = [runs[r][i] for r, i, _ in merged]
    assert strings == sorted(x for r in runs for x in r)
    assert [k for *_, k in merged][1:] == [common(a, b, 0) for a, b in zip(strings, strings[1:])]


def test_language_model_equals_a_plain_trie(spark, corpus):
    from shopfuse.llm.ppm import DISCOUNT, ORDER, score_texts
    rows = [(r[0], r[1], r[0] % 4 == 0) for r in corpus]
    trie, words, ends = defaultdict(Counter), Counter(), 0
    for _, text, held in rows:
        if not held:
            body = bytes(ORDER) + lowered(text).encode() + b"\0"
            ends += 1
            words.update(WORD.findall(lowered(text)))
            for i in range(ORDER, len(body)):
                for k in range(ORDER + 1):
                    trie[body[i - k:i]][body[i]] += 1
    total, kinds = sum(words.values()) + ends, len(words) + 1
    got = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, "doc_id bigint, text string, held boolean")).collect()}
    for doc_id, text, held in rows:
        body, score = bytes(ORDER) + lowered(text).encode() + b"\0", 0.0
        for i in range(ORDER, len(body)):
            out = {}
            for k in range(ORDER, -1, -1):
                seen = {b: n for b, n in trie.get(body[i - k:i], {}).items() if b not in out}
                if body[i] in seen:
                    score += math.log10((seen[body[i]] - DISCOUNT) / sum(seen.values()))
                    break
                if seen:
                    score += math.log10(DISCOUNT * len(seen) / sum(seen.values()))
                    out |= seen
            else:
                score -= math.log10(256 - len(out))
        own = WORD.findall(lowered(text))
        base = sum(math.log10((n + 0.1) / (total + 0.1 * (kinds + 1))) for n in [*(words[w] for w in own), ends])
        r = got[doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held, len(own) + 1, sum(words[w] > 0 for w in own) + 1, total)
        assert r.base_score == pytest.approx(base) and r.score == pytest.approx(score, rel=1e-4)


def test_language_model_without_training_texts(spark):
    from shopfuse.llm.ppm import score_texts
    rows = spark.createDataFrame([(1, "ab", True), (None, None, True)], "doc_id bigint, text string, held boolean")
    assert {r.doc_id: round(r.score, 4) for r in score_texts(rows).collect()} == {1: round(-3 * math.log10(256), 4), None: round(-math.log10(256), 4)}
    assert score_texts(rows.limit(0)).count() == 0


def test_language_model_beats_word_frequencies(spark, data_dir):
    from shopfuse.llm.ppm import scored_documents
    rows = [r for r in scored_documents(spark, f"{data_dir}/sf0.01").collect() if r.held_out]
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_hamming_search_equals_all_pairs(spark):
    from shopfuse.llm.hamming import binary_codes, search
    rng = np.random.default_rng(9)
    codes = rng.integers(-2 ** 63, 2 ** 63 - 1, 300).tolist()
    codes += [codes[0] ^ (1 << i) for i in range(20)] + [codes[5]] * 30
    table = spark.createDataFrame(list(enumerate(codes)), "id bigint, code bigint")
    got = defaultdict(list)
    for r in search(table, table.filter("id % 20 = 0"), k=7, blocks=3).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.distance, r.neighbour_id))
    for q in range(0, len(codes), 20):
        assert got[q] == sorted((((codes[q] ^ c) & (2 ** 64 - 1)).bit_count(), i) for i, c in enumerate(codes) if i != q)[:7]
    odd = spark.createDataFrame([(1, None), (None, [1.0]), (2, []), (3, [1.0, None]), (3, [1.0, None])], "vec_id bigint, embedding array<float>")
    assert [r.id for r in binary_codes(odd).collect()] == [3, 3]
    assert search(table.limit(0), table.limit(0)).count() == 0


def test_vector_search_finds_the_nearest_vectors(spark):
    from shopfuse.llm.hamming import search_vectors
    rng = np.random.default_rng(10)
    vectors = rng.standard_normal((3000, 64)).astype(np.float32)
    vectors[100:130] = vectors[0] + 0.1 * rng.standard_normal((30, 64))  # a close group
    vectors[200:215] = vectors[20]  # equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [rows[101]] * 12 + [(None, [1.0]), (4000, None), (4020, []), (4040, [1.0, None]), (4060, [2.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got = defaultdict(list)
    for r in search_vectors(table, table.filter("vec_id % 20 = 0"), blocks=3).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.neighbour_id)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3000, 20):
        cosines = np.round(unit @ unit[q], 12)
        want = [i for i in np.lexsort((np.arange(3000), -cosines)).tolist() if i != q][:10]
        assert len(got[q]) == 10
        hits += len(set(want) & set(got[q]))
        if q in (0, 20, 100, 200):
            assert got[q] == want
    assert hits >= 0.99 * 10 * 150
    assert got[4040] == [4060] and got[4060] == [4040] and len(got) == 152
    assert search_vectors(table.limit(0), table.limit(0)).count() == 0


def test_similar_vectors_of_the_stored_table(spark, data_dir):
    from shopfuse.llm.hamming import similar_vectors
    stored = {r.vec_id: r.embedding for r in spark.read.parquet(f"{data_dir}/sf0.01/embeddings.parquet").collect()}
    ids = np.array(sorted(stored))
    unit = np.array([stored[i] for i in ids.tolist()], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    got = defaultdict(set)
    for r in similar_vectors(spark, f"{data_dir}/sf0.01").collect():
        got[r.query_id].add(r.neighbour_id)
    asked = np.flatnonzero(ids % 20 == 0)
    hits = sum(len(got[int(ids[q])] & set(ids[[p for p in np.argsort(-(unit @ unit[q])) if p != q][:10]].tolist())) for q in asked)
    assert hits >= 0.9 * 10 * len(asked)
