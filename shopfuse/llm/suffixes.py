"""Removing repeated passages with a distributed merge sort of text suffixes.

A passage of ``length`` bytes is removed wherever it also starts earlier in the corpus. Sorting
every suffix would move each text about ``length`` times, so suffixes are taken at anchors
only: the ``GRAM``-byte string of least hash inside each window of ``length`` bytes. Equal windows
have equal anchors, and neighbouring windows mostly share one.

1. Half of a window's other bytes or more lie on one side of its anchor. So anchors are counted
   together with as many bytes before and after them; only those that occur again so go on.
2. Each task sorts its suffixes from these anchors into runs and front-codes them: a
   suffix is sent without the prefix that it shares with the one before.
3. Runs meet by anchor and are merged with a loser tree that remembers common prefixes
   (Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting", 2020), so bytes known
   to be equal are never compared again. The merged common prefixes, with the bytes before the
   anchor, tell which windows are equal. All but the earliest are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfuse.llm.aside import set_aside
from shopfuse.llm.kernels import Packets, scramble, sliced, unpacked
from shopfuse.session import cut_lineage, ship_package, table_path

GRAM = 32
# Several tasks share an executor's memory, and hashing takes over a hundred bytes for each byte of a slice.
TEXT_BYTES = 512 << 10
HELD_KEYS = 1_000_000
RUN_RECORDS = 150_000
_BASE, _INVERSE = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_VALUES = scramble(np.arange(1000, 1256, dtype=np.uint64))
_RECORD = np.dtype([("shared", "u1"), ("size", "u1"), ("left", "u1"), ("near", "u1"), ("at", "u4"), ("doc", "i8"), ("name", "i8")])


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base)
    out[:1] = 1
    return np.multiply.accumulate(out)


def anchors(body: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchors of all windows of ``length`` bytes in the texts of ``body``.

    Returns arrays: position of the anchor, first and last start of the windows that have it,
    number of the text, and hashes of the anchor's bytes, of those with the bytes after it, and of those with the bytes
    before it. The last two are 0 where no window reaches as far.
    """
    n, width = len(body) - GRAM + 1, length - GRAM + 1
    sizes = np.diff(at)
    if len(body) < length or sizes.max() < length:
        return tuple(np.zeros(0, t) for t in [np.int64] * 4 + [np.uint64] * 3)
    sums = np.append(np.uint64(0), np.cumsum(_VALUES[body] * _powers(_BASE, len(body))))
    back = _powers(_INVERSE, len(body))
    grams = scramble((sums[GRAM:] - sums[:-GRAM]) * back[:n])
    # Order by the upper half of the hash, then by place: the lower half holds the place.
    ordered = np.full(-(-n // width) * width + width, np.uint64(2 ** 64 - 1))
    ordered[:n] = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(n, dtype=np.uint64)
    rows = ordered.reshape(-1, width)
    upto = np.minimum.accumulate(rows, axis=1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(after[:len(ordered) - width + 1], upto[width - 1:])
    windows = np.maximum(sizes - length + 1, 0)
    text = np.repeat(np.arange(len(sizes)), windows)
    start = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows) + np.repeat(at[:-1], windows)
    place = (least[start] & np.uint64(2 ** 32 - 1)).astype(np.int64)
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    last = np.append(first[1:], len(place)) - 1
    place, low, high, text = place[first], start[first], start[last], text[first]
    half = width // 2
    sides = []
    for begin, reaches, salt in ((place, high + length >= place + GRAM + half, 1), (place - half, low <= place - half, 2)):
        begin = np.where(reaches, begin, 0)
        end = np.where(reaches, begin + GRAM + half, 0)
        sides.append(np.where(reaches, scramble((sums[end] - sums[begin]) * back[begin] + np.uint64(salt)), np.uint64(0)))
    return place, low, high, text, grams[place], *sides


def _anchor_keys(length: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packets = Packets(buckets, held=HELD_KEYS)

        for piece, body, at in sliced(batches, 1, TEXT_BYTES):
            *_, text, _, after, before = anchors(body, at, length)
            for key in (after, before):
                packets.add(key[key > 0], piece.column(0).to_numpy()[text[key > 0]])
            if packets.full():
                yield packets.batch()
        yield packets.batch()

    return run


def _pairs(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    keys, owners = zip(*[unpacked(b.column(1), b.column(2)) for b in batches] or [unpacked([], [])])
    return np.concatenate(keys), np.concatenate(owners)


def _again(buckets: int):
    """Keys that occur more than once, packed by the bucket of the document that has them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, owner = _pairs(batches)
        order = np.argsort(key, kind="stable")
        same = np.diff(key[order]) == 0
        found = order[np.append(same, False) | np.append(False, same)[:len(order)]] if len(order) else order
        packets = Packets(buckets)
        packets.add(owner[found].view(np.uint64), key[found].view(np.int64))
        yield packets.batch()

    return run


def _by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document with all its keys that occur again."""
    owner, key = _pairs(batches)
    order = np.argsort(owner, kind="stable")
    owner, key = owner[order].view(np.int64), key[order]
    ends = np.append(np.flatnonzero(np.diff(owner)) + 1, len(owner)) if len(owner) else np.zeros(0, np.int64)
    begins = np.append(0, ends[:-1])[:len(ends)]
    for i in range(0, len(ends), 10_000):
        spans = list(zip(begins[i:i + 10_000], ends[i:i + 10_000]))
        yield pa.RecordBatch.from_arrays([pa.array([owner[a] for a, _ in spans], pa.int64()), pa.array([key[a:b].tobytes() for a, b in spans], pa.binary())],
                                         ["name", "keys"])


def _front_coded(records: list[tuple]) -> tuple[int, bytes, bytes]:
    """A sorted run of one bucket: fixed-size fields, and the bytes that are not shared."""
    fields, strings, before = np.zeros(len(records), _RECORD), [], b""
    for i, (_, right, left, doc, place, name, near) in enumerate(records):
        shared = common(before, right, 0)
        fields[i] = (shared, len(right), len(left), near, place, doc, name)
        strings += [right[shared:], left]
        before = right
    return records[0][0], fields.tobytes(), b"".join(strings)


def _runs(length: int, buckets: int):
    names = ["bucket", "fields", "strings", "name", "start", "stop"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records: list[tuple] = []

        def sent() -> Iterator[pa.RecordBatch]:
            records.sort()
            packets, gone, held = [], [], []
            for record in records:
                # A suffix that equals one of this run in all its windows is settled here.
                if held and held[-1][:3] == record[:3] and held[-1][6] == record[6]:
                    gone.append((record[5], record[4] - len(record[2]), record[4] + len(record[1])))
                    continue
                if held and held[-1][0] != record[0]:
                    packets.append(_front_coded(held))
                    held = []
                held.append(record)
            if held:
                packets.append(_front_coded(held))
            records.clear()
            for i in range(0, len(packets), 64):
                part = packets[i:i + 64]
                none = pa.nulls(len(part), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array([p[0] for p in part], pa.int32()), pa.array([p[1] for p in part], pa.binary()),
                                                  pa.array([p[2] for p in part], pa.binary()), none, none, none], names)
            if gone:
                none = pa.nulls(len(gone), pa.binary())
                spans = [pa.array(x, pa.int64()) for x in zip(*gone)]
                yield pa.RecordBatch.from_arrays([pa.array((np.arange(len(gone)) % buckets).astype(np.int32)), none, none, *spans], names)

        for piece, body, at in sliced(batches, 2, TEXT_BYTES):
            place, first, last, text, key, *sides = anchors(body, at, length)
            again = [np.frombuffer(x.as_buffer(), np.uint64) for x in piece.column(3)]
            owner = np.repeat(np.arange(piece.num_rows, dtype=np.uint64), [len(x) for x in again])
            asked = scramble(np.concatenate(again) + owner)
            chosen = np.flatnonzero(np.logical_or(*(np.isin(scramble(side + text.astype(np.uint64)), asked) & (side > 0) for side in sides)))
            whole, docs, ids = body.tobytes(), piece.column(1).to_numpy(), piece.column(0).to_numpy()
            bucket = (key % np.uint64(buckets)).astype(np.int64)
            for b, a, lo, hi, t in zip(*(x[chosen].tolist() for x in (bucket, place, first, last, text))):
                records.append((b, whole[a:hi + length], whole[lo:a], int(docs[t]), a - int(at[t]), int(ids[t]), a - hi))
            if len(records) >= RUN_RECORDS:
                yield from sent()
        if records:
            yield from sent()

    return run


def common(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings whose first ``known`` bytes are equal."""
    most = min(len(a), len(b))
    while known + 16 <= most and a[known:known + 16] == b[known:known + 16]:
        known += 16
    while known < most and a[known] == b[known]:
        known += 1
    return known


def merge_runs(runs: list[tuple[list[bytes], list[int]]]) -> Iterator[tuple[int, int, int]]:
    """Merge sorted runs of strings, each given with its common prefixes to the string before.

    Yields (run, place in the run, common prefix with the string merged before). Each waiting
    string carries its common prefix with the last one given out. Of two, the one that shares
    more comes first; only at equal lengths are bytes compared, from there on.
    """
    leaves = 1
    while leaves < len(runs):
        leaves *= 2
    heads: list[bytes | None] = [r[0][0] if r[0] else None for r in runs] + [None] * (leaves - len(runs))
    known, at = [0] * leaves, [0] * leaves

    def beats(a: int, b: int) -> bool:
        x, y = heads[a], heads[b]
        if x is None or y is None:
            return y is None
        if known[a] != known[b]:
            return known[a] > known[b]
        shared = common(x, y, known[a])
        first = (x[shared:shared + 1], a) < (y[shared:shared + 1], b)
        known[b if first else a] = shared
        return first

    losers, winners = [0] * leaves, [0] * leaves + list(range(leaves))
    for node in range(leaves - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if leaves > 1 else 0
    while heads[best] is not None:
        yield best, at[best], known[best]
        at[best] += 1
        strings, shared = runs[best]
        if at[best] < len(strings):
            heads[best], known[best] = strings[at[best]], shared[at[best]]
        else:
            heads[best] = None
        node = (best + leaves) // 2
        while node:
            if beats(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def _decoded(fields: np.ndarray, strings: bytes) -> tuple[list[bytes], list[bytes]]:
    rights, lefts, before, at = [], [], b"", 0
    for shared, size, left in zip(*(fields[x].tolist() for x in ("shared", "size", "left"))):
        before = before[:shared] + strings[at:at + size - shared]
        at += size - shared
        rights.append(before)
        lefts.append(strings[at:at + left])
        at += left
    return rights, lefts


def repeated_windows(fields: np.ndarray, lefts: list[bytes], shared: np.ndarray, length: int) -> np.ndarray:
    """Which windows of sorted suffixes also start earlier: a row for each suffix, a column for each distance to its anchor."""
    span = length - GRAM + 1
    padded = b"".join(x[::-1].ljust(span, b"\0") for x in lefts)
    before = np.frombuffer(padded, np.uint8).reshape(len(lefts), span)
    rank = np.lexsort((fields["at"], fields["name"], fields["doc"]))
    near, far = fields["near"].astype(np.int64), fields["near"].astype(np.int64) * 0 + fields["left"]
    repeated = np.zeros((len(lefts), span + 1), bool)
    behind = np.zeros(len(lefts), np.uint64)
    for distance in range(span):
        if distance:
            behind = scramble(behind ^ _VALUES[before[:, distance - 1]])
        ahead = np.cumsum(shared < length - distance).astype(np.uint64)  # equal in the rest of the window
        valid = rank[((near <= distance) & (distance <= far))[rank]]
        if len(valid) > 1:
            _, earliest = np.unique(scramble(behind[valid] ^ scramble(ahead[valid])), return_index=True)
            later = np.ones(len(valid), bool)
            later[earliest] = False
            repeated[valid[later], distance] = True
    return repeated


def _merged(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            settled = batch.filter(batch.column(3).is_valid())
            yield pa.RecordBatch.from_arrays(settled.columns[3:], ["name", "start", "stop"])
            parts += [(np.frombuffer(f.as_py(), _RECORD), s.as_py()) for f, s in zip(batch.column(1), batch.column(2)) if f.is_valid]
        if not parts:
            return
        decoded = [_decoded(*p) for p in parts]
        offsets = np.cumsum([0] + [len(f) for f, _ in parts])
        merged = np.array([(offsets[r] + i, k) for r, i, k in merge_runs([(d[0], p[0]["shared"].tolist()) for d, p in zip(decoded, parts)])], np.int64)
        fields = np.concatenate([p[0] for p in parts])[merged[:, 0]]
        lefts = [x for d in decoded for x in d[1]]
        repeated = repeated_windows(fields, [lefts[i] for i in merged[:, 0].tolist()], merged[:, 1], length)
        # Neighbouring windows make one span.
        edges = np.diff(np.pad(repeated, ((0, 0), (1, 0))).astype(np.int8), axis=1)
        row, nearest = np.nonzero(edges == 1)
        farthest = np.nonzero(edges == -1)[1] - 1
        place = fields["at"][row].astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(fields["name"][row]), pa.array(place - farthest), pa.array(place - nearest + length)],
                                         ["name", "start", "stop"])

    return run


def repeated_spans(texts: DataFrame, length: int = 100) -> DataFrame:
    """Byte spans to remove, for documents (``name``, ``doc``, ``text``) of unique ``name``.

    Every byte inside a string of ``length`` bytes (up to 255) that also starts earlier is covered; earlier
    is a smaller ``doc``, or a smaller offset in one document. Returns ``name`` and ``spans``, an
    array of (``start``, ``stop``) that may overlap, for documents that have any.
    """
    if not GRAM < length <= 255:
        raise ValueError(f"length must lie above {GRAM} and be at most 255")
    spark = texts.sparkSession
    ship_package(spark)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = texts.select("name", "text").mapInArrow(_anchor_keys(length, buckets), Packets.TYPES)
    again = keys.repartitionById(buckets, "bucket").mapInArrow(_again(buckets), Packets.TYPES)
    asked = cut_lineage(again.repartitionById(buckets, "bucket").mapInArrow(_by_document, "name bigint, keys binary"))
    concerned = texts.join(asked, "name").dropDuplicates(["name"]).select("name", "doc", "text", "keys")
    runs = concerned.mapInArrow(_runs(length, buckets), "bucket int, fields binary, strings binary, name bigint, start bigint, stop bigint")
    spans = runs.repartitionById(buckets, "bucket").mapInArrow(_merged(length), "name bigint, start bigint, stop bigint")
    return cut_lineage(spans.groupBy("name").agg(F.collect_list(F.struct("start", "stop")).alias("spans")))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply spans to texts: the text that stays, its digest and what was removed."""
    for batch in batches:
        rows = []
        for name, text, spans in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
            body, kept, at, removed, count = text.as_py().encode(), [], 0, 0, 0
            reach = -1
            for start, stop in sorted((s["start"], s["stop"]) for s in spans):
                if start > reach:
                    count += 1
                    kept.append(body[at:start])
                    removed += stop - start
                else:
                    removed += max(0, stop - reach)
                reach = max(reach, stop)
                at = reach
            kept.append(body[at:])
            rest = b"".join(kept)
            rows.append((name, rest.decode("utf-8", "ignore"), hashlib.sha256(rest).hexdigest(), removed, count))
        kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)] if rows else [pa.nulls(0, t) for t in kinds],
                                         ["name", "kept", "kept_sha256", "n_removed", "n_spans"])


def cut_texts(docs: DataFrame, length: int = 100) -> tuple[DataFrame, DataFrame]:
    """Documents (``doc_id``, ``text``) with a column ``name``, and what is left of those that lose something.

    The second table has ``name``, ``kept`` (characters cut in two are dropped), ``kept_sha256`` of the bytes,
    ``n_removed`` bytes and ``n_spans``. Rows equal in id and text count as one document; of rows with one id
    and different texts, the order is fixed but arbitrary. Null ids come first, null texts are empty.
    """
    body = F.coalesce("text", F.lit(""))
    named = docs.withColumn("name", F.xxhash64("doc_id", body))
    texts = named.select("name", F.coalesce("doc_id", F.lit(-2 ** 63)).alias("doc"), body.alias("text"))
    spans = repeated_spans(texts, length)
    changed = texts.join(spans, "name").dropDuplicates(["name"]).select("name", "text", "spans").mapInArrow(
        _cut, "name bigint, kept string, kept_sha256 string, n_removed bigint, n_spans bigint")
    return named, changed


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """The documents with repeated passages cut out of ``text``; other columns and all rows stay."""
    shown, restored = set_aside(docs, "doc_id", "text")
    named, changed = cut_texts(shown, length)
    text = f"own_{docs.columns.index('text')}"
    return restored(named.join(changed, "name", "left").withColumn(text, F.coalesce("kept", text)))


def trimmed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """What stays of every document without passages of 100 bytes that occur earlier."""
    named, changed = cut_texts(spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text"))
    body = F.coalesce("text", F.lit(""))
    sized = named.select("doc_id", "name", F.octet_length(body).cast("bigint").alias("n_bytes"), F.sha2(body, 256).alias("_whole"))
    return sized.join(changed.drop("kept"), "name", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0).cast("bigint")).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0).cast("bigint")).alias("n_spans"), F.coalesce("kept_sha256", "_whole").alias("kept_sha256"))
