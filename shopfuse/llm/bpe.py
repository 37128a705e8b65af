"""Byte-level BPE encoding and decoding with a shared-prefix walk over distinct words.

Texts are split into words by the tokenizer's pattern. Only words not met before are
encoded: sorted, they form a trie that is walked depth first, and every node keeps the
last token of the encoding of its prefix. That token follows from the nodes above it:
it is the one token ending there which BPE would not merge with, or split by, the last
token of the shorter prefix. A prefix shared by many words is thus encoded once.

The vocabulary is read on the driver and broadcast; its size does not depend on the data.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfuse.session import ship_package, table_path

#: Contractions, letters, digits, other signs (each with one space before), and spaces.
WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: The same for texts of ASCII signs only, which the standard library splits faster.
ASCII_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^ \t-\rA-Za-z0-9]+|[ \t-\r]+(?![^ \t-\r])|[ \t-\r]+"
CHUNK_CHARS = 2_000_000
KNOWN_WORDS = 600_000
_NEVER = 1 << 40


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in vocabulary files: printable ones for themselves, the rest from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in set(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Codec:
    """Encoder and decoder for a byte-level BPE vocabulary in the tokenizers JSON format."""

    def __init__(self, definition: bytes):
        loaded = json.loads(definition)
        letters = _byte_letters()
        spelled = {token: bytes(letters[c] for c in token) for token in loaded["model"]["vocab"] if all(c in letters for c in token)}
        self.special = {t["content"]: t["id"] for t in loaded["added_tokens"]}
        ids = {k: v for k, v in loaded["model"]["vocab"].items() if k in spelled and k not in self.special}
        self.id_of = {spelled[k]: v for k, v in ids.items()}
        self.bytes_of = {v: k for k, v in self.id_of.items()} | {v: k.encode() for k, v in self.special.items()}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in loaded["model"]["merges"]]
        self.rank = {(ids[a], ids[b]): r for r, (a, b) in enumerate(pairs)}
        self.parts = {ids[a + b]: (ids[a], ids[b], r) for r, (a, b) in reversed(list(enumerate(pairs)))}
        self.words, self.ascii_words = regex.compile(WORDS), re.compile(ASCII_WORDS)
        self.marks = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None
        self.edges: dict[tuple[int, int], list[tuple[int, int]]] = {}
        self.apart: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """Tokens at one end of a token while it is merged, each with the rank of the merge that ends it."""
        found = self.edges.get((token, side))
        if found is None:
            found, at, until = [], token, _NEVER
            while at in self.parts:
                found.append((at, until))
                until = self.parts[at][2]
                at = self.parts[at][side]
            found.append((at, until))
            self.edges[token, side] = found = found[::-1]
        return found

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether BPE leaves ``left`` and ``right`` as they are when one follows the other."""
        kept = self.apart.get((left, right))
        if kept is None:
            a, b, i, j = self._edge(left, 1), self._edge(right, 0), 0, 0
            while True:
                (x, x_until), (y, y_until) = a[i], b[j]
                joined = self.rank.get((x, y), _NEVER)
                # Of equal merges the leftmost comes first.
                if joined < x_until and joined <= y_until and joined != _NEVER:
                    kept = False
                    break
                if x_until == y_until == _NEVER:
                    kept = True
                    break
                if x_until <= y_until:
                    i += 1
                else:
                    j += 1
            self.apart[left, right] = kept
        return kept

    def split(self, text: str) -> list[str]:
        """Words of a text, in the tokenizer's sense: all its signs, in pieces that are encoded apart."""
        return (self.ascii_words if text.isascii() else self.words).findall(text)

    def learn(self, words: set[str]) -> None:
        """Encode words not met before, in trie order."""
        before, last, sizes = b"", [0], [0]  # of each prefix: the last token and its length
        id_of, stay_apart, apart, known = self.id_of.get, self.stay_apart, self.apart.get, self.known
        for word, key in sorted([(w.encode("utf-8", "surrogatepass"), w) for w in words]):
            shared, length = 0, len(word)
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:], sizes[shared + 1:]
            for end in range(shared + 1, length + 1):
                begin = end - 1
                while True:  # exactly one token fits; it is mostly short
                    token = id_of(word[begin:end])
                    if token is not None:
                        if not begin:
                            break
                        fits = apart((last[begin], token))
                        if fits or fits is None and stay_apart(last[begin], token):
                            break
                    begin -= 1
                last.append(token)
                sizes.append(end - begin)
            tokens, end = [], length
            while end:
                tokens.append(last[end])
                end -= sizes[end]
            known[key] = array("i", tokens[::-1]).tobytes()
            before = word
        if len(self.apart) > 4 * KNOWN_WORDS:
            self.apart.clear()

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as packed 32-bit integers; the names of special tokens become their ids."""
        split: list[list] = []
        for text in texts:
            if self.marks and self.marks.search(text):
                pieces, at = [], 0
                for mark in self.marks.finditer(text):
                    pieces += [self.split(text[at:mark.start()]), self.special[mark[0]]]
                    at = mark.end()
                split.append([*pieces, self.split(text[at:])])
            else:
                split.append([self.split(text)])
        distinct: set[str] = set()
        distinct.update(*(p for pieces in split for p in pieces if isinstance(p, list)))
        fresh = distinct - self.known.keys()
        if len(self.known) + len(fresh) > KNOWN_WORDS:
            self.known.clear()
            fresh = distinct
        self.learn(fresh)
        look = self.known.__getitem__
        return [b"".join(b"".join(map(look, p)) if isinstance(p, list) else array("i", [p]).tobytes() for p in pieces) for pieces in split]

    def decode(self, ids: Iterator[int]) -> str:
        """Text of token ids, special tokens by name; broken UTF-8 gives replacement signs."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


_CODECS: dict[bytes, Codec] = {}


def codec(definition: bytes) -> Codec:
    """The codec of a vocabulary, built once for each Python process."""
    key = hashlib.sha256(definition).digest()
    if key not in _CODECS:
        _CODECS[key] = Codec(definition)
    return _CODECS[key]


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def text_groups(texts: pa.Array, limit: int = CHUNK_CHARS) -> Iterator[tuple[int, list[str]]]:
    """Texts in groups of bounded length, with the row at which each group begins; null gives empty text."""
    group, held, first = [], 0, 0
    for row, text in enumerate(texts):
        text = text.as_py() or ""
        if group and held + len(text) > limit:
            yield first, group
            group, held, first = [], 0, row
        group.append(text)
        held += len(text)
    if group:
        yield first, group


def encode(docs: DataFrame, vocabulary: str | None = None, text: str = "text", decoded: str | None = None) -> DataFrame:
    """Replace the column ``text`` by ``ids``, the token ids of the whole text.

    ``vocabulary`` is the path of the tokenizer's JSON file on the driver. Null and empty
    texts have no ids. With ``decoded``, a column of that name holds the text read back from
    the ids. Other columns stay as they are; a column already named ``ids`` is an error.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(vocabulary or default_vocabulary(), "rb") as file:
        shared = spark.sparkContext.broadcast(file.read())
    others = [c for c in docs.columns if c != text]
    if {"ids", decoded} & set(others):
        raise ValueError("the documents already have a column of that name")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(shared.value)
        for batch in batches:
            for first, texts in text_groups(batch.column(len(others))):
                packed = coder.encode_all(texts)
                stops = array("i", [0])
                for p in packed:
                    stops.append(stops[-1] + len(p) // 4)
                values = pa.Array.from_buffers(pa.int32(), stops[-1], [None, pa.py_buffer(b"".join(packed))])
                lists = pa.ListArray.from_arrays(pa.array(stops, pa.int32()), values)
                columns = [*batch.slice(first, len(texts)).columns[:-1], lists]
                if decoded:
                    columns.append(pa.array([coder.decode(array("i", p)) for p in packed], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, [f"c{i}" for i in range(len(columns))])

    fields = [f"c{i} {docs.schema[c].dataType.simpleString()}" for i, c in enumerate(others)]
    fields += [f"c{len(others)} array<int>"] + [f"c{len(others) + 1} string"] * bool(decoded)
    plain = docs.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate([*others, text])])
    return plain.mapInArrow(run, ", ".join(fields)).toDF(*others, "ids", *([decoded] if decoded else []))


def decode(encoded: DataFrame, vocabulary: str | None = None, ids: str = "ids", out: str = "text") -> DataFrame:
    """Replace a column of token ids by the text that they spell; null ids give empty text."""
    spark = encoded.sparkSession
    ship_package(spark)
    with open(vocabulary or default_vocabulary(), "rb") as file:
        shared = spark.sparkContext.broadcast(file.read())
    others = [c for c in encoded.columns if c != ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(shared.value)
        for batch in batches:
            texts = pa.array([coder.decode(x.as_py() or []) for x in batch.column(len(others))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], [f"c{i}" for i in range(len(others) + 1)])

    fields = [f"c{i} {encoded.schema[c].dataType.simpleString()}" for i, c in enumerate(others)] + [f"c{len(others)} string"]
    plain = encoded.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate([*others, ids])])
    return plain.mapInArrow(run, ", ".join(fields)).toDF(*others, out)


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Digest of every document's token ids and of the text decoded from them."""
    docs = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text")
    both = encode(docs, decoded="decoded")
    return both.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
