"""Chat formatting at the level of tokens.

A turn is written as ``[INST]role[/INST]text</s>``. The three control strings are never
encoded as text: each has an id of its own after the vocabulary, spliced between the ids
of separately encoded segments, so that no merge crosses a border. Where a role or text
contains a control string itself, a backslash is put after its first sign; a string that
has backslashes there gets one more, which makes the escape reversible.

The loss mask covers the text of assistant turns. It comes from a prefix sum over marks at
the borders of the masked segments.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfuse.llm.bpe import Codec, codec, default_vocabulary
from shopfuse.session import ship_package

CONTROLS = ("[INST]", "[/INST]", "</s>")
_RAW = re.compile("|".join(rf"{re.escape(c[0])}\\*{re.escape(c[1:])}" for c in CONTROLS))
_ESCAPED = re.compile("|".join(rf"{re.escape(c[0])}\\+{re.escape(c[1:])}" for c in CONTROLS))


def escape(text: str) -> str:
    """Make control strings inside a text harmless."""
    return _RAW.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub(lambda m: m[0][0] + m[0][2:], text)


def _first_control(coder: Codec) -> int:
    return max(coder.bytes_of) + 1


def _segments(coder: Codec, texts: list[str]) -> list[array]:
    """Ids of text segments; names of the vocabulary's special tokens are ordinary text here."""
    marks, coder.marks = coder.marks, None
    try:
        return [array("i", packed) for packed in coder.encode_all(texts)]
    finally:
        coder.marks = marks


def format_turns(turns: DataFrame, vocabulary: str | None = None, masked_role: str = "assistant") -> DataFrame:
    """Format conversations: ``conv_id``, ``turn``, ``role`` and ``text`` to token ids with a loss mask.

    One row for each turn, in order of ``place`` within its conversation (turn, role, text; null
    first): ``first_token``, the position of its first token in the conversation, ``ids`` and
    ``loss``. A conversation's tokens are those of its rows in order, so a very long one never
    has to fit in one row. Null roles and texts count as empty; rows of null ``conv_id`` form one
    conversation; repeated rows are turns of their own.
    """
    ship_package(turns.sparkSession)
    with open(vocabulary or default_vocabulary(), "rb") as file:
        shared = turns.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(shared.value)
        opening, middle, end = range(_first_control(coder), _first_control(coder) + len(CONTROLS))
        for batch in batches:
            for row in range(0, batch.num_rows, 500):
                part = batch.slice(row, 500)
                roles, texts = ([x or "" for x in part.column(i).to_pylist()] for i in (2, 3))
                spelled = _segments(coder, [escape(x) for x in roles + texts])
                ids, loss = [], []
                for i, role in enumerate(roles):
                    name, body = spelled[i], spelled[len(roles) + i]
                    ids.append([opening, *name, middle, *body, end])
                    borders = [0] * (len(ids[-1]) + 1)
                    if role == masked_role:
                        borders[len(name) + 2] += 1
                        borders[len(name) + 2 + len(body)] -= 1
                    loss.append(list(accumulate(borders))[:-1])
                yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array([hashlib.sha256(t.encode("utf-8", "replace")).digest()[:8] for t in texts], pa.binary()),
                                                  pa.array(ids, pa.list_(pa.int32())), pa.array(loss, pa.list_(pa.int8()))],
                                                 ["conv_id", "turn", "role", "tie", "ids", "loss"])

    plain = turns.select("conv_id", "turn", "role", "text")
    formatted = plain.mapInArrow(run, "conv_id bigint, turn bigint, role string, tie binary, ids array<int>, loss array<tinyint>")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "tie")
    before = F.sum(F.size("ids")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.size("ids")
    return formatted.select("conv_id", before.alias("first_token"), "ids", "loss")


def read_back(formatted: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Read formatted conversations again and describe each in one row.

    ``turns_sha256`` covers role, newline, text, newline of every turn; ``loss_chars`` and
    ``loss_sha256`` all text under the loss mask; ``formatted_chars`` the whole formatted text,
    control strings and escapes included. Rows stream through in order, so memory does not
    grow with the length of a conversation.
    """
    ship_package(formatted.sparkSession)
    with open(vocabulary or default_vocabulary(), "rb") as file:
        shared = formatted.sparkSession.sparkContext.broadcast(file.read())
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(shared.value)
        opening, middle, end = range(_first_control(coder), _first_control(coder) + len(CONTROLS))
        state, done = None, []

        def closed(s: dict) -> dict:
            return s | {"turns_sha256": s["turns_sha256"].hexdigest(), "loss_sha256": s["loss_sha256"].hexdigest()}

        for batch in batches:
            for conv_id, ids, loss in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if state is None or state["conv_id"] != conv_id:
                    done += [closed(state)] if state else []
                    state = {"conv_id": conv_id, "n_turns": 0, "turns_sha256": hashlib.sha256(), "loss_chars": 0,
                             "loss_sha256": hashlib.sha256(), "formatted_chars": 0}
                split = ids.index(middle)
                role, text = coder.decode(ids[1:split]), coder.decode(ids[split + 1:-1])
                learned = unescape(coder.decode(i for i, m in zip(ids, loss) if m))
                state["n_turns"] += ids[0] == opening and ids[-1] == end
                state["turns_sha256"].update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                state["loss_chars"] += len(learned)
                state["loss_sha256"].update(learned.encode())
                state["formatted_chars"] += len(role) + len(text) + sum(map(len, CONTROLS))
            if done:
                yield pa.RecordBatch.from_pylist(done, schema=out)
                done = []
        if state:
            yield pa.RecordBatch.from_pylist([closed(state)], schema=out)

    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    out = pa.schema(list(zip(names, kinds)))
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "first_token").select("conv_id", "ids", "loss")
    return ordered.mapInArrow(run, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                   "loss_sha256 string, formatted_chars bigint")
