"""Conversations as training texts of bounded length.

A conversation is cut between turns into windows of a token budget: a window ends
before the turn that would pass it.  A later window opens with the system turn, if
there is one, and the last turns before it, as far as they are short and leave room.
Turns are never cut, and the system turn is never left out.  So only one new turn that
does not fit beside the system turn makes a window longer than the budget, and it has
that window to itself.  Only assistant texts are to be learnt, and each only once: the
loss mask leaves out what is repeated.

A turn is written as ``<turn role>``, its text and ``</turn>``, each on new lines.  Where
a text itself has such a mark, it gets one more backslash before it, which
reading takes away again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm import text as tx
from vigil.llm.secrets import PATTERN, vocabulary

MARK = re.compile(r"\\*</?turn")
ESCAPED_MARK = re.compile(r"\\(\\*</?turn)")
TURN = re.compile(r"<turn ((?:[^>\\]|\\.)*)>\n(.*?)\n</turn>\n", re.S)
WINDOWS = pa.schema({"conv_id": pa.int64(), "window": pa.int64(), "text": pa.string(),
                     "loss": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})), "n_repeated": pa.int32()})


def escape(text: str) -> str:
    return MARK.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return ESCAPED_MARK.sub(r"\1", text)


def write_turns(turns: list[dict], repeated: int) -> tuple[str, list[dict]]:
    """The text of a window and the places (code points) of assistant texts after the first ``repeated`` turns."""
    out, places, at = [], [], 0
    for k, turn in enumerate(turns):
        role = re.sub(r"[\\>]", r"\\\g<0>", turn["role"])
        head, body = f"<turn {role}>\n", escape(turn["text"])
        if k >= repeated and turn["role"] == "assistant":
            places.append({"start": at + len(head), "end": at + len(head) + len(body)})
        out.append(f"{head}{body}\n</turn>\n")
        at += len(out[-1])
    return "".join(out), places


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a window."""
    return [(re.sub(r"\\(.)", r"\1", role, flags=re.S), unescape(body)) for role, body in TURN.findall(text)]


def repeated_turns(system: dict | None, before: list[dict], room: int, history: int) -> list[dict]:
    """What a window repeats: the system turn, and the most of the last two turns that ``history`` and ``room`` allow."""
    for recent in (before[-2:], before[-1:], []):
        opening = [system] if system and all(turn is not system for turn in recent) else []
        if sum(t["tokens"] for t in recent) <= history and sum(t["tokens"] for t in opening + recent) <= room:
            break
    return opening + recent


def _packed(batches: Iterator[pa.RecordBatch], encoding: tiktoken.Encoding, budget: int, history: int) -> Iterator[pa.RecordBatch]:
    """The windows of conversations whose turns come in order."""
    conversation, place, system, before = None, 0, None, []
    first, repeated, new, size = 0, [], [], 0

    def row() -> dict:
        text, loss = write_turns(repeated + new, len(repeated))
        return {"conv_id": conversation[0], "window": first, "text": text, "loss": loss, "n_repeated": len(repeated)}

    for batch in tx.slices(batches):
        out = []
        for r in batch.to_pylist():
            # turns begin and end at line breaks, where tokens end too, so a window has the sum of its turns' tokens
            turn = {"role": r["role"], "text": r["text"]}
            turn["tokens"] = len(encoding.encode_ordinary(write_turns([turn], 0)[0]))
            begins = conversation != (r["conv_id"],)
            if new and (begins or size + turn["tokens"] > budget):
                out.append(row())
                new = []
            if begins:
                conversation, place, before = (r["conv_id"],), 0, []
                system = turn if turn["role"] == "system" else None
            if not new:
                first = place
                repeated = repeated_turns(system if place else None, before, budget - turn["tokens"], history)
                size = sum(t["tokens"] for t in repeated)
            new.append(turn)
            size += turn["tokens"]
            before = [*before[-1:], turn]
            place += 1
        yield pa.RecordBatch.from_pylist(out, WINDOWS)
    if new:
        yield pa.RecordBatch.from_pylist([row()], WINDOWS)


def windows(conversations: DataFrame, budget: int = 1024, history: int = 256, vocabulary_path: str | None = None) -> DataFrame:
    """``conv_id, window, text, loss, n_repeated``: one row a window.

    ``conversations`` has ``conv_id, turn, role, text``.  Rows go by turn, then role and
    text; a null role or text is empty, and repeated rows are turns of their own.
    ``window`` is the place (from 0) of the window's first new turn in its conversation.
    ``loss`` lists the places to be learnt, ``n_repeated`` says how many turns at the
    start repeat earlier ones: the system turn, and at most two turns of together at
    most ``history`` tokens.  Tokens are those of the vocabulary, marks included.
    """
    ranks = conversations.sparkSession.sparkContext.broadcast(vocabulary(vocabulary_path))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("chat", pat_str=PATTERN, mergeable_ranks=ranks.value, special_tokens={})
        return _packed(batches, encoding, budget, history)

    rows = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(
        pack, "conv_id long, window long, text string, loss array<struct<start:int,end:int>>, n_repeated int")


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of rows of one conversation, however long, from running digests."""
    current, out = None, []

    def row() -> dict:
        return {**current, "turns_sha256": current["turns_sha256"].hexdigest(), "loss_sha256": current["loss_sha256"].hexdigest()}

    schema = pa.schema({"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(),
                        "loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64()})
    for batch in batches:
        for r in batch.to_pylist():
            if current is None or current["conv_id"] != r["conv_id"]:
                if current:
                    out.append(row())
                current = {"conv_id": r["conv_id"], "n_turns": 0, "turns_sha256": hashlib.sha256(), "loss_chars": 0,
                           "loss_sha256": hashlib.sha256(), "formatted_chars": 0}
            for role, text in read_turns(r["text"])[r["n_repeated"]:]:
                current["n_turns"] += 1
                current["turns_sha256"].update(f"{role}\n{text}\n".encode())
            for place in r["loss"]:
                learnt = unescape(r["text"][place["start"]:place["end"]])
                current["loss_chars"] += len(learnt)
                current["loss_sha256"].update(learnt.encode())
            current["formatted_chars"] += len(r["text"])
        yield pa.RecordBatch.from_pylist(out, schema)
        out = []
    if current:
        yield pa.RecordBatch.from_pylist([row()], schema)


def read_back(formatted: DataFrame) -> DataFrame:
    """What each conversation's windows hold: turns and learnt texts, counted and digested."""
    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "window").mapInArrow(
        _summed, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
