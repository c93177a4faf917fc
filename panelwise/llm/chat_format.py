"""Chat conversations as training text, assembled column-wise into one buffer.

A turn becomes ``<s>role``, a line feed, its text and ``</s>`` with a line
feed.  Control strings inside roles and texts get a backslash after their first
character (one more where some stand there already), so they lose their meaning
and can be restored exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.llm.staging import text_chunks
from panelwise.llm.words import text_bytes

_REST = r"\\*(?:/?s>|/?INST\]|<SYS>>|</SYS>>)"
ESCAPE, UNESCAPE = rf"([<\[])({_REST})", re.compile(rf"([<\[])\\({_REST})")
OPEN, TURN, CLOSE = (np.frombuffer(x, np.uint8) for x in (b"<s>", b"\n", b"</s>\n"))
_CHUNK = 64 << 20
_PARSE = re.compile(r"<s>([^\n]*)\n(.*?)</s>\n", re.S)


def _escape(column: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(column.fill_null(""), ESCAPE, r"\1\\\2")


def _starts(ids: pa.Array) -> np.ndarray:
    """Rows whose id differs from that of the row before; null is an id like others."""
    null = ids.is_null().to_numpy(zero_copy_only=False)
    other = pc.not_equal(ids[1:], ids[:-1]).fill_null(False).to_numpy(zero_copy_only=False)
    return np.flatnonzero(other | (null[1:] != null[:-1])) + 1


def assemble(turns: pa.Table) -> pa.RecordBatch:
    """Format whole conversations, given as turns in order.

    Segment lengths give every segment's place; constant segments and texts are
    then scattered into one preallocated buffer, which is the output column.
    """
    role = pc.replace_substring(pc.replace_substring(turns["role"].combine_chunks().fill_null(""), "\\", "\\\\"), "\n", "\\n")
    parts = [text_bytes(_escape(x)) for x in (role, turns["text"].combine_chunks())]
    n = turns.num_rows
    length = np.empty((n, 5), np.int64)
    for k, part in enumerate((OPEN, parts[0], TURN, parts[1], CLOSE)):
        length[:, k] = np.diff(part[1]) if isinstance(part, tuple) else len(part)
    place = np.zeros(5 * n + 1, np.int64)
    np.cumsum(length.ravel(), out=place[1:])
    out = np.empty(place[-1], np.uint8)
    start = place[:-1].reshape(n, 5)
    for k, part in ((0, OPEN), (2, TURN), (4, CLOSE)):
        out[start[:, k, None] + np.arange(len(part))] = part
    for k, (data, offsets) in ((1, parts[0]), (3, parts[1])):
        out[np.repeat(start[:, k] - offsets[:-1], length[:, k]) + np.arange(offsets[-1])] = data[:offsets[-1]]

    ids = turns["conv_id"].combine_chunks()
    first = np.concatenate([[0], _starts(ids), [n]])
    bounds = place[5 * first]
    speaks = pc.equal(turns["role"].combine_chunks().fill_null(""), "assistant").to_numpy(zero_copy_only=False)
    loss = np.concatenate([[0], np.cumsum(speaks)])[first].astype(np.int32)
    home = np.repeat(bounds[:-1], np.diff(first))[speaks]
    begin = start[speaks, 3] - home
    return pa.RecordBatch.from_arrays([
        ids.take(pa.array(first[:-1])), pa.array(np.diff(first)),
        pa.Array.from_buffers(pa.large_string(), len(first) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(out)]).cast(pa.string()),
        pa.ListArray.from_arrays(pa.array(loss), pa.array(begin)), pa.ListArray.from_arrays(pa.array(loss), pa.array(begin + length[speaks, 3])),
    ], ["conv_id", "n_turns", "formatted", "loss_start", "loss_end"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``formatted`` text and the byte spans of the assistant's texts.

    Turns are ordered by ``turn``, equal ones by role and text.  Null roles and
    texts are empty.  Turns without a ``conv_id`` form one conversation, whose id is null.
    """
    source = (turns.select("conv_id", F.col("turn"), F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
              .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # turns of conversations that may go on
        for batch in (part for whole in batches for part in text_chunks(whole, "text", _CHUNK)):
            ids = batch.column("conv_id")
            tail = int(_starts(ids)[-1:].sum())  # where the last conversation begins
            if tail or (held and held[-1].column("conv_id")[-1].as_py() != ids[0].as_py()):
                held.append(batch.slice(0, tail))
                yield assemble(pa.Table.from_batches(held))
                held = []
            held.append(batch.slice(tail))
        if held:
            yield assemble(pa.Table.from_batches(held))

    kind = turns.schema["conv_id"].dataType.simpleString()
    return source.mapInArrow(run, f"conv_id {kind}, n_turns long, formatted string, loss_start array<long>, loss_end array<long>")


def parse(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn, as they were before formatting."""
    plain = lambda x: UNESCAPE.sub(r"\1\2", x)
    role = lambda x: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], plain(x))
    return [(role(a), plain(b)) for a, b in _PARSE.findall(formatted)]


def formatting_report(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what reads back from the result: turns, and text under the loss mask."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv, _, text, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                back, raw = parse(text), text.encode()
                loss = "".join(UNESCAPE.sub(r"\1\2", raw[a:b].decode()) for a, b in zip(start, end))
                said = "".join(f"{r}\n{t}\n" for r, t in back)
                rows.append((conv, len(back), hashlib.sha256(said.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(text)))
            names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            kinds = pa.schema([("conv_id", batch.column("conv_id").type), *((n, pa.string() if "sha" in n else pa.int64()) for n in names)])
            yield pa.RecordBatch.from_pylist([dict(zip(kinds.names, r)) for r in rows], kinds)

    return format_conversations(turns).mapInArrow(
        run, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
