"""Remove byte passages that occur more than once in a corpus, found with suffix arrays.

A passage is any string of 200 bytes.  Suffix-sorting a whole corpus is out of
reach, so text that cannot repeat is ruled out first, without loss: every
200-byte window is filed under the smallest hash among its 16-byte strings, and
equal windows share that anchor.  Windows next to each other with one anchor form
a stretch.  Stretches whose anchor occurs once are unique; equal stretches repeat
as a whole.  Only stretches that share an anchor but differ get a suffix array.

It is built by two-stage sorting: suffixes smaller than their successor are
sorted directly, all others follow from them in one scan over the first bytes'
buckets.  Neighbours with a common prefix of 200 bytes are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwise.llm.staging import discard, staged, text_chunks
from panelwise.llm.words import mix, text_bytes

GRAM = 16
_STEP = 1 << 22
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15 | 1)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` successive values."""
    n = len(values) - width + 1
    pad = -len(values) % width
    rows = np.concatenate([values, np.full(pad, np.iinfo(np.uint64).max, np.uint64)]).reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])


def stretches(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Text, first window, number of windows, anchor and content hash of all stretches of some texts.

    ``data`` has eight spare bytes at its end.  Long input is cut into steps that
    overlap, which only cuts stretches, never windows; content hashes allow for that.
    """
    out = []
    for low in range(0, max(1, len(data) - 8), _STEP):
        high = min(len(data) - 8, low + _STEP + size - 1)
        n = high - low
        if n < size:
            continue
        words = np.ndarray((n - 7,), "<u8", data[low:high + 8], strides=(1,)).copy()
        gram = mix(words[:n - GRAM + 1] * np.uint64(31) + mix(words[8:8 + n - GRAM + 1]))
        place = np.arange(len(gram), dtype=np.uint64)
        window = _least((gram & ~np.uint64((1 << 23) - 1)) | place, size - GRAM + 1) & np.uint64((1 << 23) - 1)
        start = np.arange(len(window)) + low
        text = np.searchsorted(offsets, start, "right") - 1
        inside = start + size <= offsets[np.minimum(text + 1, len(offsets) - 1)]
        new = np.ones(len(window), bool)
        new[1:] = (window[1:] != window[:-1]) | (text[1:] != text[:-1])
        first = np.flatnonzero(new)
        count = np.add.reduceat(inside.astype(np.int64), first)
        first, count = first[count > 0], count[count > 0]
        power = np.full(len(gram) + 1, _MULTIPLIER)
        power[0] = 1
        np.multiply.accumulate(power, out=power)
        total = np.zeros(len(gram) + 1, np.uint64)
        np.cumsum(gram * power[:-1], out=total[1:])
        last = first + count + size - GRAM
        content = mix(_unshift(total[last] - total[first], first) + count.astype(np.uint64))
        at = text[first]
        out.append((at, first + low - offsets[at], count, gram[window[first].astype(np.int64)], content))
    return tuple(np.concatenate(x) for x in zip(*out)) if out else tuple(np.zeros(0, np.int64) for _ in range(5))


def _unshift(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Multiply by the inverse of the multiplier to the power ``first``."""
    square = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))
    out, left = values.copy(), first.astype(np.int64)
    while left.any():
        odd = (left & 1).astype(bool)
        out[odd] *= square
        left >>= 1
        square = np.uint64(int(square) ** 2 % (1 << 64))
    return out


def suffix_array(data: np.ndarray, ends: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """The wanted positions (ascending) in the order of the ``depth`` bytes from each, within its text.

    ``ends`` holds every position's text end.  An ended text sorts before any byte.
    """
    n = len(data)
    byte = data.astype(np.int16)
    after = np.append(byte[1:], -1)
    after[np.arange(1, n + 1) == ends] = -1
    # Smaller than its successor? Equal bytes take the answer of the next different pair.
    differs = np.flatnonzero(after != byte)
    smaller = (after > byte)[differs[np.searchsorted(differs, np.arange(n))]]
    place = np.zeros(n + 1, bool)
    place[wanted] = True
    last = wanted[~place[wanted + 1] | (wanted + 1 >= ends[wanted])]
    seeds = last[~smaller[last]] + 1
    while len(seeds := seeds[seeds < ends[seeds - 1]]):  # a larger suffix needs its successors up to a smaller one
        place[seeds] = True
        seeds = seeds[~smaller[seeds]] + 1
    used = np.flatnonzero(place)
    direct = used[smaller[used]]
    raw = data.tobytes()
    stop = np.minimum(direct + depth, ends[direct])
    keys = [raw[a:b] for a, b in zip(direct.tolist(), stop.tolist())]
    direct = direct[np.array(sorted(range(len(keys)), key=keys.__getitem__), np.int64)]
    first_byte = data[direct]
    cuts = np.searchsorted(first_byte, np.arange(257))
    larger: list[list[np.ndarray]] = [[] for _ in range(256)]
    starts = np.ones(n + 1, bool)
    starts[1:][np.arange(1, n + 1) == ends] = True
    starts[1:n] = ends[1:] != ends[:-1]

    def induce(order: np.ndarray, bucket: int) -> np.ndarray:
        """File the larger predecessors of sorted suffixes behind what their buckets hold; return those of this bucket."""
        before = order[~starts[order]] - 1
        before = before[place[before] & ~smaller[before]]
        value = data[before]
        by = np.argsort(value, kind="stable")
        value, before = value[by], before[by]
        for b, part in zip(value[(cut := np.flatnonzero(np.diff(value, prepend=-1 if len(value) else 0)))].tolist() if len(value) else [], np.split(before, cut[1:]) if len(value) else []):
            if b != bucket:
                larger[b].append(part)
        return before[value == bucket]

    closing = used[(used + 1 == ends[used]) & ~smaller[used]]
    for b in np.unique(data[closing]).tolist():
        larger[b].append(closing[data[closing] == b])
    out = []
    for b in range(256):
        waiting = larger[b]
        i = 0
        whole = []
        while i < len(waiting):
            part = np.concatenate(waiting[i:])
            i = len(waiting)
            whole.append(part)
            before = part[~starts[part]] - 1
            same = before[place[before] & ~smaller[before] & (data[before] == b)]
            if len(same):
                waiting.append(same)
        order = np.concatenate([*whole, direct[cuts[b]:cuts[b + 1]]]) if whole else direct[cuts[b]:cuts[b + 1]]
        if len(order):
            induce(order, b)
            out.append(order)
    order = np.concatenate(out) if out else np.zeros(0, np.int64)
    real = np.zeros(n + 1, bool)
    real[wanted] = True
    return order[real[order]]


def shared_prefix(data: np.ndarray, one: np.ndarray, two: np.ndarray, depth: int) -> np.ndarray:
    """Whether ``depth`` bytes from both positions are equal (``data`` has eight spare bytes)."""
    words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    same = np.ones(len(one), bool)
    for k in [*range(0, depth - 7, 8), max(0, depth - 8)]:
        left = np.flatnonzero(same)
        same[left] = words[one[left] + k] == words[two[left] + k]
    return same


def repeated_windows(texts: list[bytes], counts: np.ndarray, size: int) -> np.ndarray:
    """For the first ``counts[i]`` windows of every text, one after the other: does it occur again?"""
    length = np.fromiter(map(len, texts), np.int64, len(texts))
    data = np.frombuffer(b"".join(texts) + bytes(8), np.uint8)
    start = np.cumsum(length) - length
    windows = np.repeat(start - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    order = suffix_array(data[:-8], np.repeat(start + length, length), windows, size)
    same = shared_prefix(data, order[:-1], order[1:], size)
    found = np.zeros(len(data), bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    return found[windows]


def _with_key(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """All columns in ``row``, the text, and a key that rows share only if id and text are equal."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.struct("*").alias("row"), F.xxhash64(F.col(id_col).cast("string"), text).alias("uid"), text.alias("text"))


def find_repeats(docs: DataFrame, size: int = 200, id_col: str = "doc_id", text_col: str = "text", block: int = 400_000) -> DataFrame:
    """``uid, spans``: byte ranges covered by strings of ``size`` bytes that also start elsewhere."""
    texts = _with_key(docs, id_col, text_col).select("uid", "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch, "text"):
                text, first, count, anchor, content = stretches(*text_bytes(part.column("text")), size)
                yield pa.RecordBatch.from_arrays([
                    part.column("uid").take(pa.array(text)), pa.array(first.astype(np.int32)), pa.array(count.astype(np.int32)),
                    pa.array(anchor.astype(np.uint64).view(np.int64)), pa.array(content.astype(np.uint64).view(np.int64))], ["uid", "first", "n", "anchor", "content"])

    every = staged(texts.mapInArrow(cut, "uid long, first int, n int, anchor long, content long"), "stretches")
    shared = (every.groupBy("anchor").agg(F.count("*").alias("times"), F.min("content").alias("low"), F.max("content").alias("high"))
              .filter("times > 1").select("anchor", F.expr("low = high").alias("alike")))
    shared = staged(every.join(shared, "anchor"), "shared-stretches")
    discard(every)
    span = lambda: F.struct(F.col("first").alias("start"), (F.col("first") + F.col("n") + size - 1).alias("end")).alias("span")
    differ = shared.filter(~F.col("alike"))
    kinds = staged(differ.groupBy("anchor", "content").agg(F.count("*").alias("times"), F.min(F.struct("uid", "first", "n")).alias("one")), "stretch-kinds")
    whole = shared.filter("alike").select("uid", span()).union(
        differ.join(kinds.filter("times > 1").select("anchor", "content"), ["anchor", "content"]).select("uid", span()))

    blocks = int((kinds.agg(F.sum("one.n")).first()[0] or 0) // block) + 1
    asked = kinds.select("one.uid", F.struct("one.first", "one.n", "times", F.pmod(F.xxhash64("anchor"), F.lit(blocks)).cast("int").alias("block")).alias("part"))
    asked = asked.groupBy("uid").agg(F.collect_list("part").alias("parts"))

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.schema([("block", pa.int32()), ("uid", pa.int64()), ("first", pa.int32()), ("n", pa.int32()), ("single", pa.bool_()), ("bytes", pa.binary())])
        for batch in batches:
            for uid, text, parts in zip(batch.column("uid").to_pylist(), batch.column("text"), batch.column("parts").to_pylist()):
                raw = text.as_buffer().to_pybytes()
                yield pa.RecordBatch.from_pylist([
                    {"block": p["block"], "uid": uid, "first": p["first"], "n": p["n"], "single": p["times"] == 1,
                     "bytes": raw[p["first"]:p["first"] + p["n"] + size - 1]} for p in parts], kind)

    def search(table: pa.Table) -> pa.Table:
        n = table["n"].to_numpy().astype(np.int64)
        found = repeated_windows(table["bytes"].to_pylist(), n, size) & np.repeat(table["single"].to_numpy(), n)
        row = np.repeat(np.arange(len(n)), n)
        at = np.flatnonzero(found)
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) > 1) | (np.diff(row[at]) > 0)
        start, stop = at[new], at[np.append(new[1:], True)] if len(at) else at
        place = table["first"].to_numpy()[row[start]] - (np.cumsum(n) - n)[row[start]]
        return pa.table({"uid": table["uid"].to_numpy()[row[start]], "start": (start + place).astype(np.int32), "end": (stop + place + size).astype(np.int32)})

    partly = (texts.join(asked, "uid").dropDuplicates(["uid"]).mapInArrow(slices, "block int, uid long, first int, n int, single boolean, bytes binary")
              .groupBy("block").applyInArrow(search, "uid long, start int, end int").select("uid", F.struct("start", "end").alias("span")))
    spans = staged(whole.union(partly).groupBy("uid").agg(F.sort_array(F.collect_set("span")).alias("spans")), "repeat-spans")
    discard(shared)
    discard(kinds)
    return spans


def remove_repeats(docs: DataFrame, size: int = 200, id_col: str = "doc_id", text_col: str = "text", as_text: bool = False) -> DataFrame:
    """``row`` (all columns), ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes of every document.

    Each byte covered by a string of ``size`` bytes that also starts anywhere else
    goes, the first occurrence included.  Matches stay inside documents.  Null
    text is empty; rows that repeat id and text are copies of each other.  With
    ``as_text``, ``kept`` is text, without characters that a cut went through.
    """
    spans = find_repeats(docs, size, id_col, text_col)
    joined = _with_key(docs, id_col, text_col).join(spans, "uid", "left").select("row", "text", "spans")
    head = joined.select("row").schema.fields[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
                raw = text.as_buffer().to_pybytes()
                out, end, runs = [], 0, 0
                for s in spans or []:
                    if s["start"] > end or not runs:
                        out.append(raw[end:s["start"]])
                        runs += 1
                    end = max(end, s["end"])
                out.append(raw[end:])
                kept.append(b"".join(out))
                counts.append((len(raw), len(raw) - len(kept[-1]), runs))
            if as_text:
                kept = [k.decode(errors="ignore") for k in kept]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *(pa.array([c[k] for c in counts], pa.int64()) for k in range(3)), pa.array(kept, pa.string() if as_text else pa.binary())],
                                             ["row", "n_bytes", "n_removed", "n_spans", "kept"])

    numbers = [T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")]
    return joined.mapInArrow(run, T.StructType([head, *numbers, T.StructField("kept", T.StringType() if as_text else T.BinaryType())]))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that the corpus repeats."""
    found = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
