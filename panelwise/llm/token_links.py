"""Which tokens of two tokenizers stand for each other, judged by how many documents link them.

All tokens of one side of an aligned group are linked with all of the other.  Documents
are worked on in blocks.  A block asks for the counts of its distinct id pairs once, so a
pair that a thousand of its documents share travels once and not a thousand times.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.llm.alignment import aligned_tokens
from panelwise.llm.staging import staged

#: Second-side ids are below this, so that a pair of ids fits 31 bits.
B_IDS = 1 << 15
BLOCK_TOKENS = 500_000
_WIDE_GROUP = 256

LINK_COLUMNS = (
    "block long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<int>, uses array<long>, "
    "asked array<int>, holders array<int>"
)


def link_pairs(a: np.ndarray, b: np.ndarray, a_size: np.ndarray, b_size: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``document << 31 | pair`` in order, and how many links each has; ``doc`` is every group's document."""
    a_first, b_first = np.cumsum(a_size) - a_size, np.cumsum(b_size) - b_size
    links = a_size * b_size
    wide = links > _WIDE_GROUP
    each = np.where(wide, 0, links)
    group = np.repeat(np.arange(len(links)), each)
    inside = np.arange(len(group)) - np.repeat(np.cumsum(each) - each, each)
    row, column = np.divmod(inside, b_size[group]) if len(group) else (inside, inside)
    keys = [(doc[group] << 31) | (a[a_first[group] + row] * B_IDS + b[b_first[group] + column])]
    uses = [np.ones(len(group), np.int64)]
    for g in np.flatnonzero(wide).tolist():  # long runs of few ids: count ids, not links
        left, left_uses = np.unique(a[a_first[g]:a_first[g] + a_size[g]], return_counts=True)
        right, right_uses = np.unique(b[b_first[g]:b_first[g] + b_size[g]], return_counts=True)
        keys.append((doc[g] << 31) | (left[:, None] * B_IDS + right).ravel())
        uses.append(np.outer(left_uses, right_uses).ravel())
    keys, uses = np.concatenate(keys), np.concatenate(uses)
    if not len(keys):
        return keys, uses
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(uses[order], first)


#: Text of every id followed by each separator; the last one has none.
_SEPARATORS = (b",", b"|", b";", b"")


def written_groups(a: np.ndarray, b: np.ndarray, a_size: np.ndarray, b_size: np.ndarray, bounds: np.ndarray) -> Iterator[bytes]:
    """Groups as text, ``a1,a2|b1;a3|b2,b3``, for every document between ``bounds``."""
    total = len(a) + len(b)
    a_end, b_end = np.cumsum(a_size), np.cumsum(b_size)
    code = np.empty(total, np.int64)
    # A group's first-side ids stand behind all second-side ids of earlier groups, and the other way round.
    a_at = np.arange(len(a)) + np.repeat(b_end - b_size, a_size)
    b_at = np.arange(len(b)) + np.repeat(a_end, b_size)
    code[a_at], code[b_at] = a * 4, b * 4
    code[a_at[a_end - 1]] += 1
    code[b_at[b_end - 1]] += 2
    ends = np.concatenate([[0], a_end + b_end])[bounds]
    code[ends[1:][np.diff(ends) > 0] - 1] += 1
    kinds, code = np.unique(code, return_inverse=True)
    words = [b"%d%s" % (k >> 2, _SEPARATORS[k & 3]) for k in kinds.tolist()]
    for low, high in zip(ends[:-1].tolist(), ends[1:].tolist()):
        yield b"".join(map(words.__getitem__, code[low:high].tolist()))


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    start, held = 0, 0
    for i, n in enumerate(batch.column("a").value_lengths().fill_null(0).to_pylist()):
        if held and held + n > BLOCK_TOKENS:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += n
    if batch.num_rows > start:
        yield batch.slice(start)


def _flat(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64)


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = TaskContext.get().partitionId() << 33
    for batch in batches:
        for part in _blocks(batch):
            a, b, a_size, b_size = (_flat(part.column(c)) for c in ("a", "b", "a_size", "b_size"))
            if len(b) and b.max() >= B_IDS or len(a) and a.max() >= 1 << 16:
                raise ValueError("token ids are too large to pair")
            counts = {c: part.column(c).value_lengths().to_numpy().astype(np.int64) for c in ("a", "b", "a_size")}
            bounds = np.concatenate([[0], np.cumsum(counts["a_size"])])
            keys, uses = link_pairs(a, b, a_size, b_size, np.repeat(np.arange(part.num_rows), counts["a_size"]))
            pairs = (keys & 0x7FFFFFFF).astype(np.int32)
            own = np.searchsorted(keys >> 31, np.arange(part.num_rows + 1)).astype(np.int32)
            asked, holders = np.unique(pairs, return_counts=True)
            links = np.concatenate([[0], np.cumsum(a_size * b_size)])[bounds]
            digests = [hashlib.sha256(t).hexdigest() if t else "" for t in written_groups(a, b, a_size, b_size, bounds)]
            # The block's own pairs stand in its first row.
            once = pa.array(np.append(0, np.full(part.num_rows, len(asked))).astype(np.int32))
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array(np.full(part.num_rows, block)), *(pa.array(counts[c]) for c in ("a", "b", "a_size")), pa.array(np.diff(links)),
                pa.array(digests, pa.string()), pa.ListArray.from_arrays(pa.array(own), pa.array(pairs)), pa.ListArray.from_arrays(pa.array(own), pa.array(uses)),
                pa.ListArray.from_arrays(once, pa.array(asked)), pa.ListArray.from_arrays(once, pa.array(holders.astype(np.int32))),
            ], ["doc_id", *(c.split()[0] for c in LINK_COLUMNS.split(", "))])
            block += 1


def _judge(docs: pa.Table, known: pa.Table) -> pa.Table:
    """Each document's links whose pair is its first id's most frequent one, and the sum of all links' counts."""
    known = known.sort_by("pair")
    pair, holders, best = (known.column(c).to_numpy() for c in ("pair", "holders", "best"))
    docs = docs.combine_chunks()
    sizes = np.concatenate([[0], np.cumsum(docs.column("pairs").combine_chunks().value_lengths().to_numpy())])
    at = np.searchsorted(pair, _flat(docs.column("pairs").combine_chunks()))
    uses = _flat(docs.column("uses").combine_chunks())

    def total(values: np.ndarray) -> pa.Array:
        return pa.array(np.diff(np.concatenate([[0], np.cumsum(values)])[sizes]).astype(np.int64))

    kept = docs.select([c for c in docs.column_names if c not in ("block", "pairs", "uses")])
    return kept.append_column("n_best", total(uses * best[at] if len(at) else uses)).append_column("count_sum", total(uses * holders[at] if len(at) else uses))


def link_documents(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, groups_sha256, n_best, count_sum`` of every row with ``doc_id`` and ``text``.

    :func:`~panelwise.llm.alignment.aligned_tokens` says which texts have tokens.  A pair's count is how many rows hold it linked.  ``n_best`` counts links whose
    pair no other pair of the same first-side id beats; ties count as well.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    linked = staged(aligned_tokens(docs, byte_path, piece_path, then=_link, then_columns=LINK_COLUMNS), "token-links")
    asked = linked.select("block", F.explode(F.arrays_zip("asked", "holders")).alias("p")).select("block", "p.asked", "p.holders")
    counts = staged(asked.groupBy(F.col("asked").alias("pair")).agg(F.sum("holders").alias("holders")), "pair-counts")
    first = F.shiftright("pair", 15).alias("first")
    # One row for each id of the first tokenizer: at most 65,536.
    highest = counts.groupBy(first).agg(F.max("holders").alias("highest"))
    judged = counts.withColumn("first", first).join(F.broadcast(highest), "first").select("pair", "holders", (F.col("holders") == F.col("highest")).cast("long").alias("best"))
    answers = asked.select(F.col("block").alias("asking"), F.col("asked").alias("pair")).join(judged, "pair")
    rows = linked.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "block", "pairs", "uses")
    return rows.groupBy("block").cogroup(answers.groupBy("asking")).applyInArrow(
        _judge, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"
    )


def linked_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's aligned groups and links between a byte-level and a SentencePiece tokenizer."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return link_documents(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
