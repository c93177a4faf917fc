"""Pack training examples into sequences under several limits at once.

A sequence may hold so many tokens, so many examples, and so many tokens that
bear loss.  Each example is a vector of these three amounts and each open
sequence a vector of what it still takes.  The next example is the one whose dot
product with that remaining room is largest, so long examples come first and
the dimension with most room left counts most.

Every task packs the examples of its own partition while they stream through,
a pool of bounded size at a time.  Nothing is shuffled, and a task that runs again
gives the same sequences.  Short sequences appear only where a limit other
than tokens is reached or a partition ends.  They are trimmed to a power of two, so
there are few shapes of sequence and no padding when examples may be cut.
"""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.llm.staging import text_chunks
from panelwise.llm.token_pieces import WordTokens

POOL_TOKENS = 3_000_000


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold at most."""

    tokens: int
    examples: int
    loss_tokens: int


@dataclass
class Examples:
    """A run of examples: their keys, token ids joined together with each one's bounds, and loss tokens before every id."""

    keys: pa.Array
    ids: np.ndarray
    bounds: np.ndarray
    loss: np.ndarray


# A piece of an example: run, example in it, first token, tokens.
Piece = tuple[int, int, int, int]


class Pool:
    """Examples waiting for a sequence, by their tokens and loss tokens."""

    def __init__(self, runs: list[Examples], pieces: list[Piece]):
        self.runs = runs
        sizes = np.array([(p[3], self.loss(p)) for p in pieces], np.int64).reshape(-1, 2)
        kinds, which = np.unique(sizes, axis=0, return_inverse=True)
        self.tokens, self.loss_tokens = kinds[:, 0].copy(), kinds[:, 1].copy()
        self.waiting: list[list[Piece]] = [[] for _ in kinds]
        for kind, piece in zip(which.ravel()[::-1].tolist(), pieces[::-1]):
            self.waiting[kind].append(piece)
        self.left = len(pieces)

    def loss(self, piece: Piece) -> int:
        run, example, start, length = piece
        at = self.runs[run].bounds[example] + start
        return int(self.runs[run].loss[at + length] - self.runs[run].loss[at])

    def take(self, room: tuple[int, int], limits: Limits, must_fit: bool = True) -> Piece | None:
        """Remove the example of highest dot product with the room for tokens and loss tokens.

        Every example takes one place among the examples, so that term is equal for all and left out.
        """
        if not self.left:
            return None
        score = self.tokens * (room[0] / limits.tokens**2) + self.loss_tokens * (room[1] / limits.loss_tokens**2)
        if must_fit:
            score[(self.tokens > room[0]) | (self.loss_tokens > room[1])] = -1
        kind = int(score.argmax())
        if score[kind] < 0:
            return None
        piece = self.waiting[kind].pop()
        self.left -= 1
        if not self.waiting[kind]:
            keep = np.arange(len(self.tokens)) != kind
            self.tokens, self.loss_tokens = self.tokens[keep], self.loss_tokens[keep]
            del self.waiting[kind]
        return piece

    def rest(self) -> list[Piece]:
        return [p for kind in self.waiting for p in kind]


def _fitting(run: Examples, piece: Piece, tokens: int, loss_tokens: int) -> int:
    """How many of a piece's first tokens fit in so much room."""
    at = run.bounds[piece[1]] + piece[2]
    most = min(piece[3], tokens)
    return min(most, int(np.searchsorted(run.loss[at:at + most + 1], run.loss[at] + loss_tokens, "right")) - 1)


def fill_sequences(runs: list[Examples], pieces: list[Piece], limits: Limits, cut: bool, last: bool) -> tuple[list[list[Piece]], list[Piece]]:
    """Sequences as lists of pieces, and the pieces kept for the next pool (none if ``last``).

    Every limit must be at least 1.  With ``cut``, an example that does not fit is cut to close a sequence and goes on in the next one.
    """
    pool, carried, sequences = Pool(runs, pieces), deque(), []
    # The last eighth waits for the next pool, so that sequences keep a choice of lengths.
    reserve = 0 if last else pool.left // 8
    while pool.left or carried:
        if pool.left < reserve:
            return sequences, [*carried, *pool.rest()]
        held, tokens, loss = [], limits.tokens, limits.loss_tokens
        closed = False
        while not closed and tokens and len(held) < limits.examples:
            # A cut example goes on first, so its parts stay in neighbouring sequences.
            piece = carried.popleft() if carried else pool.take((tokens, loss), limits) or (pool.take((tokens, loss), limits, False) if cut else None)
            if piece is None:
                break
            size = piece[3] if piece[3] <= tokens and pool.loss(piece) <= loss else _fitting(runs[piece[0]], piece, tokens, loss)
            if size < piece[3]:
                carried.appendleft((piece[0], piece[1], piece[2] + size, piece[3] - size))
                closed = True
            if size:
                piece = (*piece[:3], size)
                held.append(piece)
                tokens -= size
                loss -= pool.loss(piece)
        total = limits.tokens - tokens
        ended = not closed and not pool.left and not carried
        if ended and not last:
            return sequences, held
        if cut and tokens:
            excess = total - (1 << (total.bit_length() - 1))
            while excess:
                run, example, start, length = held.pop()
                back = min(length, excess)
                if back < length:
                    held.append((run, example, start, length - back))
                carried.appendleft((run, example, start + length - back, back))
                excess -= back
        sequences.append(held)
    return sequences, []


def _whole(run: Examples, number: int, limits: Limits) -> list[Piece]:
    """The examples of a run, those beyond the limits cut into pieces that fit."""
    out = []
    sizes = np.diff(run.bounds)
    over = (sizes > limits.tokens) | (np.diff(run.loss[run.bounds]) > limits.loss_tokens)
    for example, (length, long) in enumerate(zip(sizes.tolist(), over.tolist())):
        start = 0
        while long and length - start:
            size = _fitting(run, (number, example, start, length - start), limits.tokens, limits.loss_tokens)
            out.append((number, example, start, size))
            start += size
        if length - start:
            out.append((number, example, start, length - start))
    return out


def pack_stream(runs: Iterator[Examples], limits: Limits, cut: bool, with_ids: bool = False) -> Iterator[pa.RecordBatch]:
    """Pieces with their sequence and place, from examples that stream through one task."""
    context = TaskContext.get()
    sequence = (context.partitionId() if context else 0) << 40
    held: list[Examples] = []
    waiting: list[Piece] = []
    size = 0

    def packed(last: bool) -> Iterator[pa.RecordBatch]:
        nonlocal held, waiting, size, sequence
        sequences, rest = fill_sequences(held, waiting, limits, cut, last)
        rows = [(run, example, start, length, sequence + s) for s, one in enumerate(sequences) for run, example, start, length in one]
        if rows:
            table = np.array(rows, np.int64)
            first = np.concatenate([[True], np.diff(table[:, 4]) != 0])
            before = np.cumsum(table[:, 3]) - table[:, 3]
            offset = before - before[first][np.cumsum(first) - 1]
            for number, run in enumerate(held):
                here = np.flatnonzero(table[:, 0] == number)
                if len(here):
                    yield _piece_rows(run, table[here], offset[here], with_ids)
        sequence += len(sequences)
        held, waiting = _copied(held, rest)
        size = sum(len(r.ids) for r in held)

    for run in runs:
        waiting += _whole(run, len(held), limits)
        held.append(run)
        size += len(run.ids)
        if size >= POOL_TOKENS:
            yield from packed(False)
    yield from packed(True)


def _copied(runs: list[Examples], rest: list[Piece]) -> tuple[list[Examples], list[Piece]]:
    """Runs that hold only the examples of ``rest``, so that the others' memory is free."""
    out, pieces = [], []
    for number in sorted({p[0] for p in rest}):
        run, mine = runs[number], [p for p in rest if p[0] == number]
        examples = sorted({p[1] for p in mine})
        place = {e: i for i, e in enumerate(examples)}
        spans = [(int(run.bounds[e]), int(run.bounds[e + 1])) for e in examples]
        ids = np.concatenate([run.ids[a:b] for a, b in spans])
        loss = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(run.loss[a:b + 1]) for a, b in spans]))])
        bounds = np.concatenate([[0], np.cumsum([b - a for a, b in spans])])
        pieces += [(len(out), place[e], start, length) for _, e, start, length in mine]
        out.append(Examples(run.keys.take(pa.array(examples)), ids, bounds, loss))
    return out, pieces


def _piece_rows(run: Examples, rows: np.ndarray, offset: np.ndarray, with_ids: bool) -> pa.RecordBatch:
    example, start, length = rows[:, 1], rows[:, 2], rows[:, 3]
    low = run.bounds[example] + start
    raw = memoryview(run.ids.astype("<u4").tobytes())
    crc = np.fromiter((zlib.crc32(raw[4 * a:4 * (a + n)]) for a, n in zip(low.tolist(), length.tolist())), np.int64, len(low))
    columns = {
        "key": run.keys.take(pa.array(example)), "start": pa.array(start), "length": pa.array(length), "ids_crc32": pa.array(crc),
        "example_tokens": pa.array(np.diff(run.bounds)[example]), "loss_tokens": pa.array(run.loss[low + length] - run.loss[low]),
        "sequence_id": pa.array(rows[:, 4]), "offset": pa.array(offset),
    }
    if with_ids:
        flat = np.concatenate([run.ids[a:a + n] for a, n in zip(low.tolist(), length.tolist())]).astype(np.int32)
        columns["ids"] = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(length)).astype(np.int32)), pa.array(flat))
    return pa.RecordBatch.from_pydict(columns)


def _schema(key_type: str, with_ids: bool) -> str:
    return f"key {key_type}, start long, length long, ids_crc32 long, example_tokens long, loss_tokens long, sequence_id long, offset long" + ", ids array<int>" * with_ids


def pack_examples(examples: DataFrame, limits: Limits, key_col: str, ids_col: str = "ids", loss_col: str | None = None, cut: bool = False) -> DataFrame:
    """Pack rows of token ids, such as chats; returns their pieces with ids, sequence and place.

    ``loss_col`` holds one boolean for each id (null: the example's tokens all bear
    loss).  Without ``cut`` an example stays whole unless it breaks a limit on its own.
    Rows without ids take no part; repeated keys are examples of their own.
    """
    loss = F.col(loss_col) if loss_col else F.lit(None).cast("array<boolean>")
    source = examples.select(F.col(key_col).alias("key"), F.col(ids_col).cast("array<int>").alias("ids"), loss.alias("loss")).filter(F.size("ids") > 0)
    source = source.withColumn("loss", F.coalesce("loss", F.transform("ids", lambda _: F.lit(True))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read() -> Iterator[Examples]:
            for batch in batches:
                ids, mask = batch.column("ids"), batch.column("loss")
                bounds = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy())])
                if not mask.value_lengths().equals(ids.value_lengths()):
                    raise ValueError("an example's loss flags differ in number from its ids")
                flags = mask.flatten().fill_null(False).to_numpy(zero_copy_only=False)
                yield Examples(batch.column("key"), ids.flatten().to_numpy().astype(np.uint32), bounds, np.concatenate([[0], np.cumsum(flags)]))

        yield from pack_stream(read(), limits, cut, True)

    return source.mapInArrow(run, _schema(source.schema["key"].dataType.simpleString(), True))


def pack_texts(docs: DataFrame, tokenizer_path: str, limits: Limits, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts, each closed by ``end_id``, and pack them; examples are cut where that fills a sequence.

    Null text is empty and leaves ``end_id`` alone.  All tokens bear loss.
    """
    source = docs.select(F.col(id_col).alias("key"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _LOADED.get(tokenizer_path) or _LOADED.setdefault(tokenizer_path, WordTokens(tokenizer_path))

        def encoded() -> Iterator[Examples]:
            for batch in batches:
                for part in text_chunks(batch, "text"):
                    ids, bounds = tokens.encode(part.column("text"), end_id)
                    yield Examples(part.column("key"), ids, bounds, np.arange(len(ids) + 1))

        yield from pack_stream(encoded(), limits, True)

    return source.mapInArrow(run, _schema(source.schema["key"].dataType.simpleString(), False))


_LOADED: dict[str, WordTokens] = {}


def packed_examples(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None, limits: Limits = Limits(2048, 128, 2048)) -> DataFrame:
    """Every document's pieces with their sequence and place in it."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, limits).select(
        F.col("key").alias("doc_id"), "start", "length", "ids_crc32", F.col("example_tokens").alias("doc_tokens"), "sequence_id", "offset", "loss_tokens",
    )
