"""Pack token pieces into as few sequences as possible, by priced patterns over the length histogram.

Only the histogram of piece lengths reaches the driver; it has at most as many
entries as a sequence has tokens.  A pattern says how many pieces of each length share a
sequence.  Multiplicative weights price the lengths, a knapsack dynamic program
values every room for the prices, and patterns of about the best value are used as
often as their pieces last.  Pieces are then numbered within their length in parallel
and look up their place.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.llm.staging import staged
from panelwise.llm.token_pieces import token_pieces

# The least share of a sequence that a pattern fills.
FULL = 0.995
SLACK = 0.01


def pattern_values(lengths: np.ndarray, prices: np.ndarray, room: int) -> np.ndarray:
    """The highest total price of pieces of exactly 0 to ``room`` tokens (``lengths`` ascending)."""
    value, fits = np.full(room + 1, -np.inf), np.searchsorted(lengths, np.arange(room + 1), "right")
    value[0] = 0
    for c in range(int(lengths[0]), room + 1):
        value[c] = (value[c - lengths[:fits[c]]] + prices[:fits[c]]).max()
    return value


def near_best_pattern(lengths: np.ndarray, prices: np.ndarray, value: np.ndarray, tokens: int, left: np.ndarray, slack: float) -> Counter | None:
    """Pieces of ``tokens`` in all, at most ``left`` a length; each step stays within ``slack`` of the best value.

    Of such steps it takes long pieces of which many are left, as they are the hardest
    to place.  None if the pieces run out.
    """
    pattern, weight = Counter(), left * lengths.astype(float) ** 4
    while tokens:
        fits = np.searchsorted(lengths, tokens, "right")
        near = (value[tokens - lengths[:fits]] + prices[:fits] >= (1 - slack) * value[tokens]) * weight[:fits]
        i = int(near.argmax())
        if not near[i] > 0:
            return None
        n = int(lengths[i])
        pattern[n] += 1
        weight[i] = max(0, left[i] - pattern[n]) / (pattern[n] + 1) * float(n) ** 4
        tokens -= n
    return pattern


def best_pattern(lengths: np.ndarray, prices: np.ndarray, room: int) -> Counter:
    """The multiset of lengths of highest total price within ``room`` tokens (``lengths`` ascending)."""
    value = pattern_values(lengths, prices, room)
    return near_best_pattern(lengths, prices, value, int(value.argmax()), np.full(len(lengths), room), 0.0)


def priced_patterns(left: dict[int, int], room: int) -> list[tuple[int, Counter]]:
    """Patterns that fill a sequence and how often each is used; takes their pieces from ``left``.

    Prices follow what is left of each length.  They are set anew after a fifth of the
    tokens, until no full pattern is found.
    """
    lengths = np.array(sorted(left))
    where, counts = {int(n): i for i, n in enumerate(lengths)}, np.array([left[n] for n in lengths.tolist()])
    rest, found = counts.copy(), []
    while (open_ := np.flatnonzero(rest)).size:
        own, many = lengths[open_], rest[open_]
        prices = own * np.exp(many / counts[open_] - 1)  # a token's price falls as its length gets placed
        value, before, wanted = pattern_values(own, prices, room), len(found), 0.2 * float(own @ many)
        tokens = int(np.flatnonzero(value > -np.inf)[-1])
        while wanted > 0 and tokens >= FULL * room:
            pattern = near_best_pattern(own, prices, value, tokens, rest[open_], SLACK)
            if pattern is None:
                break
            at, uses = [where[n] for n in pattern], np.array(list(pattern.values()))
            times = int((rest[at] // uses).min())
            rest[at] -= times * uses
            wanted -= times * tokens
            found.append((times, pattern))
        if len(found) == before:
            break
    left |= zip(lengths.tolist(), rest.tolist(), strict=True)
    return found


def plan_sequences(histogram: dict[int, int], room: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Groups of equal sequences: how many, and the lengths each holds with their multiplicity.

    Priced patterns place what they can; the rest goes by best fit.  Where pieces are
    mostly too long to share a sequence well, best fit alone may need fewer sequences and
    is taken instead.
    """
    left = dict(histogram)
    whole = [(left.pop(room), Counter({room: 1}))] if room in left else []
    if not left:
        return _best_fit(whole, left, room)
    rest = dict(left)
    priced = _best_fit(whole + priced_patterns(rest, room), rest, room)
    return min(priced, _best_fit(whole, left, room), key=lambda plan: sum(times for times, _ in plan))


def _best_fit(groups: list[tuple[int, Counter]], left: dict[int, int], room: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Add the pieces that are left, longest first, each to the tightest gap that takes it."""
    gaps: dict[int, list[tuple[int, Counter]]] = defaultdict(list)
    open_gaps: list[int] = []
    for times, pattern in groups:
        gaps[room - sum(n * k for n, k in pattern.items())].append((times, pattern))
    for n in sorted(left, reverse=True):
        count = left[n]
        while count:
            open_gaps = sorted(g for g, x in gaps.items() if x and g >= n)
            if not open_gaps:
                each = room // n
                full, rest = divmod(count, each)
                if full:
                    gaps[room - each * n].append((full, Counter({n: each})))
                if rest:
                    gaps[room - rest * n].append((1, Counter({n: rest})))
                break
            gap = open_gaps[0]
            times, pattern = gaps[gap].pop()
            each = min(gap // n, max(1, count // times))
            used = min(times, count // each)
            if used < times:
                gaps[gap].append((times - used, pattern))
            gaps[gap - each * n].append((used, pattern + Counter({n: each})))
            count -= used * each
    return [(times, sorted(p.items(), reverse=True)) for g in sorted(gaps) for times, p in gaps[g]]


def _places(plan: list[tuple[int, list[tuple[int, int]]]]) -> dict[int, np.ndarray]:
    """For each length, rows of (first number, first sequence, pieces a sequence, offset), by first number."""
    rows, seen, sequence = defaultdict(list), Counter(), 0
    for times, pattern in plan:
        offset = 0
        for n, k in pattern:
            rows[n].append((seen[n], sequence, k, offset))
            seen[n] += times * k
            offset += n * k
        sequence += times
    return {n: np.array(r) for n, r in rows.items()}


def pack(pieces: DataFrame, room: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``room``.

    Sequences have no gaps and at most ``room`` tokens.  Pieces should come from a
    written table, as they are read several times.  Array columns such as ``ids`` take no
    part in the placing: they are joined back by each row's place in that table's files.
    """
    wide = [f.name for f in pieces.schema if f.dataType.typeName() == "array"]
    if wide:
        own = [F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row")]
        placed = pack(pieces.select(*[c for c in pieces.columns if c not in wide], *own), room)
        return placed.join(pieces.select(*wide, *own), ["_file", "_row"]).select(*pieces.columns, "sequence_id", "offset")
    spark = pieces.sparkSession
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = spark.sparkContext.broadcast(_places(plan_sequences(histogram, room)))
    # Sorted by length, a range partition holds few lengths, so the counts are about one row a length and partition.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.repartitionByRange(parts, "length", F.xxhash64(*pieces.columns[:2])).withColumn("part", F.spark_partition_id())
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in dealt.schema)
    numbered = staged(dealt.mapInArrow(_number, f"{fields}, number long"), "numbered-pieces")
    counts = sorted((r["length"], r["part"], r["n"]) for r in numbered.groupBy("length", "part").agg(F.count("*").alias("n")).collect())
    before, seen = {}, Counter()
    for n, part, count in counts:
        before[n, part] = seen[n]
        seen[n] += count
    before = spark.sparkContext.broadcast(before)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, part, number = (batch.column(c).to_numpy() for c in ("length", "part", "number"))
            sequence, offset = np.empty(len(length), np.int64), np.empty(len(length), np.int64)
            for n, here in _runs(length):
                table = places.value[n]
                own = number[here] + np.array([before.value[n, p] for p in part[here].tolist()])
                row = table[np.searchsorted(table[:, 0], own, "right") - 1]
                turn, inside = np.divmod(own - row[:, 0], row[:, 2])
                sequence[here], offset[here] = row[:, 1] + turn, row[:, 3] + inside * n
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(sequence), pa.array(offset)], [*batch.schema.names[:-2], "sequence_id", "offset"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.mapInArrow(place, f"{fields}, sequence_id long, offset long")


def _runs(length: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Every distinct length and where it stands."""
    order = np.argsort(length, kind="stable")
    values, first = np.unique(length[order], return_index=True)
    yield from zip(values.tolist(), np.split(order, first[1:]))


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the rows of every length, within the task."""
    seen: Counter = Counter()
    for batch in batches:
        number = np.empty(batch.num_rows, np.int64)
        for n, here in _runs(batch.column("length").to_numpy()):
            number[here] = seen[n] + np.arange(len(here))
            seen[n] += len(here)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(number)], [*batch.schema.names, "number"])


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None, room: int = 4096) -> DataFrame:
    """Every document's pieces with their sequence and place in it."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = staged(token_pieces(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, room), "token-pieces")
    return pack(pieces, room)
