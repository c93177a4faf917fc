"""Distinct sampled segmentations of texts into SentencePiece pieces, without replacement.

All segmentations of a text form a lattice.  Giving each of them its
log-probability plus Gumbel noise and keeping the k highest draws k distinct
ones without replacement.  The lattice is far too large to list, so a best-first
search finds them from the top: a region (a common start and the next pieces
ruled out) has the Gumbel maximum of its total probability, bounded by the region
it was cut from.  Taking the best region yields the next segmentation and cuts
the region up along its path.  All noise comes from the row's key, so a rerun
or another partitioning gives the same samples.

Pieces never span the start of a word, so words are solved once each and a text's
lattice is their product.
"""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.llm.staging import text_chunks

_UNIT = re.compile(r" *[^ \t-\r]+| +|[\t-\r]")
_SPACE = "▁"
_KNOWN_ARCS = 1_500_000
#: Noise from 53-bit uniforms stays below 37, so a region this far down can never win.
_OUT_OF_REACH = 90.0


class Lattices:
    """Sampling tables of all words seen: from each byte position, the pieces that may follow and their chances."""

    def __init__(self, path: str, alpha: float):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        scores = [model.get_score(i) for i in range(size)]
        # Merge models store minus the merge rank as score; by Zipf's law it stands for a log-probability.
        ranked = min(scores) < -1000
        weight = lambda s: alpha * (-math.log(2.7 - s) if ranked else s)
        self.text, self.byte, self.byte_weight = {}, {}, weight(min(scores))
        for i in range(size):
            if model.is_byte(i):
                self.byte[int(model.id_to_piece(i)[3:5], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.text[model.id_to_piece(i).encode()] = (i, weight(scores[i]))
        places = {b"": 0}  # the pieces' trie: every start of a piece has a place
        for raw in self.text:
            for j in range(1, len(raw) + 1):
                places.setdefault(raw[:j], len(places))
        self.child = np.zeros((len(places), 256), np.int32)
        self.ends = np.full(len(places), -1, np.int32)
        self.weight = np.zeros(len(places))
        for raw, place in places.items():
            if raw:
                self.child[places[raw[:-1]], raw[-1]] = place
            if raw in self.text:
                self.ends[place], self.weight[place] = self.text[raw]
        self.byte_piece = np.array([self.byte.get(b, -1) for b in range(256)], np.int32)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        #: Each node's first arc; each arc's cumulative chance, next node (-1 at a word's end), piece and log-chance.
        self.tables = tuple(np.zeros(0, t) for t in (np.int32, float, np.int32, np.int32, float))
        self.space = list(self.tables)

    def _append(self, new: tuple[np.ndarray, ...]) -> None:
        """Extend the tables in place; they grow by half when their room is used up."""
        grown = []
        for i, (table, more) in enumerate(zip(self.tables, new)):
            size = len(table) + len(more)
            if size > len(self.space[i]):
                self.space[i] = np.concatenate([table, np.empty(size + size // 2 - len(table), table.dtype)])
            self.space[i][len(table):size] = more
            grown.append(self.space[i][:size])
        self.tables = tuple(grown)

    def _arcs(self, data: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, ...]:
        """Start, end, piece and weight of all pieces that fit into words, by start; ``stop`` is the word end of each byte.

        Characters that are no piece are spelt in bytes.
        """
        opens = (data & 0xC0) != 0x80
        width = np.select([data < 0x80, data < 0xE0, data < 0xF0], [1, 2, 3], 4)
        spelt = opens.copy()
        at = np.flatnonzero(opens)
        place, depth, found = np.zeros(len(at), np.int32), 0, []
        while len(at):
            place = self.child[place, data[at + depth]]
            at, place = at[place > 0], place[place > 0]
            depth += 1
            full = self.ends[place] >= 0
            found.append((at[full], at[full] + depth, self.ends[place[full]], self.weight[place[full]]))
            spelt[at[full & (width[at] == depth)]] = False
            more = at + depth < stop[at]
            at, place = at[more], place[more]
        single = np.flatnonzero(spelt[np.maximum.accumulate(np.where(opens, np.arange(len(data)), 0))])
        found.append((single, single + 1, self.byte_piece[data[single]], np.full(len(single), self.byte_weight)))
        start, end, piece, weight = map(np.concatenate, zip(*found))
        order = np.argsort(start, kind="stable")
        return start[order], end[order], piece[order], weight[order]

    def learn(self, units: list[str]) -> None:
        """Add the lattices of new words, all at once."""
        raw = [u.replace(" ", _SPACE).encode() for u in units]
        size = np.fromiter(map(len, raw), np.int64, len(raw))
        data, stop = np.frombuffer(b"".join(raw), np.uint8), np.repeat(np.cumsum(size), size)
        start, end, piece, weight = self._arcs(data, stop)
        n, closes = len(data), end == stop[start]
        # Log-mass of all ways from a byte to its word's end, from the last bytes of all words to the first.
        mass, then = np.zeros(n + 1), np.where(closes, n, end)
        left = stop[start] - start
        order = np.argsort(left.astype(np.min_scalar_type(int(left.max()))), kind="stable")
        cuts = np.flatnonzero(np.diff(left[order], prepend=0, append=-1))
        for low, high in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            arcs = order[low:high]
            node = start[arcs]
            heads = np.flatnonzero(np.diff(node, prepend=-1))
            ways = weight[arcs] + mass[then[arcs]]
            top = np.maximum.reduceat(ways, heads)
            total = np.add.reduceat(np.exp(ways - np.repeat(top, np.diff(heads, append=len(arcs)))), heads)
            mass[node[heads]] = top + np.log(total)
        logp = np.minimum(0.0, weight + mass[then] - mass[start])
        first = np.searchsorted(start, np.arange(n))
        cum = np.exp(logp)
        rank = np.arange(len(start)) - first[start]
        later = np.flatnonzero(rank)
        for r in range(1, int(rank.max()) + 1):
            later = later[rank[later] >= r]
            now = later[rank[later] == r]
            cum[now] += cum[now - 1]
        cum[np.flatnonzero(np.diff(start, append=-1))] = 2.0
        nodes, arcs = len(self.tables[0]), len(self.tables[1])
        self.known.update(zip(units, (np.cumsum(size) - size + nodes).tolist()))
        new = ((first + arcs).astype(np.int32), cum, np.where(closes, -1, end + nodes).astype(np.int32), piece, logp)
        self._append(new)

    def nodes(self, units: list[str]) -> np.ndarray:
        """The first node of each word's lattice."""
        new = [u for u in dict.fromkeys(units) if u not in self.known]
        if new:
            self.learn(new)
        return np.fromiter(map(self.known.__getitem__, units), np.int64, len(units))


def _uniform(seed: np.ndarray, turn: int) -> np.ndarray:
    """Numbers in (0, 1) that depend on the seeds and the turn only."""
    from panelwise.llm.words import mix

    return ((mix(seed + np.uint64((turn * 0x9E3779B97F4A7C15) % (1 << 64))) >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)


def free_paths(tables: tuple[np.ndarray, ...], start: np.ndarray, seed: np.ndarray, turn: int) -> tuple[np.ndarray, np.ndarray]:
    """A sampled path (arc numbers) through every word's lattice, and the words' bounds in it."""
    first, cum, follow, _, _ = tables
    word, node, steps = np.arange(len(start)), start, []
    while len(word):
        u = _uniform(seed[word], turn * 4096 + len(steps))
        arc = first[node]
        low = np.flatnonzero(cum[arc] < u)
        while len(low):
            arc[low] += 1
            low = low[cum[arc[low]] < u[low]]
        steps.append((word, arc))
        node = follow[arc]
        word, node = word[node >= 0], node[node >= 0]
    if not steps:
        return np.zeros(0, np.int64), np.zeros(1, np.int64)
    size = np.zeros(len(start), np.int64)
    for word, _ in steps:
        size[word] += 1
    bounds = np.concatenate([[0], np.cumsum(size)])
    out = np.empty(bounds[-1], np.int64)
    for k, (word, arc) in enumerate(steps):
        out[bounds[word] + k] = arc
    return out, bounds


def top_segmentations(tables: tuple[np.ndarray, ...], start: np.ndarray, free: list[tuple[np.ndarray, np.ndarray]], k: int, rng: np.random.Generator) -> list[tuple[np.ndarray, float, float]]:
    """Up to k distinct paths through a text's words, with log-probability and log inclusion probability.

    ``free`` holds k + 1 independent paths, of which every new sample takes its rest.
    """
    first, cum, follow, _, logp = tables
    below = lambda mean, top: mean - np.log(np.exp(mean - top) - np.log(rng.random(np.shape(mean)) + 1e-300))
    found: list[tuple[np.ndarray, float]] = []
    regions: list[list] = []  # region maxima along a path, their log-masses, the path, pieces ruled out by step
    path, bounds, top, skip = free[0][0], free[0][1], -math.log(-math.log(rng.random() + 1e-300)), 0
    while True:
        found.append((path, float(logp[path].sum())))
        part = path[:512]
        while True:
            before = np.concatenate([[0.0], np.cumsum(logp[part])[:-1]]) if len(part) else np.zeros(0)
            if len(part) == len(path) or before[-1] < -_OUT_OF_REACH:
                break
            part = path[:2 * len(part)]
        with np.errstate(divide="ignore"):
            mass = before + np.log(-np.expm1(logp[part]))
            value = np.where(mass > -np.inf, below(np.maximum(mass, -1e300), top), -np.inf)
        value[:skip] = -np.inf
        regions.append([value, before, path, bounds, {}])
        if skip:
            regions[-1][0][skip - 1] = -np.inf
        heads = [r[0].max() if len(r[0]) else -np.inf for r in regions]
        best = int(np.argmax(heads))
        top = heads[best]
        if len(found) == k or top == -np.inf:
            return [(p, s, _log_inclusion(s, top)) for p, s in found]
        value, before, path, bounds, ruled = regions[best]
        at = int(value.argmax())
        gone = ruled.setdefault(at, {int(path[at])})
        node = int(np.searchsorted(first, first.dtype.type(path[at]), "right")) - 1  # of one type, or the table is copied
        last = int(first[node + 1]) if node + 1 < len(first) else len(cum)
        able = [a for a in range(int(first[node]), last) if a not in gone]
        chance = np.exp(logp[able])
        arc = able[int(rng.choice(len(able), p=chance / chance.sum()))]
        gone.add(arc)
        left = float(chance.sum() - math.exp(logp[arc]))
        value[at] = below(before[at] + math.log(left), top) if len(able) > 1 and left > 0 else -np.inf
        word = int(np.searchsorted(bounds, at, "right")) - 1
        own = [arc]
        while (node := int(follow[own[-1]])) >= 0:
            a = int(first[node])
            u = rng.random()
            while cum[a] < u:
                a += 1
            own.append(a)
        rest, limits = free[len(found)]
        path = np.concatenate([path[:at], own, rest[limits[word + 1]:]])
        done = at + len(own)
        bounds = np.concatenate([bounds[:word + 1], done + limits[word + 1:] - limits[word + 1]])
        skip = at + 1


def _log_inclusion(score: float, threshold: float) -> float:
    """log(1 - exp(-exp(score - threshold))): the chance to be among the samples, given the best value outside."""
    if threshold == -math.inf:
        return 0.0
    x = score - threshold
    return x if x < -30 else math.log(-math.expm1(-math.exp(min(x, 700))))


_DECODED = 1 << 18
_LOADED: dict[tuple, Lattices] = {}


def _lattices(path: str, alpha: float) -> Lattices:
    return _LOADED.get((path, alpha)) or _LOADED.setdefault((path, alpha), Lattices(path, alpha))


def sample_pieces(docs: DataFrame, model_path: str, k: int = 2, alpha: float = 1.0, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
                  decode: bool = False) -> DataFrame:
    """``doc_id, sample, pieces, log_prob, log_inclusion``: up to k distinct segmentations of every whole text.

    ``decode`` adds what :func:`decode_pieces` gives, in the same Python worker.

    Smaller ``alpha`` flattens the distribution.  Texts with fewer than k
    segmentations yield all of them; null and empty texts yield one empty one.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    names = ["doc_id", "sample", "pieces", "log_prob", "log_inclusion"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattices = _lattices(model_path, alpha)
        for batch in batches:
            for part in text_chunks(batch, "text"):
                if len(lattices.tables[1]) > _KNOWN_ARCS:
                    lattices.forget()
                units = [_UNIT.findall(f" {t}") if t else [] for t in part.column("text").to_pylist()]
                start = lattices.nodes([u for one in units for u in one])
                tables = lattices.tables
                keys = [int.from_bytes(hashlib.blake2b(f"{seed}:{i}".encode(), digest_size=8).digest(), "little") for i in part.column("doc_id").to_pylist()]
                size = np.array([len(u) for u in units])
                first = np.concatenate([[0], np.cumsum(size)])
                noise = np.repeat(np.array(keys, np.uint64), size) + (np.arange(len(start)) - np.repeat(first[:-1], size)).astype(np.uint64) * np.uint64(0xD1B54A32D192ED03)
                free = [free_paths(tables, start, noise, turn) for turn in range(k)]
                rows, ids = [], []
                for i, key in enumerate(keys):
                    a, b = int(first[i]), int(first[i + 1])
                    own = [(p[lim[a]:lim[b]], lim[a:b + 1] - lim[a]) for p, lim in free]
                    for n, (path, score, inclusion) in enumerate(top_segmentations(tables, start[a:b], own, k, np.random.Generator(np.random.PCG64(key)))):
                        rows.append((i, n + 1, score, inclusion))
                        ids.append(tables[3][path])
                at, sample, score, inclusion = zip(*rows)
                limits = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(at)), pa.array(sample, pa.int32()),
                                                  pa.ListArray.from_arrays(pa.array(limits), pa.array(np.concatenate(ids).astype(np.int32))),
                                                  pa.array(score, pa.float64()), pa.array(inclusion, pa.float64())], names)

    columns = f"doc_id {source.schema['doc_id'].dataType.simpleString()}, sample int, pieces array<int>, log_prob double, log_inclusion double"
    if decode:
        spelt = _decoder(model_path, "pieces")
        return source.mapInArrow(lambda batches: spelt(run(batches)), f"{columns}, decoded string")
    return source.mapInArrow(run, columns)


def _decoder(model_path: str, pieces_col: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_path)
        silent = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
        raw_of = lambda i, piece: bytes([int(piece[3:5], 16)]) if model.is_byte(i) else None if silent(i) else piece.encode()
        spell = pa.array([raw_of(i, model.id_to_piece(i)) for i in range(model.get_piece_size())], pa.binary())
        for batch in batches:
            sizes = pc.fill_null(pc.list_value_length(batch.column(pieces_col)), 0).to_numpy(zero_copy_only=False)
            turn = np.cumsum(sizes, dtype=np.int64) // _DECODED
            for rows in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(turn)) + 1):
                part = batch.slice(rows[0], len(rows)) if len(rows) else batch
                raw = spell.take(part.column(pieces_col).flatten())
                if raw.null_count:
                    raise ValueError("pieces hold an id that the model does not spell")
                limits = np.concatenate([[0], np.cumsum(sizes[rows])]).astype(np.int32)
                texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(limits), raw), b"").cast(pa.string())
                texts = pc.utf8_slice_codeunits(pc.replace_substring(texts, _SPACE, " "), 1)
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*batch.schema.names, "decoded"])

    return run


def decode_pieces(samples: DataFrame, model_path: str, pieces_col: str = "pieces") -> DataFrame:
    """Add ``decoded``: the text that each list of pieces stands for."""
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in samples.schema)
    return samples.mapInArrow(_decoder(model_path, pieces_col), f"{fields}, decoded string")


def sampled_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Two distinct sampled segmentations of every document, with the MD5 digest of the text each decodes to."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    samples = sample_pieces(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, decode=True)
    return samples.withColumn("decoded_md5", F.md5("decoded")).drop("decoded")
