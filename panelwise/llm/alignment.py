"""Align the tokens of two tokenizers over the same text.

Both tokenizers cut a text's bytes.  Where a token of each ends at the same byte,
the text falls apart into groups: the fewest neighbouring tokens of one side
that spell the same bytes as some of the other.

Texts beyond ``SLICE`` characters are encoded in slices by many tasks.  Each
tokenizer has its own places where a text may be cut without changing a token, so
a slice's two token runs may start and end apart.  What a slice knows is a
:class:`Fragment`: tokens up to its first common end, which may belong to a group that
began earlier; closed groups; and tokens after its last common end.  Joining two
neighbouring fragments settles only the tokens between them and is associative, so
fragments are joined in a tree, some neighbours at a time.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.llm.staging import staged, text_chunks

SLICE = 1 << 16
FAN_IN = 16
#: How text is cut before byte-level merges.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Places where that pattern always ends a match: before white space, and between a letter and a mark.
_WORD_END = re.compile(r"(?<=\S)(?=[ \t\n\r])|(?<=[A-Za-z぀-ヿ一-鿿])(?=[.,;:!?、。，])")
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


def _byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairs:
    """Byte-level tokens (side A), from a ``tokenizers`` JSON file."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        letters = _byte_letters()
        decode = {token: bytes(letters[c] for c in token) for token in model["vocab"] if all(c in letters for c in token)}
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        rank = [model["vocab"][m] for m in merged]
        if rank != sorted(rank):
            raise ValueError(f"{path}: ids do not follow the order of merges")
        known = set(merged) | set(letters)
        ranks = {decode[t]: i for t, i in model["vocab"].items() if t in known}
        self.encoding = tiktoken.Encoding("pairs", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self.encoding.encode_to_numpy(t, disallowed_special=()) for t in texts]

    @staticmethod
    def cut(text: str, at: int) -> int:
        """The first place from ``at`` on where encoding both sides alone gives the same tokens."""
        found = _WORD_END.search(text, at)
        return found.start() if found else len(text)


class Pieces:
    """SentencePiece tokens (side B).  Texts come with the space that the model would put in front."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        with open(path, "rb") as file:
            proto = ModelProto.FromString(file.read())
        proto.normalizer_spec.add_dummy_prefix = False
        self.model = SentencePieceProcessor(model_proto=proto.SerializeToString())
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes = [bytes([int(m[1], 16)]) if (m := _BYTE_PIECE.fullmatch(p)) and self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        #: Neighbouring characters inside any piece; no token can join two others.
        self.joined = {p[i:i + 2].replace("▁", " ") for p in pieces for i in range(len(p) - 1)}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.uint32) for ids in self.model.encode(texts, num_threads=1)]

    def cut(self, text: str, at: int) -> int:
        while 0 < at < len(text) and text[at - 1:at + 1] in self.joined:
            at += 1
        return min(at, len(text))


@functools.lru_cache(maxsize=2)
def tokenizer_pair(byte_path: str, piece_path: str) -> tuple[BytePairs, Pieces]:
    return BytePairs(byte_path), Pieces(piece_path)


def _joined(parts: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate(parts).astype(kind) if parts else np.zeros(0, kind)


def _none() -> np.ndarray:
    return np.zeros(0, np.int64)


@dataclass
class Open:
    """Tokens whose group is not settled: ids and the byte where each ends, for both sides."""

    a: np.ndarray = field(default_factory=_none)
    a_end: np.ndarray = field(default_factory=_none)
    b: np.ndarray = field(default_factory=_none)
    b_end: np.ndarray = field(default_factory=_none)

    def __add__(self, other: Open) -> Open:
        return Open(*(np.concatenate([x, y]) for x, y in zip(vars(self).values(), vars(other).values())))

    def slice(self, a: slice, b: slice) -> Open:
        return Open(self.a[a], self.a_end[a], self.b[b], self.b_end[b])


@dataclass
class Groups:
    """Settled groups: ids of both sides and how many of each every group takes."""

    a: np.ndarray = field(default_factory=_none)
    b: np.ndarray = field(default_factory=_none)
    a_size: np.ndarray = field(default_factory=_none)
    b_size: np.ndarray = field(default_factory=_none)

    def __add__(self, other: Groups) -> Groups:
        return Groups(*(np.concatenate([x, y]) for x, y in zip(vars(self).values(), vars(other).values())))


def settle(tokens: Open) -> tuple[Groups, Open]:
    """Groups closed by the common ends among ``tokens``, and the tokens after the last one."""
    place = np.searchsorted(tokens.b_end, tokens.a_end)
    place[place == len(tokens.b_end)] = 0
    common = np.flatnonzero(tokens.b_end[place] == tokens.a_end) if len(tokens.b_end) else _none()
    last_a, last_b = common + 1, place[common] + 1
    a, b = (int(last_a[-1]), int(last_b[-1])) if len(common) else (0, 0)
    groups = Groups(tokens.a[:a], tokens.b[:b], np.diff(last_a, prepend=0), np.diff(last_b, prepend=0))
    return groups, tokens.slice(slice(a, None), slice(b, None))


@dataclass
class Fragment:
    """What a stretch of text knows of its groups; without any common end all tokens are in ``head``."""

    head: Open = field(default_factory=Open)
    groups: Groups = field(default_factory=Groups)
    tail: Open = field(default_factory=Open)
    cut: bool = False

    @staticmethod
    def of(tokens: Open) -> Fragment:
        groups, tail = settle(tokens)
        if not len(groups.a_size):
            return Fragment(tokens)
        a, b = int(groups.a_size[0]), int(groups.b_size[0])
        later = Groups(groups.a[a:], groups.b[b:], groups.a_size[1:], groups.b_size[1:])
        return Fragment(tokens.slice(slice(0, a), slice(0, b)), later, tail, True)

    def __add__(self, other: Fragment) -> Fragment:
        if not self.cut:
            between = Fragment.of(self.head + other.head)
            if not other.cut:
                return between
            # The other's first common end closes everything between.
            return Fragment(between.head, between.groups + other.groups, other.tail, True)
        groups, tail = settle(self.tail + other.head)
        return Fragment(self.head, self.groups + groups + other.groups, other.tail if other.cut else tail, True)

    def closed(self) -> Groups:
        """All groups of a whole text, whose start and end are common to both sides."""
        head, _ = settle(self.head)
        return head + self.groups


def _ends(ids: np.ndarray, sizes: np.ndarray, start: int) -> np.ndarray:
    return start + np.cumsum(sizes[ids])


def _spelling(side: BytePairs | Pieces, ids: np.ndarray) -> bytes:
    return b"".join(map(side.bytes.__getitem__, ids.tolist()))


def _sizes(side: BytePairs | Pieces) -> np.ndarray:
    return np.fromiter(map(len, side.bytes), np.int64, len(side.bytes))


GROUP_COLUMNS = "a array<int>, b array<int>, a_size array<int>, b_size array<int>"


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    bounds = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(_joined(parts, np.int32)))


#: Turns aligned batches into others.
Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
CHUNK = 1 << 20


def _align_short(byte_path: str, piece_path: str) -> Step:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, pieces = tokenizer_pair(byte_path, piece_path)
        a_bytes, b_bytes = _sizes(pairs), _sizes(pieces)
        for batch in batches:
            for part in text_chunks(batch, "text", CHUNK):
                texts = [" " + t if t else "" for t in part.column("text").to_pylist()]
                a, b = pairs.encode(texts), pieces.encode(texts)
                for i, text in enumerate(texts):
                    raw = text.encode()
                    if _spelling(pairs, a[i]) != raw or _spelling(pieces, b[i]) != raw:
                        a[i] = b[i] = _none()
                a_all, b_all = _joined(a, np.int64), _joined(b, np.int64)
                # A text's last byte ends a token on both sides, so no group runs on into the next text.
                groups, _ = settle(Open(a_all, np.cumsum(a_bytes[a_all]), b_all, np.cumsum(b_bytes[b_all])))
                a_bounds = np.concatenate([[0], np.cumsum([len(x) for x in a])]).astype(np.int32)
                b_bounds = np.concatenate([[0], np.cumsum([len(x) for x in b])]).astype(np.int32)
                g_bounds = np.searchsorted(np.concatenate([[0], np.cumsum(groups.a_size)]), a_bounds).astype(np.int32)
                yield pa.RecordBatch.from_arrays([part.column("doc_id")] + [
                    pa.ListArray.from_arrays(pa.array(bounds), pa.array(values.astype(np.int32)))
                    for bounds, values in ((a_bounds, groups.a), (b_bounds, groups.b), (g_bounds, groups.a_size), (g_bounds, groups.b_size))
                ], ["doc_id", "a", "b", "a_size", "b_size"])

    return run


def _slice_long(byte_path: str, piece_path: str):
    """Cut long texts; a row holds the characters that either side needs, and each side's own bounds in them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = tokenizer_pair(byte_path, piece_path)
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text").to_pylist()):
                text = " " + text
                bounds = [[0, 0]]
                while min(bounds[-1]) < len(text):
                    bounds.append([max(old, side.cut(text, min(len(text), len(bounds) * SLICE))) for side, old in zip(sides, bounds[-1])])
                byte, seen = 0, 0
                for part, (low, high) in enumerate(zip(bounds, bounds[1:])):
                    first, last = min(low), max(high)
                    byte, seen = byte + len(text[seen:first].encode()), first
                    yield pa.RecordBatch.from_arrays([
                        pa.array([number]), pa.array([part], pa.int32()), pa.array([doc_id.as_py()], doc_id.type), pa.array([text[first:last]]), pa.array([byte]),
                        *(pa.array([x - first], pa.int32()) for x in (low[0], high[0], low[1], high[1])),
                    ], ["number", "part", "doc_id", "text", "byte", "a_from", "a_to", "b_from", "b_to"])
                number += 1

    return run


_OPEN = ("a", "a_end", "b", "b_end")
FRAGMENT_COLUMNS = ", ".join(
    ["doc_id {}", "number long", "part int", "valid boolean", "cut boolean"] + [f"{where}_{c} array<long>" for where in ("head", "tail") for c in _OPEN]
    + [f"{c} array<int>" for c in ("a", "b", "a_size", "b_size")]
)


def _fragment_row(doc_id: pa.Scalar, number: int, part: int, valid: bool, f: Fragment) -> pa.RecordBatch:
    long = [pa.array([v], pa.list_(pa.int64())) for side in (f.head, f.tail) for v in vars(side).values()]
    short = [pa.array([v.astype(np.int32)], pa.list_(pa.int32())) for v in vars(f.groups).values()]
    names = [c.split()[0] for c in FRAGMENT_COLUMNS.split(", ")]
    own = pa.array([doc_id.as_py()], doc_id.type)
    return pa.RecordBatch.from_arrays([own, pa.array([number]), pa.array([part], pa.int32()), pa.array([valid]), pa.array([f.cut]), *long, *short], names)


def _fragment(row: pa.Table, i: int) -> Fragment:
    def values(name: str) -> np.ndarray:
        return row.column(name)[i].values.to_numpy().astype(np.int64)

    head, tail = (Open(*(values(f"{where}_{c}") for c in _OPEN)) for where in ("head", "tail"))
    return Fragment(head, Groups(*(values(c) for c in ("a", "b", "a_size", "b_size"))), tail, row.column("cut")[i].as_py())


def _encode_slices(byte_path: str, piece_path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = tokenizer_pair(byte_path, piece_path)
        sizes = [_sizes(side) for side in sides]
        for batch in batches:
            for doc_id, row in zip(batch.column("doc_id"), batch.to_pylist()):
                runs, valid = [], True
                for name, side, size in zip("ab", sides, sizes):
                    text = row["text"][row[f"{name}_from"]:row[f"{name}_to"]]
                    ids = side.encode([text])[0].astype(np.int64)
                    valid &= _spelling(side, ids) == text.encode()
                    runs += [ids, _ends(ids, size, row["byte"] + len(row["text"][:row[f"{name}_from"]].encode()))]
                yield _fragment_row(doc_id, row["number"], row["part"], valid, Fragment.of(Open(*runs)))

    return run


def _join_neighbours(table: pa.Table) -> pa.Table:
    """One fragment of a text's neighbouring ones."""
    table = table.sort_by("part")
    valid = all(table.column("valid").to_pylist())
    total = functools.reduce(lambda x, y: x + y, (_fragment(table, i) for i in range(table.num_rows))) if valid else Fragment()
    return pa.Table.from_batches([_fragment_row(table.column("doc_id")[0], table.column("number")[0].as_py(), table.column("part")[0].as_py() // FAN_IN, valid, total)])


def _closed_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        table = pa.Table.from_batches([batch])
        for i in range(batch.num_rows):
            groups = _fragment(table, i).closed() if table.column("valid")[i].as_py() else Groups()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id")[i:i + 1], *(_lists([v]) for v in vars(groups).values())], ["doc_id", "a", "b", "a_size", "b_size"])


def aligned_tokens(docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text",
                   then: Step | None = None, then_columns: str = "") -> DataFrame:
    """``doc_id, a, b, a_size, b_size`` of every row: both sides' ids, and how many of each every group takes.

    A space is put in front of each text.  Special tokens' strings are plain text.
    Null and empty texts, and texts that a side's tokens do not spell again exactly,
    have no tokens and no groups.  Repeated rows and ids are aligned each for itself.

    ``then`` works on the aligned batches in the same Python worker and returns
    ``doc_id`` and ``then_columns``, so that the ids need not pass through the JVM.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    long = F.coalesce(F.length("text"), F.lit(0)) > SLICE
    align = _align_short(byte_path, piece_path)
    columns = f"doc_id {kind}, {then_columns if then else GROUP_COLUMNS}"
    short = source.filter(~long).mapInArrow((lambda batches: then(align(batches))) if then else align, columns)
    cut = "number long, part int, doc_id {}, text string, byte long, a_from int, a_to int, b_from int, b_to int".format(kind)
    slices = staged(source.filter(long).mapInArrow(_slice_long(byte_path, piece_path), cut), "text-slices")
    kinds = FRAGMENT_COLUMNS.format(kind)
    fragments = slices.repartition("number", "part").mapInArrow(_encode_slices(byte_path, piece_path), kinds)
    most = slices.agg(F.max("part")).first()[0] or 0
    while most:
        fragments = fragments.groupBy("number", F.floor(F.col("part") / FAN_IN).alias("neighbours")).applyInArrow(_join_neighbours, kinds)
        most //= FAN_IN
    # Written, so that no task runs several Python workers at once.
    whole = staged(fragments, "text-fragments").mapInArrow((lambda batches: then(_closed_groups(batches))) if then else _closed_groups, columns)
    return short.unionByName(whole)
