"""Token ids of whole texts, and their cut into pieces of bounded length."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.llm.staging import text_chunks
from panelwise.llm.words import Words, hash_spans, text_bytes, words_of

_KNOWN_WORDS = 1_500_000


_SPECIAL = re.compile(rb"<\|")
_MARK, _LETTER = np.zeros(256, bool), np.zeros(256, bool)
_MARK[[44, 46]] = _LETTER[65:91] = _LETTER[97:123] = True


def _split_marks(w: Words) -> Words:
    """Take a comma or full stop after a letter at a word's end as a word of its own."""
    tail = _MARK[w.data[w.end - 1]] & (w.end - w.start > 1)
    tail &= _LETTER[w.data[np.maximum(w.end - 2, 0)]]
    at = np.repeat(np.arange(len(tail)), 1 + tail)
    mark = np.zeros(len(at), bool)
    mark[1:] = at[1:] == at[:-1]
    start, end, changed = w.start[at], w.end[at], tail[at]
    start[mark] = end[mark] - 1
    end[changed & ~mark] -= 1
    h = w.hash[at]
    h[changed] = hash_spans(w.data, start[changed], end[changed])
    first = np.concatenate([[0], np.cumsum(1 + tail)])[w.first]
    return Words(w.data, w.offsets, start, end, w.doc[at], first, h)


class WordTokens:
    """Encodes each distinct word once.

    For vocabularies that ignore case, never join a token across white space and
    keep letters apart from punctuation.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        #: Hashes of the known words in order; each one's first id in ``ids`` and number of ids.
        self.keys, self.start, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0

    def _learn(self, place: np.ndarray, keys: np.ndarray, words: list[str]) -> None:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        size = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((x for one in ids for x in one), np.uint32, int(size.sum()))
        while len(self.ids) < self.used + len(flat):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used:self.used + len(flat)] = flat
        self.keys = np.insert(self.keys, place, keys)
        self.start = np.insert(self.start, place, self.used + np.cumsum(size) - size)
        self.size = np.insert(self.size, place, size)
        self.used += len(flat)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each closed by ``end_id``, and the texts' bounds."""
        # The tokenizer ignores case, except in special tokens; lower-casing leaves fewer distinct words.
        w = _split_marks(words_of(texts, lower=not _SPECIAL.search(text_bytes(texts)[0].data)))
        keys, example, which = np.unique(w.hash, return_index=True, return_inverse=True)
        if len(self.keys) + len(keys) > _KNOWN_WORDS:
            self.forget()
        slot = np.searchsorted(self.keys, keys)
        known = slot < len(self.keys)
        known[known] = self.keys[slot[known]] == keys[known]
        new = np.flatnonzero(~known)
        if len(new):
            at = example[new]
            raw = w.data.tobytes()
            self._learn(slot[new], keys[new], [raw[a:b].decode() for a, b in zip(w.start[at].tolist(), w.end[at].tolist())])
            slot = np.searchsorted(self.keys, keys)
        slot = slot[which]
        size = self.size[slot].astype(np.int64)
        total = np.concatenate([[0], np.cumsum(size)])
        bounds = total[w.first] + np.arange(len(w.first))
        out = np.full(bounds[-1], end_id, np.uint32)
        place = total[:-1] + w.doc
        out[np.repeat(place - total[:-1], size) + np.arange(total[-1])] = self.ids[np.repeat(self.start[slot] - total[:-1], size) + np.arange(total[-1])]
        return out, bounds


_LOADED: dict[str, WordTokens] = {}


def token_pieces(docs: DataFrame, tokenizer_path: str, room: int, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text",
                 with_ids: bool = False) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of every piece (and its ``ids`` on request).

    A document is the ids of its whole text and ``end_id``; one longer than
    ``room`` is cut into pieces of that length and a last, shorter one.  Null
    text is empty.  The checksum is over little-endian unsigned 32-bit ids.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _LOADED.get(tokenizer_path) or _LOADED.setdefault(tokenizer_path, WordTokens(tokenizer_path))
        for batch in batches:
            for part in text_chunks(batch, "text"):
                ids, bounds = tokens.encode(part.column("text"), end_id)
                size = np.diff(bounds)
                pieces = -(-size // room)
                doc = np.repeat(np.arange(len(size)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * room
                length = np.minimum(size[doc] - start, room)
                low = bounds[doc] + start
                raw = memoryview(ids.astype("<u4").tobytes())
                crc = np.fromiter((zlib.crc32(raw[4 * a:4 * (a + n)]) for a, n in zip(low.tolist(), length.tolist())), np.int64, len(doc))
                columns = [part.column("doc_id").take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc)]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.append(low, bounds[-1]).astype(np.int32)), pa.array(ids.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, names)

    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids)
