"""Rearrange documents for training a model to fill in a missing middle.

A text is cut in two places and its last parts change order, so that the model
sees what comes before and after the gap and learns to write the gap.  Where a
document is cut, and in which form it is written, hangs on its id alone, so
every run gives the same result.

Texts are worked on as UTF-8 bytes, a megabyte at a time.  :class:`Places` keeps
only the characters of several bytes: where each starts and how many bytes it has
beyond one.  Between them, bytes and characters differ by a constant.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.llm.staging import text_chunks
from panelwise.llm.words import text_bytes

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True


class Places:
    """Turns byte positions into character positions and back, for all texts of a chunk joined together."""

    def __init__(self, data: np.ndarray):
        self.at = np.flatnonzero(data >= 0xC0)
        first = data[self.at]
        excess = 1 + (first >= 0xE0).astype(np.int64) + (first >= 0xF0)
        #: Bytes beyond one a character, in all characters before each exception, and in total.
        self.excess = np.concatenate([[0], np.cumsum(excess)])
        #: Character position of every exception.
        self.char = self.at - self.excess[:-1]

    def to_chars(self, byte: np.ndarray) -> np.ndarray:
        """Characters before each byte position (which must start a character)."""
        return byte - self.excess[np.searchsorted(self.at, byte)]

    def to_bytes(self, char: np.ndarray) -> np.ndarray:
        return char + self.excess[np.searchsorted(self.char, char)]


def _draws(doc_id: object, seed: int) -> tuple[int, int, int, int]:
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return tuple(int(digest[8 * i:8 * i + 8], 16) for i in range(4))


def _units(data: np.ndarray, offsets: np.ndarray, places: Places, unit: str) -> tuple[np.ndarray, np.ndarray]:
    """Number of units in every text, and a function's worth of data to find their starts (None for characters)."""
    if unit == "character":
        return np.diff(places.to_chars(offsets)), None
    letter = _LETTER[data]
    inside = np.zeros(len(data), bool)
    inside[1:] = letter[1:] & letter[:-1]
    inside[offsets[offsets < len(data)]] = False
    starts = np.flatnonzero(~inside & ((data & 0xC0) != 0x80))
    return np.diff(np.searchsorted(starts, offsets)), starts


def infill_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1, unit: str = "word",
                 plain_share: int = 10, suffix_first_share: int = 20) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` of every row.

    ``n`` counts the units between which a text may be cut: a run of ASCII letters
    or any other single character (``unit="word"``), or every character
    (``unit="character"``).  The two cuts are drawn evenly and may coincide or lie at
    the text's ends.  Forms: ``psm`` is prefix, suffix, middle; ``spm`` is suffix,
    prefix, middle (``suffix_first_share`` percent of the cut texts); ``plain`` is
    the text as it is: for ``plain_share`` percent, for empty texts and for texts that
    contain a mark, which could not be told from the marks set here.  Null text is
    empty; a null id draws as an empty one; repeated ids draw alike.
    """
    if unit not in ("word", "character"):
        raise ValueError(f"unknown unit: {unit}")
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch, "text"):
                data, offsets = text_bytes(part.column("text"))
                raw, data = data[:-8].tobytes(), data[:-8]
                places = Places(data)
                n, starts = _units(data, offsets, places, unit)
                draws = np.array([_draws(d, seed) for d in part.column("doc_id").to_pylist()], np.int64).reshape(-1, 4)
                cuts = np.sort(draws[:, :2] % (n[:, None] + 1), axis=1)
                if starts is None:
                    cuts = places.to_bytes(cuts + places.to_chars(offsets[:-1])[:, None])
                else:
                    at = np.searchsorted(starts, offsets[:-1])[:, None] + cuts
                    cuts = np.where(cuts < n[:, None], np.append(starts, len(data))[np.minimum(at, len(starts))], offsets[1:, None])
                chars = places.to_chars(np.column_stack([offsets[:-1], cuts]))
                sizes = np.diff(chars, axis=1)
                plain, forms, outputs = np.zeros(len(n), bool), [], []
                bounds = np.column_stack([offsets[:-1], cuts, offsets[1:]]).tolist()
                for i, ((a, b, c, d), h3, h4) in enumerate(zip(bounds, draws[:, 2].tolist(), draws[:, 3].tolist())):
                    text = raw[a:d]
                    if not text or h3 % 100 >= 100 - plain_share or PREFIX in text or SUFFIX in text or MIDDLE in text:
                        plain[i] = True
                        forms.append("plain")
                        outputs.append(text)
                    elif h4 % 100 < suffix_first_share:
                        forms.append("spm")
                        outputs.append(b"".join((SUFFIX, raw[c:d], PREFIX, raw[a:b], MIDDLE, raw[b:c])))
                    else:
                        forms.append("psm")
                        outputs.append(b"".join((PREFIX, raw[a:b], SUFFIX, raw[c:d], MIDDLE, raw[b:c])))
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(n.astype(np.int64)), pa.array(forms, pa.string()),
                    pa.array(sizes[:, 0], mask=plain), pa.array(sizes[:, 1], mask=plain), pa.array(outputs, pa.binary()).cast(pa.string()),
                ], names)

    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored_text(output: Column, form: Column) -> Column:
    """The document that an output was made from."""
    part = F.split(output, "|".join(m.decode() for m in (PREFIX, SUFFIX, MIDDLE)), -1)
    return (
        F.when(form == "plain", output)
        .when(form == "psm", F.concat(part[1], part[3], part[2]))
        .otherwise(F.concat(part[2], part[3], part[1]))
    )


def infilled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document rearranged: how it was cut, and digests of the output and of the text rebuilt from it."""
    out = infill_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return out.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
