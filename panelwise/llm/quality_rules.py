"""Document quality by weak supervision: noisy rules vote, their accuracies are learnt, a posterior decides.

Every rule says good, bad or nothing about a document.  No rule is trusted
outright: expectation-maximisation over the votes of the whole corpus
estimates how often each rule fires on good and on bad documents, and the
posterior probability of being good replaces an all-must-pass filter.

The votes of n rules form at most 3**n patterns, so the corpus is reduced to
pattern counts before anything reaches the driver, whatever its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwise.llm.staging import staged, text_chunks
from panelwise.llm.words import hash_spans, mix, per_text, repeated, shingles, words_of

_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_alpha_words", "n_distinct_words"]


def measure_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The measures of every text of a chunk."""
    w = words_of(texts)
    n, raw = len(w.data) - 8, w.data[:-8]
    inside = np.zeros(n + 1, np.int8)
    inside[w.start] += 1
    inside[w.end] -= 1
    in_word = np.cumsum(inside[:n], dtype=np.int8).astype(bool) if len(w.start) else np.zeros(n, bool)
    letters = np.zeros(n + 1, np.int64)
    np.cumsum(_LETTER[raw], out=letters[1:])

    feeds = np.flatnonzero(raw == 10)
    line_start = np.sort(np.concatenate([w.offsets[:-1], feeds + 1]), kind="stable")
    line_doc = np.searchsorted(w.offsets, line_start, "right") - 1
    line_doc = np.minimum(line_doc, len(w.offsets) - 2)
    line_end = np.minimum(np.append(line_start[1:], n), w.offsets[line_doc + 1])
    line_end -= (line_end > line_start) & (raw[np.maximum(line_end - 1, 0)] == 10) if n else 0
    filled = np.searchsorted(w.start, line_end) > np.searchsorted(w.start, line_start)
    line_start, line_end, line_doc = line_start[filled], line_end[filled], line_doc[filled]
    docs = np.arange(len(w.offsets) - 1)
    lines = np.bincount(line_doc, minlength=len(docs))
    keys = hash_spans(w.data, line_start, line_end) ^ mix(line_doc.astype(np.uint64))
    _, one = np.unique(keys, return_index=True)

    window, at = shingles(w, 3)
    again = at[repeated(window ^ mix(w.doc[at].astype(np.uint64)))]
    covered = np.zeros(len(w.start) + 2, bool)
    for i in range(3):
        covered[again + i] = True
    _, distinct = np.unique(w.hash ^ mix(w.doc.astype(np.uint64)), return_index=True)
    return {
        "n_words": w.counts,
        "word_chars": per_text(in_word & ((raw & 0xC0) != 0x80), w.offsets),
        "n_symbols": per_text(_SYMBOL[raw], w.offsets),
        "n_dup_lines": lines - np.bincount(line_doc[one], minlength=len(docs)),
        "n_repeat_words": per_text(covered[:len(w.start)], w.first),
        "n_lines": lines,
        "n_alpha_words": per_text(2 * (letters[w.end] - letters[w.start]) > w.end - w.start, w.first),
        "n_distinct_words": np.bincount(w.doc[distinct], minlength=len(docs)),
    }


def text_measures(docs: DataFrame, text_col: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Word, symbol, line and repetition counts of every whole text, one row per input row.

    The ``carry`` columns (default: all) travel in one struct ``row``, so their
    names cannot clash with the measures.  A null text counts as empty.
    """
    source = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in (carry or docs.columns))).alias("row"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch, "text"):
                found = measure_texts(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), *(pa.array(found[m].astype(np.int64)) for m in MEASURES)], ["row", *MEASURES])

    schema = T.StructType([source.schema["row"], *(T.StructField(m, T.LongType()) for m in MEASURES)])
    return source.mapInArrow(run, schema)


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def _vote(bad: Column, good: Column) -> Column:
    return F.when(bad, F.lit("-")).when(good, F.lit("+")).otherwise(F.lit("0"))


def rules() -> dict[str, Column]:
    """Each rule's vote over the measures: ``-`` bad, ``+`` good, ``0`` no opinion."""
    mean_length = _share("word_chars", "n_words")
    return {
        "length": _vote(F.col("n_words") < 50, F.col("n_words") >= 100),
        "symbols": _vote(_share("n_symbols", "n_words") > 0.1, _share("n_symbols", "n_words") <= 0.02),
        "letters": _vote(_share("n_alpha_words", "n_words") < 0.8, _share("n_alpha_words", "n_words") >= 0.95),
        "word_length": _vote((mean_length < 3) | (mean_length > 10), mean_length.between(4, 8)),
        "repeated_lines": _vote((F.col("n_lines") >= 10) & (_share("n_dup_lines", "n_lines") > 0.3), _share("n_dup_lines", "n_lines") <= 0.1),
        "repeated_words": _vote(_share("n_repeat_words", "n_words") > 0.3, _share("n_repeat_words", "n_words") <= 0.15),
        "variety": _vote(F.col("n_distinct_words") < 2 * F.sqrt("n_words"), F.col("n_distinct_words") >= 5 * F.sqrt("n_words")),
    }


def with_votes(measured: DataFrame) -> DataFrame:
    return measured.withColumn("votes", F.concat(*rules().values()))


def fit_votes(counts: dict[str, int], rounds: int = 200) -> dict[str, float]:
    """Posterior probability of being good for every vote pattern, by expectation-maximisation.

    Given the class, the rules' votes are taken as independent.  Abstaining
    says nothing about the class.  A rule never counts as worse than chance:
    its bad votes stay at least as frequent among bad documents as among good
    ones, which also keeps the classes from trading places.
    """
    if not counts:
        return {}
    patterns = sorted(counts)
    weight = np.array([counts[p] for p in patterns], float)
    votes = np.array([["-0+".index(v) for v in p] for p in patterns])
    hot = np.eye(3)[votes]  # pattern, rule, vote
    start = np.array([[0.6, 0, 0.4], [0.05, 0, 0.95]])  # share of a rule's bad and good votes, by class
    spoken = hot * [1, 0, 1]
    chance, good = np.repeat(start[:, None, :], votes.shape[1], axis=1), 0.8
    for _ in range(rounds):
        like = np.einsum("prv,crv->pc", spoken, np.log(chance + 1e-12)) + np.log([1 - good, good])
        posterior = np.exp(like - like.max(axis=1, keepdims=True))
        posterior /= posterior.sum(axis=1, keepdims=True)
        mass = posterior * weight[:, None]
        seen = np.einsum("pc,prv->crv", mass, spoken) + 5 * start[:, None, :]
        chance = seen / seen.sum(axis=2, keepdims=True)
        worse = chance[0, :, 0] < chance[1, :, 0]
        chance[:, worse] = chance[:, worse].mean(axis=0)
        good = min(0.99, max(0.5, mass[:, 1].sum() / weight.sum()))
    return dict(zip(patterns, posterior[:, 1].tolist()))


def learn_quality(measured: DataFrame) -> DataFrame:
    """Table ``votes, quality``: the posterior of each vote pattern in the corpus (at most 3**7 rows)."""
    counts = {r["votes"]: r["n"] for r in with_votes(measured).groupBy("votes").agg(F.count("*").alias("n")).collect()}
    return measured.sparkSession.createDataFrame(sorted(fit_votes(counts).items()), "votes string, quality double")


def judge(measured: DataFrame, learnt: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add ``votes``, ``quality``, ``base_failed`` and ``kept`` to measured documents.

    Documents under 50 words, or with over half of their words in repeated
    three-word windows, fail outright; the posterior decides on the others.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (with_votes(measured).join(F.broadcast(learnt), "votes", "left")
            .withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("quality") >= threshold)))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures, votes and verdict of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    measured = staged(text_measures(docs, carry=["doc_id"]), "quality-measures")
    return judge(measured, learn_quality(measured)).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality", "votes")
