"""Log-probability of whole texts under a hashed maximum-entropy model with class-factored softmax.

The chance of a word is a product of three factors.  Words are classed by their ending,
and hashed into slots within their class.  A softmax over classes, and one over the slots
of the word's class, are both driven by the words before: the previous word, the X  Each feature is hashed to a row of one
table of weights; for the second softmax it is hashed together with the class.  Words that
share a slot share its chance by their counts, and all unseen ones count as one word more,
so the chances of all words sum to one.

Weights follow the gradient of the training texts' likelihood, a slice of the texts at a
time: every task adds up how often each feature met each class or slot, and how often the
current weights expect it; the difference moves the weight, at a rate that falls with the
number of meetings.  The table widens with the corpus, up to a size that every executor
can hold; word counts are a Spark table of any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwise.llm.staging import staged, text_chunks
from panelwise.llm.words import mix, per_text, words_of

WIDTH = 32
FEATURES = 3
SLICES = 6
RATE = 0.7
PRIOR = 20.0
ROW_BITS = (12, 16)
FREQUENT = 1 << 17
_LOW = np.uint64(WIDTH - 1)
_END = np.uint64(0x51ED270B7F4A7C00)  # its class and slot are 0
_CHUNK = 1 << 20
_STEP = 1 << 13
_ONES = np.ones(WIDTH, np.float32)
_PARTS = 8


@dataclass
class Model:
    """Feature weights, and log shares of the classes and of each class's slots in the training words."""

    weights: np.ndarray
    classes: np.ndarray
    slots: np.ndarray


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of all texts and their bounds by text.

    A token is the hash of a lower-cased word with its class in the lowest bits and its
    slot above them; every text closes with an end token of a class of its own.
    """
    w = words_of(texts, lower=True)
    last, before = w.data[w.end - 1].astype(np.uint64), w.data[np.maximum(w.end - 2, w.start)].astype(np.uint64)
    kind = mix(last * np.uint64(256) + before) % np.uint64(WIDTH - 1) + np.uint64(1)
    bounds = w.first + np.arange(len(w.first))
    token = np.full(bounds[-1], _END, np.uint64)
    token[np.arange(len(w.hash)) + w.doc] = (w.hash & ~_LOW) | kind
    return token, bounds


def places(token: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class and slot of each token."""
    return (token & _LOW).astype(np.int64), (token // np.uint64(WIDTH) & _LOW).astype(np.int64)


def earlier(values: np.ndarray, bounds: np.ndarray, k: int) -> np.ndarray:
    """For each token, the value ``k`` tokens before it in its text, or 0."""
    out = np.zeros(len(values), values.dtype)
    out[k:] = values[:-k]
    for i in range(k):
        at = bounds[:-1] + i
        out[at[at < bounds[1:]]] = 0
    return out


def feature_rows(token: np.ndarray, bounds: np.ndarray, n_rows: int) -> np.ndarray:
    """Table rows of each token's features, for the choice of its class and of its slot: (2, FEATURES, tokens)."""
    one, two = earlier(token, bounds, 1), earlier(token, bounds, 2)
    out = np.empty((2, FEATURES, len(token)), np.uint16)
    low, kind = np.uint64(n_rows - 1), (token & _LOW) + np.uint64(1)
    for k, seen in enumerate((one, mix(one) + two, two)):
        feature = mix(seen * np.uint64(FEATURES) + np.uint64(k))
        out[0, k] = feature & low
        out[1, k] = mix(feature + kind) & low
    return out


def chances(rows: np.ndarray, shares: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Softmax over the WIDTH choices of each token."""
    score = shares + weights.take(rows[0], axis=0)
    for r in rows[1:]:
        score += weights.take(r, axis=0)
    np.exp(score, out=score)
    score *= 1 / (score @ _ONES)[:, None]
    return score


def log_chances(token: np.ndarray, bounds: np.ndarray, model: Model) -> np.ndarray:
    """log10 chance of each token's class and slot, given the words before."""
    rows, (kind, slot), out = feature_rows(token, bounds, len(model.weights)), places(token), np.empty(len(token))
    for at in range(0, len(token), _STEP):
        k, s, r = kind[at:at + _STEP], slot[at:at + _STEP], rows[:, :, at:at + _STEP]
        each = np.arange(len(k))
        out[at:at + _STEP] = np.log10(chances(r[0], model.classes, model.weights)[each, k]) + np.log10(chances(r[1], model.slots[k], model.weights)[each, s])
    return out


def tally(token: np.ndarray, bounds: np.ndarray, model: Model, sums: np.ndarray) -> None:
    """Add to ``sums`` how often each feature met each choice, and how often the model expects it."""
    rows, (kind, slot) = feature_rows(token, bounds, len(model.weights)), places(token)
    for r, own in zip(rows, (kind, slot)):
        sums[0] += np.bincount((r.astype(np.int64) * WIDTH + own).ravel(), minlength=sums[0].size).reshape(sums[0].shape)
    for at in range(0, len(token), _STEP):
        k = kind[at:at + _STEP]
        for r, shares in zip(rows[:, :, at:at + _STEP], (model.classes, model.slots[k])):
            chance = chances(r, shares, model.weights)
            for row in r:
                order = np.argsort(row, kind="stable")
                ranked = row[order]
                first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
                # Two neighbouring numbers are added as one complex one, which takes half the time.
                sums[1, ranked[first]] += np.add.reduceat(chance.take(order, axis=0).view(np.complex64), first, axis=0).view(np.float32)


def moved(weights: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Weights after a step along the gradient: meetings seen less those expected."""
    return (weights + RATE * (sums[0] - sums[1]) / (np.maximum(sums[0], sums[1]) + PRIOR)).astype(np.float32)


def train(texts: DataFrame, model: Model) -> Model:
    """Fit the feature weights to ``text, slice`` rows, one distributed gradient step for each slice."""
    spark = texts.sparkSession
    shape = (2, *model.weights.shape)
    batch_tasks = max(spark.sparkContext.defaultParallelism, texts.rdd.getNumPartitions() // SLICES)
    for turn in range(SLICES):
        sent = spark.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(shape, np.float32)
            for batch in batches:
                for part in text_chunks(batch, "text", _CHUNK):
                    tally(*tokens(part.column("text")), sent.value, sums)
            if sums.any():
                parts = [p.tobytes() for p in np.split(sums, _PARTS, axis=1)]
                yield pa.RecordBatch.from_arrays([pa.array(range(_PARTS), pa.int32()), pa.array(parts, pa.binary())], ["part", "sums"])

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total: dict[int, np.ndarray] = {}
            for batch in batches:
                for part, sums in zip(batch.column("part").to_pylist(), batch.column("sums")):
                    total[part] = total.get(part, 0.0) + np.frombuffer(sums.as_buffer(), np.float32).astype(float)
            if total:
                cells = [x.astype(np.float32).tobytes() for x in total.values()]
                yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(cells, pa.binary())], ["part", "sums"])

        kind = "part int, sums binary"
        met = texts.filter(F.col("slice") == turn).select("text").coalesce(batch_tasks).mapInArrow(run, kind)
        rows = sorted(met.repartition(_PARTS, "part").mapInArrow(add, kind).collect(), key=lambda r: r["part"])
        if rows:
            sums = np.concatenate([np.frombuffer(r["sums"], np.float32).reshape(2, -1, WIDTH) for r in rows], axis=1)
            model = Model(moved(model.weights, sums), model.classes, model.slots)
    return model


def count_words(texts: DataFrame) -> DataFrame:
    """``token, n`` over all texts; each task adds up its own first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def merged(held: list) -> tuple[np.ndarray, np.ndarray]:
            token, which = np.unique(np.concatenate([t for t, _ in held]), return_inverse=True)
            return token, np.bincount(which, np.concatenate([n for _, n in held])).astype(np.int64)

        send = lambda t, n: pa.RecordBatch.from_arrays([pa.array(t.view(np.int64)), pa.array(n)], ["token", "n"])
        held, size = [], 0
        for batch in batches:
            for part in text_chunks(batch, "text"):
                held.append(np.unique(tokens(part.column("text"))[0], return_counts=True))
                size += len(held[-1][0])
                if size > 2_000_000:
                    held = [merged(held)]
                    size = len(held[0][0])
                    if size > 1_500_000:
                        yield send(*held.pop())
                        size = 0
        if held:
            yield send(*merged(held))

    return texts.select("text").mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def fit(training: DataFrame, counts: DataFrame) -> tuple[Model, np.ndarray]:
    """The model of ``text, slice`` rows, and tokens and distinct words of each class and slot: (2, class, slot)."""
    held = np.zeros((2, WIDTH, WIDTH))
    place = F.col("token").bitwiseAND(WIDTH * WIDTH - 1).alias("place")
    for r in counts.groupBy(place).agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        held[:, r["place"] % WIDTH, r["place"] // WIDTH] = r["n"], r["v"]
    by_class = held[0].sum(axis=1, keepdims=True)
    total = int(by_class.sum())
    n_rows = 1 << min(max(total.bit_length() // 2 + 3, ROW_BITS[0]), ROW_BITS[1])
    classes = np.log((by_class[:, 0] + 1) / (total + WIDTH)).astype(np.float32)
    slots = np.log((held[0] + 1) / (by_class + WIDTH)).astype(np.float32)
    return train(training, Model(np.zeros((n_rows, WIDTH), np.float32), classes, slots)), held


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score all whole texts with a model of those that are not ``held_out``.

    Returns ``row`` (the id), ``held_out``, ``n_tokens``, ``n_known`` (seen in training),
    ``train_tokens``, and log10 probabilities: ``base_score`` of a smoothed unigram
    model and ``score`` of this one.  Null text is empty and has just an end.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    source = docs.select(F.struct(F.col(id_col)).alias("row"), F.coalesce(held_out, F.lit(False)).alias("held_out"), text.alias("text"),
                         F.pmod(F.xxhash64(F.col(id_col).cast("string"), text), F.lit(SLICES)).alias("slice"))
    training = source.filter(~F.col("held_out")).select("text", "slice")
    counts = staged(count_words(training), "word-counts")
    model, held = fit(training, counts)
    total, distinct = held.sum(axis=(1, 2))
    often = counts.orderBy(F.desc("n"), "token").limit(FREQUENT).collect()
    known = np.array([r["token"] for r in often], np.int64).view(np.uint64)
    order = np.argsort(known)
    sent = spark.sparkContext.broadcast((model, known[order], np.log10(np.array([r["n"] for r in often], float)[order] + 1)))
    share, whole = np.log10(held.sum(axis=0) + 1), float(np.log10(total + distinct + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, names, value = sent.value
        for batch in batches:
            for part in text_chunks(batch, "text", _CHUNK):
                token, bounds = tokens(part.column("text"))
                chance = log_chances(token, bounds, model) - share[places(token)]
                found, count = np.zeros(len(token), bool), np.zeros(len(token))
                if len(names):
                    at = np.minimum(np.searchsorted(names, token), len(names) - 1)
                    found = names[at] == token
                    count = np.where(found, value[at], 0.0)
                rare = np.flatnonzero(~found)
                limits = np.searchsorted(rare, bounds).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    part.column("row"), part.column("held_out"), pa.array(np.diff(bounds)), pa.array(per_text(found, bounds)),
                    pa.array(np.add.reduceat(count, bounds[:-1])), pa.array(np.add.reduceat(chance, bounds[:-1])),
                    pa.ListArray.from_arrays(pa.array(limits), pa.array(token[rare].view(np.int64)))], columns)

    columns = ["row", "held_out", "n_tokens", "n_frequent", "counts", "model", "rare"]
    kinds = [T.BooleanType(), T.LongType(), T.LongType(), T.DoubleType(), T.DoubleType(), T.ArrayType(T.LongType())]
    schema = T.StructType([source.schema["row"], *(T.StructField(c, k) for c, k in zip(columns[1:], kinds))])
    scored = staged(source.select("row", "held_out", "text").mapInArrow(run, schema).withColumn("uid", F.monotonically_increasing_id()), "scored-texts")
    rest = (scored.select("uid", F.explode("rare").alias("token")).join(counts, "token").groupBy("uid")
            .agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_counts")))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    together = F.col("counts") + zero("rare_counts")
    return scored.join(rest, "uid", "left").select(
        "row", "held_out", "n_tokens", (F.col("n_frequent") + zero("n_rare")).alias("n_known"), F.lit(int(total)).cast("long").alias("train_tokens"),
        (together - F.col("n_tokens") * whole).alias("base_score"), (together + F.col("model")).alias("score"))


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; a seventh of them, chosen by a checksum of the id, is held out of training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2).select("row.doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
