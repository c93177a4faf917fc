"""Near-duplicate documents: SetSketch registers, banded candidates, likelihood estimate, exact check.

A document is its set of distinct word shingles.  Its sketch keeps, for each
of 160 hash functions, the smallest hash of the set on an exponentially spaced
scale.  Registers merge by maximum, and two sets agree in a register about as
often as their Jaccard similarity says.  Documents that agree in all five
registers of any of 32 bands become candidates (at a similarity of 0.85 the
chance to miss is below 1e-8); the likelihood of the joint register order
drops distant ones; full shingle sets confirm the rest.

Groups may be huge, so pairs inside a group are never listed.  Equal sets
collapse to one representative first.  A document is then compared with one
bucket centre only, the one it shares most buckets with.  Only documents in buckets that still hold several
components are compared further, unless the shingles they share with nobody
already rule out a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwise.llm.components import components
from panelwise.llm.staging import staged, text_chunks
from panelwise.llm.words import Words, mix, shingles, words_of

BANDS, ROWS = 32, 5
REGISTERS = BANDS * ROWS
BASE = 1.1
_SEEDS = np.random.default_rng(20).integers(1, 1 << 32, (2, REGISTERS), dtype=np.uint64).astype(np.uint32)
_SEEDS[1] |= 1
#: How far below the wanted similarity an estimate may lie before the pair is dropped: five standard errors.
SLACK = 5 * np.sqrt(0.25 / REGISTERS) * 0.75


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text, sorted by text and hash, and the texts' bounds.

    A text with fewer words than ``size`` is one shingle; one without words has none.
    """
    h, at = shingles(words, size)
    doc = words.doc[at]
    for n in range(1, size):
        few = np.flatnonzero(words.counts == n)
        if len(few):
            whole = np.full(len(few), n, np.uint64)
            for i in range(n):
                whole = mix(whole * np.uint64(31) + words.hash[words.first[few] + i])
            h, doc = np.concatenate([h, whole]), np.concatenate([doc, few])
    order = np.lexsort((h, doc))
    h, doc = h[order], doc[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (doc[1:] != doc[:-1])
    h, doc = h[new], doc[new]
    return h, np.searchsorted(doc, np.arange(len(words.offsets)))


def set_sketch(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Registers (one row per non-empty set) of the sets ``values[bounds[i]:bounds[i+1]]``."""
    first = bounds[:-1][np.diff(bounds) > 0]
    out = np.zeros((len(first), REGISTERS), np.uint8)
    if not len(first):
        return out
    short = (values >> np.uint64(32)).astype(np.uint32)
    least = np.empty((REGISTERS, len(first)), np.uint32)
    for i in range(REGISTERS):
        least[i] = np.minimum.reduceat((short ^ _SEEDS[0, i]) * _SEEDS[1, i], first)
    spaced = -np.log1p(-(least.T + 0.5) / 2**32)  # the minimum as an exponential variable
    return np.clip(np.floor(1 - np.log(spaced) / np.log(BASE)), 0, 255).astype(np.uint8)


def sketch_texts(docs: DataFrame, size: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_shingles, set_key, sketch, bands`` of every whole text, lower-cased in A-Z; null text is empty."""
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shift = np.uint64(8) * np.arange(ROWS, dtype=np.uint64)
        for batch in batches:
            for part in text_chunks(batch, "text"):
                h, bounds = shingle_sets(words_of(part.column("text"), lower=True), size)
                count = np.diff(bounds)
                full = np.flatnonzero(count)
                sketch = set_sketch(h, bounds)
                bands = (sketch.reshape(-1, BANDS, ROWS).astype(np.uint64) << shift).sum(axis=2, dtype=np.uint64)
                bands |= np.arange(BANDS, dtype=np.uint64) << np.uint64(8 * ROWS)
                keys = np.zeros((len(count), 2), np.uint64)
                if len(full):
                    keys[full, 0] = np.add.reduceat(mix(h * np.uint64(3)), bounds[full])
                    keys[full, 1] = np.add.reduceat(mix(h ^ np.uint64(0x5851F42D4C957F2D)), bounds[full])
                where = np.zeros(len(count) + 1, np.int32)
                np.cumsum(count > 0, out=where[1:])
                raw = lambda a, width: pa.Array.from_buffers(pa.binary(), len(count), [None, pa.py_buffer(np.ascontiguousarray(where * width)), pa.py_buffer(np.ascontiguousarray(a))])
                yield pa.RecordBatch.from_arrays([
                    part.column("id"), pa.array(count.astype(np.int64)),
                    pa.Array.from_buffers(pa.binary(), len(count), [None, pa.py_buffer(np.arange(len(count) + 1, dtype=np.int32) * 16), pa.py_buffer(keys)]),
                    raw(sketch, REGISTERS),
                    pa.ListArray.from_arrays(pa.array(where * BANDS), pa.array(bands.ravel().astype(np.int64))),
                ], ["id", "n_shingles", "set_key", "sketch", "bands"])

    return source.mapInArrow(run, "id long, n_shingles long, set_key binary, sketch binary, bands array<long>")


def full_sets(docs: DataFrame, ids: DataFrame, size: int, id_col: str, text_col: str) -> DataFrame:
    """``id, shingles`` of the documents listed in ``ids``."""
    source = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
              .join(ids, "id", "left_semi"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch, "text"):
                h, bounds = shingle_sets(words_of(part.column("text"), lower=True), size)
                sets = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(h.astype(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column("id"), sets], ["id", "shingles"])

    return source.mapInArrow(run, "id long, shingles array<long>")


def joint_estimate(one: np.ndarray, two: np.ndarray, n_one: np.ndarray, n_two: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of set pairs, from which registers are larger, smaller and equal.

    With u, v the sets' shares of both sizes, a register of the first set is the
    larger with chance p(u - v*J), that of the second with p(v - u*J), where
    p(x) = -log_b(1 - x(b-1)/b).  The likelihood is evaluated on a grid of J.
    """
    above, below = (one > two).sum(axis=1)[:, None], (one < two).sum(axis=1)[:, None]
    u = (n_one / (n_one + n_two))[:, None]
    grid = np.minimum(np.linspace(0.0, 1.0, 101)[None, :], np.minimum(u / (1 - u), (1 - u) / u))
    p = lambda x: np.clip(-np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-9, 1)
    up, down = p(u - (1 - u) * grid), p(1 - u - u * grid)
    same = np.clip(1 - up - down, 1e-9, 1)
    like = above * np.log(up) + below * np.log(down) + (one.shape[1] - above - below) * np.log(same)
    return grid[np.arange(len(grid)), like.argmax(axis=1)]


@F.pandas_udf(T.DoubleType())
def sketch_similarity(one: pd.Series, two: pd.Series, n_one: pd.Series, n_two: pd.Series) -> pd.Series:
    rows = lambda s: np.frombuffer(b"".join(s), np.uint8).reshape(-1, REGISTERS)
    return pd.Series(joint_estimate(rows(one), rows(two), n_one.to_numpy(float), n_two.to_numpy(float)))


def _linked(common: Column, n_one: Column, n_two: Column, percent: int) -> Column:
    return 100 * common >= percent * (n_one + n_two - common)


def confirmed(pairs: DataFrame, sketches: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a, b`` whose full shingle sets are similar enough."""
    side = lambda t, k: t.select(*(F.col(c).alias(k if c == "id" else f"{c}_{k}") for c in t.columns))
    small = sketches.select("id", "n_shingles", "sketch")
    near = (pairs.join(side(small, "a"), "a").join(side(small, "b"), "b")
            .filter(_linked(F.least("n_shingles_a", "n_shingles_b"), F.col("n_shingles_a"), F.col("n_shingles_b"), percent))
            .filter(sketch_similarity("sketch_a", "sketch_b", "n_shingles_a", "n_shingles_b") >= percent / 100 - SLACK)
            .select("a", "b"))
    full = near.join(side(sets, "a"), "a").join(side(sets, "b"), "b")
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return full.filter(_linked(common, F.size("shingles_a"), F.size("shingles_b"), percent)).select("a", "b")


def compare_blocks(table: pa.Table, percent: int) -> pa.Table:
    """Links ``a, b`` by full sets between a block's two sides: enough to join all components that any link joins."""
    side = [table.filter(pc.equal(table["asks"], asks)).combine_chunks() for asks in (True, False)]
    size = [pc.list_value_length(t["shingles"]).to_numpy() for t in side]
    flat = [pc.list_flatten(t["shingles"]).to_numpy() for t in side]
    owner = [np.repeat(np.arange(len(n)), n) for n in size]
    both = np.intersect1d(*flat)
    place = [np.searchsorted(both, f) for f in flat]
    known = [np.append(both, 0)[p] == f for p, f in zip(place, flat)] if len(both) else [np.zeros(len(f), bool) for f in flat]
    common = np.zeros((len(size[0]), len(size[1])), np.float32)
    for low in range(0, len(both), 4096):
        dense = []
        for k in (0, 1):
            here = known[k] & (place[k] >= low) & (place[k] < low + 4096)
            m = np.zeros((len(size[k]), 4096), np.float32)
            m[owner[k][here], place[k][here] - low] = 1
            dense.append(m)
        common += dense[0] @ dense[1].T
    component = [t["component"].to_numpy() for t in side]
    linked = 100 * common >= percent * (size[0][:, None] + size[1][None, :] - common)
    x, y = np.nonzero(linked & (component[0][:, None] != component[1][None, :]))
    _, one = np.unique(np.stack([component[0][x], component[1][y]]), axis=1, return_index=True)
    joined: dict[int, int] = {}

    def root(i: int) -> int:
        while i in joined:
            i = joined[i]
        return i

    keep = []  # links that join something new are enough for the components
    for i in one.tolist():
        a, b = root(int(component[0][x[i]])), root(int(component[1][y[i]]))
        if a != b:
            joined[max(a, b)] = min(a, b)
            keep.append(i)
    return pa.table({"a": side[0]["id"].to_numpy()[x[keep]], "b": side[1]["id"].to_numpy()[y[keep]]})


def links_between(able: DataFrame, sets: DataFrame, percent: int, block: int = 500, room: int = 400_000) -> DataFrame:
    """Links between different components among documents that share buckets.

    Documents joined by shared buckets form a family.  All members outside its
    largest component are compared with all members, in blocks of about
    ``block`` documents or ``room`` shingles, so a family of any size is spread over
    tasks and only links leave them.
    """
    centre = able.groupBy("bucket").agg(F.min("id").alias("a"))
    met = able.join(centre, "bucket").groupBy("id", "component", "n_shingles").agg(F.min("a").alias("low"), F.collect_set("a").alias("all"))
    met = staged(met, "bucket-centres")
    family = components(met.select(F.col("low").alias("a"), F.explode("all").alias("b")).distinct())
    members = met.drop("all").join(family.select(F.col("id").alias("low"), F.col("component").alias("family")), "low").drop("low")
    parts = members.groupBy("family", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"))
    main = (parts.groupBy("family").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.sum("n").alias("n"), F.sum("size").alias("size"),
                                        F.max("n").alias("n_main"), F.max_by("size", F.struct("n", "component")).alias("size_main")).filter("n > n_main"))
    blocks = lambda n, size: F.ceil(F.greatest(n / block, size / room)).cast("int")
    main = main.select("family", "main", blocks(F.col("n"), F.col("size")).alias("answering"), blocks(F.col("n") - F.col("n_main"), F.col("size") - F.col("size_main")).alias("asking"))
    members = members.join(main, "family").join(sets, "id")
    own = lambda count: F.pmod(F.xxhash64("id"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    columns = ["id", "component", "shingles", "family"]
    asks = members.filter("component <> main").select(*columns, F.lit(True).alias("asks"), own("asking").alias("x"), every("answering").alias("y"))
    answers = members.select(*columns, F.lit(False).alias("asks"), own("answering").alias("y"), every("asking").alias("x"))
    found = asks.unionByName(answers).groupBy("family", "x", "y").applyInArrow(lambda t: compare_blocks(t, percent), "a long, b long")
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_copy_groups(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_shingles, component_id`` per document row; the component is the smallest id linked, directly or through others.

    Two documents are linked when their shingle sets share at least ``percent``
    of their union.  Documents without words are linked with nothing.  Ids are
    integers; rows that repeat an id share its component.
    """
    every = staged(sketch_texts(docs, size, id_col, text_col), "sketches")
    copies = every.filter("n_shingles > 0").groupBy("set_key").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"), F.first("bands").alias("bands"))
    texts = staged(copies, "distinct-sketches")

    members = texts.select("id", "n_shingles", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("id").alias("centre"), F.count("*").alias("n")).filter("n > 1")
    spokes = staged(members.join(shared, "bucket").select("id", "n_shingles", "bucket", "centre"), "buckets")
    sets = staged(full_sets(docs, spokes.select("id").distinct(), size, id_col, text_col).dropDuplicates(["id"]), "shingle-sets")
    stars = (spokes.filter("id <> centre").groupBy("id", "centre").agg(F.count("*").alias("n")).groupBy(F.col("id").alias("b"))
             .agg(F.min_by("centre", F.struct(-F.col("n"), F.col("centre"))).alias("a")).select("a", "b"))
    links = staged(confirmed(stars, texts, sets, percent), "links")

    labels = components(links)
    open_ = spokes.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = open_.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high").select("bucket")
    open_ = staged(open_.join(mixed, "bucket").select("id", "n_shingles", "bucket", "component"), "open-buckets")
    asked = open_.select("id").distinct()
    private = (sets.join(asked, "id", "left_semi").select("id", F.explode("shingles").alias("shingle"))
               .groupBy("shingle").agg(F.count("*").alias("n"), F.min("id").alias("id")).filter("n = 1")
               .groupBy("id").agg(F.count("*").alias("own")))
    able = (open_.join(private, "id", "left").withColumn("own", F.coalesce("own", F.lit(0)))
            .filter(100 * (F.col("n_shingles") - F.col("own")) >= percent * F.col("n_shingles")))
    more = staged(links_between(staged(able, "open-members"), sets, percent), "links")
    labels = components(links.union(more))

    groups = texts.select("set_key", "id").join(labels, "id", "left").select("set_key", F.coalesce("component", "id").alias("component"))
    return every.join(groups, "set_key", "left").select("id", "n_shingles", F.coalesce("component", "id").alias("component_id"))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group of every document by three-word shingles at a similarity of 0.85; one document of each group is kept.

    Rows are told apart by id and text, so different texts under one id each keep their own links.
    """
    key = F.xxhash64(F.col("doc_id").cast("string"), F.coalesce(F.col("text").cast("string"), F.lit("")))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", key.alias("uid"), "text")
    groups = near_copy_groups(docs, size=3, percent=85, id_col="uid").withColumnRenamed("id", "uid").distinct()
    rows = staged(docs.select("doc_id", "uid").join(groups, "uid"), "grouped-documents")
    smallest = rows.groupBy("component_id").agg(F.min("doc_id").alias("first"))
    return rows.join(smallest, "component_id").select(
        "doc_id", "n_shingles", F.col("first").alias("component_id"), F.col("doc_id").eqNullSafe(F.col("first")).alias("kept"))
