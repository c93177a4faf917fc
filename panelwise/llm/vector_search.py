"""Exact k highest inner products by a uniform threshold over partial scores.

A vector's columns are dealt to groups, so a score is a sum of partial scores.
Phase one gathers, in every task, the best partial scores and the totals behind
them: the k-th best total is a safe cutoff.  Phase two sends the cutoff out;
an entry can only reach it if one of its partial scores, above that group's
minimum, reaches an equal share.  Phase three adds up the entries found and
keeps the k best.  Queries go out in chunks of fixed size, whatever their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCALE = 256
GROUPS = 2
CHUNK = 8192
_ROWS = 1024


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, vector``: components as floor(256 x) in doubles; rows without an id, or with null or non-finite components, are left out."""
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    fine = F.col("id").isNotNull() & F.col("v").isNotNull() & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.filter(fine).select("id", F.transform("v", lambda x: F.floor(x * SCALE).cast("double")).alias("vector"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column; missing components count as 0, those beyond the queries' width have no partner."""
    size = np.diff(np.asarray(column.offsets))
    flat = column.flatten().to_numpy()
    if len(size) and (size == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(size), width))
    row = np.repeat(np.arange(len(size)), size)
    at = np.arange(len(flat)) - np.repeat(np.cumsum(size) - size, size)
    out[row[at < width], at[at < width]] = flat[at < width]
    return out


def _blocks(batches: Iterator[pa.RecordBatch], queries: np.ndarray, ids: np.ndarray):
    """Ids, partial scores (group, query, row) and which entries are the queries' own, of every block of rows."""
    cuts = np.array_split(np.arange(queries.shape[1]), GROUPS)
    for batch in batches:
        for low in range(0, batch.num_rows, _ROWS):
            part = batch.slice(low, _ROWS)
            own, rows = part.column("id").to_numpy(), _matrix(part.column("vector"), queries.shape[1])
            yield own, np.stack([queries[:, c] @ rows[:, c].T for c in cuts]), ids[:, None] == own[None, :]


def _best(score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of each row's k highest scores, ties to smaller ids."""
    return np.lexsort((np.broadcast_to(ids, score.shape), -score), axis=1)[:, :k]


def top_scores(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k highest integer inner products of every query with the other rows.

    Both tables hold ``id, vector`` as from :func:`usable`.  Ties go to smaller ids.
    """
    spark, found, last = vectors.sparkSession, None, None
    while True:
        chunk = (queries if last is None else queries.filter(F.col("id") > last)).orderBy("id").limit(CHUNK).collect()
        if not chunk and found is not None:
            return found
        part = _search(vectors, chunk, k) if chunk else spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
        found = part if found is None else found.unionByName(part)
        if len(chunk) < CHUNK:
            return found
        last = chunk[-1]["id"]


def _search(vectors: DataFrame, chunk: list, k: int) -> DataFrame:
    width = max(1, max(len(r["vector"]) for r in chunk))
    ids = np.array([r["id"] for r in chunk])
    table = np.zeros((len(chunk), width))
    for i, r in enumerate(chunk):
        table[i, :len(r["vector"])] = r["vector"]
    spark = vectors.sparkSession
    sent = spark.sparkContext.broadcast((table, ids))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q, own = sent.value
        best = np.full((len(own), k), -np.inf)
        least = np.full((GROUPS, len(own)), np.inf)
        for _, partial, same in _blocks(batches, q, own):
            least = np.minimum(least, partial.min(axis=2))
            total = np.where(same, -np.inf, partial.sum(axis=0))
            leaders = partial[0].argpartition(-min(k, same.shape[1]), axis=1)[:, -k:]
            for p in partial[1:]:  # an entry that leads in several groups counts once
                more = p.argpartition(-min(k, same.shape[1]), axis=1)[:, -k:]
                leaders = np.concatenate([leaders, more], axis=1)
            leaders.sort(axis=1)
            value = np.take_along_axis(total, leaders, axis=1)
            value[:, 1:][leaders[:, 1:] == leaders[:, :-1]] = -np.inf
            best = -np.sort(-np.concatenate([best, value], axis=1), axis=1)[:, :k]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(own))), pa.array(best[:, -1]), *(pa.array(x) for x in least)],
                                         ["q", "cut", *(f"low{g}" for g in range(GROUPS))])

    lows = [f"low{g}" for g in range(GROUPS)]
    cuts = (vectors.mapInArrow(gather, "q long, cut double, " + ", ".join(f"{x} double" for x in lows))
            .groupBy("q").agg(F.max("cut").alias("cut"), *(F.min(x).alias(x) for x in lows)).orderBy("q").collect())
    cut = np.array([r["cut"] for r in cuts])
    low = np.array([[r[x] for r in cuts] for x in lows])
    bound = spark.sparkContext.broadcast((cut, low + (cut - low.sum(axis=0)) / GROUPS))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (q, own), (cut, share) = sent.value, bound.value
        best, names = np.full((len(own), k), -np.inf), np.zeros((len(own), k), np.int64)
        for rows, partial, same in _blocks(batches, q, own):
            able = (partial >= share[:, :, None]).any(axis=0) & ~same
            at, entry = np.nonzero(able)
            total = partial[:, at, entry].sum(axis=0)
            reach = total >= cut[at]
            at, entry, total = at[reach], entry[reach], total[reach]
            order = np.lexsort((rows[entry], -total, at))
            at, entry, total = at[order], entry[order], total[order]
            rank = np.arange(len(at)) - np.searchsorted(at, at)
            at, entry, total, rank = (x[rank < k] for x in (at, entry, total, rank))
            new, ids_new = np.full((len(own), k), -np.inf), np.zeros((len(own), k), np.int64)
            new[at, rank], ids_new[at, rank] = total, rows[entry]
            score, ids_all = np.concatenate([best, new], axis=1), np.concatenate([names, ids_new], axis=1)
            keep = _best(score, ids_all, k)
            best, names = np.take_along_axis(score, keep, axis=1), np.take_along_axis(ids_all, keep, axis=1)
        at, place = np.nonzero(best > -np.inf)
        yield pa.RecordBatch.from_arrays([pa.array(own[at]), pa.array(names[at, place]), pa.array(best[at, place].astype(np.int64))], ["query_id", "vec_id", "score"])

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (vectors.mapInArrow(collect, "query_id long, vec_id long, score long").withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best partners of every vector whose id is divisible by 50, among all other rows."""
    vectors = usable(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), "vec_id", "embedding")
    return top_scores(vectors, vectors.filter(F.col("id") % 50 == 0))
