"""Random forests of fully grown trees, for panels and forests of any size.

A row's features become small whole numbers: the bin of a number, the place of a category.
Every tree draws its own rows (with replacement) from all training rows.  While a
node holds more than ``NODE_ROWS`` of them, Spark sums its cells over all partitions
and the best cut is taken from the sums; smaller nodes are dealt to tasks, which grow
the rest below them.  Trees stay in a table, as a full forest is far larger than its
training rows, and rows are scored by groups of trees, whose shares are summed.

The gain of a cut is the drop in weighted squared error, which for a 0/1 target is
half the drop in Gini impurity: one measure serves classes and numbers.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwise.operators.ranking import prefix_sums
from panelwise.session import materialize

NODE_ROWS = 500_000
TASKS, TASK_ROWS, SCORE_GROUPS = 256, 250_000, 32
GROUP_BYTES = 64 << 20
TOP = -1  # the part of a tree above the nodes that tasks have grown

# A row goes to ``child`` if its code in ``column`` is from ``low`` to ``high``, else to the node after it; 0: a leaf.
NODE = np.dtype([("column", "<i2"), ("low", "<u2"), ("high", "<u2"), ("child", "<i4"), ("value", "<f4")])
TREES = "tree int, part int, nodes binary, gains array<double>"


@dataclass(frozen=True)
class Coding:
    """How feature columns become whole numbers: limits between bins, or known categories."""

    limits: dict[str, list[float]]
    categories: dict[str, list[str]]

    @property
    def kind(self) -> str:
        return "<u1" if max([0, *map(len, self.limits.values()), *map(len, self.categories.values())]) < 256 else "<u2"

    @property
    def features(self) -> np.ndarray:
        """Column and category of every encoded feature; numbers have category -1."""
        found = [(i, -1) for i in range(len(self.limits))]
        found += [(i, k) for i, known in enumerate(self.categories.values(), len(self.limits)) for k in range(len(known))]
        return np.array(found, np.int64).reshape(-1, 2)

    def codes(self) -> Column:
        """A row's codes, one after the other; unseen categories have a code of their own."""
        limits, known, kind = list(self.limits.values()), [pd.Index(v) for v in self.categories.values()], self.kind

        @F.pandas_udf("binary")
        def code(*columns: pd.Series) -> pd.Series:
            out = np.empty((len(columns[0]), len(columns)), kind)
            for i, c in enumerate(columns):
                if i < len(limits):
                    out[:, i] = np.searchsorted(limits[i], c.to_numpy(float))
                else:
                    place = known[i - len(limits)].get_indexer(c)
                    out[:, i] = np.where(place < 0, len(known[i - len(limits)]), place)
            return pd.Series([row.tobytes() for row in out])

        return code(*[F.col(c) for c in (*self.limits, *self.categories)])


def fit_coding(rows: DataFrame, numeric: list[str], categorical: list[str], bins: int) -> Coding:
    """Bins of about equally many rows (a value each where values are few) and all categories of ``rows``."""
    limits: dict[str, list[float]] = {c: [] for c in numeric}
    if numeric:
        pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in numeric])
        counted = rows.select(F.inline(pairs)).where("value is not null").groupBy("column", "value").agg(F.count("*").alias("rows"))
        sums = prefix_sums(counted.withColumn("values", F.lit(1)), ["value"], ["column"], ["rows", "values"])
        sizes = F.broadcast(sums.groupBy("column").agg(F.sum("rows").alias("all"), F.count("*").alias("different")))  # one row a column
        place = F.when(F.col("different") <= bins, F.col("values_sum")).otherwise(F.floor((F.col("rows_sum") - F.col("rows") / 2) * bins / F.col("all")))
        edges = defaultdict(list)
        for r in sums.join(sizes, "column").groupBy("column", place.alias("bin")).agg(F.min("value").alias("first"), F.max("value").alias("last")).collect():
            edges[r["column"]].append((r["first"], r["last"]))
        for c, ends in edges.items():
            ends.sort()
            limits[c] = [(a[1] + b[0]) / 2 for a, b in zip(ends, ends[1:])]
    known = rows.agg(*[F.collect_set(c).alias(c) for c in categorical]).first() if categorical else {}
    return Coding(limits, {c: sorted(known[c]) for c in categorical})


@dataclass(frozen=True)
class Growth:
    """What a tree needs to know to grow: the encoded features and the limits of nodes."""

    features: np.ndarray
    tried: int  # features compared at each node
    least: int  # rows of a leaf
    depth: int
    seed: int

    def draw(self, count: int, *place: int) -> np.ndarray:
        """The features that each of ``count`` nodes compares."""
        if self.tried >= len(self.features):
            return np.tile(np.arange(len(self.features)), (count, 1))
        lots = np.random.default_rng([self.seed, *place]).random((count, len(self.features)), np.float32)
        return np.argpartition(lots, self.tried, axis=1)[:, :self.tried]

    def drawn(self, tree: int, chunk: int, count: int) -> np.ndarray:
        """How often a tree takes each row of a chunk."""
        return np.random.default_rng([self.seed, tree, chunk, 1 << 30]).poisson(1.0, count)

    def side(self, codes: np.ndarray, feature: np.ndarray) -> np.ndarray:
        """Codes as a feature sees them: bins as they are; 0 for its own category, else 1."""
        own = self.features[feature, 1]
        return np.where(own < 0, codes, codes != own)


def walk(nodes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The leaf that each row reaches."""
    at, live = np.zeros(len(codes), np.int64), np.arange(len(codes))
    column, low, high, child = (np.ascontiguousarray(nodes[c]) for c in ("column", "low", "high", "child"))
    while len(live := live[child[at[live]] > 0]):
        here = at[live]
        code = codes[live, column[here]]
        at[live] = child[here] + ((code < low[here]) | (code > high[here]))
    return at


def grow(how: Growth, codes: np.ndarray, target: np.ndarray, weight: np.ndarray, times: np.ndarray, place: tuple, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Nodes grown level by level from rows taken ``times`` times each, and every feature's summed gain."""
    gains, levels, total = np.zeros(len(how.features)), [], 1
    node, rows, count = np.zeros(len(codes), np.int64), np.arange(len(codes)), 1
    error, classes = weight * target * target, _class_weights(target, weight, times)
    ones = times * (target == 1)
    for level in range(depth, how.depth + 1):
        n = np.bincount(node, times[rows], count)
        if classes is None:
            w = weight[rows]
            all_w, all_s = np.bincount(node, w, count), np.bincount(node, w * target[rows], count)
            spread = np.bincount(node, error[rows], count) - all_s**2 / all_w
        else:
            n_1 = np.bincount(node, ones[rows], count)
            all_s = n_1 * classes[1]
            all_w = (n - n_1) * classes[0] + all_s
            spread = all_s - all_s**2 / all_w
        made = np.zeros(count, NODE)
        made["value"] = all_s / all_w
        levels.append(made)
        open_ = (n >= 2 * how.least) & (spread > 1e-9 * all_w) & (level < how.depth)
        if not open_.any():
            break
        keep, number = open_[node], np.cumsum(open_) - 1
        rows, node, opened = rows[keep], number[node[keep]], np.flatnonzero(open_)
        sums, tried = (all_w[opened], all_s[opened], n[opened]), how.draw(len(opened), *place, level)
        if classes is None:
            best, feature, cut = _best_cuts(how, codes, target, weight, times, rows, node, *sums, tried)
        else:
            best, feature, cut = _class_cuts(how, codes, ones, times, classes, rows, node, *sums, tried)
        split = best > 1e-9 * all_w[opened]
        if not split.any():
            break
        np.add.at(gains, feature[split], best[split])
        own = how.features[feature[split], 1]
        made["column"][opened[split]] = how.features[feature[split], 0]
        made["low"][opened[split]] = np.maximum(own, 0)
        made["high"][opened[split]] = np.where(own < 0, cut[split], own)
        made["child"][opened[split]] = total + 2 * np.arange(split.sum())
        keep, number = split[node], np.cumsum(split) - 1
        rows, node = rows[keep], node[keep]
        f = feature[node]
        right = how.side(codes[rows, how.features[f, 0]], f) > cut[node]
        node, count = 2 * number[node] + right, 2 * int(split.sum())
        total += count
    return np.concatenate(levels), gains


def _class_weights(target: np.ndarray, weight: np.ndarray, times: np.ndarray) -> np.ndarray | None:
    """The weight of a row of class 0 and of class 1, or None if targets are no classes or weights differ within one."""
    one = target == 1
    if len(target) >= 1 << 24 or not (one | (target == 0)).all():
        return None
    each = [np.unique(weight[own] / times[own]) for own in (~one, one)]
    return np.array([e[0] if len(e) else 0.0 for e in each]) if max(map(len, each)) < 2 else None


def _class_cuts(how: Growth, codes, ones, times, classes, rows, node, all_w, all_s, n, tried) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``_best_cuts`` for two classes of one weight each, whose rows only need to be counted.

    Both counts share a whole number, class 1 in its upper bits, so that one sum adds up both.
    """
    best, feature, cut = np.zeros(len(n)), np.zeros(len(n), np.int64), np.zeros(len(n), np.int64)
    t, flat, start = times[rows], codes.reshape(-1), rows * codes.shape[1]
    one, bits, low = ones[rows], max(int(codes.max()), 1).bit_length(), int(t.max()).bit_length()
    all_n = n.astype(np.int64) + (np.bincount(node, one, len(n)).astype(np.int64) << 26)
    before, whole, place = np.cumsum(all_n) - all_n, all_s**2 / all_w, node << bits
    few = len(n) << bits <= 4 * len(rows)  # then adding up the cells is quicker than sorting the rows
    if few:
        counts = (t + (one << 26)).astype(float)
    else:  # a row's place, code, class and times in one number
        each = np.arange(1 << low)
        each, mark = np.r_[each, each + (each << 26)], t + ((one > 0) << low)
        low += 1
        kind = np.uint32 if len(n) << bits + low < 1 << 32 else np.uint64
    # What each feature makes of a code.
    seen = how.side(np.arange(1 << bits), np.arange(len(how.features))[:, None]).reshape(-1)
    for f in tried.T:
        code = flat.take(how.features[f, 0].take(node) + start)
        code = seen.take((f << bits).take(node) + code) + place
        if few:
            sums = np.bincount(code, counts, len(n) << bits)
            cell = np.flatnonzero(sums)
            left, ends = sums.take(cell).astype(np.int64).cumsum(), slice(None, -1)
            after = cell[1:]
        else:
            key = ((code << low) + mark).astype(kind)
            key.sort()
            cell = key >> low
            ends = np.flatnonzero(cell[1:] != cell[:-1])
            left, after = each.take(key & (1 << low) - 1).cumsum(), cell[ends + 1]
        cell = cell[ends]
        at = (cell >> bits).astype(np.int64)
        left = left[ends] - before.take(at)
        left_n, left_1 = left & (1 << 26) - 1, left >> 26
        fits = np.flatnonzero((after >> bits == at) & (left_n >= how.least) & (n.take(at) - left_n >= how.least))
        if not len(fits):
            continue
        at, left_1 = at.take(fits), left_1.take(fits)
        left_s = left_1 * classes[1]
        left_w = (left_n.take(fits) - left_1) * classes[0] + left_s
        gain = left_s**2 / left_w + (all_s.take(at) - left_s)**2 / (all_w.take(at) - left_w) - whole.take(at)
        first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        top = np.maximum.reduceat(gain, first)
        better = top > best.take(at.take(first))
        hit = np.flatnonzero(gain == np.repeat(np.where(better, top, np.inf), np.diff(np.r_[first, len(at)])))
        hit = hit[np.r_[True, at[hit[1:]] != at[hit[:-1]]][:len(hit)]]
        own = at[hit]
        best[own], feature[own], cut[own] = gain[hit], f[own], cell[fits[hit]] & (1 << bits) - 1
    return best, feature, cut


def _best_cuts(how: Growth, codes, target, weight, times, rows, node, all_w, all_s, n, tried) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every node's best gain, and its feature and the last code on the left."""
    best, feature, cut = np.zeros(len(n)), np.zeros(len(n), np.int64), np.zeros(len(n), np.int64)
    # Weight and weighted target are summed together, as the two parts of complex numbers.
    sums, t = np.empty(len(rows), complex), times[rows]
    sums.real = weight[rows]
    sums.imag = sums.real * target[rows]
    flat, start = codes.reshape(-1), rows * codes.shape[1]
    before, before_n = np.cumsum(all_w + 1j * all_s) - (all_w + 1j * all_s), np.cumsum(n) - n
    size = max(int(codes.max()) + 1, 2)
    # In large nodes, adding up the cells is quicker than sorting the rows.  Only sums of classes are exact in
    # any order; those of numbers always follow the sorted rows, so that equally good cuts are chosen alike.
    few = len(n) * size <= len(rows) and bool(((target == 0) | (target == 1)).all())
    span = size if few else 1 << 16
    place = node * size if few else (node << 40) | np.arange(len(rows))
    for f in tried.T:
        column, own = how.features[f].T
        code = flat[start + column[node]]
        if own.max() >= 0:
            code = how.side(code, f[node])
        if few:
            key, cells = place + code, len(n) * size
            cell_n = np.bincount(key, t, cells)
            cell = np.flatnonzero(cell_n)
            left = np.cumsum(np.bincount(key, sums.real, cells)[cell] + 1j * np.bincount(key, sums.imag, cells)[cell])
            left_n, ends = np.cumsum(cell_n[cell]), np.arange(len(cell) - 1)
        else:
            key = np.sort(place | (code.astype(np.int64) << 24))
            order, cell = key & 0xFFFFFF, key >> 24
            left, left_n = np.cumsum(sums[order]), np.cumsum(t[order]) if how.least > 1 else None
            ends = np.flatnonzero(cell[1:] != cell[:-1])
        at = cell[ends] // span
        same = at == cell[ends + 1] // span  # a node's last cell leaves nothing on the right
        ends, at = ends[same], at[same]
        if how.least > 1:  # each side has a row anyway
            left_n = left_n[ends] - before_n[at]
            fits = (left_n >= how.least) & (n[at] - left_n >= how.least)
            ends, at = ends[fits], at[fits]
        if not len(at):
            continue
        left = left[ends] - before[at]
        left_w, left_s = left.real, left.imag
        gain = left_s**2 / left_w + (all_s[at] - left_s)**2 / (all_w[at] - left_w) - all_s[at]**2 / all_w[at]
        first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        top = np.maximum.reduceat(gain, first)
        hit = np.flatnonzero(gain == np.repeat(top, np.diff(np.r_[first, len(at)])))
        hit = hit[np.r_[True, at[hit[1:]] != at[hit[:-1]]]]
        hit = hit[gain[hit] > best[at[hit]]]
        best[at[hit]], feature[at[hit]], cut[at[hit]] = gain[hit], f[at[hit]], cell[ends[hit]] % span
    return best, feature, cut


def _packed(rows: DataFrame) -> DataFrame:
    """Rows in chunks, numbered by their place alone."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for k, batch in enumerate(b for b in batches if b.num_rows):
            chunk = (TaskContext.get().partitionId() << 24) + k
            parts = [b"".join(batch.column("codes").to_pylist()), *(batch.column(c).to_numpy().tobytes() for c in ("target", "weight"))]
            w = batch.column("weight").to_numpy()
            sums = {"rows": batch.num_rows, "w": float(w.sum()), "s": float(w @ batch.column("target").to_numpy())}
            yield pa.RecordBatch.from_pylist([{"chunk": chunk, "codes": parts[0], "target": parts[1], "weight": parts[2], **sums}])

    return rows.select("codes", "target", "weight").mapInArrow(pack, "chunk long, codes binary, target binary, weight binary, rows long, w double, s double")


def _chunks(batches: Iterator[pa.RecordBatch], kind: str, width: int) -> Iterator[tuple]:
    for batch in batches:
        for r in batch.to_pylist():
            yield r["chunk"], np.frombuffer(r["codes"], kind).reshape(-1, width), np.frombuffer(r["target"]), np.frombuffer(r["weight"])


def _grow_top(chunks: DataFrame, how: Growth, tops: list[np.ndarray], kind: str, width: int, node_rows: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Cut nodes of more than ``node_rows`` rows, a level at a time, by sums over all partitions."""
    tops, gains = [t.copy() for t in tops], np.zeros((len(tops), len(how.features)))
    open_ = {t: [0] for t in range(len(tops))}
    for level in range(how.depth):

        def cells(batches: Iterator[pa.RecordBatch], tops=tops, open_=open_, level=level) -> Iterator[pa.RecordBatch]:
            sums: dict[tuple, np.ndarray] = defaultdict(lambda: np.zeros((3, 1 << 8 * int(kind[-1]))))
            for chunk, codes, target, weight in _chunks(batches, kind, width):
                for tree, nodes in open_.items():
                    times, leaf = how.drawn(tree, chunk, len(codes)), walk(tops[tree], codes)
                    for node in nodes:
                        here = np.flatnonzero((leaf == node) & (times > 0))
                        w = weight[here] * times[here]
                        for f in how.draw(1, tree, TOP & 0xFF, level, node)[0]:
                            code = how.side(codes[here, how.features[f, 0]], f)
                            for row, x in zip(sums[tree, node, int(f)], (w, w * target[here], times[here])):
                                row += np.bincount(code, x, len(row))
            for (tree, node, f), found in sums.items():
                code = np.flatnonzero(found[2])
                same = [pa.array(np.full(len(code), x)) for x in (tree, node, f)]
                yield pa.RecordBatch.from_arrays([*same, pa.array(code), *map(pa.array, found[:, code])], ["tree", "node", "feature", "code", "w", "s", "n"])

        # A feature has few codes, so these windows are small.
        own = Window.partitionBy("tree", "node", "feature")
        upto = own.orderBy("code")
        found = chunks.mapInArrow(cells, "tree long, node long, feature long, code long, w double, s double, n double").groupBy(
            "tree", "node", "feature", "code").agg(*[F.sum(c).alias(c) for c in "wsn"])
        found = found.select("tree", "node", "feature", "code", *[F.sum(c).over(upto).alias(f"l{c}") for c in "wsn"], *[F.sum(c).over(own).alias(c) for c in "wsn"])
        rest = {c: F.col(c) - F.col(f"l{c}") for c in "wsn"}
        fits = (F.col("ln") >= how.least) & (rest["n"] >= how.least)
        gain = F.when(fits, F.col("ls") * F.col("ls") / F.col("lw") + rest["s"] * rest["s"] / rest["w"] - F.col("s") * F.col("s") / F.col("w"))
        best = found.withColumn("gain", F.coalesce(gain, F.lit(0.0))).groupBy("tree", "node").agg(
            F.max(F.struct("gain", -F.col("feature"), -F.col("code"), "ln", "n", "w")).alias("best"))
        following = defaultdict(list)
        for tree, node, (g, f, code, left, n, w) in sorted(map(tuple, best.collect())):
            if n <= node_rows or g <= 1e-9 * w:
                continue
            column, own_category = how.features[-f]
            top = tops[tree]
            top[node] = (column, max(own_category, 0), -code if own_category < 0 else own_category, len(top), 0)
            gains[tree, -f] += g
            following[tree] += [len(top) + k for k, size in enumerate((left, n - left)) if size > node_rows]
            tops[tree] = np.concatenate([top, np.zeros(2, NODE)])
        open_ = {t: nodes for t, nodes in following.items() if nodes}
        if not open_:
            break
    return tops, gains


def _depths(nodes: np.ndarray) -> np.ndarray:
    depth = np.zeros(len(nodes), int)
    for i in np.flatnonzero(nodes["child"]):
        depth[nodes["child"][i]:nodes["child"][i] + 2] = depth[i] + 1
    return depth


def fit_forest(rows: DataFrame, coding: Coding, how: Growth, trees: int, node_rows: int = NODE_ROWS) -> DataFrame:
    """The table of trees grown from ``rows`` of ``codes``, ``target`` and ``weight``, whose order decides the draws."""
    spark, kind, width = rows.sparkSession, coding.kind, len(coding.limits) + len(coding.categories)
    chunks = materialize(_packed(rows))
    size = chunks.agg(F.sum("rows").alias("rows"), F.try_divide(F.sum("s"), F.sum("w")).alias("mean")).first()
    root = np.zeros(1, NODE)
    root["value"] = size["mean"] or 0  # for trees that draw no row of a tiny table
    tops, gains = [root] * trees, np.zeros((trees, len(how.features)))
    if (size["rows"] or 0) > node_rows:
        tops, gains = _grow_top(chunks, how, tops, kind, width, node_rows)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, codes, target, weight in _chunks(batches, kind, width):
            for tree, top in enumerate(tops):
                times = how.drawn(tree, chunk, len(codes))
                leaf = walk(top, codes) if len(top) > 1 else np.zeros(len(codes), int)
                for part in np.flatnonzero(top["child"] == 0).tolist():
                    here = np.flatnonzero((leaf == part) & (times > 0))
                    if len(here):
                        yield pa.RecordBatch.from_pylist([{
                            "tree": tree, "part": part, "chunk": chunk, "codes": codes[here].tobytes(), "target": target[here].tobytes(),
                            "weight": weight[here].tobytes(), "times": times[here].astype("u1").tobytes()}], schema=dealt)

    def finish(key: tuple, table: pa.Table) -> pa.Table:
        tree, part = (k.as_py() for k in key)
        table = table.sort_by("chunk")
        codes, target, weight, times = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in (("codes", kind), ("target", float), ("weight", float), ("times", "u1")))
        times = times.astype(np.int64)
        nodes, found = grow(how, codes.reshape(-1, width), target, weight * times, times, (tree, part), int(_depths(tops[tree])[part]))
        return pa.table({"tree": pa.array([tree], pa.int32()), "part": pa.array([part], pa.int32()), "nodes": pa.array([nodes.tobytes()], pa.binary()), "gains": pa.array([found.tolist()], pa.list_(pa.float64()))})

    dealt = pa.schema([("tree", pa.int32()), ("part", pa.int32()), ("chunk", pa.int64()), *((c, pa.binary()) for c in ("codes", "target", "weight", "times"))])
    parts = chunks.mapInArrow(deal, "tree int, part int, chunk long, codes binary, target binary, weight binary, times binary")
    # Small forests in few tasks: starting one takes as long as growing a small tree.
    tasks = min(TASKS, trees * max(map(len, tops)), max(SCORE_GROUPS, trees * (size["rows"] or 0) // TASK_ROWS))
    grown = parts.repartition(tasks, "tree", "part").groupBy("tree", "part").applyInArrow(finish, TREES)
    above = [(t, TOP, bytearray(top.tobytes()), gains[t].tolist()) for t, top in enumerate(tops)]
    return materialize(grown.unionByName(spark.createDataFrame(above, TREES)))


def importances(trees: DataFrame, features: int) -> np.ndarray:
    """Each feature's share of a tree's gains, on average over the trees that have any."""
    by_tree: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(features))
    for r in sorted(trees.select("tree", "part", "gains").collect()):
        by_tree[r["tree"]] += r["gains"]
    shares = [g / g.sum() for _, g in sorted(by_tree.items()) if g.sum() > 0]
    return np.mean(shares, axis=0) / np.mean(shares, axis=0).sum() if shares else np.zeros(features)


def score_codes(codes: DataFrame, trees: DataFrame, coding: Coding) -> DataFrame:
    """``codes`` (different ones) with the mean value of the leaves that they reach."""
    kind, width = coding.kind, len(coding.limits) + len(coding.categories)
    size = trees.agg(F.sum(F.length("nodes")).alias("bytes"), F.count_distinct("tree").alias("trees")).first()
    groups = max(SCORE_GROUPS, math.ceil(size["bytes"] / GROUP_BYTES))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([{"codes": b"".join(batch.column("codes").to_pylist())}])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, dict[int, np.ndarray]] = defaultdict(dict)
        for batch in batches:
            for r in batch.to_pylist():
                if r["tree"] is not None:  # a group's trees come before its rows
                    found[r["tree"]][r["part"]] = np.frombuffer(r["data"], NODE)
                    continue
                rows = np.frombuffer(r["data"], kind).reshape(-1, width)
                total = np.zeros(len(rows))
                for parts in found.values():
                    leaf = walk(parts[TOP], rows)
                    for part in np.unique(leaf).tolist():
                        here = np.flatnonzero(leaf == part)
                        total[here] += parts[part]["value"][walk(parts[part], rows[here])] if part in parts else parts[TOP]["value"][part]
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in rows], pa.binary()), pa.array(total)], ["codes", "total"])

    every = codes.mapInArrow(pack, "codes binary").select(
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), F.lit(None).cast("int").alias("tree"), F.lit(None).cast("int").alias("part"), F.col("codes").alias("data"))
    given = trees.select((F.col("tree") % groups).alias("group"), "tree", "part", F.col("nodes").alias("data"))
    dealt = given.unionByName(every).repartitionById(groups, "group").sortWithinPartitions(F.col("tree").asc_nulls_last(), "part")
    # Leaf values are short enough for their sums to be exact in any order.
    return dealt.mapInArrow(score, "codes binary, total double").groupBy("codes").agg((F.sum("total") / size["trees"]).alias("score"))
