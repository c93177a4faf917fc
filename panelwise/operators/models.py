"""Risk models: preprocessing, logistic baseline, random forests.

Preprocessing statistics (medians, modes, means, population standard
deviations) are fitted with exact SQL aggregates over the training rows;
only those few numbers reach the driver.  They are applied as column
expressions.  The logistic model is fitted by Newton steps, each one pass over the
rows; forests are grown by ``operators.forests``, as fully grown trees outgrow the
memory of one machine.

Class balance uses global weights ``n / (2 * n_class)`` as a ``weightCol``.

A forest draws its samples by partition and row, so training rows are first dealt
to partitions by a hash of their values and sorted: the same rows give the same
model, whatever files or shuffle settings they come from.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise import config
from panelwise.functions.categories import lookup
from panelwise.operators import forests
from panelwise.session import materialize


@dataclass
class Preprocessor:
    """Fitted imputation (and optional scaling) of the model inputs."""

    numeric: list[str]
    categorical: list[str]
    medians: dict = field(default_factory=dict)
    modes: dict = field(default_factory=dict)
    means: dict = field(default_factory=dict)
    stds: dict = field(default_factory=dict)
    scale: bool = False

    def transform(self, df: DataFrame) -> DataFrame:
        cols = []
        for c in self.numeric:
            src = F.col(c).cast("double") if c in df.columns else F.lit(None).cast("double")
            v = F.coalesce(src, F.lit(self.medians.get(c)).cast("double"))
            if self.scale:
                v = (v - F.lit(self.means[c])) / F.lit(self.stds[c])
            cols.append(v.alias(f"num_{c}"))
        for c in self.categorical:
            src = F.col(c).cast("string") if c in df.columns else F.lit(None).cast("string")
            cols.append(F.coalesce(src, F.lit(self.modes.get(c))).alias(f"cat_{c}"))
        return df.select("*", *cols)

    def to_json(self) -> str:
        return json.dumps(asdict(self))


def fit_preprocessor(train: DataFrame, numeric: list[str], categorical: list[str],
                     scale: bool = False) -> Preprocessor:
    """Training medians (numeric) and most frequent values (categorical; ties to the smallest).

    Numeric columns that are absent or entirely NULL in training are dropped.
    """
    numeric = [c for c in numeric if c in train.columns]
    categorical = [c for c in categorical if c in train.columns]
    aggs = [F.percentile(F.col(c).cast("double"), 0.5).alias(f"med_{c}") for c in numeric]
    aggs += [F.mode(F.col(c), True).alias(f"mode_{c}") for c in categorical]
    row = train.agg(*aggs).first()
    medians = {c: row[f"med_{c}"] for c in numeric}
    kept = [c for c in numeric if medians[c] is not None]
    modes = {c: row[f"mode_{c}"] for c in categorical}
    pre = Preprocessor(kept, categorical, medians, modes, scale=False)
    if scale:
        filled = pre.transform(train)
        srow = filled.agg(*[x for c in kept for x in (
            F.avg(f"num_{c}").alias(f"m_{c}"), F.stddev_pop(f"num_{c}").alias(f"s_{c}"))]).first()
        pre.means = {c: srow[f"m_{c}"] for c in kept}
        pre.stds = {c: (srow[f"s_{c}"] if srow[f"s_{c}"] else 1.0) for c in kept}
        pre.scale = True
    return pre


def select_features(df: DataFrame, numeric=None, categorical=None, leakage=None,
                    label: str = "target_risco") -> tuple[list[str], list[str]]:
    """Model inputs present in ``df``: candidate numeric and categorical columns,
    never the future-valued (leakage) columns or the label."""
    numeric = config.NUMERIC_FEATURES if numeric is None else numeric
    categorical = config.CATEGORICAL_FEATURES if categorical is None else categorical
    banned = set(config.LEAKAGE_COLUMNS if leakage is None else leakage) | {label}
    present = set(df.columns)
    return ([c for c in numeric if c in present and c not in banned],
            [c for c in categorical if c in present and c not in banned])


# Training rows a partition holds at most, on average; small tables still use eight.
ROWS_PER_PARTITION = 50_000
WEIGHT_STEPS = 1 << 16


def in_data_order(df: DataFrame) -> DataFrame:
    """Deal and sort rows by their values alone; equal rows are interchangeable."""
    parts = max(8, math.ceil(df.count() / ROWS_PER_PARTITION))
    keyed = df.withColumn("_deal", F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]))
    return keyed.repartition(parts, "_deal").sortWithinPartitions("_deal").drop("_deal")


def balanced_weights(df: DataFrame, label: str = "target_risco") -> DataFrame:
    """Adds ``weight`` = n / (2 * rows of the row's class), rounded to 1 / ``WEIGHT_STEPS``.

    Sums of such weights are exact in any order, so tasks that end in another order
    cannot tip a close split.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    total = df.agg(F.count(F.lit(1)).alias("_n"), F.lit(1).alias("_j"))
    # Both statistics tables have at most two rows.
    w = counts.withColumn("_j", F.lit(1)).join(F.broadcast(total), "_j").select(
        label, (F.round(WEIGHT_STEPS * F.col("_n") / (2.0 * F.col("_nc"))) / WEIGHT_STEPS).alias("weight"))
    return df.join(F.broadcast(w), label, "inner")


def _save_meta(spark, path: str, meta: dict) -> None:
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(f"{path}/meta")


@dataclass
class FittedModel:
    """A logistic model: a coefficient for every number and every known category."""

    pre: Preprocessor
    numbers: dict[str, float]
    categories: dict[str, dict[str, float]]
    intercept: float

    def score(self, df: DataFrame, out: str = "score_risco") -> DataFrame:
        """Adds the probability of class 1; an unseen category adds nothing."""
        margin = F.lit(self.intercept)
        for c, w in self.numbers.items():
            margin = margin + F.lit(w) * F.col(f"num_{c}")
        for c, known in self.categories.items():
            if known:
                margin = margin + F.coalesce(lookup(F.col(f"cat_{c}"), known), F.lit(0.0))
        return self.pre.transform(df).select(*df.columns, (1 / (1 + F.exp(-margin))).alias(out))

    def save(self, spark, path: str, extra: dict | None = None) -> None:
        """Writes a JSON record of preprocessing, coefficients and settings."""
        _save_meta(spark, path, {**asdict(self), **(extra or {})})

    @classmethod
    def load(cls, spark, path: str) -> tuple[FittedModel, dict]:
        """A saved model and its record, with whatever ``extra`` was saved."""
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        return cls(Preprocessor(**meta["pre"]), meta["numbers"], meta["categories"], meta["intercept"]), meta


@dataclass
class FittedForest:
    """A forest whose trees are rows of a table."""

    pre: Preprocessor
    coding: forests.Coding
    trees: DataFrame
    names: list[str]
    shares: list[float]

    def score(self, df: DataFrame, out: str = "score_risco") -> DataFrame:
        """Adds the mean share of class 1 over all trees; rows with equal features are scored once."""
        coded = materialize(self.pre.transform(df).select(*df.columns, self.coding.codes().alias("_codes")))
        scores = materialize(forests.score_codes(coded.select(F.col("_codes").alias("codes")).distinct(), self.trees, self.coding))
        return coded.join(scores, coded["_codes"] == scores["codes"]).select(*[coded[c] for c in df.columns], scores["score"].alias(out))

    def importances(self) -> list[tuple[str, float]]:
        return list(zip(self.names, self.shares, strict=True))

    def save(self, spark, path: str, extra: dict | None = None) -> None:
        """Writes the trees and a JSON record of preprocessing, coding, features and settings."""
        self.trees.write.mode("overwrite").parquet(f"{path}/trees")
        _save_meta(spark, path, {"preprocessor": asdict(self.pre), "coding": asdict(self.coding), "features": self.names, "importances": self.shares, **(extra or {})})

    @classmethod
    def load(cls, spark, path: str) -> tuple[FittedForest, dict]:
        """A saved forest and its record, with whatever ``extra`` was saved."""
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        trees = spark.read.parquet(f"{path}/trees")
        return cls(Preprocessor(**meta["preprocessor"]), forests.Coding(**meta["coding"]), trees, meta["features"], meta["importances"]), meta


def _fit_forest(pre: Preprocessor, rows: DataFrame, trees: int, bins: int, subset: str, least: int, depth: int, seed: int) -> FittedForest:
    """Grow a forest from preprocessed rows with ``target`` and ``weight``."""
    numeric, categorical = [f"num_{c}" for c in pre.numeric], [f"cat_{c}" for c in pre.categorical]
    rows = materialize(rows.select(*numeric, *categorical, "target", "weight"))
    coding = forests.fit_coding(rows, numeric, categorical, bins)
    tried = {"all": len(coding.features), "sqrt": math.ceil(math.sqrt(len(coding.features)))}[subset]
    how = forests.Growth(coding.features, tried, least, depth, seed)
    grown = forests.fit_forest(in_data_order(rows.select(coding.codes().alias("codes"), "target", "weight")), coding, how, trees)
    names = pre.numeric + [f"{c}_{v}" for c in pre.categorical for v in coding.categories[f"cat_{c}"]]
    return FittedForest(pre, coding, grown, names, forests.importances(grown, len(names)).tolist())


def train_forest(train: DataFrame, numeric=None, categorical=None, params: config.ForestParams | None = None,
                 label: str = "target_risco") -> FittedForest:
    """Balanced random forest on median/mode-imputed, one-hot encoded features."""
    numeric = config.NUMERIC_FEATURES if numeric is None else numeric
    categorical = config.CATEGORICAL_FEATURES if categorical is None else categorical
    params = params or config.ForestParams()
    numeric, categorical = select_features(train, numeric, categorical, label=label)
    pre = fit_preprocessor(train, numeric, categorical)
    rows = balanced_weights(pre.transform(train), label).withColumn("target", F.col(label).cast("double"))
    return _fit_forest(pre, rows, params.num_trees, params.max_bins, params.feature_subset, params.min_instances_per_node, params.max_depth, params.seed)


def _newton_sums(rows: DataFrame, w: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Weighted logistic loss of coefficients ``w`` over all rows, with its gradient and Hessian."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + len(w) + len(w) ** 2)
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(-1, len(w))
            y, weight = batch.column("label").to_numpy(), batch.column("weight").to_numpy()
            margin = x @ w
            p = np.exp(-np.logaddexp(0, -margin))
            loss = weight @ (np.logaddexp(0, margin) - y * margin)
            total += np.concatenate([[loss], x.T @ (weight * (p - y)), ((x * (weight * p * (1 - p))[:, None]).T @ x).ravel()])
        yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "sums": total.tolist()}])

    # A partition gives one row, whose length is the square of the number of features.
    parts = sorted(rows.mapInArrow(add, "part long, sums array<double>").collect())
    total = np.sum([r["sums"] for r in parts], axis=0)
    return total[0], total[1:1 + len(w)], total[1 + len(w):].reshape(len(w), len(w))


def _minimise(rows: DataFrame, size: int, max_iter: int) -> np.ndarray:
    """Coefficients (the last one, the intercept, unpenalised) that minimise 0.5 |w|^2 + loss."""
    ridge = np.r_[np.ones(size - 1), 0.0]
    w, step, best = np.zeros(size), np.zeros(size), math.inf
    for _ in range(max_iter):
        loss, gradient, hessian = _newton_sums(rows, w + step)
        loss += 0.5 * ridge @ (w + step) ** 2
        if loss > best * (1 + 1e-12):  # too far: go half the way
            step /= 2
            continue
        w, best = w + step, loss
        step = -np.linalg.solve(hessian + np.diag(ridge), gradient + ridge * w)
        if np.abs(step).max() <= 1e-9 * max(1.0, np.abs(w).max()):
            return w + step
    return w


def train_logistic(train: DataFrame, numeric=None, categorical=None, label: str = "target_risco",
                   max_iter: int = 2000) -> FittedModel:
    """L2 logistic regression with balanced weights, on standardised numeric inputs.

    Minimises 0.5 |w|^2 + sum(weight * loss), intercept unpenalised.  Newton steps
    come within rounding of the minimiser in about ten passes over the rows.
    """
    numeric = config.NUMERIC_FEATURES if numeric is None else numeric
    categorical = config.CATEGORICAL_FEATURES if categorical is None else categorical
    numeric, categorical = select_features(train, numeric, categorical, label=label)
    pre = fit_preprocessor(train, numeric, categorical, scale=True)
    data = balanced_weights(pre.transform(train), label)
    found = data.agg(F.collect_set(label).alias("labels"), *[F.collect_set(f"cat_{c}").alias(c) for c in pre.categorical]).first()
    known = {c: sorted(found[c]) for c in pre.categorical}
    names = [*pre.numeric, *((c, v) for c in pre.categorical for v in known[c])]
    if len(found["labels"]) < 2:  # nothing to tell apart
        w = np.r_[np.zeros(len(names)), math.inf if found["labels"] == [1] else -math.inf]
    else:
        x = [F.col(f"num_{c}") for c in pre.numeric]
        x += [F.coalesce((F.col(f"cat_{c}") == v).cast("double"), F.lit(0.0)) for c in pre.categorical for v in known[c]]
        # Last, as Spark drops a sort below a join.
        rows = materialize(in_data_order(data.select(F.array(*x, F.lit(1.0)).alias("x"), F.col(label).cast("double").alias("label"), "weight")))
        w = _minimise(rows, len(names) + 1, max_iter)
    fitted = dict(zip(names, w.tolist()))
    return FittedModel(pre, {c: fitted[c] for c in pre.numeric}, {c: {v: fitted[c, v] for v in known[c]} for c in pre.categorical}, float(w[-1]))


def logistic_coefficients(fitted: FittedModel) -> list[tuple[str, float]]:
    """Every input's coefficient, categories as 'column=value', then the intercept."""
    categories = [(f"{c}={v}", w) for c, known in fitted.categories.items() for v, w in known.items()]
    return [*fitted.numbers.items(), *categories, ("intercept", fitted.intercept)]


def regression_importance(df: DataFrame, features: list[str], target: str, num_trees: int = 300,
                          seed: int = 42, max_depth: int = 30) -> list[tuple[str, float]]:
    """Impurity importances of a regression forest (all features tried at each split)."""
    # Medians and trees both read the rows, which may come from a long plan.
    df = materialize(df.select(*features, F.col(target).cast("double").alias("target"), F.lit(1.0).alias("weight")))
    pre = fit_preprocessor(df, features, [], scale=False)
    rows = pre.transform(df)
    return _fit_forest(pre, rows, num_trees, 64, "all", 1, max_depth, seed).importances()
