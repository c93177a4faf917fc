"""Evaluation of a score column against a 0/1 label column.

The operators take ``(label, score)`` columns of any table, so a model's
probabilities and a rule-based stand-in score are evaluated the same way.

* Fixed-threshold metrics are conditional counts in one aggregation; the
  threshold sweep evaluates every grid point in that same single pass.
* Curve metrics (ROC AUC, average precision, ROC and PR curves) first
  aggregate rows by distinct score, then take prefix sums over the distinct
  scores with the partition-offset scheme of ``operators.ranking``: no
  window runs over all rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwise import config
from panelwise.operators.ranking import global_rank


def _div(a, b):
    """a / b, or 0 when the denominator is 0 (as in the reported metrics)."""
    return F.when(b != 0, a / b).otherwise(F.lit(0.0))


def confusion_counts(df: DataFrame, threshold: float, label: str = "label", score: str = "score") -> DataFrame:
    """tn, fp, fn, tp with flagged = score >= threshold."""
    flag = F.col(score) >= F.lit(threshold)
    y = F.col(label) == 1
    return df.agg(
        F.count_if(~y & ~flag).alias("tn"), F.count_if(~y & flag).alias("fp"),
        F.count_if(y & ~flag).alias("fn"), F.count_if(y & flag).alias("tp"),
    )


def _metrics_from_counts(tn, fp, fn, tp):
    precision = _div(tp, tp + fp)
    recall = _div(tp, tp + fn)
    f1 = _div(2 * precision * recall, precision + recall)
    accuracy = _div(tp + tn, tp + tn + fp + fn)
    return precision, recall, f1, accuracy


def threshold_sweep(df: DataFrame, grid=None, label: str = "label", score: str = "score") -> DataFrame:
    """Precision, recall, F1, accuracy, flagged and confusion counts at each grid threshold.

    One aggregation pass evaluates all thresholds.
    """
    grid = list(grid or config.THRESHOLD_GRID)
    y = F.col(label) == 1
    aggs = []
    for i, t in enumerate(grid):
        flag = F.col(score) >= F.lit(t)
        aggs += [F.count_if(~y & ~flag).alias(f"tn{i}"), F.count_if(~y & flag).alias(f"fp{i}"),
                 F.count_if(y & ~flag).alias(f"fn{i}"), F.count_if(y & flag).alias(f"tp{i}")]
    one = df.agg(*aggs)
    long = one.select(F.inline(F.array(*[
        F.struct(F.lit(float(t)).alias("threshold"), F.col(f"tn{i}").alias("tn"), F.col(f"fp{i}").alias("fp"),
                 F.col(f"fn{i}").alias("fn"), F.col(f"tp{i}").alias("tp"))
        for i, t in enumerate(grid)
    ])))
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    precision, recall, f1, accuracy = _metrics_from_counts(tn, fp, fn, tp)
    return long.select(
        "threshold", precision.alias("precision"), recall.alias("recall"), f1.alias("f1"),
        accuracy.alias("accuracy"), (tp + fp).cast("long").alias("flagged"),
        tn.cast("long").alias("tn"), fp.cast("long").alias("fp"), fn.cast("long").alias("fn"), tp.cast("long").alias("tp"),
    )


def select_threshold(sweep: DataFrame, recall_floor: float = config.RECALL_FLOOR) -> DataFrame:
    """Best F1 among thresholds with recall >= floor (then precision, then lowest
    threshold); if none qualifies, the same order over all thresholds."""
    qualifies = F.col("recall") >= recall_floor
    any_q = F.max(qualifies.cast("int")).over(Window.partitionBy(F.lit(1)))
    # The sweep has one row per grid point.
    cand = sweep.withColumn("_any", any_q).where(qualifies | (F.col("_any") == 0))
    best = cand.orderBy(F.desc("f1"), F.desc("precision"), F.asc("threshold")).limit(1)
    return best.select(
        "threshold", "precision", "recall", "f1",
        F.when(F.col("_any") == 1, F.lit("recall_minimo")).otherwise(F.lit("melhor_f1")).alias("criterio"),
    )


def score_distribution(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Positives and negatives per distinct score (partial aggregation)."""
    return df.groupBy(F.col(score).cast("double").alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")
    )


def cumulative_by_score(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Per distinct score s, descending: pos/neg at s and tp/fp = counts with score >= s.

    Ranks the distinct scores with ``global_rank`` and turns per-partition
    totals into offsets, so the prefix sums stay distributed.
    """
    dist = score_distribution(df, label, score).withColumn("_neg_score", -F.col("score"))
    ranked = global_rank(dist, ["_neg_score"], rank_col="_r", count_col="_d")
    # Running sums inside each range partition, then the partition offsets.
    part_w = Window.partitionBy("_part").orderBy("_r").rowsBetween(Window.unboundedPreceding, 0)
    parts = ranked.withColumn("_part", F.spark_partition_id())
    local = parts.select("*", F.sum("pos").over(part_w).alias("_lp"), F.sum("neg").over(part_w).alias("_ln"))
    totals = local.groupBy("_part").agg(F.sum("pos").alias("_tp"), F.sum("neg").alias("_tn"), F.min("_r").alias("_start"))
    ow = Window.orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition.
    offsets = totals.select("_part", F.coalesce(F.sum("_tp").over(ow), F.lit(0)).alias("_op"),
                            F.coalesce(F.sum("_tn").over(ow), F.lit(0)).alias("_on"))
    out = local.join(F.broadcast(offsets), "_part")
    return out.select(
        "score", "pos", "neg",
        (F.col("_op") + F.col("_lp")).cast("long").alias("tp"),
        (F.col("_on") + F.col("_ln")).cast("long").alias("fp"),
    )


def class_totals(df: DataFrame, label: str = "label") -> DataFrame:
    return df.agg(F.count_if(F.col(label) == 1).alias("P"), F.count_if(F.col(label) != 1).alias("N"))


def _with_totals(cum: DataFrame, totals: DataFrame) -> DataFrame:
    # ``totals`` is a single row.
    return cum.withColumn("_j", F.lit(1)).join(F.broadcast(totals.withColumn("_j", F.lit(1))), "_j").drop("_j")


def roc_auc(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Share of (positive, negative) pairs ranked correctly, ties counting half."""
    return _roc_auc(cumulative_by_score(df, label, score), class_totals(df, label))


def _roc_auc(cumulative: DataFrame, totals: DataFrame) -> DataFrame:
    cum = _with_totals(cumulative, totals)
    # Negatives strictly below s = N - fp(s).
    contrib = F.col("pos").cast("double") * ((F.col("N") - F.col("fp")) + 0.5 * F.col("neg"))
    agg = cum.agg(F.sum(contrib).alias("_s"), F.first("P").alias("P"), F.first("N").alias("N"))
    res = totals.withColumn("_j", F.lit(1)).join(agg.select("_s").withColumn("_j", F.lit(1)), "_j", "left")
    return res.select(
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_s") / F.col("P").cast("double") / F.col("N")).alias("roc_auc"),
        F.col("P").cast("long").alias("positives"), F.col("N").cast("long").alias("negatives"),
    )


def average_precision(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Sum over distinct thresholds (descending) of recall step x precision."""
    return _average_precision(cumulative_by_score(df, label, score), class_totals(df, label))


def _average_precision(cumulative: DataFrame, totals: DataFrame) -> DataFrame:
    cum = _with_totals(cumulative, totals)
    step = (F.col("pos") / F.col("P")) * (F.col("tp") / (F.col("tp") + F.col("fp")))
    agg = cum.agg(F.sum(step).alias("_ap"))
    res = totals.withColumn("_j", F.lit(1)).join(agg.withColumn("_j", F.lit(1)), "_j", "left")
    return res.select(F.when(F.col("P") > 0, F.coalesce(F.col("_ap"), F.lit(0.0))).alias("average_precision"))


def roc_curve(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    cum = _with_totals(cumulative_by_score(df, label, score), class_totals(df, label))
    return cum.select(
        F.col("score").alias("threshold"),
        _div(F.col("fp"), F.col("N")).alias("fpr"), _div(F.col("tp"), F.col("P")).alias("tpr"),
    )


def pr_curve(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    cum = _with_totals(cumulative_by_score(df, label, score), class_totals(df, label))
    return cum.select(
        F.col("score").alias("threshold"),
        _div(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"), _div(F.col("tp"), F.col("P")).alias("recall"),
    )


def binary_metrics(df: DataFrame, threshold: float = 0.5, label: str = "label", score: str = "score") -> DataFrame:
    """Accuracy, precision, recall, F1, ROC AUC, average precision and flagged count."""
    c = confusion_counts(df, threshold, label, score)
    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))
    precision, recall, f1, accuracy = _metrics_from_counts(tn, fp, fn, tp)
    m = c.select(accuracy.alias("accuracy"), precision.alias("precision"), recall.alias("recall"),
                 f1.alias("f1"), (tp + fp).cast("long").alias("flagged"), F.lit(1).alias("_j"))
    # Both areas read the same running counts.
    cumulative, totals = cumulative_by_score(df, label, score), class_totals(df, label)
    auc = _roc_auc(cumulative, totals).select("roc_auc", F.lit(1).alias("_j"))
    ap = _average_precision(cumulative, totals).select(F.col("average_precision").alias("pr_auc"), F.lit(1).alias("_j"))
    return m.join(auc, "_j").join(ap, "_j").select(
        "accuracy", "precision", "recall", "f1", "roc_auc", "pr_auc", "flagged"
    )


def class_report(df: DataFrame, threshold: float, label: str = "label", score: str = "score") -> DataFrame:
    """Per class precision/recall/F1/support, accuracy, macro and weighted means."""
    c = confusion_counts(df, threshold, label, score)
    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))
    p1, r1 = _div(tp, tp + fp), _div(tp, tp + fn)
    p0, r0 = _div(tn, tn + fn), _div(tn, tn + fp)
    f1_1, f1_0 = _div(2 * p1 * r1, p1 + r1), _div(2 * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp
    total = s0 + s1
    acc = _div(tp + tn, total)
    null = F.lit(None).cast("double")

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("classe"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), s.cast("long").alias("support"))

    return c.select(F.inline(F.array(
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", null, null, acc, total),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, total),
        row("weighted avg", _div(p0 * s0 + p1 * s1, total), _div(r0 * s0 + r1 * s1, total),
            _div(f1_0 * s0 + f1_1 * s1, total), total),
    )))


def calibration(df: DataFrame, label: str = "label", score: str = "score", bands: int = 10) -> DataFrame:
    """Mean score against observed rate, both in percent, in equal score bands; empty ones are kept.

    A band holds scores from its lower limit up to but not including the next; the last holds 1 too.
    """
    # Compared with the limits themselves: score * bands could round up into the next band.
    limits = F.array(*[F.lit(k / bands) for k in range(1, bands)])
    band = F.size(F.filter(limits, lambda limit: limit <= F.col(score)))
    found = df.groupBy(band.alias("faixa")).agg(
        F.count("*").alias("registros"), (100 * F.avg(score)).alias("score_medio_pct"), (100 * F.avg(label)).alias("taxa_observada"))
    every = df.sparkSession.range(bands).select(F.col("id").cast("int").alias("faixa"))
    return every.join(found, "faixa", "left").select(
        "faixa", F.coalesce("registros", F.lit(0)).alias("registros"), "score_medio_pct", "taxa_observada",
        (F.col("score_medio_pct") - F.col("taxa_observada")).alias("diferenca"))


def stratified_split(df: DataFrame, label: str = "target_risco", test_share: float = 0.25,
                     seed: int = 42, key=config.KEY) -> DataFrame:
    """Adds ``side`` ('train'/'test'): exactly ceil(n_c * test_share) test rows per class.

    Rows are ordered inside each class by a seeded hash of the key (ties by
    the key), so the split depends only on the rows and the seed, never on
    partitioning.
    """
    key = list(key)
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in key])
    staged = df.withColumn("_h", h)
    ranked = global_rank(staged, ["_h", *key], [label], rank_col="_r", count_col="_nc")
    quota = F.ceil(F.col("_nc") * F.lit(test_share) - F.lit(1e-9))
    side = F.when(F.col("_r") <= quota, F.lit("test")).otherwise(F.lit("train"))
    return ranked.select(*df.columns, side.alias("side"))
