"""Triage jobs: tiers, KPIs, priority lists and per-row factor explanations.

``rule_scored_table`` is the scored layout filled with the rule score
``(10 - ieg) / 10`` at threshold 0.4: Gold rows of the training years plus
Silver rows of the scoring year.  ``triage_scores`` instead fits the
numeric-only explainer forest when a table carries no score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise import config
from panelwise.operators import labels, models, profile, triage
from panelwise.plans import ingest
from panelwise.plans.evaluation import engagement_score

P = config.PERIOD
E = config.ENTITY


def rule_scored_table(spark: SparkSession, base_dir: str, threshold: float = config.DEFAULT_THRESHOLD) -> DataFrame:
    silver = ingest.silver(spark, base_dir)
    gold = labels.build_gold(silver)
    first, last = config.TRAIN_PERIODS
    hist = profile.in_periods(gold, first, last).withColumn("tipo_base_score", F.lit(config.SCORED_HISTORY_TAG))
    app = silver.where(F.col(P) == config.SCORING_PERIOD).withColumn(
        "tipo_base_score", F.lit(config.SCORED_APPLICATION_TAG))
    both = hist.unionByName(app, allowMissingColumns=True).where(F.col("ieg").isNotNull())
    s = engagement_score(F.col("ieg"))
    return both.withColumn("score_risco", s).withColumn("threshold_modelo", F.lit(float(threshold))).withColumn(
        "pred_risco_threshold", (s >= F.lit(float(threshold))).cast("int"))


def score_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, students, mean score and flagged share per origin and year."""
    return triage.score_summary(rule_scored_table(spark, base_dir))


def risk_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tier and recommended action of every scored row."""
    return triage.add_tiers(rule_scored_table(spark, base_dir)).select(E, P, "score_risco", "situacao", "acao")


def period_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per year: students, flagged rows and share, mean score, label availability."""
    return triage.period_kpis(rule_scored_table(spark, base_dir))


def entity_snapshot(spark: SparkSession, base_dir: str, entity: str = "RA-1", period: int | None = None) -> DataFrame:
    """One student's score, tier, action and label availability (latest year by default)."""
    return triage.entity_snapshot(rule_scored_table(spark, base_dir), entity, period)


def priority_list(spark: SparkSession, base_dir: str, top: int = 20) -> DataFrame:
    """Per year, the highest-scored students with tier and action."""
    return triage.priority_list(rule_scored_table(spark, base_dir), top)


# ------------------------------------------------------------ explainer path

def explainer_training_rows(gold: DataFrame) -> DataFrame:
    """Labelled rows of the training years if both classes occur there, else all labelled rows."""
    first, last = config.TRAIN_PERIODS
    recent = gold.where(F.col(P).between(first, last) & F.col("target_risco").isNotNull())
    has_both = recent.agg(F.count_distinct("target_risco").alias("k")).first()["k"] >= 2
    return recent if has_both else gold.where(F.col("target_risco").isNotNull())


class Explainer:
    """Numeric-only forest and the per-feature reference statistics."""

    def __init__(self, table: DataFrame, params: config.ForestParams | None = None):
        self.train = explainer_training_rows(table).cache()
        self.features = [c for c in config.NUMERIC_FEATURES if c in table.columns]
        self.model = models.train_forest(self.train, self.features, [], params)
        self.importances = dict(self.model.importances())

    def stats(self) -> DataFrame:
        return triage.reference_stats(self.train, self.features, self.importances)


def scored_for_triage(table: DataFrame, explainer: Explainer | None) -> DataFrame:
    """Adds score (explainer forest when absent), threshold, flag, tier and action."""
    if "score_risco" not in table.columns:
        table = explainer.model.score(table)
    if "threshold_modelo" in table.columns:
        first = table.where(F.col("threshold_modelo").isNotNull()).agg(
            F.min_by("threshold_modelo", F.struct(E, P)).alias("t")).first()["t"]
        threshold = float(first) if first is not None else config.DEFAULT_THRESHOLD
    else:
        threshold = config.DEFAULT_THRESHOLD
    out = table.withColumn("threshold_modelo", F.lit(threshold))
    if "pred_risco_threshold" not in out.columns:
        out = out.withColumn("pred_risco_threshold", (F.col("score_risco") >= F.lit(threshold)).cast("int"))
    return triage.add_tiers(out)


def triage_input(spark: SparkSession, base_dir: str, scored_path: str | None = None) -> DataFrame:
    """The stored scored table when a path is given, else Gold."""
    if scored_path:
        return spark.read.parquet(scored_path)
    return ingest.gold(spark, base_dir)


def triage_scores(spark: SparkSession, base_dir: str, scored_path: str | None = None) -> DataFrame:
    """Score, threshold, flag and tier per row, fitting the explainer forest if needed."""
    table = triage_input(spark, base_dir, scored_path)
    explainer = None if "score_risco" in table.columns else Explainer(table)
    t = scored_for_triage(table, explainer)
    return t.select(E, P, "score_risco", "threshold_modelo",
                    F.col("pred_risco_threshold").cast("int"), "situacao", "acao")


def feature_reference_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Importance, median, spread and label correlation of each numeric feature."""
    return Explainer(ingest.gold(spark, base_dir)).stats()


def factor_report(spark: SparkSession, base_dir: str, scored_path: str | None = None) -> DataFrame:
    """Every scored row x numeric feature: deviation, contribution and reading."""
    table = triage_input(spark, base_dir, scored_path)
    explainer = Explainer(ingest.gold(spark, base_dir) if scored_path else table)
    scored = scored_for_triage(table, explainer)
    return triage.factor_report(scored, explainer.stats(), explainer.features)


def top_factors(spark: SparkSession, base_dir: str, scored_path: str | None = None) -> DataFrame:
    """The six factors to show first for every scored row, with the attention count."""
    return triage.top_factors(factor_report(spark, base_dir, scored_path))
