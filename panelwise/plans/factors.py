"""Readable factors behind each score, from the very model that scored, and the published triage.

Scores, threshold and importances come from one fitted forest.  The scored table
holds the labelled history that it learnt from, so the factors' reference values are
read from there.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise import config
from panelwise.operators import labels, triage
from panelwise.operators.ranking import global_rank
from panelwise.plans import delivery, ingest, modelling, refresh

E, P = config.ENTITY, config.PERIOD


def model_factors(scored: DataFrame, model: modelling.RiskModel) -> DataFrame:
    """Every scored row x numeric feature, weighted by the scoring model's own importances."""
    history = scored.where(F.col("tipo_base_score") == config.SCORED_HISTORY_TAG)
    stats = triage.reference_stats(history, config.NUMERIC_FEATURES, dict(model.forest.importances()))
    return triage.factor_report(scored, stats, config.NUMERIC_FEATURES)


def factor_contributions_scored(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each scored student-year explained with the importances of the forest that scored it."""
    return model_factors(*modelling.published_scores(spark, base_dir))


def factor_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The factors of every scored student-year as readable cards."""
    return triage.factor_cards(factor_contributions_scored(spark, base_dir))


def stored_scores(spark: SparkSession, base_dir: str, store_dir: str) -> tuple[DataFrame, modelling.RiskModel]:
    """Scored table and model saved under ``store_dir``; fitted and saved first where either is absent."""
    path = posixpath.join(store_dir, "scored")
    if not (refresh.exists(spark, posixpath.join(path, "_SUCCESS")) and refresh.exists(spark, posixpath.join(store_dir, "model", "meta", "_SUCCESS"))):
        return modelling.published_scores(spark, base_dir, store_dir)
    return spark.read.parquet(path).select(*modelling.SCORED_COLUMNS), modelling.RiskModel.load(spark, posixpath.join(store_dir, "model"))


def publish_triage(spark: SparkSession, base_dir: str, out_dir: str | None = None, store_dir: str | None = None) -> DataFrame:
    """Write place, tier and first factors of every scored student-year, and the yearly figures beside them."""
    out_dir = out_dir or refresh.default_output(spark, "triage")
    scored, model = stored_scores(spark, base_dir, store_dir or posixpath.join(out_dir, "scores"))
    first = triage.first_factors(model_factors(scored, model))
    placed = global_rank(triage.add_tiers(scored).withColumn("_least", -F.col("score_risco")), ["_least", E], [P], rank_col="posicao")
    rows = placed.join(first, [E, P]).select(
        E, P, "posicao", "nome", "fase_analitica", "pedra", "score_risco", "situacao", "acao", "fatores", "atencao_total",
        F.col("target_risco").isNotNull().alias("tem_rotulo"))
    path = posixpath.join(out_dir, "students")
    refresh.write_layer(rows, path)
    triage.period_kpis(scored).write.mode("overwrite").parquet(posixpath.join(out_dir, "years"))
    return spark.read.parquet(path).select(*rows.columns)


def score_new_delivery(spark: SparkSession, base_dir: str, out_dir: str | None = None, store_dir: str | None = None) -> DataFrame:
    """Score newly delivered files with the saved model; nothing is fitted on them."""
    out_dir = out_dir or refresh.default_output(spark, "scored_delivery")
    _, model = stored_scores(spark, base_dir, store_dir or posixpath.join(out_dir, "scores"))
    silver = delivery.silver_from_files(spark, base_dir, posixpath.join(out_dir, "panel"))
    known = labels.label_panel(silver).select(E, P, "target_risco")
    recent = silver.where(F.col(P).between(*config.ANALYSIS_PERIODS))
    scored = triage.add_tiers(model.score(modelling.with_standard_phase(recent))).join(known, [E, P], "left")
    path = posixpath.join(out_dir, "scored")
    rows = scored.select(E, P, "target_risco", "score_risco", "threshold_modelo", "pred_risco_threshold", "situacao")
    refresh.write_layer(rows, path)
    return spark.read.parquet(path).select(*rows.columns)
