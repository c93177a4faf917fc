"""Triage of a scored panel: tiers, KPIs, priority lists and factor explanations.

Explanations are computed for **every** scored row at once: the numeric
features are unpivoted to ``(key, feature, value)`` and joined to a small
per-feature statistics table (one row per feature, broadcast), and the
per-row ordering of factors is a window partitioned by the row key, whose
partitions hold one row per feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwise import config
from panelwise.functions.categories import entity_label, lookup, one_decimal, risk_tier, standard_phase, tier_action

P = config.PERIOD
E = config.ENTITY


def add_tiers(scored: DataFrame, threshold_col: str = "threshold_modelo") -> DataFrame:
    t = F.col(threshold_col)
    return scored.withColumn("situacao", risk_tier(F.col("score_risco"), t)).withColumn(
        "acao", tier_action(F.col("situacao")))


def period_kpis(scored: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    flagged = F.sum(F.col("pred_risco_threshold")).cast("long")
    return scored.groupBy(P).agg(
        F.count_distinct(E).alias("alunos"),
        flagged.alias("sinalizados"),
        (100.0 * flagged / n).alias("pct_sinalizados"),
        (100.0 * F.avg("score_risco")).alias("score_medio_pct"),
        F.bool_or(F.col("target_risco").isNotNull()).alias("tem_rotulo"),
    )


def score_summary(scored: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    flagged = F.sum(F.col("pred_risco_threshold")).cast("long")
    return scored.groupBy("tipo_base_score", P).agg(
        n.alias("registros"),
        F.count_distinct(E).alias("alunos"),
        (100.0 * F.avg("score_risco")).alias("score_medio_pct"),
        flagged.alias("alunos_sinalizados"),
        (100.0 * flagged / n).alias("pct_sinalizados"),
        F.first("threshold_modelo").alias("threshold_modelo"),
    )


def entity_snapshot(scored: DataFrame, entity: str, period: int | None = None) -> DataFrame:
    """One entity's row: the given period, or by default its latest one."""
    rows = scored.where(F.col(E) == entity)
    if period is None:
        latest = rows.agg(F.max(P).alias("_latest"))
        rows = rows.join(latest, rows[P] == latest["_latest"], "inner")
    else:
        rows = rows.where(F.col(P) == period)
    t = add_tiers(rows)
    return t.select(
        E, P, entity_label(F.col(E), F.col("nome")).alias("rotulo"), "score_risco",
        (100.0 * F.col("score_risco")).alias("score_pct"), "situacao", "acao",
        F.col("target_risco").isNotNull().alias("tem_rotulo"),
    )


def priority_list(scored: DataFrame, top: int = 20) -> DataFrame:
    """Per period, the ``top`` highest scores (ties by key) with tier and action.

    ``row_number() <= top`` over a window by period is planned with a partial
    per-task limit before the shuffle, so a period holding most rows does not
    move them all to one task.
    """
    w = Window.partitionBy(P).orderBy(F.desc("score_risco"), F.asc(E))
    ranked = scored.withColumn("posicao", F.row_number().over(w)).where(F.col("posicao") <= top)
    t = add_tiers(ranked)
    return t.select(
        P, F.col("posicao").cast("int"), E, "nome", standard_phase(F.col("fase")).alias("fase_analitica"),
        "pedra", "score_risco", "situacao", "acao",
    )


# ------------------------------------------------------------ explanations

def reference_stats(train: DataFrame, features: list[str], importances: dict[str, float],
                    label: str = "target_risco") -> DataFrame:
    """Per feature: importance, median, sample std (0/NULL -> 1), correlation with the label (NULL -> 0)."""
    aggs = []
    for f in features:
        x = F.col(f).cast("double")
        y = F.when(x.isNotNull(), F.col(label).cast("double"))
        sx, sy = F.stddev_samp(x), F.stddev_samp(y)
        corr = F.when((F.count(x) >= 2) & (sx > 0) & (sy > 0), F.covar_samp(x, y) / (sx * sy))
        aggs += [F.percentile(x, 0.5).alias(f"m_{f}"), F.stddev_samp(x).alias(f"s_{f}"), corr.alias(f"c_{f}")]
    one = train.agg(*aggs)
    long = one.select(F.inline(F.array(*[
        F.struct(
            F.lit(f).alias("feature"),
            F.lit(float(importances.get(f, 0.0))).alias("importance"),
            F.col(f"m_{f}").alias("median"),
            F.when(F.coalesce(F.col(f"s_{f}"), F.lit(0.0)) == 0, F.lit(1.0)).otherwise(F.col(f"s_{f}")).alias("std"),
            F.coalesce(F.col(f"c_{f}"), F.lit(0.0)).alias("corr_target"),
        )
        for f in features
    ])))
    return long


def factor_report(scored: DataFrame, stats: DataFrame, features: list[str]) -> DataFrame:
    """Per row and feature: value (median when NULL), deviation, contribution and reading."""
    feats = [f for f in features if f not in config.FACTOR_SKIPPED]
    long = scored.select(E, P, F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"),
                 (F.col(f).cast("double") if f in scored.columns else F.lit(None).cast("double")).alias("v"))
        for f in feats
    ])).alias("_x")).select(E, P, "_x.feature", "_x.v")
    # One row per feature: a bounded broadcast.
    j = long.join(F.broadcast(stats), "feature", "inner")
    value = F.coalesce(F.col("v"), F.col("median"))
    dev = value - F.col("median")
    direction = F.try_element_at(
        F.create_map(*[x for k, v in config.FACTOR_DIRECTIONS.items() for x in (F.lit(k), F.lit(v))]),
        F.col("feature"))
    band = F.greatest(F.lit(config.FACTOR_NEUTRAL_STD_SHARE) * F.col("std"), F.lit(config.FACTOR_NEUTRAL_MIN))
    classe = (
        F.when(F.abs(dev) <= band, F.lit("neutral"))
        .when(direction.isNull(), F.lit("neutral"))
        .when((direction * dev) < 0, F.lit("attention"))
        .otherwise(F.lit("positive"))
    )
    return j.select(
        E, P, "feature", value.alias("valor_aluno"), F.col("median").alias("mediana_base"),
        dev.alias("desvio"), "std", F.col("importance").alias("importancia_global"),
        (F.abs(dev) / F.col("std") * F.col("importance")).alias("contribuicao_proxy"),
        classe.alias("classe"),
    )


def factor_order() -> list:
    """Attention first, then neutral, then positive; within each by contribution."""
    order = lookup(F.col("classe"), config.FACTOR_CLASS_ORDER)
    return [order, F.desc("contribuicao_proxy"), F.asc("feature")]


def first_factors(report: DataFrame, keep: int = 6) -> DataFrame:
    """Per row, the names of its first ``keep`` factors and how many need attention.

    A row's factors are few, so they are gathered and sorted inside it.
    """
    order = F.struct(
        lookup(F.col("classe"), config.FACTOR_CLASS_ORDER).alias("class"), (-F.col("contribuicao_proxy")).alias("least"), "feature")
    return report.groupBy(E, P).agg(
        F.slice(F.array_sort(F.collect_list(order)), 1, keep)["feature"].alias("fatores"),
        F.count_if(F.col("classe") == "attention").alias("atencao_total"))


def factor_cards(report: DataFrame) -> DataFrame:
    """One readable card per factor: label, numbers with one decimal, reading, message and hint."""
    row = Window.partitionBy(E, P)
    near = F.abs("desvio") <= F.greatest(F.lit(config.FACTOR_NEUTRAL_STD_SHARE) * F.col("std"), F.lit(config.FACTOR_NEUTRAL_MIN))
    label = lookup(F.col("feature"), {k: v[0] for k, v in config.FACTOR_TEXTS.items()})
    place = F.when(near, "perto").when(F.col("desvio") < 0, "abaixo").otherwise("acima")
    return report.select(
        E, P, "feature", F.row_number().over(row.orderBy(*factor_order())).alias("posicao"), label.alias("fator"),
        one_decimal(F.col("valor_aluno")).alias("valor"), one_decimal(F.col("mediana_base")).alias("referencia"),
        one_decimal(F.col("desvio"), sign=True).alias("diferenca"), lookup(F.col("classe"), config.FACTOR_READINGS).alias("leitura"), "classe",
        F.concat(F.lit("O valor está "), place, F.lit(" da referência do grupo.")).alias("mensagem"),
        lookup(F.col("feature"), {k: v[1] for k, v in config.FACTOR_TEXTS.items()}).alias("dica"),
        F.count_if(F.col("classe") == "attention").over(row).alias("atencao_total"),
    )


def top_factors(report: DataFrame, keep: int = 6) -> DataFrame:
    """Per row: attention first, then neutral, then positive; by contribution; first ``keep``."""
    w = Window.partitionBy(E, P).orderBy(*factor_order())
    wall = Window.partitionBy(E, P)
    ranked = report.select(
        "*", F.row_number().over(w).alias("posicao"),
        F.count_if(F.col("classe") == "attention").over(wall).alias("atencao_total"),
    )
    return ranked.where(F.col("posicao") <= keep).select(
        E, P, F.col("posicao").cast("int"), "feature", "classe", "contribuicao_proxy",
        F.col("atencao_total").cast("long"),
    )
