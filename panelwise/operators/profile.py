"""Data-quality profiles of the panel layers.

All are plain aggregations: one pass, partial aggregation before the
shuffle, and results whose size depends on the number of columns, years or
categories rather than on the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwise import config
from panelwise.functions.categories import decompose_phase

P = config.PERIOD
E = config.ENTITY


def in_periods(df: DataFrame, first: int, last: int) -> DataFrame:
    """Rows whose period lies in ``[first, last]``."""
    return df.where(F.col(P).between(first, last))


def with_phase(df: DataFrame, column: str = "fase") -> DataFrame:
    """Adds the four fields of the phase decomposition."""
    return df.select("*", decompose_phase(F.col(column)).alias("_ph")).select(
        *df.columns, "_ph.fase_norm", "_ph.fase_analitica", "_ph.turma_extraida", "_ph.tipo_categoria_fase"
    )


def phase_decomposition(silver: DataFrame) -> DataFrame:
    return with_phase(silver).select(
        E, P, "fase", "fase_norm", "fase_analitica", "turma_extraida", "tipo_categoria_fase"
    )


def null_profile(df: DataFrame, columns: list[str], top: int = 25) -> DataFrame:
    """Share of NULLs per column, most incomplete first (ties by name)."""
    aggs = [(100.0 * F.count_if(F.col(c).isNull()) / F.count(F.lit(1))).alias(c) for c in columns]
    one = df.agg(*aggs)
    long = one.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("pct_null")) for c in columns
    ])))
    w = Window.orderBy(F.desc("pct_null"), F.asc("column_name"))
    # One row per column: a single ordered task is fine.
    return long.select(F.row_number().over(w).cast("int").alias("rank"), "column_name", "pct_null").where(
        F.col("rank") <= top
    )


def key_audit(layers: dict[str, DataFrame]) -> DataFrame:
    """Per layer: rows, entities, surplus rows on the key, periods present."""
    frames = []
    for name, df in layers.items():
        frames.append(df.agg(
            F.lit(name).alias("layer"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(E).alias("students"),
            (F.count(F.lit(1)) - F.count_distinct(E, P)).alias("duplicate_keys"),
            F.array_sort(F.collect_set(P)).alias("periods"),
        ))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def dataset_overview(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """One row: sizes of both layers and distinct phases, classes and tiers of Silver."""
    s = silver.agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.count_distinct(E).alias("silver_students"),
        F.count_distinct(P).alias("silver_years"),
        F.count_distinct("fase").alias("fases"),
        F.count_distinct("turma").alias("turmas"),
        F.count_distinct("pedra").alias("pedras"),
        F.lit(1).alias("_j"),
    )
    g = gold.agg(
        F.count(F.lit(1)).alias("gold_rows"),
        F.count_distinct(E).alias("gold_students"),
        F.count_distinct(P).alias("gold_years"),
        F.lit(1).alias("_j"),
    )
    # Both sides are single-row aggregates.
    return s.join(g, "_j").select(
        "silver_rows", "silver_students", "silver_years", "gold_rows", "gold_students", "gold_years",
        "fases", "turmas", "pedras",
    )


def quality_by_period(silver: DataFrame) -> DataFrame:
    d = with_phase(silver)
    n = F.count(F.lit(1))
    return d.groupBy(P).agg(
        n.alias("rows"),
        F.count_distinct("fase").alias("fase_distinct"),
        F.count_distinct("fase_analitica").alias("fase_analitica_distinct"),
        *[(100.0 * F.count_if(F.col(c).isNull()) / n).alias(f"pct_null_{c}") for c in ("fase", "ida", "ian", "defasagem")],
    )


def cardinality_reduction(silver: DataFrame) -> DataFrame:
    d = with_phase(silver)
    return d.agg(
        F.count_distinct("fase").alias("raw_categories"),
        F.count_distinct("fase_analitica").alias("standard_categories"),
    )


def top_values(df: DataFrame, column: str, top: int = 30) -> DataFrame:
    """Most frequent values, NULL counted as a value; ties by value, NULL last."""
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    order = [F.desc("rows"), F.asc_nulls_last("value")]
    # Distributed top-k first; the rank is then numbered over at most ``top`` rows.
    best = counts.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "value", "rows")


def values_by_period(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL values per period, sorted by code point."""
    distinct = df.where(F.col(column).isNotNull()).select(P, column).distinct()
    return distinct.groupBy(P).agg(F.array_sort(F.collect_list(column)).alias("values"))


def presence_crosstab(df: DataFrame, dimensions: list[str], periods_df: DataFrame | None = None) -> DataFrame:
    """Category x period counts per dimension, NULL shown as 'NULO', zero cells kept."""
    long = df.select(P, F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.coalesce(F.col(d), F.lit("NULO")).alias("category"))
        for d in dimensions
    ])).alias("_d")).select(P, "_d.dimension", "_d.category")
    counts = long.groupBy("dimension", "category", P).agg(F.count(F.lit(1)).alias("rows"))
    cats = counts.select("dimension", "category").distinct()
    years = (periods_df if periods_df is not None else df.select(P).distinct())
    # Years are few: broadcasting them to complete the grid is bounded.
    grid = cats.withColumn("_j", F.lit(1)).join(F.broadcast(years.withColumn("_j", F.lit(1))), "_j").drop("_j")
    return grid.join(counts, ["dimension", "category", P], "left").select(
        "dimension", "category", P, F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")
    )


def mapping_audit(df: DataFrame) -> DataFrame:
    """Rows and years behind every decomposition result, NULL groups kept."""
    keys = ["fase_analitica", "fase_norm", "tipo_categoria_fase", "turma_extraida"]
    # The year set of a group is bounded by the number of periods.
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("registros"),
        F.array_join(F.array_sort(F.collect_set(F.col(P))).cast("array<string>"), ", ").alias("anos"),
    )


def label_coverage(silver: DataFrame, gold: DataFrame) -> DataFrame:
    s = silver.groupBy(P).agg(F.count(F.lit(1)).alias("registros_silver"), F.count_distinct(E).alias("alunos_silver"))
    g = gold.groupBy(P).agg(
        F.count(F.lit(1)).alias("registros_gold"), F.count_distinct(E).alias("alunos_gold"),
        (100.0 * F.avg("target_risco")).alias("taxa_risco"),
    )
    j = s.join(g, P, "left")
    first, last = config.TRAIN_PERIODS
    role = (
        F.when(F.col(P).between(first, last), F.lit(config.ROLE_TRAIN))
        .when(F.col(P) == config.SCORING_PERIOD, F.lit(config.ROLE_SCORING))
        .otherwise(F.lit(config.ROLE_DIAGNOSTIC))
    )
    return j.select(
        P, "registros_silver", "alunos_silver",
        F.coalesce("registros_gold", F.lit(0)).cast("long").alias("registros_gold"),
        F.coalesce("alunos_gold", F.lit(0)).cast("long").alias("alunos_gold"),
        "taxa_risco",
        (100.0 * F.coalesce("registros_gold", F.lit(0)) / F.col("registros_silver")).alias("pct_silver_em_gold"),
        role.alias("uso_modelagem"),
    )


def class_balance(gold_train: DataFrame) -> DataFrame:
    """Rows and share per label value (the share is taken over the aggregated rows)."""
    from panelwise.operators.analyses import share_of_group

    counts = gold_train.groupBy("target_risco").agg(F.count(F.lit(1)).alias("registros"))
    return share_of_group(counts, "registros", out="percentual")


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Sorted distinct values of a column (periods, entity labels)."""
    return df.select(column).distinct().orderBy(column)


def label_rate(gold: DataFrame) -> DataFrame:
    """Per period plus an overall row (period NULL): rows, entities, label rate %."""
    return gold.rollup(P).agg(
        F.count(F.lit(1)).alias("registros"),
        F.count_distinct(E).alias("alunos"),
        (100.0 * F.avg("target_risco")).alias("taxa_risco"),
    )


def feature_audit(train: DataFrame, score: DataFrame, numeric: list[str], categorical: list[str]) -> DataFrame:
    """Per model feature: kind, % NULL in training and scoring rows, distinct training values."""
    feats = [(f, "numerica") for f in numeric] + [(f, "categorica") for f in categorical]

    def pct_null(df, f):
        if f not in df.columns:
            return F.lit(100.0)
        return 100.0 * F.count_if(F.col(f).isNull()) / F.count(F.lit(1))

    t = train.agg(*[pct_null(train, f).alias(f"n_{f}") for f, _ in feats],
                  *[F.count_distinct(f).alias(f"u_{f}") for f, _ in feats if f in train.columns])
    s = score.agg(*[pct_null(score, f).alias(f"s_{f}") for f, _ in feats])
    t_long = t.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.lit(k).alias("tipo"), F.col(f"n_{f}").cast("double").alias("pct_nulo_treino"),
                 (F.col(f"u_{f}") if f in train.columns else F.lit(0)).cast("long").alias("n_unicos_treino"))
        for f, k in feats
    ])))
    s_long = s.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"s_{f}").cast("double").alias("pct_nulo_2024")) for f, _ in feats
    ])))
    return t_long.join(s_long, "feature").select("feature", "tipo", "pct_nulo_treino", "pct_nulo_2024", "n_unicos_treino")
