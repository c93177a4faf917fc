"""The analytical questions over Silver and Gold.

Every answer is an aggregation whose output is sized by years, bands,
phases or segments.  Means are computed as ``sum / count`` by Spark's
``avg``; correlations and fits use the pairwise-complete moments Spark keeps
in one pass (``corr``, ``regr_slope``), guarded against constant columns.
Quantile buckets use the distributed rank of ``operators.ranking``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwise import config
from panelwise.functions.categories import ian_band
from panelwise.operators.profile import with_phase
from panelwise.operators.ranking import add_buckets

P = config.PERIOD
E = config.ENTITY
BANDS = [name for _, name in config.IAN_BANDS]


def _const_join(df: DataFrame, small: DataFrame) -> DataFrame:
    """Attach a one-row (or few-row) table to every row through a constant key."""
    return df.withColumn("_j", F.lit(1)).join(F.broadcast(small.withColumn("_j", F.lit(1))), "_j").drop("_j")


def _band_list(spark) -> DataFrame:
    return spark.createDataFrame([(b, i) for i, b in enumerate(BANDS)], "faixa_ian string, _order int")


def band_distribution(silver: DataFrame) -> DataFrame:
    """Rows per year x adequacy band (all three bands, zeros kept) and share of the year."""
    banded = silver.select(P, ian_band(F.col("ian")).alias("faixa_ian"))
    counts = banded.where(F.col("faixa_ian").isNotNull()).groupBy(P, "faixa_ian").agg(F.count(F.lit(1)).alias("n"))
    years = silver.select(P).distinct()
    grid = years.withColumn("_j", F.lit(1)).join(
        F.broadcast(_band_list(silver.sparkSession).withColumn("_j", F.lit(1))), "_j"
    ).drop("_j")
    full = grid.join(counts, [P, "faixa_ian"], "left").select(
        P, "faixa_ian", "_order", F.coalesce("n", F.lit(0)).cast("long").alias("alunos")
    )
    # Three rows per year: the window over a year is tiny.
    return share_of_group(full, "alunos", [P]).select(P, "faixa_ian", "alunos", "pct", "_order")


def dominant_band(distribution: DataFrame) -> DataFrame:
    """Largest band per year; a tie goes to the more severe band."""
    nonempty = distribution.where(F.col("alunos") > 0)
    best = nonempty.groupBy(P).agg(
        F.max_by(F.struct("faixa_ian", "pct"), F.struct("alunos", (-F.col("_order")).alias("o"))).alias("b")
    )
    return best.select(P, F.col("b.faixa_ian").alias("faixa_predominante"), F.col("b.pct").alias("pct"))


def phase_year_matrix(silver: DataFrame) -> DataFrame:
    """Mean ida and rows per standard phase x year; empty pairs kept (NULL mean, 0 rows)."""
    d = with_phase(silver).where(F.col("ida").isNotNull() & F.col("fase_analitica").isNotNull())
    cells = d.groupBy("fase_analitica", P).agg(F.avg("ida").alias("ida_medio"), F.count(F.lit(1)).alias("qtd_registros"))
    phases = cells.select("fase_analitica").distinct()
    years = cells.select(P).distinct()
    # Years are few; the phase x year grid is broadcast on the year side.
    grid = phases.withColumn("_j", F.lit(1)).join(F.broadcast(years.withColumn("_j", F.lit(1))), "_j").drop("_j")
    return grid.join(cells, ["fase_analitica", P], "left").select(
        "fase_analitica", P, "ida_medio", F.coalesce("qtd_registros", F.lit(0)).cast("long").alias("qtd_registros")
    )


def min_volume_phases(matrix: DataFrame, min_rows: int = 10) -> DataFrame:
    """Non-empty phase x year cells of phases with at least ``min_rows`` observations."""
    cells = matrix.where(F.col("qtd_registros") > 0)
    totals = cells.groupBy("fase_analitica").agg(F.sum("qtd_registros").alias("_t")).where(F.col("_t") >= min_rows)
    return cells.join(totals.select("fase_analitica"), "fase_analitica", "left_semi")


def comparable_phases(matrix: DataFrame, min_years: int = 2) -> DataFrame:
    out = matrix.groupBy("fase_analitica").agg(F.count_if(F.col("qtd_registros") > 0).alias("anos_com_ida"))
    return out.select("fase_analitica", "anos_com_ida", (F.col("anos_com_ida") >= min_years).alias("comparavel"))


def period_trend(silver: DataFrame, indicators=("ida", "ipv"), delta_for=("ida",)) -> DataFrame:
    """Yearly means per indicator; for ``delta_for`` also latest minus earliest year mean."""
    long = silver.select(P, F.explode(F.array(*[
        F.struct(F.lit(i).alias("indicator"), F.col(i).cast("double").alias("v")) for i in indicators
    ])).alias("_x")).select(P, "_x.indicator", "_x.v").where(F.col("v").isNotNull())
    means = long.groupBy("indicator", P).agg(F.avg("v").alias("valor_medio"))
    ends = means.groupBy("indicator").agg(
        (F.max_by("valor_medio", P) - F.min_by("valor_medio", P)).alias("_delta")
    )
    return means.join(F.broadcast(ends), "indicator").select(
        "indicator", P, "valor_medio",
        F.when(F.col("indicator").isin(list(delta_for)), F.col("_delta")).alias("variacao"),
    )


def complete_rows(df: DataFrame, columns) -> DataFrame:
    return df.dropna(subset=list(columns))


def _pearson(x: str, y: str):
    """Pearson r from one-pass moments; NULL when a column is constant or n < 2."""
    sx, sy = F.stddev_samp(x), F.stddev_samp(y)
    return F.when((F.count(F.lit(1)) >= 2) & (sx > 0) & (sy > 0), F.covar_samp(x, y) / (sx * sy))


def indicator_correlations(silver: DataFrame, columns=("ieg", "ida", "ipv")) -> DataFrame:
    rows = complete_rows(silver, columns)
    cols = list(columns)
    aggs = []
    for a in cols:
        for b in cols:
            aggs.append(_pearson(a, b).alias(f"{a}__{b}"))
    one = rows.agg(*aggs)
    long = one.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"),
                 (F.when(F.col(f"{a}__{b}").isNotNull(), F.lit(1.0)) if a == b else F.col(f"{a}__{b}")).alias("r"))
        for a in cols for b in cols
    ])))
    return long


def engagement_linear_fit(silver: DataFrame, x: str = "ieg", targets=("ida", "ipv"),
                          complete=("ieg", "ida", "ipv")) -> DataFrame:
    rows = complete_rows(silver, complete)
    aggs = []
    for t in targets:
        slope = F.when(F.var_pop(x) > 0, F.regr_slope(t, x))
        aggs += [slope.alias(f"s_{t}"),
                 F.when(F.var_pop(x) > 0, F.regr_intercept(t, x)).alias(f"i_{t}"),
                 F.count(F.lit(1)).alias(f"n_{t}")]
    one = rows.agg(*aggs)
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(t).alias("target"), F.col(f"s_{t}").alias("slope"),
                 F.col(f"i_{t}").alias("intercept"), F.col(f"n_{t}").cast("long").alias("n"))
        for t in targets
    ])))


def _label(prefix: str, bucket: str):
    return F.concat(F.lit(prefix), F.col(bucket).cast("string"))


def self_assessment_quartiles(silver: DataFrame) -> DataFrame:
    rows = complete_rows(silver, ["iaa", "ida", "ieg"])
    b = add_buckets(rows, "iaa", bucket_col="_b")
    return b.groupBy(_label("IAA_Q", "_b").alias("faixa_iaa")).agg(
        F.avg("iaa").alias("iaa_media"), F.avg("ida").alias("ida_media"), F.avg("ieg").alias("ieg_media"),
        F.count(F.lit(1)).alias("n"),
    )


def self_assessment_quartiles_long(quartiles: DataFrame) -> DataFrame:
    return quartiles.select(
        "faixa_iaa", "n",
        F.inline(F.array(
            F.struct(F.lit("ida_media").alias("indicador"), F.col("ida_media").alias("valor")),
            F.struct(F.lit("ieg_media").alias("indicador"), F.col("ieg_media").alias("valor")),
        )),
    )


def psychosocial_quartile_outcomes(gold: DataFrame) -> DataFrame:
    rows = gold.where(F.col("ips").isNotNull())
    b = add_buckets(rows, "ips", bucket_col="_b")
    return b.groupBy(_label("IPS_Q", "_b").alias("faixa_ips")).agg(
        (100.0 * F.avg("target_risco")).alias("risco_medio"),
        F.avg("delta_ida_next").alias("delta_ida_medio"),
        F.count(F.lit(1)).alias("n"),
    )


def band_rows(silver: DataFrame) -> DataFrame:
    """Rows with ian and ipp, banded by ian."""
    return complete_rows(silver, ["ian", "ipp"]).withColumn("faixa_ian", ian_band(F.col("ian")))


def band_profile(silver: DataFrame) -> DataFrame:
    rows = band_rows(silver)
    stats = rows.groupBy("faixa_ian").agg(
        F.avg("ian").alias("ian_medio"), F.avg("ipp").alias("ipp_medio"), F.count(F.lit(1)).alias("n")
    )
    return _band_list(silver.sparkSession).join(stats, "faixa_ian", "left").select(
        "faixa_ian", "ian_medio", "ipp_medio", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def band_box_stats(silver: DataFrame, value: str = "ipp") -> DataFrame:
    """Quartiles (linear interpolation), 1.5-IQR whiskers and outlier count per band."""
    rows = band_rows(silver)
    q = rows.groupBy("faixa_ian").agg(
        F.percentile(value, 0.25).alias("q1"), F.percentile(value, 0.5).alias("mediana"),
        F.percentile(value, 0.75).alias("q3"), F.count(value).alias("n"),
    )
    # One row per band: bounded broadcast back onto the rows.
    withq = rows.join(F.broadcast(q), "faixa_ian")
    iqr = F.col("q3") - F.col("q1")
    lo, hi = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    v = F.col(value)
    # The smallest value >= the low fence is the low whisker, so the values
    # outside the whiskers are exactly those outside the fences.
    w = withq.groupBy("faixa_ian", "q1", "mediana", "q3", "n").agg(
        F.min(F.when(v >= lo, v)).alias("whisker_low"),
        F.max(F.when(v <= hi, v)).alias("whisker_high"),
        F.count_if((v < lo) | (v > hi)).alias("outliers"),
    )
    return w.select(
        "faixa_ian", "q1", "mediana", "q3", "whisker_low", "whisker_high",
        F.col("outliers").cast("long"), F.col("n").cast("long"),
    )


def median_split(df: DataFrame, columns, high: str = "Alto", low: str = "Baixo") -> DataFrame:
    """Adds ``<c>_nivel``: ``high`` when the value is at or above the column's exact median."""
    med = df.agg(*[F.percentile(c, 0.5).alias(f"_m_{c}") for c in columns])
    d = _const_join(df, med)
    levels = [F.when(F.col(c) >= F.col(f"_m_{c}"), F.lit(high)).otherwise(F.lit(low)).alias(f"{c}_nivel")
              for c in columns]
    return d.select(*df.columns, *levels)


def share_of_group(counts: DataFrame, count_col: str, group_cols=(), out: str = "pct") -> DataFrame:
    """Adds ``100 * count / total`` of its group (or of all rows when no group is given).

    Runs on aggregated rows, so each window partition holds one row per category.
    """
    w = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy(F.lit(1))
    total = F.sum(count_col).over(w)
    return counts.withColumn(out, F.when(total > 0, 100.0 * F.col(count_col) / total))


def profile_combinations(silver: DataFrame, levels=("ida", "ieg", "ips", "ipp"), target: str = "inde",
                         min_n: int = 30, top: int = 10) -> DataFrame:
    rows = complete_rows(silver, [*levels, target])
    d = median_split(rows, list(levels))
    parts = [F.concat(F.lit(c.upper() + "_"), F.col(f"{c}_nivel")) for c in levels]
    combos = d.groupBy(F.concat_ws(" | ", *parts).alias("combinacao")).agg(
        F.avg(target).alias("inde_medio"), F.count(F.lit(1)).alias("n")
    ).where(F.col("n") >= min_n)
    order = [F.desc("inde_medio"), F.asc("combinacao")]
    best = combos.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("posicao"),
                       "combinacao", "inde_medio", "n")


CONTRAST_COLUMNS = ["ian", "ida", "ieg", "iaa", "ips", "ipp", "ipv", "inde", "defasagem",
                    "delta_ida_next", "delta_ian_next"]


def class_contrast(gold: DataFrame, columns=None) -> DataFrame:
    """Means per label class and their difference, ranked (largest difference first).

    The deltas partly define the label; they stay in on purpose, as in the
    analysis this reproduces.
    """
    columns = columns or CONTRAST_COLUMNS
    t = F.col("target_risco")
    one = gold.agg(*[x for c in columns for x in (
        F.avg(F.when(t == 0, F.col(c))).alias(f"a0_{c}"), F.avg(F.when(t == 1, F.col(c))).alias(f"a1_{c}"))])
    long = one.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("indicador"), F.col(f"a0_{c}").alias("sem_risco_0"), F.col(f"a1_{c}").alias("com_risco_1"))
        for c in columns
    ]))).withColumn("dif_1_menos_0", F.col("com_risco_1") - F.col("sem_risco_0"))
    # One row per indicator.
    w = Window.orderBy(F.desc_nulls_last("dif_1_menos_0"), F.asc("indicador"))
    return long.select("indicador", "sem_risco_0", "com_risco_1", "dif_1_menos_0",
                       F.row_number().over(w).cast("int").alias("posicao"))


def tier_trajectory(gold: DataFrame) -> DataFrame:
    return gold.where(F.col("pedra").isNotNull()).groupBy(P, "pedra").agg(
        F.avg("inde").alias("inde_medio"), (100.0 * F.avg("target_risco")).alias("risco_medio"),
        F.count(F.lit(1)).alias("n"),
    )


MULTI_BUCKET_COLUMNS = ["ian", "ida", "ieg", "ips", "ipp", "inde"]


def quantile_buckets_multi(gold: DataFrame, columns=None, key=config.KEY) -> DataFrame:
    """Quartile labels 'Q1'..'Q4' for several indicators in one ranking pass.

    The indicators are unpivoted to ``(key, indicator, value)`` and ranked
    together, grouped by indicator, then pivoted back with a fixed column
    list.  A column with a single distinct value labels every row 'Q1',
    NULLs included.
    """
    columns = columns or MULTI_BUCKET_COLUMNS
    key = list(key)
    long = gold.select(*key, F.explode(F.array(*[
        F.struct(F.lit(c).alias("indicator"), F.col(c).cast("double").alias("value")) for c in columns
    ])).alias("_x")).select(*key, "_x.indicator", "_x.value")
    b = add_buckets(long, "value", key=key, group_cols=["indicator"], bucket_col="_b")
    label = F.when(F.col("_distinct") == 1, F.lit("Q1")).otherwise(
        F.when(F.col("_b").isNotNull(), F.concat(F.lit("Q"), F.col("_b").cast("string"))))
    return b.groupBy(*key).agg(*[
        F.max(F.when(F.col("indicator") == c, label)).alias(f"{c}_q") for c in columns
    ])


def risk_segments(gold: DataFrame, buckets: DataFrame, min_n: int = 40, top: int = 10) -> DataFrame:
    d = gold.join(buckets, list(config.KEY), "inner")
    seg = F.concat(F.lit("IAN_"), F.col("ian_q"), F.lit(" | IDA_"), F.col("ida_q"), F.lit(" | IEG_"), F.col("ieg_q"))
    agg = d.groupBy(seg.alias("segmento")).agg(
        (100.0 * F.avg("target_risco")).alias("risco_medio"), F.avg("inde").alias("inde_medio"),
        F.count(F.lit(1)).alias("n"),
    ).where(F.col("n") >= min_n)
    order = [F.desc("risco_medio"), F.asc("segmento")]
    best = agg.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("posicao"),
                       "segmento", "risco_medio", "inde_medio", "n")


def quantile_buckets(silver: DataFrame, value: str = "ida") -> DataFrame:
    """'<value>_Q<b>' per row; NULL values get NULL."""
    b = add_buckets(silver.select(E, P, value), value, bucket_col="_b")
    return b.select(E, P, value, F.when(F.col("_b").isNotNull(),
                                        F.concat(F.lit(f"{value}_Q"), F.col("_b").cast("string"))).alias("bucket_label"))



QUARTILE_INDICATORS = ["inde", "ian", "ida", "ieg", "iaa", "ips", "ipp", "ipv"]


def approx_indicator_quartiles(silver: DataFrame, indicators=None, accuracy: int = 1000) -> DataFrame:
    """Per year and indicator: exact count and sketch quartiles (rank error <= n / accuracy).

    ``percentile_approx`` keeps a fixed-size summary per group, so this is one
    pass whatever the panel size.
    """
    indicators = indicators or QUARTILE_INDICATORS
    long = silver.select(P, F.explode(F.array(*[
        F.struct(F.lit(i).alias("indicator"), F.col(i).cast("double").alias("v")) for i in indicators
    ])).alias("_x")).select(P, "_x.indicator", "_x.v").where(F.col("v").isNotNull())
    q = long.groupBy(P, "indicator").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return q.select(P, "indicator", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q2"),
                    F.col("_q")[2].alias("q3"))


def ranked_importances(spark, importances, name_col: str = "feature", value_col: str = "importancia",
                       top: int | None = None, rank_col: str = "posicao") -> DataFrame:
    """A fitted model's (name, importance) pairs as a ranked table (largest first, ties by name)."""
    ordered = sorted(importances, key=lambda x: (-x[1], x[0]))
    if top:
        ordered = ordered[:top]
    rows = [(i + 1, n, float(v)) for i, (n, v) in enumerate(ordered)]
    return spark.createDataFrame(rows, f"{rank_col} int, {name_col} string, {value_col} double")
