"""Profiling reports and the analytical questions, as ``(spark, base_dir)`` jobs.

The questions run on the analysis years (2022-2024) of Silver and Gold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise import config
from panelwise.operators import analyses, profile
from panelwise.plans import ingest

FIRST, LAST = config.ANALYSIS_PERIODS


def silver_recent(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.in_periods(ingest.silver(spark, base_dir), FIRST, LAST)


def gold_recent(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.in_periods(ingest.gold(spark, base_dir), FIRST, LAST)


# ------------------------------------------------------------ data quality

def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 25 Silver columns with the largest share of NULLs."""
    return profile.null_profile(ingest.silver(spark, base_dir), config.CANONICAL_COLUMNS, 25)


def key_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key uniqueness of Silver and Gold (2022-2024)."""
    return profile.key_audit({"silver": silver_recent(spark, base_dir), "gold": gold_recent(spark, base_dir)})


def dataset_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row overview of Silver and Gold for 2022-2024."""
    return profile.dataset_overview(silver_recent(spark, base_dir), gold_recent(spark, base_dir))


def phase_decomposition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Phase text of each Silver row split into phase, class and kind."""
    return profile.phase_decomposition(silver_recent(spark, base_dir))


def quality_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per year: rows, raw and standard phase counts, NULL shares."""
    return profile.quality_by_period(silver_recent(spark, base_dir))


def cardinality_reduction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct phase categories before and after standardisation."""
    return profile.cardinality_reduction(silver_recent(spark, base_dir))


def top_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 30 most frequent raw phase values, NULL included."""
    return profile.top_values(silver_recent(spark, base_dir), "fase", 30)


def values_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct raw phase values per year."""
    return profile.values_by_period(silver_recent(spark, base_dir), "fase")


def presence_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Phase categories x year for raw phase, standard phase and kind."""
    s = profile.with_phase(silver_recent(spark, base_dir))
    return profile.presence_crosstab(s, ["fase", "fase_analitica", "tipo_categoria_fase"])


def mapping_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and years behind every phase decomposition result."""
    return profile.mapping_audit(profile.with_phase(silver_recent(spark, base_dir)))


def label_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per year: Silver vs Gold volume, label rate and modelling role."""
    return profile.label_coverage(ingest.silver(spark, base_dir), ingest.gold(spark, base_dir))


def class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label class sizes and shares in the training years."""
    first, last = config.TRAIN_PERIODS
    return profile.class_balance(profile.in_periods(ingest.gold(spark, base_dir), first, last))


def label_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, students and label rate per year and overall."""
    return profile.label_rate(ingest.gold(spark, base_dir))


def feature_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing shares and distinct values of every model feature."""
    from panelwise.plans.modelling import scoring_rows, training_rows
    return profile.feature_audit(
        training_rows(spark, base_dir), scoring_rows(spark, base_dir),
        config.NUMERIC_FEATURES, config.CATEGORICAL_FEATURES,
    )


# ------------------------------------------------------------ the questions

def quantile_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Equal-count quartiles of ida over Silver 2022-2024."""
    return analyses.quantile_buckets(silver_recent(spark, base_dir), "ida")


def quantile_buckets_multi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartile labels of six indicators over Gold 2022-2024."""
    return analyses.quantile_buckets_multi(gold_recent(spark, base_dir))


def band_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Students per adequacy band and year, with shares."""
    return analyses.band_distribution(silver_recent(spark, base_dir)).drop("_order")


def dominant_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most common adequacy band of each year."""
    return analyses.dominant_band(analyses.band_distribution(silver_recent(spark, base_dir)))


def phase_year_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean ida and volume per standard phase and year."""
    return analyses.phase_year_matrix(silver_recent(spark, base_dir))


def min_volume_phases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Phase-year cells of phases with at least ten ida observations."""
    return analyses.min_volume_phases(analyses.phase_year_matrix(silver_recent(spark, base_dir)))


def comparable_phases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Phases with ida data in at least two years."""
    return analyses.comparable_phases(analyses.phase_year_matrix(silver_recent(spark, base_dir)))


def period_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly means of ida and ipv, with the ida change first to last year."""
    return analyses.period_trend(silver_recent(spark, base_dir))


def indicator_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlations among ieg, ida and ipv."""
    return analyses.indicator_correlations(silver_recent(spark, base_dir))


def engagement_linear_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares lines of ida and ipv on ieg."""
    return analyses.engagement_linear_fit(silver_recent(spark, base_dir))


def self_assessment_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Means of iaa, ida and ieg per iaa quartile."""
    return analyses.self_assessment_quartiles(silver_recent(spark, base_dir))


def self_assessment_quartiles_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quartile outcome means in long form."""
    return analyses.self_assessment_quartiles_long(analyses.self_assessment_quartiles(silver_recent(spark, base_dir)))


def psychosocial_quartile_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label rate and mean ida change per ips quartile."""
    return analyses.psychosocial_quartile_outcomes(gold_recent(spark, base_dir))


def band_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean ian and ipp per adequacy band, empty bands kept."""
    return analyses.band_profile(silver_recent(spark, base_dir))


def band_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot statistics of ipp per adequacy band."""
    return analyses.band_box_stats(silver_recent(spark, base_dir))


def profile_combinations(spark: SparkSession, base_dir: str) -> DataFrame:
    """High/low combinations of four indicators ranked by mean inde."""
    return analyses.profile_combinations(silver_recent(spark, base_dir))


def class_contrast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indicator means of students who get worse against those who do not."""
    return analyses.class_contrast(gold_recent(spark, base_dir))


def tier_trajectory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean inde and label rate per year and programme tier."""
    return analyses.tier_trajectory(gold_recent(spark, base_dir))


def risk_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartile segments of ian, ida and ieg ranked by label rate."""
    g = gold_recent(spark, base_dir)
    return analyses.risk_segments(g, analyses.quantile_buckets_multi(g))


def approx_indicator_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles of the main indicators per year (one sketch pass)."""
    return analyses.approx_indicator_quartiles(ingest.silver(spark, base_dir))


def turning_point_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indicators ranked by importance in a regression forest for ipv."""
    from panelwise.operators.models import regression_importance

    rows = silver_recent(spark, base_dir).where(F.col("ipv").isNotNull())
    feats = ["ida", "ieg", "iaa", "ips", "ipp", "ian", "defasagem", "inde"]
    imp = regression_importance(rows, feats, "ipv", num_trees=300, seed=42)
    return analyses.ranked_importances(spark, imp, "feature", "importancia").select(
        "feature", "importancia", "posicao")
