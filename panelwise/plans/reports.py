"""Answers to the analysis questions, published as tables from saved layers."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.plans import analysis, ingest, refresh
from panelwise.operators import labels

REPORTS = [
    analysis.band_distribution, analysis.dominant_band, analysis.phase_year_matrix, analysis.min_volume_phases,
    analysis.period_trend, analysis.comparable_phases, analysis.indicator_correlations, analysis.engagement_linear_fit,
    analysis.self_assessment_quartiles, analysis.self_assessment_quartiles_long, analysis.psychosocial_quartile_outcomes,
    analysis.band_profile, analysis.band_box_stats, analysis.turning_point_drivers, analysis.profile_combinations,
    analysis.class_contrast, analysis.tier_trajectory, analysis.risk_segments,
]


def stored_layers(spark: SparkSession, base_dir: str, layers_dir: str) -> ingest.StoredLayers:
    """Silver and Gold saved under ``layers_dir``; layers that are absent or half written are built first."""
    paths = {name: posixpath.join(layers_dir, name) for name in ("silver", "gold")}
    layers = ingest.StoredLayers(**paths)
    if not refresh.exists(spark, posixpath.join(layers.silver, "_SUCCESS")):
        refresh.publish_silver(spark, base_dir, layers_dir)
    if not refresh.exists(spark, posixpath.join(layers.gold, "_SUCCESS")):
        refresh.write_layer(labels.build_gold(ingest.silver(spark, layers)), layers.gold)
    return layers


def publish_reports(spark: SparkSession, base_dir: str, out_dir: str | None = None, layers_dir: str | None = None) -> DataFrame:
    """Write every report as a table of its own under ``out_dir``; returns their names and row counts.

    A finished report is recorded together with the time its layers were written, so a
    stopped run goes on with the missing ones, and new layers replace all.
    """
    out_dir = out_dir or refresh.default_output(spark, "reports")
    layers = stored_layers(spark, base_dir, layers_dir or posixpath.join(out_dir, "layers"))
    written = "-".join(str(refresh.written_at(spark, posixpath.join(path, "_SUCCESS"))) for path in (layers.silver, layers.gold))
    counts = []
    for report in REPORTS:
        path, done = posixpath.join(out_dir, report.__name__), posixpath.join(out_dir, "finished", written, report.__name__)
        if not refresh.exists(spark, done):
            report(spark, layers).write.mode("overwrite").parquet(path)
            refresh.mark(spark, done)
        counts.append(spark.read.parquet(path).agg(F.lit(report.__name__).alias("relatorio"), F.count("*").alias("linhas")))
    out = counts[0]
    for one in counts[1:]:
        out = out.unionByName(one)
    return out
