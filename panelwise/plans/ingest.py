"""Raw tables -> reconciled -> Silver (+ quarantine) -> enriched -> Gold.

Each public function takes ``(spark, base_dir)`` and returns a DataFrame, so
every layer can be produced on its own; ``plans.refresh`` chains them and
writes the layers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from panelwise import config
from panelwise.operators import contract, conform, features, labels
from panelwise.sources.tables import RawTables


def _tables(spark: SparkSession, base_dir: str, locate: bool = False) -> RawTables:
    return RawTables(spark, base_dir, locate=locate,
                     names=config.OPERATIONAL_TABLES if locate else None)


def conform_yearly_sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly sheet rows as canonical student-year rows (2022-2024), last row per key."""
    t = _tables(spark, base_dir)
    return conform.conform_yearly_sheets(t[config.SHEETS_TABLE])


def conform_legacy_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legacy wide export reshaped to canonical rows for 2020, 2021 and 2022."""
    t = _tables(spark, base_dir)
    return conform.conform_legacy_wide(t[config.LEGACY_TABLE])


def reconciled(spark: SparkSession, base_dir: str, corrections: config.Corrections = config.Corrections()) -> DataFrame:
    t = _tables(spark, base_dir)
    return contract.reconcile_sources(t[config.SHEETS_TABLE], t[config.LEGACY_TABLE], corrections=corrections)


def reconcile_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per student-year, the whole row of the higher-priority source, with lineage."""
    return reconciled(spark, base_dir)


def checked(spark: SparkSession, base_dir: str, corrections: config.Corrections = config.Corrections()) -> DataFrame:
    """Reconciled rows with the list of contract rules each one breaks."""
    return contract.with_contract(reconciled(spark, base_dir, corrections))


@dataclass(frozen=True)
class StoredLayers:
    """Saved Silver and Gold tables; reports take it in place of a folder of raw tables."""

    silver: str
    gold: str


def silver(spark: SparkSession, source: str | StoredLayers, corrections: config.Corrections = config.Corrections()) -> DataFrame:
    if isinstance(source, StoredLayers):
        return spark.read.parquet(source.silver).select(*config.CANONICAL_COLUMNS)
    return contract.silver_rows(checked(spark, source, corrections))


def build_silver_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver: reconciled rows that pass the row contract, 26 canonical columns."""
    return silver(spark, base_dir)


def quarantine_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reconciled rows that break the contract, with every field they break."""
    return contract.quarantine_rows(checked(spark, base_dir))


def lineage_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reconciled rows per year and source, split into valid and invalid."""
    return contract.lineage_counts(checked(spark, base_dir))


def attendance_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per student-year attendance records and present/absent shares."""
    t = _tables(spark, base_dir)
    return features.attendance_features(
        t[config.STUDENTS_TABLE], t[config.LESSONS_TABLE], t[config.ATTENDANCE_TABLE]
    )


def phase_grade_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per student-year phase grade mean and absence/lesson totals via class history."""
    t = _tables(spark, base_dir)
    return features.phase_grade_features(
        t[config.STUDENTS_TABLE], t[config.PHASE_GRADES_TABLE], t[config.CLASS_HISTORY_TABLE]
    )


def transcript_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per student-year transcript grade and absence means and distinct subjects."""
    t = _tables(spark, base_dir)
    return features.transcript_features(t[config.STUDENTS_TABLE], t[config.TRANSCRIPT_TABLE])


def relational_features_of(t: RawTables) -> DataFrame:
    return features.relational_features(
        t[config.STUDENTS_TABLE], t[config.LESSONS_TABLE], t[config.ATTENDANCE_TABLE],
        t[config.PHASE_GRADES_TABLE], t[config.CLASS_HISTORY_TABLE], t[config.TRANSCRIPT_TABLE],
    )


def relational_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """All relational feature blocks per student-year; tables located by name."""
    return relational_features_of(_tables(spark, base_dir, locate=True))


def enrich_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver with the relational features attached; row count unchanged."""
    return features.enrich_panel(silver(spark, base_dir), relational_features(spark, base_dir))


def gold(spark: SparkSession, source: str | StoredLayers, exact_medians: bool = True,
         corrections: config.Corrections = config.Corrections()) -> DataFrame:
    if isinstance(source, StoredLayers):
        return spark.read.parquet(source.gold).select(*labels.GOLD_COLUMNS)
    return labels.build_gold(silver(spark, source, corrections), corrections.label_rule(), exact_medians)


def build_gold_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gold: Silver labelled by next-observation deterioration, then median-filled."""
    return gold(spark, base_dir)


def approx_median_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gold with approximate (one-pass sketch) medians in the fill step."""
    return gold(spark, base_dir, exact_medians=False)
