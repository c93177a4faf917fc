"""Reconcile the two sources and enforce the row contract.

Reconciliation keeps, per student-year, the whole row of the higher-priority
source; fields are never merged.  Because "last row per source" and "highest
priority across sources" are both maxima, they collapse into one ordering
``(priority, file position)`` and one partial aggregation: a single shuffle
for the whole reconciled table instead of one per source plus one for the
union.

The row contract is a set of column rules evaluated in one projection; each
row carries the sorted list of fields it breaks.  Valid rows (empty list)
form Silver, the rest the quarantine table, so the two partition the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwise import config
from panelwise.functions.text import blank_to_null, strip
from panelwise.operators.conform import ORDER_COL, keep_last, legacy_rows, sheet_rows

SOURCE_COLUMNS = ["source_system", "source_priority"]


def tag_source(rows: DataFrame, system: str, priority: int) -> DataFrame:
    """Add lineage columns and put the source priority first in the ordering."""
    order = F.struct(
        F.lit(priority).alias("priority"),
        F.col(f"{ORDER_COL}.pos").alias("pos"),
        F.col(f"{ORDER_COL}.source").alias("source"),
        F.col(f"{ORDER_COL}.part").alias("part"),
    )
    return rows.select(
        *[c for c in rows.columns if c != ORDER_COL],
        F.lit(system).alias("source_system"),
        F.lit(priority).cast("int").alias("source_priority"),
        order.alias(ORDER_COL),
    )


def reconcile_rows(sheet: DataFrame, legacy: DataFrame) -> DataFrame:
    """Union of both sources' conformed rows (not de-duplicated) -> one row per key."""
    tagged = tag_source(sheet, *config.SHEET_SOURCE).unionByName(
        tag_source(legacy, *config.LEGACY_SOURCE)
    )
    return keep_last(tagged)


def reconcile_sources(sheets: DataFrame, legacy: DataFrame,
                      sheet_aliases: dict | None = None, legacy_aliases: dict | None = None,
                      corrections: config.Corrections = config.Corrections()) -> DataFrame:
    """Reconciled panel: canonical columns plus ``source_system`` and ``source_priority``."""
    return reconcile_conformed(sheet_rows(sheets, sheet_aliases, corrections.coalesce_aliases), legacy_rows(legacy, legacy_aliases), corrections)


def reconcile_conformed(sheet: DataFrame, old: DataFrame, corrections: config.Corrections = config.Corrections()) -> DataFrame:
    """The reconciled panel of both sources' conformed rows (not de-duplicated)."""
    if not (corrections.drop_empty_periods or corrections.coalesce_fields):
        return reconcile_rows(sheet, old)
    last = keep_last(old)
    if corrections.drop_empty_periods:
        last = last.where(F.coalesce(*[F.col(c).cast("string") for c in last.columns if c not in EMPTY_PERIOD_COLUMNS]).isNotNull())
    return merge_sources(keep_last(sheet), last, corrections.coalesce_fields)


# What the legacy export holds for every student-year, observed or not.
EMPTY_PERIOD_COLUMNS = ["ra", "nome", "ano_referencia", "instituicao_ensino"]


def merge_sources(sheet: DataFrame, legacy: DataFrame, by_field: bool) -> DataFrame:
    """One row per key from de-duplicated sources; the sheets win, whole or ``by_field``."""
    in_sheet = F.col("n._here").isNotNull()
    joined = sheet.withColumn("_here", F.lit(True)).alias("n").join(legacy.alias("o"), list(config.KEY), "full")
    values = [
        F.col(c) if c in config.KEY
        else (F.coalesce(f"n.{c}", f"o.{c}") if by_field else F.when(in_sheet, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}"))).alias(c)
        for c in sheet.columns
    ]
    (new, first), (old, second) = config.SHEET_SOURCE, config.LEGACY_SOURCE
    return joined.select(
        *values, F.when(in_sheet, new).otherwise(old).alias("source_system"),
        F.when(in_sheet, first).otherwise(second).cast("int").alias("source_priority"),
    )


def contract_errors(ranges: dict | None = None, period_range=config.PERIOD_RANGE) -> Column:
    """Sorted array of the fields a row breaks (empty when the row is valid)."""
    ranges = ranges or config.MEASURE_RANGES
    checks = [F.when(F.coalesce(strip(F.col(config.ENTITY)), F.lit("")) == "", F.lit(config.ENTITY))]
    lo, hi = period_range
    p = F.col(config.PERIOD)
    checks.append(F.when(p.isNull() | (p < lo) | (p > hi), F.lit(config.PERIOD)))
    for name, (lo_v, hi_v) in ranges.items():
        c = F.col(name)
        checks.append(F.when(c.isNotNull() & ((c < lo_v) | (c > hi_v) | F.isnan(c)), F.lit(name)))
    return F.array_sort(F.array_compact(F.array(*checks)))


def with_contract(reconciled: DataFrame) -> DataFrame:
    """Adds ``error_fields``: the rules each row breaks."""
    return reconciled.withColumn("error_fields", contract_errors())


def silver_rows(checked: DataFrame) -> DataFrame:
    """Valid rows, projected to the canonical schema with fase/turma cleaned."""
    valid = checked.where(F.size("error_fields") == 0)
    cols = []
    for c in config.CANONICAL_COLUMNS:
        if c in ("fase", "turma"):
            cols.append(blank_to_null(F.col(c)).alias(c))
        elif c == config.ENTITY:
            cols.append(strip(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return valid.select(*cols)


def quarantine_rows(checked: DataFrame) -> DataFrame:
    """Rows breaking at least one rule, with every rule they break."""
    bad = checked.where(F.size("error_fields") > 0)
    return bad.select(
        strip(F.col(config.ENTITY)).alias(config.ENTITY),
        F.col(config.PERIOD),
        F.col("source_system"),
        F.col("error_fields"),
        F.size("error_fields").cast("int").alias("error_count"),
    )


def lineage_counts(checked: DataFrame) -> DataFrame:
    """Reconciled rows per year and source, with valid and invalid totals."""
    return (
        checked.groupBy(config.PERIOD, "source_system")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.size("error_fields") == 0).alias("valid_rows"),
            F.count_if(F.size("error_fields") > 0).alias("invalid_rows"),
        )
    )
