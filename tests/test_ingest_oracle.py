"""Ingest jobs against their reference SQL, on a scale folder and on the odd-rows copy."""

import pytest

from compare import assert_same, duck
from panelwise.plans import ingest, ingest_sql

CASES = [
    (ingest.conform_yearly_sheets, ingest_sql.CONFORM_YEARLY_SHEETS_SQL),
    (ingest.conform_legacy_wide, ingest_sql.CONFORM_LEGACY_WIDE_SQL),
    (ingest.reconcile_sources, ingest_sql.RECONCILE_SOURCES_SQL),
    (ingest.build_silver_panel, ingest_sql.SILVER_PANEL_SQL),
    (ingest.quarantine_rows, ingest_sql.QUARANTINE_ROWS_SQL),
    (ingest.lineage_counts, ingest_sql.LINEAGE_COUNTS_SQL),
    (ingest.attendance_features, ingest_sql.ATTENDANCE_FEATURES_SQL),
    (ingest.phase_grade_features, ingest_sql.PHASE_GRADE_FEATURES_SQL),
    (ingest.transcript_features, ingest_sql.TRANSCRIPT_FEATURES_SQL),
    (ingest.relational_features, ingest_sql.RELATIONAL_FEATURES_SQL),
    (ingest.enrich_panel, ingest_sql.ENRICHED_PANEL_SQL),
    (ingest.build_gold_panel, ingest_sql.GOLD_PANEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, folder, job, sql):
    base = f"{data_dir}/{folder}"
    got = job(spark, base).toPandas()
    want = duck(base, sql)
    assert_same(got, want, list(got.columns))
