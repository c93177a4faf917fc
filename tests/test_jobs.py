"""Whole jobs: stream equals batch, merges are idempotent and order-free, models learn."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import rows_of
from panelwise import config
from panelwise.operators import evaluate, models
from panelwise.plans import analysis, ingest
from panelwise.streaming import attendance as stream


def test_stream_equals_batch(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="stream-")
    got = stream.attendance_stream_features(spark, odd_dir, work_dir=work).toPandas()
    want = ingest.attendance_features(spark, odd_dir).toPandas()
    assert rows_of(got, list(want.columns)) == rows_of(want, list(want.columns))


def test_stream_restart_does_not_double_count(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="stream-")
    first = stream.weekly_attendance_stream(spark, odd_dir, work_dir=work).toPandas()
    again = stream.weekly_attendance_stream(spark, odd_dir, work_dir=work).toPandas()
    cols = list(first.columns)
    assert rows_of(first, cols) == rows_of(again, cols)
    assert first["records"].sum() > 0


def test_forest_recovers_planted_signal(spark):
    # Synthetic rows made up for this test: risk rises when ieg is low.
    import random
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        ieg = rnd.uniform(0, 10)
        label = int(ieg + rnd.gauss(0, 1.5) < 5)
        rows.append((f"k{i}", 2022 + i % 2, ieg, rnd.uniform(0, 10), label))
    df = spark.createDataFrame(rows, "ra string, ano_referencia int, ieg double, ida double, target_risco int")
    fitted = models.train_forest(df, ["ieg", "ida"], [], config.ForestParams(num_trees=40))
    scored = fitted.score(df).select(F.col("target_risco").alias("label"), F.col("score_risco").alias("score"))
    assert evaluate.roc_auc(scored).first().roc_auc > 0.85
    imp = dict(fitted.importances())
    assert imp["ieg"] > imp["ida"]


def test_logistic_recovers_planted_sign(spark):
    # Synthetic rows made up for this test.
    import random
    rnd = random.Random(3)
    rows = [(f"k{i}", 2022, x, int(x + rnd.gauss(0, 1) > 5)) for i, x in
            ((i, rnd.uniform(0, 10)) for i in range(300))]
    df = spark.createDataFrame(rows, "ra string, ano_referencia int, ieg double, target_risco int")
    fitted = models.train_logistic(df, ["ieg"], [])
    coef = dict(models.logistic_coefficients(fitted))
    assert coef["ieg"] > 0.5


def test_turning_point_drivers_rank_inde_high(spark, sf001):
    top = analysis.turning_point_drivers(spark, sf001).where("posicao <= 3").collect()
    assert "inde" in {r.feature for r in top}


def test_registration_lag_matches_sql(spark, sf001):
    from compare import assert_same, duck
    from panelwise.plans import operations, operations_sql

    got = operations.registration_lag_audit(spark, sf001).toPandas()
    assert_same(got, duck(sf001, operations_sql.REGISTRATION_LAG_AUDIT_SQL), list(got.columns))


def test_weekly_stream_matches_sql(spark, odd_dir):
    from compare import assert_same, duck
    from panelwise.plans import operations_sql

    got = stream.weekly_attendance_stream(spark, odd_dir, work_dir=tempfile.mkdtemp(prefix="wk-")).toPandas()
    assert_same(got, duck(odd_dir, operations_sql.WEEKLY_ATTENDANCE_SQL), list(got.columns))


def test_approx_distinct_students_within_bound(spark, sf001):
    from panelwise.plans import operations

    from panelwise.operators.attendance import lessons_with_dates
    from panelwise.sources.tables import read_table

    approx = {r.ano_referencia: r for r in operations.approx_distinct_students(spark, sf001).collect()}
    lag = {r.ano_referencia: r.records for r in operations.registration_lag_audit(spark, sf001).collect()}
    assert {y: r.records for y, r in approx.items()} == lag
    # Brute force: exact distinct students per lesson year.
    att = read_table(spark, sf001, "tb_diario_frequencia")
    exact = att.join(lessons_with_dates(read_table(spark, sf001, "tb_diario_aula")), "IdDiarioAula").groupBy(
        "ano_referencia").agg(F.count_distinct("IdAluno").alias("n")).collect()
    for r in exact:
        assert abs(approx[r.ano_referencia].students - r.n) <= 0.05 * r.n


def test_model_jobs_meet_their_guarantees(spark, sf001):
    from panelwise.plans import modelling

    metrics = {r.model: r for r in modelling.train_evaluate_risk_models(spark, sf001).collect()}
    assert set(metrics) == {"logistic", "random_forest"}
    for r in metrics.values():
        for v in (r.accuracy, r.precision, r.recall, r.f1, r.roc_auc, r.pr_auc):
            assert 0.0 <= v <= 1.0
    assert metrics["random_forest"].roc_auc >= 0.70
    scored = modelling.refit_and_score(spark, sf001)
    means = {r.target_risco: r.m for r in scored.where("target_risco IS NOT NULL").groupBy("target_risco").agg(
        F.avg("score_risco").alias("m")).collect()}
    assert means[1] > means[0]
    assert scored.where("score_risco < 0 OR score_risco > 1").count() == 0
    assert scored.select("threshold_modelo").distinct().count() == 1
    top5 = {r.feature for r in modelling.feature_importance(spark, sf001).where("posicao <= 5").collect()}
    assert "ieg" in top5


def test_small_attendance_files_share_a_batch(spark, odd_dir, tmp_path):
    # A batch joins all lessons, so there should not be one for every file; later files still add to the result.
    rows = spark.read.parquet(f"{odd_dir}/tb_diario_frequencia.parquet")
    source, work = str(tmp_path / "rows"), tmp_path / "work"
    rows.where("IdDiarioAula % 2 = 0").repartition(5).write.parquet(source)
    stream.weekly_attendance_stream(spark, odd_dir, str(work), source).collect()
    assert len(list((work / "changes").glob("batch=*"))) == 1
    rows.where("not IdDiarioAula % 2 <=> 0").repartition(4).write.mode("append").parquet(source)
    got = stream.weekly_attendance_stream(spark, odd_dir, str(work), source)
    assert len(list((work / "changes").glob("batch=*"))) == 2
    whole = stream.weekly_attendance_stream(spark, odd_dir, str(tmp_path / "whole"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, whole.select(*got.columns).collect()))
