"""Repeatable fits, saved models and held-out scores."""

import random

import pytest
from pyspark.sql import functions as F

from panelwise import config
from panelwise.operators import evaluate, labels, models
from panelwise.plans import modelling
from panelwise.session import side_by_side

SMALL = config.ForestParams(num_trees=12)


@pytest.fixture(scope="module")
def noisy_rows(spark):
    # Made up for the test: rows with weak signals, where small differences tip a split.
    rnd = random.Random(11)
    rows = []
    for i in range(600):
        ieg, ida, inde = (rnd.choice([None, round(rnd.uniform(0, 10), 1)]) if rnd.random() < 0.1 else rnd.uniform(0, 10) for _ in range(3))
        risk = int((ieg or 5) + rnd.gauss(0, 4) < 5)
        rows.append((f"RA-{i // 2}", 2022 + i % 2, ieg, ida, inde, rnd.choice("ab"), risk))
    return spark.createDataFrame(rows, "ra string, ano_referencia int, ieg double, ida double, inde double, genero string, target_risco int")


def scores(df):
    return sorted(map(tuple, df.select("ra", "ano_referencia", "score_risco").collect()))


def test_fit_does_not_hang_on_partitions(spark, noisy_rows):
    first = models.train_forest(noisy_rows, params=SMALL)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = models.train_forest(noisy_rows.repartition(5, "ida").sortWithinPartitions(F.desc("inde")), params=SMALL)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert scores(first.score(noisy_rows)) == scores(again.score(noisy_rows))
    assert first.importances() == again.importances()


def test_saved_model_scores_alike(spark, noisy_rows, tmp_path):
    model = modelling.RiskModel(models.train_forest(noisy_rows, params=SMALL), 0.4)
    model.save(spark, str(tmp_path / "m"))
    loaded = modelling.RiskModel.load(spark, str(tmp_path / "m"))
    assert loaded.threshold == 0.4 and loaded.forest.importances() == model.forest.importances()
    assert scores(loaded.score(noisy_rows)) == scores(model.score(noisy_rows))


def test_logistic_fit_takes_few_passes(spark, noisy_rows, tmp_path):
    context = spark.sparkContext
    context.setJobGroup("logistic-fit", "")
    try:
        model = models.train_logistic(noisy_rows)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(context.statusTracker().getJobIdsForGroup("logistic-fit")) < 50
    model.save(spark, str(tmp_path / "m"), {"split_seed": 42})
    loaded, meta = models.FittedModel.load(spark, str(tmp_path / "m"))
    assert meta["split_seed"] == 42 and models.logistic_coefficients(loaded) == models.logistic_coefficients(model)
    found = scores(model.score(noisy_rows))
    assert len(found) == 600 and scores(loaded.score(noisy_rows)) == found and all(0 < r[2] < 1 for r in found)
    certain = models.train_logistic(noisy_rows.withColumn("target_risco", F.lit(1)))
    assert {r[2] for r in scores(certain.score(noisy_rows))} == {1.0}


def test_regression_forest_reads_its_rows_once(spark, noisy_rows):
    read = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(v):
        read.add(1)
        return v

    found = models.regression_importance(noisy_rows.select(counted("inde").alias("inde"), "ida", "ieg").where("ieg is not null"), ["inde", "ida"], "ieg", num_trees=3)
    assert sum(share for _, share in found) == pytest.approx(1)
    assert 0 < read.value <= noisy_rows.count()


def test_no_student_is_scored_by_a_forest_that_saw_them(spark, noisy_rows, monkeypatch):
    seen = []
    train = models.train_forest

    def watched(rows, *args, **kwargs):
        seen.append({r["ra"] for r in rows.select("ra").collect()})
        return train(rows, *args, **kwargs)

    monkeypatch.setattr(models, "train_forest", watched)
    out = modelling.cross_fitted_scores(noisy_rows, params=SMALL)
    rows = out.collect()
    assert sorted((r["ra"], r["ano_referencia"]) for r in rows) == sorted((r["ra"], r["ano_referencia"]) for r in noisy_rows.collect())
    for k in range(1, 6):
        mine = {r["ra"] for r in rows if r["fold"] == k}
        assert mine and not mine & seen[k - 1]
        assert len({r["threshold_modelo"] for r in rows if r["fold"] == k}) == 1
        held = out.where(F.col("fold") != k).select(F.col("target_risco").alias("label"), F.col("score_risco").alias("score"))
        assert evaluate.select_threshold(evaluate.threshold_sweep(held)).first()["threshold"] == next(r["threshold_modelo"] for r in rows if r["fold"] == k)
    assert all(r["pred_risco_threshold"] == (r["score_risco"] >= r["threshold_modelo"]) for r in rows)


def test_calibration_bands(spark):
    pairs = [(0.0, 0), (0.3, 1), (0.29999999999999998, 0), (0.7, 1), (0.6999999999999999, 1), (1.0, 1), (0.95, 0)]
    got = {r["faixa"]: r for r in evaluate.calibration(spark.createDataFrame(pairs, "score double, label int")).collect()}
    assert sorted(got) == list(range(10))
    assert {k: r["registros"] for k, r in got.items() if r["registros"]} == {0: 1, 3: 2, 6: 1, 7: 1, 9: 2}
    assert got[9]["taxa_observada"] == 50 and got[9]["diferenca"] == pytest.approx(47.5) and got[1]["score_medio_pct"] is None


def test_split_and_backtest(spark, sf001):
    rows = modelling.training_rows(spark, sf001).groupBy("target_risco").count().collect()
    sides = {r["amostra"]: r for r in modelling.split_summary(spark, sf001).collect()}
    quota = {r["target_risco"]: -(-r["count"] // 4) for r in rows}
    assert sides["teste"]["registros"] == sum(quota.values())
    assert sides["teste"]["taxa_risco"] == pytest.approx(100 * quota[1] / sum(quota.values()))
    assert sides["treino"]["registros"] == sum(r["count"] for r in rows) - sum(quota.values())
    tests = {r["model"]: r for r in modelling.backtest_next_year(spark, sf001).collect()}
    assert set(tests) == {"logistic", "random_forest"}
    assert sum(tests["logistic"][c] for c in ("registros_treino", "registros_teste")) == sum(r["count"] for r in rows)
    assert tests["random_forest"]["roc_auc"] > 0.6


def test_panel_is_scored_in_one_pass(spark):
    """Labelled history and the latest year go through the model together, each with its own tag."""
    kinds = {c: "double" if c in config.NUMERIC_COLUMNS else "string" for c in config.CANONICAL_COLUMNS} | {config.PERIOD: "int"}
    silver = spark.createDataFrame([], ", ".join(f"{c} {kind}" for c, kind in kinds.items()))
    years = spark.createDataFrame([("RA-1", 2022), ("RA-1", 2023), ("RA-1", 2024)], "ra string, ano_referencia int")
    silver = silver.unionByName(years, allowMissingColumns=True)
    seen = []

    class Half:
        def score(self, rows):
            seen.append(rows.count())
            return rows.selectExpr("*", "0.5D AS score_risco", "0.4D AS threshold_modelo", "1 AS pred_risco_threshold", "50D AS score_risco_pct")

    gold = labels.deterioration_label(silver.fillna(5.0)).select(*labels.GOLD_COLUMNS)
    scored = modelling.score_panel(Half(), silver, gold)
    assert seen == [3] and scored.columns == modelling.SCORED_COLUMNS
    assert {(r["ano_referencia"], r["tipo_base_score"]) for r in scored.collect()} == {
        (2022, config.SCORED_HISTORY_TAG), (2023, config.SCORED_HISTORY_TAG), (2024, config.SCORED_APPLICATION_TAG)}


def test_side_by_side_keeps_the_order_of_jobs(spark):
    assert side_by_side(spark, *[lambda k=k: spark.range(k).count() for k in (5, 3, 8)]) == [5, 3, 8]
    with pytest.raises(ZeroDivisionError):
        side_by_side(spark, lambda: 1, lambda: 1 / 0)
