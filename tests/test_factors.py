"""Factor cards, published triage and reports from saved layers."""

import random

import pytest
from pyspark.sql import functions as F

from compare import rows_of
from panelwise import config
from panelwise.functions.categories import one_decimal
from panelwise.operators import triage
from panelwise.plans import analysis, factors, ingest, modelling, reports


def test_one_decimal_rounds_the_exact_value(spark):
    rnd = random.Random(5)
    values = [0.25, 0.75, 0.35, 0.45, -0.04, -0.0, 0.0, 9.95, 2.675, 1e6 + 0.05, None]
    values += [k / 20 for k in range(400)] + [rnd.uniform(-12, 12) for _ in range(500)] + [round(rnd.uniform(0, 10), 2) for _ in range(500)]
    got = spark.createDataFrame([(v,) for v in values], "v double").select("v", one_decimal(F.col("v")).alias("t"), one_decimal(F.col("v"), True).alias("s")).collect()
    for r in got:
        assert (r["t"], r["s"]) == ((None, None) if r["v"] is None else (f"{r['v']:.1f}", f"{r['v']:+.1f}"))


@pytest.fixture(scope="module")
def store(spark, data_dir, tmp_path_factory):
    """A scored table and its model, from a small forest."""
    small = config.ForestParams(num_trees=20)
    with pytest.MonkeyPatch.context() as m:
        m.setattr(config, "ForestParams", lambda: small)
        folder = str(tmp_path_factory.mktemp("scores"))
        modelling.published_scores(spark, f"{data_dir}/sf0.01", folder)
    return folder


def test_cards_and_triage_from_saved_scores(spark, data_dir, store, tmp_path, monkeypatch):
    # The saved table and model are enough: no raw table is read and nothing fitted.
    out = str(tmp_path / "triage")
    rows = factors.publish_triage(spark, "/nowhere", out, store).collect()
    scored, model = factors.stored_scores(spark, "/nowhere", store)
    report = factors.model_factors(scored, model)
    cards = {}
    for r in triage.factor_cards(report).collect():
        cards.setdefault((r["ra"], r["ano_referencia"]), []).append(r)
    importances = dict(model.forest.importances())
    order = config.FACTOR_CLASS_ORDER
    facts = {}
    for r in report.collect():
        assert r["importancia_global"] == importances[r["feature"]]
        facts.setdefault((r["ra"], r["ano_referencia"]), []).append((order[r["classe"]], -r["contribuicao_proxy"], r["feature"]))
    assert len(rows) == scored.count() == len(cards)
    for r in rows:
        key = r["ra"], r["ano_referencia"]
        want = [f for _, _, f in sorted(facts[key])]
        assert [c["feature"] for c in sorted(cards[key], key=lambda c: c["posicao"])] == want and r["fatores"] == want[:6] and len(want) == 12
        assert {c["atencao_total"] for c in cards[key]} == {r["atencao_total"]} == {sum(o == 0 for o, _, _ in facts[key])}
    for year in {r["ano_referencia"] for r in rows}:
        mine = sorted((r for r in rows if r["ano_referencia"] == year), key=lambda r: r["posicao"])
        assert [r["posicao"] for r in mine] == list(range(1, len(mine) + 1))
        assert mine == sorted(mine, key=lambda r: (-r["score_risco"], r["ra"]))
    assert spark.read.parquet(f"{out}/years").count() == len({r["ano_referencia"] for r in rows})


def test_new_delivery_is_scored_with_the_saved_model(spark, data_dir, store, tmp_path, monkeypatch):
    monkeypatch.setattr(modelling, "fit_risk_model", None)
    out = factors.score_new_delivery(spark, f"{data_dir}/sf0.01", str(tmp_path / "new"), store)
    rows = out.collect()
    panel = spark.read.parquet(str(tmp_path / "new/panel/silver")).where("ano_referencia between 2022 and 2024")
    assert len(rows) == panel.count() > 0
    assert {r["threshold_modelo"] for r in rows} == {factors.stored_scores(spark, "", store)[1].threshold}
    assert all(0 <= r["score_risco"] <= 1 and r["pred_risco_threshold"] == (r["score_risco"] >= r["threshold_modelo"]) for r in rows)
    assert any(r["target_risco"] == 1 for r in rows) and all(r["target_risco"] is None for r in rows if r["ano_referencia"] == 2024)


def test_reports_resume_and_read_saved_layers(spark, data_dir, tmp_path, monkeypatch):
    base, out, layers = f"{data_dir}/odd", str(tmp_path / "out"), str(tmp_path / "layers")
    ran = []

    def watched(report, stop=False):
        def run(spark, source):
            if stop:
                raise RuntimeError("stopped")
            ran.append(report.__name__)
            return report(spark, source)

        run.__name__ = report.__name__
        return run

    chosen = [analysis.band_distribution, analysis.dominant_band, analysis.class_contrast]
    monkeypatch.setattr(reports, "REPORTS", [watched(r, r is chosen[2]) for r in chosen])
    with pytest.raises(RuntimeError, match="stopped"):
        reports.publish_reports(spark, base, out, layers)
    monkeypatch.setattr(reports, "REPORTS", [watched(r) for r in chosen])
    counts = {r["relatorio"]: r["linhas"] for r in reports.publish_reports(spark, "/nowhere", out, layers).collect()}
    assert ran == [r.__name__ for r in chosen]
    for report in chosen:
        want = report(spark, base).toPandas()
        assert counts[report.__name__] == len(want)
        assert rows_of(spark.read.parquet(f"{out}/{report.__name__}").toPandas(), list(want.columns)) == rows_of(want, list(want.columns))
    assert ingest.silver(spark, ingest.StoredLayers(f"{layers}/silver", f"{layers}/gold")).count() > 0
