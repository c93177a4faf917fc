"""Edge cases of the operators on small frames built here.

All student keys, names and values below are made up for these tests.
"""

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from panelwise import config
from panelwise.functions.categories import decompose_phase, ian_band, risk_tier
from panelwise.functions.parse import entity_key_from_name, parse_decimal, year_from_text
from panelwise.functions.text import normalize_header
from panelwise.operators import analyses, conform, contract, evaluate, features, labels, triage
from panelwise.operators.conform import period_from_name
from panelwise.operators.ranking import add_buckets, global_rank


def one_col(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_header_normalisation(spark):
    got = one_col(spark, [" Instituição  de Ensino ", "Gênero", "Ativo/ Inativo"]).select(
        normalize_header(F.col("v")).alias("h")).collect()
    assert [r.h for r in got] == ["instituicao de ensino", "genero", "ativo/ inativo"]


def test_period_from_sheet_name(spark):
    assert one_col(spark, ["Turma2023"]).select(period_from_name(F.col("v"))).first()[0] == 2023
    with pytest.raises(Exception):
        one_col(spark, ["Resumo"]).select(period_from_name(F.col("v"))).collect()


def test_decimal_parsing(spark):
    got = one_col(spark, ["7.5", "7,5", "#NULO!", "1D", "", None, " 8 "]).select(
        parse_decimal(F.col("v")).alias("x")).collect()
    assert [r.x for r in got] == [7.5, None, None, None, None, None, 8.0]


def test_entity_key_from_name(spark):
    got = one_col(spark, ["ALUNO-12", "aluno 007", "Aluno12", "Outro", " aluno_5 "]).select(
        entity_key_from_name(F.col("v")).alias("k")).collect()
    assert [r.k for r in got] == ["RA-12", "RA-007", "RA-12", "Outro", "RA-5"]


def test_year_from_date_text(spark):
    got = one_col(spark, ["2021-03-04", "2021-03-04 00:00:00", "04/03/2021", "0000-00-00", "", None,
                          "2021-02-30"]).select(year_from_text(F.col("v")).alias("y")).collect()
    assert [r.y for r in got] == [2021, 2021, None, None, None, None, None]


def _sheet(spark, rows):
    schema = "workbook string, sheet string, row_no long, cells array<struct<header:string,value:string>>"
    return spark.createDataFrame(rows, schema)


def test_leftmost_alias_wins_even_when_null(spark):
    cells = [("RA", "RA-1"), ("INDE 2023", None), ("INDE 23", "7")]
    df = _sheet(spark, [("wb", "BASE 2023", 1, [dict(header=h, value=v) for h, v in cells])])
    row = conform.conform_yearly_sheets(df).first()
    assert row.ra == "RA-1" and row.ano_referencia == 2023 and row.inde is None


def test_last_row_per_key_wins(spark):
    df = _sheet(spark, [
        ("wb", "Base2022", 1, [dict(header="RA", value="RA-1"), dict(header="IDA", value="5")]),
        ("wb", "Base2022", 2, [dict(header="RA", value=" RA-1 "), dict(header="IDA", value="6")]),
        ("wb", "Base2022", 3, [dict(header="RA", value=None), dict(header="IDA", value="6")]),
    ])
    rows = conform.conform_yearly_sheets(df).collect()
    assert len(rows) == 1 and rows[0].ida == 6.0


def _legacy(spark, rows):
    cols = ["ROW_NO", "NOME", "IDA_2021", "IPP_2022"]
    return spark.createDataFrame(rows, ", ".join(f"{c} {'long' if c == 'ROW_NO' else 'string'}" for c in cols))


def test_legacy_row_yields_three_years(spark):
    rows = conform.conform_legacy_wide(_legacy(spark, [(1, "ALUNO-9", "7.5", None)])).orderBy("ano_referencia").collect()
    assert [r.ano_referencia for r in rows] == [2020, 2021, 2022]
    assert [r.ida for r in rows] == [None, 7.5, None]
    assert {r.ra for r in rows} == {"RA-9"}


def test_reconcile_keeps_whole_sheet_row(spark):
    sheets = _sheet(spark, [("wb", "Base2022", 1, [dict(header="RA", value="RA-9"), dict(header="IDA", value="5")])])
    legacy = _legacy(spark, [(1, "ALUNO-9", None, "6")])
    rec = contract.reconcile_sources(sheets, legacy)
    row = rec.where("ano_referencia = 2022").first()
    assert row.source_system == "nova_2022_2024" and row.ipp is None and row.ida == 5.0
    assert rec.count() == 3


def test_contract_bounds_and_all_errors(spark):
    base = {c: None for c in config.CANONICAL_COLUMNS}
    ok = dict(base, ra="RA-1", ano_referencia=2022, inde=10.0, iaa=15.0)
    bad = dict(base, ra="RA-2", ano_referencia=2022, inde=10.01, ano_ingresso=2.0)
    empty = dict(base, ra="", ano_referencia=2019)
    schema = ", ".join(f"{c} {'int' if c == config.PERIOD else 'double' if c in config.NUMERIC_COLUMNS else 'string'}"
                       for c in config.CANONICAL_COLUMNS) + ", source_system string"
    df = spark.createDataFrame([Row(**r, source_system="s") for r in (ok, bad, empty)], schema)
    checked = contract.with_contract(df)
    assert [r.ra for r in contract.silver_rows(checked).collect()] == ["RA-1"]
    q = {r.ra: r for r in contract.quarantine_rows(checked).collect()}
    assert q["RA-2"].error_fields == ["ano_ingresso", "inde"] and q["RA-2"].error_count == 2
    assert q[""].error_fields == ["ano_referencia", "ra"]


def test_attendance_rates(spark):
    students = spark.createDataFrame([(7, "Aluno-7")], "IdAluno long, NomeAluno string")
    lessons = spark.createDataFrame([(1, 1, "2021-05-03")], "IdDiarioAula long, IdTurma long, DataAula string")
    statuses = ["P", " p", "F", "FJ", "J", None]
    att = spark.createDataFrame([(i, 1, 7, s) for i, s in enumerate(statuses)],
                                "IdDiarioFrequencia long, IdDiarioAula long, IdAluno long, StPresencaFalta string")
    row = features.attendance_features(students, lessons, att).first()
    assert (row.ra, row.ano_referencia, row.freq_registros) == ("RA-7", 2021, 6)
    assert row.freq_tx_presenca == pytest.approx(0.4) and row.freq_tx_falta == pytest.approx(0.4)


def test_phase_grades_fan_out_by_history(spark):
    students = spark.createDataFrame([(7, "Aluno-7")], "IdAluno long, NomeAluno string")
    grades = spark.createDataFrame([(1, 7, 30, "8", "2", "10")],
                                   "IdFaseNotaAluno long, IdAluno long, IdTurma long, NotaFase string, Faltas string, QuantAulasDadas string")
    hist = spark.createDataFrame([(1, 7, 30, "2021-02-01"), (2, 7, 30, "2021-08-01"), (3, 7, 30, "2022-02-01")],
                                 "IdAlunoTurmaHistorico long, IdAluno long, IdTurma long, DataOcorrencia string")
    got = {r.ano_referencia: r for r in features.phase_grade_features(students, grades, hist).collect()}
    assert (got[2021].fase_nota_media, got[2021].fase_faltas_total, got[2021].fase_aulas_total) == (8.0, 4.0, 20.0)
    assert (got[2022].fase_nota_media, got[2022].fase_faltas_total, got[2022].fase_aulas_total) == (8.0, 2.0, 10.0)
    grades_null = spark.createDataFrame([(1, 7, 30, "8", None, None)], grades.schema)
    row = features.phase_grade_features(students, grades_null, hist).where("ano_referencia = 2022").first()
    assert row.fase_faltas_total == 0.0


def _panel(spark, rows):
    return spark.createDataFrame(rows, "ra string, ano_referencia int, ida double, ian double, defasagem double")


def test_label_rule_edges(spark):
    df = _panel(spark, [
        ("a", 2021, 7.0, 5.0, 0.0), ("a", 2022, 6.3, 5.0, 0.0),
        ("b", 2021, 5.1, 5.0, 0.0), ("b", 2022, 4.4, 5.0, 0.0),
        ("c", 2021, 8.0, 5.0, -1.0), ("c", 2024, 6.0, 10.0, 0.0),
        ("d", 2021, 5.0, 5.0, 0.0), ("d", 2022, None, None, None), ("d", 2023, 5.0, 5.0, 0.0),
    ])
    got = {(r.ra, r.ano_referencia): r.target_risco for r in labels.deterioration_label(df).collect()}
    assert got == {("a", 2021): 1, ("b", 2021): 0, ("c", 2021): 1, ("d", 2022): 0}


def test_median_fill_interpolates(spark):
    df = spark.createDataFrame([(float(x) if x else None,) for x in [1, 2, 3, 4, None]], "x double")
    med = labels.column_medians(df, ["x"])
    assert med["x"] == 2.5
    assert labels.fill_with(df, med).where("x = 2.5").count() == 1


def test_quantile_buckets_examples(spark):
    def buckets(values):
        df = spark.createDataFrame([(f"k{i}", 2022, v) for i, v in enumerate(values)],
                                   "ra string, ano_referencia int, v double")
        out = add_buckets(df, "v", bucket_col="b").orderBy("ra").collect()
        return [r.b for r in out]

    assert buckets([1.0, 2.0, 3.0, 4.0, 5.0, 6.0]) == [1, 1, 2, 3, 4, 4]
    assert buckets([5.0, 5.0, 5.0, 9.0]) == [1, 1, 2, 2]
    assert buckets([5.0, 5.0, None]) == [1, 1, None]


def test_global_rank_does_not_depend_on_partitions(spark):
    # A third of the rows share one value, as a hot key would.
    rows = [(f"k{i:03d}", 2022, float(i % 7) if i % 3 else 1.0) for i in range(300)]
    df = spark.createDataFrame(rows, "ra string, ano_referencia int, v double")
    a = {(r.ra, r._rank) for r in global_rank(df, ["v", "ra", "ano_referencia"], num_partitions=1).collect()}
    b = {(r.ra, r._rank) for r in global_rank(df.repartition(7), ["v", "ra", "ano_referencia"], num_partitions=8).collect()}
    brute = sorted(rows, key=lambda r: (r[2], r[0]))
    assert a == b == {(r[0], i + 1) for i, r in enumerate(brute)}


def test_phase_decomposition_examples(spark):
    df = one_col(spark, ["1.0", "Fase 01", "4 m", "alfa b", "x?", None])
    got = [tuple(r) for r in df.select(decompose_phase(F.col("v")).alias("d")).select("d.*").collect()]
    assert got[0][1:] == ("FASE 1", None, "FASE_SERIE_CICLO")
    assert got[1][1:] == ("FASE 1", None, "FASE_SERIE_CICLO")
    assert got[2][1:] == ("FASE 4", "4M", "TURMA_MISTURADA_NA_FASE")
    assert got[3][1:] == ("ALFA", None, "AGRUPAMENTO")
    assert got[4][1:] == ("OUTROS/NAO_CLASSIFICADO - X?", None, "OUTROS/NAO_CLASSIFICADO")
    assert got[5] == (None, None, None, "NULO")


def test_ian_bands(spark):
    got = one_col(spark, [4.0, 4.01, 6.0, 6.01, None], "double").select(ian_band(F.col("v")).alias("b")).collect()
    assert [r.b for r in got] == ["Severa", "Moderada", "Moderada", "Adequada", None]


def _scores(spark):
    return spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)], "label int, score double")


def test_curve_metrics_example(spark):
    df = _scores(spark)
    assert evaluate.roc_auc(df).first().roc_auc == pytest.approx(0.75)
    assert evaluate.average_precision(df).first().average_precision == pytest.approx(5 / 6)
    pts = {r.threshold: (r.fpr, r.tpr) for r in evaluate.roc_curve(df).collect()}
    assert pts[0.1] == (1.0, 1.0)


def test_threshold_sweep_and_choice(spark):
    sweep = evaluate.threshold_sweep(_scores(spark))
    f1 = {round(r.threshold, 1): r.f1 for r in sweep.collect()}
    assert f1[0.3] == pytest.approx(0.8) and f1[0.4] == pytest.approx(0.5)
    assert all(f1[t] == pytest.approx(2 / 3) for t in (0.5, 0.6, 0.7))
    choice = evaluate.select_threshold(sweep).first()
    assert choice.threshold == pytest.approx(0.3) and choice.criterio == "recall_minimo"


def test_stratified_split_quota_and_stability(spark):
    rows = [(f"k{i}", 2022, int(i % 3 == 0)) for i in range(41)]
    df = spark.createDataFrame(rows, "ra string, ano_referencia int, target_risco int")
    a = evaluate.stratified_split(df)
    b = evaluate.stratified_split(df.repartition(5))
    sa = {(r.ra, r.side) for r in a.collect()}
    assert sa == {(r.ra, r.side) for r in b.collect()}
    tests = [r for r in a.collect() if r.side == "test"]
    assert sum(1 for r in tests if r.target_risco == 1) == 4   # ceil(14 / 4)
    assert sum(1 for r in tests if r.target_risco == 0) == 7   # ceil(27 / 4)


def test_risk_tiers(spark):
    df = spark.createDataFrame([(0.39, 0.4), (0.40, 0.4), (0.70, 0.4), (0.75, 0.6)], "s double, t double")
    got = [r.x for r in df.select(risk_tier(F.col("s"), F.col("t")).alias("x")).collect()]
    assert got == ["Monitorar", "Atenção", "Prioridade alta", "Atenção"]


def test_factor_readings(spark):
    stats = spark.createDataFrame([(f, 0.1, 7.0, 2.0, 0.0) for f in ("ida", "idade")],
                                  "feature string, importance double, median double, std double, corr_target double")
    scored = spark.createDataFrame([("a", 2022, 4.0, 4.0), ("b", 2022, 7.2, None)],
                                   "ra string, ano_referencia int, ida double, idade double")
    rep = {(r.ra, r.feature): r for r in triage.factor_report(scored, stats, ["ida", "idade"]).collect()}
    assert rep[("a", "ida")].contribuicao_proxy == pytest.approx(0.15)
    assert rep[("a", "ida")].classe == "attention" and rep[("a", "idade")].classe == "positive"
    assert rep[("b", "ida")].classe == "neutral" and rep[("b", "idade")].contribuicao_proxy == 0.0
    top = triage.top_factors(triage.factor_report(scored, stats, ["ida", "idade"])).where("ra = 'a'").collect()
    assert [r.feature for r in top] == ["ida", "idade"] and top[0].atencao_total == 1


def test_correlations_guard_constant_columns(spark):
    df = spark.createDataFrame([(2022, 1.0, 2.0, 5.0), (2022, 2.0, 4.0, 5.0), (2022, 3.0, 7.0, 5.0)],
                               "ano_referencia int, ieg double, ida double, ipv double")
    r = {(x.x, x.y): x.r for x in analyses.indicator_correlations(df).collect()}
    assert r[("ieg", "ipv")] is None and r[("ieg", "ieg")] == 1.0
    assert r[("ieg", "ida")] == pytest.approx(r[("ida", "ieg")])


def test_measure_formatting(spark):
    from panelwise.functions.categories import as_percent, signed

    df = spark.createDataFrame([(0.4, 0.5), (0.1234, -1.25), (1.0, 0.0)], "share double, delta double")
    got = [(r.p, r.s) for r in df.select(as_percent(F.col("share")).alias("p"), signed(F.col("delta")).alias("s")).collect()]
    assert got == [("40.0%", "+0.5"), ("12.3%", "-1.2"), ("100.0%", "0.0")]
