"""History jobs against plain loops over the same tables."""

import datetime
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from panelwise import config
from panelwise.functions.text import normalize_text
from panelwise.operators import attendance, conform, contract, history
from panelwise.plans import history as jobs
from panelwise.plans import ingest, modelling

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


def rows(df, *key):
    out = {tuple(r[k] for k in key): r.asDict() for r in df.collect()}
    assert len(out) == df.count()
    return out


def same(a, b):
    return a == b or isinstance(a, float) and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def assert_equal(got, want):
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert all(same(got[key][c], v) for c, v in row.items()), (key, got[key], row)


@FOLDERS
def test_absence_streaks(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    dates = {r["IdDiarioAula"]: r["lesson_date"] for r in attendance.lessons_with_dates(spark.read.parquet(f"{base}/tb_diario_aula.parquet")).collect()}
    names = defaultdict(set)
    for r in attendance.entity_key_map(spark.read.parquet(f"{base}/tb_aluno.parquet")).collect():
        names[r["IdAluno"]].add(r["ra"])
    seen = defaultdict(set)
    for r in spark.read.parquet(f"{base}/tb_diario_frequencia.parquet").collect():
        for ra in names[r["IdAluno"]]:
            if r["IdDiarioAula"] in dates and r["StPresencaFalta"] is not None:
                seen[ra, dates[r["IdDiarioAula"]]].add(r["StPresencaFalta"].upper().strip())
    years = defaultdict(list)
    for (ra, day), found in sorted(seen.items()):
        if "P" in found or any(s.startswith("F") for s in found):
            years[ra, day.year].append((day, "P" not in found))
    want = {}
    for key, days in years.items():
        best, run = [], []
        for day, missed in days:
            run = [*run, day] if missed else []
            best = run if len(run) > len(best) else best
        want[key] = {"dias": len(days), "dias_falta": sum(m for _, m in days), "maior_sequencia": len(best),
                     "inicio": best[0] if best else None, "fim": best[-1] if best else None}
    assert want and max(r["maior_sequencia"] for r in want.values()) > 1
    assert_equal(rows(jobs.absence_streaks(spark, base), "ra", "ano_referencia"), want)


def test_streak_of_a_small_example(spark):
    # Made up for the test: missed, other, missed, present, missed; the last day twice.
    lessons = spark.createDataFrame([(i, f"2023-03-0{i}") for i in range(1, 6)], "IdDiarioAula long, DataAula string")
    records = [(1, "F"), (2, "J"), (3, " fj"), (4, "p "), (5, "F"), (5, "F"), (5, None)]
    att = spark.createDataFrame([(i, 7, s) for i, s in records], "IdDiarioAula long, IdAluno long, StPresencaFalta string")
    students = spark.createDataFrame([(7, "Aluno-7")], "IdAluno long, NomeAluno string")
    assert [tuple(r) for r in attendance.absence_streaks(students, lessons, att).collect()] == [
        ("RA-7", 2023, 4, 3, 2, datetime.date(2023, 3, 1), datetime.date(2023, 3, 3))]


def test_streaks_of_whole_years_in_small_tasks(spark):
    # Every day of a leap year, missed from day 61 to the end, and the first day of the next.
    days = [datetime.date(2024, 1, 1) + datetime.timedelta(d) for d in range(367)]
    students = spark.createDataFrame([(7, "Aluno-7")], "IdAluno long, NomeAluno string")
    lessons = spark.createDataFrame([(i, str(d)) for i, d in enumerate(days)], "IdDiarioAula long, DataAula string")
    att = spark.createDataFrame([(i, 7, "P" if i < 60 else "F") for i in range(367)], "IdDiarioAula long, IdAluno long, StPresencaFalta string")
    found = attendance.absence_streaks(students, lessons, att, task_rows=50)
    assert sorted(tuple(r)[1:] for r in found.collect()) == [
        (2024, 366, 306, 306, days[60], days[365]), (2025, 1, 1, 1, days[366], days[366])]


@FOLDERS
def test_student_flow(spark, data_dir, folder):
    years = defaultdict(set)
    for r in ingest.reconcile_sources(spark, f"{data_dir}/{folder}").collect():
        if r["ra"] and any(r[c] is not None for c in history.OBSERVED_MEASURES):
            years[r["ra"]].add(r["ano_referencia"])
    latest, want = max(map(max, years.values())), {}
    for y in set().union(*years.values()):
        here = [s for s in years.values() if y in s]
        left = [s for s in here if y + 1 not in s]
        want[y,] = {
            "alunos": len(here), "permanecem": sum(y - 1 in s for s in here), "novos": sum(min(s) == y for s in here),
            "retornam": sum(y - 1 not in s and min(s) < y for s in here),
            "saem": len(left) if y < latest else None, "voltam": sum(max(s) > y for s in left) if y < latest else None,
        }
    assert_equal(rows(jobs.student_flow(spark, f"{data_dir}/{folder}"), "ano_referencia"), want)


@FOLDERS
def test_source_disagreement(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    fields = [c for c in config.CANONICAL_COLUMNS if c not in config.KEY]
    plain = [normalize_text(F.col(c)).alias(c) if c not in config.NUMERIC_COLUMNS else F.col(c) for c in fields]
    new, old = (rows(job(spark, base).select(*config.KEY, *plain), *config.KEY) for job in (ingest.conform_yearly_sheets, ingest.conform_legacy_wide))
    want = {}
    for year in {k[1] for k in new.keys() & old.keys()}:
        pairs = [(new[k], old[k]) for k in new.keys() & old.keys() if k[1] == year]
        for c in fields:
            both = [(a[c], b[c]) for a, b in pairs if a[c] is not None and b[c] is not None]
            gaps = [abs(a - b) for a, b in both] if c in config.NUMERIC_COLUMNS else []
            agree = sum(g <= 0.01 for g in gaps) if gaps else sum(a == b for a, b in both)
            want[year, c] = {
                "iguais": agree, "diferentes": len(both) - agree, "so_nova": sum(a[c] is not None and b[c] is None for a, b in pairs),
                "so_antiga": sum(a[c] is None and b[c] is not None for a, b in pairs), "ambos_nulos": sum(a[c] is None and b[c] is None for a, b in pairs),
                "diferenca_media": sum(gaps) / len(gaps) if gaps else None,
            }
    assert_equal(rows(jobs.source_disagreement(spark, base), "ano_referencia", "campo"), want)


def plain_drift(old, new):
    if not old or not new:
        return None
    if isinstance(old[0], str):
        a, b = Counter(old), Counter(new)
        return sum(abs(a[c] / len(old) - b[c] / len(new)) for c in {*a, *b}) / 2
    return max(abs(sum(v <= x for v in old) / len(old) - sum(v <= x for v in new) / len(new)) for x in {*old, *new})


def test_drift_of_small_columns(spark):
    # Made up for the test: ties, an empty side, a new category.
    old = [(1.0, 1.0, None, "a"), (2.0, 1.0, None, "a"), (None, 3.0, None, "b"), (2.0, 1.0, None, None)]
    new = [(2.0, 1.0, 4.0, "a"), (3.0, 3.0, 5.0, "A")]
    schema = "x double, y double, z double, c string"
    got = rows(history.feature_drift(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema), ["x", "y", "z"], ["c"]), "feature")
    for i, c in enumerate("xyzc"):
        want = plain_drift(*([r[i] for r in side if r[i] is not None] for side in (old, new)))
        assert same(got[c,]["distancia"], want) or got[c,]["distancia"] == want is None
    assert got["c",]["categorias_novas"] == 1 and got["x",]["categorias_novas"] is None


@FOLDERS
def test_feature_drift(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    silver = rows(modelling.with_standard_phase(ingest.silver(spark, base)), *config.KEY)
    labelled = {tuple(r) for r in ingest.gold(spark, base).select(*config.KEY).collect()}
    old = [r for k, r in silver.items() if k in labelled and k[1] in (2022, 2023)]
    new = [r for k, r in silver.items() if k[1] == 2024]
    want = {}
    for c in config.NUMERIC_FEATURES[1:] + config.CATEGORICAL_FEATURES:
        sides = [[r[c] for r in side if r[c] is not None] for side in (old, new)]
        text = c in config.CATEGORICAL_FEATURES
        want[c,] = {"tipo": "categorica" if text else "numerica", "distancia": plain_drift(*sides), "categorias_novas": len(set(sides[1]) - set(sides[0])) if text else None}
    assert_equal(rows(jobs.feature_drift(spark, base), "feature"), want)


def test_class_history_counts_once(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    got = rows(jobs.class_history_inflation(spark, base), "ano_referencia")
    given = ingest.phase_grade_features(spark, base).groupBy("ano_referencia").agg(F.count("*").alias("alunos"), F.sum("fase_faltas_total").alias("faltas_total"))
    assert_equal(got, rows(given, "ano_referencia"))
    assert all(r["faltas_corrigidas"] <= r["faltas_total"] and r["aulas_corrigidas"] <= r["aulas_total"] for r in got.values())
    assert any(r["alunos_afetados"] for r in got.values())


@FOLDERS
def test_corrections(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    got = rows(jobs.correction_impact(spark, base), "correcao", "ano_referencia")
    silver = rows(ingest.silver(spark, base), *config.KEY)
    gold = {k: r["target_risco"] for k, r in rows(ingest.gold(spark, base), *config.KEY).items()}
    falling = defaultdict(dict)  # the label with the next calendar year only, and with a falling ian
    for (ra, year), r in silver.items():
        later = [silver[k] for k in sorted(k for k in ((ra, y) for y in range(year + 1, 2036)) if k in silver)][:1]
        for name, after in (("ian_queda", later), ("max_gap", [s for s in later if s["ano_referencia"] == year + 1])):
            change = {c: after[0][c] - r[c] if after and None not in (after[0][c], r[c]) else 0 for c in ("ida", "ian", "defasagem")}
            if after and any(after[0][c] is not None for c in change):
                ian = -change["ian"] if name == "ian_queda" else change["ian"]
                falling[name][ra, year] = int(change["ida"] <= -0.7 or ian >= 0.7 or change["defasagem"] > 0)
    for year in {k[1] for k in silver}:
        plain = {k: v for k, v in gold.items() if k[1] == year}
        row = got["nenhuma", year]
        assert row["registros_silver"] == sum(k[1] == year for k in silver) and row["registros_gold"] == len(plain) and row["rotulos_alterados"] == 0
        assert row["valores"] == sum(v is not None for k, r in silver.items() if k[1] == year for v in r.values())
        for name in ("ian_queda", "max_gap"):
            mine = {k: v for k, v in falling[name].items() if k[1] == year}
            found = got[name, year]
            assert (found["registros_silver"], found["valores"]) == (row["registros_silver"], row["valores"])
            assert found["registros_gold"] == len(mine) and found["rotulos_alterados"] == sum(v != plain[k] for k, v in mine.items() if k in plain)
    assert {k[0] for k in got} == set(jobs.CORRECTIONS)
    old = rows(ingest.conform_legacy_wide(spark, base), *config.KEY)
    empty = {k for k, r in old.items() if all(v is None for c, v in r.items() if c not in ("ra", "nome", "ano_referencia", "instituicao_ensino"))}
    sheets = rows(ingest.conform_yearly_sheets(spark, base), *config.KEY)
    for year in {k[1] for k in silver}:
        gone = sum(k in silver and k not in sheets for k in empty if k[1] == year)
        left = got.get(("drop_empty_periods", year), {"registros_silver": 0})
        assert left["registros_silver"] == sum(k[1] == year for k in silver) - gone
    merged = rows(ingest.reconciled(spark, base, config.Corrections(coalesce_fields=True)), *config.KEY)
    for k in sheets.keys() | old.keys():
        first, second = sheets.get(k) or old[k], old.get(k, {})
        assert all(merged[k][c] == (v if v is not None else second.get(c)) for c, v in first.items())


def test_leftmost_cell_with_a_value(spark):
    # A made-up row: the first index cell cannot be read as a number, the second can.
    cells = [("RA", "RA-1"), ("INDE 2023", "#NULO!"), ("INDE 23", "7.5"), ("INDE 23", "8")]
    sheets = spark.createDataFrame([("b", "BASE 2023", 1, cells)], "workbook string, sheet string, row_no long, cells array<struct<header:string,value:string>>")
    assert conform.sheet_rows(sheets).first()["inde"] is None
    assert conform.sheet_rows(sheets, coalesce_aliases=True).first()["inde"] == 7.5


def test_corrections_share_parsed_sources(spark, data_dir, monkeypatch):
    parsed = []
    for name in ("sheet_rows", "legacy_rows"):
        parse = getattr(conform, name)
        for module in (conform, contract):
            monkeypatch.setattr(module, name, lambda *a, name=name, parse=parse: parsed.append(name) or parse(*a))
    jobs.correction_impact(spark, f"{data_dir}/sf0.001")
    assert sorted(parsed) == ["legacy_rows", "sheet_rows", "sheet_rows"]
