"""Relational features per student-year from the operational tables.

Plan shape, chosen for very large attendance tables:

* Every block is first aggregated per **student id** and year, with additive
  partial sums (counts, sums, non-null counts).  Hash aggregation combines
  them map-side, so the catch-all student id that holds a large share of the
  attendance rows is reduced in every task before any shuffle.
* Only then is the small per-id result joined to the key map (id -> ra).  The
  key map may fan an id out to several keys; because the partials are
  additive, summing them again per ``(ra, year)`` gives exactly what joining
  the raw rows would.
* The class-history fan-out (each grade row joins every history row of its
  class, on purpose) is computed from per-side aggregates: a grade block
  matched by ``h`` history rows contributes ``h`` times its sums.  No pair of
  rows is ever materialised.
* ``relational_features`` unions the three blocks' partials and finishes them
  in one aggregation by ``(ra, year)`` instead of two full outer joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise import config
from panelwise.functions.parse import (
    absent_flag,
    entity_key_from_name,
    parse_decimal,
    parse_integral_year,
    present_flag,
    year_from_text,
)

K = list(config.KEY)
YEAR = config.PERIOD


def entity_key_map(students: DataFrame) -> DataFrame:
    """Distinct non-null ``(IdAluno, ra)`` pairs; an id with two names fans out."""
    return (
        students.select("IdAluno", entity_key_from_name(F.col("NomeAluno")).alias(config.ENTITY))
        .where(F.col("IdAluno").isNotNull() & F.col(config.ENTITY).isNotNull())
        .distinct()
    )


def lesson_years(lessons: DataFrame) -> DataFrame:
    """Lessons with a valid date -> ``(IdDiarioAula, year)``."""
    return lessons.select("IdDiarioAula", year_from_text(F.col("DataAula")).alias(YEAR)).where(
        F.col(YEAR).isNotNull()
    )


# ---------------------------------------------------------------- attendance

def attendance_partials(attendance: DataFrame, lessons: DataFrame) -> DataFrame:
    """Per ``(IdAluno, year)``: records, statused records, present and absent counts."""
    rows = attendance.select(
        "IdDiarioAula", "IdAluno", "IdDiarioFrequencia",
        present_flag(F.col("StPresencaFalta")).alias("_p"),
        absent_flag(F.col("StPresencaFalta")).alias("_f"),
    ).where(F.col("IdAluno").isNotNull())
    joined = rows.join(lesson_years(lessons), "IdDiarioAula", "inner")
    return joined.groupBy("IdAluno", YEAR).agg(
        F.count("IdDiarioFrequencia").alias("freq_n"),
        F.count("_p").alias("freq_statused"),
        F.sum("_p").alias("freq_present"),
        F.sum("_f").alias("freq_absent"),
    )


def _finish_attendance(sums: dict) -> list:
    statused = sums["freq_statused"]
    return [
        ("freq_registros", sums["freq_n"].cast("long")),
        ("freq_tx_presenca", F.when(statused > 0, sums["freq_present"] / statused)),
        ("freq_tx_falta", F.when(statused > 0, sums["freq_absent"] / statused)),
    ]


# --------------------------------------------------------------- phase grades

def phase_grade_partials(grades: DataFrame, class_history: DataFrame, dedup_bridge: bool = False) -> DataFrame:
    """Per ``(IdAluno, year)``: grade sums weighted by matching history rows.

    Each grade row counts once per class-history row with the same student
    and class (NULL class ids match each other), in that history row's year.
    With ``dedup_bridge``, repeated history entries of a student, class and year count once.
    """
    g = grades.select(
        "IdAluno", "IdTurma",
        parse_decimal(F.col("NotaFase")).alias("_nota"),
        parse_decimal(F.col("Faltas")).alias("_faltas"),
        parse_decimal(F.col("QuantAulasDadas")).alias("_aulas"),
    ).groupBy("IdAluno", "IdTurma").agg(
        F.sum("_nota").alias("g_nota_sum"),
        F.count("_nota").alias("g_nota_n"),
        F.sum("_faltas").alias("g_faltas_sum"),
        F.sum("_aulas").alias("g_aulas_sum"),
    )
    h = class_history.select(
        "IdAluno", "IdTurma", year_from_text(F.col("DataOcorrencia")).alias(YEAR)
    ).where(F.col(YEAR).isNotNull()).groupBy("IdAluno", "IdTurma", YEAR).agg(
        (F.lit(1).cast("long") if dedup_bridge else F.count(F.lit(1))).alias("h_n")
    )
    cond = (g["IdAluno"] == h["IdAluno"]) & g["IdTurma"].eqNullSafe(h["IdTurma"])
    j = g.join(h, cond, "inner").select(
        g["IdAluno"], h[YEAR], "h_n", "g_nota_sum", "g_nota_n", "g_faltas_sum", "g_aulas_sum"
    )
    return j.groupBy("IdAluno", YEAR).agg(
        F.sum(F.col("g_nota_sum") * F.col("h_n")).alias("fase_nota_sum"),
        F.sum(F.col("g_nota_n") * F.col("h_n")).alias("fase_nota_n"),
        F.sum(F.col("g_faltas_sum") * F.col("h_n")).alias("fase_faltas_sum"),
        F.sum(F.col("g_aulas_sum") * F.col("h_n")).alias("fase_aulas_sum"),
    )


def _finish_phase(sums: dict) -> list:
    n = sums["fase_nota_n"]
    return [
        ("fase_nota_media", F.when(n > 0, sums["fase_nota_sum"] / n)),
        ("fase_faltas_total", F.coalesce(sums["fase_faltas_sum"], F.lit(0.0))),
        ("fase_aulas_total", F.coalesce(sums["fase_aulas_sum"], F.lit(0.0))),
    ]


# ----------------------------------------------------------------- transcript

def transcript_partials(transcript: DataFrame) -> DataFrame:
    """Per ``(IdAluno, year, IdDisciplina)``: sums and counts of grade and absences."""
    t = transcript.select(
        "IdAluno", "IdDisciplina",
        parse_integral_year(F.col("AnoConclusao")).alias(YEAR),
        parse_decimal(F.col("NotaFinal")).alias("_nota"),
        parse_decimal(F.col("QuantidadeFaltasAnual")).alias("_faltas"),
    ).where(F.col(YEAR).isNotNull())
    return t.groupBy("IdAluno", YEAR, "IdDisciplina").agg(
        F.sum("_nota").alias("hist_nota_sum"),
        F.count("_nota").alias("hist_nota_n"),
        F.sum("_faltas").alias("hist_faltas_sum"),
        F.count("_faltas").alias("hist_faltas_n"),
    )


def _finish_transcript(sums: dict) -> list:
    return [
        ("hist_nota_final_media",
         F.when(sums["hist_nota_n"] > 0, sums["hist_nota_sum"] / sums["hist_nota_n"])),
        ("hist_faltas_anual_media",
         F.when(sums["hist_faltas_n"] > 0, sums["hist_faltas_sum"] / sums["hist_faltas_n"])),
        ("hist_disciplinas", sums["hist_disciplinas"].cast("long")),
    ]


# ------------------------------------------------------------------ assembly

_SUM_COLUMNS = {
    "attendance": ["freq_n", "freq_statused", "freq_present", "freq_absent"],
    "phase": ["fase_nota_sum", "fase_nota_n", "fase_faltas_sum", "fase_aulas_sum"],
    "transcript": ["hist_nota_sum", "hist_nota_n", "hist_faltas_sum", "hist_faltas_n"],
}
_FINISH = {"attendance": _finish_attendance, "phase": _finish_phase, "transcript": _finish_transcript}
FEATURE_COLUMNS = [
    "freq_registros", "freq_tx_presenca", "freq_tx_falta",
    "fase_nota_media", "fase_faltas_total", "fase_aulas_total",
    "hist_nota_final_media", "hist_faltas_anual_media", "hist_disciplinas",
]


def finish_blocks(partials: dict[str, DataFrame], key_map: DataFrame) -> DataFrame:
    """Union the blocks' per-id partials, map ids to keys, aggregate once by key."""
    frames = []
    for block, df in partials.items():
        frames.append(df.withColumn("_block", F.lit(block)))
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f, allowMissingColumns=True)
    keyed = union.join(key_map, "IdAluno", "inner")
    aggs = []
    for block, cols in _SUM_COLUMNS.items():
        if block not in partials:
            continue
        aggs.append(F.max(F.col("_block") == block).alias(f"_has_{block}"))
        aggs += [F.sum(c).alias(c) for c in cols]
    if "transcript" in partials:
        aggs.append(F.count_distinct("IdDisciplina").alias("hist_disciplinas"))
    grouped = keyed.groupBy(*K).agg(*aggs)
    out = [F.col(c) for c in K]
    for block in _SUM_COLUMNS:
        if block not in partials:
            continue
        sums = {c: F.col(c) for c in _SUM_COLUMNS[block]}
        if block == "transcript":
            sums["hist_disciplinas"] = F.col("hist_disciplinas")
        # A block absent for a key leaves all its columns NULL, counts included.
        has = F.col(f"_has_{block}")
        out += [F.when(has, expr).alias(name) for name, expr in _FINISH[block](sums)]
    return grouped.select(*out)


def attendance_features(students: DataFrame, lessons: DataFrame, attendance: DataFrame) -> DataFrame:
    """Per ``(ra, year)``: records, share present, share absent."""
    return finish_blocks({"attendance": attendance_partials(attendance, lessons)}, entity_key_map(students))


def phase_grade_features(students: DataFrame, grades: DataFrame, class_history: DataFrame, dedup_bridge: bool = False) -> DataFrame:
    """Per ``(ra, year)``: mean phase grade, total absences, total lessons."""
    return finish_blocks({"phase": phase_grade_partials(grades, class_history, dedup_bridge)}, entity_key_map(students))


def transcript_features(students: DataFrame, transcript: DataFrame) -> DataFrame:
    """Per ``(ra, year)``: mean final grade, mean yearly absences, distinct subjects."""
    return finish_blocks({"transcript": transcript_partials(transcript)}, entity_key_map(students))


def relational_features(students: DataFrame, lessons: DataFrame, attendance: DataFrame,
                        grades: DataFrame, class_history: DataFrame, transcript: DataFrame) -> DataFrame:
    """All three blocks per ``(ra, year)``; a block missing for a key leaves its columns NULL."""
    partials = {
        "attendance": attendance_partials(attendance, lessons),
        "phase": phase_grade_partials(grades, class_history),
        "transcript": transcript_partials(transcript),
    }
    return finish_blocks(partials, entity_key_map(students)).select(*K, *FEATURE_COLUMNS)


def enrich_panel(silver: DataFrame, features: DataFrame) -> DataFrame:
    """Silver left-joined to the features; one output row per Silver row."""
    extra = [c for c in features.columns if c not in K]
    return silver.join(features, K, "left").select(*silver.columns, *extra)
