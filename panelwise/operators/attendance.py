"""Attendance over the largest table: entry lag, distinct students, and runs of missed days."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise import config
from panelwise.functions.parse import date_from_text, normalized_status
from panelwise.operators.features import entity_key_map

P = config.PERIOD
TASK_ROWS = 2_000_000
WORDS = 6  # of 64 days each


def utc_date(ts):
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def lessons_with_dates(lessons: DataFrame) -> DataFrame:
    """Lessons with a valid date -> ``(IdDiarioAula, lesson_date, year)``."""
    d = date_from_text(F.col("DataAula"))
    return lessons.select("IdDiarioAula", d.alias("lesson_date"), F.year(d).alias(P)).where(
        F.col("lesson_date").isNotNull())


def registration_lag_audit(attendance: DataFrame, lessons: DataFrame, late_days: int = 30) -> DataFrame:
    """Per lesson year: records, records entered more than ``late_days`` late,
    records entered in a later calendar year, and the largest lag in days."""
    rec = attendance.select("IdDiarioAula", "DataRegistro")
    j = rec.join(lessons_with_dates(lessons), "IdDiarioAula", "inner")
    reg_date = utc_date(F.col("DataRegistro"))
    lag = F.datediff(reg_date, F.col("lesson_date"))
    return j.groupBy(P).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(lag > late_days).alias("late_records"),
        F.count_if(F.year(reg_date) > F.col(P)).alias("next_year_records"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )


def approx_distinct_students(attendance: DataFrame, lessons: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per lesson year: exact record count and a HyperLogLog++ estimate of distinct students."""
    j = attendance.select("IdDiarioAula", "IdAluno").join(lessons_with_dates(lessons), "IdDiarioAula", "inner")
    return j.groupBy(P).agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("IdAluno", rsd).alias("students"),
    )


def _longest_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a student-year's days and find its longest run of missed ones, for a batch of them at a time."""
    for batch in batches:
        attended, absent = (
            np.unpackbits(np.stack([batch.column(f"{kind}{k}").to_numpy() for k in range(WORDS)], axis=1).astype("<i8").view(np.uint8), axis=1, bitorder="little").astype(bool)
            for kind in ("attended", "absent"))
        missed = absent & ~attended
        run, start, most, first, last = np.zeros((5, batch.num_rows), np.int64)
        for day in range(366):
            run[attended[:, day]] = 0
            run += missed[:, day]
            start[missed[:, day] & (run == 1)] = day
            longer = run > most  # of equal runs the earliest stays
            most[longer], first[longer], last[longer] = run[longer], start[longer], day
        new_year = (batch.column(P).to_numpy() - 1970).astype("datetime64[Y]").astype("datetime64[D]")
        yield pa.RecordBatch.from_arrays([
            batch.column(config.ENTITY), batch.column(P), pa.array((attended | missed).sum(axis=1)), pa.array(missed.sum(axis=1)), pa.array(most),
            pa.array(new_year + first, mask=most == 0), pa.array(new_year + last, mask=most == 0),
        ], [config.ENTITY, P, "dias", "dias_falta", "maior_sequencia", "inicio", "fim"])


def absence_streaks(students: DataFrame, lessons: DataFrame, attendance: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """Per student-year: lesson days, missed days and the longest run of missed days in a row.

    A day is attended if any of its records says so, missed if none does and any
    says absent; other days neither count nor break a run.  Of equal runs the
    earliest counts.  A year's days are bits of a few numbers, so that a task holds a
    row for each student-year and not for each day.
    """
    status = normalized_status(F.col("StPresencaFalta"))
    records = attendance.where(F.col("IdAluno").isNotNull()).select(
        "IdDiarioAula", "IdAluno", (status == "P").alias("attended"), status.startswith("F").alias("absent")).where("attended or absent")
    parts = math.ceil(attendance.count() / task_rows)
    if parts > 1:  # as many tasks as the table needs, whatever the session's setting
        records = records.repartition(parts, "IdDiarioAula")
    day = F.dayofyear("lesson_date") - 1
    dated = records.join(lessons_with_dates(lessons), "IdDiarioAula").select(
        "IdAluno", P, "attended", "absent", F.shiftright(day, 6).alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), day.bitwiseAND(63)).alias("bit"))
    names = [(kind, k) for kind in ("attended", "absent") for k in range(WORDS)]
    years = dated.groupBy("IdAluno", P).agg(*[
        F.bit_or(F.when(F.col(kind) & (F.col("word") == k), F.col("bit")).otherwise(0)).alias(f"{kind}{k}") for kind, k in names])
    keyed = years.join(entity_key_map(students), "IdAluno").groupBy(config.ENTITY, P).agg(*[F.bit_or(f"{kind}{k}").alias(f"{kind}{k}") for kind, k in names])
    return keyed.mapInArrow(_longest_runs, f"{config.ENTITY} string, {P} int, dias long, dias_falta long, maior_sequencia long, inicio date, fim date")
