"""Operational audits of the attendance tables, as ``(spark, base_dir)`` jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelwise import config
from panelwise.operators import attendance
from panelwise.sources.tables import RawTables


def registration_lag_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late attendance records are entered, per lesson year."""
    t = RawTables(spark, base_dir)
    return attendance.registration_lag_audit(t[config.ATTENDANCE_TABLE], t[config.LESSONS_TABLE])


def approx_distinct_students(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records and approximate distinct students per lesson year."""
    t = RawTables(spark, base_dir)
    return attendance.approx_distinct_students(t[config.ATTENDANCE_TABLE], t[config.LESSONS_TABLE])
