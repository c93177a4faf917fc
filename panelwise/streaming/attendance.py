"""Attendance features maintained while attendance records stream in.

The attendance table is read with Structured Streaming's file source, in batches of
about ``BATCH_BYTES``, however many files that takes: a batch joins all lessons, so
batches of a file each would read the lessons once a file.  Lessons are parsed once and
joined by a shuffle, never sent through the driver.  The
streaming aggregation keeps **additive partial sums** per ``(IdAluno, year)``
(or per lesson week) in its state store, so records may arrive in any order
and any batch size, and late records still update the right year or week.
No watermark is set on purpose: nothing may be dropped as late, and the
state is bounded by students x years (or by weeks), not by records.

Each micro-batch's changed groups are written by ``foreachBatch`` into a
folder named by batch id (overwritten on retry), so a restart from the
checkpoint neither loses nor double-counts records.  The current result is
the latest version of every group, finished exactly as the batch job does.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise import config
from panelwise.functions.parse import absent_flag, normalized_status, present_flag
from panelwise.operators import features
from panelwise.operators.attendance import lessons_with_dates
from panelwise.sources.tables import RawTables, table_path
from panelwise.session import checkpoint_dir, materialize

P = config.PERIOD
BATCH_BYTES = 1 << 30


def attendance_stream(spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The attendance table as a stream of new files: a folder of Parquet files,
    or a single Parquet file (then its folder, filtered to that file name)."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    if _is_file(spark, path):
        folder, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def _static(lessons: DataFrame) -> DataFrame:
    """Lessons as every batch joins them."""
    return materialize(lessons).hint("merge")


def _run_versioned(stream: DataFrame, keys: list[str], sink_dir: str, checkpoint: str) -> None:
    """Run ``stream`` (an update-mode aggregate) to the end of its input, storing every
    batch's changed groups under ``sink_dir/batch=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            posixpath.join(sink_dir, f"batch={batch_id}"))

    q = (stream.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def latest_versions(spark: SparkSession, sink_dir: str, keys: list[str]) -> DataFrame:
    """The newest stored version of every group."""
    changes = spark.read.parquet(sink_dir)
    cols = [c for c in changes.columns if c not in keys and c not in ("_batch", "batch")]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch")).alias("_v"))
    return latest.select(*keys, "_v.*")


def _stream_dirs(spark: SparkSession, name: str, work_dir: str | None) -> tuple[str, str]:
    root = work_dir or posixpath.join(checkpoint_dir(spark), "panelwise", "streams", name, uuid.uuid4().hex)
    return posixpath.join(root, "changes"), posixpath.join(root, "checkpoint")


def attendance_stream_features(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                               source_path: str | None = None) -> DataFrame:
    """Per student-year attendance features from the attendance stream.

    Equals the batch ``attendance_features`` once the whole table has arrived.
    """
    t = RawTables(spark, base_dir)
    source = source_path or table_path(base_dir, config.ATTENDANCE_TABLE)
    rows = attendance_stream(spark, source).select(
        "IdDiarioAula", "IdAluno", "IdDiarioFrequencia",
        present_flag(F.col("StPresencaFalta")).alias("_p"),
        absent_flag(F.col("StPresencaFalta")).alias("_f"),
    ).where(F.col("IdAluno").isNotNull())
    joined = rows.join(_static(features.lesson_years(t[config.LESSONS_TABLE])), "IdDiarioAula", "inner")
    partial = joined.groupBy("IdAluno", P).agg(
        F.count("IdDiarioFrequencia").alias("freq_n"),
        F.count("_p").alias("freq_statused"),
        F.sum("_p").alias("freq_present"),
        F.sum("_f").alias("freq_absent"),
    )
    sink, ckpt = _stream_dirs(spark, "attendance_features", work_dir)
    _run_versioned(partial, ["IdAluno", P], sink, ckpt)
    state = latest_versions(spark, sink, ["IdAluno", P])
    return features.finish_blocks({"attendance": state}, features.entity_key_map(t[config.STUDENTS_TABLE])).select(
        config.ENTITY, P, "freq_registros", "freq_tx_presenca", "freq_tx_falta")


def weekly_attendance_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                             source_path: str | None = None) -> DataFrame:
    """Records per lesson week (Monday start), by lesson date rather than arrival time."""
    t = RawTables(spark, base_dir)
    source = source_path or table_path(base_dir, config.ATTENDANCE_TABLE)
    status = normalized_status(F.col("StPresencaFalta"))
    rows = attendance_stream(spark, source).select("IdDiarioAula", "StPresencaFalta")
    lessons = lessons_with_dates(t[config.LESSONS_TABLE]).select(
        "IdDiarioAula", F.date_trunc("week", F.col("lesson_date")).cast("date").alias("week_start"))
    joined = rows.join(_static(lessons), "IdDiarioAula", "inner")
    weekly = joined.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(status == "P").alias("present"),
        F.count_if(status.startswith("F")).alias("absent"),
        F.count_if(F.col("StPresencaFalta").isNull()).alias("no_status"),
    )
    sink, ckpt = _stream_dirs(spark, "weekly_attendance", work_dir)
    _run_versioned(weekly, ["week_start"], sink, ckpt)
    return latest_versions(spark, sink, ["week_start"])
