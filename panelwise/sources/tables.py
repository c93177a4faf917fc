"""Reading the raw tables.

Tables are Parquet by default (one dataset per table, ``<base>/<name>.parquet``).
``locate_tables`` finds tables by name anywhere under a folder tree, the way
exports land in nested folders; ``parse_exports`` reads delimited exports that
arrive as whole files, each with a header line of its own.
"""

from __future__ import annotations

import csv
import io
import posixpath
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import csv as pa_csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.session import tune_session

# Folder names that mark the preferred copy when a table appears twice.
_STORE = r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?"
PREFERRED_FOLDER_HINT = "originais anonimizados"


def table_path(base_dir: str, name: str) -> str:
    return posixpath.join(base_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def _name_key(name: str) -> str:
    return name.lower().replace("_", "").replace("-", "").replace(" ", "")


def locate_tables(spark: SparkSession, base_dir: str, names: list[str]) -> dict[str, str]:
    """Find each named table under ``base_dir``; fail when one is missing.

    The listing is a distributed ``binaryFile`` scan that reads only paths.
    A path component matches a table when its stem equals the name ignoring
    case, ``_``, ``-`` and spaces, else when it starts with it.  Among
    matches, paths under a folder containing ``originais anonimizados`` win,
    then the shortest.  Only one path per table reaches the driver.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(base_dir)
        .select("path")
    )
    wanted = F.create_map(*[x for n in names for x in (F.lit(_name_key(n)), F.lit(n))])
    # Scheme and authority stay in front of the path, so the tables are found on any file system.
    store = F.regexp_extract("path", _STORE, 0)
    parts = F.split(F.regexp_replace("path", _STORE, ""), "/")
    comps = F.posexplode(parts).alias("pos", "comp")
    exploded = listing.select("path", store.alias("_store"), parts.alias("_parts"), comps)
    stem = F.lower(F.regexp_replace(F.col("comp"), r"\.[A-Za-z0-9]+$", ""))
    stem_key = F.regexp_replace(stem, r"[_\- ]", "")
    matched = exploded.select(
        "path", "pos", "_store", "_parts",
        F.try_element_at(wanted, stem_key).alias("exact"),
        stem_key.alias("stem_key"),
    )
    rows = []
    for n in names:
        k = _name_key(n)
        m = matched.where((F.col("exact") == n) | F.col("stem_key").startswith(k)).select(
            F.lit(n).alias("table"),
            F.concat("_store", F.array_join(F.slice("_parts", 1, F.col("pos") + 1), "/")).alias("table_path"),
            (F.col("exact") == n).alias("exact"),
        )
        rows.append(m)
    found = rows[0]
    for r in rows[1:]:
        found = found.unionByName(r)
    best = found.distinct().groupBy("table").agg(
        F.min_by(
            "table_path",
            F.struct(
                (~F.col("exact")).alias("not_exact"),
                (~F.lower("table_path").contains(PREFERRED_FOLDER_HINT)).alias("not_preferred"),
                F.length("table_path").alias("len"),
                F.col("table_path").alias("p"),
            ),
        ).alias("table_path")
    )
    located = {r["table"]: r["table_path"] for r in best.collect()}
    missing = [n for n in names if n not in located]
    if missing:
        raise FileNotFoundError(f"tables not found under {base_dir}: {missing}")
    return located


def parse_exports(files: DataFrame, columns: list[str], sep: str = ";") -> DataFrame:
    """Lines of delimited ``(path, content)`` files as text columns, with ``path`` and ``line`` (from 1).

    Each UTF-8 file has a header line of its own; columns it lacks are NULL and
    others are left out.  Empty fields are NULL, other text keeps its white space.
    Files are parsed in bounded blocks.
    """
    schema = pa.schema([("path", pa.string()), ("line", pa.int64()), *((c, pa.string()) for c in columns)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                data = content.as_py().removeprefix(b"\xef\xbb\xbf")
                if not data.strip():
                    continue
                names = next(csv.reader(io.StringIO(data.split(b"\n", 1)[0].decode()), delimiter=sep))
                blocks = pa_csv.open_csv(
                    pa.BufferReader(data), parse_options=pa_csv.ParseOptions(delimiter=sep, newlines_in_values=True),
                    convert_options=pa_csv.ConvertOptions(
                        column_types=dict.fromkeys(names, pa.string()), strings_can_be_null=True, null_values=[""],
                        include_columns=columns, include_missing_columns=True,
                    ),
                )
                seen = 0
                for block in blocks:
                    line = pa.array(range(seen + 1, seen + block.num_rows + 1), pa.int64())
                    seen += block.num_rows
                    own = pa.array([path.as_py()] * block.num_rows, pa.string())
                    yield pa.RecordBatch.from_arrays([own, line, *(block.column(c).cast(pa.string()) for c in columns)], schema=schema)

    fields = ", ".join(f"`{c}` string" for c in columns)
    return files.select("path", "content").mapInArrow(run, f"path string, line long, {fields}")


def spread(df: DataFrame, min_partitions: int) -> DataFrame:
    """Spread an input that arrives in fewer splits than ``min_partitions``.

    A table stored as one unsplittable file is scanned by a single task, so
    the per-row parsing that follows would run on one core.  Inputs that
    already arrive in enough splits (any large table) are left untouched.
    """
    if df.rdd.getNumPartitions() >= min_partitions:
        return df
    return df.repartition(min_partitions)


class RawTables:
    """The raw tables of one input folder, loaded on first use."""

    def __init__(self, spark: SparkSession, base_dir: str, locate: bool = False,
                 names: list[str] | None = None, min_partitions: int | None = None):
        tune_session(spark)
        self.spark = spark
        self.base_dir = base_dir
        # Opt-in: spreading pays off only when per-row parsing is heavy and the
        # input arrives in very few splits.
        self.min_partitions = min_partitions
        self._paths = locate_tables(spark, base_dir, names) if locate and names else {}
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            path = self._paths.get(name) or table_path(self.base_dir, name)
            df = self.spark.read.parquet(path)
            self._cache[name] = spread(df, self.min_partitions) if self.min_partitions else df
        return self._cache[name]
