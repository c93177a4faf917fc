"""Helpers that compare a Spark job's result with reference SQL run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

RAW_TABLES = [
    "assessment_sheets", "legacy_wide", "tb_aluno", "tb_diario_aula", "tb_diario_frequencia",
    "tb_fase_nota_aluno", "tb_aluno_turma_historico", "tb_historico_notas",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return int(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, int):
        return v
    if hasattr(v, "isoformat"):
        return str(v)[:10]
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, columns: list[str] | None = None,
                tol: float = 1e-9) -> None:
    columns = columns or list(spark_pdf.columns)
    assert list(spark_pdf.columns) == columns or set(columns) <= set(spark_pdf.columns)
    a, b = rows_of(spark_pdf, columns), rows_of(duck_pdf, columns)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        for name, x, y in zip(columns, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is None and y is None, (name, ra, rb)
                if x is not None:
                    assert abs(float(x) - float(y)) <= tol * max(1.0, abs(float(y))), (name, ra, rb)
            else:
                assert x == y, (name, ra, rb)
