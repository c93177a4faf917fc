"""Conform raw sources to the canonical panel schema.

Two raw shapes feed the panel:

* yearly assessment sheets, one row per sheet row with its cells as an array
  of ``(header, value)`` structs and headers that drift from year to year;
* a legacy wide export with one row per student and the years as column
  suffixes.

Both are turned into canonical ``(ra, ano_referencia)`` rows with a narrow,
map-side projection.  De-duplication ("last row in file order wins") is a
single ``groupBy(key).agg(max_by(row, order))``: Spark combines it map-side,
so a hot key (an empty ``ra`` typed on thousands of rows, say) is reduced in
every task before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwise import config
from panelwise.functions.parse import entity_key_from_name, parse_decimal
from panelwise.functions.text import header_key, strip

# Column holding the ordering used by "keep last" de-duplication.
ORDER_COL = "_order"

YEAR_IN_NAME = r"(20\d{2})"


def period_from_name(name: Column, what: str = "sheet") -> Column:
    """First '20dd' in a source name as the period; the job fails without one."""
    found = F.regexp_extract(name, YEAR_IN_NAME, 1)
    return F.when(found != "", found.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(f"no year in {what} name: "), F.coalesce(name, F.lit("<null>"))))
    )


def header_lookup(sheets: DataFrame, aliases: dict[int, dict[str, str]]) -> dict[str, str]:
    """Map 'year|header as typed' -> canonical field for the headers present in ``sheets``.

    Headers are sheet metadata: a sheet's rows share them, so the distinct
    ``(year, header)`` pairs number at most sheets x columns.  They are found
    with one pruned scan of the header field and normalised on the driver
    with Python's exact Unicode NFKD, so every cell is then mapped by a
    literal-map lookup instead of re-normalising text per cell.
    """
    year = F.regexp_extract(F.col("sheet"), YEAR_IN_NAME, 1)
    pairs = (
        sheets.select(year.alias("y"), F.explode(F.col("cells.header")).alias("h"))
        .where(F.col("y") != "").distinct().collect()
    )
    out = {}
    for r in pairs:
        mapping = aliases.get(int(r["y"]), {})
        target = mapping.get(header_key(r["h"])) if r["h"] is not None else None
        if target is not None:
            out[f"{r['y']}|{r['h']}"] = target
    return out


def _typed(field: str, value: Column) -> Column:
    if field in config.NUMERIC_COLUMNS:
        return parse_decimal(value)
    if field in ("ra", "nome"):
        return strip(value)
    return value.cast("string")


def canonical_projection(values: dict[str, Column], period: Column) -> list[Column]:
    """Canonical columns in order; fields without a source are typed NULLs."""
    out = []
    for name in config.CANONICAL_COLUMNS:
        if name == config.PERIOD:
            out.append(period.cast("int").alias(name))
        elif name in values:
            out.append(_typed(name, values[name]).alias(name))
        else:
            kind = "double" if name in config.NUMERIC_COLUMNS else "string"
            out.append(F.lit(None).cast(kind).alias(name))
    return out


def first_value(field: str, headers: list[str]) -> Column:
    """The leftmost cell under any of the headers whose converted value is not NULL."""
    cells = F.filter("cells", lambda c: c["header"].isin(headers))
    return F.get(F.filter(F.transform(cells, lambda c: _typed(field, c["value"])), lambda v: v.isNotNull()), F.lit(0))


def sheet_rows(sheets: DataFrame, aliases: dict | None = None, coalesce_aliases: bool = False) -> DataFrame:
    """Sheet rows -> canonical rows plus an ``_order`` column, not yet de-duplicated.

    Each header is normalised and looked up in its year's alias map; for every
    canonical field the leftmost cell mapped to it wins, even when its value
    is NULL.  Rows whose key is NULL are dropped; an empty key is kept for the
    row contract to reject.

    The header table (``header_lookup``) tells, per year and field, which
    headers as typed map to it, so a field's cell is found with plain
    ``array_position`` calls (the leftmost match via ``least``) and no
    per-cell lambda: the projection stays in generated code.

    With ``coalesce_aliases`` a field takes the leftmost of its cells that holds a value.
    """
    aliases = aliases or config.SHEET_ALIASES
    lookup = header_lookup(sheets, aliases)
    by_year_field: dict[int, dict[str, list[str]]] = {}
    for k, target in sorted(lookup.items()):
        y, raw = k.split("|", 1)
        by_year_field.setdefault(int(y), {}).setdefault(target, []).append(raw)
    period = period_from_name(F.col("sheet"))
    staged = sheets.select(
        "workbook", "sheet", "row_no", "cells", period.alias("_period"),
        F.col("cells.header").alias("_headers"),
    )
    fields = sorted({t for m in aliases.values() for t in m.values()})
    values = {}
    for f in fields:
        pos = None
        for y, per_field in sorted(by_year_field.items()):
            raws = per_field.get(f)
            if not raws:
                continue
            hits = [F.when(F.array_position("_headers", h) > 0, F.array_position("_headers", h)) for h in raws]
            first = hits[0] if len(hits) == 1 else F.least(*hits)
            pos = F.when(F.col("_period") == y, first) if pos is None else pos.when(F.col("_period") == y, first)
        if pos is None:
            continue
        values[f] = F.get(F.col("cells"), (pos - 1).cast("int"))["value"]
    order = F.struct(
        F.lit(0).alias("priority"), F.col("row_no").cast("long").alias("pos"),
        F.col("workbook").alias("source"), F.col("sheet").alias("part"),
    )
    projection = canonical_projection(values, F.col("_period"))
    if coalesce_aliases:
        for i, name in enumerate(config.CANONICAL_COLUMNS):
            years = {y: per_field[name] for y, per_field in by_year_field.items() if name in per_field}
            if years:
                found = [F.when(F.col("_period") == y, first_value(name, raws)) for y, raws in sorted(years.items())]
                projection[i] = F.coalesce(*found).alias(name)
    out = staged.select(*projection, order.alias(ORDER_COL))
    return out.where(F.col(config.ENTITY).isNotNull())


def file_order(path: str = "path", line: str = "line") -> Column:
    """Order of lines over many files: by path, then by line."""
    return F.struct(
        F.lit(0).alias("priority"), F.lit(0).cast("long").alias("pos"),
        F.col(path).alias("source"), F.lpad(F.col(line).cast("string"), 19, "0").alias("part"),
    )


def legacy_rows(legacy: DataFrame, aliases: dict | None = None,
                order_column: str = "ROW_NO", name_column: str = "NOME", order: Column | None = None) -> DataFrame:
    """Legacy wide rows -> three canonical rows each (one per year), not yet de-duplicated.

    The key comes from the name (``entity_key_from_name``); rows without a name
    are dropped.  Every remaining row yields all years, even when that year's
    columns are all NULL.  One scan: the years are stacked with ``inline``.
    ``order`` replaces the order by ``order_column``.
    """
    aliases = aliases or config.LEGACY_ALIASES
    # Normalise column names on the driver (schema metadata only); the first
    # column wins when two names collide.
    by_norm: dict[str, str] = {}
    for c in legacy.columns:
        by_norm.setdefault(header_key(c), c)
    name_src = by_norm.get(header_key(name_column))
    if name_src is None:
        raise ValueError(f"legacy export has no {name_column} column for the student key")
    if order is None:
        order_src = by_norm.get(header_key(order_column), order_column)
        order = F.struct(
            F.lit(0).alias("priority"), F.col(f"`{order_src}`").cast("long").alias("pos"),
            F.lit("").alias("source"), F.lit("").alias("part"),
        )

    per_year = []
    for year, mapping in aliases.items():
        values = {
            target: F.col(f"`{by_norm[src]}`")
            for src, target in mapping.items() if src in by_norm
        }
        values["ra"] = entity_key_from_name(F.col(f"`{name_src}`"))
        per_year.append(F.struct(*canonical_projection(values, F.lit(year))))
    stacked = legacy.where(F.col(f"`{name_src}`").isNotNull()).select(
        F.inline(F.array(*per_year)), order.alias(ORDER_COL),
    )
    return stacked


def keep_last(rows: DataFrame, key=config.KEY, order_col: str = ORDER_COL) -> DataFrame:
    """One row per key: the row with the greatest ``order_col`` (file order).

    ``max_by`` is a partial aggregate, so the work is combined map-side.
    """
    cols = [c for c in rows.columns if c != order_col and c not in key]
    payload = F.struct(*[F.col(c) for c in cols])
    agg = rows.groupBy(*key).agg(F.max_by(payload, F.col(order_col)).alias("_row"))
    out = agg.select(*key, "_row.*")
    ordered = [c for c in rows.columns if c != order_col]
    return out.select(*ordered)


def conform_yearly_sheets(sheets: DataFrame, aliases: dict | None = None) -> DataFrame:
    """Canonical student-year rows of the yearly sheets, last row per key kept."""
    return keep_last(sheet_rows(sheets, aliases))


def conform_legacy_wide(legacy: DataFrame, aliases: dict | None = None) -> DataFrame:
    """Canonical student-year rows of the legacy export, last row per key kept."""
    return keep_last(legacy_rows(legacy, aliases))


def align_schema(df: DataFrame, columns: list[str], types: dict[str, str] | None = None) -> DataFrame:
    """Select ``columns`` in order, adding absent ones as typed NULLs and dropping extras."""
    types = types or {}
    present = set(df.columns)
    return df.select(*[
        F.col(c) if c in present else F.lit(None).cast(types.get(c, "string")).alias(c)
        for c in columns
    ])


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Union all, aligned by name; columns missing on one side are NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
