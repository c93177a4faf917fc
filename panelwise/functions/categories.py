"""Category expressions: phase decomposition, adequacy bands, tiers, lookups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelwise import config
from panelwise.functions.text import normalize_text, strip

# Kinds of a decomposed phase text.
KIND_NULL = "NULO"
KIND_GROUP = "AGRUPAMENTO"
KIND_PHASE = "FASE_SERIE_CICLO"
KIND_MIXED = "TURMA_MISTURADA_NA_FASE"
KIND_OTHER = "OUTROS/NAO_CLASSIFICADO"


def _drop_leading_zeros(digits: Column) -> Column:
    return F.regexp_replace(digits, r"^0+(?=\d)", "")


def decompose_phase(c: Column) -> Column:
    """Free-text phase -> struct(fase_norm, fase_analitica, turma_extraida, tipo_categoria_fase).

    First match wins: NULL -> kind NULO; contains ALFA -> ALFA; digits ->
    'FASE n'; digits plus one letter -> 'FASE n' and class 'nX'; anything
    else -> 'OUTROS/NAO_CLASSIFICADO - <text>'.
    """
    norm = normalize_text(c)
    v = strip(F.regexp_replace(norm, r"^FASE\s*", ""))
    mixed = r"^(\d+)\s*([A-Z])$"
    digits = F.regexp_extract(v, mixed, 1)
    letter = F.regexp_extract(v, mixed, 2)
    null_s = F.lit(None).cast("string")
    is_null = c.isNull()
    is_alfa = v.contains("ALFA")
    is_digits = v.rlike(r"^\d+$")
    is_mixed = v.rlike(mixed)
    phase = (
        F.when(is_null, null_s)
        .when(is_alfa, F.lit("ALFA"))
        .when(is_digits, F.concat(F.lit("FASE "), _drop_leading_zeros(v)))
        .when(is_mixed, F.concat(F.lit("FASE "), _drop_leading_zeros(digits)))
        .otherwise(F.concat(F.lit(KIND_OTHER + " - "), norm))
    )
    turma = F.when(~is_null & ~is_alfa & ~is_digits & is_mixed,
                   F.concat(_drop_leading_zeros(digits), letter))
    kind = (
        F.when(is_null, F.lit(KIND_NULL))
        .when(is_alfa, F.lit(KIND_GROUP))
        .when(is_digits, F.lit(KIND_PHASE))
        .when(is_mixed, F.lit(KIND_MIXED))
        .otherwise(F.lit(KIND_OTHER))
    )
    return F.struct(
        F.when(~is_null, norm).alias("fase_norm"),
        phase.alias("fase_analitica"),
        turma.alias("turma_extraida"),
        kind.alias("tipo_categoria_fase"),
    )


def standard_phase(c: Column) -> Column:
    """The analytic phase field of ``decompose_phase``."""
    return decompose_phase(c)["fase_analitica"]


def ian_band(c: Column, bands=None) -> Column:
    """Right-closed level-adequacy bands of ``ian``; NULL stays NULL."""
    bands = bands or config.IAN_BANDS
    expr = None
    for edge, name in bands:
        cond = c.isNotNull() if edge is None else (c <= edge)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def band_order(c: Column, bands=None) -> Column:
    """0 for the most severe band, then 1, 2, ..."""
    bands = bands or config.IAN_BANDS
    return lookup(c, {name: i for i, (_, name) in enumerate(bands)}, None)


def lookup(c: Column, mapping: dict, default=None) -> Column:
    """Code -> label through a literal map, with a default for unknown codes."""
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    found = F.try_element_at(m, c)
    return found if default is None else F.coalesce(found, F.lit(default))


def risk_tier(score: Column, threshold: Column) -> Column:
    """'Prioridade alta' at or above max(0.70, t + 0.20); 'Atenção' at or above t; else 'Monitorar'."""
    high = F.greatest(F.lit(config.HIGH_TIER_FLOOR), threshold + F.lit(config.HIGH_TIER_MARGIN))
    return (
        F.when(score >= high, F.lit(config.TIER_HIGH))
        .when(score >= threshold, F.lit(config.TIER_WATCH))
        .otherwise(F.lit(config.TIER_ROUTINE))
    )


def tier_action(tier: Column) -> Column:
    return lookup(tier, config.TIER_ACTIONS)


def entity_label(entity: Column, name: Column) -> Column:
    """'<key> - <name>', with 'sem nome' for a missing name."""
    return F.concat_ws(" - ", entity, F.coalesce(name, F.lit("sem nome")))


def as_percent(share: Column, places: int = 1) -> Column:
    """A 0-1 share as text like '40.0%' (half-even rounding of the last digit)."""
    return F.concat(F.format_number(F.bround(share * 100.0, places), places), F.lit("%"))


def one_decimal(value: Column, sign: bool = False) -> Column:
    """A double as text with one decimal, rounded from its exact value, ties to even.

    Casting to a decimal first would round the shortest text instead, so 0.35, which is
    a little less, would become 0.4.  Twenty times the value is compared with the odd number in
    the middle of two tenths; its two halves of 26 bits multiply without rounding.
    """
    size = F.abs(value)
    tenths = F.floor(size * 10)
    shifted = size * 134217729.0
    high = shifted - (shifted - size)
    past = (high * 20 - (tenths * 2 + 1)) + (size - high) * 20
    tenths = tenths + F.when((past > 0) | ((past == 0) & (tenths % 2 == 1)), 1).otherwise(0)
    minus = value.cast("string").startswith("-")  # also of -0.0
    mark = F.when(minus, "-").otherwise("+" if sign else "")
    return F.when(value.isNotNull(), F.concat(mark, F.floor(tenths / 10).cast("string"), F.lit("."), (tenths % 10).cast("string")))


def signed(value: Column, places: int = 1) -> Column:
    """A number as text with an explicit sign, like '+0.5' or '-1.2'."""
    r = F.bround(value, places)
    return F.concat(F.when(r > 0, F.lit("+")).otherwise(F.lit("")), F.format_number(r, places))
