"""Forward-looking deterioration label and the Gold panel.

The label looks at each student's **next row** by year (even across a gap),
so the window is partitioned by student.  After validation a student has at
most one row per year and years are bounded by the row contract, so every
window partition is small no matter how large the panel grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwise import config
from panelwise.session import materialize


def require_columns(df: DataFrame, columns) -> None:
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise ValueError(f"required columns absent: {missing}")


def next_observation(panel: DataFrame, columns=("ida", "ian", "defasagem"), entity: str = config.ENTITY,
                     period: str = config.PERIOD, next_period_only: bool = False) -> DataFrame:
    """``<c>_next``: the value at the entity's next row by period.

    With ``next_period_only``, a later row than that of the following period gives NULL.
    """
    w = Window.partitionBy(entity).orderBy(period)
    counts = (F.lead(period).over(w) == F.col(period) + 1) if next_period_only else F.lit(True)
    return panel.select("*", *[F.when(counts, F.lead(c).over(w)).alias(f"{c}_next") for c in columns])


def forward_deltas(panel: DataFrame, columns=("ida", "ian", "defasagem")) -> DataFrame:
    """``delta_<c>_next`` = next minus current; NULL when either is NULL."""
    return panel.select("*", *[(F.col(f"{c}_next") - F.col(c)).alias(f"delta_{c}_next") for c in columns])


def deterioration_label(panel: DataFrame, rule: config.LabelRule | None = None) -> DataFrame:
    """Adds next values, deltas and ``target_risco``; keeps rows with any next value.

    Changes compare as unrounded doubles; one that cannot be computed did not happen.
    """
    rule = rule or config.LabelRule()
    require_columns(panel, [config.ENTITY, config.PERIOD, *rule.measures])
    changed = forward_deltas(next_observation(panel, rule.measures, next_period_only=rule.next_year_only), rule.measures)
    happened = F.array(*[_worsened(c) for c in rule.changes])
    observed = F.coalesce(*[F.col(f"{m}_next") for m in rule.measures]).isNotNull()
    return changed.withColumn("target_risco", F.array_contains(happened, True).cast("int")).where(observed)


def _worsened(change: config.Worsening):
    worse_by = F.col(f"delta_{change.measure}_next") * change.direction
    return F.coalesce((worse_by >= change.by) & (worse_by > 0), F.lit(False))


def column_medians(df: DataFrame, columns, exact: bool = True, accuracy: int = 10000) -> dict:
    """Fitted medians of ``columns`` (one aggregation pass, one small row to the driver).

    Exact medians interpolate between the two middle values for an even
    count; the approximate variant uses ``percentile_approx`` (rank error at
    most ``n / accuracy``) for very large panels.
    """
    if exact:
        aggs = [F.percentile(F.col(c).cast("double"), 0.5).alias(c) for c in columns]
    else:
        aggs = [F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(c) for c in columns]
    row = df.agg(*aggs).first()
    return {c: row[c] for c in columns}


def fill_with(df: DataFrame, values: dict) -> DataFrame:
    """Replace NULLs of each column with the given value, keeping the column type."""
    out = []
    for c in df.columns:
        v = values.get(c)
        if v is None:
            out.append(F.col(c))
        else:
            t = df.schema[c].dataType.simpleString()
            out.append(F.coalesce(F.col(c), F.lit(v).cast(t)).alias(c))
    return df.select(*out)


GOLD_COLUMNS = [c for c in config.CANONICAL_COLUMNS if c not in config.GOLD_DROPPED] + [
    "ida_next", "ian_next", "defasagem_next",
    "delta_ida_next", "delta_ian_next", "delta_defasagem_next", "target_risco",
]


def label_panel(silver: DataFrame, rule: config.LabelRule | None = None) -> DataFrame:
    """Labelled rows before filling: Silver minus the dropped columns, plus label columns."""
    return deterioration_label(silver, rule).select(*GOLD_COLUMNS)


def build_gold(silver: DataFrame, rule: config.LabelRule | None = None,
               exact_medians: bool = True) -> DataFrame:
    """Gold: labelled panel with key indicators median-filled over the kept rows.

    As in the source workflow, the fill uses all labelled years at once and the
    next values and deltas are not recomputed afterwards.
    """
    # The fill needs a full pass for the medians before the output pass, so the
    # labelled rows are materialised once instead of recomputing Silver twice.
    labelled = materialize(label_panel(silver, rule))
    medians = column_medians(labelled, config.GOLD_FILLED, exact=exact_medians)
    return fill_with(labelled, medians)
