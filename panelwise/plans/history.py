"""Jobs on the panel's history and on how far its sources can be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise import config
from panelwise.operators import attendance, conform, contract, features, history, labels
from panelwise.plans import ingest, modelling
from panelwise.session import materialize
from panelwise.sources.tables import RawTables

KEY, P = list(config.KEY), config.PERIOD


def student_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per year, how many students are new, stay, return after a break or leave."""
    return history.student_flow(ingest.reconciled(spark, base_dir))


def source_disagreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per year and field, how well sheets and legacy export agree on the same student-years."""
    return history.source_disagreement(ingest.conform_yearly_sheets(spark, base_dir), ingest.conform_legacy_wide(spark, base_dir))


def feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the rows to be scored differ from those the risk model learnt from, by feature."""
    silver = materialize(modelling.with_standard_phase(ingest.silver(spark, base_dir)))
    first, last = config.TRAIN_PERIODS
    labelled = labels.label_panel(silver).select(*KEY)
    train = silver.where(F.col(P).between(first, last)).join(labelled, KEY, "left_semi")
    numeric = [c for c in config.NUMERIC_FEATURES if c != P]
    return history.feature_drift(train, silver.where(F.col(P) == config.SCORING_PERIOD), numeric, config.CATEGORICAL_FEATURES)


def absence_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each student's longest run of missed lesson days per year."""
    t = RawTables(spark, base_dir)
    return attendance.absence_streaks(t[config.STUDENTS_TABLE], t[config.LESSONS_TABLE], t[config.ATTENDANCE_TABLE])


def class_history_inflation(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much repeated class-history entries add to the yearly absence and lesson totals."""
    t = RawTables(spark, base_dir)
    tables = [t[n] for n in (config.STUDENTS_TABLE, config.PHASE_GRADES_TABLE, config.CLASS_HISTORY_TABLE)]
    given, reduced = (features.phase_grade_features(*tables, dedup_bridge=d) for d in (False, True))
    totals = {"faltas": "fase_faltas_total", "aulas": "fase_aulas_total"}
    both = given.alias("g").join(reduced.alias("r"), KEY)
    differs = F.greatest(*[F.col(f"g.{c}") != F.col(f"r.{c}") for c in totals.values()])
    return both.groupBy(P).agg(
        F.count("*").alias("alunos"), F.count_if(differs).alias("alunos_afetados"),
        *[F.sum(f"g.{c}").alias(f"{name}_total") for name, c in totals.items()],
        *[F.sum(f"r.{c}").alias(f"{name}_corrigidas") for name, c in totals.items()],
    )


# Each known correction by itself, and all together.
CORRECTIONS = {"nenhuma": config.Corrections()} | {
    name: config.Corrections(**{name: True}) for name in config.Corrections.__dataclass_fields__
} | {"todas": config.Corrections(**dict.fromkeys(config.Corrections.__dataclass_fields__, True))}


def correction_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per correction and year, what adopting it would change in the panel and the label."""
    t = RawTables(spark, base_dir)
    # Parsing the sources takes most of the time, so all panels share the parsed rows.
    sheets = {joined: materialize(conform.sheet_rows(t[config.SHEETS_TABLE], None, joined)) for joined in (False, True)}
    legacy = materialize(conform.legacy_rows(t[config.LEGACY_TABLE]))
    panels: dict[tuple, DataFrame] = {}
    plain = None
    out = None
    for name, chosen in CORRECTIONS.items():
        # Corrections of the label alone share the uncorrected panel.
        sources = (chosen.drop_empty_periods, chosen.coalesce_aliases, chosen.coalesce_fields)
        if sources not in panels:
            reconciled = contract.reconcile_conformed(sheets[chosen.coalesce_aliases], legacy, chosen)
            panels[sources] = materialize(contract.silver_rows(contract.with_contract(reconciled)))
        silver = panels[sources]
        gold = labels.label_panel(silver, chosen.label_rule()).select(*KEY, "target_risco")
        plain = materialize(gold) if plain is None else plain
        filled = sum((F.col(c).isNotNull().cast("long") for c in config.CANONICAL_COLUMNS), F.lit(0))
        rows = silver.groupBy(P).agg(F.count("*").alias("registros_silver"), F.sum(filled).alias("valores"))
        changed = F.col("n.target_risco") != F.col("o.target_risco")
        labelled = gold.alias("n").join(plain.alias("o"), KEY, "left").groupBy(P).agg(
            F.count("*").alias("registros_gold"), (100 * F.avg("n.target_risco")).alias("taxa_risco"), F.count_if(changed).alias("rotulos_alterados"))
        one = rows.join(labelled, P, "left").select(
            F.lit(name).alias("correcao"), P, "registros_silver", "valores", F.coalesce("registros_gold", F.lit(0)).alias("registros_gold"),
            "taxa_risco", F.coalesce("rotulos_alterados", F.lit(0)).alias("rotulos_alterados"))
        out = one if out is None else out.unionByName(one)
    return out
