"""What a panel's history tells: drift between years, sources that disagree, students who come and go."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwise import config
from panelwise.functions.text import normalize_text
from panelwise.operators.ranking import prefix_sums

E, P = config.ENTITY, config.PERIOD

# A student counts as observed in a year that holds any of these.
OBSERVED_MEASURES = ["inde", "ian", "ida", "ieg", "iaa", "ips", "ipp", "ipv"]
SAME_NUMBER = 0.01


def student_flow(rows: DataFrame) -> DataFrame:
    """Per year, students who are new, stay, return or leave, from rows of any validity.

    A student's observed years are gathered into one short list, so every year's
    class follows without comparing rows.
    """
    # One expression over key and measures, which Spark leaves above the aggregation that builds
    # the rows; a filter on the key alone would repeat the key's parsing below it.
    observed = F.when(F.col(E) != "", F.coalesce(*OBSERVED_MEASURES)).isNotNull()
    years = rows.where(observed).groupBy(E).agg(F.array_sort(F.collect_set(P)).alias("years"))
    y = F.col(P)
    stays, leaves = F.array_contains("years", y - 1), ~F.array_contains("years", y + 1)
    per_year = years.select("years", F.explode("years").alias(P)).groupBy(P).agg(
        F.count("*").alias("alunos"),
        F.count_if(F.array_min("years") == y).alias("novos"),
        F.count_if(stays).alias("permanecem"),
        F.count_if(~stays & (F.array_min("years") < y)).alias("retornam"),
        F.count_if(leaves).alias("_leave"),
        F.count_if(leaves & (F.array_max("years") > y)).alias("_come_back"),
    )
    # One row: the latest year, of which nobody knows yet who leaves.
    latest = per_year.agg(F.max(P).alias("_latest"))
    known = F.col(P) < F.col("_latest")
    return per_year.crossJoin(F.broadcast(latest)).select(
        P, "alunos", "novos", "permanecem", "retornam",
        F.when(known, F.col("_leave")).alias("saem"), F.when(known, F.col("_come_back")).alias("voltam"),
    )


def source_disagreement(sheets: DataFrame, legacy: DataFrame) -> DataFrame:
    """Per year and field, how the two sources agree on the student-years that both describe.

    Text agrees in its canonical form, numbers within ``SAME_NUMBER``.
    """
    fields = [c for c in config.CANONICAL_COLUMNS if c not in config.KEY]

    def pair(c: str) -> Column:
        new, old = F.col(f"n.{c}"), F.col(f"o.{c}")
        number = c in config.NUMERIC_COLUMNS
        gap = F.abs(new - old) if number else F.lit(None).cast("double")
        same = gap <= SAME_NUMBER if number else normalize_text(new) == normalize_text(old)
        return F.struct(F.lit(c).alias("campo"), new.isNotNull().alias("new"), old.isNotNull().alias("old"), same.alias("same"), gap.alias("gap"))

    pairs = sheets.alias("n").join(legacy.alias("o"), list(config.KEY)).select(P, F.inline(F.array(*map(pair, fields))))
    both = F.col("new") & F.col("old")
    return pairs.groupBy(P, "campo").agg(
        F.count_if(both & F.col("same")).alias("iguais"),
        F.count_if(both & ~F.col("same")).alias("diferentes"),
        F.count_if(F.col("new") & ~F.col("old")).alias("so_nova"),
        F.count_if(~F.col("new") & F.col("old")).alias("so_antiga"),
        F.count_if(~F.col("new") & ~F.col("old")).alias("ambos_nulos"),
        F.avg("gap").alias("diferenca_media"),
    )


def feature_drift(train: DataFrame, scoring: DataFrame, numeric: list[str], categorical: list[str]) -> DataFrame:
    """How far each feature's values differ between two sets of rows, from 0 (alike) to 1 (nothing in common).

    Numbers: the largest gap between the two cumulative distributions.  Categories:
    half the summed differences of their shares.  NULLs are left out.
    """

    def counted(features: list[str], kind: str) -> DataFrame:
        sides = [
            df.select(F.lit(side).alias("side"), F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast(kind).alias("value")) for c in features])))
            for side, df in ((0, train), (1, scoring))
        ]
        return sides[0].unionByName(sides[1]).where("value is not null").groupBy("feature", "value").agg(
            F.count_if(F.col("side") == 0).alias("old"), F.count_if(F.col("side") == 1).alias("new"))

    numbers = prefix_sums(counted(numeric, "double"), ["value"], ["feature"], ["old", "new"])
    texts = counted(categorical, "string")
    # One row a feature.
    sizes = F.broadcast(numbers.select("feature", "old", "new").unionByName(texts.select("feature", "old", "new")).groupBy("feature").agg(
        F.sum("old").alias("olds"), F.sum("new").alias("news")))
    full = (F.col("olds") > 0) & (F.col("news") > 0)

    def gap(old: str, new: str) -> Column:
        return F.when(full, F.abs(F.col(old) / F.col("olds") - F.col(new) / F.col("news")))

    drift = numbers.join(sizes, "feature").groupBy("feature").agg(
        F.max(gap("old_sum", "new_sum")).alias("distancia"), F.lit(None).cast("long").alias("categorias_novas"))
    drift = drift.unionByName(texts.join(sizes, "feature").groupBy("feature").agg(
        (F.sum(gap("old", "new")) / 2).alias("distancia"), F.count_if(F.col("old") == 0).alias("categorias_novas")))
    every = train.sparkSession.createDataFrame(
        [(c, "numerica") for c in numeric] + [(c, "categorica") for c in categorical], "feature string, tipo string")
    new = F.when(F.col("tipo") == "categorica", F.coalesce("categorias_novas", F.lit(0)))
    return every.join(drift, "feature", "left").select("feature", "tipo", "distancia", new.alias("categorias_novas"))
