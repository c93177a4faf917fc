"""Risk modelling jobs: split, train, evaluate, choose a threshold, refit and score.

As in the workflow this reproduces, the operating threshold is tuned on the
test side, the forest is the chosen model, and historical scores come from
the refit on all labelled rows (so they are in-sample).  The evaluation
operators take score columns, so the out-of-sample variant only changes
which rows are scored: ``cross_fitted_scores``.
"""

from __future__ import annotations

import functools
import posixpath
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise import config
from panelwise.functions.categories import standard_phase
from panelwise.operators import evaluate, labels, models
from panelwise.operators.analyses import ranked_importances
from panelwise.plans import ingest
from panelwise.session import checkpoint_dir, materialize, side_by_side

LABEL = "target_risco"


def output_dir(spark: SparkSession, name: str) -> str:
    """Where jobs save models and tables: ``panelwise.output.dir`` or the checkpoint folder."""
    base = spark.conf.get("panelwise.output.dir", None) or posixpath.join(checkpoint_dir(spark), "panelwise")
    return posixpath.join(base.rstrip("/"), name)


def with_standard_phase(df: DataFrame) -> DataFrame:
    return df.withColumn("fase_analitica", standard_phase(F.col("fase")))


def training_rows(spark: SparkSession, base_dir: str, gold: DataFrame | None = None) -> DataFrame:
    """Gold rows of the training years, with the standard phase."""
    g = gold if gold is not None else ingest.gold(spark, base_dir)
    first, last = config.TRAIN_PERIODS
    return with_standard_phase(g.where(F.col(config.PERIOD).between(first, last)))


def scoring_rows(spark: SparkSession, base_dir: str, silver: DataFrame | None = None) -> DataFrame:
    """Silver rows of the scoring year, with the standard phase."""
    s = silver if silver is not None else ingest.silver(spark, base_dir)
    return with_standard_phase(s.where(F.col(config.PERIOD) == config.SCORING_PERIOD))


def split_rows(train: DataFrame, params: config.SplitParams | None = None) -> DataFrame:
    params = params or config.SplitParams()
    return evaluate.stratified_split(train, LABEL, params.test_share, params.seed)


def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """75/25 split of the training years, stratified by label, seed 42."""
    s = split_rows(training_rows(spark, base_dir))
    return s.select(config.ENTITY, config.PERIOD, LABEL, "side")


def _metrics_row(name: str, scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    # The metrics read the scores several times.
    pairs = materialize(scored.select(F.col(LABEL).alias("label"), F.col("score_risco").alias("score")))
    m = evaluate.binary_metrics(pairs, threshold)
    return m.select(F.lit(name).alias("model"), "*")


def train_evaluate_risk_models(spark: SparkSession, base_dir: str, save: bool = True) -> DataFrame:
    """Logistic baseline and random forest, evaluated on the test side at 0.5."""
    split = split_rows(training_rows(spark, base_dir)).cache()
    train = split.where(F.col("side") == "train")
    test = split.where(F.col("side") == "test")
    logistic = models.train_logistic(train)
    forest = models.train_forest(train)
    if save:
        params = config.SplitParams()
        extra = {"split_seed": params.seed, "test_share": params.test_share,
                 "numeric_features": config.NUMERIC_FEATURES, "categorical_features": config.CATEGORICAL_FEATURES}
        logistic.save(spark, output_dir(spark, "models/logistic"), extra)
        forest.save(spark, output_dir(spark, "models/random_forest"), extra)
    out = _metrics_row("logistic", logistic.score(test)).unionByName(
        _metrics_row("random_forest", forest.score(test)))
    return out


def train_logistic_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficients of the balanced L2 logistic model over all training-year rows."""
    fitted = models.train_logistic(training_rows(spark, base_dir))
    return spark.createDataFrame(models.logistic_coefficients(fitted), "term string, coefficient double")


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 20 encoded features of the risk forest by impurity importance."""
    split = split_rows(training_rows(spark, base_dir))
    forest = models.train_forest(split.where(F.col("side") == "train"))
    ranked = ranked_importances(spark, forest.importances(), "feature", "importancia", top=20)
    return ranked.select("posicao", "feature", "importancia")


def choose_threshold(test_scored: DataFrame) -> float:
    """Operating threshold by the recall-floor rule over the grid."""
    sweep = evaluate.threshold_sweep(test_scored.select(F.col(LABEL).alias("label"), F.col("score_risco").alias("score")))
    return float(evaluate.select_threshold(sweep).first()["threshold"])


SCORED_COLUMNS = labels.GOLD_COLUMNS + [
    "atingiu_pv", "fase_ideal", "ingles", "escola", "status_ativo", "fase_analitica",
    "score_risco", "tipo_base_score", "threshold_modelo", "pred_risco_threshold", "score_risco_pct",
]


@dataclass
class RiskModel:
    """The forest refitted on all labelled rows, with the threshold chosen on held-out ones."""

    forest: models.FittedForest
    threshold: float

    def save(self, spark: SparkSession, path: str) -> None:
        self.forest.save(spark, path, {"threshold": self.threshold})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RiskModel:
        forest, meta = models.FittedForest.load(spark, path)
        return cls(forest, float(meta["threshold"]))

    def score(self, rows: DataFrame) -> DataFrame:
        """Rows with score, threshold, flag and percentage."""
        s = F.col("score_risco")
        return self.forest.score(rows).select(
            "*", F.lit(self.threshold).alias("threshold_modelo"),
            (s >= F.lit(self.threshold)).cast("int").alias("pred_risco_threshold"), (100.0 * s).alias("score_risco_pct"),
        )


def fit_risk_model(gold: DataFrame) -> RiskModel:
    """Choose the threshold on the test side of the split, then refit on all training years."""
    rows = training_rows(gold.sparkSession, "", gold).cache()

    def threshold() -> float:
        split = split_rows(rows)
        first_fit = models.train_forest(split.where(F.col("side") == "train"))
        return choose_threshold(first_fit.score(split.where(F.col("side") == "test")))

    fitted = RiskModel(*side_by_side(gold.sparkSession, lambda: models.train_forest(rows), threshold))
    rows.unpersist()
    return fitted


def score_panel(model: RiskModel, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Scored table: Gold rows of the training years and Silver rows of the scoring year."""
    spark = silver.sparkSession
    history = training_rows(spark, "", gold).withColumn("tipo_base_score", F.lit(config.SCORED_HISTORY_TAG))
    latest = scoring_rows(spark, "", silver).withColumn("tipo_base_score", F.lit(config.SCORED_APPLICATION_TAG))
    return model.score(history.unionByName(latest, allowMissingColumns=True)).select(*SCORED_COLUMNS)


def published_scores(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> tuple[DataFrame, RiskModel]:
    """Fit, score and write the scored table by year beside its model, then read it back."""
    out_dir = out_dir or output_dir(spark, f"scores/{uuid.uuid4().hex}")
    # Labels and the latest year's rows both come from Silver.
    silver = ingest.silver(spark, base_dir).persist()
    gold = labels.build_gold(silver)
    model = fit_risk_model(gold)
    model.save(spark, posixpath.join(out_dir, "model"))
    path = posixpath.join(out_dir, "scored")
    score_panel(model, silver, gold).write.mode("overwrite").partitionBy(config.PERIOD).parquet(path)
    silver.unpersist()
    return spark.read.parquet(path).select(*SCORED_COLUMNS), model


def refit_and_score(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scored table: labelled history and the scoring year, with threshold and flag."""
    return published_scores(spark, base_dir, out_dir)[0]


# ------------------------------------------------------------ held-out scores

def with_folds(rows: DataFrame, folds: int = 5, seed: int = 42) -> DataFrame:
    """Adds ``fold`` (1 to ``folds``); all rows of a student share one."""
    return rows.withColumn("fold", (F.pmod(F.xxhash64(F.lit(seed), F.col(config.ENTITY)), F.lit(folds)) + 1).cast("int"))


def cross_fitted_scores(rows: DataFrame, folds: int = 5, params: config.ForestParams | None = None) -> DataFrame:
    """Scores of labelled rows by forests that saw no row of the same student.

    Imputation and categories are fitted without the scored fold as well.  A fold's
    threshold comes from the other folds' scores.
    """
    dealt = with_folds(rows, folds).cache()
    present = sorted(r["fold"] for r in dealt.select("fold").distinct().collect())
    parts = []
    for k in present:
        others = dealt.where(F.col("fold") != k)
        model = models.train_forest(others, params=params)
        parts.append(model.score(dealt.where(F.col("fold") == k)).select(*config.KEY, LABEL, "fold", "score_risco"))
    # Scores feed all thresholds, so the forests run over the rows once.
    scored = materialize(functools.reduce(DataFrame.unionByName, parts))
    dealt.unpersist()
    # One row a fold.
    thresholds = [(k, choose_threshold(scored.where(F.col("fold") != k))) for k in present]
    chosen = F.broadcast(rows.sparkSession.createDataFrame(thresholds, "fold int, threshold_modelo double"))
    flag = (F.col("score_risco") >= F.col("threshold_modelo")).cast("int")
    return scored.join(chosen, "fold").select(*config.KEY, LABEL, "fold", "score_risco", "threshold_modelo", flag.alias("pred_risco_threshold"))


def out_of_sample_scores(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every labelled student-year scored by a forest that never saw that student; written by year."""
    path = out_dir or output_dir(spark, f"out_of_sample/{uuid.uuid4().hex}")
    scores = cross_fitted_scores(training_rows(spark, base_dir))
    scores.write.mode("overwrite").partitionBy(config.PERIOD).parquet(path)
    return spark.read.parquet(path).select(*scores.columns)


def score_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated risk against observed outcomes in ten score bands, from held-out scores."""
    return evaluate.calibration(out_of_sample_scores(spark, base_dir), LABEL, "score_risco")


def backtest_next_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both models trained on the first labelled year and judged on the next."""
    first, last = config.TRAIN_PERIODS
    rows = training_rows(spark, base_dir).cache()
    train, test = rows.where(F.col(config.PERIOD) == first), rows.where(F.col(config.PERIOD) == last)
    sizes = rows.agg(*[x for name, year in (("treino", first), ("teste", last)) for x in (
        F.count_if(F.col(config.PERIOD) == year).alias(f"registros_{name}"),
        (100 * F.avg(F.when(F.col(config.PERIOD) == year, F.col(LABEL)))).alias(f"taxa_risco_{name}"))])
    fits = {"logistic": models.train_logistic, "random_forest": models.train_forest}
    metrics = side_by_side(spark, *[lambda name=name, fit=fit: _metrics_row(name, fit(train).score(test)) for name, fit in fits.items()])
    return metrics[0].unionByName(metrics[1]).crossJoin(F.broadcast(sizes)).select(
        "model", "registros_treino", "registros_teste", "taxa_risco_treino", "taxa_risco_teste",
        "accuracy", "precision", "recall", "f1", "roc_auc", "pr_auc", "flagged",
    )


def split_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and label rate on each side of the split."""
    side = F.when(F.col("side") == "train", "treino").otherwise("teste")
    return stratified_split(spark, base_dir).groupBy(side.alias("amostra")).agg(
        F.count("*").alias("registros"), (100 * F.avg(LABEL)).alias("taxa_risco"))
