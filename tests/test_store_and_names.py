import numpy as np
import pytest
from pyspark.sql import functions as F
from panelwise import config
from panelwise.functions import text
from panelwise.operators import models
from panelwise.sources.tables import _STORE


def test_all_characters_fold(spark):
    row = spark.range(1).select(text.fold_accents(F.lit("Йод ① ção ½ ﬁ")).alias("x")).first()
    assert row["x"] == "Иод 1 cao 1⁄2 fi"
    assert text.header_key("  Instituição  de ENSINO ") == "instituicao de ensino"


def test_paths_keep_their_store(spark):
    paths = ["hdfs://host:8020/data/a", "gs://bucket/a", "abfss://box@account.dfs/a", "file:/data/a", "/data/a"]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    found = [r[0] for r in df.select(F.regexp_extract("path", _STORE, 0)).collect()]
    assert found == ["hdfs://host:8020", "gs://bucket", "abfss://box@account.dfs", "file:", ""]


def test_terms_carry_their_own_names(spark):
    """Coefficients against the minimiser of the same objective, found by Newton steps."""
    rng = np.random.default_rng(3)
    rows = [(float(rng.normal()), "abc"[rng.integers(3)], "xy"[rng.integers(2)]) for _ in range(400)]
    label = [int(v + 2 * (a == "c") - 1.5 * (b == "x") + rng.normal() > 0) for v, a, b in rows]
    df = spark.createDataFrame([(*r, y) for r, y in zip(rows, label)], "v double, one string, two string, target_risco int")
    found = dict(models.logistic_coefficients(models.train_logistic(df, ["v"], ["one", "two"])))
    v = np.array([r[0] for r in rows])
    y = np.array(label, float)
    x = np.column_stack([(v - v.mean()) / v.std(), *([r[1] == k for r in rows] for k in "abc"), *([r[2] == k for r in rows] for k in "xy"), np.ones(len(v))]).astype(float)
    weight = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (1 - y).sum()))
    w, ridge = np.zeros(x.shape[1]), np.diag([1.0] * (x.shape[1] - 1) + [0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge, x.T @ (weight * (p - y)) + ridge @ w)
    want = dict(zip(["v", "one=a", "one=b", "one=c", "two=x", "two=y", "intercept"], w))
    assert found.keys() == want.keys()
    assert all(abs(found[k] - want[k]) < 5e-3 for k in want)


def test_cluster_without_checkpoint_folder_fails(tmp_path):
    from types import SimpleNamespace

    from panelwise.session import ensure_checkpoint_dir

    # A stand-in for a cluster's session, made up for this test.
    cluster = SimpleNamespace(conf={}, sparkContext=SimpleNamespace(master="yarn"))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(cluster, str(tmp_path / "own"))
    assert not (tmp_path / "own").exists()
