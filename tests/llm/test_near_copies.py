import random
import re

import numpy as np

from panelwise.llm import near_copies
from panelwise.llm.components import components


def groups_by_hand(rows, size, percent):
    """Compare all pairs of full shingle sets."""
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + size]) for k in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                both = len(sets[i] & sets[j])
                if both and 100 * both >= percent * len(sets[i] | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
    return {i: (len(sets[i]), group[i]) for i in sets}


def made_up_texts():
    """Base texts with copies that differ in a few words, plus odd rows."""
    rnd = random.Random(3)
    word = lambda: "".join(rnd.choice("abcdefgh") for _ in range(4))
    texts = [None, "", " \n", "one", "One", "two words", "a b c", "x" * 3000, "x" * 3000 + " y"]
    for _ in range(4):
        base = [word() for _ in range(rnd.randint(40, 200))]
        for edits in (0, 0, 1, 1, 2, 2, 3, 5, 8, 12):
            copy = list(base)
            for _ in range(edits):
                copy[rnd.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    return texts


def test_groups_equal_all_pairs(spark):
    rows = list(enumerate(made_up_texts(), start=5))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, component string")
    for size, percent in ((3, 85), (5, 80)):
        found = near_copies.near_copy_groups(docs, size, percent).collect()
        assert {r["id"]: (r["n_shingles"], r["component_id"]) for r in found} == groups_by_hand(rows, size, percent)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g"), (1, "a b c d e f g"), (2, "a b c d e f g"), (3, None)], "doc_id long, text string")
    assert sorted((r["id"], r["component_id"]) for r in near_copies.near_copy_groups(docs).collect()) == [(1, 1), (1, 1), (2, 1), (3, 3)]
    assert near_copies.near_copy_groups(docs.limit(0)).count() == 0


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100, 140)] + [(7, 9)], "a long, b long")
    found = {r["id"]: r["component"] for r in components(links).collect()}
    assert all(found[i] == 100 for i in range(100, 141)) and found[9] == 7


def test_likelihood_estimate_is_close():
    rng = np.random.default_rng(1)
    errors = []
    for share in (0.5, 0.7, 0.85, 0.95):
        pool = rng.integers(0, 1 << 63, 4000, dtype=np.uint64)
        common = int(share * 1000)
        one, two = pool[:1000], np.concatenate([pool[:common], pool[2000:3000 - common]])
        sketch = near_copies.set_sketch(np.concatenate([one, two]), np.array([0, 1000, 2000]))
        true = common / (2000 - common)
        errors.append(near_copies.joint_estimate(sketch[:1], sketch[1:], np.array([1000.0]), np.array([1000.0]))[0] - true)
    assert np.abs(errors).max() < 0.15


def test_different_texts_under_one_id_keep_their_links(spark, tmp_path):
    one, two = ("a b c d e f g h", "r s t u v w x y z")
    rows = [(1, "q"), (4, one), (4, two), (5, one), (9, two), (9, two), (None, one), (None, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = [(r["doc_id"], r["component_id"], r["kept"]) for r in near_copies.near_copies(spark, str(tmp_path)).collect()]
    want = [(1, 1, True), (4, 4, True), (4, 4, True), (5, 4, False), (9, 4, False), (9, 4, False), (None, 4, False), (None, None, True)]
    assert sorted(found, key=str) == sorted(want, key=str)
