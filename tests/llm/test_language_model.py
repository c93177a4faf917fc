import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from panelwise.llm import language_model as lm


def made_up_texts():
    """Two invented languages with endings of their own, and odd rows."""
    rnd = random.Random(9)
    words = [[a + b + end for a in "bdfgk" for b in "aeiou" for end in ends] for ends in (("ung", "keit"), ("eau", "ion"))]
    texts = [" ".join(rnd.choice(words[i % 2]) for _ in range(rnd.randint(20, 80))) for i in range(400)]
    return texts + [None, "", "  ", "New words only HERE", "x" * 4000, "É é"]


def test_counts_and_held_out_gain(spark, monkeypatch):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    words = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for t in texts]
    count = Counter(w for i, x in enumerate(words) if i % 7 != 2 for w in x)
    total = sum(count.values())
    for frequent in (1 << 17, 10):
        monkeypatch.setattr(lm, "FREQUENT", frequent)
        found = {r["row"]["doc_id"]: r for r in lm.score_texts(docs, F.col("doc_id") % 7 == 2).collect()}
        assert len(found) == len(texts)
        for i, x in enumerate(words):
            assert (found[i]["n_tokens"], found[i]["n_known"], found[i]["train_tokens"]) == (len(x), sum(count[w] > 0 for w in x), total)
            assert abs(found[i]["base_score"] - sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in x)) < 1e-6
        held = [r for i, r in found.items() if i < 400 and r["held_out"]]
        assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held) + 0.15 * sum(r["n_tokens"] for r in held)
    assert lm.score_texts(docs.limit(0), F.lit(False)).count() == 0


def by_hand(words, at, held, model):
    """Log10 chance of every distinct token, and of any unseen one of each slot, at one place: plain loops over the features."""
    token, bounds = lm.tokens(pa.array([" ".join(words)]))
    rows = lm.feature_rows(token, bounds, len(model.weights))
    softmax = lambda scores: [math.exp(s) / sum(map(math.exp, scores)) for s in scores]
    classes = softmax([float(model.classes[c]) + sum(float(model.weights[r, c]) for r in rows[0, :, at]) for c in range(lm.WIDTH)])
    kind, slot = int(token[at]) % lm.WIDTH, int(token[at]) // lm.WIDTH % lm.WIDTH
    slots = softmax([float(model.slots[kind, s]) + sum(float(model.weights[r, s]) for r in rows[1, :, at]) for s in range(lm.WIDTH)])
    return math.log10(classes[kind] * slots[slot] / (held[0, kind, slot] + held[1, kind, slot] + 1))


def test_scores_equal_plain_loops(spark):
    texts = ["a b c a b", "b a c c", "", "c a b a", "a b", "b b a unseen", "a c"] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    held_out = F.col("doc_id") % 7 == 5
    training = docs.filter(~held_out).select("text", F.pmod(F.xxhash64(F.col("doc_id").cast("string"), "text"), F.lit(lm.SLICES)).alias("slice"))
    model, held = lm.fit(training, lm.count_words(training))
    assert np.abs(model.weights).max() > 0.1
    count = Counter(w for i, t in enumerate(texts) if i % 7 != 5 for w in [*t.split(), None])
    for r in lm.score_texts(docs, held_out).collect():
        words = texts[r["row"]["doc_id"]].split()
        want = sum(by_hand(words, i, held, model) + math.log10(count[w] + 1) for i, w in enumerate([*words, None]))
        assert abs(r["score"] - want) < 1e-4


def test_chances_sum_to_one():
    token, bounds = lm.tokens(pa.array(["a b c", None, "d"]))
    weights = np.random.default_rng(1).normal(size=(4096, lm.WIDTH)).astype(np.float32)
    for rows in lm.feature_rows(token, bounds, 4096):
        assert np.allclose(lm.chances(rows, np.zeros(lm.WIDTH, np.float32), weights).sum(axis=1), 1, atol=1e-5)


def test_gradient_equals_plain_loops():
    """Seen less expected meetings are the slope of the texts' log-likelihood."""
    token, bounds = lm.tokens(pa.array(["a b c a b d", "b a", ""]))
    rng = np.random.default_rng(2)
    shares = np.full((lm.WIDTH, lm.WIDTH), -math.log(lm.WIDTH), np.float32)
    model = lm.Model(rng.normal(size=(4096, lm.WIDTH)).astype(np.float32), shares[0], shares)
    sums = np.zeros((2, 4096, lm.WIDTH), np.float32)
    lm.tally(token, bounds, model, sums)
    likelihood = lambda: lm.log_chances(token, bounds, model).sum() * math.log(10)
    row = int(lm.feature_rows(token, bounds, 4096)[1, 0, 1])
    for choice in range(lm.WIDTH):
        kept = model.weights[row, choice]
        model.weights[row, choice] = kept + 0.01
        up = likelihood()
        model.weights[row, choice] = kept - 0.01
        slope = (up - likelihood()) / 0.02
        model.weights[row, choice] = kept
        assert abs(slope - (sums[0] - sums[1])[row, choice]) < 1e-2


def test_context_tells_words_of_one_class_apart(spark):
    """Made-up texts over words of one ending: two words before decide the next, one word before leaves two."""
    names = [f"{a}{b}ung" for a in "bdfgklmn" for b in "aeiou"]
    rnd = random.Random(4)
    texts = []
    for _ in range(300):
        at = [rnd.randrange(40), rnd.randrange(40)]
        while len(at) < 60:
            at.append((3 * at[-1] + at[-2] % 2 + 1) % 40)
        texts.append(" ".join(names[i] for i in at))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    held = lm.score_texts(docs, F.col("doc_id") % 7 == 2).filter("held_out").agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert held[0] > held[1] + 0.8 * held[2]
