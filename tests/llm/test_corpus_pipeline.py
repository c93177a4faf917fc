import os

import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="needs the tokenizer files")


def test_each_stage_takes_effect(spark):
    say = lambda k: " ".join(f"plain{i * k % 997}" for i in range(1, 200))
    passage = " ".join(f"shared{i}" for i in range(40))
    # Made-up texts: clean ones, a copy, junk, a passage in two documents and an invented password.
    texts = [say(k) for k in range(1, 60)] + [say(1) + " end"] + ["### " * 300, None, "", say(61) + passage, say(62) + passage, say(63) + " password: Xy7kQ2pLm9Zt4 ok"]
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 9}", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    seen = []
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        seen.append({r["doc_id"]: r.asDict() for r in docs.collect()})
    good, single, cut, clean, packed = seen
    assert set(good) == {*range(60), 63, 64, 65}
    assert set(single) == set(cut) == set(clean) == set(packed) == set(good) - {59}
    assert "shared9" not in cut[63]["text"] and "plain61" in cut[63]["text"] and cut[63]["n_chars"] == len(cut[63]["text"])
    assert clean[65]["text"] == single[65]["text"].replace("password: Xy7kQ2pLm9Zt4", "[secret]")
    assert clean[3] == single[3]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert docs.count() == 0


def test_texts_without_or_with_equal_ids_are_not_lost(spark):
    # Made-up texts: two different ones under id 7, one of them a copy of document 1, and some without an id.
    say = lambda k: " ".join(f"plain{i * k % 997}" for i in range(1, 200))
    rows = [(1, say(1)), (7, say(1) + " end"), (7, say(2)), (7, say(2)), (8, say(3)), (8, say(4)), (None, say(5)), (None, say(6)), (None, say(4) + " end")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    found = sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str)
    assert found == sorted([(1, say(1)), (7, say(2)), (8, say(3)), (8, say(4)), (None, say(5)), (None, say(6))], key=str)
