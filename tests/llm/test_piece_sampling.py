import hashlib
import math
import os
from collections import Counter

import numpy as np
import pytest

from panelwise.llm import piece_sampling as ps

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="needs the model file")
TEXTS = ["hello world", "  two  spaces\tand\n\nlines ", "é漢字\U0001F600 ▁x", "a", "", None, "word " * 4000, "x" * 3000, "hello world"]


def every_path(tables, node):
    first, cum, follow, _, logp = tables
    last = first[node + 1] if node + 1 < len(first) else len(cum)
    for arc in range(first[node], last):
        for rest, score in every_path(tables, follow[arc]) if follow[arc] >= 0 else [((), 0.0)]:
            yield (arc, *rest), score + logp[arc]


def test_samples_are_distinct_and_decode(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, sample string")
    samples = ps.sample_pieces(docs, MODEL, k=3)
    found = ps.decode_pieces(samples, MODEL).collect()
    for r in found:
        assert r["decoded"] == (TEXTS[r["doc_id"]] or "").replace("▁", " ")
        assert r["log_prob"] <= 0 and r["log_inclusion"] <= 0
    assert len({(r["doc_id"], tuple(r["pieces"])) for r in found}) == len(found)
    count = Counter(r["doc_id"] for r in found)
    assert count[0] == 3 and count[6] == 3 and count[4] == count[5] == 1
    again = ps.sample_pieces(docs.repartition(4), MODEL, k=3).collect()
    assert sorted(map(tuple, (r[:3] for r in again))) == sorted(map(tuple, (r[:3] for r in found)))
    assert ps.sample_pieces(docs.limit(0), MODEL).count() == 0


def test_draws_follow_sampling_without_replacement():
    lattices = ps.Lattices(MODEL, 0.3)
    start = lattices.nodes([" the", " at"])
    tables = lattices.tables
    paths = {a + b: math.exp(x + y) for a, x in every_path(tables, start[0]) for b, y in every_path(tables, start[1])}
    assert abs(sum(paths.values()) - 1) < 1e-6
    seen, turns = Counter(), 6000
    for t in range(turns):
        free = [ps.free_paths(tables, start, np.array([2 * t, 2 * t + 1], np.uint64) * np.uint64(977), turn) for turn in range(2)]
        found = ps.top_segmentations(tables, start, free, 2, np.random.default_rng(t))
        seen[tuple(tuple(map(int, p)) for p, _, _ in found)] += 1
    likely = sorted(paths, key=paths.get, reverse=True)[:4]
    for a in likely:
        for b in likely:
            want = turns * paths[a] * paths[b] / (1 - paths[a]) if a != b else 0
            assert abs(seen[a, b] - want) <= 5 * math.sqrt(want) + 1


def test_documents_are_decoded_too(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ps, "_DECODED", 50)
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = ps.sampled_documents(spark, str(tmp_path), os.path.dirname(MODEL)).collect()
    assert {r["doc_id"] for r in found} == set(range(len(TEXTS)))
    for r in found:
        assert r["decoded_md5"] == hashlib.md5((TEXTS[r["doc_id"]] or "").replace("▁", " ").encode()).hexdigest()
