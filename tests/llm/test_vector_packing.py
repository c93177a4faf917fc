import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from panelwise.llm import vector_packing
from panelwise.llm.vector_packing import Limits

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def check(rows, examples, limits, cut):
    """Every id in exactly one piece, sequences gapless and within all limits; returns their lengths."""
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        ids, flags = examples[r["key"]]
        assert r["example_tokens"] == len(ids) and r["length"] > 0
        part = slice(r["start"], r["start"] + r["length"])
        assert zlib.crc32(np.array(ids[part], "<u4").tobytes()) == r["ids_crc32"] and sum(flags[part]) == r["loss_tokens"]
        pieces[r["key"]].append((r["start"], r["length"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"], r["loss_tokens"]))
    for key, (ids, flags) in examples.items():
        at = 0
        for start, length in sorted(pieces[key]):
            assert start == at
            at += length
        assert at == len(ids)
        if not cut and len(ids) <= limits.tokens and sum(flags) <= limits.loss_tokens and ids:
            assert len(pieces[key]) == 1
    for held in sequences.values():
        at = 0
        for offset, length, _ in sorted(held):
            assert offset == at
            at += length
        assert at <= limits.tokens and len(held) <= limits.examples and sum(h[2] for h in held) <= limits.loss_tokens
    return [sum(h[1] for h in held) for held in sequences.values()]


@pytest.mark.parametrize("cut", [False, True])
@pytest.mark.parametrize("pool", [2_000, 10**9])
def test_examples_keep_all_limits(spark, monkeypatch, cut, pool):
    rng = np.random.default_rng(4)
    sizes = [0, 1, 300, 64, 64, 64] + [1] * 200 + rng.integers(1, 60, 900).tolist()
    examples = {i: (rng.integers(0, 49_000, n).tolist(), (rng.random(n) < (i % 3) / 2).tolist()) for i, n in enumerate(sizes)}
    df = spark.createDataFrame([(i, *e, "clash") for i, e in examples.items()], "id long, ids array<int>, loss array<boolean>, length string").repartition(3, "id")
    limits = Limits(64, 8, 40)
    monkeypatch.setattr(vector_packing, "POOL_TOKENS", pool)
    packed = vector_packing.pack_examples(df, limits, "id", loss_col="loss", cut=cut).collect() if pool > 10**6 else in_this_process(df, limits, cut)
    lengths = check(packed, examples, limits, cut)
    total = sum(sizes)
    assert len(lengths) <= 1.35 * max(total / 64, len(sizes) / 8, sum(sum(f) for _, f in examples.values()) / 40)
    if cut:
        assert all(n & (n - 1) == 0 for n in lengths)
    for row in packed:
        assert examples[row["key"]][0][row["start"]:row["start"] + row["length"]] == row["ids"]


def in_this_process(df, limits, cut):
    """Pack without Spark's workers, which would not see a changed pool size."""
    runs, rows = [], [r for r in df.collect() if r["ids"]]
    for at in range(0, len(rows), 37):
        part = rows[at:at + 37]
        flags = [f for r in part for f in r["loss"]]
        runs.append(vector_packing.Examples(
            pa.array([r["id"] for r in part]), np.array([i for r in part for i in r["ids"]], np.uint32),
            np.concatenate([[0], np.cumsum([len(r["ids"]) for r in part])]), np.concatenate([[0], np.cumsum(flags)]),
        ))
    return [row for batch in vector_packing.pack_stream(iter(runs), limits, cut, True) for row in batch.to_pylist()]


def test_odd_examples(spark):
    df = spark.createDataFrame([(None, [5, 6], None), (None, [7], [None]), (3, None, None), (3, [], [])], "id long, ids array<int>, loss array<boolean>")
    out = vector_packing.pack_examples(df.coalesce(1), Limits(4, 4, 4), "id", loss_col="loss").collect()
    assert sorted((r["key"], r["ids"], r["loss_tokens"]) for r in out) == [(None, [5, 6], 2), (None, [7], 0)]
    assert vector_packing.pack_examples(df.limit(0), Limits(4, 4, 4), "id").count() == 0


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizer file")
def test_documents_without_padding(spark, odd_dir):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(TOKENIZER)
    examples = {}
    for doc_id, text in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect():
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        examples[doc_id] = (ids, [True] * len(ids))
    rows = [{**r.asDict(), "key": r["doc_id"], "example_tokens": r["doc_tokens"]} for r in vector_packing.packed_examples(spark, odd_dir).collect()]
    lengths = check(rows, examples, Limits(2048, 128, 2048), True)
    assert all(n & (n - 1) == 0 for n in lengths)
    assert sum(n < 2048 for n in lengths) <= 11 * spark.read.parquet(f"{odd_dir}/documents.parquet").rdd.getNumPartitions()
