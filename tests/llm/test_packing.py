import os
import zlib
from collections import Counter

import numpy as np
import pytest

from panelwise.llm import packing, token_pieces

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
TEXTS = ["one two  three", None, "", " ", "Á x <|endoftext|>a's don't 12 3", "a\xa0b Σας ΣΑΣ", "word " * 3000, "x" * 3000, "one two  three"]


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizer file")
def test_pieces_equal_plain_tokens_and_pack_without_gaps(spark):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(TOKENIZER)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, length string")
    pieces = token_pieces.token_pieces(docs, TOKENIZER, 256, with_ids=True)
    want = []
    for i, text in enumerate(TEXTS):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        want += [(i, at // 256, at, len(part := ids[at:at + 256]), zlib.crc32(np.array(part, "<u4").tobytes()), part) for at in range(0, len(ids), 256)]
    assert sorted(tuple(r) for r in pieces.collect()) == want
    packed = packing.pack(pieces.drop("ids"), 256).collect()
    assert sorted(tuple(r)[:5] for r in packed) == [w[:5] for w in want]
    ends = {}
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 256 and len(ends) <= sum(w[3] for w in want) // 256 + 2
    assert packing.pack(pieces.drop("ids").limit(0), 256).count() == 0


def test_plan_uses_every_piece_once_and_few_sequences():
    rng = np.random.default_rng(2)
    mixed = rng.integers(1, 101, 20_000).tolist()
    # Lengths with the fewest sequences that can hold them (for the mixed ones, a lower bound).
    for lengths, least in (([1] * 5000, 50), ([60] * 7, 7), (mixed, -(-sum(mixed) // 100)), ([51] * 30 + [49] * 30 + [34] * 300, 180), ([100] * 5, 5)):
        wanted = Counter(lengths)
        plan = packing.plan_sequences(dict(wanted), 100)
        used = Counter()
        for times, pattern in plan:
            assert sum(n * k for n, k in pattern) <= 100
            used.update({n: k * times for n, k in pattern})
        assert used == wanted
        assert sum(times for times, _ in plan) <= (1.01 * least if lengths is mixed else least)


def test_knapsack_is_optimal():
    pattern = packing.best_pattern(np.array([3, 5, 7]), np.array([3.0, 5.1, 7.0]), 11)
    assert sum(n * k for n, k in pattern.items()) <= 11 and pattern == Counter({5: 1, 3: 2})


def test_priced_patterns_place_nearly_all_tokens():
    # Many lengths with few pieces each, as long texts leave them.
    lengths = np.random.default_rng(4).lognormal(5, 1.2, 8000).astype(int) % 1023 + 1
    left = dict(Counter(lengths.tolist()))
    groups = packing.priced_patterns(left, 1024)
    placed = sum(times * n * k for times, pattern in groups for n, k in pattern.items())
    assert placed + sum(n * k for n, k in left.items()) == lengths.sum() and min(left.values()) >= 0
    assert placed > 0.9 * lengths.sum()
