import random
from collections import Counter

import numpy as np

from panelwise.llm import repeats


def kept_by_hand(texts, size):
    """Count every string of ``size`` bytes and mark those that start more than once."""
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i:i + size] for r in raw for i in range(len(r) - size + 1))
    out = []
    for r in raw:
        gone = np.zeros(len(r), bool)
        for i in range(len(r) - size + 1):
            if seen[r[i:i + size]] > 1:
                gone[i:i + size] = True
        edges = np.diff(np.concatenate([[0], gone, [0]]).astype(int))
        out.append((len(r), int(gone.sum()), int((edges == 1).sum()), bytes(b for b, g in zip(r, gone) if not g)))
    return out


def made_up_texts():
    rnd = random.Random(4)
    say = lambda n: "".join(rnd.choice("abcdé ") for _ in range(n))
    passage, long_one = say(90), say(400)
    texts = [None, "", "a" * 500, "ab" * 150, say(60) + passage + say(50), say(3) + passage, passage, long_one, long_one, long_one[:200] + say(9) + long_one[190:], "x"]
    return texts + [say(40) + passage[k:] + say(30) for k in range(0, 40, 7)] + [say(200) for _ in range(10)] + ["a" * 39 + "b", "b" + "a" * 41]


def test_removed_bytes_equal_counting(spark, monkeypatch):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    for size, step in ((40, 1 << 22), (40, 100), (200, 1 << 22)):
        monkeypatch.setattr(repeats, "_STEP", step)
        found = {r["row"]["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in repeats.remove_repeats(docs, size).collect()}
        assert [found[i] for i in range(len(texts))] == kept_by_hand(texts, size)


def test_suffix_order_equals_plain_sort():
    rnd = random.Random(6)
    for letters in (b"ab", b"a", b"\x00\xffabc"):
        texts = [bytes(rnd.choice(letters) for _ in range(rnd.randint(12, 60))) for _ in range(20)]
        length = np.array([len(t) for t in texts])
        start = np.cumsum(length) - length
        wanted = np.concatenate([np.arange(s, s + n - 9) for s, n in zip(start, length)])
        data = b"".join(texts)
        order = repeats.suffix_array(np.frombuffer(data, np.uint8), np.repeat(start + length, length), wanted, 10)
        assert [data[i:i + 10] for i in order] == sorted(data[i:i + 10] for i in wanted)


def test_repeated_rows_and_empty_table(spark):
    text = "".join(chr(97 + i * i % 23) for i in range(300))
    docs = spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")
    assert [r["n_removed"] for r in repeats.remove_repeats(docs).collect()] == [300, 300]
    assert repeats.remove_repeats(docs.limit(0)).count() == 0
