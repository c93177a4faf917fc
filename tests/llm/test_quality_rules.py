import re
from collections import Counter

from panelwise.llm import quality_rules

# Made up for the test: repeated lines and words, odd white space, missing and very long texts.
TEXTS = [
    "a b c a b c", "\n\nx\nx\n\n x\nx", None, "", "  ", "é é é é", "a\n\na\n", "x" * 5000 + " #" + "x" * 5000, "\n", "\x1c a\xa0b\vc",
    " ".join(f"word{i}" for i in range(300)), " ".join(["same thing"] * 200), " ".join(f"w{i}###" for i in range(200)),
]


def measured_by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = Counter(x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), sum(lines.values()) - len(lines), len(inside))


def test_measures_equal_plain_counts(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS * 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    found = quality_rules.text_measures(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        assert tuple(r[m] for m in quality_rules.MEASURES[:5]) == measured_by_hand(r["row"]["text"])
        assert r["row"]["n_words"] == "clash"


def test_junk_goes_and_clean_texts_stay(spark):
    clean = [" ".join(f"plain{i * j % 997}" for i in range(1, 200)) for j in range(1, 60)]
    docs = spark.createDataFrame(list(enumerate(clean + TEXTS)), "doc_id long, text string")
    measured = quality_rules.text_measures(docs)
    kept = {r["row"]["doc_id"]: r["kept"] for r in quality_rules.judge(measured, quality_rules.learn_quality(measured)).collect()}
    assert len(kept) == len(clean) + len(TEXTS)
    assert all(kept[i] for i in range(len(clean)))
    assert not kept[len(clean) + TEXTS.index(None)]
    assert not kept[len(kept) - 1] and not kept[len(kept) - 2]


def test_accuracies_recover_planted_votes():
    # Made-up votes: two informative rules and one that never has an opinion.
    found = quality_rules.fit_votes({"++0": 9000, "--0": 900, "+-0": 300, "-+0": 300, "000": 10})
    assert found["++0"] > 0.99 > 0.5 > found["--0"]


def test_empty_table(spark):
    measured = quality_rules.text_measures(spark.createDataFrame([], "doc_id long, text string"))
    assert quality_rules.judge(measured, quality_rules.learn_quality(measured)).count() == 0
