import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelwise.llm import infill

# Made up for the test: marks inside texts, characters of one to four bytes, long and empty texts.
TEXTS = [None, "", "a", "é", "two words", "It’s naïve — 数据 🎈🎈 ok", "has <S> inside", "<", "<P", "ab<", "x" * 70_000, "line\n" * 9_000 + "é", "🎈" * 50, " \t\n"]


def plain_version(doc_id, text, unit):
    text = text or ""
    units = re.findall(r"(?s)[A-Za-z]+|[^A-Za-z]", text) if unit == "word" else list(text)
    h = [int(hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()[8 * i:8 * i + 8], 16) for i in range(4)]
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text, text
    spm = h[3] % 100 < 20
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(units), "spm" if spm else "psm", len(prefix), len(middle), output, text


@pytest.mark.parametrize("unit", ["word", "character"])
def test_equals_plain_version_and_restores(spark, unit):
    rows = [(None if i == 7 else i % 97, TEXTS[i % len(TEXTS)], "clash") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    out = infill.infill_texts(docs, unit=unit).withColumn("restored", infill.restored_text(F.col("output"), F.col("form")))
    want = [plain_version(d, t, unit) for d, t, _ in rows]
    assert sorted(map(repr, map(tuple, out.collect()))) == sorted(map(repr, want))
    assert {w[2] for w in want} == {"plain", "psm", "spm"}
    assert infill.infill_texts(docs.limit(0), unit=unit).count() == 0


def test_places_convert_both_ways():
    text = "aé数🎈b" * 40 + "tail"
    places = infill.Places(np.frombuffer(text.encode(), np.uint8))
    chars = np.arange(len(text) + 1)
    at = np.array([len(text[:i].encode()) for i in chars])
    assert (places.to_bytes(chars) == at).all() and (places.to_chars(at) == chars).all()


def test_every_document_of_the_table(spark, odd_dir):
    got = {r["doc_id"]: r for r in infill.infilled_documents(spark, odd_dir).collect()}
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    assert set(got) == {d["doc_id"] for d in docs}
    for doc_id, text in docs:
        want = plain_version(doc_id, text, "word")
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in want[5:]]
        assert tuple(got[doc_id])[:5] == want[:5] and [got[doc_id]["output_sha256"], got[doc_id]["restored_sha256"]] == digests
