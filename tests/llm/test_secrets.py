import re

from panelwise.llm import secrets

# Credentials below are made up for the test.
LIVE = "ghp_a8Fk2Lq09ZxYw7Vt6Rs5Uu4P"
COPIED = "ghp_Ex4mpLe0Ex4mpLe1Ex4mpLe2Ex"
ROWS = [
    (1, f"say {LIVE} now", "s1"), (2, f"use {COPIED}", "s1"), (3, f"use {COPIED}", "s2"), (4, f"{COPIED} and password: hunter2hunter2", "s3"),
    (5, None, "s1"), (6, "", None), (7, "token=abc secret=token=abcdefgh é API-key: x apikey = 'abcdefgh9'", "s2"),
    (8, "AKIAABCDEFGH AKIAABCDEFGHIJKL " + "0123456789abcdef" * 3, "s9"), (9, "plain " * 50_000, "s1"), (1, f"say {LIVE} now", "s1"),
]


def spans_of(spark, rows):
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, source string, spans string")
    found = secrets.judge_secrets(secrets.scan(docs, "text", "source", ["source"], docs.columns))
    return [(r["row"]["doc_id"], [(secrets.KINDS[s["kind"]], s["start"], s["end"], s["live"]) for s in r["found"] or []]) for r in found.collect()]


def test_copied_examples_differ_from_owned_credentials(spark):
    found = dict(spans_of(spark, ROWS))
    assert found[1] == [("provider", 4, 4 + len(LIVE), True)]
    assert found[2] == found[3] == []  # three owners show the same value
    assert [s[0] for s in found[4]] == ["assign"]
    assert found[5] == found[6] == found[9] == []


def test_firm_kinds_always_stay(spark):
    found = dict(spans_of(spark, ROWS))
    text = ROWS[6][1]
    plain = [m.span() for m in re.finditer(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""", text) if len(m[2]) >= 8]
    assert [s[1:3] for s in found[7]] == plain and len(plain) == 2
    assert [s[:3] for s in found[8]] == [("access", 13, 29), ("hex", 30, 78)]


def test_repeated_rows_and_empty_table(spark):
    assert len(spans_of(spark, ROWS)) == len(ROWS)
    assert spans_of(spark, []) == []
