"""Secret scan with corpus-wide ownership frequency.

Patterns find candidates in every whole text.  Whether a candidate looks like a
live credential depends on the corpus: a value that many owners and
repositories repeat is a copied example, one that a single owner holds is not.
Values are compared by hash only, so none leaves its text.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwise.llm.staging import staged

#: The firm kinds, which always count, then kinds that count only for owner-specific values.
KINDS = ["assign", "access", "hex", "provider", "web_token", "private_key", "url_login"]
FIRM = 3
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ASSIGN_WORDS = ("passw", "secret", "token", "api")
_OTHERS = {
    "access": ("AKIA", re.compile(r"AKIA[A-Z0-9]{12,}")),
    "provider": ("_", re.compile(r"\b(?:gh[pousr]|glpat|xox[abp]|sk_live)[_-][A-Za-z0-9_-]{20,}")),
    "web_token": ("eyJ", re.compile(r"\beyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}")),
    "private_key": ("PRIVATE KEY", re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----")),
    "url_login": ("://", re.compile(r"(?<=://)[^\s/:@]+:[^\s/:@]+(?=@)")),
}
_HEX = re.compile(r"[0-9a-f]{32,}")

SPAN = "struct<start:int,end:int,kind:int,value:long,random:boolean>"


def looks_random(value: str) -> bool:
    """At least 3 bits of entropy a character, and more than one kind of character."""
    n = len(value)
    bits = -sum(c / n * math.log2(c / n) for c in Counter(value).values())
    return bits >= 3 and any(c.isdigit() for c in value) and any(c.isalpha() for c in value)


def find_candidates(text: str) -> list[tuple[int, int, int, str]]:
    """Start, end (code points), kind and secret value of every candidate, by start and kind."""
    found = [(m.start(), m.end(), 2, m[0]) for m in _HEX.finditer(text)]
    low = text.lower()
    if any(w in low for w in _ASSIGN_WORDS):
        found += [(m.start(), m.end(), 0, m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    for kind, (hint, pattern) in _OTHERS.items():
        if hint in text:
            found += [(m.start(), m.end(), KINDS.index(kind), m[0]) for m in pattern.finditer(text)]
    return sorted(found)


def scan(docs: DataFrame, text_col: str, owner_col: str, repo_cols: list[str], carry: list[str]) -> DataFrame:
    """``row`` (the carried columns), ``uid``, ``owner``, ``repo`` and the candidate ``spans`` of every text."""
    source = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in carry)).alias("row"), F.monotonically_increasing_id().alias("uid"),
        F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
        F.to_json(F.array(*(F.col(c).cast("string") for c in repo_cols))).alias("repo"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.int32()), ("value", pa.int64()), ("random", pa.bool_())]))
        for batch in batches:
            spans = []
            for text in batch.column("text"):
                spans.append([
                    {"start": a, "end": b, "kind": k, "random": looks_random(v),
                     "value": int.from_bytes(hashlib.blake2b(v.encode(), digest_size=8).digest(), "little", signed=True)}
                    for a, b, k, v in find_candidates(text.as_py() or "")])
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(spans, kind)], ["row", "uid", "owner", "repo", "spans"])

    schema = T.StructType([*source.schema.fields[:4], T.StructField("spans", T.ArrayType(T._parse_datatype_string(SPAN)))])
    return source.mapInArrow(run, schema)


def ownership(scanned: DataFrame) -> DataFrame:
    """For every candidate value, the number of distinct owners and repositories that hold it."""
    return (scanned.select("owner", "repo", F.explode("spans.value").alias("value")).distinct()
            .groupBy("value").agg(F.count_distinct("owner").alias("owners"), F.count_distinct("repo").alias("repos")))


def judge_secrets(scanned: DataFrame, example_owners: int = 3) -> DataFrame:
    """Add ``owners``, ``repos`` and ``live`` to the spans; spans of the non-firm kinds stay only where live.

    A value held by ``example_owners`` owners or more is a copied example;
    another one is live-looking if it also looks random.
    """
    known = scanned.select("uid", F.explode("spans").alias("s")).join(
        ownership(scanned).withColumnRenamed("value", "v"), F.col("s.value") == F.col("v"))
    live = F.col("s.random") & (F.col("owners") < example_owners)
    known = (known.withColumn("live", live).filter((F.col("s.kind") < FIRM) | F.col("live")).groupBy("uid")
             .agg(F.sort_array(F.collect_list(F.struct("s.start", "s.end", "s.kind", "owners", "repos", "live"))).alias("found")))
    return scanned.drop("spans").join(known, "uid", "left")


def redact(text: Column, spans: Column, mark: str) -> Column:
    """The text with every stretch that the spans (by start) cover replaced by ``mark``."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(done: Column, s: Column) -> Column:
        between = F.substring(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        out = F.concat(done["out"], between, F.when(s["start"] >= done["at"], F.lit(mark)).otherwise(F.lit("")))
        return F.struct(out.alias("out"), F.greatest(done["at"], s["end"]).alias("at"))

    return F.aggregate(spans, start, step, lambda d: F.concat(d["out"], F.substring(text, d["at"] + 1, F.length(text))))


def _listed(spans: Column) -> Column:
    """``kind:start:end`` by start, then kind, comma-joined."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"])))
    names = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(ordered, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document; the source is the owner, its texts of one language are a repository."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    judged = judge_secrets(staged(scan(docs, "text", "source", ["source", "lang"], ["doc_id"]), "secret-candidates"))
    found = F.coalesce("found", F.from_json(F.lit("[]"), judged.schema["found"].dataType))
    judged = judged.withColumn("found", found)
    count = lambda test: F.size(F.filter("found", test)).cast("long")
    of_kind = lambda k: count(lambda s: s["kind"] == k).alias(f"n_{KINDS[k]}")
    return judged.select(
        "row.doc_id", *map(of_kind, range(FIRM)),
        F.sha2(_listed(F.filter("found", lambda s: s["kind"] < FIRM)), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"),
        count(lambda s: s["live"]).alias("n_live"), count(lambda s: ~s["live"]).alias("n_examples"))
