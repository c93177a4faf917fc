"""Turn raw documents into packed training sequences, stage by stage.

Every stage takes what its predecessor kept, written as Parquet and read again,
so a run survives lost executors and each stage's result can be looked at.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.llm import near_copies, packing, quality_rules, repeats, secrets
from panelwise.llm.staging import staged
from panelwise.llm.token_pieces import token_pieces

SEQUENCE = 4096


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the learnt quality rules reject; null and empty texts are among them."""
    learnt = quality_rules.learn_quality(quality_rules.text_measures(docs, carry=["doc_id"]))
    return quality_rules.judge(quality_rules.text_measures(docs), learnt).filter("kept").select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id in each group of near copies (five words, 0.8); repeated rows count once.

    Rows are told apart by id and text, so different texts under one id are judged
    each for itself.  A document without an id stays unless it copies another.
    """
    key = F.xxhash64(F.col("doc_id").cast("string"), F.coalesce(F.col("text").cast("string"), F.lit("")))
    keyed = docs.select(F.struct("*").alias("row"), key.alias("uid"), F.col("text"))
    groups = near_copies.near_copy_groups(keyed, id_col="uid").select(F.col("id").alias("uid"), "component_id").distinct()
    order = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), F.col("row.doc_id").alias("doc_id"), "uid")
    first = keyed.join(groups, "uid").groupBy("component_id").agg(F.min(order).alias("first")).select("first.uid")
    return keyed.join(first, "uid", "left_semi").dropDuplicates(["uid"]).select("row.*")


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 200 bytes that the remaining documents share or repeat; every document stays."""
    return _with_text(repeats.remove_repeats(docs, as_text=True), docs, F.col("kept"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark, except examples that three sources or more share; every document stays."""
    found = secrets.judge_secrets(staged(secrets.scan(docs, "text", "source", ["source", "lang"], docs.columns), "secret-candidates"))
    owned = F.array_sort(F.filter("found", lambda s: s["owners"] < 3))
    return _with_text(found, docs, F.when(F.size(owned) > 0, secrets.redact(F.col("row.text"), owned, "[secret]")).otherwise(F.col("row.text")))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their training sequence and place in it."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(staged(token_pieces(docs, path, SEQUENCE, with_ids=True), "token-pieces"), SEQUENCE)


def _with_text(found: DataFrame, docs: DataFrame, text: Column) -> DataFrame:
    """The documents' own columns with a new text and its length."""
    new = found.withColumn("new_text", text)
    change = {"text": F.col("new_text"), "n_chars": F.length("new_text").cast("long")}
    return new.select(*(change.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


STAGES = [
    ("quality rules", good_documents),
    ("near copies", one_of_each_group),
    ("repeated passages", without_repeats),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
