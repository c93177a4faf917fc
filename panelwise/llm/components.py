"""Connected components of a link table, by distributed label passing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.llm.staging import staged


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in the links ``a, b``; the component is the smallest id reachable.

    Each turn gives every id the smallest label among itself and its
    neighbours and then follows that label one step further, so long chains
    halve.  Labels are written to the shared folder after each turn.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct()
    both = staged(both, "links")
    labels = staged(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("m"))
                    .select("id", F.least("id", "m").alias("component")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id"))
                .agg(F.min("component").alias("near")))
        lower = labels.join(near, "id").select("id", F.least("component", "near").alias("to"), F.col("component").alias("was"))
        jump = labels.select(F.col("id").alias("to"), F.col("component").alias("next"))
        new = staged(lower.join(jump, "to").select("id", F.least("to", "next").alias("component"), "was"), "labels")
        if new.filter("component <> was").isEmpty():
            return new.select("id", "component")
        labels = new.select("id", "component")
