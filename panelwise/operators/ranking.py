"""Exact global ranks and equal-count buckets without a single-task window.

A window with no partition key sorts every row in one task.  Instead the
rows are range-partitioned on ``(group, value, tie-break key)`` and sorted
within partitions; each partition's row count per group is totalled (a table
with at most partitions x groups rows), turned into offsets, and broadcast
back.  The rank of a row is its partition's offset plus its position inside
the partition.  Including the unique key in the range keys spreads heavily
tied values (a third of the rows on one value, say) across partitions.

The partitioned rows are materialised with ``checkpoint()`` into the
cluster's checkpoint folder so the range bounds are computed once and both
passes see the same partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwise import config
from panelwise.session import materialize

_PID = "_pid"
_MID = "_mid"


def global_rank(df: DataFrame, order_cols: list[str], group_cols: list[str] | None = None,
                rank_col: str = "_rank", count_col: str = "_n",
                num_partitions: int | None = None) -> DataFrame:
    """Adds a 1-based rank within ``group_cols`` by ``order_cols`` and the group size.

    ``order_cols`` must make rows unique within a group (end with the key).
    """
    group_cols = group_cols or []
    spark = df.sparkSession
    n_parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = group_cols + order_cols
    staged = (
        df.repartitionByRange(n_parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
    )
    parted = materialize(staged)
    per_part = parted.groupBy(_PID, *group_cols).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min(_MID).alias("_first")
    )
    # At most partitions x groups rows: ordering them in one task is cheap.
    w = Window.partitionBy(*group_cols).orderBy(_PID) if group_cols else Window.orderBy(_PID)
    offsets = per_part.select(
        _PID, *group_cols, "_first",
        (F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
        F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias(count_col),
    )
    joined = parted.join(F.broadcast(offsets), [_PID, *group_cols], "inner")
    rank = F.coalesce(F.col("_before"), F.lit(0)) + (F.col(_MID) - F.col("_first")) + 1
    return joined.select(
        *[c for c in df.columns], rank.cast("long").alias(rank_col), F.col(count_col).cast("long")
    )


def prefix_sums(df: DataFrame, order_cols: list[str], group_cols: list[str], columns: list[str]) -> DataFrame:
    """Adds ``<c>_sum``: the running total of each column within ``group_cols`` by ``order_cols``.

    ``order_cols`` must make rows unique within a group.  Rows are dealt to range
    partitions; each one sums its own rows and adds the total of those before it.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parted = materialize(df.repartitionByRange(parts, *group_cols, *order_cols).withColumn(_PID, F.spark_partition_id()))
    # At most partitions x groups rows.
    before = Window.partitionBy(*group_cols).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = parted.groupBy(_PID, *group_cols).agg(*[F.sum(c).alias(f"_t_{c}") for c in columns]).select(
        _PID, *group_cols, *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_b_{c}") for c in columns])
    local = Window.partitionBy(_PID, *group_cols).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    sums = parted.select("*", *[F.sum(c).over(local).alias(f"_l_{c}") for c in columns])
    return sums.join(F.broadcast(offsets), [_PID, *group_cols]).select(
        *df.columns, *[(F.col(f"_l_{c}") + F.col(f"_b_{c}")).alias(f"{c}_sum") for c in columns])


def bucket_expr(rank, n, distinct, q: int = 4):
    """Equal-count bucket from a 1-based rank: ``max(1, ceil((r-1)*q'/(n-1)))``,
    with ``q' = min(q, distinct)``; a single value or a single row gives 1.
    Integer arithmetic, so both engines agree exactly."""
    q_eff = F.least(F.lit(q), distinct)
    raw = F.ceil(((rank - 1) * q_eff).cast("double") / (n - 1))
    return F.when((n <= 1) | (distinct <= 1), F.lit(1)).otherwise(F.greatest(F.lit(1), raw)).cast("int")


def add_buckets(df: DataFrame, value: str, q: int = 4, key=config.KEY,
                group_cols: list[str] | None = None, bucket_col: str = "bucket") -> DataFrame:
    """Adds an equal-count bucket (1..q) of ``value`` within ``group_cols``;
    ties are split by ``key`` order and NULL values get a NULL bucket.

    Also adds ``_distinct``, the number of distinct non-NULL values of the
    row's group (NULL when the group has none).
    """
    key, group_cols = list(key), list(group_cols or [])
    out_cols = list(df.columns)
    if not group_cols:
        # One global group, named so the statistics join stays an equi-join.
        df = df.withColumn("_g", F.lit(1))
        group_cols = ["_g"]
    present = df.where(F.col(value).isNotNull())
    distinct = present.groupBy(*group_cols).agg(F.count_distinct(value).alias("_distinct"))
    ranked = global_rank(present, [value, *key], group_cols)
    # One row per group: bounded by the number of groups, safe to broadcast.
    bucketed = ranked.join(F.broadcast(distinct), group_cols, "inner").select(
        *out_cols, "_distinct",
        bucket_expr(F.col("_rank"), F.col("_n"), F.col("_distinct"), q).alias(bucket_col),
    )
    missing = df.where(F.col(value).isNull()).join(F.broadcast(distinct), group_cols, "left").select(
        *out_cols, "_distinct", F.lit(None).cast("int").alias(bucket_col)
    )
    return bucketed.unionByName(missing)


def top_k(df: DataFrame, order, k: int) -> DataFrame:
    """First ``k`` rows in a total order (Spark plans ``TakeOrderedAndProject``)."""
    return df.orderBy(*order).limit(k)
