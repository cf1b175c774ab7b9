"""Joins that tolerate arbitrarily skewed keys.

Adaptive query execution splits a skewed partition only if it is very large and nothing downstream
relies on the join's partitioning. These joins handle skew in the query plan, in any session.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from varitide.runtime import measure_for_broadcast
from varitide.schema import quoted

# Maximum number of keys to salt, most frequent first. Any other key has under 0.1% of the rows.
HOT_KEYS = 1000
ROWS_PER_SALT = 128
_SALTS_PER_PARTITION = 4


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if the lookup's measured size allows, otherwise `salted_join`.

    Preserves the column order of `rows` and appends the lookup columns.
    """
    lookup, can_broadcast = measure_for_broadcast(lookup)
    if can_broadcast:
        joined = rows.join(broadcast(lookup), list(on), how)
    else:
        joined = salted_join(rows, lookup, on, how)
    # Spark moves the join keys to the front, so restore the original column order.
    left_cols = [*on, *[name for name in rows.columns if name not in on]]
    order = [
        *map(left_cols.index, rows.columns),
        *range(len(left_cols), len(joined.columns)),
    ]
    reordered = joined.toDF(*map(str, range(len(order)))).select(*map(str, order))
    return reordered.toDF(*[joined.columns[index] for index in order])


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    size: str | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting hot keys to distribute them across tasks.

    The salt is derived from a hash of the row's content, so it is deterministic on task retries.

    Args:
        rows: The large side. Null keys are counted like any other key but never match.
        lookup: The side with few rows per key, which is replicated for every salt.
        size: The lookup column holding each key's row count. If set, `lookup` is read twice.
            Otherwise `rows` is read twice, once to count the rows per key.
    """
    key_hash = f"xxhash64({', '.join(map(quoted, on))})"
    counts = (
        lookup.selectExpr(key_hash, size)
        if size
        else rows.groupBy(expr(key_hash)).count()
    )
    hot_keys = counts.toDF("hash", "size").filter(col("size") > ROWS_PER_SALT)
    max_salts = _SALTS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    tiers = defaultdict(list)
    for hash_value, count in hot_keys.orderBy(desc("size"), "hash").take(HOT_KEYS):
        tiers[min(2 ** (count // ROWS_PER_SALT).bit_length(), max_salts)].append(
            f"{hash_value}L"
        )
    if not tiers:
        return rows.join(lookup, list(on), how)

    # Build each IN list as a SQL string, which takes one JVM call instead of one per hash.
    num_salts = coalesce(
        *[
            when(expr(f"{key_hash} IN ({', '.join(tier)})"), n)
            for n, tier in tiers.items()
        ]
    )
    row_salt = pmod(xxhash64(struct("*").cast("string")), num_salts)
    left = rows.withColumn("_salt", when(num_salts.isNotNull(), row_salt).otherwise(0))
    all_salts = explode(sequence(lit(0).cast("long"), coalesce(num_salts, lit(1)) - 1))
    return left.join(lookup.withColumn("_salt", all_salts), [*on, "_salt"], how).drop(
        "_salt"
    )
