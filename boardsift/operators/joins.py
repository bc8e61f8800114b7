"""Join helpers for data with skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, struct, to_json

from boardsift.session import materialize

BROADCAST_BYTES = 32 * 1024 * 1024


def look_up(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, whose join keys may be skewed, to a lookup `table` aggregated by those keys.

    Adaptive query execution splits a skewed join partition only if both sides come directly from
    a shuffle. An aggregate is already partitioned by its keys and would not be shuffled again, so
    it is rebalanced first. If it turns out to be small, Spark broadcasts it instead.
    """
    return df.join(table.hint("rebalance"), list(on), how)


def broadcast_if_small(table: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Materialize `table` and add a broadcast hint if its estimated size is at most `max_bytes`.

    Deciding this before the join is planned avoids shuffling the other side.
    """
    table = materialize(table)
    size_bytes = table.select(F.sum(octet_length(to_json(struct("*"))))).collect()[0][0]
    return broadcast(table) if (size_bytes or 0) <= max_bytes else table


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep the rows of `df` that match a row of `keys` on all of its columns.

    The join key is a single struct. With separate key columns, a downstream aggregation on them
    would reuse the join's partitioning, and all rows of a hot key would reach one task without
    partial aggregation.
    """
    join_key = struct(*keys.columns)
    distinct_keys = broadcast_if_small(
        keys.distinct().select(join_key.alias("_wanted"))
    )
    return df.join(distinct_keys, join_key == col("_wanted"), "left_semi")
