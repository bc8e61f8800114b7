"""Top-N selection, row numbering and running totals for groups too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from boardsift.operators.joins import broadcast_if_small
from boardsift.session import materialize

Order = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Order, n: int, output_col: str
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in `output_col`.

    Spark also applies a small row number limit before the shuffle (a partial
    WindowGroupLimit), so a skewed group shuffles only `n` rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= n)


def keep_first(df: DataFrame, group_cols: Sequence[str], order: Order) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, group_cols, order, 1, "_rank").drop("_rank")


def keep_last(df: DataFrame, group_cols: Sequence[str], order: Order) -> DataFrame:
    """Return the last row of each group."""
    return keep_first(df, group_cols, [desc(column) for column in order])


def number_rows(
    df: DataFrame,
    output_col: str,
    order: Order,
    within: Sequence[str] = (),
    start: int = 1,
) -> DataFrame:
    """Number rows globally, or per `within` group, by `order`, which must have no ties.

    A window would sort each entire group in one task. Instead, range partitioning distributes the
    rows evenly, each partition is numbered locally, and offsets are derived from the row counts.
    """
    sorted_df = materialize(
        df.orderBy(*within, *order).withColumns(
            {"_task": spark_partition_id(), "_position": monotonically_increasing_id()}
        )
    )
    cumulative_window = Window.partitionBy(*within).orderBy("_task")
    offsets = (
        sorted_df.groupBy(*within, "_task")
        .agg(count("*").alias("_size"), F.max("_position").alias("_end"))
        .select(
            struct(*within, "_task").alias("_slice"),
            (F.sum("_size").over(cumulative_window) - col("_end") + (start - 1)).alias(
                "_shift"
            ),
        )
    )
    keyed_df = sorted_df.withColumn("_slice", struct(*within, "_task"))
    # Without groups there is only one offset per partition, so broadcast without a size check.
    return keyed_df.join(
        broadcast_if_small(offsets) if within else broadcast(offsets), "_slice"
    ).select(*df.columns, (col("_position") + col("_shift")).alias(output_col))


def add_running_total(
    df: DataFrame,
    output_col: str,
    value: Column,
    position_col: str,
    within: Sequence[str],
    block_bits: int = 16,
) -> DataFrame:
    """Add a running total of `value` ordered by `position_col`, an integer unique within each group.

    Sums are computed within blocks of consecutive positions and then across blocks, so no window
    partition holds more than one block of rows. `df` is read twice and should be cheap to compute.
    """
    keyed_df = df.withColumn(
        "_block", struct(*within, shiftright(position_col, block_bits).alias("_number"))
    )
    preceding_window = (
        Window.partitionBy(*(f"_block.{column}" for column in within))
        .orderBy("_block._number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        keyed_df.groupBy("_block")
        .agg(F.sum(value).alias("_sum"))
        .select(
            "_block",
            coalesce(F.sum("_sum").over(preceding_window), lit(0)).alias("_carried"),
        )
    )
    block_running_total = F.sum(value).over(
        Window.partitionBy("_block").orderBy(position_col)
    )
    return keyed_df.join(offsets, "_block").select(
        *df.columns, (col("_carried") + block_running_total).alias(output_col)
    )
