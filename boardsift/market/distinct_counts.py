"""Approximate distinct posting counts over any period, using one small HyperLogLog sketch per run."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    unix_date,
    xxhash64,
)

from boardsift.operators.history import filter_with_job_id
from boardsift.schemas import RUN_KEY
from boardsift.sources.stored import StoredTable

# A sketch has 2^14 registers: at most 16 KB, with a standard error of 0.8%.
SKETCH_BITS = 14


def store_sketches(records: DataFrame, output_dir: str) -> StoredTable:
    """Build an HLL sketch of the job ids for each run in `records` and upsert it into `run_sketches`."""
    table = StoredTable(records.sparkSession, f"{output_dir}/run_sketches", key=RUN_KEY)
    sketch = hll_sketch_agg(xxhash64("job_id"), SKETCH_BITS)
    table.replace(
        filter_with_job_id(records).groupBy(*RUN_KEY).agg(sketch.alias("sketch"))
    )
    return table


def estimate_distinct_postings(sketches: DataFrame) -> DataFrame:
    """Estimate distinct job ids per run, over its trailing week and to date. A null keyword means all keywords."""
    daily_sketches = sketches.groupBy("run_date").agg(
        hll_union_agg("sketch").alias("sketch")
    )
    keyword_window = Window.partitionBy("keyword").orderBy(unix_date("run_date"))
    period_sketches = {
        "ids_day": col("sketch"),
        "ids_week": hll_union_agg("sketch").over(keyword_window.rangeBetween(-6, 0)),
        "ids_to_date": hll_union_agg("sketch").over(keyword_window),
    }
    return sketches.unionByName(daily_sketches, allowMissingColumns=True).select(
        *RUN_KEY,
        *(
            hll_sketch_estimate(sketch).alias(name)
            for name, sketch in period_sketches.items()
        ),
    )
