"""Forecast how many postings each keyword will return per day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    desc,
    explode,
    lit,
    sequence,
    weekday,
)

from boardsift.operators.history import max_run_date
from boardsift.operators.ordering import top_n_per_group
from boardsift.schemas import RUN_KEY
from boardsift.session import materialize
from boardsift.sources.stored import StoredTable

HOLDOUT_DAYS = 7
FORECAST_DAYS = 14
# The number of most recent runs used to estimate a keyword's level.
RECENT_RUNS = 14
# Pseudocount, in postings, that shrinks each weekday factor towards 1.
WEEKDAY_PRIOR = 200


def forecast_keyword_volume(records: DataFrame, output: str) -> DataFrame:
    """Return `actual` and `forecast` volume per keyword and day, for the holdout week and the week after.

    A forecast is the keyword's recent level times a weekday factor shared by all keywords. Its mean absolute
    error on the holdout week is written to the `volume_quality` table, alongside that of a mean baseline.
    """
    volumes = materialize(
        records.groupBy(*RUN_KEY).agg(count_distinct("link").alias("volume"))
    )
    cutoff = date_sub(max_run_date(volumes), HOLDOUT_DAYS)
    train = volumes.filter(col("run_date") <= cutoff).withColumn(
        "weekday", weekday("run_date")
    )

    factor = (F.sum("volume") + WEEKDAY_PRIOR) / (F.sum("usual") + WEEKDAY_PRIOR)
    weekday_factors = (
        train.withColumn("usual", avg("volume").over(Window.partitionBy("keyword")))
        .groupBy("weekday")
        .agg(factor.alias("factor"))
    )
    levels = (
        top_n_per_group(train, ["keyword"], [desc("run_date")], RECENT_RUNS, "recency")
        .join(weekday_factors, "weekday")
        .groupBy("keyword")
        .agg(
            (F.sum("volume") / F.sum("factor")).alias("level"),
            avg("volume").alias("plain_mean"),
        )
    )
    forecast_dates = sequence(date_add(cutoff, 1), date_add(cutoff, FORECAST_DAYS))
    forecasts = materialize(
        levels.withColumn("run_date", explode(forecast_dates))
        .withColumn("weekday", weekday("run_date"))
        .join(weekday_factors, "weekday", "left")
        .join(volumes, list(RUN_KEY), "left")
        .withColumn("forecast", col("level") * coalesce("factor", lit(1.0)))
    )

    mae_cols = (
        avg(F.abs(col(name) - col("volume"))).alias(f"{name}_error")
        for name in ("forecast", "plain_mean")
    )
    metrics = forecasts.agg(count("volume").alias("n_test"), *mae_cols)
    StoredTable(records.sparkSession, f"{output}/volume_quality").overwrite(metrics)
    return forecasts.select(
        "keyword",
        col("run_date").alias("on_date"),
        col("volume").alias("actual"),
        "forecast",
    )
