"""Train a model on a folder of input tables, save it to a scratch folder, and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from boardsift.learning import criteria, early_close, roles, volume, walls
from boardsift.session import new_scratch_folder
from boardsift.sources.tables import Tables


def predict_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each posting's seniority level from its title and description."""
    records = Tables(spark, data_dir).past_postings
    return criteria.predict_level(records, new_scratch_folder(spark, "level"))


def predict_job_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each posting's job function from its title and description."""
    records = Tables(spark, data_dir).past_postings
    return criteria.predict_job_function(
        records, new_scratch_folder(spark, "job-function")
    )


def predict_early_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict, as of a posting's first day, the probability that it closes within five days."""
    records = Tables(spark, data_dir).past_postings
    return early_close.predict_early_close(
        records, new_scratch_folder(spark, "early-close")
    )


def role_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each posting to a cluster of similar roles."""
    records = Tables(spark, data_dir).past_postings
    return roles.role_clusters(records, new_scratch_folder(spark, "roles"))


def forecast_keyword_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each keyword's daily posting count for the coming week."""
    records = Tables(spark, data_dir).past_postings
    return volume.forecast_keyword_volume(records, new_scratch_folder(spark, "volume"))


def detect_unknown_walls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each detail page is to be a sign-in wall, regardless of its title."""
    captures = Tables(spark, data_dir).captures
    return walls.detect_unknown_walls(captures, new_scratch_folder(spark, "walls"))
