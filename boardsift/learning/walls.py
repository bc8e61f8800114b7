"""Train a classifier to detect sign-in walls whose titles are missing from the board's profile."""

from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, concat, count, size, split, when

from boardsift.board import DEFAULT_BOARD, Board
from boardsift.functions.text import lower
from boardsift.learning.training import (
    N_FEATURES,
    ModelStore,
    fold,
    in_fold,
    learn_chance,
    tagged,
    with_features,
)
from boardsift.operators.history import max_run_date
from boardsift.operators.pages import is_valid, read_loads
from boardsift.sources.stored import StoredTable


def page_tokens() -> Column:
    """Build feature tokens from a parsed page's HTML tag names and body text, excluding the title."""
    return concat(tagged("tag", col("body.names")), split(lower("body.text"), " "))


def detect_unknown_walls(
    captures: DataFrame, output: str, board: Board = DEFAULT_BOARD
) -> DataFrame:
    """Return each valid detail capture's fold, `is_wall` label (null if unknown) and `wall_score`.

    Pages with a known wall title are positive examples and pages with a description are negative; the
    latest run date is the test set. Titles of unlabelled pages that score above 0.5 are written to the
    `suspect_titles` table as candidates for the board's `wall_titles`.
    """
    spark = captures.sparkSession
    details = captures.filter(is_valid() & (col("kind") == "detail"))
    loads = read_loads(
        details, board, detail_parts=("title", "description_classes", "body")
    )
    is_wall = when(col("blocked"), True).when(size("description_classes") > 0, False)
    pages = (
        with_features(loads, page_tokens())
        .select("capture_id", "run_date", "title", is_wall.alias("is_wall"), "features")
        .dropDuplicates(["capture_id"])
        .withColumn(
            "fold", fold(col("is_wall"), col("run_date") == max_run_date(details))
        )
    )
    # Keep coefficients non-negative: if absent tokens counted as evidence, every error page would score as a wall.
    lower_bounds = Matrices.sparse(1, N_FEATURES, [0] * (N_FEATURES + 1), [], [])
    store = ModelStore(spark, output, "walls")
    scored = learn_chance(
        pages, "is_wall", store, regParam=1e-2, lowerBoundsOnCoefficients=lower_bounds
    )

    candidates = in_fold(scored, "unlabelled").filter(col("chance") > 0.5)
    StoredTable(spark, f"{output}/suspect_titles").overwrite(
        candidates.groupBy("title").agg(
            count("*").alias("n_pages"), avg("chance").alias("mean_score")
        )
    )
    return scored.select(
        "capture_id", "fold", "is_wall", col("chance").alias("wall_score")
    )
