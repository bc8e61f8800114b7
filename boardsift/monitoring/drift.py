"""Drift checks that detect when extraction no longer parses the job board correctly."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    size,
    struct,
    transform,
    try_divide,
    unix_date,
)

from boardsift.board import DEFAULT_BOARD, Board
from boardsift.functions.fields import CRITERION_PADDING, criterion
from boardsift.functions.text import contains_ignore_case, strip
from boardsift.operators.joins import look_up
from boardsift.operators.pages import read_loads, get_usable_detail_pages
from boardsift.schemas import (
    CRITERIA_FIELDS,
    POSTING_FIELDS,
    RUN_LINK_KEY,
    SIGHTING_KEY,
    SNIPPET_FIELDS,
)
from boardsift.session import materialize

# Fields that may be missing from a page.
OPTIONAL_FIELDS = tuple(
    name for name in POSTING_FIELDS if name not in ("date_logged", "link")
)


def _is_filled(name: str) -> Column:
    return coalesce(col(name) != "", lit(False))


def markup_drift(captures: DataFrame, board: Board = DEFAULT_BOARD) -> DataFrame:
    """Report CSS class lists that resemble a selector's, with their daily share of pages and whether they are known."""
    selectors = {"description": board.description, "criterion": board.criterion}

    def tag_class_lists(item: str) -> Column:
        expected = " ".join(selectors[item].classes.split())
        return transform(
            array_distinct(f"{item}_classes"),
            lambda class_list: struct(
                lit(item).alias("item"),
                class_list.alias("class_list"),
                (class_list == expected).alias("is_known"),
            ),
        )

    parts = ("title", *(f"{item}_classes" for item in selectors))
    pages = get_usable_detail_pages(
        read_loads(captures, board.widened(), detail_parts=parts)
    )
    # Emit one extra null per page so that the same aggregation also counts the pages per date.
    observed = explode(concat(*map(tag_class_lists, selectors), array(lit(None))))
    counts = materialize(
        pages.select("run_date", observed.alias("found"))
        .groupBy("run_date", "found")
        .count()
    )
    totals = counts.filter(col("found").isNull()).select(
        "run_date", col("count").alias("total")
    )
    return look_up(counts.dropna(), totals, ["run_date"]).select(
        "run_date",
        "found.item",
        "found.class_list",
        col("count").alias("n_pages"),
        (col("count") / col("total")).alias("share"),
        "found.is_known",
    )


def criteria_by_label(captures: DataFrame, board: Board = DEFAULT_BOARD) -> DataFrame:
    """Extract each page's criteria by label, flagging pages where positional extraction differs."""
    labels = transform("labels", lambda label: strip(label, CRITERION_PADDING))
    by_label = {
        name: criterion("criteria", (array_position("labels", label) - 1).cast("int"))
        for name, label in zip(CRITERIA_FIELDS, board.criterion_labels, strict=True)
    }
    by_position = array(
        *(criterion("criteria", i) for i in range(len(CRITERIA_FIELDS)))
    )
    return (
        get_usable_detail_pages(
            read_loads(captures, board, detail_parts=("title", "criteria", "labels"))
        )
        .filter(size("criteria") > 0)
        .withColumn("labels", labels)
        .withColumns(by_label)
        .withColumn("is_shifted", array(*CRITERIA_FIELDS) != by_position)
        .select(*RUN_LINK_KEY, *CRITERIA_FIELDS, "is_shifted")
    )


def field_fill_drift(
    records: DataFrame, baseline_days: int = 7, alert_percent: int = 80
) -> DataFrame:
    """Compare each field's daily fill rate with its rate over the preceding `baseline_days`.

    `alert` is set when the rate falls below `alert_percent` percent of that baseline.
    """
    daily_counts = (
        records.select(
            *SIGHTING_KEY, *(_is_filled(name).alias(name) for name in OPTIONAL_FIELDS)
        )
        .distinct()
        .groupBy("run_date")
        .agg(
            count("*").alias("n_records"),
            *(count_if(n).alias(n) for n in OPTIONAL_FIELDS),
        )
        .unpivot(["run_date", "n_records"], list(OPTIONAL_FIELDS), "field", "n_filled")
    )
    baseline_window = (
        Window.partitionBy("field")
        .orderBy(unix_date("run_date"))
        .rangeBetween(-baseline_days, -1)
    )
    baseline_filled, baseline_records = (
        F.sum(name).over(baseline_window) for name in ("n_filled", "n_records")
    )

    def decimal_product(*factors: Column) -> Column:
        left, middle, right = (factor.cast("decimal(19, 0)") for factor in factors)
        return left * middle * right

    # Cross-multiply to avoid rounding errors, so that a rate exactly at the threshold raises no alert.
    is_below_threshold = decimal_product(
        lit(100), col("n_filled"), baseline_records
    ) < decimal_product(lit(alert_percent), baseline_filled, col("n_records"))
    return daily_counts.select(
        "run_date",
        "field",
        "n_records",
        "n_filled",
        (col("n_filled") / col("n_records")).alias("fill_rate"),
        (baseline_filled / baseline_records).alias("baseline"),
        coalesce(is_below_threshold, lit(False)).alias("alert"),
    )


def missed_requirements(records: DataFrame) -> DataFrame:
    """Count the records where case-sensitive matching misses a mention, per keyword and snippet term."""
    checks = (
        struct(
            lit(term).alias("term"),
            _is_filled(term).alias("found"),
            (~_is_filled(term) & contains_ignore_case("descriptions", term)).alias(
                "missed"
            ),
        )
        for term in SNIPPET_FIELDS
    )
    return (
        records.dropna(subset="descriptions")
        .select(*SIGHTING_KEY, array(*checks).alias("checks"))
        .distinct()
        .select("keyword", inline("checks"))
        .groupBy("keyword", "term")
        .agg(
            count("*").alias("n_records"),
            count_if("found").alias("n_found"),
            count_if("missed").alias("n_missed"),
        )
        .withColumn(
            "missed_share", try_divide("n_missed", col("n_found") + col("n_missed"))
        )
    )
