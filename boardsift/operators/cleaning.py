"""Build a report from raw postings: drop empty rows, deduplicate reposts and sort.

`scope` lists the columns to deduplicate within; an empty scope deduplicates globally.
`order` determines which duplicate is kept; together with `scope` it uniquely identifies a record.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count_distinct,
    count_if,
    get,
    inline,
    lit,
    map_entries,
    min_by,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from boardsift.functions.arrays import let
from boardsift.functions.fields import advertisement_key, is_empty
from boardsift.operators.ordering import keep_first, number_rows
from boardsift.schemas import (
    ADVERTISEMENT_FIELDS,
    ESSENTIAL_FIELDS,
    REPORT_FIELDS,
    RUN_KEY,
    SIGHTING_KEY,
)

# Reports are sorted by these fields in ascending order.
SORT_FIELDS = ("company", "job_title", "level")


def drop_empty(
    postings: DataFrame, subset: Sequence[str] = ESSENTIAL_FIELDS
) -> DataFrame:
    """Drop records where all `subset` columns are null."""
    return postings.filter(~is_empty(subset))


def drop_reposts(
    postings: DataFrame,
    subset: Sequence[str] = ADVERTISEMENT_FIELDS,
    scope: Sequence[str] = RUN_KEY,
    order: Sequence[str] = SIGHTING_KEY,
) -> DataFrame:
    """Deduplicate on `subset` within `scope`, keeping the first record. Nulls compare as equal."""
    return keep_first(postings, [*subset, *scope], order)


def select_report(postings: DataFrame, *leading_cols: str) -> DataFrame:
    """Select `leading_cols`, followed by the twelve fields in report order."""
    return postings.select(*leading_cols, *REPORT_FIELDS)


def _report_order(tiebreakers: Sequence[str]) -> list[Column]:
    return [asc_nulls_last(name) for name in (*SORT_FIELDS, *tiebreakers)]


def sort_postings(
    postings: DataFrame,
    order: Sequence[str] = SIGHTING_KEY,
    within: Sequence[str] = (),
    number: str = "row_no",
) -> DataFrame:
    """Sort in report order, nulls last, and add a 1-based row number in the column `number`."""
    return number_rows(postings, number, _report_order(order), within)


def clean_postings(
    postings: DataFrame,
    remove_nulls: bool = True,
    remove_duplicates: bool = True,
    scope: Sequence[str] = RUN_KEY,
    order: Sequence[str] = SIGHTING_KEY,
    within: Sequence[str] = (),
) -> DataFrame:
    """Clean and sort postings. `row_no` is global, or restarts for each `within` group."""
    if remove_nulls:
        postings = drop_empty(postings)
    if remove_duplicates:
        postings = drop_reposts(postings, scope=scope, order=order)
    else:
        postings = postings.dropDuplicates([*scope, *order])
    report = sort_postings(postings, order, within)
    return select_report(
        report, *within, "row_no", *(name for name in scope if name not in within)
    )


def compute_cleaning_counts(
    postings: DataFrame,
    flag_combinations: Sequence[tuple[bool, bool]] = ((True, True),),
    scope: Sequence[str] = RUN_KEY,
    order: Sequence[str] = SIGHTING_KEY,
) -> DataFrame:
    """Count the records cleaning removes per scope, for each (remove_nulls, remove_duplicates) pair."""
    empty = col("empty")
    id_cols = [name for name in order if name not in scope]
    totals = (
        postings.select(
            *scope, *id_cols, advertisement_key(), is_empty().alias("empty")
        )
        .groupBy(*scope, "ad_key", "empty")
        .agg(count_distinct(*id_cols).alias("n_records"))
        .groupBy(*scope)
        .agg(
            F.sum("n_records").alias("n_raw"),
            F.sum(when(empty, col("n_records")).otherwise(0)).alias("empty_records"),
            F.count("*").alias("all_ads"),
            count_if(~empty).alias("filled_ads"),
        )
    )

    def build_counts(remove_nulls: bool, remove_duplicates: bool) -> Column:
        n_empty = col("empty_records") if remove_nulls else lit(0).cast("bigint")
        n_distinct = col("filled_ads" if remove_nulls else "all_ads")
        n_remaining = n_distinct if remove_duplicates else col("n_raw") - n_empty
        return _cleaning_counts_struct(
            remove_nulls, remove_duplicates, col("n_raw"), n_empty, n_remaining
        )

    return totals.select(
        *scope, inline(array(*(build_counts(*flags) for flags in flag_combinations)))
    )


def _cleaning_counts_struct(
    remove_nulls: bool,
    remove_duplicates: bool,
    n_raw: Column,
    n_empty: Column,
    n_remaining: Column,
) -> Column:
    counts = {
        "n_raw": n_raw,
        "n_empty": n_empty,
        "n_reposts": n_raw - n_empty - n_remaining,
        "n_left": n_remaining,
    }
    return struct(
        lit(remove_nulls).alias("remove_nulls"),
        lit(remove_duplicates).alias("remove_duplicates"),
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
    )


def clean_and_count(
    postings: DataFrame,
    order: Sequence[str],
    remove_nulls: bool = True,
    remove_duplicates: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Return each run's report and cleaning counts from one deduplication pass. Input records must be unique."""
    if remove_duplicates:
        first_record = min_by(struct(*postings.drop(*RUN_KEY).columns), struct(*order))
        grouped = postings.groupBy(*RUN_KEY, advertisement_key()).agg(
            first_record.alias("first"), F.count("*").alias("n_records")
        )
        candidates = grouped.select(*RUN_KEY, "first.*", "n_records")
    else:
        candidates = postings.withColumn("n_records", lit(1))
    # Number empty rows last so they can be counted and then dropped without leaving gaps in `row_no`.
    should_drop = is_empty() & lit(remove_nulls)
    numbered = number_rows(
        candidates, "row_no", [should_drop, *_report_order(order)], RUN_KEY
    )
    n_empty = F.sum(when(should_drop, col("n_records")).otherwise(0))
    counts_struct = _cleaning_counts_struct(
        remove_nulls,
        remove_duplicates,
        F.sum("n_records"),
        n_empty,
        count_if(~should_drop),
    )
    counts = (
        numbered.groupBy(*RUN_KEY)
        .agg(counts_struct.alias("outcome"))
        .select(*RUN_KEY, "outcome.*")
    )
    return select_report(numbered.filter(~should_drop), *RUN_KEY, "row_no"), counts


def clean_entries(
    entries: Column, remove_nulls: bool = True, remove_duplicates: bool = True
) -> Column:
    """Clean one document's index-to-record map, returning a sorted `report` of (`idx`, `record`) and its `counts`."""

    def add_sort_key(entry: Column) -> Column:
        record = entry["value"]
        sort_keys = (
            key for name in SORT_FIELDS for key in (record[name].isNull(), record[name])
        )
        idx = entry["key"].cast("bigint")
        return struct(
            struct(*sort_keys).alias("order"), idx.alias("idx"), record.alias("record")
        )

    def passes_null_filter(row: Column) -> Column:
        return coalesce(
            *(row["record"][name] for name in ESSENTIAL_FIELDS)
        ).isNotNull() | lit(not remove_nulls)

    def add_dedup_key(row: Column) -> Column:
        return struct(
            array(*(row["record"][name] for name in ADVERTISEMENT_FIELDS)).alias("ad"),
            row.alias("row"),
        )

    def deduplicate(sorted_rows: Column) -> Column:
        return F.filter(
            sorted_rows,
            lambda row, i: ~row["ad"].eqNullSafe(get(sorted_rows, i - 1)["ad"]),
        )["row"]

    def build_result(filtered: Column) -> Column:
        n_raw = size(entries)
        remaining = (
            let(sort_array(transform(filtered, add_dedup_key)), deduplicate)
            if remove_duplicates
            else filtered
        )
        return let(
            sort_array(remaining),
            lambda report: struct(
                report.alias("report"),
                _cleaning_counts_struct(
                    remove_nulls,
                    remove_duplicates,
                    n_raw,
                    n_raw - size(filtered),
                    size(report),
                ).alias("counts"),
            ),
        )

    return let(
        F.filter(transform(map_entries(entries), add_sort_key), passes_null_filter),
        build_result,
    )
