"""Coverage checks for postings lost to pipeline stages, link filters, missing runs or stale files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_or,
    col,
    contains,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    lag,
    lit,
    map_values,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    try_divide,
    when,
)

from boardsift.board import DEFAULT_BOARD, Board
from boardsift.functions.fields import advertisement_key, is_empty
from boardsift.functions.links import is_login, job_id, decode_page_seq, slugify
from boardsift.functions.text import lower
from boardsift.operators.documents import current_uploads, decode_uploads
from boardsift.operators.extraction import extract_postings
from boardsift.operators.history import min_run_date, max_run_date
from boardsift.operators.joins import look_up
from boardsift.operators.links import (
    collect_links,
    count_links,
    explode_links,
    filter_listed_keywords,
    filter_posting_anchors,
    posting_link,
    strip_query,
)
from boardsift.operators.ordering import keep_first, add_running_total
from boardsift.operators.pages import (
    read_loads,
    read_titles,
    get_usable_detail_pages,
    get_usable_search_pages,
)
from boardsift.schemas import DOCUMENT_KEY, RUN_KEY, RUN_LINK_KEY
from boardsift.session import materialize


def run_reconciliation(
    searches: DataFrame, captures: DataFrame, board: Board = DEFAULT_BOARD
) -> DataFrame:
    """Reconcile counts from page loads to report rows for each run of a listed keyword.

    Each link either fails or yields a record; each record is counted as empty, a repost or reported.
    """
    captures = filter_listed_keywords(captures, searches)
    load_counts = (
        read_titles(captures, board)
        .select(*RUN_KEY, "capture_id", "valid", "blocked")
        .distinct()
        .groupBy(*RUN_KEY)
        .agg(
            count("*").alias("n_loads"),
            count_if(~col("valid")).alias("n_invalid"),
            count_if("blocked").alias("n_walls"),
        )
    )

    loads = read_loads(captures, board)
    pages = extract_postings(get_usable_detail_pages(loads)).select(
        *RUN_LINK_KEY, advertisement_key(), is_empty().alias("empty")
    )
    is_linked = col("hits").isNotNull()
    is_loaded = col("ad_key").isNotNull()
    non_empty_ad_key = when(is_linked & ~col("empty"), col("ad_key"))
    link_counts = (
        collect_links(loads)
        .join(pages, list(RUN_LINK_KEY), "full")
        .groupBy(*RUN_KEY)
        .agg(
            count_if(is_linked).alias("n_links"),
            count_if(~is_loaded).alias("n_failed"),
            count_if(~is_linked).alias("n_unlinked"),
            count_if(is_linked & is_loaded).alias("n_records"),
            count_if(is_linked & col("empty")).alias("n_empty"),
            (count(non_empty_ad_key) - count_distinct(non_empty_ad_key)).alias(
                "n_reposts"
            ),
            count_distinct(non_empty_ad_key).alias("n_reported"),
        )
    )
    return load_counts.join(link_counts, list(RUN_KEY), "left").fillna(0)


def missed_posting_links(
    captures: DataFrame, board: Board = DEFAULT_BOARD
) -> DataFrame:
    """Return links with a job ID that a run filtered out, flagging jobs collected elsewhere on the same date."""
    anchors = strip_query(
        explode_links(get_usable_search_pages(read_loads(captures, board)))
    )
    job_links = materialize(
        anchors.groupBy(*RUN_LINK_KEY)
        .agg(
            count("*").alias("hits"), bool_or(posting_link().isNotNull()).alias("kept")
        )
        .withColumn("job_id", job_id("link"))
    ).dropna(subset="job_id")
    collected_jobs = (
        job_links.filter("kept")
        .groupBy("run_date", "job_id")
        .agg(F.max("kept").alias("found"))
    )
    reason = (
        when(is_login("link"), "login")
        .when(contains(lower("link"), slugify("keyword")), "case")
        .otherwise("other_search")
    )
    return look_up(
        job_links.filter(~col("kept")), collected_jobs, ["run_date", "job_id"], "left"
    ).select(
        *RUN_LINK_KEY,
        "job_id",
        reason.alias("reason"),
        "hits",
        col("found").isNotNull().alias("found_elsewhere"),
    )


def scroll_depth_yield(captures: DataFrame, board: Board = DEFAULT_BOARD) -> DataFrame:
    """Count the runs that reach each results page depth and the new links found there, per keyword."""
    pages = materialize(
        get_usable_search_pages(read_loads(captures, board)).select(
            *RUN_KEY, "page_seq", "hrefs"
        )
    )
    links = count_links(filter_posting_anchors(explode_links(pages)))
    per_page = materialize(
        links.select(
            *RUN_KEY,
            decode_page_seq("first_seen").alias("page_seq"),
            lit(1).alias("new_links"),
        )
        .union(pages.select(*RUN_KEY, "page_seq", lit(0)))
        .groupBy(*RUN_KEY, "page_seq")
        .agg(F.sum("new_links").alias("new_links"))
    )
    per_depth = materialize(
        add_running_total(per_page, "page_no", lit(1), "page_seq", within=RUN_KEY)
        .groupBy("keyword", "page_no")
        .agg(count("*").alias("n_runs"), F.sum("new_links").alias("new_links"))
    )
    cumulative = add_running_total(
        per_depth, "so_far", col("new_links"), "page_no", within=["keyword"]
    )
    totals = per_depth.groupBy("keyword").agg(F.sum("new_links").alias("total"))
    return look_up(cumulative, totals, ["keyword"]).select(
        *per_depth.columns, try_divide("so_far", "total").alias("cumulative_share")
    )


def missing_runs(searches: DataFrame, records: DataFrame) -> DataFrame:
    """Return the date ranges with no records for each listed keyword, within the period covered by `records`."""
    # Add a sentinel run just outside each end of the period so that lag() also finds leading and trailing gaps.
    sentinel_dates = array(
        date_sub(min_run_date(records), 1), date_add(max_run_date(records), 1)
    )
    runs = filter_listed_keywords(records.select(*RUN_KEY).distinct(), searches).union(
        searches.select(explode(sentinel_dates), "keyword")
    )
    prev_run_date = lag("run_date").over(
        Window.partitionBy("keyword").orderBy("run_date")
    )
    return runs.select(
        "keyword",
        date_add(prev_run_date, 1).alias("gap_start"),
        date_sub("run_date", 1).alias("gap_end"),
        (datediff("run_date", prev_run_date) - 1).alias("n_days"),
    ).filter(col("n_days") > 0)


def find_stale_documents(uploads: DataFrame) -> DataFrame:
    """Return current documents in which fewer than half of the links match the keyword in the file name.

    This happens when a search fails and the previous search's links are saved again. `likely_keyword`
    comes from the non-stale document with the same folder and date that shares the most links.
    """
    links = sort_array(array_distinct(array_compact(map_values("entries")["link"])))
    matching_links = F.filter("links", lambda link: contains(link, slugify("keyword")))
    documents = materialize(
        decode_uploads(current_uploads(uploads))
        .filter(col("status") == "ok")
        .select(*DOCUMENT_KEY, links.alias("links"))
        .withColumn("n_links", size("links").cast("bigint"))
        .withColumn("n_own", size(matching_links).cast("bigint"))
        .withColumn(
            "content", sha2(to_json(struct("folder", "run_date", "links")), 256)
        )
    )
    is_stale = 2 * col("n_own") < col("n_links")
    # Deduplicate by content hash, keeping the lowest keyword, so that identical documents are compared once.
    stale_links, valid_links = (
        keep_first(documents.filter(condition), ["content"], ["keyword"]).withColumn(
            "link", explode("links")
        )
        for condition in (is_stale, ~is_stale)
    )
    join_keys = ["folder", "run_date", "link"]
    overlap_counts = (
        stale_links.select(*join_keys, "content")
        .join(
            valid_links.select(*join_keys, col("keyword").alias("likely_keyword")),
            join_keys,
        )
        .groupBy("content", "likely_keyword")
        .agg(count("*").alias("n_shared"))
    )
    best_matches = keep_first(
        overlap_counts, ["content"], [desc("n_shared"), "likely_keyword"]
    )
    stale_documents = look_up(
        documents.filter(is_stale), best_matches, ["content"], "left"
    )
    return stale_documents.drop("content", "links").fillna(0, "n_shared")
