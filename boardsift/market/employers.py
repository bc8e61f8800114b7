"""Employer reports: top hiring companies, company aliases and reposts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    inline,
    lag,
    lit,
    percentile,
    struct,
)

from boardsift.functions.fields import advertisement_key
from boardsift.functions.text import lower, strip
from boardsift.functions.times import week_start
from boardsift.operators.components import label_components
from boardsift.operators.history import filter_with_description
from boardsift.operators.joins import look_up
from boardsift.operators.ordering import top_n_per_group
from boardsift.session import materialize

_WHITESPACE = " \t\n"


def top_hiring_companies(records: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` companies by advertisement count per week and keyword, deduplicating reposts."""
    group_cols = ["week_start", "keyword"]
    company_counts = materialize(
        records.dropna(subset=["company", "descriptions"])
        .withColumn("week_start", week_start("run_date"))
        .select(*group_cols, "company", "job_id", advertisement_key())
        .distinct()
        .groupBy(*group_cols, "company")
        .agg(
            count_distinct("ad_key").alias("n_ads"),
            count_distinct("job_id").alias("n_ids"),
        )
    )
    totals = company_counts.groupBy(group_cols).agg(F.sum("n_ads").alias("total"))
    top_companies = top_n_per_group(
        company_counts, group_cols, [desc("n_ads"), "company"], top_n, "company_no"
    )
    share = col("n_ads") / col("total")
    return top_companies.join(totals, group_cols).select(
        *group_cols, "company_no", "company", "n_ads", "n_ids", share.alias("share")
    )


def company_repost_rates(records: DataFrame) -> DataFrame:
    """Compute how often each company reposts an advertisement under a new id, and the median gap in days."""
    # Pre-aggregate by date so that the window partitions below are bounded by the number of dates.
    daily_counts = (
        filter_with_description(records)
        .dropna(subset="company")
        .groupBy("company", advertisement_key(), "job_id")
        .agg(F.min("run_date").alias("placed_on"))
        .groupBy("company", "ad_key", "placed_on")
        .agg(count("*").alias("n_placed"))
    )
    previous_date = lag("placed_on").over(
        Window.partitionBy("ad_key").orderBy("placed_on")
    )
    # The first posting on a date gets the gap since the previous date, if any; the rest get a gap of 0.
    weighted_gaps = array(
        struct("gap", lit(1).cast("bigint").alias("times")),
        struct(lit(0).alias("gap"), (col("n_placed") - 1).alias("times")),
    )
    n_ads = count_if(col("gap").isNull())
    n_postings = F.sum("times")
    return (
        daily_counts.withColumn("gap", datediff("placed_on", previous_date))
        .select("company", inline(weighted_gaps))
        .groupBy("company")
        .agg(
            n_ads.alias("n_ads"),
            (n_postings - n_ads).alias("n_reposts"),
            ((n_postings - n_ads) / n_postings).alias("repost_rate"),
            percentile("gap", 0.5, col("times")).alias("median_gap_days"),
        )
    )


def repost_chains(records: DataFrame) -> DataFrame:
    """Group job ids by vacancy, using connected components over ids that ever shared an advertisement.

    An edited posting has several advertisements, so links form chains. `chain_id` is the earliest-seen job id.
    """
    job_ads = materialize(
        filter_with_description(records)
        .groupBy("job_id", advertisement_key())
        .agg(
            F.min("run_date").alias("first_date"), F.max("run_date").alias("last_date")
        )
    )
    job_spans = job_ads.groupBy("job_id").agg(
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date")
    )
    members = materialize(label_components(job_spans, job_ads, "job_id", "ad_key"))
    chains = members.groupBy("component").agg(
        F.min(struct("first_date", "job_id"))["job_id"].alias("chain_id"),
        count("*").alias("chain_size"),
        F.min("first_date").alias("chain_first_date"),
        F.max("last_date").alias("chain_last_date"),
    )
    return look_up(members.select("job_id", "component"), chains, ["component"]).drop(
        "component"
    )


def company_aliases(records: DataFrame) -> DataFrame:
    """Map each employer's names to a canonical name: the one with the most job ids.

    Names are linked if they differ only in case and surrounding whitespace, or if they share a job id.
    """
    company_jobs = materialize(
        records.dropna(subset="descriptions")
        .filter(strip("company", _WHITESPACE) != "")
        .select("company", "job_id")
        .distinct()
    )
    names = company_jobs.groupBy("company").agg(count("job_id").alias("n_ids"))
    name_key = concat(lit("name "), lower(strip("company", _WHITESPACE)))
    links = names.select("company", name_key.alias("link")).union(
        company_jobs.dropna().select("company", concat(lit("id "), "job_id"))
    )
    members = materialize(label_components(names, links, "company", "link"))

    canonical_names = members.groupBy("component").agg(
        F.min(struct(-col("n_ids"), "company"))["company"].alias("main_name"),
        count("*").alias("n_names"),
    )
    id_counts = (
        company_jobs.join(members, "company")
        .groupBy("component")
        .agg(count_distinct("job_id").alias("employer_ids"))
    )
    employers = canonical_names.join(id_counts, "component")
    return look_up(members, employers, ["component"]).drop("component")
