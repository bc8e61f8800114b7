"""Merge result documents into the main table as they are uploaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from boardsift.operators.documents import decode_uploads, document_records
from boardsift.plans.main_table import merge_earliest
from boardsift.plans.quarantine import set_aside_uploads
from boardsift.schemas import RUN_KEY
from boardsift.sources.stored import StoredTable
from boardsift.streaming.feed import Feed


def get_live_main_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table maintained by `stream_main_table`."""
    return StoredTable.by_hash(spark, f"{output}/live_main", "ad_key")


def stream_main_table(feed: Feed, output: str) -> list[StreamingQuery]:
    """Upsert each micro-batch into `live_main` and quarantine misnamed or corrupt uploads.

    Every valid upload is included, even if later superseded, because its postings were online at the time.
    """

    def upsert_batch(uploads: DataFrame, batch_id: str) -> None:
        records = document_records(
            set_aside_uploads(decode_uploads(uploads), output), "upload_id"
        )
        merge_earliest(
            records,
            get_live_main_table(feed.spark, output),
            (*RUN_KEY, "upload_id", "idx"),
            batch_id,
        )

    return [feed.for_each_batch(feed.read("run_files"), "main", upsert_batch)]
