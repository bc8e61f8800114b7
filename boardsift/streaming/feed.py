"""File source, checkpoint and trigger handling shared by all streaming jobs."""

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, timestamp_millis
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from boardsift.session import materialize
from boardsift.sources.paths import SharedPath
from boardsift.sources.stored import StoredTable
from boardsift.sources.tables import load_table


@dataclass(frozen=True)
class Feed:
    """A streaming file source that reads from `source` and tracks its progress in `checkpoint`.

    By default, a job processes all available files and stops, resuming from the checkpoint on its next
    start. Set `every` to a trigger interval, such as "1 minute", to keep it running. `max_files` limits
    the number of files per micro-batch.
    """

    spark: SparkSession
    source: str
    checkpoint: str
    file_format: str = "parquet"
    max_files: int | None = None
    every: str | None = None

    def read(self, table_name: str) -> DataFrame:
        """Read the source as a stream, using the declared schema of `table_name`."""
        reader = self.spark.readStream
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        return load_table(reader, self.source, table_name, self.file_format)

    def append_to(self, df: DataFrame, output: str, query_name: str) -> StreamingQuery:
        """Append `df` as Parquet to `<output>/<query_name>` with exactly-once semantics."""
        writer = df.writeStream.format("parquet").option(
            "path", f"{output}/{query_name}"
        )
        return self._start(writer, query_name)

    def for_each_batch(
        self,
        df: DataFrame,
        query_name: str,
        handler: Callable[[DataFrame, str], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call `handler` with each micro-batch and a batch ID that is stable across replays."""

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            # Batch numbers restart with a new checkpoint, so prefix the query ID to keep batch IDs unique.
            metadata_path = SharedPath(
                batch_df.sparkSession, f"{self.checkpoint}/{query_name}/metadata"
            )
            handler(
                batch_df,
                f"{json.loads(metadata_path.read_text())['id']}-{batch_number}",
            )

        return self._start(
            df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
            query_name,
        )

    def watermark(self, query_name: str, batch_id: str) -> Column:
        """Return the watermark that `query_name` uses to drop late rows in micro-batch `batch_id`.

        This is the previous batch's watermark, read from the checkpoint's offset log.
        """
        if not (batch_number := int(batch_id.rpartition("-")[2])):
            return timestamp_millis(lit(0))
        offset_log = SharedPath(
            self.spark, f"{self.checkpoint}/{query_name}/offsets/{batch_number - 1}"
        ).read_text()
        return timestamp_millis(
            lit(json.loads(offset_log.splitlines()[1])["batchWatermarkMs"])
        )

    def _start(self, writer: DataStreamWriter, query_name: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", f"{self.checkpoint}/{query_name}")
        return writer.trigger(**trigger).start()


def deduplicate_within_batches(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep one row per key within each Arrow batch.

    Streaming deduplication has no map-side pre-aggregation, so without this step every duplicate of a
    hot key would be shuffled to a single task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(batch.select(key)).append_column(
                "row", pa.arange(0, len(batch))
            )
            first_rows = keys.group_by(key, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_rows["row_min"].combine_chunks())

    return df.mapInArrow(deduplicate, df.schema)


def deduplicate_across_batches(
    captures: DataFrame, path: str, batch_id: str
) -> DataFrame:
    """Return the distinct captures not seen in any earlier micro-batch, however late they arrive.

    Seen captures are tracked in a table at `path`, because streaming state would either have to evict
    entries or grow without bound. A duplicate has the same run date as its original, so only the batch's
    date partitions are scanned.
    """
    seen_table = StoredTable(captures.sparkSession, path, ["capture_id"], ["run_date"])
    new_df = captures.dropDuplicates(["capture_id"])
    if seen_table.exists():
        new_df = materialize(new_df)
        new_df = new_df.join(
            seen_table.read_keys(new_df), "capture_id", "left_anti"
        ).select(captures.columns)
    return seen_table.read_commit(seen_table.append(new_df, batch_id))
