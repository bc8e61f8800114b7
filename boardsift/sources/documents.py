"""Read and write directories of JSON result documents, one document per run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    from_json,
    instr,
    lit,
    make_valid_utf8,
    map_keys,
    regexp_extract,
    substr,
    xxhash64,
)

from boardsift.operators.documents import (
    decode_uploads,
    document_records,
    record_fields,
    to_run_documents,
)
from boardsift.sources.files import write_lines
from boardsift.sources.trees import read_lines, read_whole_files


def write_run_documents(postings: DataFrame, folder: str) -> int:
    """Write numbered postings as one document per run and return the number of documents written.

    Existing documents with the same name are overwritten. Each entry is written on its own line, so a
    document is valid JSON and can still be read in parallel.
    """
    entries = to_run_documents(postings).withColumnsRenamed(
        {"idx": "position", "entry": "text"}
    )
    return write_lines(entries, folder, frame=("{\n", ",", "\n}"))


def read_written_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read documents of any size written by `write_run_documents`, returning one row per record.

    `field_names` lists the record's keys in file order.
    """
    lines = read_lines(spark, folder).filter(col("text").startswith('"'))
    # Each line has the form `"<idx>": {record}`. The JSON parser ignores any trailing comma.
    record = from_json(
        substr("text", instr("text", "{")), "map<string, string>", {"mode": "FAILFAST"}
    )
    return lines.withColumn("record", record).select(
        col("name").alias("file_name"),
        regexp_extract("text", "[0-9]+", 0).cast("bigint").alias("idx"),
        array_join(map_keys("record"), ",").alias("field_names"),
        *record_fields(col("record")),
    )


def scan_uploads(
    spark: SparkSession,
    folder: str,
    escaped: bool = False,
    installation: str | None = None,
) -> DataFrame:
    """Read every file under `folder` as an upload, keyed by relative path and dated by modification time.

    Set `escaped` for directory trees written by this library, which escapes file names. For the flat
    directory of a single daily run, pass `installation`, since there is no subdirectory to identify it.
    Those file names are also treated as escaped.
    """
    object_key = concat_ws("/", lit(installation), "name")
    return read_whole_files(spark, folder, escaped or installation is not None).select(
        xxhash64(object_key, "modified_at").alias("upload_id"),
        object_key.alias("object_key"),
        col("modified_at").cast("timestamp_ntz").alias("uploaded_at"),
        make_valid_utf8(col("content").cast("string")).alias("body"),
    )


def read_run_documents(
    spark: SparkSession,
    folder: str,
    escaped: bool = False,
    installation: str | None = None,
) -> DataFrame:
    """Return one row per record in the valid documents found by `scan_uploads`."""
    return document_records(
        decode_uploads(scan_uploads(spark, folder, escaped, installation))
    )
