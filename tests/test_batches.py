"""Tests for batch size limits in Python workers, using synthetic pages."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import format_string, rpad

from boardsift.functions.batches import BATCH_BYTES, SLICE_BYTES, in_slices
from boardsift.operators.pages import parse_pages
from tests.support import values

ROW_BYTES = 100_000


@pytest.fixture
def large_rows(spark):
    """Return three batches' worth of rows in one partition, with the session's Arrow batch byte limit unset."""
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    html = rpad(format_string("<title>%d</title>", "id"), ROW_BYTES, "x")
    return spark.range(3 * BATCH_BYTES // ROW_BYTES, numPartitions=1).withColumn(
        "html", html
    )


def max_batch_size(df) -> int:
    sizes = df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n BIGINT",
    )
    return max(values(sizes, "n"))


def test_in_slices_limits_slice_size_and_preserves_values_and_order():
    texts = pa.array([None, "y" * 2 * SLICE_BYTES, *(f"{n:10000}" for n in range(500))])
    sizes = []

    def record_size(chunk: pa.Array) -> pa.Array:
        sizes.append((len(chunk), chunk.nbytes))
        return chunk

    assert (
        in_slices(record_size)(texts) == texts
        and in_slices(record_size)(texts[:0]) == texts[:0]
    )
    assert all(count == 1 or size <= SLICE_BYTES for count, size in sizes)


def test_large_pages_are_parsed_in_small_batches(large_rows):
    assert values(parse_pages(large_rows), "title") == sorted(
        map(str, range(large_rows.count()))
    )
    assert max_batch_size(large_rows) < BATCH_BYTES + 2 * ROW_BYTES
