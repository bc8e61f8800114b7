import shutil
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, raise_error

from boardsift.session import configured, get_shared_folder
from boardsift.sources.stored import MAX_LAYERS, StoredTable, read_stored_table
from tests.support import get_executed_plan, collect_sorted


def make_key_value_df(spark, *entries):
    values_sql = ", ".join(f"({key}, '{value}')" for key, value in [(0, ""), *entries])
    return spark.sql(
        f"SELECT * FROM VALUES {values_sql} AS pairs(key, value) WHERE key > 0"
    ).coalesce(1)


@pytest.mark.parametrize(
    "layout", [{}, {"partition_by": ["key"], "file_format": "json"}]
)
def test_upserts_and_deletes_affect_only_matching_keys(spark, output, layout):
    table = StoredTable(spark, output, key=["key"], **layout)
    table.replace(make_key_value_df(spark))
    assert collect_sorted(table.read()) == []
    table.replace(make_key_value_df(spark, (1, "a"), (1, "b"), (2, "c"), (3, "")))
    table.replace(
        make_key_value_df(spark, (1, "new")),
        cleared=make_key_value_df(spark, (1, ""), (2, "")),
    )
    table.append(make_key_value_df(spark, (3, "more")))
    assert collect_sorted(read_stored_table(spark, output)) == [
        (1, "new"),
        (3, ""),
        (3, "more"),
    ]


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, output):
    table = StoredTable(spark, output, key=["key"])
    table.replace(make_key_value_df(spark, (1, "old")))
    failing_df = spark.range(1).select(raise_error("stopped").cast("int").alias("key"))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            make_key_value_df(spark, (1, "lost")), cleared=failing_df, batch="second"
        )
    assert collect_sorted(table.read()) == [(1, "old")]
    table.replace(make_key_value_df(spark, (1, "new")), batch="second")
    assert collect_sorted(table.read()) == [(1, "new")]


def test_named_batch_write_is_idempotent(spark, output):
    table = StoredTable(spark, output)
    commit_numbers = [
        table.append(make_key_value_df(spark, (1, "a")), batch)
        for batch in ("a/b-1:é", "a/b-1:é", "other")
    ]
    assert commit_numbers == [1, 1, 2]
    assert table.read().count() == 2 and table.read_commit(2).count() == 1


def test_reads_are_snapshot_isolated(spark, output):
    table = StoredTable(spark, output)
    table.overwrite(make_key_value_df(spark, (1, "old")))
    snapshot_df = table.read()
    table.overwrite(make_key_value_df(spark, (2, "new")))
    assert (collect_sorted(snapshot_df), collect_sorted(table.read())) == (
        [(1, "old")],
        [(2, "new")],
    )


def test_unused_folders_can_be_deleted_after_compaction(spark, output):
    table = StoredTable(spark, output, key=["key"], sort_by=["key"])
    table.replace(make_key_value_df(spark, (1, "a"), (2, "b"), (3, "c")), batch="first")
    table.replace(
        make_key_value_df(spark, (1, "new")), cleared=make_key_value_df(spark, (2, ""))
    )
    unused_folders = table.compact()
    assert [folder.rpartition("/")[2] for folder in unused_folders] == [
        "commit=1",
        "commit=2",
    ]
    for folder in unused_folders:
        shutil.rmtree(folder)
    table.replace(make_key_value_df(spark, (1, "replayed")), batch="first")
    table.replace(make_key_value_df(spark, (3, "later")))
    assert collect_sorted(table.read()) == [(1, "new"), (3, "later")]


def count_scanned_rows(df) -> int:
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        leaves.apply(i).metrics().apply("numOutputRows").value()
        for i in range(leaves.size())
    )


def test_read_amplification_stays_bounded_across_small_merges(spark, output):
    def make_counts_df(*bounds):
        return spark.range(*bounds).select(
            col("id").alias("key"), lit(1).cast("long").alias("n")
        )

    table = StoredTable.by_hash(spark, output, "key")
    scanned_row_counts = []
    table.replace(make_counts_df(4000))
    for batch in range(2, 31):
        table.merge(
            make_counts_df(0, 2),
            lambda combined_df: combined_df.groupBy("key").agg(F.sum("n").alias("n")),
        )
        if batch in (2, 30):
            with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
                scanned_row_counts.append(
                    count_scanned_rows(table.read_keys(make_counts_df(0, 2)))
                )
    assert scanned_row_counts[1] <= scanned_row_counts[0] + 4 * MAX_LAYERS
    assert len(table.read_keys(make_counts_df(0, 2)).inputFiles()) <= 2 * MAX_LAYERS
    assert collect_sorted(table.read()) == [
        (key, 30 if key < 2 else 1) for key in range(4000)
    ]


def test_layer_compaction_preserves_appends_upserts_and_deletes(spark, output):
    table = StoredTable(spark, output, key=["key"])
    table.replace(
        spark.range(1, 5000).select(
            col("id").cast("int").alias("key"),
            md5(col("id").cast("string")).alias("value"),
        )
    )
    original_rows = collect_sorted(table.read().filter("key = 3"))
    table.replace(
        make_key_value_df(spark, (1, "new")), cleared=make_key_value_df(spark, (2, ""))
    )
    for i in range(MAX_LAYERS):
        table.append(make_key_value_df(spark, (3, f"more {i}")))
    assert collect_sorted(table.read().filter("key <= 3")) == [
        (1, "new"),
        *original_rows,
        *((3, f"more {n}") for n in range(MAX_LAYERS)),
    ]
    assert (
        f"{output}/rows/commit=2" in table.unused_folders()
        and f"{output}/rows/commit=1" not in table.unused_folders()
    )


def test_table_partitioned_by_key_is_read_without_join(spark, output):
    table = StoredTable(spark, output, key=["value"], spread_by="value")
    table.replace(make_key_value_df(spark, (1, "a/b"), (2, "a:b"), (3, "c")))
    table.replace(
        make_key_value_df(spark, (4, "a/b")), cleared=make_key_value_df(spark, (9, "c"))
    )
    assert collect_sorted(table.read()) == [
        (2, "a:b"),
        (4, "a/b"),
    ] and "Join" not in get_executed_plan(table.read())


def test_rejects_schema_or_layout_mismatch(spark, output):
    with pytest.raises(FileNotFoundError):
        read_stored_table(spark, output)
    StoredTable(spark, output, key=["key"]).replace(make_key_value_df(spark, (1, "a")))
    with pytest.raises(ValueError, match="holds"):
        StoredTable(spark, output, key=["key"]).replace(
            make_key_value_df(spark, (1, "a")).drop("value")
        )
    with pytest.raises(ValueError, match="laid out"):
        StoredTable(spark, output, key=["value"]).replace(
            make_key_value_df(spark, (1, "a"))
        )


def test_cluster_requires_shared_checkpoint_dir(spark):
    assert get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
