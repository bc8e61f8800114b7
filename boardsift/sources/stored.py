"""Output tables with atomic commits, implemented without a table-format library.

Each commit is a regular Spark write to a new `rows/commit=<n>` directory, followed by a small manifest in
`log/` that lists the commits making up each partition. If a job fails midway, the last committed snapshot
remains readable. Files are never overwritten or deleted. Concurrent writers are not supported.

An update writes only the affected keys and reads only their partitions. Each commit adds a layer to the
partitions it touches, and small layers are compacted automatically once several accumulate, so neither
read nor write cost grows with the number of batches.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    pmod,
    regexp_replace,
    substring,
    xxhash64,
)
from pyspark.sql.types import StructType

from boardsift.operators.joins import look_up
from boardsift.session import configured, materialize
from boardsift.sources.paths import SharedPath

MAX_LAYERS = 4
_SMALL_KEY_SET_LIMIT = 200
# Row change types: append, upsert (supersedes older rows with the same key) and tombstone (only deletes them).
_ADD, _REPLACE, _CLEAR = range(3)

# Maps each partition directory to its layers, oldest first, as (commit ID, whether it may supersede older rows).
Layers = dict[str, list[tuple[int, bool]]]


@dataclass
class StoredTable:
    """A table stored at `path`, partitioned by `partition_by` and sorted by `sort_by` within each file.

    `key` lists the non-null columns that identify the rows to replace. A key may have multiple rows, but
    they must all be in one partition. `spread_by` subpartitions by a column: one directory per value or,
    if `hashed`, one hash bucket per core of the session that created the table. Passing a `batch` ID makes
    a write idempotent: it is skipped if that batch has already been committed.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    file_format: str = "parquet"
    spread_by: str | None = None
    hashed: bool = False

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "StoredTable":
        """Open an existing table using the layout recorded in its commit log."""
        return cls(spark, path, **cls(spark, path)._state(any_layout=True)["layout"])

    @classmethod
    def by_hash(cls, spark: SparkSession, path: str, key: str) -> "StoredTable":
        """Return a hash-bucketed table for upserts on a single key column with no natural partitioning."""
        return cls(spark, path, [key], sort_by=[key], spread_by=key, hashed=True)

    def exists(self) -> bool:
        """Return whether the table has at least one completed commit."""
        return bool(self._log())

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        state = self._state()
        return self._rows(state, state["parts"])

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the current snapshot, pruned to the partitions that the rows of `df` map to."""
        state = self._state()
        path = concat_ws(
            "/",
            *(
                concat(lit(f"{name}="), col(name).cast("string"))
                for name in self._levels
            ),
        )
        affected = {
            name
            for (name,) in self._placed(df, state).select(path).distinct().collect()
        }
        return self._rows(
            state,
            {
                part: layers
                for part, layers in state["parts"].items()
                if unquote(part) in affected
            },
        )

    def read_keys(self, df: DataFrame) -> DataFrame:
        """Read the current rows whose key appears in `df`. Note that `df` is evaluated several times."""
        stored_df = self.read_around(df)
        keys = df.select(*self.key)
        if (
            len(self.key) == 1
            and len(key_rows := keys.take(_SMALL_KEY_SET_LIMIT + 1))
            <= _SMALL_KEY_SET_LIMIT
        ):
            # An IN filter can be pushed down to the files' Bloom filters and page indexes.
            return stored_df.filter(
                col(self.key[0]).isin([value for (value,) in key_rows])
            )
        return stored_df.join(keys, list(self.key), "left_semi").select(
            stored_df.columns
        )

    def read_commit(self, commit_id: int) -> DataFrame:
        """Read the rows of a single commit, given the ID returned by its write."""
        return self._rows(
            self._state(),
            {part: [(commit_id, False)] for part in self._parts_of(commit_id)},
        )

    def append(self, df: DataFrame, batch: str = "") -> int:
        """Append `df` to the table."""
        return self._write(df, _ADD, batch)

    def replace(
        self, df: DataFrame, cleared: DataFrame | None = None, batch: str = ""
    ) -> int:
        """Replace all rows for the keys in `df`. Existing rows for the keys in `cleared` are also deleted."""
        return self._write(df, _REPLACE, batch, cleared)

    def merge(
        self, df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame], batch: str = ""
    ) -> int:
        """Upsert the result of applying `merge_fn` to the union of `df` and the stored rows with matching keys."""
        if self.exists() and not self._number_of(batch):
            df = materialize(df)
            df = merge_fn(self.read_keys(df).unionByName(df))
        return self.replace(df, batch=batch)

    def overwrite(self, df: DataFrame, batch: str = "") -> int:
        """Overwrite the entire table with `df`."""
        return self._write(df, _ADD, batch, anew=True)

    def compact(self) -> list[str]:
        """Rewrite the table as one commit, rebucketed for this session's cores, and return `unused_folders`."""
        df = self.read()
        sort_columns = [*self.partition_by, *self.sort_by]
        self.overwrite(
            df.orderBy(sort_columns) if sort_columns else df.hint("rebalance")
        )
        return self.unused_folders()

    def unused_folders(self) -> list[str]:
        """List the directories that the current snapshot does not reference, for external cleanup."""
        live_layers = {
            (commit_id, part)
            for part, layers in self._state()["parts"].items()
            for commit_id, _ in layers
        }
        live_commits = {commit_id for commit_id, _ in live_layers}
        return [
            self._folder(commit_id, part)
            for commit_id in sorted(self._numbers_taken())
            for part in (
                self._parts_of(commit_id) if commit_id in live_commits else [""]
            )
            if (commit_id, part) not in live_layers
        ]

    def _write(
        self,
        df: DataFrame,
        change_type: int,
        batch: str,
        cleared: DataFrame | None = None,
        anew: bool = False,
    ) -> int:
        if commit_id := self._number_of(batch):
            return commit_id
        if anew or not self.exists():
            num_buckets = self.spark.sparkContext.defaultParallelism
            state = {
                "layout": self._layout(),
                "schema": df.schema.jsonValue(),
                "buckets": num_buckets,
                "parts": {},
            }
        else:
            state = self._state()
        if (
            stored_schema := StructType.fromJson(state["schema"]).simpleString()
        ) != df.schema.simpleString():
            raise ValueError(f"The table at {self.path} holds {stored_schema}.")

        changes = df.withColumn("_change", lit(change_type))
        partitions = state["parts"]
        if cleared is not None and partitions:
            tombstones = (
                cleared.select(*self.key).distinct().withColumn("_change", lit(_CLEAR))
            )
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        commit_id = self._save(changes, state)
        # If each partition holds a single key, a replace overwrites it by pointing it at the new commit.
        overwrite = (
            change_type == _REPLACE
            and not self.hashed
            and set(self.key) <= {*self.partition_by, self.spread_by}
        )
        for part in self._parts_of(commit_id):
            partitions[part] = [
                *([] if overwrite else partitions.get(part, [])),
                (commit_id, change_type == _REPLACE),
            ]
        if self.key or self.spread_by:
            self._merge_small_layers(state)
        (self._root / f"log/{commit_id:08d}-{quote(batch, safe='')}.json").create_text(
            json.dumps(state)
        )
        return commit_id

    def _merge_small_layers(self, state: dict) -> None:
        """Compact the newest layers of each partition that has more than `MAX_LAYERS` layers.

        Compaction starts at the oldest layer that is no larger than all newer layers combined.
        """
        to_compact: Layers = {}
        for part, layers in state["parts"].items():
            if len(layers) > MAX_LAYERS:
                sizes = [
                    SharedPath(self.spark, self._folder(commit_id, part)).size()
                    for commit_id, _ in layers
                ]
                if small_layer_indices := [
                    i
                    for i, size in enumerate(sizes[:-1])
                    if size <= sum(sizes[i + 1 :])
                ]:
                    to_compact[part] = layers[small_layer_indices[0] :]
        if to_compact:
            commit_id = self._save(self._changes(state, to_compact), state)
            for part, layers in to_compact.items():
                state["parts"][part][-len(layers) :] = [
                    (commit_id, any(replaces for _, replaces in layers))
                ]

    def _save(self, changes: DataFrame, state: dict) -> int:
        # Commit IDs of incomplete writes are not reused, since their directories still exist.
        commit_id = max(self._numbers_taken(), default=0) + 1
        df = self._placed(changes, state)
        if self.spread_by:
            # Rebalancing writes one file per small partition and splits large partitions across tasks.
            df = df.hint("rebalance", *self._levels)
        if self.sort_by:
            df = df.sortWithinPartitions(*self._levels, *self.sort_by)
        writer = df.write.partitionBy(self._levels).option(
            "parquet.bloom.filter.adaptive.enabled", True
        )
        if len(self.key) == 1:
            writer = writer.option(f"parquet.bloom.filter.enabled#{self.key[0]}", True)
        # Per-file overhead dominates for small partitions, so prevent AQE from coalescing them into one task.
        aqe_conf = (
            {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}
            if self.spread_by
            else {}
        )
        with configured(df.sparkSession, aqe_conf):
            writer.save(self._folder(commit_id), self.file_format)
        return commit_id

    def _rows(self, state: dict, partitions: Layers) -> DataFrame:
        return (
            self._changes(state, partitions)
            .filter(col("_change") != _CLEAR)
            .drop("_change")
        )

    def _changes(self, state: dict, partitions: Layers) -> DataFrame:
        """Return the change rows not superseded by a later layer. Only partitions with such layers need a join."""
        to_merge = {
            part: layers
            for part, layers in partitions.items()
            if any(replaces for _, replaces in layers[1:])
        }
        df = self._scan(
            state,
            {
                part: layers
                for part, layers in partitions.items()
                if part not in to_merge
            },
        )
        if to_merge:
            deltas = self._scan(
                state, {part: layers[1:] for part, layers in to_merge.items()}
            )
            latest = (
                deltas.filter(col("_change") != _ADD)
                .groupBy(*self.key)
                .agg(F.max("commit").alias("_newest"))
            )
            joined = look_up(self._scan(state, to_merge), latest, self.key, "left")
            df = df.union(
                joined.filter(col("commit") >= coalesce("_newest", lit(0))).select(
                    df.columns
                )
            )
        return df.drop("commit")

    def _scan(self, state: dict, partitions: Layers) -> DataFrame:
        schema = (
            StructType.fromJson(state["schema"])
            .add("_change", "integer")
            .add("commit", "integer")
        )
        paths = [
            self._folder(commit_id, part)
            for part, layers in partitions.items()
            for commit_id, _ in layers
        ]
        df = self.spark.read.load(
            paths, self.file_format, schema, basePath=f"{self.path}/rows"
        )
        return df.select(schema.names)

    def _placed(self, df: DataFrame, state: dict) -> DataFrame:
        if not self.spread_by:
            return df
        if self.hashed:
            return df.withColumn(
                "part", pmod(xxhash64(self.spread_by), lit(state["buckets"]))
            )
        # A slug plus a hash keeps directory names distinct on any file system. The rows retain the original value.
        slug = substring(regexp_replace(self.spread_by, "[^A-Za-z0-9]+", "-"), 1, 60)
        return df.withColumn(
            "part", concat(slug, lit("_"), F.hex(xxhash64(self.spread_by)))
        )

    @property
    def _levels(self) -> list[str]:
        return [*self.partition_by, *(["part"] if self.spread_by else [])]

    @property
    def _root(self) -> SharedPath:
        return SharedPath(self.spark, self.path)

    def _folder(self, commit_id: int, part: str = "") -> str:
        return f"{self.path}/rows/commit={commit_id}/{part}".rstrip("/")

    def _parts_of(self, commit_id: int) -> list[str]:
        commit_dir, partitions = SharedPath(self.spark, self._folder(commit_id)), [""]
        for column in self._levels:
            children = (
                (part, name)
                for part in partitions
                for name in (commit_dir / part).names()
            )
            partitions = [
                f"{part}/{name}"
                for part, name in children
                if name.startswith(f"{column}=")
            ]
        return [part.lstrip("/") for part in partitions]

    def _numbers_taken(self) -> list[int]:
        return [int(name.partition("=")[2]) for name in (self._root / "rows").names()]

    def _log(self) -> list[str]:
        return sorted(
            name for name in (self._root / "log").names() if name.endswith(".json")
        )

    def _number_of(self, batch: str) -> int | None:
        entries = (
            name.removesuffix(".json").partition("-")
            for name in (self._log() if batch else [])
        )
        return next(
            (
                int(commit_id)
                for commit_id, _, name in entries
                if unquote(name) == batch
            ),
            None,
        )

    def _layout(self) -> dict:
        layout = {
            name: value
            for name, value in vars(self).items()
            if name not in ("spark", "path")
        }
        return json.loads(json.dumps(layout))

    def _state(self, any_layout: bool = False) -> dict:
        if not (log_files := self._log()):
            raise FileNotFoundError(f"No table has been stored at {self.path}.")
        state = json.loads((self._root / f"log/{log_files[-1]}").read_text())
        if not any_layout and state["layout"] != self._layout():
            raise ValueError(
                f"The table at {self.path} is laid out as {state['layout']}."
            )
        return state


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of the `StoredTable` at `path`."""
    return StoredTable.open(spark, path).read()
