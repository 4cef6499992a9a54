"""A versioned Parquet table with upserts by key and atomic commits."""

import json
from collections.abc import Mapping, Sequence
from functools import reduce
from math import ceil, log2
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill import files
from tallymill.errors import JobError, StateMismatchError
from tallymill.operators.joins import null_safe_semi_join
from tallymill.sinks.parquet import write_and_count

# Compact the newest data folders into one when a reader would have to merge more than this many.
MAX_FOLDERS = 12
# Larger writes are hash-bucketed by key, with at most about this many rows per bucket.
BUCKET_ROWS = 500_000
VERSIONS_PER_FOLDER = 1_000

# Active data folders, oldest first, each mapped to its row count and bucket count.
Folders = dict[str, Sequence[int]]


class KeyedTable:
    """A merge-on-read table at ``path``, in which writing a key replaces all earlier rows with that key.

    Each write puts its rows in a new data folder and then commits a small, versioned JSON manifest listing the
    active folders. Unlisted folders are never read, so readers never see a partial write, and the cost of an upsert
    scales with the change rather than the table. The writer's ``notes`` (metadata such as the applied deliveries or
    batches) are stored in the same manifest, so they are always consistent with the data. Large folders are
    bucketed by key, so the cost of a ``lookup`` likewise scales with the keys requested.

    Concurrent writers are not supported. Committed data is never deleted: the table's owner may expire folders that
    the latest manifest does not list.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str] | None = None
    ):
        """Open the table, which need not exist yet. Readers may omit ``key``."""
        self.spark, self.path = spark, path
        self._number = self._newest_number()
        self._version = {"key": list(key or ()), "folders": {}, "notes": {}}
        if self._number:
            self._version = json.loads(
                files.read_text(spark, self._version_path(self._number))
            )
        self.key = self._version["key"]
        if key is not None and list(key) != self.key:
            raise StateMismatchError(
                f"{path} is keyed by {self.key}, not by {list(key)}"
            )

    @property
    def exists(self) -> bool:
        """Whether at least one write has been committed."""
        return self._number > 0

    @property
    def notes(self) -> dict:
        """The metadata stored with the latest commit."""
        return self._version["notes"]

    def read(self) -> DataFrame:
        """Return the snapshot this instance opened or last committed. Later writes do not affect the result."""
        if not self.exists:
            raise JobError(f"there is no table at {self.path}")
        return self._merge([self._scan(folder) for folder in self._version["folders"]])

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key is in ``keys_df``, using bucket pruning. Requires a single key column."""
        (key,), folders = self.key, self._version["folders"]
        max_buckets = max(n_buckets for _, n_buckets in folders.values())
        # Safe to collect: at most one ID per bucket, so the result is bounded by the table's file count.
        bucket_ids = (
            [
                row[0]
                for row in keys_df.select(self._bucket(max_buckets))
                .distinct()
                .collect()
            ]
            if max_buckets > 1
            else [0]
        )

        def scan_buckets(folder: str, n_buckets: int) -> DataFrame:
            bucket_dirs = {
                f"{folder}/bucket={bucket_id % n_buckets}" for bucket_id in bucket_ids
            }
            if len(bucket_dirs) == n_buckets:
                return self._scan(folder)
            return self._scan(
                *(
                    name
                    for name in bucket_dirs
                    if files.exists(self.spark, files.join(self.path, name))
                )
            )

        return null_safe_semi_join(
            self._merge(
                [
                    scan_buckets(name, n_buckets)
                    for name, (_, n_buckets) in folders.items()
                ]
            ),
            keys_df,
            key,
        )

    def replace(self, rows: DataFrame, notes: Mapping | None = None) -> None:
        """Overwrite the table with ``rows``."""
        self._publish(self._write(rows), rows.schema, notes)

    def upsert(self, rows: DataFrame, notes: Mapping | None = None) -> None:
        """Upsert ``rows`` by key, leaving all other keys unchanged. Appends if the table has no key columns."""
        if self.exists and rows.schema.simpleString() != self._schema().simpleString():
            raise StateMismatchError(
                f"{self.path} has other columns than {rows.dtypes}"
            )
        folders = self._version["folders"] | self._write(rows)
        self._publish(
            self._folded(folders) if len(folders) > MAX_FOLDERS else folders,
            rows.schema,
            notes,
        )

    def _newest_number(self) -> int:
        """Return the latest version number. Manifests are sharded in groups of 1,000 to avoid listing them all."""
        versions_dir = files.join(self.path, "versions")
        last_shard = int(files.last_name(self.spark, versions_dir, "[0-9]" * 7) or 0)
        latest_file = files.last_name(
            self.spark, files.join(versions_dir, f"{last_shard:07d}"), "*.json"
        )
        return (
            int(latest_file.removesuffix(".json"))
            if latest_file
            else max(0, last_shard * VERSIONS_PER_FOLDER - 1)
        )

    def _version_path(self, version: int) -> str:
        return files.join(
            self.path,
            f"versions/{version // VERSIONS_PER_FOLDER:07d}/{version:010d}.json",
        )

    def _bucket(self, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(n_buckets))

    def _write(self, rows: DataFrame) -> Folders:
        """Write a new data folder. The row count is only known afterwards, so large writes are rewritten in buckets."""
        folder = f"data/{self._number + 1:010d}-{uuid4().hex}"
        n_rows = write_and_count(rows, files.join(self.path, folder))
        if n_rows <= BUCKET_ROWS or not self.key:
            return {folder: (n_rows, 1)}
        n_buckets = 1 << ceil(log2(n_rows / BUCKET_ROWS))
        path = files.join(self.path, folder)
        staged_df = (
            self.spark.read.schema(rows.schema)
            .parquet(path)
            .withColumn("bucket", self._bucket(n_buckets))
        )
        staged_df.hint("rebalance", "bucket").write.parquet(
            files.sibling_path(path, "buckets"), partitionBy="bucket"
        )
        files.make_cleanup_callback(self.spark, path)()
        return {files.sibling_path(folder, "buckets"): (n_rows, n_buckets)}

    def _publish(
        self, folders: Folders, schema: StructType, notes: Mapping | None
    ) -> None:
        manifest = {
            "key": self.key,
            "schema": schema.jsonValue(),
            "folders": folders,
            "notes": dict(notes or {}),
        }
        files.write_text_atomic(
            self.spark, self._version_path(self._number + 1), json.dumps(manifest)
        )
        self._number, self._version = self._number + 1, manifest

    def _schema(self) -> StructType:
        return StructType.fromJson(self._version["schema"])

    def _folded(self, folders: Folders) -> Folders:
        """Compact the newest folders into one.

        Stop at a folder with more rows than all newer ones combined, so small upserts never rewrite a large table.
        """
        names = list(folders)
        row_counts = [n_rows for n_rows, _ in folders.values()]
        start = len(names) - 2
        while start and row_counts[start - 1] <= sum(row_counts[start:]):
            start -= 1
        compacted = self._write(
            self._merge([self._scan(name) for name in names[start:]])
        )
        return {name: folders[name] for name in names[:start]} | compacted

    def _scan(self, *folders: str) -> DataFrame:
        reader = self.spark.read.schema(self._schema()).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*(files.join(self.path, folder) for folder in folders))

    def _merge(self, dfs: list[DataFrame]) -> DataFrame:
        """Union the writes in ``dfs`` (oldest first), keeping only the rows from the latest write of each key."""
        if not self.key or len(dfs) == 1:
            return reduce(DataFrame.union, dfs)
        indexed_dfs = [
            df.selectExpr("*", f"{index} AS _write") for index, df in enumerate(dfs)
        ]
        earlier_df = reduce(DataFrame.union, indexed_dfs[:-1]).alias("earlier")
        latest_df = (
            reduce(DataFrame.union, indexed_dfs[1:])
            .groupBy(*self.key)
            .agg(F.max("_write").alias("_latest"))
        )
        key_condition = " AND ".join(
            f"earlier.`{name}` <=> latest.`{name}`" for name in self.key
        )
        current_df = earlier_df.join(
            latest_df.alias("latest"),
            F.expr(f"{key_condition} AND _write < _latest"),
            "left_anti",
        )
        return current_df.union(indexed_dfs[-1]).drop("_write")
