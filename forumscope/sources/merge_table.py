"""A Parquet table that supports upserts and stays readable if a write is interrupted.

Each change is written to a new ``commit=N`` directory and becomes visible once its marker file
exists. Files are immutable, so readers never see a failed write. Concurrent writers are not
supported. The writer caches its active commits, so a long-running stream does not have to list its
entire commit history.

Rows can be sorted by the hash bucket of one column. Selective key lookups then push a bucket filter
down to the Parquet scan, which skips non-matching files, row groups and pages.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forumscope.sources import files

COMMIT = "commit"
MAX_DELTAS = 16
N_BUCKETS = 1 << 16
MAX_BROADCAST_KEYS = 200_000

_BUCKET = "hash_bucket"
_MAX_FILTERED_BUCKETS = 4_096
_SCHEMA_FILE = "_SCHEMA"
_SNAPSHOT_MARKER = "_SNAPSHOT"
_DELTA_MARKER = "_DELTA"

Resolver = Callable[[DataFrame], DataFrame]


def last_write_wins(*keys: str) -> Resolver:
    """Return a resolver that keeps only the rows from each key's latest commit."""

    def resolve(df: DataFrame) -> DataFrame:
        commit_rank = F.rank().over(Window.partitionBy(*keys).orderBy(F.desc(COMMIT)))
        return df.withColumn("_age", commit_rank).filter("_age = 1").drop("_age")

    return resolve


@dataclass(frozen=True)
class MergeTable:
    """A merge-on-read table: the latest snapshot and subsequent deltas, merged by ``resolve``.

    ``resolve`` receives both existing and new rows, with their commit number in the ``commit``
    column, and returns the rows to keep. If it deduplicates its input, merges are idempotent,
    which lets a restarted job safely reprocess its last batch.
    """

    spark: SparkSession
    path: str
    schema: str
    resolve: Resolver
    #: Non-null string columns used to partition each commit.
    partition_by: tuple[str, ...] = ()
    bucket_by: str | None = None
    #: Cached active commits as of this instance's last write.
    _written: list[int] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    @classmethod
    def for_rows(
        cls, df: DataFrame, path: str, resolve: Resolver, bucket_by: str | None = None
    ) -> MergeTable:
        """Return a table at ``path`` that uses the schema of ``df``."""
        schema = df.schema.toNullable().toDDL()
        return cls(df.sparkSession, path, schema, resolve, bucket_by=bucket_by)

    @classmethod
    def stored_schema(cls, spark: SparkSession, path: str) -> str | None:
        """Return the schema of the latest commit at ``path``, or None if no table exists."""
        table = cls(spark, path, "", last_write_wins())
        if not table.exists():
            return None
        return files.read_text(
            spark, files.join(table._folder(table.last_commit()), _SCHEMA_FILE)
        )

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current rows. Later commits do not affect the returned DataFrame.

        Pass a DataFrame of keys as ``only`` to let the scan and ``resolve`` skip the rest of the
        table.
        """
        commits = self._live_commits()
        df = self._scan_only(commits, only)
        return (self.resolve(df) if len(commits) > 1 else df).select(*self._columns())

    def read_unresolved(self, only: DataFrame | None = None) -> DataFrame:
        """Read without resolving, which avoids a shuffle but may include superseded rows."""
        return self._scan_only(self._live_commits(), only).select(*self._columns())

    def exists(self) -> bool:
        return bool(self._live_commits())

    def last_commit(self) -> int:
        return max(self._live_commits(), default=0)

    def next_commit(self) -> int:
        return (
            max(self._written if self._wrote_last() else self._commits(), default=0) + 1
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from :meth:`read`."""
        self._commit(df, self.next_commit())

    def merge(self, batch_df: DataFrame) -> None:
        """Merge ``batch_df`` into the table.

        The batch is normally written as a delta, so a small batch does not rewrite a large table.
        The table is compacted once its deltas number ``MAX_DELTAS`` or total half the snapshot size.
        """
        commits = self._live_commits()
        commit_id = self.next_commit()
        if self._has_room_for_delta(commits):
            self._commit(batch_df, commit_id, on_top_of=commits)
        else:
            incoming_df = batch_df.select(
                *self._columns(), F.lit(commit_id).alias(COMMIT)
            )
            merged_df = self.resolve(
                incoming_df.unionByName(self._scan(commits).drop(_BUCKET))
            )
            self._commit(merged_df, commit_id)

    def superseded_folders(self) -> list[str]:
        """List commit directories that new readers no longer need and the owner may expire."""
        oldest_active = min(self._live_commits(), default=0)
        return [
            self._folder(commit) for commit in self._commits() if commit < oldest_active
        ]

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _folder(self, commit_id: int) -> str:
        return files.join(self.path, f"{COMMIT}={commit_id}")

    def _commits(self) -> list[int]:
        name_parts = (
            name.partition("=") for name in files.list_names(self.spark, self.path)
        )
        return sorted(int(value) for column, _, value in name_parts if column == COMMIT)

    def _wrote_last(self) -> bool:
        """Check that no write has started since this instance's last. Commit IDs are contiguous."""
        if not self._written:
            return False
        last_dir, next_dir = (
            self._folder(self._written[-1] + offset) for offset in (0, 1)
        )
        return not files.exists(self.spark, next_dir) and files.exists(
            self.spark, last_dir
        )

    def _live_commits(self) -> list[int]:
        """Return the active commit IDs: the latest snapshot followed by its deltas."""
        if self._wrote_last():
            return list(self._written)
        deltas: list[int] = []
        for commit_id in reversed(self._commits()):
            if files.exists(
                self.spark, files.join(self._folder(commit_id), _SNAPSHOT_MARKER)
            ):
                return [commit_id, *deltas]
            if files.exists(
                self.spark, files.join(self._folder(commit_id), _DELTA_MARKER)
            ):
                deltas.insert(0, commit_id)
        return deltas

    def _has_room_for_delta(self, commits: list[int]) -> bool:
        if not 0 < len(commits) <= MAX_DELTAS:
            return False
        snapshot, *deltas = (
            files.get_size_in_bytes(self.spark, self._folder(n)) for n in commits
        )
        return 2 * sum(deltas) < snapshot

    def _scan(self, commits: list[int]) -> DataFrame:
        schema = f"{self.schema}, {_BUCKET} int, {COMMIT} int"
        if not commits:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*map(self._folder, commits))
        # Partition directories do not distinguish empty strings from nulls.
        return df.fillna("", list(self.partition_by)) if self.partition_by else df

    def _bucket(self) -> Column:
        bucket_key = F.col(self.bucket_by).cast("string")
        return F.pmod(F.xxhash64(bucket_key), F.lit(N_BUCKETS)).cast("int")

    def _scan_only(self, commits: list[int], keys: DataFrame | None) -> DataFrame:
        df = self._scan(commits)
        if keys is None:
            return df
        buckets = F.collect_set(
            self._bucket() if self.bucket_by in keys.columns else F.lit(None)
        )
        is_selective = F.size(buckets) <= _MAX_FILTERED_BUCKETS
        bucket_list_expr = F.when(
            is_selective, F.array_join(buckets.cast("array<string>"), ", ")
        )
        n_keys, bucket_list = keys.agg(F.count("*"), bucket_list_expr).first()
        if bucket_list:
            df = df.filter(f"{_BUCKET} in ({bucket_list})")
        lookup_df = (
            F.broadcast(keys) if n_keys <= MAX_BROADCAST_KEYS else keys.distinct()
        )
        return df.join(lookup_df, keys.columns, "left_semi")

    def _commit(
        self, df: DataFrame, commit_id: int, on_top_of: Sequence[int] = ()
    ) -> None:
        """Write a delta over the active commits in ``on_top_of``, or a snapshot if it is empty."""
        commit_dir = self._folder(commit_id)
        df = df.select(*self._columns())
        if self.bucket_by:
            df = df.withColumn(_BUCKET, self._bucket())
            sort_cols = [*self.partition_by, _BUCKET]
            df = (
                df.sortWithinPartitions(*sort_cols)
                if on_top_of
                else df.orderBy(*sort_cols)
            )
        df.write.partitionBy(*self.partition_by).parquet(commit_dir)
        files.create_file(self.spark, files.join(commit_dir, _SCHEMA_FILE), self.schema)
        marker = _DELTA_MARKER if on_top_of else _SNAPSHOT_MARKER
        files.create_file(self.spark, files.join(commit_dir, marker))
        self._written[:] = [*on_top_of, commit_id]
