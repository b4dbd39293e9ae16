"""A table with one row per key, where each upsert writes only the changed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumscope.sources.merge_table import MergeTable, last_write_wins
from forumscope.sources.scratch import materialize

_METADATA_FIELDS = ", outcome string, changed_in int"
_TOMBSTONE = "deleted"


class UpsertTable:
    """A keyed table that tracks how the latest commit affected each row.

    ``outcome`` is ``inserted`` or ``updated`` for rows in that commit, and ``kept`` otherwise.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partition_by: tuple[str, ...] = (),
    ) -> None:
        def resolve(df: DataFrame) -> DataFrame:
            return last_write_wins(*keys)(df).filter(F.col("outcome") != _TOMBSTONE)

        self.keys = list(keys)
        self._table = MergeTable(
            spark,
            path,
            schema + _METADATA_FIELDS,
            resolve,
            partition_by,
            bucket_by=keys[-1],
        )

    @staticmethod
    def stored_schema(spark: SparkSession, path: str) -> str:
        schema = MergeTable.stored_schema(spark, path)
        if schema is None:
            raise FileNotFoundError(f"No table has been stored at {path}.")
        return schema.removesuffix(_METADATA_FIELDS)

    def read(self) -> DataFrame:
        in_latest_commit = F.col("changed_in") == self._table.last_commit()
        outcome = F.when(in_latest_commit, F.col("outcome")).otherwise("kept")
        return self._table.read().withColumn("outcome", outcome).drop("changed_in")

    def possible_keys(self) -> DataFrame:
        """Return all current keys without a shuffle. The result may include deleted keys."""
        return self._table.read_unresolved().select(*self.keys)

    def replace(self, df: DataFrame) -> None:
        self._table.replace(self._stamped(df.withColumn("outcome", F.lit("inserted"))))

    def upsert(
        self,
        df: DataFrame,
        newer_by: Sequence[str] = (),
        deleted: DataFrame | None = None,
    ) -> None:
        """Upsert ``df`` and delete the keys in ``deleted`` in a single commit.

        The two inputs must not share keys. With ``newer_by``, a row is updated only if the incoming
        row sorts higher on those columns. ``df`` is evaluated multiple times, and only the affected
        buckets of the table are read.
        """
        version = F.struct(F.lit(0), *newer_by)
        existing_df = self._table.read(only=df.select(*self.keys))
        old_version = F.col("_old")
        changes_df = (
            df.join(
                existing_df.select(*self.keys, version.alias("_old")), self.keys, "left"
            )
            .filter(
                old_version.isNull() | (version > old_version if newer_by else True)
            )
            .withColumn(
                "outcome", F.when(old_version.isNull(), "inserted").otherwise("updated")
            )
        )
        if deleted is not None:
            delete_df = self._table.read(
                only=materialize(deleted, "deleted-keys")
            ).select(*self.keys)
            tombstones_df = delete_df.withColumn("outcome", F.lit(_TOMBSTONE))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._table.merge(self._stamped(changes_df))

    def _stamped(self, df: DataFrame) -> DataFrame:
        return df.withColumn("changed_in", F.lit(self._table.next_commit()))
