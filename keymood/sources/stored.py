"""Parquet tables with idempotent writes that can be retried without losing or duplicating rows.

Each write is staged in a hidden directory and renamed to `batch=<id>`, so commits are atomic and
existing batch IDs are skipped. Like Spark's streaming checkpoints, this requires a file system
with atomic rename and a single writer per table. Data is never overwritten, and a table instance
deletes only superseded directories that it wrote itself.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keymood.functions.sql_text import quote
from keymood.operators.keyed import latest_per_key
from keymood.session import create_small_df
from keymood.sources.folders import FILES_OF_ANY_AGE, Folder

_PREFIX = "batch="

# Parquet skips pages using min/max statistics, so a key lookup reads one page per directory.
_ROWS_PER_PAGE = 1000
# Above this many keys, push down a range predicate instead of an IN list.
_MAX_LISTED_KEYS = 1000


class BatchTable:
    """An append-only table made of numbered batches."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._written: set[int] = set()

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return [
            batch_id
            for batch_id in _list_batch_ids(self.spark, self.path)
            if before is None or batch_id < before
        ]

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def location(self, batch_id: int | str) -> str:
        return f"{self.path}/{_PREFIX}{batch_id}"

    def append(
        self, df: DataFrame, batch_id: int, partition_by: Sequence[str] = ()
    ) -> None:
        """Write `df` as the given batch, unless that batch is already committed."""
        self.write_once(df.write.partitionBy(*partition_by).parquet, batch_id)

    def write_once(self, write_fn: Callable[[str], None], batch_id: int) -> None:
        """Write the given batch using `write_fn`, unless that batch is already committed."""
        folder = Folder(self.spark, self.location(batch_id))
        if not folder.exists():
            folder.create_once(write_fn)
            self._written.add(batch_id)

    def retire(self, batch_ids: Iterable[int]) -> None:
        """Delete the given batches if this instance wrote them. Batches from earlier runs are retained."""
        for batch_id in self._written.intersection(batch_ids):
            Folder(self.spark, self.location(batch_id)).delete()
            self._written.remove(batch_id)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        return self.read_numbered(
            self.batches() if batch_ids is None else batch_ids
        ).drop("batch")

    def read_numbered(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including each row's batch ID in the `batch` column."""
        schema = f"{self.schema}, batch BIGINT"
        if not batch_ids:
            return create_small_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(self.location(batch_id) for batch_id in batch_ids))

    def follow(self, options: Mapping[str, object] | None = None) -> DataFrame:
        """Stream the table from the beginning. Micro-batches contain whole batches unless limited by `options`."""
        reader = self.spark.readStream.schema(self.schema).options(
            **{**FILES_OF_ANY_AGE, **(options or {})}
        )
        return reader.parquet(self.location("*"))


class KeyedTable:
    """A merge-on-read table with upserts and deletes by key. A batch's cost scales with its size, not the table's.

    Each batch stores only its changed rows, sorted by key so that readers can skip pages without the requested
    keys. Compaction is tiered: every `compact_every` batches are merged into one directory, every `compact_every`
    of those are merged again, and so on. Directory count and write amplification both grow only logarithmically.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_every: int = 8,
    ):
        if compact_every < 2:
            raise ValueError("a compaction merges at least two batches")
        self.keys = list(keys)
        self._compact_every = compact_every
        self._changes = BatchTable(
            spark, f"{path}/changes", f"{schema}, deleted BOOLEAN"
        )
        self._merged = BatchTable(spark, f"{path}/merged", self._changes.schema)

    def batches(self) -> list[int]:
        """Return the batch IDs of the retained change sets, which always include the most recent ones."""
        return self._changes.batches()

    def next_batch(self) -> int:
        return self._changes.next_batch()

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Idempotently apply `changes_df`, which must have one row per key. Rows with `deleted` true are tombstones."""
        if "deleted" not in changes_df.columns:
            changes_df = changes_df.withColumn("deleted", F.lit(False))
        self._store(self._changes, changes_df, batch_id)
        if (start_id := self._first_merged(batch_id)) < batch_id:
            versions_df = self._versions(
                [
                    segment
                    for segment in self._parts(batch_id + 1)
                    if segment[1] >= start_id
                ]
            )
            latest_df = latest_per_key(
                versions_df.repartitionByRange(*self.keys), self.keys, ["batch"]
            ).drop("batch")
            self._store(
                self._merged,
                latest_df if start_id else latest_df.filter("NOT deleted"),
                batch_id,
            )
            for table, batch_ids in self._superseded().items():
                table.retire(batch_ids)

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the table snapshot preceding batch `before`, or the current snapshot by default.

        `matching` filters rows with a semi join on all its columns, which must be a prefix of the key columns.
        `where` filters rows by a predicate; once a key satisfies it, all later versions of that key, including its
        tombstone, must too. Both filters are applied to the scan before versions are merged.
        """
        segments = self._parts(before)
        predicate = F.lit(True) if where is None else where
        if segments and matching is not None:
            predicate &= self._key_filter(matching)

        def apply_filters(df: DataFrame) -> DataFrame:
            df = df.filter(predicate)
            return (
                df
                if matching is None
                else df.join(matching, matching.columns, "left_semi")
            )

        base_df = self._versions(segments[:1])
        snapshot_df = apply_filters(base_df)
        if segments[1:]:
            changes_df = apply_filters(self._versions(segments[1:]))
            latest_df = (
                latest_per_key(changes_df, self.keys, ["batch"])
                if segments[2:]
                else changes_df
            )
            # As long as the changes are small, this avoids shuffling the base segment, which is the largest.
            snapshot_df = snapshot_df.join(
                changes_df, self.keys, "left_anti"
            ).unionByName(latest_df)
        return snapshot_df.filter("NOT deleted").select(*base_df.columns[:-2])

    def superseded(self) -> list[str]:
        """List the obsolete directories left by earlier runs, for a retention job to delete."""
        return [
            table.location(batch_id)
            for table, batch_ids in self._superseded().items()
            for batch_id in batch_ids
        ]

    def _superseded(self) -> dict[BatchTable, list[int]]:
        """Find batches that are no longer needed, even by a reader that started `compact_every` batches ago."""
        cutoff_id = self.next_batch() - self._compact_every
        live_segments = self._parts(cutoff_id)
        return {
            table: [
                batch_id
                for batch_id in table.batches(cutoff_id)
                if (table, batch_id) not in live_segments
            ]
            for table in (self._merged, self._changes)
        }

    def _first_merged(self, batch_id: int) -> int:
        """Return the first batch ID in the compaction range ending at `batch_id`."""
        span = 1
        while (batch_id + 1) % (span * self._compact_every) == 0:
            span *= self._compact_every
        return batch_id + 1 - span

    def _parts(self, before: int | None) -> list[tuple[BatchTable, int]]:
        """Return the fewest (table, batch ID) segments covering all batches preceding `before`, oldest first."""
        change_ids, compacted_ids, segments = (
            self._changes.batches(before),
            self._merged.batches(before),
            [],
        )
        for batch_id in sorted({*change_ids, *compacted_ids}):
            if batch_id in compacted_ids:
                segments = [
                    segment
                    for segment in segments
                    if segment[1] < self._first_merged(batch_id)
                ]
            segments.append(
                (self._merged if batch_id in compacted_ids else self._changes, batch_id)
            )
        return segments

    def _versions(self, segments: list[tuple[BatchTable, int]]) -> DataFrame:
        """Read all row versions in the given segments, with `deleted` and `batch` as the last columns."""
        changes_df = self._changes.read_numbered(
            [batch_id for table, batch_id in segments if table is self._changes]
        )
        compacted_ids = [
            batch_id for table, batch_id in segments if table is self._merged
        ]
        return (
            changes_df.unionByName(self._merged.read_numbered(compacted_ids))
            if compacted_ids
            else changes_df
        )

    def _store(self, table: BatchTable, df: DataFrame, batch_id: int) -> None:
        writer = df.sortWithinPartitions(*self.keys).write.option(
            "parquet.page.row.count.limit", _ROWS_PER_PAGE
        )
        table.write_once(writer.parquet, batch_id)

    def _key_filter(self, matching: DataFrame) -> Column:
        """Build a pushdown predicate on the first key column that all matching rows satisfy."""
        key = self.keys[0]
        key_values = [
            row[0]
            for row in matching.select(key)
            .dropna()
            .distinct()
            .take(_MAX_LISTED_KEYS + 1)
        ]
        if len(key_values) > _MAX_LISTED_KEYS:
            return F.col(key).between(*matching.agg(F.min(key), F.max(key)).first())
        key_type = matching.schema[key].dataType.simpleString()
        return F.expr(
            f"`{key}` IN ({', '.join(f'{quote(str(value))}::{key_type}' for value in key_values) or 'NULL'})"
        )


def write_version(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` as a new table version at `path` and read it back. The old version stays current until commit."""
    table = BatchTable(df.sparkSession, path, df.schema.toNullable().toDDL())
    version = table.next_batch()
    table.append(df, version, partition_by)
    return table.read([version]).select(*df.columns)


def current_version_path(spark: SparkSession, path: str) -> str:
    """Return the Parquet directory of the latest version written by `write_version`."""
    versions = _list_batch_ids(spark, path)
    if not versions:
        raise FileNotFoundError(f"no table has been written to {path}")
    return f"{path}/{_PREFIX}{versions[-1]}"


def _list_batch_ids(spark: SparkSession, path: str) -> list[int]:
    names = Folder(spark, path).names()
    return sorted(
        int(name.removeprefix(_PREFIX)) for name in names if name.startswith(_PREFIX)
    )
