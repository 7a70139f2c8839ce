"""A Parquet table with one row per key that supports upserts and deletes in numbered batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.operators.joins import latest_per_key, semi_join, anti_join, salted_lookup
from formbook.schema import Fields, to_ddl
from formbook.sources.key_ranges import (
    KeyRange,
    compute_key_ranges,
    find_matching_ranges,
    write_ranges,
)
from formbook.sources.small import MAX_BROADCAST_ROWS, sized, create_small_table
from formbook.sources.versions import (
    FULL,
    Version,
    list_complete_versions,
    load_document,
    mark_complete,
    new_version_path,
    next_version_number,
    publish,
    save_document,
    size_in_bytes,
)

# Sorts before FULL, so a compacted snapshot is ordered after the delta with the same batch ID.
_CHANGES = "changes"
_RANGES = "_ranges"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table made up of a full snapshot, sorted by key, and subsequent deltas.

    Each batch writes only its changed rows. Snapshots of at least ``worth_skipping_bytes`` have a manifest
    of each file's range of the first key (an integer or string), which is used to prune files on read.
    After ``max_changes`` batches the deltas are compacted into a new snapshot, which rewrites the
    affected files and references the others in place.
    """

    spark: SparkSession
    folder: str
    fields: Fields
    keys: Sequence[str]
    max_changes: int = 64
    worth_skipping_bytes: int = 2**30
    rows_per_range: int = 2_000_000

    def read(
        self, only: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the current state, or the state prior to batch ``before``, optionally filtered to the keys in ``only``."""
        snapshot, deltas = self._live_versions(before)
        rows = self._scan([version.path for version in deltas])
        changed_keys = rows.select(*self.keys)
        filter_by_keys = self._filter_for(only)
        rows = (
            latest_per_key(filter_by_keys(rows), self.keys, "_batch")
            if len(deltas) > 1
            else filter_by_keys(rows)
        )
        if snapshot:
            snapshot_df = filter_by_keys(self._scan_full(snapshot, only))
            rows = (
                anti_join(snapshot_df, changed_keys).unionByName(rows)
                if deltas
                else snapshot_df
            )
        return self._present(rows)

    def load(self, rows: DataFrame) -> DataFrame:
        """Initialize the table with ``rows`` as batch 0 unless that batch exists, and return its stored rows."""
        if not self._written_by(0):
            self._write_full(rows, 0)
        return self.rows_of(0)

    def commit(
        self, batch_id: int, rows: DataFrame, delete_if: Column | None = None
    ) -> DataFrame:
        """Upsert ``rows``, deleting those that match ``delete_if``, and return the upserted rows as stored.

        Commits are idempotent: recommitting a batch writes nothing and returns the rows originally
        stored, so a job that failed partway through a batch can safely retry it.
        """
        if not self._written_by(batch_id):
            if batch_id < self.next_batch():
                raise ValueError(f"{self.folder} is already past batch {batch_id}")
            publish(
                self._as_stored(rows, batch_id, delete_if),
                self.folder,
                number=batch_id,
                kind=_CHANGES,
            )
            self._fold_changes(batch_id)
        return self.rows_of(batch_id)

    def keep_latest(
        self, batch_id: int, rows: DataFrame, order_by: Sequence[str]
    ) -> DataFrame:
        """Upsert and return each key's latest row by ``order_by``, unless the stored row is at least as recent.

        Duplicate and stale rows are ignored, so the result is independent of arrival order.
        """
        latest_df = latest_per_key(rows.select(*self.fields), self.keys, *order_by)
        existing_df = self.read(only=rows.select(*self.keys)).select(
            *self.keys, F.struct(*order_by).alias("_stored")
        )
        should_upsert = F.isnull("_stored") | (F.struct(*order_by) > F.col("_stored"))
        return self.commit(
            batch_id,
            latest_df.join(existing_df, list(self.keys), "left").where(should_upsert),
        )

    def rows_of(self, batch_id: int) -> DataFrame:
        """Return the rows upserted by a committed batch."""
        return self._present(
            self._scan([version.path for version in self._written_by(batch_id)[:1]])
        )

    def next_batch(self) -> int:
        return next_version_number(self.spark, self.folder)

    def _written_by(self, batch_id: int) -> list[Version]:
        return [
            version
            for version in list_complete_versions(self.spark, self.folder)
            if version.number == batch_id
        ]

    def _live_versions(
        self, before: int | None = None
    ) -> tuple[Version | None, list[Version]]:
        """Return the latest snapshot and the deltas committed after it."""
        snapshot, deltas = None, []
        for version in list_complete_versions(self.spark, self.folder):
            if before is None or version.number < before:
                snapshot, deltas = (
                    (version, [])
                    if version.kind == FULL
                    else (snapshot, [*deltas, version])
                )
        return snapshot, deltas

    def _filter_for(self, only: DataFrame | None) -> Callable[[DataFrame], DataFrame]:
        """Build a key filter. A partial key, such as a race ID, may be skewed, so its join is broadcast or salted."""
        if only is None:
            return lambda rows: rows
        if set(only.columns) == set(self.keys):
            return lambda rows: semi_join(rows, only.distinct())
        keys_df, is_small = sized(only.distinct())
        if is_small:
            return lambda rows: semi_join(rows, keys_df)
        flagged_keys_df = keys_df.withColumn("_wanted", F.lit(True))
        full_key = F.struct(*self.keys)
        return (
            lambda rows: salted_lookup(rows, flagged_keys_df, only.columns, full_key)
            .where("_wanted")
            .drop("_wanted")
        )

    def _scan_full(self, snapshot: Version, only: DataFrame | None) -> DataFrame:
        key, ranges = self.keys[0], self._ranges(snapshot)
        if ranges is None:
            return self._scan([snapshot.path])
        if only is None or key not in only.columns:
            return self._scan_ranges(ranges)
        rows = self._scan_ranges(find_matching_ranges(ranges, only, key))
        # Pushing down a short IN list also lets Parquet skip pages within the matching files.
        values = [
            value
            for (value,) in only.select(key).distinct().take(MAX_BROADCAST_ROWS + 1)
        ]
        return (
            rows.where(F.col(key).isin(values))
            if len(values) <= MAX_BROADCAST_ROWS and None not in values
            else rows
        )

    def _ranges(self, snapshot: Version | None) -> list[KeyRange] | None:
        """Load a snapshot's manifest, with paths relative to the table root. Return None for a small snapshot."""
        if snapshot is None or not list_complete_versions(
            self.spark, f"{snapshot.path}/{_RANGES}"
        ):
            return None
        return [
            KeyRange(*entry)
            for entry in load_document(self.spark, f"{snapshot.path}/{_RANGES}")
        ]

    def _scan_ranges(self, ranges: Sequence[KeyRange]) -> DataFrame:
        return self._scan([f"{self.folder}/{key_range.path}" for key_range in ranges])

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        schema = to_ddl({**self.fields, "_deleted": "boolean", "_batch": "bigint"})
        if not paths:
            return create_small_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _present(self, rows: DataFrame) -> DataFrame:
        return rows.where(~F.col("_deleted")).drop("_deleted", "_batch")

    def _fold_changes(self, batch_id: int) -> None:
        snapshot, deltas = self._live_versions()
        if len(deltas) < self.max_changes:
            return
        ranges = self._ranges(snapshot)
        if ranges is None:
            self._write_full(self.read(), batch_id)
            return
        changes_df = self._scan([version.path for version in deltas])
        affected_ranges = find_matching_ranges(ranges, changes_df, self.keys[0])
        unchanged_df = anti_join(
            self._scan_ranges(affected_ranges), changes_df.select(*self.keys)
        )
        merged_df = self._present(
            unchanged_df.unionByName(latest_per_key(changes_df, self.keys, "_batch"))
        )
        self._write_full(
            merged_df, batch_id, untouched=list(set(ranges) - set(affected_ranges))
        )

    def _write_full(
        self, rows: DataFrame, batch_id: int, untouched: Sequence[KeyRange] = ()
    ) -> None:
        path = new_version_path(self.spark, self.folder, batch_id)
        write_ranges(
            self._as_stored(rows, batch_id),
            self.keys,
            f"{path}/rows",
            self.rows_per_range,
            untouched,
        )
        if untouched or size_in_bytes(self.spark, path) >= self.worth_skipping_bytes:
            version_dir = path.rpartition("/")[2]
            new_ranges = compute_key_ranges(self._scan([path]), self.keys[0])
            new_entries = (
                key_range._replace(
                    path=key_range.path[key_range.path.rindex(version_dir) :]
                )
                for key_range in new_ranges
            )
            save_document(self.spark, [*untouched, *new_entries], f"{path}/{_RANGES}")
        mark_complete(self.spark, path)

    def _as_stored(
        self, rows: DataFrame, batch_id: int, delete_if: Column | None = None
    ) -> DataFrame:
        cast_exprs = [
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in self.fields.items()
        ]
        is_deleted = F.lit(False) if delete_if is None else delete_if.eqNullSafe(True)
        return rows.withColumn("_deleted", is_deleted).selectExpr(
            *cast_exprs, "_deleted", f"BIGINT({batch_id}) AS _batch"
        )
