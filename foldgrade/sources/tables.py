"""Parquet tables with atomic full-table and per-partition writes."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldgrade.sources import storage
from foldgrade.sources.versions import (
    Version,
    get_current_version,
    new_version,
    require_version,
    list_version_names,
)

Validator = Callable[[DataFrame], None]
PartitionPaths = dict[str, list[str]]

_QUARANTINE_DIR = "set-aside"


class Table:
    """A versioned Parquet table: an interrupted write leaves the old rows or the new ones, never a mix.

    ``part_by`` is a low-cardinality SQL expression that gives each row's partition name. A partition can
    be overwritten or appended to without rewriting the others. ``metadata`` is stored with each commit
    and persists until overwritten.

    In :meth:`replace`, ``check`` validates the new rows before they are committed, and rejects them by
    raising. ``audit`` columns are stored and returned, but excluded from the table schema. Rows matching
    the ``set_aside`` predicate are quarantined: only ``check`` sees them.
    """

    def __init__(
        self, spark: SparkSession, path: str, part_by: str | None = None, **metadata
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.part_by = part_by
        self.notes = metadata

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self.record())

    def record(self) -> dict:
        """Return the current version's metadata, including custom entries; empty if there is no version."""
        version = get_current_version(self.spark, self.path)
        return version.record if version else {}

    def parts(self) -> PartitionPaths:
        """Return each partition's directories, relative to the table path."""
        return self.record().get("parts", {})

    def read(self, *partition_names: str) -> DataFrame:
        """Read the named partitions, or the whole table if none are given."""
        return self.read_parts(partition_names or None)

    def read_parts(
        self, partition_names: Collection[str] | None = None, audit: str = ""
    ) -> DataFrame:
        """Read the given partitions (all if ``None``), adding the ``audit`` columns given as a DDL string."""
        metadata = require_version(self.spark, self.path).record
        fields = StructType.fromJson(metadata["schema"]).fields
        partitions = {
            name: folders
            for name, folders in metadata["parts"].items()
            if partition_names is None or name in partition_names
        }
        return self._scan(
            partitions,
            StructType(fields + (StructType.fromDDL(audit).fields if audit else [])),
        )

    def replace(
        self,
        df: DataFrame,
        *,
        keep: Collection[str] = (),
        check: Validator | None = None,
        audit: Sequence[str] = (),
        set_aside: str | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df``, retaining the ``keep`` partitions, and read back the new rows."""
        partitions = (
            {
                name: folders
                for name, folders in self._own_parts().items()
                if name in keep
            }
            if keep
            else {}
        )
        with new_version(self.spark, self.path) as version:
            new_partitions = self._write(df, version, set_aside)
            if check:
                check(self._scan(new_partitions, df.schema))
            new_partitions.pop(_QUARANTINE_DIR, None)
            for name, folders in new_partitions.items():
                partitions[name] = partitions.get(name, []) + folders
            version.record.update(self._record(partitions, df.schema, audit))
        return self._scan(new_partitions, df.schema)

    def replace_part(
        self, partition_name: str, df: DataFrame, *, instead_of: Collection[str] = ()
    ) -> None:
        """Overwrite one partition with ``df`` and drop the ``instead_of`` partitions. Idempotent."""
        retained = {
            name: folders
            for name, folders in self._own_parts().items()
            if name not in instead_of
        }
        with new_version(self.spark, self.path) as version:
            df.write.parquet(version.folder)
            version.record.update(
                self._record({**retained, partition_name: [version.name]}, df.schema)
            )

    def unused_folders(self) -> list[str]:
        """Return the unreferenced directories of old versions and aborted writes, for cleanup."""
        current_version = get_current_version(self.spark, self.path)
        if current_version is None:
            return []
        referenced = {
            folder.split("/")[0]
            for folders in current_version.record["parts"].values()
            for folder in folders
        }
        versions = (
            Version(self.path, name)
            for name in list_version_names(self.spark, self.path)
        )
        return [
            version.folder
            for version in versions
            if version.number <= current_version.number
            and version.name not in referenced
        ]

    def _own_parts(self) -> PartitionPaths:
        metadata = self.record()
        if metadata and metadata["part_by"] != self.part_by:
            raise ValueError(
                f"the table at {self.path} is divided into parts in another way"
            )
        return metadata.get("parts", {})

    def _write(
        self, df: DataFrame, version: Version, quarantine_predicate: str | None
    ) -> PartitionPaths:
        if not (self.part_by or quarantine_predicate):
            df.write.parquet(version.folder)
            return {"all": [version.name]}
        partition_expr = self.part_by or "'all'"
        partitioned_df = df.selectExpr(
            "*",
            f"IF({quarantine_predicate or 'false'}, '{_QUARANTINE_DIR}', {partition_expr}) AS part",
        )
        partitioned_df.write.partitionBy("part").parquet(version.folder)
        return {
            unquote(partition_dir.removeprefix("part=")): [
                f"{version.name}/{partition_dir}"
            ]
            for partition_dir in storage.subfolders(
                self.spark, version.folder, "part=*"
            )
        }

    def _record(
        self, partitions: PartitionPaths, schema: StructType, audit: Sequence[str] = ()
    ) -> dict:
        table_schema = StructType(
            [field for field in schema.fields if field.name not in audit]
        )
        layout = {
            "parts": partitions,
            "part_by": self.part_by,
            "schema": table_schema.jsonValue(),
            "key": None,
        }
        return self.record() | layout | self.notes

    def _scan(self, partitions: PartitionPaths, schema: StructType) -> DataFrame:
        paths = [
            f"{self.path}/{folder}"
            for folders in partitions.values()
            for folder in folders
        ]
        return self.spark.read.schema(schema).parquet(*paths)


class KeyedTable:
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    Reads return the latest row for each key. Once ``max_changes`` upserts have accumulated, the next one
    first compacts the recent partitions into one. An older partition is not rewritten until the later
    ones together are as large, so a row is rewritten only a logarithmic number of times. Files are sorted
    by the ``cluster_by`` columns, so that filters on those columns skip most of the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        max_changes: int = 32,
        cluster_by: Sequence[str] = (),
        **metadata,
    ) -> None:
        self.key = list(key)
        self.log = Table(spark, path, key=self.key, **metadata)
        self.max_changes = max_changes
        self.cluster_by = list(cluster_by)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.log.exists()

    def upsert(self, changes_df: DataFrame, *, removed: str = "false") -> None:
        """Upsert ``changes_df``, which must have one row per key. Rows matching ``removed`` delete their key.

        Idempotent: reapplying the same changes leaves the same rows.
        """
        partitions = self.log.parts()
        if len(partitions) > self.max_changes:
            self._fold(partitions)
        sequence_number = max(map(int, partitions), default=-1) + 1
        self._write(
            str(sequence_number),
            changes_df.selectExpr(
                "*", f"{sequence_number} AS _serial", f"{removed} AS _removed"
            ),
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must have one row per key."""
        self._write(
            "0",
            df.selectExpr("*", "0 AS _serial", "false AS _removed"),
            self.log.parts(),
        )

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the current rows. ``key_filter`` selects keys before the change history is shuffled."""
        partition_names = list(
            require_version(self.log.spark, self.log.path).record["parts"]
        )
        return (
            self._newest(partition_names, key_filter)
            .filter("NOT _removed")
            .drop("_serial", "_removed")
        )

    def _newest(
        self, partition_names: list[str], key_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the latest row for each key, including tombstones.

        The oldest partition is usually by far the largest, so it is only anti-joined with the changed keys.
        """
        base_partition, *delta_partitions = partition_names
        base_df = key_filter(self.log.read(base_partition))
        if not delta_partitions:
            return base_df
        key_struct = F.struct(*self.key)
        changes_df = key_filter(self.log.read(*delta_partitions)).withColumn(
            "_key", key_struct
        )
        row_number = F.expr(
            "row_number() OVER (PARTITION BY _key ORDER BY _serial DESC)"
        )
        latest_df = (
            changes_df.withColumn("_age", row_number).filter("_age = 1").drop("_age")
        )
        return latest_df.unionByName(
            base_df.withColumn("_key", key_struct).join(changes_df, "_key", "anti")
        ).drop("_key")

    def _fold(self, partitions: PartitionPaths) -> None:
        to_compact, total_size = [], 0
        for name, (folder,) in reversed(partitions.items()):
            partition_size = storage.size_in_bytes(
                self.log.spark, f"{self.log.path}/{folder}"
            )
            if partition_size > total_size and len(to_compact) > max(
                self.max_changes // 2, 1
            ):
                break
            to_compact = [name, *to_compact]
            total_size = total_size + partition_size
        compacted_df = self._newest(to_compact, lambda df: df)
        # Tombstones must be retained as long as an older partition may contain the key.
        self._write(
            to_compact[-1],
            (
                compacted_df.filter("NOT _removed")
                if len(to_compact) == len(partitions)
                else compacted_df
            ),
            to_compact,
        )

    def _write(
        self, partition_name: str, df: DataFrame, instead_of: Collection[str] = ()
    ) -> None:
        sorted_df = df.sortWithinPartitions(self.cluster_by) if self.cluster_by else df
        self.log.replace_part(partition_name, sorted_df, instead_of=instead_of)


def read_current_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of the :class:`Table` or :class:`KeyedTable` at ``path``."""
    key = require_version(spark, path).record.get("key")
    return (KeyedTable(spark, path, key) if key else Table(spark, path)).read()
