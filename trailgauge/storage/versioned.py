"""A versioned Parquet table with atomic merges, implemented as append-only deltas with periodic compaction."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailgauge.storage import files
from trailgauge.storage.tables import (
    truncate_partitions,
    column_names,
    delete_rows,
    rebalance_and_replace_partitions,
    read_partitions,
)

# A commit that brings a partition to this many folders compacts them into one snapshot, marked by ``_SNAPSHOT_SUFFIX``.
COMPACT_AT = 32
_SNAPSHOT_SUFFIX = "-whole"


@dataclass(frozen=True)
class VersionedTable:
    """Emulates ``MERGE INTO`` on plain Parquet.

    A merge writes its changes as a new ``delivery`` partition, followed by a small commit marker of the same name.
    Readers see the previous version until the marker exists, so an interrupted merge loses no data, and a committed
    version is never applied twice. Assumes a single writer.

    ``merge`` maps each non-key column to a SQL aggregate, such as ``sum(hits)``. Readers apply these aggregates across
    deliveries and filter on the ``present`` predicate, so a row can be deleted by merging its negation. A table with a
    ``day`` column is also partitioned by it. ``settings`` records the parameters used to compute the rows, so that a
    merge with different parameters can be rejected.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: Mapping[str, str]
    present: str = "true"
    settings: str = ""

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> VersionedTable:
        """Open an existing table using the layout recorded in its latest commit marker."""
        marker = cls(spark, path, "", {})._marker()
        if not marker:
            raise ValueError(f"{path} is not a versioned table")
        return cls(spark, path, **marker["layout"])

    def versions(self) -> list[range]:
        """Return the committed versions in order. Consecutive versions share a range, so stream markers stay small."""
        return [
            range(first, last + 1) for first, last in self._marker().get("versions", [])
        ]

    def is_applied(self, version: int) -> bool:
        """Return whether ``version`` is already committed.

        Raises ``ValueError`` on a layout mismatch, or if the version is new and cannot be committed.
        """
        marker = self._marker()
        if marker.get("layout", self._layout) != self._layout:
            raise ValueError(
                f"{self.path} was built with {marker['layout']}, not with {self._layout}"
            )
        if any(first <= version <= last for first, last in marker.get("versions", [])):
            return True
        if marker.get("unfinished"):
            raise ValueError(
                f"the {marker['unfinished']} of {self.path} was stopped and must be run again first"
            )
        latest_version = marker["versions"][-1][1] if marker else -1
        if version <= latest_version:
            raise ValueError(
                f"a new delivery to {self.path} needs a greater number than {latest_version}"
            )
        return False

    def partition_names(self) -> list[str]:
        """The partitions (``day=2024-03-12``) that have ever been written to."""
        return sorted(
            files.iter_names_descending(
                self.spark, f"{self.path}/{self._partition_column}=*"
            )
        )

    def partitions(
        self, version: int | None = None, only: Sequence[str] | None = None
    ) -> dict[str, list[str]]:
        """Map all partitions, or those in ``only``, to their data folders as of ``version`` (default: latest)."""
        if version is not None and version < self._marker().get("restated", version):
            raise ValueError(f"version {version} of {self.path} has been erased")
        max_commit_number = self._marker(version).get("number", 0)
        names = self.partition_names() if only is None else only
        return {
            name: folders
            for name in names
            if (folders := list(self._committed_folders(name, max_commit_number)))
        }

    def read(
        self,
        version: int | None = None,
        only: Sequence[str] | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read the table as of ``version`` (default: latest).

        ``only`` lists the partitions to read. ``matching`` filters rows with a semi join on a subset of the key columns.
        """
        partition_folders = self.partitions(version, only).values()
        df = self._rows(chain(*partition_folders))
        if matching is not None:
            df = df.join(matching, matching.columns, "left_semi").select(df.columns)
        return (
            self._merged(df)
            if any(len(folders) > 1 for folders in partition_folders)
            else df
        )

    def commit(self, version: int, changes_df: DataFrame) -> None:
        """Merge ``changes_df`` into the table as ``version``, unless that version is already committed."""
        if self.is_applied(version):
            # Consume the micro-batch anyway: streaming state only advances when the batch is read.
            changes_df.write.format("noop").mode("append").save()
            return
        marker = self._marker()
        ranges = marker.get("versions", [])
        range_start = (
            ranges.pop()[0] if ranges and ranges[-1][1] == version - 1 else version
        )
        self._publish(
            marker
            | {"layout": self._layout, "versions": [*ranges, [range_start, version]]},
            changes_df,
        )

    def superseded(self) -> list[str]:
        """List the folders that the latest version does not use. Deleting them only affects earlier versions."""
        all_folders = {
            "/".join(path.split("/")[-2:])
            for path in files.glob_paths(self.spark, f"{self.path}/*/delivery=*")
        }
        return sorted(all_folders.difference(*self.partitions().values()))

    def erase(self, condition: Column) -> None:
        """Delete the rows whose key matches ``condition`` from all versions."""
        delete_rows(
            self.spark, self.path, [self._partition_column, "delivery"], condition
        )

    def restate(self, changes_df: DataFrame, task: str) -> None:
        """Rewrite the latest version with ``changes_df`` merged in, and invalidate all earlier versions.

        Marks ``task`` as pending: until :meth:`finish` is called, repeating this call is a no-op and merges are rejected.
        """
        marker = self._marker()
        if marker.get("unfinished") not in (None, task):
            raise ValueError(
                f"the {marker['unfinished']} of {self.path} was stopped and must be run again first"
            )
        if not marker.get("unfinished"):
            pending_marker = marker | {
                "restated": marker["versions"][-1][1],
                "unfinished": task,
            }
            self._publish(pending_marker, changes_df, rewrite_all=True)

    def is_waiting(self) -> bool:
        return bool(self._marker().get("unfinished"))

    def finish(self) -> None:
        """Complete the task started by :meth:`restate` and purge the superseded data."""
        truncate_partitions(self.spark, self.path, self.superseded())
        self._publish(self._marker() | {"unfinished": None})

    def _committed_folders(
        self, partition: str, max_commit_number: int
    ) -> Iterator[str]:
        """Yield a partition's folders committed up to ``max_commit_number``, newest first, stopping after a snapshot."""
        for folder in files.iter_names_descending(
            self.spark, f"{self.path}/{partition}/delivery=*"
        ):
            commit_name = folder.removeprefix("delivery=").removesuffix(
                _SNAPSHOT_SUFFIX
            )
            if int(commit_name.split("-")[1]) <= max_commit_number and files.exists(
                self.spark, f"{self.path}/_versions/{commit_name}"
            ):
                yield f"{partition}/{folder}"
                if folder.endswith(_SNAPSHOT_SUFFIX):
                    return

    def _rows(self, folders: Iterable[str]) -> DataFrame:
        df = read_partitions(self.spark, self.path, self.schema, folders)
        return df.select(column_names(self.schema)).dropna(
            "all", subset=list(self.merge)
        )

    def _merged(self, rows: DataFrame) -> DataFrame:
        columns = column_names(self.schema)
        grouped = rows.groupBy(*[name for name in columns if name not in self.merge])
        merged_df = grouped.agg(
            *[F.expr(aggregate).alias(name) for name, aggregate in self.merge.items()]
        )
        return merged_df.filter(self.present).select(columns)

    def _marker(self, version: int | None = None) -> dict:
        name = files.find_last_entry_name(
            self.spark,
            f"{self.path}/_versions/{'[0-9]' if version is None else f'{version:019}'}*",
        )
        if not name and version is not None:
            raise ValueError(f"{self.path} has no version {version}")
        marker = (
            files.read_json(self.spark, f"{self.path}/_versions/{name}") if name else {}
        )
        if "partitions" in marker:
            raise ValueError(
                f"{self.path} is not partitioned by delivery and must be rebuilt"
            )
        return marker

    def _publish(
        self,
        marker: dict,
        changes_df: DataFrame | None = None,
        rewrite_all: bool = False,
    ) -> None:
        """Write ``changes_df``, compact partitions as needed, then write the marker that commits both."""
        commit_number = marker.get("number", 0) + 1
        # Each attempt gets a unique name, so files left by an interrupted attempt are never read or overwritten.
        commit_name = (
            f"{marker['versions'][-1][1]:019}-{commit_number:012}-{uuid.uuid4().hex}"
        )
        if changes_df is not None:
            changed_partitions = self._write(self._merged(changes_df), commit_name)
            partition_folders = self.partitions(
                only=None if rewrite_all else changed_partitions
            )
            for partition in changed_partitions:
                partition_folders.setdefault(partition, []).append(
                    f"{partition}/delivery={commit_name}"
                )
            if to_compact := {
                key: folders
                for key, folders in partition_folders.items()
                if rewrite_all or len(folders) >= COMPACT_AT
            }:
                self._compact(to_compact, commit_name + _SNAPSHOT_SUFFIX)
        files.write_json(
            self.spark,
            f"{self.path}/_versions/{commit_name}",
            marker | {"number": commit_number},
        )

    def _compact(self, partitions: Mapping[str, list[str]], delivery: str) -> None:
        written_partitions = self._write(
            self._merged(self._rows(chain(*partitions.values()))), delivery
        )
        # A partition whose rows all cancel out needs a placeholder snapshot, so that readers skip its older deliveries.
        if empty_partition_values := [
            name.partition("=")[2] for name in partitions.keys() - written_partitions
        ]:
            partitions_df = self.spark.range(1).select(
                F.explode(F.lit(empty_partition_values)).alias(self._partition_column)
            )
            empty_df = self._rows([]).drop(self._partition_column)
            self._write(
                partitions_df.unionByName(empty_df, allowMissingColumns=True), delivery
            )

    def _write(self, rows: DataFrame, delivery: str) -> list[str]:
        """Write ``rows`` as the given ``delivery`` and return the partitions written to."""
        partition_columns = {"delivery": F.lit(delivery)} | (
            {} if self._partition_column == "day" else {"part": F.lit("all")}
        )
        rebalance_and_replace_partitions(
            rows.withColumns(partition_columns),
            self.path,
            self._partition_column,
            "delivery",
        )
        return files.list_folders_containing(
            self.spark, self.path, f"delivery={delivery}"
        )

    @property
    def _layout(self) -> dict:
        return {
            "schema": self.schema,
            "merge": dict(self.merge),
            "present": self.present,
            "settings": self.settings,
        }

    @property
    def _partition_column(self) -> str:
        return "day" if "day" in column_names(self.schema) else "part"


def build_sum_aggregations(*columns: str) -> dict[str, str]:
    """Build a ``merge`` mapping that sums each of the given columns."""
    return {name: f"sum({name})" for name in columns}
