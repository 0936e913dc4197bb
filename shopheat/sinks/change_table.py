"""A merge-on-read table that appends deltas, so upsert cost scales with the rows changed."""

import math
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopheat.operators.counting import union_by_name
from shopheat.sinks.tables import replace_partitions
from shopheat.sources.tables import empty_table
from shopheat.storage import files

TARGET_FILE_BYTES = 128 << 20

_COMPACTED = "_compacted"
_COMPLETE = "_complete"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Estimated cost of opening one more directory, expressed in bytes scanned.
_FOLDER_COST_BYTES = 4 << 20


class PartitionFolders(NamedTuple):
    """Paths to a partition's latest compacted snapshot, if any, and its subsequent deltas."""

    compacted: list[str]
    changes: list[str]
    version: int

    @property
    def all(self) -> list[str]:
        return [*self.compacted, *self.changes]


@dataclass(frozen=True)
class ChangeTable:
    """A merge-on-read table that writes each delta to `version=N` in the affected partitions.

    Rows are deduplicated on `keys`, keeping the latest version, or aggregated with `combine` if set.
    Without keys, all rows are kept. Rewriting a version overwrites it, so micro-batch replays are
    idempotent. Partitions are identified by relative path, such as `topic=a/day=1`.

    Compaction writes a merged snapshot of a partition under `_compacted`, which readers then use
    instead of the older directories. Those are never deleted here and can be expired at any time.
    Every `compact_every` versions, the partitions written in that interval are compacted if their
    deltas cost at least as much to read as their latest snapshot.
    """

    spark: SparkSession
    path: str
    columns: str
    keys: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    combine: Sequence[Column] = ()
    file_format: str = "parquet"
    compact_every: int | None = 30
    _written: set[str] = field(default_factory=set, init=False)

    def partition(self) -> Column:
        """Return an expression for each row's relative partition path."""
        values = {name: F.col(name).cast("string") for name in self.partition_by}
        segments = (
            F.concat(F.lit(f"{n}="), F.nvl(v, F.lit(_NULL_PARTITION)))
            for n, v in values.items()
        )
        return F.concat_ws("/", *segments)

    def write(self, changes: DataFrame, version: int) -> list[str]:
        """Write a delta and return the affected partitions. Expects one row per key."""
        observation = Observation()
        df = changes.observe(
            observation, F.collect_set(self.partition()).alias("partitions")
        )
        versioned_df = df.select(*self._names, F.lit(version).alias("version"))
        replace_partitions(
            versioned_df, self.path, [*self.partition_by, "version"], self.file_format
        )
        affected_partitions = sorted(observation.get["partitions"])
        self._written.update(affected_partitions)
        if self.compact_every and (version + 1) % self.compact_every == 0:
            for partition, folders in self.folders(self._written).items():
                if self._is_worth_compacting(folders):
                    self.compact(partition)
            self._written.clear()
        return affected_partitions

    def next_version(self) -> int:
        return 1 + max(
            (folders.version for folders in self.folders().values()), default=-1
        )

    def read(
        self, partitions: Iterable[str] | None = None, before: float = math.inf
    ) -> DataFrame:
        """Read the table or the given partitions, optionally limited to versions below `before`."""
        return self._merge(list(self.folders(partitions, before).values()))

    def compact(self, partition: str, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact a partition into files of about `target_bytes`. Readers skip partial snapshots."""
        folders = self.folders([partition])[partition]
        if folders.changes:
            n_files = max(math.ceil(self.size(folders.all).bytes / target_bytes), 1)
            snapshot_path = files.join(
                self.path, _COMPACTED, partition, f"version={folders.version}"
            )
            df = self._merge([folders]).drop(*self.partition_by).repartition(n_files)
            df.write.save(snapshot_path, self.file_format, "overwrite")
            files.write_text(self.spark, f"{snapshot_path}/{_COMPLETE}", "")

    def folders(
        self, partitions: Iterable[str] | None = None, before: float = math.inf
    ) -> dict[str, PartitionFolders]:
        """Return the directories to read for each partition. `partitions` accepts glob patterns."""
        default_pattern = "/".join(f"{name}=*" for name in self.partition_by)
        partition_folders: dict[str, PartitionFolders] = {}
        for pattern in [default_pattern] if partitions is None else partitions:
            for partition, version, folder in self._versions(
                _COMPACTED, pattern, before
            ):
                partition_folders[partition] = PartitionFolders([folder], [], version)
            for partition, version, folder in self._versions("", pattern, before):
                current = partition_folders.get(partition, PartitionFolders([], [], -1))
                if version > current.version:
                    current.changes.append(folder)
                    partition_folders[partition] = current._replace(version=version)
        return partition_folders

    def size(self, folders: Iterable[str]) -> files.Size:
        sizes = [files.size(self.spark, f"{folder}/part-*") for folder in folders]
        return files.Size(
            sum(size.files for size in sizes), sum(size.bytes for size in sizes)
        )

    @property
    def _names(self) -> list[str]:
        return StructType.fromDDL(self.columns).names

    def _versions(
        self, subdir: str, pattern: str, before: float
    ) -> list[tuple[str, int, str]]:
        root = files.join(self.path, subdir)
        marker = _COMPLETE if subdir else ""
        path_regex = re.compile(
            rf"((?:/[^/]+){{{len(self.partition_by)}}})/version=(\d+)/?{marker}$"
        )
        paths = files.glob(self.spark, files.join(root, pattern, "version=*", marker))
        versions = sorted(
            (match[1][1:], int(match[2])) for match in map(path_regex.search, paths)
        )
        return [
            (p, n, files.join(root, p, f"version={n}"))
            for p, n in versions
            if n < before
        ]

    def _is_worth_compacting(self, folders: PartitionFolders) -> bool:
        cost = self.size(folders.changes).bytes + _FOLDER_COST_BYTES * len(
            folders.changes
        )
        return len(folders.all) > 1 and cost >= self.size(folders.compacted).bytes

    def _merge(self, partitions: list[PartitionFolders]) -> DataFrame:
        if not partitions:
            return empty_table(self.spark, self.columns)
        sources = {
            f"{self.path}/{_COMPACTED}": [
                path for folders in partitions for path in folders.compacted
            ],
            self.path: [path for folders in partitions for path in folders.changes],
        }
        reader = self.spark.read.format(self.file_format).schema(
            f"{self.columns}, version bigint"
        )
        df = union_by_name(
            *(
                reader.load(paths, basePath=root)
                for root, paths in sources.items()
                if paths
            )
        )
        if self.keys and any(len(folders.all) > 1 for folders in partitions):
            group_cols = [*self.partition_by, *self.keys]
            value_cols = (name for name in self._names if name not in group_cols)
            latest_values = [
                F.max_by(name, "version").alias(name) for name in value_cols
            ]
            df = df.groupBy(*group_cols).agg(*(self.combine or latest_values))
        return df.select(*self._names)
