"""Parquet tables written by jobs, with append, replace or upsert semantics.

Each write has a label, such as its micro-batch label, and atomically creates one new directory. Writes with an
existing label are skipped. As a result, a failed write leaves the previous state readable, retries are
idempotent, and no directory is ever overwritten. Concurrent writers to one table are not supported.
"""

import itertools
import uuid
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.types import StructType

from tillstream.operators.lookup import join_skewed
from tillstream.operators.ranking import last_per_key
from tillstream.plans.sizing import estimate_size_bytes
from tillstream.runtime import configure
from tillstream.sources.files import CreatedLocation, Location
from tillstream.sources.tables import empty_dataframe

# Version kinds: a full snapshot, the delta of one write, or the compacted deltas since a given version number.
_FULL = "full"
_CHANGES = "changes"
_SINCE = "since"

_KEY_HASH = "_key_hash"
_ROWS_PER_PAGE = 200
# Below this table size or above this key count, a full scan is faster than a key lookup.
_MIN_BYTES_FOR_KEY_LOOKUP = 2**21
_MAX_LOOKUP_KEYS = 5000


class _ParquetTable:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = configure(spark)
        self.folder = Location(spark, path)
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self.partition_by = list(partition_by)

    def _write(self, df: DataFrame, dir_name: str) -> CreatedLocation | None:
        if missing_columns := set(self.schema.names) - set(df.columns):
            raise ValueError(
                f"the rows for {self.folder.path} lack the columns {sorted(missing_columns)}"
            )
        return (self.folder / dir_name).create_once(
            self._writer(df.to(self.schema), dir_name).parquet
        )

    def _writer(self, df: DataFrame, dir_name: str) -> DataFrameWriter:
        return df.write.partitionBy(self.partition_by)

    def _read(self, *paths: str) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .parquet(*paths)
            .select(*self.schema.names)
        )


class AppendTable(_ParquetTable):
    """An append-only table readable by any Parquet reader. The write label is the partition column ``batch``."""

    def append(self, df: DataFrame, label: str) -> None:
        """Append the rows, unless this label has already been written."""
        self._write(df, f"batch={label}")

    def labels(self) -> list[str]:
        """Return the sorted labels of all committed writes."""
        return [name.removeprefix("batch=") for name in self.folder.names()]

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return (self.folder / f"batch={label}").exists()

    def read(self, label: str | None = None) -> DataFrame:
        """Read all rows, or only those written with ``label``."""
        location = self.folder if label is None else self.folder / f"batch={label}"
        return (
            self._read(location.path)
            if location.exists()
            else empty_dataframe(self.spark, self.schema)
        )

    def read_after(self, label: str | None) -> DataFrame:
        """Read the partitions whose labels sort after ``label``, without listing files in the others."""
        paths = [
            f"{self.folder.path}/batch={batch_label}"
            for batch_label in self.labels()
            if label is None or batch_label > label
        ]
        return self._read(*paths) if paths else empty_dataframe(self.spark, self.schema)


class _Version(NamedTuple):
    number: int
    kind: str
    label: str

    @classmethod
    def parse(cls, dir_name: str) -> "_Version":
        number, kind, label = dir_name.split("-", 2)
        return cls(int(number), kind, label)

    @property
    def name(self) -> str:
        return f"{self.number:010d}-{self.kind}-{self.label}"

    @property
    def replaces_from(self) -> int:
        """The number of the first version that this one supersedes."""
        if self.kind.startswith(_SINCE):
            return int(self.kind.removeprefix(_SINCE))
        return 0 if self.kind == _FULL else self.number


class SnapshotTable(_ParquetTable):
    """A table that is fully replaced on each write. The highest-numbered directory is the current snapshot."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, partition_by)
        self._created: dict[int, CreatedLocation] = {}

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Replace the table's contents with ``df``. Without a label, every call counts as a new write."""
        self._commit(df, _FULL, label or uuid.uuid4().hex)

    def create(self, df: DataFrame) -> None:
        """Write the initial snapshot, unless the table has already been written to."""
        if self.last_label() is None:
            self.replace(df, "initial")

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current snapshot, or the one preceding the write labeled ``before`` if that write exists."""
        versions = self._live_versions(before)
        return (
            self._read_version(versions[-1])
            if versions
            else empty_dataframe(self.spark, self.schema)
        )

    def last_label(self) -> str | None:
        """Return the label of the latest write, or None if there are no writes."""
        versions = self._versions()
        return versions[-1].label if versions else None

    def written_as(self, label: str | None) -> DataFrame:
        """Return the rows written with this label, or an empty DataFrame if there is no such write."""
        versions = [version for version in self._versions() if version.label == label]
        return (
            self._read_version(versions[0])
            if versions
            else empty_dataframe(self.spark, self.schema)
        )

    def _versions(self) -> list[_Version]:
        return [_Version.parse(name) for name in self.folder.names()]

    def _live_versions(self, before: str | None) -> list[_Version]:
        """Return the latest full snapshot and the deltas on top of it."""
        live_versions = []
        for version in self._versions():
            if version.label == before:
                break
            live_versions = [
                *[
                    previous
                    for previous in live_versions
                    if previous.number < version.replaces_from
                ],
                version,
            ]
        return live_versions

    def _read_version(self, version: _Version) -> DataFrame:
        return self._read(f"{self.folder.path}/{version.name}")

    def _commit(self, df: DataFrame, kind: str, label: str) -> None:
        versions = self._versions()
        if any(version.label == label for version in versions):
            return
        version = _Version(versions[-1].number + 1 if versions else 1, kind, label)
        self._created[version.number] = self._write(df, version.name)
        # Retain the previous state for retries and in-flight readers. Older versions are deleted
        # only if this instance wrote them.
        retained_numbers = {
            retained.number for retained in [*self._live_versions(label), version]
        }
        for number in set(self._created) - retained_numbers:
            self._created.pop(number).remove()


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a snapshot table, inferring its schema from the files."""
    dir_names = Location(spark, path).names()
    if not dir_names or _Version.parse(dir_names[-1]).kind != _FULL:
        raise ValueError(f"{path} is not a snapshot table")
    return spark.read.parquet(f"{path}/{dir_names[-1]}")


class KeyedTable(SnapshotTable):
    """A merge-on-read table with one row per non-null key and last-write-wins semantics.

    An upsert writes only the changed rows. At ``compact_every`` live versions, it compacts the latest ones,
    including the base snapshot only if the deltas have reached a quarter of its size. Files are sorted by a hash of
    the first key column, so a lookup of a few keys reads only the Parquet pages that contain them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        compact_every: int = 16,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.compact_every = compact_every

    def upsert(
        self,
        updates_df: DataFrame,
        label: str | None = None,
        keep: Column | None = None,
    ) -> None:
        """Insert or replace rows, at most one per key. Rows that fail ``keep`` are dropped on full compaction."""
        label = label or uuid.uuid4().hex
        versions = self._live_versions(label)
        if 0 < len(versions) < self.compact_every:
            self._commit(updates_df, _CHANGES, label)
            return
        sizes = [
            estimate_size_bytes(self._read_version(version)) for version in versions
        ]
        oversized_indices = [
            i for i in range(len(sizes) - 2) if sizes[i] > 4 * sum(sizes[i + 1 :])
        ]
        versions_to_compact = (
            versions[oversized_indices[-1] + 1 :] if oversized_indices else versions
        )
        existing_df = (
            self._newest(versions_to_compact)
            if oversized_indices
            else self.read(before=label)
        )
        merged_df = updates_df.select(*self.schema.names).unionByName(
            existing_df.join(updates_df, self.keys, "left_anti")
        )
        if oversized_indices:
            self._commit(
                merged_df, f"{_SINCE}{versions_to_compact[0].replaces_from}", label
            )
        else:
            self.replace(merged_df if keep is None else merged_df.where(keep), label)

    def read(self, before: str | None = None) -> DataFrame:
        """Read the latest row per key, as of just before the write labeled ``before`` if that write exists."""
        versions = self._live_versions(before)
        if len(versions) <= 1:
            return self._newest(versions)
        # Exclude the large base snapshot from the aggregation to avoid shuffling it while the deltas are small.
        changes_df = self._newest(versions[1:])
        return changes_df.unionByName(
            self._read_version(versions[0]).join(changes_df, self.keys, "left_anti")
        )

    def lookup(self, keys_df: DataFrame, before: str | None = None) -> DataFrame:
        """Like ``read``, but only rows matching the key columns in ``keys_df``, which must include the first key."""
        distinct_keys_df = keys_df.select(
            *[key for key in self.keys if key in keys_df.columns]
        ).distinct()
        return self._newest(self._live_versions(before), distinct_keys_df)

    def keys_where(self, condition: Column, before: str | None = None) -> DataFrame:
        """Return the keys of rows matching ``condition``, possibly including superseded rows. Uses file skipping."""
        return (
            self._rows(self._live_versions(before)).where(condition).select(*self.keys)
        )

    def stored_bytes(self) -> int:
        """Estimate the number of bytes read by a full table scan."""
        return estimate_size_bytes(self._rows(self._live_versions(None)))

    def _key_hash(self) -> Column:
        return xxhash64(col(self.keys[0]).cast(self.schema[self.keys[0]].dataType))

    def _writer(self, df: DataFrame, dir_name: str) -> DataFrameWriter:
        hashed_df = df.withColumn(_KEY_HASH, self._key_hash())
        if (
            _Version.parse(dir_name).kind != _CHANGES
            and estimate_size_bytes(df) >= _MIN_BYTES_FOR_KEY_LOOKUP
        ):
            hashed_df = hashed_df.repartitionByRange(_KEY_HASH)
        return hashed_df.sortWithinPartitions(_KEY_HASH).write.option(
            "parquet.page.row.count.limit", _ROWS_PER_PAGE
        )

    def _rows(self, versions: list[_Version]) -> DataFrame:
        """Union the rows of the given versions, including each row's key hash and version number."""
        file_schema = StructType([*self.schema]).add(_KEY_HASH, "long")
        reader = self.spark.read.schema(file_schema)
        version_dfs = [
            reader.parquet(f"{self.folder.path}/{version.name}").withColumn(
                "_version", lit(version.number)
            )
            for version in versions
        ]
        return reduce(
            DataFrame.union, version_dfs or [empty_dataframe(self.spark, file_schema)]
        )

    def _pages_with(self, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Filter on the lookup keys' hashes so that Parquet can skip pages using its page index."""
        if estimate_size_bytes(df) < _MIN_BYTES_FOR_KEY_LOOKUP:
            return df
        hashes = sorted(
            value
            for (value,) in keys_df.select(self._key_hash()).take(_MAX_LOOKUP_KEYS + 1)
        )
        if len(hashes) > _MAX_LOOKUP_KEYS:
            return df
        # Above this threshold, Spark pushes an IN list down to Parquet only as a min/max range.
        in_threshold = max(
            1, int(self.spark.conf.get("spark.sql.parquet.pushdown.inFilterThreshold"))
        )
        in_lists = [
            ", ".join(f"{value}L" for value in chunk)
            for chunk in itertools.batched(hashes, in_threshold)
        ]
        # Files written without the hash column are scanned in full.
        return df.where(
            " OR ".join(
                [
                    f"{_KEY_HASH} IS NULL",
                    *[f"{_KEY_HASH} IN ({values})" for values in in_lists],
                ]
            )
        )

    def _newest(
        self, versions: list[_Version], keys_df: DataFrame | None = None
    ) -> DataFrame:
        df = self._rows(versions)
        if keys_df is not None:
            df = join_skewed(
                self._pages_with(df, keys_df), keys_df, keys_df.columns, "left_semi"
            )
        if len(versions) > 1:
            df = last_per_key(df, self.keys, ["_version"])
        return df.select(*self.schema.names)
