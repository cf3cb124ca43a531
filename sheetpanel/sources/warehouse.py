"""Named Parquet tables with atomic commits.

Each write goes to its own directory. It becomes visible once it is listed in the table's next
snapshot, a small versioned metadata file:

    <root>/<table>/data/_write=<id>/year=2020/part-....parquet
    <root>/<table>/editions/0000000001.json

A job that stops before committing leaves the previous snapshot in place. Nothing is deleted, so
older snapshots stay readable; `stale_folders` lists what a retention job may remove. Each table
supports one writer at a time.
"""

import json
import logging
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from posixpath import basename, dirname

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, rank
from pyspark.sql.types import StructType

from sheetpanel.session import new_run_dir
from sheetpanel.sources.folder import Folder

log = logging.getLogger(__name__)

WRITE = "_write"

# Tiered compaction: this many upserts are compacted into one write, then this many of those, and so on.
MERGE_EVERY = 8


class TableNotFoundError(LookupError):
    """Raised when no table has been published under the given name."""


@dataclass(frozen=True)
class TableSnapshot:
    """Metadata for one version of a table. Each entry in `folders` has the form `<write>/<partition>`."""

    schema: dict
    partition_by: str | None
    number: int = 0
    folders: Sequence[str] = ()
    stamp: str | None = None
    key: Sequence[str] = ()
    order: Sequence[str] = ()

    def writes(self) -> list[str]:
        """Return the distinct write directories in this snapshot, oldest first."""
        return list(dict.fromkeys(map(dirname, self.folders)))


class Warehouse:
    """Manages the tables under `root`, which defaults to a new run directory in shared storage."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_run_dir(spark)).rstrip("/")

    def edition(self, name: str) -> TableSnapshot | None:
        """Return the current snapshot of a table, or None if it has none."""
        snapshot_dir = self._folder(name, "editions")
        latest_file = snapshot_dir.last_name("*.json")
        return (
            TableSnapshot(**json.loads(snapshot_dir.read_text(latest_file)))
            if latest_file
            else None
        )

    def stamp(self, name: str) -> str | None:
        """Return the input fingerprint that a table was published with, if any."""
        snapshot = self.edition(name)
        return snapshot.stamp if snapshot else None

    def load(self, name: str) -> DataFrame:
        """Load a table, preserving its stored column order, types and category levels."""
        return self._read(name, self._existing(name))

    def load_stamped(self, name: str, fingerprint: str) -> DataFrame | None:
        """Load the latest snapshot that matches `fingerprint` and still has its data files, or return None."""
        snapshot_dir = self._folder(name, "editions")
        for file_name in reversed(snapshot_dir.names("*.json")):
            snapshot = TableSnapshot(**json.loads(snapshot_dir.read_text(file_name)))
            if snapshot.stamp == fingerprint and set(snapshot.writes()) <= set(
                self._folder(name, "data").names("*")
            ):
                return self._read(name, snapshot)
        return None

    def publish(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        fingerprint: str | None = None,
    ) -> DataFrame:
        """Overwrite a table and load it back. `fingerprint` identifies the inputs it was built from."""
        current = self.edition(name)
        empty_snapshot = TableSnapshot(
            df.schema.jsonValue(),
            partition_by,
            current.number if current else 0,
            stamp=fingerprint,
        )
        self._commit(name, empty_snapshot, self._write(name, df, empty_snapshot))
        return self.load(name)

    def replace_partitions(self, name: str, df: DataFrame, partition_by: str) -> None:
        """Overwrite the partitions present in `df`, leaving the files of other partitions unchanged."""
        current = self._open(name, df, partition_by)
        new_folders = self._write(name, df, current)
        replaced_partitions = set(map(basename, new_folders))
        unchanged_folders = [
            folder
            for folder in current.folders
            if basename(folder) not in replaced_partitions
        ]
        self._commit(name, current, unchanged_folders + new_folders)

    def append(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Append `df` to a table and return the written rows."""
        current = self._open(name, df, partition_by)
        new_folders = self._write(name, df, current)
        self._commit(name, current, [*current.folders, *new_folders])
        return self._read(name, replace(current, folders=new_folders))

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        order_by: Sequence[str] = (),
        partition_by: str | None = None,
    ) -> DataFrame:
        """Upsert `df`, replacing all stored rows with a matching `key` unless they rank higher by `order_by`.

        Uses merge-on-read: only `df` is written and superseded rows are filtered out on load, so the cost
        scales with batch size rather than table size. Upserts are idempotent. Rows that share a key must
        have the same `order_by` values. Returns the written rows.
        """
        current = replace(self._open(name, df, partition_by), key=key, order=order_by)
        new_folders = self._write(name, df, current)
        self._commit(
            name,
            current,
            self._merge_newest(
                name, replace(current, folders=[*current.folders, *new_folders])
            ),
        )
        return self._read(name, replace(current, folders=new_folders))

    def stale_folders(self, name: str) -> list[str]:
        """List the directories of earlier writes that the current snapshot does not reference."""
        snapshot = self._existing(name)
        data_dir = self._folder(name, "data")
        earlier_writes = {
            write
            for write in data_dir.names("*")
            if write < f"{WRITE}={snapshot.number + 1:010d}"
        }
        return [
            f"{data_dir.path}/{write}"
            for write in sorted(earlier_writes.difference(snapshot.writes()))
        ]

    def _folder(self, name: str, subfolder: str) -> Folder:
        return Folder(self.spark, f"{self.root}/{name}/{subfolder}")

    def _existing(self, name: str) -> TableSnapshot:
        snapshot = self.edition(name)
        if snapshot is None:
            raise TableNotFoundError(
                f"No table named {name!r} was published in {self.root}."
            )
        return snapshot

    def _open(
        self, name: str, df: DataFrame, partition_by: str | None
    ) -> TableSnapshot:
        """Validate the schema and partitioning, and return the current snapshot (empty for a new table)."""
        current = self.edition(name) or TableSnapshot(
            df.schema.jsonValue(), partition_by
        )
        stored_dtypes = {
            column.name: column.dataType.simpleString()
            for column in StructType.fromJson(current.schema)
        }
        if dict(df.dtypes) != stored_dtypes or partition_by != current.partition_by:
            raise ValueError(
                f"Table {name!r} has the columns {stored_dtypes}, split by {current.partition_by}."
            )
        return current

    def _write(self, name: str, df: DataFrame, current: TableSnapshot) -> list[str]:
        """Write `df` to a new, uncommitted directory and return its partition folders."""
        write_dir = f"{WRITE}={current.number + 1:010d}-{uuid.uuid4().hex[:12]}"
        folder = self._folder(name, f"data/{write_dir}")
        df.write.parquet(folder.path, partitionBy=current.partition_by)
        partitions = (
            folder.names(f"{current.partition_by}=*") if current.partition_by else [""]
        )
        return [f"{write_dir}/{partition}" for partition in partitions]

    def _commit(
        self, name: str, current: TableSnapshot, folders: Sequence[str]
    ) -> None:
        snapshot = replace(current, number=current.number + 1, folders=folders)
        self._folder(name, "editions").create_text(
            f"{snapshot.number:010d}.json", json.dumps(asdict(snapshot))
        )
        log.info("Stored edition %d of %s in %s", snapshot.number, name, self.root)

    def _read(self, name: str, snapshot: TableSnapshot) -> DataFrame:
        data_dir = f"{self.root}/{name}/data"
        schema = StructType.fromJson(snapshot.schema)
        columns = [f"`{column}`" for column in schema.names]
        reader = self.spark.read.schema(schema.add(WRITE, "string")).option(
            "basePath", data_dir
        )
        df = reader.parquet(*(f"{data_dir}/{folder}" for folder in snapshot.folders))
        if snapshot.key and len(snapshot.writes()) > 1:
            window = Window.partitionBy(*snapshot.key).orderBy(
                *map(desc, [*snapshot.order, WRITE])
            )
            df = df.withColumn("_rank", rank().over(window)).filter(col("_rank") == 1)
        return df.select(*columns)

    def _merge_newest(self, name: str, snapshot: TableSnapshot) -> Sequence[str]:
        """Compact recent writes when due and return the resulting folders. Older writes are compacted less often."""
        num_to_compact, version = 1, snapshot.number + 1
        while version % MERGE_EVERY == 0:
            num_to_compact = num_to_compact + MERGE_EVERY - 1
            version = version // MERGE_EVERY
        recent_writes = snapshot.writes()[-num_to_compact:]
        if len(recent_writes) < 2:
            return snapshot.folders
        older_folders = [
            folder
            for folder in snapshot.folders
            if dirname(folder) not in recent_writes
        ]
        compacted_df = self._read(
            name, replace(snapshot, folders=snapshot.folders[len(older_folders) :])
        )
        return older_folders + self._write(name, compacted_df, snapshot)
