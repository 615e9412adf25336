"""Versioned Parquet tables with atomic commits.

Parquet files are immutable, and overwriting a directory deletes the old data before the new data is durable. Every
write therefore goes to a new directory under ``data/``, and becomes visible once a numbered commit file under
``commits/`` references it. A failed write leaves the previous commit current, and readers keep the snapshot they
started with. Each table supports one writer at a time.
"""

import json
import logging
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pickcast.operators.filters import with_constant_columns
from pickcast.operators.upsert import (
    ADD,
    DROP,
    PUT,
    compact_changes,
    deduplicate_updates,
    upsert,
)
from pickcast.sources.folders import NO_CHECKSUM_FILES, Folder, driver_side_listing
from pickcast.sources.schemas import LONG, TEXT, SchemaError, create_empty_df, schema_of
from pickcast.workspace import MAX_BROADCAST_ROWS, cached

log = logging.getLogger(__name__)
# Maps each table partition to its data directories, oldest first.
Parts = dict[str, list[str]]
# Out-of-range dates are clamped to the first or last month, which bounds the partition count for any input.
_FIRST_MONTH, _LAST_MONTH = 200001, 205912
_MOST_LAYERS = 12
_CHANGE_SCHEMA = schema_of(change=TEXT, version=LONG)


class Batch(NamedTuple):
    """Identifies a batch within a feed. Positions increase monotonically."""

    feed: str
    position: int


@dataclass(frozen=True)
class Commit:
    """Metadata for a table version: its partitions and the last batch position applied from each feed."""

    version: int = 0
    schema: dict | None = None
    keys: list[str] = field(default_factory=list)
    parts: Parts = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)

    def includes(self, batch: Batch) -> bool:
        return (
            batch.feed in self.progress and self.progress[batch.feed] >= batch.position
        )

    def folders(self) -> set[str]:
        return set(chain(*self.parts.values()))


class Table:
    """A table that is fully overwritten on each write."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, str(path)
        self._root = Folder(spark, self.path)
        self._commits = Folder(spark, f"{path}/commits")
        self._version = 0
        # Maps each directory written by this instance to the last version that referenced it.
        self._written: dict[str, int] = {}

    def current(self) -> Commit:
        """Return the latest commit, or version 0 if nothing has been written."""
        # Streams call this on every batch, so list the commits once and then only probe for newer versions.
        version = self._version or max(
            (int(name.removesuffix(".json")) for name in self._commits.names()),
            default=0,
        )
        while self._commits.has(_commit_file_name(version + 1)):
            version += 1
        self._version = version
        return (
            Commit(**json.loads(self._commits.read_text(_commit_file_name(version))))
            if version
            else Commit()
        )

    def commit(self, staged: Commit) -> None:
        """Make staged files visible. Fails if another writer has committed since they were staged."""
        self._commits.add_text(
            _commit_file_name(staged.version), json.dumps(asdict(staged))
        )
        self._written |= dict.fromkeys(
            staged.folders() & set(self._written), staged.version
        )
        log.info("published version %d of %s", staged.version, self.path)

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        current = self.current()
        return self._read(current, current.parts)

    def replace(self, df: DataFrame, within: Column | None = None) -> DataFrame:
        """Overwrite the table, or only the rows matching ``within``, with ``df`` and read those rows back."""
        current = self.current()
        if within is not None and current.version:
            df = df.unionByName(self.read().where(~within), allowMissingColumns=True)
        self.commit(self._stage_whole(df, current.version + 1))
        return self.read() if within is None else self.read().where(within)

    def expire(self, versions_to_retain: int = 1) -> None:
        """Delete directories written by this instance that no retained version references."""
        min_version = self.current().version - max(versions_to_retain, 1) + 1
        for folder in [
            folder
            for folder, last_version in self._written.items()
            if last_version < min_version
        ]:
            self._root.delete(folder)
            del self._written[folder]

    def unused_folders(self) -> list[str]:
        """List data directories that the current commit does not reference, for cleanup after earlier runs."""
        used, unused = self.current().folders(), []
        for folder in (
            f"data/{name}" for name in Folder(self.spark, f"{self.path}/data").names()
        ):
            partition_dirs = {
                f"{folder}/{name}"
                for name in Folder(self.spark, f"{self.path}/{folder}").names()
            }
            unused += (partition_dirs if partition_dirs & used else {folder}) - used
        return sorted(f"{self.path}/{folder}" for folder in unused)

    def _stage_whole(self, df: DataFrame, version: int) -> Commit:
        return Commit(
            version,
            df.schema.jsonValue(),
            parts=self._write_parts(with_constant_columns(df, part="all")),
        )

    def _read(
        self, commit: Commit, parts: Collection[str], keys_df: DataFrame | None = None
    ) -> DataFrame:
        if commit.schema is None:
            raise FileNotFoundError(f"nothing has been published at {self.path}")
        layer_groups = [
            layers for part, layers in commit.parts.items() if part in parts
        ]
        compacted_df, layered_df = (
            self._scan(commit, (g for g in layer_groups if (len(g) > 1) == needs_merge))
            for needs_merge in (False, True)
        )
        if not commit.keys:
            return compacted_df
        if keys_df is not None:
            compacted_df, layered_df = (
                df.join(keys_df, commit.keys, "left_semi")
                for df in (compacted_df, layered_df)
            )
        df = (
            compacted_df.unionByName(compact_changes(layered_df, commit.keys))
            if any(len(g) > 1 for g in layer_groups)
            else compacted_df
        )
        return df.where(F.col("change") != DROP).select(
            StructType.fromJson(commit.schema).names
        )

    def _scan(self, commit: Commit, layer_groups: Iterable[list[str]]) -> DataFrame:
        schema = StructType(
            [
                *StructType.fromJson(commit.schema),
                *(_CHANGE_SCHEMA if commit.keys else ()),
            ]
        )
        paths = [f"{self.path}/{folder}" for folder in chain(*layer_groups)]
        with driver_side_listing(self.spark):
            return (
                self.spark.read.schema(schema).parquet(*paths)
                if paths
                else create_empty_df(self.spark, schema)
            )

    def _write_parts(self, df: DataFrame) -> Parts:
        folder = f"data/{uuid.uuid4().hex}"
        df.write.options(**NO_CHECKSUM_FILES).partitionBy("part").parquet(
            f"{self.path}/{folder}"
        )
        partition_dirs = Folder(self.spark, f"{self.path}/{folder}").names()
        self._written |= {
            f"{folder}/{name}": self._version + 1 for name in partition_dirs
        }
        return {
            name.removeprefix("part="): [f"{folder}/{name}"] for name in partition_dirs
        }


class LoadedTable(Table):
    """A table and its quarantine, loaded in a single pass over the source and committed together."""

    def load(self, df: DataFrame, is_valid: Column) -> None:
        """Overwrite the table with the valid rows, and the quarantine with the rest."""
        parts = self._write_parts(
            df.withColumn("part", F.when(is_valid, "accepted").otherwise("quarantine"))
        )
        self.commit(
            Commit(self.current().version + 1, df.schema.jsonValue(), parts=parts)
        )

    def read(self) -> DataFrame:
        current = self.current()
        return self._read(current, set(current.parts) - {"quarantine"})

    def quarantine(self) -> DataFrame:
        """Return the rows quarantined by the latest load."""
        return self._read(self.current(), ["quarantine"])


class KeyedTable(Table):
    """A merge-on-read table with one row per key, partitioned by month if ``work_date`` is a key column.

    Each write appends a delta layer containing only its own changes, and readers merge the layers. When a partition
    has too many layers, the newest are compacted, so a large old layer is rewritten only once changes of a comparable
    size have accumulated. A write that specifies a ``batch`` is a no-op if that batch has already been applied.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        if not keys or not set(keys) <= set(schema.names):
            raise ValueError(
                f"an upsert needs key columns from {schema.names}, not {list(keys)}"
            )
        super().__init__(spark, path)
        self.schema, self.keys = schema, list(keys)

    def current(self) -> Commit:
        commit = super().current()
        if commit.schema is None:
            return Commit(schema=self.schema.jsonValue(), keys=self.keys)
        stored_schema = StructType.fromJson(commit.schema).simpleString()
        if (stored_schema, commit.keys) != (self.schema.simpleString(), self.keys):
            raise SchemaError(
                f"{self.path} holds another table: {stored_schema} keyed by {commit.keys}"
            )
        return commit

    def start_from(self, df: DataFrame) -> "KeyedTable":
        """Initialize the table from ``df``, which must have one row per key. No-op if it already has a commit."""
        if self.current().version == 0:
            self.commit(self._stage_whole(df, version=1))
        return self

    def read_keys_of(self, df: DataFrame) -> DataFrame:
        """Read the stored rows whose keys appear in ``df``.

        Other months' partitions are pruned before listing, and small key sets are broadcast to avoid a shuffle.
        """
        current = self.current()
        keys = df.select(self.keys).distinct()
        row_count, parts = (
            df.agg(F.count("*"), F.collect_set(self._part())).first()
            if current.parts
            else (0, [])
        )
        return self._read(
            current,
            parts,
            keys.hint("broadcast") if row_count <= MAX_BROADCAST_ROWS else keys,
        )

    def put(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        withdrawn: DataFrame | None = None,
    ) -> None:
        """Upsert ``df``, which must have one row per key, and delete keys in ``withdrawn`` that are not in ``df``."""
        changes_df = with_constant_columns(df, change=PUT)
        if withdrawn is not None:
            changes_df = changes_df.join(
                withdrawn.select(self.keys), self.keys, "full"
            ).fillna(DROP, "change")
        self._apply(changes_df, batch)

    def add(self, increments_df: DataFrame, batch: Batch) -> None:
        """Add one row of increments per key to the stored sums, without reading them."""
        self._apply(with_constant_columns(increments_df, change=ADD), batch)

    def upsert(
        self,
        updates_df: DataFrame,
        order_by: str | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Insert new keys and overwrite existing ones, with the semantics of ``operators.upsert.upsert``."""
        self.put(self.winners(updates_df, order_by), batch)

    def winners(self, updates_df: DataFrame, order_by: str | None = None) -> DataFrame:
        """Return the rows that an upsert would write. Stored rows are read only if ``order_by`` is a table column."""
        deduplicated_df = deduplicate_updates(
            updates_df, self.schema, self.keys, order_by
        )
        if order_by not in self.schema.names:
            return deduplicated_df
        return upsert(
            self.read_keys_of(deduplicated_df), deduplicated_df, self.keys, order_by
        )

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: Batch,
    ) -> None:
        """Upsert ``merge_fn(stored_df, changes_df)``, where ``stored_df`` holds the stored rows with matching keys."""
        with cached(changes_df):
            self.put(merge_fn(self.read_keys_of(changes_df), changes_df), batch)

    def stage(self, changes_df: DataFrame, batch: Batch | None = None) -> Commit:
        """Write a new delta layer without committing it. The ``change`` column gives each row's operation."""
        current = self.current()
        new_layers = self._write(
            with_constant_columns(changes_df, version=current.version + 1)
        )
        parts = current.parts | {
            part: current.parts.get(part, []) + layer
            for part, layer in new_layers.items()
        }
        if retained_counts := {
            part: self._layers_kept(parts[part])
            for part in new_layers
            if len(parts[part]) > _MOST_LAYERS
        }:
            recent_changes_df = self._scan(
                current,
                (parts[part][count:] for part, count in retained_counts.items()),
            )
            compacted_layers = self._write(
                compact_changes(recent_changes_df, self.keys)
            )
            parts |= {
                part: parts[part][:count] + compacted_layers[part]
                for part, count in retained_counts.items()
            }
        progress = current.progress | ({batch.feed: batch.position} if batch else {})
        return Commit(current.version + 1, current.schema, self.keys, parts, progress)

    def _apply(self, changes_df: DataFrame, batch: Batch | None) -> None:
        if batch is None or not self.current().includes(batch):
            self.commit(self.stage(changes_df, batch))

    def _stage_whole(self, df: DataFrame, version: int) -> Commit:
        parts = self._write(with_constant_columns(df, change=PUT, version=version))
        return Commit(version, self.schema.jsonValue(), self.keys, parts)

    def _layers_kept(self, layers: list[str]) -> int:
        """Return how many of the oldest layers to exclude from compaction.

        Layers are retained up to the last one that is more than twice the combined size of all newer layers. The two
        newest layers are always compacted.
        """
        sizes = [self._root.size(folder) for folder in layers]
        candidate_counts = (
            count
            for count in range(1, len(sizes) - 1)
            if sizes[count - 1] > 2 * sum(sizes[count:])
        )
        return max(candidate_counts, default=0)

    def _write(self, changes_df: DataFrame) -> Parts:
        df = changes_df.to(StructType([*self.schema, *_CHANGE_SCHEMA])).withColumn(
            "part", self._part()
        )
        # Each task writes one file per month it holds. Rebalancing coalesces small partitions and splits skewed ones.
        return self._write_parts(
            df.hint("rebalance", "part") if "work_date" in self.keys else df
        )

    def _part(self) -> Column:
        if "work_date" not in self.keys:
            return F.lit("all")
        month = F.year("work_date") * 100 + F.month("work_date")
        return F.least(F.greatest(month, F.lit(_FIRST_MONTH)), F.lit(_LAST_MONTH)).cast(
            TEXT
        )


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"
