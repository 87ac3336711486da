"""Output tables stored as Parquet directories, with a commit log that tracks the active ones.

Every write goes to a new directory and is then published by a numbered JSON commit file. Readers
never see partial writes, multi-table commits are atomic, and an interrupted job can be rerun
safely. A table's active directories contain exactly its current rows. Files are never deleted.
Concurrent writers are not supported.

Large tables that are updated by key are hash-partitioned on that key, so a small batch reads and
rewrites only the affected partitions.
"""

import json
import math
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kinfold.operators.joins import lookup_join, filter_by_keys
from kinfold.scratch import COMPRESSION, materialize, new_scratch_dir, stash
from kinfold.session import enable_skew_splitting, map_in_parallel
from kinfold.sources.filesystem import HadoopPath
from kinfold.sources.inputs import create_empty_table

DEFAULT_LAYER = "marts"

# Target partition size. A table is repartitioned once its partitions average over twice this size.
PART_BYTES = 64 * 1024 * 1024
MAX_PARTS = 2**16
# The target is an uncompressed size: compression roughly halves file size, but not rewrite cost.
_COMPRESSION_RATIO = 2

# Tasks write directly to the table partitions. Above this many partitions, or this many files per
# partition, rows are first shuffled by partition to avoid small files.
MAX_SCATTER = 128

_FINAL_PART = -1


class SharedTablesError(RuntimeError):
    """Raised when another job has written to some of the tables that a job must keep in sync."""


@dataclass(frozen=True)
class Append:
    """Append rows to a table, optionally hash-partitioned on the ``by`` columns.

    Attributes:
        expected_bytes: Estimated size of the new files. The table is repartitioned for this size
            up front, so that a large append doesn't have to be rewritten afterwards.
    """

    rows: DataFrame
    by: Sequence[str] = ()
    expected_bytes: int = 0


@dataclass(frozen=True)
class Merge:
    """Upsert ``rows``, replacing all existing rows per key, and delete the keys in ``removed``.

    Attributes:
        by: The key columns to partition by. Defaults to the full key.
        final: SQL predicate for immutable rows, which are stored separately and never rewritten.
        is_computed: Whether the rows are already backed by a checkpoint or files, and so don't
            need to be materialized again.
    """

    rows: DataFrame
    key: Sequence[str]
    removed: DataFrame | None = None
    by: Sequence[str] = ()
    final: str | None = None
    is_computed: bool = False

    def keys(self) -> DataFrame:
        """Return the keys that this merge upserts or deletes."""
        keys = self.rows.select(*self.key)
        return (
            keys if self.removed is None else keys.union(self.removed.select(*self.key))
        )

    def applied_to(self, table: DataFrame) -> DataFrame:
        """Return ``table`` with this merge applied, using null-safe key comparison."""
        key_expr = f"struct({', '.join(self.key)}) AS merge_key"
        changed_keys = self.keys().selectExpr(key_expr).distinct()
        retained = lookup_join(
            table.selectExpr("*", key_expr), changed_keys, ["merge_key"], "anti"
        )
        return retained.drop("merge_key").unionByName(self.rows)

    def stashed(self) -> "Merge":
        """Return this merge with its inputs materialized, so later steps don't recompute them."""
        if self.is_computed:
            return self
        removed = (
            None if self.removed is None else stash(self.removed.select(*self.key))
        )
        return replace(self, rows=stash(self.rows), removed=removed)


class KeyedReplace(Merge):
    """A merge whose ``removed`` also includes every existing key that its ``rows`` replace.

    New keys therefore need no lookup, and are appended without rewriting their partitions.
    """

    def keys(self) -> DataFrame:
        """Return the existing keys that this merge replaces or deletes."""
        return self.removed.select(*self.key)


# A plain DataFrame overwrites the table.
type Change = DataFrame | Append | Merge

# Progress markers by job name, such as a stream's last committed batch ID.
type Marks = Mapping[str, str | int]


@dataclass(frozen=True)
class _Table:
    """Metadata of a published table: schema, partitioning, and directory sizes in bytes."""

    schema: dict
    commit_no: int = 0
    by: Sequence[str] = ()
    parts: int = 1
    sizes: Mapping[str, int] = field(default_factory=dict)

    @property
    def part(self) -> str:
        """The SQL expression for a row's partition ID."""
        return (
            f"pmod(xxhash64({', '.join(self.by)}), {self.parts})"
            if self.parts > 1
            else "0"
        )

    @property
    def is_large(self) -> bool:
        """Whether the table is large enough to justify extra Spark jobs to avoid shuffling it."""
        return self.parts > 1 or sum(self.sizes.values()) > PART_BYTES // 16

    def folders_for(self, keys: DataFrame | None = None) -> list[str]:
        """Return the mutable partition directories, pruned by ``keys`` where possible."""
        partition_ids = range(self.parts)
        if keys is not None and self.parts > 1 and set(self.by) <= set(keys.columns):
            partition_ids = {
                row[0] for row in keys.selectExpr(self.part).distinct().collect()
            }
        return [
            path for path in self.sizes if int(path.rpartition("=")[2]) in partition_ids
        ]

    def without(self, dirs: Collection[str]) -> "_Table":
        """Return a copy of this metadata excluding the given directories."""
        remaining_dirs = self.sizes.keys() - dirs
        return replace(
            self, sizes={path: self.sizes[path] for path in sorted(remaining_dirs)}
        )


class Warehouse:
    """Tables named ``layer.table`` under a root directory, which defaults to a scratch one."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = enable_skew_splitting(spark)
        self.root = root or new_scratch_dir(spark)
        self._commits = HadoopPath(spark, f"{self.root}/_commits")
        self._state = {"commit_no": 0, "tables": {}, "marks": {}}
        if latest_file := self._commits.last_name("*.json"):
            self._state = json.loads(self._commits.read(latest_file))

    def has(self, name: str) -> bool:
        """Return whether a table has been published."""
        return _qualify_table_name(name) in self._latest()["tables"]

    def version(self, name: str) -> int | None:
        """Return the number of the last commit to a table, or None if it doesn't exist."""
        return self._table(name).commit_no if self.has(name) else None

    def require_in_step(self, *names: str) -> None:
        """Raise ``SharedTablesError`` unless the tables were last written in the same commit."""
        if len(set(map(self.version, names))) > 1:
            raise SharedTablesError(
                f"Another job has written some of {', '.join(names)} in {self.root};"
                " give this one a warehouse of its own"
            )

    def mark(self, name: str) -> str | int | None:
        """Return the progress marker last committed under ``name``, if any."""
        return self._latest()["marks"].get(name)

    def folders(self, name: str) -> list[str]:
        """Return a table's active directories. Its other directories can be expired."""
        return [f"{self._home(name)}/{path}" for path in self._table(name).sizes]

    def read(self, name: str, like: DataFrame | None = None) -> DataFrame:
        """Read a table's latest version, falling back to an empty one with ``like``'s schema."""
        if like is not None and not self.has(name):
            return create_empty_table(self.spark, like.schema)
        table = self._table(name)
        return self._scan(name, table, table.sizes)

    def fetch(self, name: str, lookup_keys: DataFrame, like: DataFrame) -> DataFrame:
        """Return the rows matching ``lookup_keys``, using partition pruning where possible."""
        if not self.has(name):
            return create_empty_table(self.spark, like.schema)
        table, keys = self._table(name), lookup_keys.distinct()
        if table.is_large:
            keys = materialize(
                keys.where(" AND ".join(f"{c} IS NOT NULL" for c in keys.columns))
            )
        dirs = table.folders_for(keys)
        rows = self._scan(name, table, dirs)
        if table.is_large and dirs:
            return filter_by_keys(rows, keys, "semi")
        return lookup_join(rows, keys, keys.columns, "semi").select(*rows.columns)

    def is_spread_over(self, name: str, lookup_keys: DataFrame) -> bool:
        """Return whether fetching these keys would scan every partition of a published table."""
        table = self._table(name)
        return table.folders_for(lookup_keys) == table.folders_for()

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""
        self.publish({name: rows})
        return self.read(name)

    def publish(
        self, changes: Mapping[str, Change], marks: Marks | None = None
    ) -> None:
        """Write changes to multiple tables and commit them atomically, along with ``marks``."""
        if not changes and not marks:
            return
        old_state = self._latest()
        commit_no = old_state["commit_no"] + 1

        def write_table(name: str) -> tuple[str, dict]:
            table = self._changed(name, changes[name])
            return _qualify_table_name(name), asdict(
                replace(table, commit_no=commit_no)
            )

        new_state = {
            "commit_no": commit_no,
            "tables": old_state["tables"]
            | dict(map_in_parallel(self.spark, write_table, changes)),
            "marks": {**old_state["marks"], **(marks or {})},
        }
        self._commits.create(_commit_file_name(commit_no), json.dumps(new_state))
        self._state = new_state

    def _changed(self, name: str, change: Change) -> _Table:
        """Write the data files for a change and return the updated, uncommitted table metadata."""
        if isinstance(change, DataFrame):
            return self._with_rows(
                name, _Table(change.schema.toNullable().jsonValue()), change
            )
        rows, final, compact = change.rows, None, False
        schema = rows.schema.toNullable()
        table = self._table(name) if self.has(name) else _Table(schema.jsonValue())
        if _get_column_types(schema) != _get_column_types(
            StructType.fromJson(table.schema)
        ):
            raise ValueError(f"The new rows don't have the columns and types of {name}")
        if isinstance(change, Merge):
            change = replace(change, by=change.by or change.key)
            change = change.stashed() if table.is_large else change
            affected_dirs = table.folders_for(change.keys())
            final = change.final
            rows = change.rows
            existing_rows = self._scan(name, table, affected_dirs)
            if affected_dirs and table.is_large:
                rows = filter_by_keys(existing_rows, change.keys(), "anti").unionByName(
                    rows
                )
                compact = len(existing_rows.inputFiles()) > MAX_SCATTER * len(
                    affected_dirs
                )
            elif affected_dirs:
                rows = change.applied_to(existing_rows)
            table = table.without(affected_dirs)
        if table.parts == 1:
            table = replace(table, by=list(change.by or table.by))
        if isinstance(change, Append) and change.expected_bytes:
            table = self._regrown(name, table, change.expected_bytes)
        return self._regrown(name, self._with_rows(name, table, rows, final, compact))

    def _regrown(self, name: str, table: _Table, incoming_bytes: int = 0) -> _Table:
        dirs = table.folders_for()
        uncompressed_bytes = _COMPRESSION_RATIO * (
            sum(map(table.sizes.get, dirs)) + incoming_bytes
        )
        num_partitions = min(math.ceil(uncompressed_bytes / PART_BYTES), MAX_PARTS)
        if not table.by or num_partitions <= 2 * table.parts:
            return table
        resized_table = replace(table.without(dirs), parts=num_partitions)
        return self._with_rows(name, resized_table, self._scan(name, table, dirs))

    def _with_rows(
        self,
        name: str,
        table: _Table,
        rows: DataFrame,
        final: str | None = None,
        compact: bool = False,
    ) -> _Table:
        write_id = uuid.uuid4().hex
        path = f"{self._home(name)}/{write_id}"
        if table.parts == 1 and not final:
            rows.write.parquet(f"{path}/part=0", compression=COMPRESSION)
        else:
            partition_expr = (
                f"if({final or 'false'}, {_FINAL_PART}, {table.part}) AS part"
            )
            output_rows = rows.selectExpr("*", partition_expr)
            if compact or table.parts > MAX_SCATTER:
                output_rows = output_rows.hint("rebalance", "part")
            if table.parts > 1:
                output_rows = output_rows.sortWithinPartitions("part", *table.by)
            output_rows.write.partitionBy("part").parquet(path, compression=COMPRESSION)
        partition_sizes = HadoopPath(self.spark, path).sizes("part=*")
        new_sizes = {
            f"{write_id}/{partition}": size
            for partition, size in partition_sizes.items()
        }
        return replace(table, sizes={**table.sizes, **new_sizes})

    def _scan(self, name: str, table: _Table, dirs: Collection[str]) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        if not dirs:
            return create_empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self._home(name)}/{d}" for d in dirs)
        )

    def _latest(self) -> dict:
        state = self._state
        while self._commits.exists(
            next_file := _commit_file_name(state["commit_no"] + 1)
        ):
            state = self._state = json.loads(self._commits.read(next_file))
        return state

    def _table(self, name: str) -> _Table:
        entry = self._latest()["tables"].get(_qualify_table_name(name))
        if entry is None:
            raise LookupError(f"No table {name} has been published in {self.root}")
        return _Table(**entry)

    def _home(self, name: str) -> str:
        return f"{self.root}/{_qualify_table_name(name).replace('.', '/')}"


def _qualify_table_name(name: str) -> str:
    """Return ``layer.table``, trimming the layer and using the default layer if it is missing."""
    layer, _, table = name.rpartition(".")
    return f"{layer.strip() or DEFAULT_LAYER}.{table}"


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in schema}


def _commit_file_name(commit_no: int) -> str:
    return f"{commit_no:012d}.json"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register a DataFrame named ``layer.view`` as the temporary view ``layer_view``."""
    df.createOrReplaceTempView(_qualify_table_name(name).replace(".", "_"))
    return df
