"""The load target interface and its file-based implementation."""

import hashlib
import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.columns import require_columns, union_by_name
from forecourt.schemas import AUDIT_COLUMNS, DECLARED_TABLES, ddl, stored_columns
from forecourt.sources.inference import (
    PROFILED_COLUMNS,
    infer_table_schemas,
    profile_block_types,
    table_rows,
)
from forecourt.sources.parts import PartFolder, list_paths, write_text
from forecourt.sources.tables import LazyTables, Tables, table_path

KEPT = "kept"
"""The ``kind`` value of rows that are retained when a table is rewritten."""


class WriteRejectedError(Exception):
    """Raised when a target rejects a write to a table. No rows were stored."""


class TableNotFoundError(LookupError):
    """Raised when a required table does not exist in the store."""


class LoadTarget(Protocol):
    """Interface for the destination of a load."""

    def append(self, table: str, df: DataFrame, load_id: str) -> None:
        """Append rows atomically, creating the table if needed. Idempotent per ``load_id``."""

    def append_undeclared(self, blocks: DataFrame, load_id: str) -> Mapping[str, str]:
        """Append blocks with audit columns to their tables and return errors by table. Idempotent per ``load_id``."""

    def exists(self, table: str) -> bool:
        """Return whether the table exists."""

    def has_load(self, table: str, load_id: str) -> bool:
        """Return whether the load has been committed to the table."""

    def read(self, table: str) -> DataFrame:
        """Read a table, or raise ``TableNotFoundError``."""

    def tables(self) -> Tables:
        """Return the tables by name, for use as job input."""


@dataclass(frozen=True)
class TableFiles:
    """Snapshot of a declared table's paths: its base data (history or latest rewrite) and subsequent loads by ID."""

    start: str | None
    loads: Mapping[str, str]
    rewritten_loads: frozenset[str]


class FileStore:
    """File-based store. Each declared table is a folder under ``<root>/tables`` with one part per load.

    Undeclared tables share ``<root>/undeclared``, so a load needs only one write however many table names it has.
    They are stored as raw strings and cast on read, so widening a column's type is lossless.

    ``history`` is an optional folder of tables that predate the first load. They are read in place
    as the base data of the declared tables, and are never copied or modified.
    """

    def __init__(self, spark: SparkSession, root: str, history: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.undeclared = PartFolder(
            spark, f"{self.root}/undeclared", ddl(PROFILED_COLUMNS)
        )
        self._history = history

    def append(self, table: str, df: DataFrame, load_id: str) -> None:
        """Append rows atomically to a declared table, matching columns by name. Idempotent per ``load_id``."""
        schema = stored_columns(table) if table in DECLARED_TABLES else {}
        # Parquet does not enforce the table schema on write, so a mismatch would otherwise only surface on read.
        if invalid_columns := [
            f"{name} {data_type}"
            for name, data_type in df.dtypes
            if schema.get(name) != data_type
        ]:
            raise WriteRejectedError(
                f"{table} has no column {', '.join(invalid_columns)}"
            )
        missing_columns = {
            name: F.lit(None).cast(data_type)
            for name, data_type in schema.items()
            if name not in df.columns
        }
        self._loads(table).write(load_id, df.withColumns(missing_columns))

    def append_undeclared(self, blocks: DataFrame, load_id: str) -> Mapping[str, str]:
        """Atomically append blocks with audit columns, clustered by table name to enable data skipping on read."""
        clustered_df = (
            profile_block_types(blocks)
            .hint("rebalance", "table_name")
            .sortWithinPartitions("table_name")
        )
        self.undeclared.write(load_id, clustered_df)
        return {}

    def exists(self, table: str) -> bool:
        """Return whether the table exists in the history folder or was created by a load."""
        if table not in DECLARED_TABLES:
            return not self._blocks_of(table).isEmpty()
        snapshot = self.files(table)
        return bool(snapshot.start or snapshot.loads)

    def has_load(self, table: str, load_id: str) -> bool:
        """Return whether the load has been committed to the table."""
        return (
            self._loads(table) if table in DECLARED_TABLES else self.undeclared
        ).find(load_id) is not None

    def read(self, table: str, snapshot: TableFiles | None = None) -> DataFrame:
        """Read a table. A declared table is read as of ``snapshot``, if given."""
        if table not in DECLARED_TABLES:
            blocks = self._blocks_of(table)
            dfs = [
                table_rows(blocks, columns)
                for _, columns in infer_table_schemas(blocks)
            ]
        else:
            snapshot = snapshot or self.files(table)
            dfs = [self.spark.read.parquet(snapshot.start)] if snapshot.start else []
            if snapshot.loads:
                dfs = [require_columns(df, table, DECLARED_TABLES[table]) for df in dfs]
                dfs.append(self._loads(table).read(snapshot.loads.values()))
        if not dfs:
            raise TableNotFoundError(
                f"{table} is neither in {self.root} nor in its history"
            )
        return union_by_name(dfs)

    def tables(self) -> Tables:
        """Return the store's tables as a lazy mapping, for use as job input."""
        return LazyTables(self.read)

    def files(self, table: str) -> TableFiles:
        """Return a snapshot of a declared table's current committed paths."""
        loads = self._loads(table).finished()
        rewrites = self._rewrites(table)
        if committed_rewrites := rewrites.finished():
            label = max(committed_rewrites)
            rewritten_ids = frozenset(
                row.value
                for row in self.spark.read.text(
                    f"{rewrites.path}/{label}.txt"
                ).collect()
            )
            new_loads = {
                load_id: path
                for load_id, path in loads.items()
                if load_id not in rewritten_ids
            }
            retained_paths = list_paths(
                self.spark, f"{committed_rewrites[label]}/kind={KEPT}"
            )
            return TableFiles(retained_paths[0], new_loads, rewritten_ids)
        history_paths = (
            list_paths(self.spark, table_path(self._history, table))
            if self._history
            else []
        )
        return TableFiles(
            history_paths[0] if history_paths else None, loads, frozenset()
        )

    def rewrite(self, table: str, snapshot: TableFiles, df: DataFrame) -> None:
        """Replace ``snapshot`` with the rows whose ``kind`` is 'kept' (at least one required) and quarantine the rest.

        The rewrite is atomic: a failure leaves either the old or the new version. Later loads are unaffected.
        """
        rewrites = self._rewrites(table)
        label = f"v{len(rewrites.finished()) + 1:08d}-{uuid.uuid4().hex[:12]}"
        write_text(
            self.spark,
            f"{rewrites.path}/{label}.txt",
            sorted(snapshot.rewritten_loads.union(snapshot.loads)),
        )
        rewrites.write(label, df, partition_by="kind")

    def set_aside(self, table: str) -> DataFrame:
        """Return the rows quarantined by rewrites of a declared table, with their ``kind``."""
        rewrites = self._rewrites(table)
        dfs = [rewrites.read([path]) for path in rewrites.finished().values()]
        return union_by_name(dfs or [rewrites.read([])]).filter(F.col("kind") != KEPT)

    def _loads(self, table: str) -> PartFolder:
        return PartFolder(
            self.spark,
            f"{self.root}/tables/{table}",
            ddl({**AUDIT_COLUMNS, **DECLARED_TABLES[table]}),
        )

    def _rewrites(self, table: str) -> PartFolder:
        return PartFolder(
            self.spark,
            f"{self.root}/rewrites/{table}",
            ddl({**stored_columns(table), "kind": "string"}),
        )

    def _blocks_of(self, table: str) -> DataFrame:
        return self.undeclared.read_all().filter(F.col("table_name") == table)


def safe_folder_name(table: str) -> str:
    """Sanitize a table name into a unique folder name. Names come from archives and are untrusted, e.g. '../x'."""
    if re.fullmatch(r"[a-z][a-z0-9_]{0,63}", table):
        return table
    slug = re.sub(r"[^a-z0-9]+", "_", table.lower()).strip("_")[:64] or "table"
    return f"{slug}-{hashlib.sha256(table.encode()).hexdigest()[:16]}"
