"""Register stored tables and published outputs as views that any tool sharing the catalog can query.

Each view reads the directories that were committed when it was last registered, so it never exposes a superseded
version or an in-progress write. A job replaces a view only after its own writes are complete.
"""

from collections.abc import Collection, Iterator, Mapping
from posixpath import basename, dirname
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.literals import json_literal
from forecourt.operators.columns import union_by_name
from forecourt.plans.publish import OUTPUT_TABLES, Publication
from forecourt.schemas import AUDIT_COLUMNS, DECLARED_TABLES, Columns, quoted
from forecourt.session import run_concurrently
from forecourt.sources.inference import infer_table_schemas, resolve_column_names
from forecourt.sources.store import FileStore, safe_folder_name


class _View(NamedTuple):
    table: str
    name: str
    query: str
    columns: str = ""


class Views:
    """Manage the views in a catalog ``namespace``, creating the namespace at ``location`` if it does not exist.

    ``stored`` and ``published`` map each table to its most recently registered, fully qualified view name.
    """

    def __init__(self, spark: SparkSession, namespace: str, location: str):
        # View columns can only be named in SQL, so use a separate session with '${...}' substitution disabled.
        self._session = spark.newSession()
        self._session.conf.set("spark.sql.variable.substitute", "false")
        self._namespace = ".".join(map(quoted, namespace.split(".")))
        self.stored: dict[str, str] = {}
        self.published: dict[str, str] = {}
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        self._session.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self._namespace} LOCATION '{escaped_location}'"
        )

    def show_store(self, store: FileStore) -> None:
        """Register a view over all committed loads of each table.

        Declared tables keep their names. Undeclared tables are named by senders and get a 'delivered_' prefix.
        """
        self.stored = self._create_all(
            [*self._declared(store), *self._undeclared(store)]
        )

    def show_publication(self, publication: Publication) -> None:
        """Register a view for each output table of a completed publication."""
        scans = {name: _scan(publication.folders(name)) for name in OUTPUT_TABLES}
        self.published = self._create_all(
            [_View(name, name, f"SELECT * FROM {scan}") for name, scan in scans.items()]
        )

    def _declared(self, store: FileStore) -> Iterator[_View]:
        for table, schema in DECLARED_TABLES.items():
            files, columns = store.files(table), ", ".join(
                map(quoted, [*AUDIT_COLUMNS, *schema])
            )
            sources = [
                _scan(paths)
                for paths in (
                    [files.start] if files.start else [],
                    files.loads.values(),
                )
                if paths
            ]
            if sources:
                yield _View(
                    table,
                    table,
                    " UNION ALL ".join(
                        f"SELECT {columns} FROM {source}" for source in sources
                    ),
                )

    def _undeclared(self, store: FileStore) -> Iterator[_View]:
        paths = list(store.undeclared.finished().values())
        for table, columns in infer_table_schemas(store.undeclared.read(paths)):
            safe_name = safe_folder_name(table)
            view_name = (
                f"delivered_{safe_name}"
                if safe_name == table
                else f"delivered__{safe_name.replace('-', '_')}"
            )
            column_list = ", ".join(
                map(quoted, [*AUDIT_COLUMNS, *resolve_column_names(columns).values()])
            )
            yield _View(
                table,
                view_name,
                _typed_records_sql(_scan(paths), table, columns),
                f"({column_list})",
            )

    def _create_all(self, views: list[_View]) -> dict[str, str]:
        def create_view(view: _View) -> tuple[str, str]:
            qualified_name = f"{self._namespace}.{view.name}"
            self._session.sql(
                f"CREATE OR REPLACE VIEW {qualified_name} {view.columns} AS {view.query}"
            )
            return view.table, qualified_name

        return dict(run_concurrently(self._session, create_view, views))


def describe_views(spark: SparkSession, names: Mapping[str, str]) -> DataFrame:
    """Return each view's columns, data types, row count and non-null counts, read only through the catalog."""

    def describe_view(table: str) -> DataFrame:
        df = spark.table(names[table])
        aliases = [f"column_{index}" for index in range(len(df.columns))]
        non_null_counts = ", ".join(f"count({alias})" for alias in aliases)
        column_info = [
            {"column_name": name, "data_type": data_type}
            for name, data_type in df.dtypes
        ]
        columns = F.posexplode(
            json_literal(
                column_info, "array<struct<column_name: string, data_type: string>>"
            )
        )
        return (
            df.toDF(*aliases)
            .selectExpr("count(*) AS row_count", f"array({non_null_counts}) AS filled")
            .select(
                "*",
                F.lit(table).alias("table_name"),
                F.lit(names[table]).alias("sql_name"),
                columns,
            )
            .selectExpr(
                "table_name",
                "col.*",
                "row_count",
                "filled[pos] AS filled_rows",
                "sql_name",
            )
        )

    return union_by_name(run_concurrently(spark, describe_view, names))


def _scan(paths: Collection[str]) -> str:
    """Build a SQL table reference over Parquet directories, which must share the same parent."""
    first, *others = paths
    return "parquet." + quoted(
        f"{dirname(first)}/{{{','.join(map(basename, paths))}}}" if others else first
    )


def _typed_records_sql(source: str, table: str, columns: Columns) -> str:
    casts = ", ".join(
        f"CAST(get(fields, array_position(header, {_hex_literal(name)}) - 1) AS {data_type}) AS value_{index}"
        for index, (name, data_type) in enumerate(columns.items())
    )
    from_clause = f"{source} LATERAL VIEW explode(records) record AS fields"
    return f"SELECT {', '.join(AUDIT_COLUMNS)}, {casts} FROM {from_clause} WHERE table_name = {_hex_literal(table)}"


def _hex_literal(value: str) -> str:
    """Encode a string as a SQL hex literal, since every session that reads the view re-parses its query."""
    return f"CAST(X'{value.encode().hex()}' AS string)"
