"""Register a store's tables in the Spark catalog for SQL access."""

from urllib.parse import unquote

from wardledger.sources.store import LOAD_ID, Snapshot

POINTER_VIEW = "published_folders"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def quoted_name(*parts: str) -> str:
    """Return a qualified SQL identifier with each part quoted in backticks."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_path(folder: str) -> str:
    """Join the folder's partition values with ``/``, skipping nulls to match ``concat_ws`` on its rows."""
    values = (unquote(segment.partition("=")[2]) for segment in folder.split("/"))
    return "/".join(value for value in values if value != _NULL_PARTITION)


def register_tables(snapshot: Snapshot, database: str) -> None:
    """Register each table in the snapshot as ``database.<table>``, creating the database if needed.

    ``<table>_loads`` is an external table over all published loads. ``<table>`` is a view of the partitions listed
    in a shared pointer view. The pointer is updated last, so all tables switch atomically and no data is copied.
    """
    sql = snapshot.spark.sql
    pointer = quoted_name(database, POINTER_VIEW)
    sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted_name(database)} LOCATION {_sql_literal(snapshot.location('_catalog'))}"
    )
    sql(f"CREATE VIEW IF NOT EXISTS {pointer} AS {_pointer_query([])}")
    map_args = []
    for table in snapshot.tables:
        schema = snapshot.schema(table)
        loads_table = quoted_name(database, f"{table}_loads")
        partition_columns = ", ".join(
            map(quoted_name, filter(None, [LOAD_ID, snapshot.partition_column(table)]))
        )
        sql(
            f"CREATE TABLE IF NOT EXISTS {loads_table} ({schema.toDDL()}, {LOAD_ID} STRING) USING parquet"
            f" PARTITIONED BY ({partition_columns}) LOCATION {_sql_literal(snapshot.location(table))}"
        )
        if folders := snapshot.folders(table):
            sql(
                f"ALTER TABLE {loads_table} ADD IF NOT EXISTS {' '.join(map(_partition_clause, folders))}"
            )
        sql(
            f"CREATE VIEW IF NOT EXISTS {quoted_name(database, table)}"
            f" AS SELECT {', '.join(map(quoted_name, schema.names))} FROM {loads_table}"
            f" WHERE array_contains((SELECT folders[{_sql_literal(table)}] FROM {pointer}), concat_ws('/', {partition_columns}))"
        )
        map_args += [
            _sql_literal(table),
            f"array({', '.join(_sql_literal(_partition_path(name)) for name in folders)})",
        ]
    sql(f"ALTER VIEW {pointer} AS {_pointer_query(map_args)}")


def _partition_clause(folder: str) -> str:
    partition_spec = (segment.split("=", 1) for segment in folder.split("/"))
    assignments = (
        f"{quoted_name(column)} = {_sql_literal(unquote(value))}"
        for column, value in partition_spec
    )
    return f"PARTITION ({', '.join(assignments)})"


def _pointer_query(map_args: list[str]) -> str:
    return f"SELECT CAST(map({', '.join(map_args)}) AS MAP<STRING, ARRAY<STRING>>) AS folders"
