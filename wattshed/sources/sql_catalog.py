"""Register a store's namespaces and tables in the Spark catalog so they can be queried with SQL."""

import hashlib
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from urllib.parse import quote, unquote

from pyspark.sql import Row, SparkSession

from wattshed.sources.definitions import TableDefinition
from wattshed.sources.folders import Folder, create_scratch_folder
from wattshed.sources.inputs import INPUT_SCHEMAS


class SqlCatalog:
    """Registers each namespace of the store at ``root`` as a database named ``prefix`` + namespace.

    The default prefix is derived from the store's location, so that several stores can share a catalog.
    """

    def __init__(self, root: Folder, prefix: str | None = None):
        self._spark, self._root = root.spark, root
        self._prefix = (
            f"wattshed_{hashlib.sha256(root.uri().encode()).hexdigest()[:12]}_"
            if prefix is None
            else prefix
        )

    def create_namespace(self, namespace: str) -> str:
        """Create a namespace if it does not exist, and return its SQL identifier."""
        database = f"`{self._prefix}{namespace}`"
        folder = self._root / namespace
        folder.create()
        self._spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quote_sql_string(folder.uri())}"
        )
        return database

    def create_table(self, table: TableDefinition) -> str:
        """Create a table if it does not exist, and return its qualified SQL name.

        Existing data is preserved. The name is recorded in the store so that later writes refresh the catalog entry.
        """
        namespace, short_name = table.name.split(".")
        qualified_name = f"{self.create_namespace(namespace)}.`{short_name}`"
        folder = self._root / namespace / short_name
        folder.create()
        partition_clause = (
            f"PARTITIONED BY ({', '.join(table.partition_names)})"
            if table.partition_names
            else ""
        )
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified_name} ({table.stored_columns}) USING parquet {partition_clause} "
            f"LOCATION {_quote_sql_string(folder.uri())}"
        )
        _catalog_names_dir(self._root, table).mark(quote(qualified_name, safe=""))
        refresh_catalogs(self._root, table)
        return qualified_name

    def empty_partitions(
        self, table: TableDefinition, partitions: Sequence[Row]
    ) -> None:
        """Truncate the given partitions by overwriting them with an empty result."""
        qualified_name = self.create_table(table)
        null_columns = ", ".join(
            f"CAST(NULL AS {column.dataType.simpleString()})" for column in table.schema
        )
        for partition in partitions:
            partition_spec = ", ".join(
                f"{key} = {_quote_sql_string(str(value))}"
                for key, value in partition.asDict().items()
            )
            self._spark.sql(
                f"INSERT OVERWRITE {qualified_name} PARTITION ({partition_spec}) SELECT {null_columns} WHERE false"
            )


@contextmanager
def inputs_as_tables(
    spark: SparkSession, data_dir: str, names: Sequence[str], namespace: str
) -> Iterator[None]:
    """Register inputs as external tables for the duration of the context. Existing catalog entries are unchanged."""
    with ExitStack() as cleanup:
        if not spark.catalog.databaseExists(namespace):
            spark.sql(
                f"CREATE DATABASE {namespace} LOCATION {_quote_sql_string(create_scratch_folder(spark, namespace).uri())}"
            )
            cleanup.callback(spark.sql, f"DROP DATABASE {namespace}")
        for name in names:
            qualified_name, folder = f"{namespace}.{name}", Folder(
                spark, f"{data_dir}/{name}.parquet"
            )
            if folder.exists() and not spark.catalog.tableExists(qualified_name):
                # A table with a location is external, so dropping it does not delete the files.
                source_clause = (
                    f"USING parquet LOCATION {_quote_sql_string(folder.uri())}"
                )
                spark.sql(
                    f"CREATE TABLE {qualified_name} ({INPUT_SCHEMAS[name]}) {source_clause}"
                )
                cleanup.callback(spark.sql, f"DROP TABLE {qualified_name}")
        yield


def refresh_catalogs(root: Folder, table: TableDefinition) -> None:
    """Refresh the table's partition and file metadata in the session catalog, if it is registered there."""
    catalog = root.spark.catalog
    for qualified_name in (
        unquote(marker.name) for marker in _catalog_names_dir(root, table).children()
    ):
        if catalog.tableExists(qualified_name):
            if table.partition_names:
                catalog.recoverPartitions(qualified_name)
            catalog.refreshTable(qualified_name)


def _catalog_names_dir(root: Folder, table: TableDefinition) -> Folder:
    return root / "sql_names" / table.name


def _quote_sql_string(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
