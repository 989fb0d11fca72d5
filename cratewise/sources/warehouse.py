"""Read and write tables in a namespace of the session catalog."""

import re
from collections.abc import Callable, Mapping
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from cratewise.functions.columns import quote_identifier
from cratewise.session import run_concurrently
from cratewise.sources.folders import SharedPath, safeguarded, get_shared_folder

DEFAULT_NAMESPACE = "cratewise"

# Matches the files and subdirectories that Spark writers create in a table directory.
_TABLE_FILE_PATTERN = re.compile(
    r"part-.*|_SUCCESS|_temporary|\.spark-staging-.*|\w+=.*"
)


class RowCountMismatch(RuntimeError):
    """Raised when the number of rows written differs from the number of input rows."""


class Warehouse:
    """A catalog namespace (``schema`` or ``catalog.schema``), created if it does not exist.

    A new namespace is created at ``location`` if given, otherwise in the configured warehouse
    directory. Spark's default warehouse is local to one machine, so shared storage is used instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str = DEFAULT_NAMESPACE,
        location: str | None = None,
    ) -> None:
        self.spark = spark
        self.namespace = ".".join(
            quote_identifier(part) for part in namespace.split(".")
        )
        location = location or _default_location(spark, namespace)
        location_clause = f"LOCATION {sql_string_literal(location)}" if location else ""
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.namespace} {location_clause}")
        self.location = unquote(
            spark.catalog.getDatabase(self.namespace).locationUri
        ).rstrip("/")

    def qualified(self, name: str) -> str:
        """Return the qualified table name, quoted for use in SQL."""
        return f"{self.namespace}.{quote_identifier(name)}"

    def folder_of(self, name: str) -> str:
        """Return the table's location from the catalog, or its default path if it is not registered."""
        if not self._is_listed(name):
            return self._own_folder(name)
        details = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.qualified(name)}"
        ).collect()
        return {row.col_name: row.data_type for row in details}["Location"]

    def holds(self, name: str) -> bool:
        """Return whether the table is registered in the catalog or fully written at its default path."""
        return (
            self._is_listed(name)
            or SharedPath(self.spark, f"{self._own_folder(name)}/_SUCCESS").exists()
        )

    def read(self, name: str) -> DataFrame:
        """Read a table by name.

        Without a metastore, catalog entries do not persist across sessions, so a fully written
        table is re-registered from its files.
        """
        if not self._is_listed(name):
            if not self.holds(name):
                raise FileNotFoundError(
                    f"no job has stored {self.qualified(name)} in {self.location}"
                )
            self.spark.catalog.createTable(
                self.qualified(name), self._own_folder(name), "parquet"
            )
            if any(
                column.isPartition
                for column in self.spark.catalog.listColumns(self.qualified(name))
            ):
                self.spark.catalog.recoverPartitions(self.qualified(name))
        return self.spark.table(self.qualified(name))

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df``, regardless of who created it, and return the table.

        If the table exists, ``df`` is staged first, so it can read from the target table and a
        failure to compute it loses no data. If the final copy fails, the table is incomplete until
        a rerun; the staged files are then kept and their path is included in the error.
        """
        if not self.holds(name):
            return self._overwrite(name, df)
        return self.replace_from(df, {name: lambda staged_df: staged_df})[name]

    def replace_from(
        self,
        df: DataFrame,
        transforms: Mapping[str, Callable[[DataFrame], DataFrame]],
        split_by: str | None = None,
    ) -> dict[str, DataFrame]:
        """Stage ``df`` once, then overwrite each table in ``transforms`` with its transform's output.

        Transforms that filter on the boolean column ``split_by`` benefit from partition pruning.
        """
        with safeguarded(self.spark, df, split_by) as staged_df:
            writes = (
                partial(self._overwrite, name, transform(staged_df))
                for name, transform in transforms.items()
            )
            return dict(zip(transforms, run_concurrently(self.spark, *writes)))

    def expose(self, name: str, ddl: str) -> None:
        """Register an external table, defined by ``ddl``, over files that a job manages itself.

        Replaces an existing external table of the same name, but never a managed table.
        """
        if self._is_managed(name):
            raise FileExistsError(
                f"{self.qualified(name)} is a managed table of another program"
            )
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
        self.spark.sql(f"CREATE TABLE {self.qualified(name)} {ddl}")

    def view(self, name: str, query: str) -> str:
        """Create or replace a view and return its qualified name."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")
        return self.qualified(name)

    def _overwrite(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table. Replacing unmanaged files requires an explicit ``path`` option."""
        table_dir = self._own_folder(name)
        writer = df.write.format("parquet").mode("overwrite")
        entries = SharedPath(self.spark, table_dir).children()
        if entries and not self._is_managed(name):
            if not all(map(_TABLE_FILE_PATTERN.fullmatch, entries)):
                raise FileExistsError(
                    f"{table_dir} holds something other than the table {self.qualified(name)}"
                )
            writer.option("path", table_dir)
        writer.saveAsTable(self.qualified(name))
        return self.spark.table(self.qualified(name))

    def _own_folder(self, name: str) -> str:
        return f"{self.location}/{name.lower()}"

    def _is_listed(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def _is_managed(self, name: str) -> bool:
        return (
            self._is_listed(name)
            and self.spark.catalog.getTable(self.qualified(name)).tableType == "MANAGED"
        )


def read_table(spark: SparkSession, qualified_name: str) -> DataFrame:
    """Read a table by its qualified name. Unqualified names resolve to the default namespace."""
    namespace, _, name = qualified_name.rpartition(".")
    return Warehouse(spark, namespace or DEFAULT_NAMESPACE).read(name)


def sql_string_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _default_location(spark: SparkSession, namespace: str) -> str | None:
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if warehouse_dir.startswith("file:") and warehouse_dir.endswith("/spark-warehouse"):
        return f"{get_shared_folder(spark)}/tables/{namespace.rpartition('.')[2]}"
    return None
