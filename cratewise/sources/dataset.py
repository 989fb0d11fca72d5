"""Access to the input tables in a data directory."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cratewise.sources import schemas
from cratewise.sources.configuration import Configuration
from cratewise.sources.warehouse import Warehouse

_NAMESPACE_PREFIX = "namespace:"


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


class Dataset:
    """Reader for a directory that stores each table as a ``<name>.parquet`` file or subdirectory.

    Pass ``namespace:<name>`` instead of a directory to read tables from that catalog namespace.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        namespace = self.folder.removeprefix(_NAMESPACE_PREFIX)
        self._warehouse = (
            Warehouse(spark, namespace) if namespace != self.folder else None
        )

    def path(self, name: str) -> str:
        """Return the table's storage path."""
        return (
            self._warehouse.folder_of(name)
            if self._warehouse
            else f"{self.folder}/{name}.parquet"
        )

    def table(self, name: str) -> DataFrame:
        """Read the declared columns that exist in a table, cast to their declared types.

        Missing columns are omitted, so a job that needs one fails instead of silently reading nulls.
        """
        stored_df = (
            self._warehouse.read(name)
            if self._warehouse
            else self.spark.read.parquet(self.path(name))
        )
        stored_columns = set(stored_df.columns)
        return stored_df.to(
            StructType(
                [
                    field
                    for field in schemas.SCHEMAS[name]
                    if field.name in stored_columns
                ]
            )
        )

    def verified_table(self, name: str) -> DataFrame:
        """Validate a table against its declared schema and read it, with any extra columns last."""
        stored_df = self.spark.read.option("mergeSchema", True).parquet(self.path(name))
        stored_types = dict(stored_df.dtypes)
        expected_schema = schemas.SCHEMAS[name]
        mismatches = [
            f"{field.name} is {stored_types.get(field.name, 'missing')}, expected {field.dataType.simpleString()}"
            for field in expected_schema
            if stored_types.get(field.name) != field.dataType.simpleString()
        ]
        if mismatches:
            raise SchemaMismatch(f"{name}: " + "; ".join(mismatches))
        extra_fields = [
            field
            for field in stored_df.schema
            if field.name not in expected_schema.names
        ]
        return self.spark.read.schema(
            StructType([*expected_schema, *extra_fields])
        ).parquet(self.path(name))

    @cached_property
    def config(self) -> Configuration:
        """The configured regions, brands and labels."""
        return Configuration(self.table)

    @cached_property
    def centers(self) -> DataFrame:
        """The distribution centers. ``dc_id``, the join key used by the fact tables, is not unique."""
        return self.table(schemas.CENTERS)

    @cached_property
    def sales(self) -> DataFrame:
        """Daily sales reports per center, including duplicates and corrections."""
        return self.table(schemas.SALES)

    @cached_property
    def purchases(self) -> DataFrame:
        """Purchases by outlets (points of sale), including resent records."""
        return self.table(schemas.PURCHASES)

    @cached_property
    def promotions(self) -> DataFrame:
        """The trade promotions."""
        return self.table(schemas.PROMOTIONS)

    @cached_property
    def documents(self) -> DataFrame:
        """The course documents, with one JSON body per row."""
        return self.table(schemas.DOCUMENTS)

    @cached_property
    def toggles(self) -> DataFrame:
        """Toggle events from learners marking course steps complete or incomplete."""
        return self.table(schemas.TOGGLES)

    @cached_property
    def photos(self) -> DataFrame:
        """Photos of outlet fridges and racks, including resent and unreadable images."""
        return self.table(schemas.PHOTOS)

    @cached_property
    def slot_labels(self) -> DataFrame:
        """Manual annotations of the shelf slots in photos. A slot may have multiple labels."""
        return self.table(schemas.SLOT_LABELS)
