"""Upsert incremental loads of daily sales, keeping one current row per center and day."""

from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import array_contains, coalesce, col, collect_list, lit
from pyspark.sql.types import StructType

from cratewise.functions.dates import start_of_day
from cratewise.operators.timeseries import filter_to_matching_days
from cratewise.plans import star
from cratewise.session import run_concurrently
from cratewise.sources.dataset import Dataset
from cratewise.sources.incremental import AppendTable
from cratewise.sources.schemas import LONG, SALES, SCHEMAS, struct_of
from cratewise.sources.warehouse import DEFAULT_NAMESPACE, Warehouse

_VERSIONS_SCHEMA = StructType(
    [*SCHEMAS[SALES], *struct_of(first_load=LONG, last_load=LONG, replaces=LONG)]
)
_CURRENT_REPORTS_SQL = """
    SELECT * EXCEPT (replaces) FROM {versions} AS report ANTI JOIN {versions} AS later
    ON later.replaces = report.row_id AND later.dc_id = report.dc_id AND later.sale_date = report.sale_date
"""


class SalesStore:
    """Merge-on-read store of the current report per center and day, with a quarantine for undated rows.

    Each load atomically appends only its new and updated reports, each with the ``row_id`` that it
    ``replaces``. A correction therefore writes one row regardless of its date, and the
    ``current_daily_sales`` view filters out the few superseded rows. The store resumes from the
    existing state in the namespace, and an interrupted or already applied load is safe to rerun.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._spark = warehouse.spark
        self.versions = AppendTable(
            warehouse, "daily_sales_versions", warehouse.location, _VERSIONS_SCHEMA
        )
        self.quarantine = AppendTable(
            warehouse, "undated_daily_sales", warehouse.location, SCHEMAS[SALES]
        )
        self._current = warehouse.view(
            "current_daily_sales",
            _CURRENT_REPORTS_SQL.format(versions=self.versions.name),
        )

    def read(self) -> DataFrame:
        """Return the current reports, with each key's ``first_load`` and each report's ``last_load``."""
        return self._spark.table(self._current)

    def merge(self, batch_df: DataFrame, load_no: int) -> None:
        """Upsert a batch: insert new keys and fully replace a report if the incoming ``row_id`` is higher."""
        if self.versions.is_new:
            # The initial load needs no lookup, and persisting the full history costs more than rescanning it.
            self._apply(batch_df, load_no, self.read().limit(0))
            return
        # Persist the batch so its dates, reports and undated rows all come from one source scan.
        cached_df = batch_df.select(*SCHEMAS[SALES].names).persist(
            StorageLevel.DISK_ONLY
        )
        try:
            self._apply(cached_df, load_no, self._current_on_days_of(cached_df))
        finally:
            cached_df.unpersist()

    def _apply(self, batch_df: DataFrame, load_no: int, current_df: DataFrame) -> None:
        """Append reports that are new or supersede those in ``current_df``, and quarantine new undated rows."""
        current_keys = current_df.select(
            *star.REPORT_KEY, col("row_id").alias("replaces"), "first_load"
        )
        candidates = star.get_latest_reports(batch_df).join(
            current_keys, list(star.REPORT_KEY), "left"
        )
        current_load = lit(load_no).cast("long")
        upserts = candidates.filter(
            col("replaces").isNull() | (col("row_id") > col("replaces"))
        ).withColumns(
            {
                "first_load": coalesce("first_load", current_load),
                "last_load": current_load,
            }
        )
        undated_df = batch_df.filter(col("sale_date").isNull()).join(
            self.quarantine.read(), "row_id", "left_anti"
        )
        run_concurrently(
            self._spark,
            # Sort by date to enable data skipping for later loads and readers.
            lambda: self.versions.append(upserts.sortWithinPartitions("sale_date")),
            lambda: self.quarantine.append(undated_df),
        )

    def _current_on_days_of(self, batch_df: DataFrame) -> DataFrame:
        """Return the current reports for the batch's dates.

        Unlike the view, this shares its shuffle with a subsequent join on the report key.
        """
        # Each key has at most one version per load, which bounds the window size.
        replaced_ids = collect_list("replaces").over(
            Window.partitionBy(*star.REPORT_KEY)
        )
        versions = filter_to_matching_days(self.versions.read(), batch_df, "sale_date")
        flagged_df = versions.withColumn(
            "is_replaced", array_contains(replaced_ids, col("row_id"))
        )
        return flagged_df.filter("is_replaced IS NOT TRUE").drop(
            "is_replaced", "replaces"
        )


def filter_by_load_date(
    df: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Return the rows loaded in ``[start_date, end_date)``; None leaves that side unbounded."""
    if start_date is not None:
        df = df.filter(col("loaded_at") >= start_of_day(start_date))
    if end_date is not None:
        df = df.filter(col("loaded_at") < start_of_day(end_date))
    return df


def merge_sales_load(
    spark: SparkSession,
    data_dir: str,
    *,
    load_no: int = 1,
    loaded_since: date | None = None,
    loaded_before: date | None = None,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Merge the sales loaded between two dates into the namespace's sales store."""
    store = SalesStore(Warehouse(spark, namespace))
    store.merge(
        filter_by_load_date(
            Dataset(spark, data_dir).sales, loaded_since, loaded_before
        ),
        load_no,
    )
    return store.read()
