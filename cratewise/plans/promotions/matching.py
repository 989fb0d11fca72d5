"""Matching of purchases to promotions.

A purchase matches a promotion if its date is within the promotion's period (inclusive) and its
region, channel and brand equal the promotion's targets. ``ALL`` is a wildcard that matches any
value, including null. Null targets, null dates and inverted periods never match.

A direct non-equi join would compare every purchase with every promotion. Instead, purchases are
pre-aggregated into cells, one per date, region, channel and brand. Each cell is exploded into its
matching target combinations (at most eight), which are then equi-joined to the promotions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, when

from cratewise.functions.numbers import sum_money, sum_or_zero
from cratewise.operators.joins import lookup_join
from cratewise.sources.schemas import ALL

CELL_KEY = ("activity_date", "region", "channel", "brand")

_TARGET_COLUMNS = {
    "region": "target_region",
    "channel": "target_channel",
    "brand": "target_brand",
}


def match_promotions(
    cells: DataFrame, promotions: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return one row per cell and matching promotion, adding the promotion's ``promo_id`` and ``extra_cols``."""
    promo_targets = promotions.withColumnRenamed("region", "target_region").select(
        "promo_id", "start_date", "end_date", *_TARGET_COLUMNS.values(), *extra_cols
    )
    keyed_cells = cells.filter(col("activity_date").isNotNull())
    for cell_col, target_col in _TARGET_COLUMNS.items():
        target_values = when(col(cell_col) != ALL, array(cell_col, lit(ALL)))
        keyed_cells = keyed_cells.withColumn(
            target_col, explode(target_values.otherwise(lit([ALL])))
        )
    candidates = lookup_join(
        keyed_cells, promo_targets, list(_TARGET_COLUMNS.values()), spread_by=CELL_KEY
    )
    matches = candidates.filter(
        col("activity_date").between(col("start_date"), col("end_date"))
    )
    return matches.select(*cells.columns, "promo_id", *extra_cols)


def aggregate_purchase_cells(purchases: DataFrame) -> DataFrame:
    """Compute the ``purchases`` count and the ``units`` and ``value_cop`` totals for each cell."""
    return purchases.groupBy(*CELL_KEY).agg(
        count("*").alias("purchases"),
        sum_or_zero("units_purchased").alias("units"),
        sum_money("ticket_value_cop").alias("value_cop"),
    )


def cell_totals() -> list[Column]:
    """Return aggregate expressions that sum the measures from ``aggregate_purchase_cells``."""
    return [
        F.sum("purchases").alias("purchases"),
        F.sum("units").alias("units"),
        sum_money("value_cop").alias("value_cop"),
    ]
