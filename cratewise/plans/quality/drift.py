"""Detection of distribution drift in purchase columns, which row-level rules cannot catch."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    lit,
    log,
    map_from_entries,
    size,
    struct,
    trunc,
    when,
)

from cratewise.functions.dates import date_literal
from cratewise.operators.joins import lookup_join
from cratewise.operators.ordering import with_running_total
from cratewise.sources.dataset import Dataset
from cratewise.sources.folders import materialize

_CATEGORICAL_COLUMNS = ("channel", "brand", "category", "promo_applied")
_NUMERIC_COLUMNS = ("units_purchased", "ticket_value_cop", "sku_count")
_MIN_SHARE = 0.0001


def dq_distribution_drift(
    spark: SparkSession, data_dir: str, *, baseline_before: date = date(2025, 12, 1)
) -> DataFrame:
    """Compute the population stability index (PSI) per region, week and column against a baseline.

    The baseline is the region's purchases before ``baseline_before``. Categorical columns get one
    bin per value, numeric columns are binned by the baseline's exact deciles, and nulls get their
    own bin. A PSI of 0 means no drift; above 0.25 is commonly considered significant drift.
    """
    data = Dataset(spark, data_dir)
    activity_date = col("activity_date")
    purchases = data.purchases.filter(
        col("region").isin(data.config.region_names) & activity_date.isNotNull()
    )
    in_baseline = activity_date < date_literal(baseline_before)

    def decile_bin(name: str) -> Column:
        bin_edges = coalesce(col("cuts")[name], array())
        return when(
            col(name).isNotNull(),
            size(F.filter(bin_edges, lambda edge: edge < col(name))),
        )

    bins = {name: col(name) for name in _CATEGORICAL_COLUMNS} | {
        name: decile_bin(name) for name in _NUMERIC_COLUMNS
    }
    binned = lookup_join(
        purchases, _compute_deciles(purchases.filter(in_baseline)), ["region"], "left"
    ).select(
        "region",
        when(~in_baseline, trunc(activity_date, "week")).alias("week_start"),
        *(value.cast("string").alias(name) for name, value in bins.items()),
    )
    unpivoted = binned.unpivot(
        ["region", "week_start"], list(bins), "column_name", "bin"
    )
    counts = materialize(
        unpivoted.groupBy("region", "week_start", "column_name", "bin").count()
    )

    week = col("week_start")
    single_column_counts = counts.filter(col("column_name") == _CATEGORICAL_COLUMNS[0])
    sample_sizes = single_column_counts.groupBy("region", week).agg(
        F.sum("count").alias("purchases")
    )
    baseline_rows = F.max(when(week.isNull(), col("purchases"))).over(
        Window.partitionBy("region")
    )
    weekly_sizes = materialize(
        sample_sizes.withColumn("baseline_rows", baseline_rows).dropna()
    )
    current = counts.join(weekly_sizes, ["region", "week_start"]).withColumn(
        "now", col("count") / col("purchases")
    )
    expected = (
        counts.filter(week.isNull()).drop("week_start").join(weekly_sizes, "region")
    )
    shares = (
        current.unionByName(
            expected.withColumn("then", col("count") / col("baseline_rows")), True
        )
        .groupBy("region", "week_start", "column_name", "purchases", "bin")
        .agg(
            *(
                greatest(F.max(name), lit(_MIN_SHARE)).alias(name)
                for name in ("now", "then")
            )
        )
    )
    psi = F.sum((col("now") - col("then")) * log(col("now") / col("then")))
    return shares.groupBy("region", "week_start", "column_name", "purchases").agg(
        psi.alias("stability_index")
    )


def _compute_deciles(baseline: DataFrame) -> DataFrame:
    """Compute ``cuts`` per region: a map from each numeric column to its nine exact decile boundaries."""
    keys = ["region", "column_name"]
    values = baseline.unpivot(
        "region", list(_NUMERIC_COLUMNS), "column_name", "value"
    ).dropna()
    ranked = with_running_total(
        values.groupBy(*keys, "value").count(), [*keys, "value"], "count"
    )
    preceding_count = col("running_total") - col("count")
    rank_ranges = ranked.groupBy(keys).agg(
        F.min(preceding_count).alias("start"), F.sum("count").alias("size")
    )
    decile_ranks = expr("transform(sequence(1, 9), k -> start + (size * k + 9) DIV 10)")
    matched_ranks = F.filter(
        decile_ranks,
        lambda rank: (rank > preceding_count) & (rank <= col("running_total")),
    )
    edges = lookup_join(ranked, rank_ranges, keys, spread_by=["position"]).select(
        *keys, "value", explode(matched_ranks)
    )
    edge_arrays = edges.groupBy(keys).agg(collect_list("value").alias("cuts"))
    edges_by_column = map_from_entries(collect_list(struct("column_name", "cuts")))
    return edge_arrays.groupBy("region").agg(edges_by_column.alias("cuts"))
