"""Jobs that measure promotion impact and cost, and audit the sellers' promotion flags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    grouping,
    lit,
    nullif,
    when,
)

from cratewise.functions.columns import literal
from cratewise.functions.dates import Period
from cratewise.functions.lookups import map_keys_with_extras
from cratewise.functions.numbers import growth, nan_to_null, sum_money, sum_or_zero
from cratewise.operators.joins import lookup_join
from cratewise.plans.promotions.matching import (
    CELL_KEY,
    cell_totals,
    match_promotions,
    aggregate_purchase_cells,
)
from cratewise.sources.dataset import Dataset
from cratewise.sources.folders import materialize
from cratewise.sources.generated import array_table
from cratewise.sources.schemas import ALL, PURCHASE_PERIOD


def promo_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum purchases, units and value per promotion. Overlapping promotions each get full credit."""
    data = Dataset(spark, data_dir)
    matches = match_promotions(
        aggregate_purchase_cells(data.purchases), data.promotions
    )
    totals = matches.groupBy("promo_id").agg(*cell_totals())
    return data.promotions.select("promo_id").join(totals, "promo_id", "left").fillna(0)


def promo_uplift(
    spark: SparkSession,
    data_dir: str,
    *,
    observed: Period = PURCHASE_PERIOD,
    baseline_days: int = 28
) -> DataFrame:
    """Compute the uplift in daily units over a pre-promotion baseline, and the cost per incremental unit.

    Only includes promotions whose baseline and active period both fall entirely within ``observed``.
    """
    data = Dataset(spark, data_dir)
    analysis_periods = data.promotions.withColumns(
        {
            "launch": col("start_date"),
            "days": datediff("end_date", "start_date") + 1,
            "start_date": date_sub("start_date", baseline_days),
        }
    ).filter(
        (col("days") > 0)
        & observed.contains("start_date")
        & observed.contains("end_date")
    )
    valid_purchases = data.purchases.filter(
        (col("units_purchased") > 0) & observed.contains("activity_date")
    )
    in_baseline = col("activity_date") < col("launch")
    unit_totals = (
        match_promotions(
            aggregate_purchase_cells(valid_purchases), analysis_periods, "launch"
        )
        .groupBy("promo_id")
        .agg(
            F.sum(when(in_baseline, col("units"))).alias("before"),
            F.sum(when(~in_baseline, col("units"))).alias("during"),
        )
    )

    baseline_daily_units = col("before") / baseline_days
    promo_daily_units = col("during") / col("days")
    incremental_units = (promo_daily_units - baseline_daily_units) * col("days")
    return (
        analysis_periods.join(unit_totals, "promo_id", "left")
        .fillna(0, ["before", "during"])
        .select(
            "promo_id",
            baseline_daily_units.alias("baseline_daily_units"),
            promo_daily_units.alias("promo_daily_units"),
            growth(promo_daily_units, baseline_daily_units).alias("uplift"),
            incremental_units.alias("extra_units"),
            when(
                incremental_units > 0, nan_to_null("budget_cop") / incremental_units
            ).alias("cost_per_extra_unit"),
        )
    )


def promo_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the sellers' promotion flag against actual promotion coverage for each center."""
    data = Dataset(spark, data_dir)
    purchases = data.purchases.filter(col("dc_id").isNotNull())
    matches = match_promotions(purchases.select(*CELL_KEY).distinct(), data.promotions)
    covered_cells = (
        matches.select(*CELL_KEY).distinct().withColumn("covered", lit(True))
    )
    with_coverage = lookup_join(
        purchases, covered_cells, CELL_KEY, "left", nulls_match=True
    )

    is_flagged = col("promo_applied").eqNullSafe(True)
    is_covered = col("covered").isNotNull()
    flagged_uncovered_value = when(is_flagged & ~is_covered, col("ticket_value_cop"))
    return (
        with_coverage.withColumn("unbacked", flagged_uncovered_value)
        .groupBy("dc_id")
        .agg(
            count_if(is_flagged & is_covered).alias("flagged_covered"),
            count_if(is_flagged & ~is_covered).alias("flagged_uncovered"),
            count_if(~is_flagged & is_covered).alias("unflagged_covered"),
            count_if(~is_flagged & ~is_covered).alias("unflagged_uncovered"),
            sum_money("unbacked").alias("unbacked_value_cop"),
        )
    )


def promo_budget_by_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each promotion's budget to centers in proportion to the matching units they supplied."""
    data = Dataset(spark, data_dir)
    budgeted_promotions = data.promotions.filter(nan_to_null("budget_cop").isNotNull())
    valid_purchases = data.purchases.filter(
        col("dc_id").isNotNull() & (col("units_purchased") > 0)
    )
    cells = valid_purchases.groupBy(*CELL_KEY).agg(
        F.sum("units_purchased").alias("units")
    )
    matches = materialize(match_promotions(cells, budgeted_promotions, "budget_cop"))
    unit_rates = matches.groupBy("promo_id").agg(
        (F.max("budget_cop") / F.sum("units")).alias("per_unit")
    )

    cell_rates = matches.select(*CELL_KEY, "promo_id").join(unit_rates, "promo_id")
    purchases_with_rates = lookup_join(
        valid_purchases, cell_rates, CELL_KEY, nulls_match=True
    )
    return purchases_with_rates.groupBy("dc_id").agg(
        count_distinct("promo_id").alias("promotions"),
        F.sum(col("units_purchased") * col("per_unit")).alias("allocated_cop"),
    )


def promo_target_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases and sum units for each possible target region: every configured region and ``ALL``."""
    data = Dataset(spark, data_dir)
    prefixes = literal(data.config.by_region("prefix"), "map<string,string>")
    targets = array_table(spark, "target_region", map_keys_with_extras(prefixes, ALL))
    purchase_region = nullif(col("region"), lit(ALL))
    reach = data.purchases.rollup("region").agg(
        when(grouping("region") == 1, ALL)
        .otherwise(purchase_region)
        .alias("target_region"),
        count("*").alias("purchases"),
        sum_or_zero("units_purchased").alias("units"),
    )
    return targets.join(reach.drop("region"), "target_region", "left").fillna(0)
