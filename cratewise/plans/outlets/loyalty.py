"""ABC classification and weekly cohort retention of outlets."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    datediff,
    desc,
    explode,
    floor,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from cratewise.functions.dates import date_literal, week_start
from cratewise.functions.numbers import sum_money
from cratewise.operators.ordering import with_running_total
from cratewise.operators.timeseries import distinct_days
from cratewise.sources.dataset import Dataset
from cratewise.sources.schemas import AS_OF


def outlet_value_classes(
    spark: SparkSession, data_dir: str, *, a_share: float = 0.8, b_share: float = 0.95
) -> DataFrame:
    """Rank outlets by purchase value and assign A, B or C by the cumulative share of higher-ranked outlets."""
    paid_purchases = Dataset(spark, data_dir).purchases.filter(
        col("ticket_value_cop") > 0
    )
    outlet_values = paid_purchases.groupBy("pos_id").agg(
        sum_money("ticket_value_cop").alias("value_cop")
    )
    ranked = with_running_total(
        outlet_values, [desc("value_cop"), "pos_id"], "value_cop"
    )
    preceding_share = (col("running_total") - col("value_cop")) / col("grand_total")
    value_class = when(preceding_share < a_share, "A").when(
        preceding_share < b_share, "B"
    )
    return ranked.select(
        "pos_id",
        "value_cop",
        col("position").alias("value_rank"),
        (col("running_total") / col("grand_total")).alias("cumulative_share"),
        value_class.otherwise("C").alias("value_class"),
    )


def outlet_cohort_retention(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute weekly retention up to ``as_of``, grouping outlets into cohorts by first purchase week."""
    cutoff_date = date_literal(as_of)
    purchases = Dataset(spark, data_dir).purchases.filter(
        col("activity_date") <= cutoff_date
    )
    active_weeks = distinct_days(
        purchases.withColumn("week", week_start("activity_date")), ["pos_id"], "week"
    )
    cohort_activity = active_weeks.withColumnRenamed("first_day", "cohort_week")

    def weeks_since_cohort_start(monday: Column) -> Column:
        return floor(datediff(monday, "cohort_week") / 7)

    active_counts = cohort_activity.groupBy(
        "cohort_week", weeks_since_cohort_start(col("week")).alias("age")
    ).count()
    # The collected list stays small: a cohort has at most one count per calendar week.
    cohorts = active_counts.groupBy("cohort_week").agg(
        map_from_entries(collect_list(struct("age", "count"))).alias("by_age")
    )
    week_offsets = sequence(
        lit(0).cast("long"), weeks_since_cohort_start(week_start(cutoff_date))
    )
    counts_by_age = col("by_age")
    dense_counts = cohorts.withColumn("weeks_since", explode(week_offsets)).select(
        "cohort_week",
        "weeks_since",
        counts_by_age[0].alias("cohort_size"),
        coalesce(try_element_at(counts_by_age, "weeks_since"), lit(0)).alias(
            "active_outlets"
        ),
    )
    return dense_counts.withColumn(
        "retention", col("active_outlets") / col("cohort_size")
    )
