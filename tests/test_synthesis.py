"""Tests for the business rules, distributions and reproducibility of synthetic tables and columns."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from cratewise.functions.dates import Period
from cratewise.plans.kpis.regional import build_daily_rollup
from cratewise.plans.synthesis import drawn_columns, single_tables
from cratewise.sources.folders import materialize
from cratewise.sources.schemas import SALES_PERIOD
from tests.awkward_tables import make_edge_case_tables, with_row_ids
from tests.distributions import (
    assert_equally_likely,
    assert_independent,
    assert_mean,
    assert_normal,
    assert_share,
    assert_shares,
    assert_uniform,
    assert_uniform_integer,
    days_after,
)
from tests.support import (
    MANY_PARTITIONS,
    NO_BROADCASTS,
    assert_same_rows,
    settings,
    collect_sorted_tuples,
)

WEEKDAY_FACTORS = np.array([1.05, 1.02, 1.00, 1.03, 1.12, 1.18, 0.80])
MONTH_FACTORS = np.array(
    [1.15, 1.10, 1.08, 0.98, 0.95, 0.92, 0.94, 0.96, 0.97, 1.00, 1.05, 1.28]
)
DISCOUNT_TYPES = {
    "percentage": 0.45,
    "fixed_amount": 0.2,
    "bonus_units": 0.2,
    "rebate": 0.15,
}
DISCOUNT_VALUES = {
    "percentage": [10, 15, 20, 25, 30, 50],
    "fixed_amount": [500, 1000, 2000, 5000, 10000],
    "bonus_units": [6, 12, 24, 48],
    "rebate": [2, 3, 5, 8],
}


@pytest.fixture(scope="module")
def last_regions(sample):
    """Return the region from each center's latest row, excluding centers whose region is always null."""
    centers = sample.centers.toPandas().sort_values("row_id")
    region_by_center = (
        centers.drop_duplicates("dc_id", keep="last").set_index("dc_id").region
    )
    return region_by_center[centers.dropna(subset="region").dc_id.unique()]


def assert_seasonal_orders(sales, base_orders):
    sale_dates = pd.to_datetime(sales.sale_date).dt
    growth = 1 + 0.05 * days_after(sales.sale_date, "2024-01-01") / 365
    expected = (
        base_orders
        * WEEKDAY_FACTORS[sale_dates.weekday]
        * MONTH_FACTORS[sale_dates.month - 1]
        * growth
    )
    noise = (sales.orders_delivered + 0.5) / expected
    assert_normal(noise, 1, 0.1, slack=1e-4)
    for date_part in (sale_dates.weekday, sale_dates.month, sale_dates.year):
        for _, group in noise.groupby(date_part):
            assert_mean(group, 1, 0.1)


def assert_discounts(discounts):
    assert_shares(discounts.discount_type, DISCOUNT_TYPES)
    for discount_type, values in DISCOUNT_VALUES.items():
        assert_equally_likely(
            discounts.discount_value[discounts.discount_type == discount_type], values
        )


def assert_uniform_in_boxes(centers, config):
    for column, axis in (("latitude", "lat"), ("longitude", "lon")):
        low, high = (
            centers.region.map(config.by_region(f"{axis}_{bound}"))
            for bound in ("min", "max")
        )
        assert_uniform((centers[column] - low) / (high - low), 0, 1)
        assert centers[column].equals(centers[column].round(6))


def test_synth_distribution_centers(spark, sample_dir, sample):
    centers_df = single_tables.synth_distribution_centers(spark, sample_dir, scale=500)
    centers = centers_df.toPandas().sort_values("row_id")
    planned_centers = [
        (row, index)
        for row in sample.config.regions
        for index in range(500 * row.planned_dcs)
    ]
    expected = [
        (
            n,
            f"DC-{row.prefix}-{n:04d}",
            f"{row.prefix}{n:03d}",
            row.region,
            *row.places[i % len(row.places)],
        )
        for n, (row, i) in enumerate(planned_centers, start=1)
    ]
    actual = centers[["row_id", "dc_id", "dc_code", "region", "department", "city"]]
    assert list(actual.itertuples(index=False, name=None)) == expected
    assert centers.dc_name.equals("CD " + centers.city) and centers.notna().all(
        axis=None
    )
    assert_shares(centers.dc_type, sample.config.label_weights("dc_type"))
    assert_uniform_integer(days_after(centers.opened_date, "1995-01-01"), 0, 10_219)
    assert_uniform_in_boxes(centers, sample.config)
    assert_share(centers.is_24h, 0.45)
    assert_shares(
        centers.dock_count,
        {4: 0.15, 6: 0.25, 8: 0.25, 12: 0.15, 18: 0.1, 30: 0.07, 48: 0.03},
    )
    assert_uniform(centers.monthly_capacity_units / centers.dock_count, 80_000, 220_000)


def test_synth_daily_sales(spark, sample_dir, sample, last_regions):
    sales = single_tables.synth_daily_sales(spark, sample_dir).toPandas()
    days_per_center = sales.groupby("dc_id").sale_date.nunique().to_dict()
    assert days_per_center == dict.fromkeys(last_regions.index, 834)
    assert len(sales) == 834 * len(last_regions) and sales.notna().all(axis=None)
    base_orders = (
        sales.dc_id.map(last_regions)
        .map(sample.config.by_region("base_orders"))
        .fillna(120)
    )
    assert_seasonal_orders(sales, base_orders)

    month_factor = MONTH_FACTORS[pd.to_datetime(sales.sale_date).dt.month - 1]
    price = sales.revenue_cop / sales.units_sold / month_factor
    draws = pd.DataFrame(
        {
            "price": price / price.groupby(sales.dc_id).transform("mean"),
            "size": sales.units_sold / sales.orders_delivered,
            "cancelled": (sales.orders_cancelled + 0.5) / sales.orders_delivered,
            "discount": sales.discount_cop / sales.revenue_cop,
            "cost": sales.cogs_cop / sales.revenue_cop,
            "returned": (sales.returns_units + 0.5) / sales.units_sold,
            "filled": sales.fill_rate_pct,
        }
    )
    assert_uniform(price.groupby(sales.dc_id).mean(), 1800, 2600, slack=30)
    assert_normal(draws.price, 1, 0.08, slack=1e-4)
    assert_uniform_integer(draws["size"], 60, 139)
    assert_mean(draws.cancelled, 0.03, 0.018, slack=3e-4)
    assert_uniform(draws.discount, 0.02, 0.12, slack=1e-6)
    assert_uniform(draws.cost, 0.55, 0.7, slack=1e-6)
    assert_uniform(draws.returned, 0, 0.02, slack=3e-4)
    assert_normal(draws.filled, 0.94, 0.04, clip=(0.7, 1))
    assert_independent(draws)
    assert (sales.filter(like="_cop") % 1 == 0).all(axis=None)
    assert draws.filled.equals(draws.filled.round(3))


def test_center_share_selects_centers_in_order_of_first_non_null_region(
    spark, data_folder
):
    rows = [
        ("D", None),
        ("C", "North"),
        ("E", None),
        ("A", "Súr"),
        ("C", "Súr"),
        ("D", "Súr"),
    ]
    centers = with_row_ids({"dc_id": dc_id, "region": region} for dc_id, region in rows)
    day = date(2030, 5, 6)
    sales_df = single_tables.synth_daily_sales(
        spark,
        data_folder(dim_distribution_centers=centers),
        period=Period(day, day),
        center_share=0.7,
    )
    assert collect_sorted_tuples(sales_df.select("dc_id", "sale_date")) == [
        ("A", day),
        ("C", day),
    ]


def test_synth_pos_activity(spark, sample_dir, sample, last_regions):
    purchases = single_tables.synth_pos_activity(spark, sample_dir).toPandas()
    config = sample.config
    assert sorted(purchases.row_id) == list(range(1, sample.purchases.count() + 1))
    assert purchases.notna().all(axis=None)
    assert_equally_likely(purchases.dc_id, last_regions.index)
    regions = last_regions.where(
        last_regions.isin(config.region_names), config.default_region
    )
    assert purchases.region.equals(purchases.dc_id.map(regions))
    assert purchases.pos_id.str[:-7].equals(
        "POS-" + purchases.region.map(config.by_region("prefix")) + "-"
    )
    assert_shares(purchases.channel, config.label_weights("channel"))
    assert_shares(purchases.brand, config.brand_weights)

    draws = purchases[["units_purchased", "sku_count", "promo_applied"]].assign(
        outlet=purchases.pos_id.str[-7:].astype(int),
        day=days_after(purchases.activity_date, "2025-10-01"),
        price=purchases.ticket_value_cop / purchases.units_purchased,
        consistent=purchases.category == purchases.brand.map(config.brand_categories),
    )
    assert_uniform_integer(draws.outlet, 1, 7_999)
    assert_uniform_integer(draws.day, 0, 194)
    assert_uniform_integer(draws.units_purchased, 6, 239)
    assert_uniform_integer(draws.sku_count, 1, 11)
    assert_uniform(draws.price, 1800, 3200)
    assert_share(draws.promo_applied, 0.28)
    assert_share(draws.consistent, 0.9 + 0.1 / len(config.labels("category")))
    assert_independent(draws)


def test_synth_trade_promos(spark, sample_dir, sample):
    promos = single_tables.synth_trade_promos(spark, sample_dir, scale=200).toPandas()
    for year, count, max_start_offset in (
        (2024, 12_000, 329),
        (2025, 12_000, 329),
        (2026, 6_000, 99),
    ):
        year_promos = promos[promos.promo_id.str.startswith(f"PROMO-{year}")]
        assert sorted(year_promos.promo_id) == sorted(
            f"PROMO-{year}-{n + 1:03d}" for n in range(count)
        )
        assert_uniform_integer(
            days_after(year_promos.start_date, f"{year}-01-01"), 0, max_start_offset
        )
    assert_uniform_integer(days_after(promos.end_date, promos.start_date), 5, 39)
    assert_equally_likely(promos.promo_name, sample.config.labels("promo_name"))
    assert_equally_likely(promos.brand, sample.config.brand_names)
    assert_share(promos.region == "ALL", 0.34)
    assert_equally_likely(
        promos.region[promos.region != "ALL"], sample.config.region_names
    )
    channel_shares = {
        name: 0.65 * weight
        for name, weight in sample.config.label_weights("channel").items()
    }
    assert_shares(promos.target_channel, {**channel_shares, "ALL": 0.35})
    assert_shares(
        promos.target_brand.mask(promos.target_brand == promos.brand, "own"),
        {"own": 0.8, "ALL": 0.2},
    )
    assert_discounts(promos)
    assert_uniform_integer(promos.units_moved, 5_000, 799_999)
    assert_share(promos.budget_cop.notna(), 0.8)
    assert_uniform_integer(promos.budget_cop.dropna(), 20_000_000, 900_000_000)


def test_synth_daily_kpis(spark, sample_dir, sample):
    sort_keys = ["region", "kpi_date"]
    kpis = (
        single_tables.synth_daily_kpis(spark, sample_dir).orderBy(sort_keys).toPandas()
    )
    rollup_df = build_daily_rollup(
        sample.sales, sample.centers, sample.config.region_names, SALES_PERIOD
    )
    expected = rollup_df.orderBy(sort_keys).toPandas()
    assert kpis.is_imputed.equals(expected.is_imputed) and kpis.total_dcs.equals(
        expected.total_dcs
    )
    assert kpis.loc[~kpis.is_imputed, expected.columns].equals(
        expected[~expected.is_imputed]
    )

    imputed = kpis[kpis.is_imputed]
    assert_uniform_integer(imputed.total_orders, 200, 899)
    assert_uniform(imputed.total_units / imputed.total_orders, 60, 140)
    assert_uniform(imputed.total_revenue_cop / imputed.total_units, 1800, 2600)
    assert imputed.avg_ticket_cop.equals(
        (imputed.total_revenue_cop / imputed.total_orders).round()
    )
    assert_normal(kpis.fill_rate_pct, 0.94, 0.04, clip=(0.7, 1))
    assert_normal(kpis.osa_pct, 0.92, 0.05, clip=(0.65, 1))
    assert_uniform_integer(kpis.active_pos, 3_000, 44_999)
    assert_uniform_integer(kpis.new_pos, 20, 499)
    assert kpis.yoy_revenue_growth.isna().equals(kpis.kpi_date < date(2025, 1, 1))
    assert_normal(kpis.yoy_revenue_growth.dropna(), 0.05, 0.06)
    assert_independent(
        kpis[
            ["fill_rate_pct", "osa_pct", "active_pos", "new_pos", "yoy_revenue_growth"]
        ]
    )


@pytest.mark.parametrize(
    "job",
    [
        single_tables.synth_distribution_centers,
        single_tables.synth_daily_sales,
        single_tables.synth_pos_activity,
        single_tables.synth_trade_promos,
        single_tables.synth_daily_kpis,
        drawn_columns.gen_keyed_columns,
    ],
)
def test_output_depends_on_seed_but_not_row_order_or_partitioning(
    spark, awkward_dir, data_folder, job
):
    reversed_dir = data_folder(
        **{name: rows[::-1] for name, rows in make_edge_case_tables().items()}
    )
    baseline_df = materialize(job(spark, awkward_dir))
    with settings(spark, NO_BROADCASTS | MANY_PARTITIONS):
        assert_same_rows(job(spark, reversed_dir), baseline_df)
    assert job(spark, awkward_dir, seed=7).intersect(baseline_df).isEmpty()


def test_gen_keyed_columns(spark, sample_dir, sample):
    purchases = (
        drawn_columns.gen_keyed_columns(spark, sample_dir)
        .join(sample.purchases, "row_id")
        .toPandas()
    )
    assert purchases.ticket_draw.isna().equals(purchases.units_purchased.isna())
    assert purchases.date_draw.isna().equals(purchases.activity_date.isna())
    draws = purchases[["sku_draw", "rate_draw", "flag_draw"]].assign(
        price=purchases.ticket_draw / purchases.units_purchased,
        delay=days_after(purchases.date_draw, purchases.activity_date),
        wildcard=purchases.brand_draw == "ALL",
        percentage=purchases.type_draw == "percentage",
    )
    assert purchases.brand_draw[~draws.wildcard].equals(
        purchases.brand[~draws.wildcard]
    )
    assert_uniform(draws.price.dropna(), 1800, 3200)
    assert_uniform_integer(draws.delay.dropna(), 5, 39)
    assert_uniform_integer(draws.sku_draw, 1, 11)
    assert_normal(draws.rate_draw, 0.94, 0.04, clip=(0.7, 1))
    assert_share(draws.flag_draw, 0.28)
    assert_share(draws.wildcard, 0.2)
    assert_shares(purchases.type_draw, DISCOUNT_TYPES)
    assert_independent(draws)


def test_generated_purchase_columns_match_distributions(
    spark, sample_dir, sample, last_regions
):
    def run_job(job):
        return job(spark, sample_dir).toPandas()

    quantities = run_job(drawn_columns.redraw_quantities)
    assortment = run_job(drawn_columns.redraw_assortment)
    assert_uniform_integer(quantities.units_purchased, 6, 239)
    assert_uniform_integer(quantities.sku_count, 1, 11)
    assert_share(run_job(drawn_columns.redraw_promo_flags).promo_applied, 0.28)
    assert_shares(assortment.brand, sample.config.brand_weights)
    assert_shares(assortment.channel, sample.config.label_weights("channel"))
    assert_discounts(run_job(drawn_columns.draw_discount_offers))
    assert_equally_likely(
        run_job(drawn_columns.redraw_suppliers).dc_id, last_regions.index
    )
    categorized = run_job(drawn_columns.redraw_categories)
    brand_categories = categorized.brand.map(sample.config.brand_categories).dropna()
    assert_share(
        categorized.category[brand_categories.index] == brand_categories, 0.9 + 0.1 / 7
    )


def test_generated_center_and_sales_columns_match_distributions(
    spark, sample_dir, sample
):
    def run_job(job):
        return job(spark, sample_dir).toPandas()

    positions = run_job(drawn_columns.redraw_positions)
    assert positions.latitude.notna().equals(
        positions.region.isin(sample.config.region_names)
    )
    assert_uniform_in_boxes(positions.dropna(), sample.config)
    closures = run_job(drawn_columns.draw_closures)
    assert_uniform_integer(days_after(closures.start_date, "2025-10-01"), 0, 194)
    assert_uniform_integer(days_after(closures.end_date, closures.start_date), 5, 39)
    noisy_sales = run_job(drawn_columns.redraw_fill_rates).set_index("row_id")
    assert_normal(noisy_sales.fill_rate_pct, 0.94, 0.04, clip=(0.7, 1))
    revenue = (
        sample.sales.where("revenue_cop != 0")
        .toPandas()
        .set_index("row_id")
        .revenue_cop
    )
    assert_normal(noisy_sales.revenue_cop[revenue.index] / revenue, 1, 0.08)
    orders = run_job(drawn_columns.redraw_orders)
    assert_seasonal_orders(orders, orders.base_orders)
