"""Tests for the demand models against reference implementations, known factors and holdout data."""

from datetime import date, timedelta
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from cratewise.plans import star
from cratewise.plans.demand.factors import demand_factor_fit
from cratewise.plans.demand.learned import MODEL_TABLE, demand_forecast_learned
from cratewise.plans.demand.outliers import demand_outlier_clipping
from cratewise.plans.demand.seasonal import fit_seasonal
from cratewise.plans.synthesis import tables
from cratewise.sources.schemas import SALES, SALES_PERIOD
from cratewise.sources.warehouse import Warehouse
from tests.awkward_tables import make_edge_case_tables, with_row_ids
from tests.support import assert_same_rows, drop_catalog_entry, collect_sorted_tuples

CUTOFF = date(2026, 3, 16)


def load_daily_orders(data_dir):
    sales_pdf = pd.read_parquet(f"{data_dir}/{SALES}.parquet").dropna(
        subset="sale_date"
    )
    latest_pdf = sales_pdf.sort_values("row_id").drop_duplicates(
        ["dc_id", "sale_date"], keep="last"
    )
    orders_pdf = latest_pdf[["dc_id", "sale_date", "orders_delivered"]].dropna()
    return orders_pdf.astype({"orders_delivered": "int64"})


def make_sales_series(dc_id, start, daily_orders):
    return [
        {
            "dc_id": dc_id,
            "sale_date": start + timedelta(days=offset),
            "orders_delivered": value,
        }
        for offset, value in enumerate(daily_orders)
    ]


def brute_force_clipping(orders_pdf):
    for dc_id, center_pdf in orders_pdf.groupby("dc_id"):
        remaining, iteration = (
            dict(zip(center_pdf.sale_date, center_pdf.orders_delivered.tolist())),
            0,
        )
        while True:
            iteration += 1
            mean = Fraction(sum(remaining.values()), len(remaining))
            variance = sum((value - mean) ** 2 for value in remaining.values()) / len(
                remaining
            )
            outlier_days = [
                day
                for day, value in remaining.items()
                if (value - mean) ** 2 > 9 * variance
            ]
            if not outlier_days:
                break
            for day in outlier_days:
                value = remaining.pop(day)
                yield dc_id, day, value, iteration, "above" if value > mean else "below"


def test_clipping_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = sorted(brute_force_clipping(load_daily_orders(sample_dir)))
    assert (
        expected
        and collect_sorted_tuples(demand_outlier_clipping(spark, sample_dir))
        == expected
    )


def test_clipping_is_exact_at_threshold_and_iterates_to_convergence(spark, data_folder):
    start = date(2025, 1, 1)
    sales = [
        *make_sales_series("at the limit", start, [10**15 + 7] * 9 + [10**15 + 8]),
        *make_sales_series("constant", start, [5] * 20),
        *make_sales_series("single", start, [5]),
        *make_sales_series("both sides", start, [100] * 60 + [0, 200]),
        *make_sales_series(
            "cascade", start, [0] * 20 + [8**power for power in range(19)]
        ),
    ]
    data_dir = data_folder(fact_daily_sales=with_row_ids(sales))
    outliers = collect_sorted_tuples(demand_outlier_clipping(spark, data_dir))
    assert outliers == sorted(brute_force_clipping(load_daily_orders(data_dir)))
    assert {row[0] for row in outliers} == {"both sides", "cascade"}
    assert max(row[3] for row in outliers) == 19


def assert_fitted_totals_match(spark, data_dir):
    factors = (
        demand_factor_fit(spark, data_dir)
        .toPandas()
        .set_index(["kind", "member"])
        .estimate
    )
    orders_pdf = load_daily_orders(data_dir).query("orders_delivered > 0")
    days = pd.to_datetime(orders_pdf.sale_date).dt
    members = {
        "center": orders_pdf.dc_id,
        "weekday": days.weekday.astype(str),
        "month": days.strftime("%Y-%m"),
    }
    fitted = pd.concat(
        [member.map(factors[kind]) for kind, member in members.items()], axis=1
    ).prod(axis=1)
    for kind, member in members.items():
        assert sorted(factors[kind].index) == sorted(member.unique())
        observed = orders_pdf.orders_delivered.groupby(member).sum()
        np.testing.assert_allclose(fitted.groupby(member).sum(), observed, rtol=1e-9)
    assert [factors["weekday"].mean(), factors["month"].mean()] == pytest.approx(
        [1, 1], abs=1e-12
    )
    return factors


def test_factor_fit_matches_marginal_totals(spark, sample_dir, awkward_dir):
    assert_fitted_totals_match(spark, sample_dir)
    assert_fitted_totals_match(spark, awkward_dir)


def test_factor_fit_recovers_month_index_from_chain_of_minimally_overlapping_centers(
    spark, data_folder
):
    sales = make_sales_series("on its own", date(2020, 1, 1), [9] * 7)
    for month in range(1, 12):
        level = 10 * (month % 4 + 1)
        sales += make_sales_series(
            f"center {month}", date(2025, month, 1), [level * month] * 28
        )
        sales += make_sales_series(
            f"center {month}", date(2025, month + 1, 1), [level * (month + 1)]
        )
    month_index = assert_fitted_totals_match(
        spark, data_folder(fact_daily_sales=with_row_ids(sales))
    )["month"]
    chained_index = month_index.drop("2020-01").sort_index()
    np.testing.assert_allclose(
        chained_index / chained_index.iloc[0], range(1, 13), rtol=1e-7
    )


def test_seasonal_fit_recovers_generated_factors(sample):
    centers_df = tables.select_selling_centers(sample.centers, share=0.3)
    orders_df = star.get_daily_orders(
        tables.generate_sales(centers_df, sample.config, SALES_PERIOD, seed=1)
    )
    models_pdf = fit_seasonal(
        orders_df, "dc_id", "sale_date", "orders_delivered"
    ).toPandas()
    for name, tolerance in (("weekday_factors", 0.01), ("month_factors", 0.03)):
        fitted = np.stack(models_pdf[name]).mean(axis=0)
        expected = getattr(tables.DEMAND, name)
        np.testing.assert_allclose(fitted, expected / np.mean(expected), rtol=tolerance)


def test_learned_forecast_beats_mean_baseline_with_calibrated_intervals(
    spark, sample_dir
):
    orders_pdf = load_daily_orders(sample_dir)
    train_pdf = orders_pdf[orders_pdf.sale_date <= CUTOFF]
    recent_pdf = train_pdf[train_pdf.sale_date > CUTOFF - timedelta(days=28)]
    baseline = recent_pdf.groupby("dc_id").orders_delivered.mean()
    eligible_ids = baseline.index[
        train_pdf.groupby("dc_id").size()[baseline.index] >= 56
    ]

    forecasts_pdf = demand_forecast_learned(spark, sample_dir).toPandas()
    assert forecasts_pdf.groupby(
        "dc_id"
    ).forecast_date.nunique().to_dict() == dict.fromkeys(eligible_ids, 28)
    holdout_pdf = forecasts_pdf.dropna(subset="actual")
    assert (
        len(holdout_pdf)
        == (orders_pdf.dc_id.isin(eligible_ids) & (orders_pdf.sale_date > CUTOFF)).sum()
        >= 500
    )
    baseline_error = (holdout_pdf.dc_id.map(baseline) - holdout_pdf.actual).abs().sum()
    assert (
        holdout_pdf.forecast - holdout_pdf.actual
    ).abs().sum() <= 0.7 * baseline_error
    assert (
        0.72
        <= holdout_pdf.actual.between(
            holdout_pdf.forecast_low, holdout_pdf.forecast_high
        ).mean()
        <= 0.88
    )


def test_saved_model_forecasts_without_sales_and_has_no_data_leakage(
    spark, awkward_dir, empty_dir, data_folder, tmp_path
):
    forecasts_df = demand_forecast_learned(spark, awkward_dir, namespace="models").drop(
        "actual"
    )
    bounds = forecasts_df.toPandas()[
        ["forecast_low", "forecast", "forecast_high"]
    ].to_numpy()
    assert (
        len(bounds)
        and np.isfinite(bounds).all()
        and (np.diff(bounds, prepend=0) >= 0).all()
    )

    drop_catalog_entry(Warehouse(spark, "models"), MODEL_TABLE, tmp_path)
    reloaded_df = demand_forecast_learned(
        spark, empty_dir, train=False, namespace="models"
    )
    assert_same_rows(reloaded_df.drop("actual"), forecasts_df)

    train_sales = [
        row
        for row in make_edge_case_tables()[SALES]
        if (row["sale_date"] or CUTOFF) <= CUTOFF
    ]
    retrained_df = demand_forecast_learned(
        spark, data_folder(fact_daily_sales=train_sales)
    )
    assert_same_rows(retrained_df.drop("actual"), forecasts_df)


@pytest.mark.parametrize(
    "job", [demand_factor_fit, demand_forecast_learned, demand_outlier_clipping]
)
def test_returns_no_rows_for_empty_sales(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
