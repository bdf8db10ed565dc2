import math
from collections import Counter
from datetime import date
from itertools import groupby, product

import numpy as np
import pytest

from beatbook.operators import arima
from beatbook.plans import insights
from beatbook.workspace import create_local_df
from tests.builders import make_incident, epoch_millis
from tests.comparing import connect

FITTED_MONTHS = 24 * 12


def reference_residuals(y, ma, seasonal_ma):
    e = [0.0] * 13
    for t in range(13, len(y)):
        differenced = y[t] - y[t - 1] - y[t - 12] + y[t - 13]
        e.append(
            differenced
            - ma * e[t - 1]
            - seasonal_ma * e[t - 12]
            - ma * seasonal_ma * e[t - 13]
        )
    return e


def mean_squared_error(y, ma, seasonal_ma):
    return sum(
        residual**2
        for residual in reference_residuals(y[:FITTED_MONTHS], ma, seasonal_ma)
    ) / (FITTED_MONTHS - 13)


def simulate_series(rng, ma, seasonal_ma, num_months):
    e = [0.0] * 13 + rng.normal(0, 100, num_months).tolist()
    y = [1e6 + 500 * math.sin(t) for t in range(13)]
    for t in range(13, num_months):
        y.append(
            y[t - 1]
            + y[t - 12]
            - y[t - 13]
            + e[t]
            + ma * e[t - 1]
            + seasonal_ma * (e[t - 12] + ma * e[t - 13])
        )
    return np.round(y).astype(int)


@pytest.mark.parametrize("truth", [(-0.6, -0.8), (0.5, -0.3), (0.0, 0.9), (-0.97, 0.2)])
def test_fit_recovers_true_coefficients(truth):
    assert arima.fit(
        simulate_series(np.random.default_rng(0), *truth, 3000)
    ) == pytest.approx(truth, abs=0.05)


def test_prediction_intervals_are_calibrated_and_level_shift_is_flagged(spark):
    rng = np.random.default_rng(1)
    series = [simulate_series(rng, -0.4, -0.6, 300) for _ in range(150)]
    series[0][294:] += 1000
    rows = [
        (f"g{n}", 2001 + t // 12, t % 12 + 1, int(y[t]))
        for n, y in enumerate(series)
        for t in range(300)
    ]
    counts_df = create_local_df(
        spark, rows, "name STRING, year INT, month_num INT, count BIGINT"
    )
    forecasts = arima.seasonal_arima(
        counts_df, "name", date(2001, 1, 1), date(2025, 1, 1), date(2025, 12, 1)
    ).toPandas()
    assert len(forecasts) == 150 * 12 and 0.035 < forecasts.shifted.mean() < 0.07
    assert forecasts[
        (forecasts.name == "g0") & (forecasts.month_start == date(2025, 7, 1))
    ].shifted.item()
    unshifted = forecasts[forecasts.name != "g0"]
    z_score_std = (
        ((unshifted.actual_count - unshifted.forecast_count) / unshifted.forecast_sigma)
        .groupby(unshifted.month_start)
        .std()
    )
    assert (
        z_score_std.between(0.82, 1.18).all()
        and forecasts.forecast_sigma.max() > 2 * forecasts.sigma.mean()
    )


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir", "empty_dir"])
def test_alerts_match_reference_and_coefficients_minimize_mse(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    month_index_sql = "(year(epoch_ms(date)) - 2001) * 12 + month(epoch_ms(date)) - 1"
    with connect(data_dir) as connection:
        query = f"SELECT district, {month_index_sql} FROM incidents WHERE district IS NOT NULL AND date IS NOT NULL"
        counts = Counter(connection.sql(query).fetchall())
    alerts = sorted(insights.volume_shift_alerts(spark, data_dir).collect())
    months = [date(2025 + t // 12, t % 12 + 1, 1) for t in range(16)]
    districts = sorted({district for district, t in counts if 0 <= t < FITTED_MONTHS})
    assert [row[:2] for row in alerts] == list(product(districts, months))

    for district, rows in groupby(alerts, key=lambda row: row.district):
        rows, y = list(rows), [counts[district, t] for t in range(FITTED_MONTHS + 16)]
        [(ma, seasonal_ma, sigma)] = {row[-3:] for row in rows}
        assert max(abs(ma), abs(seasonal_ma)) <= 0.99
        assert sigma**2 == pytest.approx(mean_squared_error(y, ma, seasonal_ma))
        assert (
            sigma**2
            <= 1.00001
            * mean_squared_error(
                y, *np.meshgrid(*[np.linspace(-0.99, 0.99, 199)] * 2)
            ).min()
        )
        for row, count, residual in zip(
            rows,
            y[FITTED_MONTHS:],
            reference_residuals(y, ma, seasonal_ma)[FITTED_MONTHS:],
        ):
            expected = count - residual
            assert row[2:6] == pytest.approx(
                (count, expected, expected - 1.96 * sigma, expected + 1.96 * sigma)
            )
            assert row.shifted == (abs(residual) > 1.96 * sigma)


def test_constant_series_has_zero_error_and_districts_without_history_are_skipped(
    spark, data
):
    constant_incidents = [
        make_incident(t, date=epoch_millis(2001 + t // 12, t % 12 + 1, 1))
        for t in range(FITTED_MONTHS + 1)
    ]
    out_of_window_incidents = [
        make_incident(-1, district=2, date=epoch_millis(2025, 1, 1)),
        make_incident(-2, district=3, date=epoch_millis(2000, 12, 31)),
    ]
    alerts_df = insights.volume_shift_alerts(
        spark,
        data(incidents=constant_incidents + out_of_window_incidents),
        last_month="2025-02",
    )
    assert [row[2:] for row in sorted(alerts_df.collect())] == [
        (1, 1, 1, 1, False, 0, 0, 0),
        (0, 1, 1, 1, True, 0, 0, 0),
    ]


def test_both_models_outperform_seasonal_naive_baseline_in_backtest(spark, medium_dir):
    report = {
        row[:2]: row
        for row in insights.volume_forecast_backtest(spark, medium_dir).collect()
    }
    assert len(report) == 9
    for year in (2023, 2024, 2025):
        sarima, pooled, naive = (
            report[year, method]
            for method in ("seasonal_arima", "pooled_trend", "last_year")
        )
        assert (
            sarima.forecasts == pooled.forecasts == naive.forecasts
            and sarima.coverage > 0.9
        )
        assert (
            max(sarima.root_mean_squared_error, pooled.root_mean_squared_error)
            < naive.root_mean_squared_error
        )
    mae_row = (
        insights.volume_forecast(spark, medium_dir)
        .selectExpr("avg(abs(forecast_count - actual_count))")
        .first()
    )
    assert report[2025, "pooled_trend"].mean_absolute_error == pytest.approx(mae_row[0])
