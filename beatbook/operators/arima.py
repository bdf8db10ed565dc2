"""A seasonal ARIMA model of monthly counts, fitted per group, with prediction intervals.

The model is ARIMA(0,1,1)(0,1,1) with a period of 12. After first-order and seasonal differencing, the series is
the current error plus moving-average terms at lags 1, 12 and 13:

    y(t) - y(t-1) - y(t-12) + y(t-13) = e(t) + ma e(t-1) + seasonal_ma e(t-12) + ma seasonal_ma e(t-13)

The residuals of the first 13 months are fixed at 0. Conditional on that, maximising the Gaussian likelihood is
equivalent to minimising the mean squared error. Spark aggregates incidents to one count per group and month, so the
input to each fit depends only on the date range, not on the size of the group.
"""

from datetime import date

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from beatbook.workspace import get_cluster_parallelism, ship_library

SEASONAL_PERIOD = 12
WARM_UP_MONTHS = SEASONAL_PERIOD + 1
# Bound on the absolute value of the coefficients, which keeps the model invertible.
MAX_COEFFICIENT = 0.99
# Z-score of a two-sided 95% interval for Gaussian errors.
Z_SCORE_95 = 1.96

_GRID_POINTS = 81
_MAX_LOCAL_MINIMA = 4
_REFINEMENT_STEPS = 6
_PREDICTION_SCHEMA = """
    month INT, actual_count BIGINT, expected_count DOUBLE, forecast_count DOUBLE, forecast_sigma DOUBLE,
    ma DOUBLE, seasonal_ma DOUBLE, sigma DOUBLE
"""


def _moving_average_term(
    residuals: np.ndarray, month: int, ma: np.ndarray, seasonal_ma: np.ndarray
) -> np.ndarray:
    return ma * residuals[month - 1] + seasonal_ma * (
        residuals[month - SEASONAL_PERIOD] + ma * residuals[month - WARM_UP_MONTHS]
    )


def _seasonal_baseline(counts: np.ndarray, month: int) -> np.ndarray:
    return (
        counts[month - 1]
        + counts[month - SEASONAL_PERIOD]
        - counts[month - WARM_UP_MONTHS]
    )


def compute_residuals(
    counts: np.ndarray, ma: np.ndarray, seasonal_ma: np.ndarray
) -> np.ndarray:
    """Return the residual for each month. The coefficients may be scalars or broadcastable arrays."""
    residuals = np.zeros((len(counts), *np.broadcast(ma, seasonal_ma).shape))
    for month in range(WARM_UP_MONTHS, len(counts)):
        residuals[month] = (
            counts[month]
            - _seasonal_baseline(counts, month)
            - _moving_average_term(residuals, month, ma, seasonal_ma)
        )
    return residuals


def fit(counts: np.ndarray) -> tuple[float, float]:
    """Return the ``(ma, seasonal_ma)`` coefficients that minimise the sum of squared residuals.

    The loss surface can have several local minima, including narrow ones near the bounds. A grid search that is
    denser near the bounds finds the best few, and each is then refined on successively finer grids.
    """

    def to_coefficients(angles: np.ndarray) -> np.ndarray:
        return MAX_COEFFICIENT * np.sin(angles)

    def compute_loss(angles: np.ndarray) -> np.ndarray:
        return np.square(compute_residuals(counts, *to_coefficients(angles))).sum(
            axis=0
        )

    grid_axis, step = np.linspace(-np.pi / 2, np.pi / 2, _GRID_POINTS, retstep=True)
    grid = np.array(np.meshgrid(grid_axis, grid_axis))
    losses = compute_loss(grid)
    if losses.min() == losses.max():
        return 0.0, 0.0
    is_local_min = losses == sliding_window_view(np.pad(losses, 1, "edge"), (3, 3)).min(
        axis=(2, 3)
    )
    centres = grid[:, is_local_min][
        :, np.argsort(losses[is_local_min], kind="stable")[:_MAX_LOCAL_MINIMA]
    ]
    offsets = np.array(np.meshgrid(*[np.linspace(-2, 2, 13)] * 2)).reshape(2, 1, -1)
    for level in range(_REFINEMENT_STEPS):
        candidates = centres[:, :, None] + offsets * step / 3**level
        centres = candidates[
            :, np.arange(candidates.shape[1]), compute_loss(candidates).argmin(axis=1)
        ]
    return tuple(to_coefficients(centres[:, compute_loss(centres).argmin()]).tolist())


def _forecast_ahead(
    counts: np.ndarray,
    residuals: np.ndarray,
    ma: float,
    seasonal_ma: float,
    horizon: int,
) -> np.ndarray:
    """Forecast the next ``horizon`` months, assuming future errors are zero."""
    counts, residuals = (
        np.append(series, np.zeros(horizon)) for series in (counts, residuals)
    )
    for month in range(len(counts) - horizon, len(counts)):
        counts[month] = _seasonal_baseline(counts, month) + _moving_average_term(
            residuals, month, ma, seasonal_ma
        )
    return counts[len(counts) - horizon :]


def _predict(counts: np.ndarray, train_size: int) -> dict[str, np.ndarray]:
    ma, seasonal_ma = fit(counts[:train_size])
    residuals = compute_residuals(counts, ma, seasonal_ma)
    horizon = len(counts) - train_size
    sigma = np.sqrt(np.square(residuals[WARM_UP_MONTHS:train_size]).mean())
    # The forecast variance is derived from the model's unit impulse response.
    impulse = np.append(np.zeros(WARM_UP_MONTHS), 1.0)
    impulse_response = np.append(
        1.0, _forecast_ahead(impulse, impulse, ma, seasonal_ma, horizon - 1)
    )
    return {
        "month": np.arange(train_size, len(counts), dtype=np.int32),
        "actual_count": counts[train_size:],
        "expected_count": (counts - residuals)[train_size:],
        "forecast_count": _forecast_ahead(
            counts[:train_size], residuals[:train_size], ma, seasonal_ma, horizon
        ),
        "forecast_sigma": sigma * np.sqrt(np.cumsum(np.square(impulse_response))),
        **{
            name: np.full(horizon, value)
            for name, value in (
                ("ma", ma),
                ("seasonal_ma", seasonal_ma),
                ("sigma", sigma),
            )
        },
    }


def seasonal_arima(
    counts: DataFrame,
    group_col: str,
    train_start: date,
    test_start: date,
    test_end: date,
) -> DataFrame:
    """Fit a model per group on the months in ``[train_start, test_start)`` and predict ``[test_start, test_end]``.

    ``counts`` must contain ``group_col``, ``year``, ``month_num`` and ``count``. Missing months count as 0, and groups
    with no rows in the training period are dropped. ``expected_count`` is the one-step-ahead prediction, and
    ``shifted`` flags months whose ``actual_count`` falls outside its 95% interval. ``forecast_count`` is the multi-step
    forecast from the training period alone, with standard deviation ``forecast_sigma``.
    """
    train_size, last_index = (
        (day.year - train_start.year) * SEASONAL_PERIOD + day.month - train_start.month
        for day in (test_start, test_end)
    )
    if not WARM_UP_MONTHS < train_size <= last_index:
        raise ValueError(
            f"A fit needs more than {WARM_UP_MONTHS} months, and at least one to predict after them"
        )
    ship_library(counts.sparkSession)

    def forecast_group(group_counts: pa.Table) -> pa.Table:
        series = np.zeros(last_index + 1, np.int64)
        np.add.at(
            series, group_counts["month"].to_numpy(), group_counts["count"].to_numpy()
        )
        predictions = pa.table(
            {
                group_col: pa.repeat(
                    group_counts[group_col][0], len(series) - train_size
                ),
                **_predict(series, train_size),
            }
        )
        return (
            predictions
            if group_counts["month"].to_numpy().min() < train_size
            else predictions.slice(0, 0)
        )

    margin = f"{Z_SCORE_95}D * sigma"
    bounds = (
        f"expected_count - {margin} AS lower_bound",
        f"expected_count + {margin} AS upper_bound",
    )
    return (
        counts.selectExpr(
            group_col,
            f"(year - {train_start.year}) * {SEASONAL_PERIOD} + month_num - {train_start.month} AS month",
            "count",
        )
        .filter(f"month BETWEEN 0 AND {last_index}")
        # The series are tiny, so without an explicit repartition AQE would coalesce all fits into one task.
        .repartition(get_cluster_parallelism(counts.sparkSession), group_col)
        .groupBy(group_col)
        .applyInArrow(
            forecast_group,
            f"{group_col} {counts.schema[group_col].dataType.simpleString()}, {_PREDICTION_SCHEMA}",
        )
        .selectExpr(
            "*",
            f"add_months(DATE'{train_start.replace(day=1)}', month) AS month_start",
            *bounds,
        )
        .selectExpr(
            *(
                group_col,
                "month_start",
                "actual_count",
                "expected_count",
                "lower_bound",
                "upper_bound",
            ),
            "actual_count NOT BETWEEN lower_bound AND upper_bound AS shifted",
            *("ma", "seasonal_ma", "sigma", "forecast_count", "forecast_sigma"),
        )
    )
