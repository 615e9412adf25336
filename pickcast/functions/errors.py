"""Row-level forecast errors and aggregate error metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def forecast_errors(
    forecast: str = "forecast", actual: str = "line_count"
) -> dict[str, Column]:
    """Return ``delta`` (forecast minus actual) and the signed and absolute relative errors (null if actual is 0)."""
    delta = F.col(forecast) - F.col(actual)
    error_rate = F.try_divide(delta, F.col(actual))
    return {
        "delta": delta,
        "error_rate": error_rate,
        "error_rate_abs": F.abs(error_rate),
    }


def absolute_error(forecast: str = "forecast", actual: str = "line_count") -> Column:
    """Return the absolute difference between forecast and actual."""
    return F.abs(F.col(forecast) - F.col(actual))


def rmse(forecast: str = "forecast", actual: str = "line_count") -> Column:
    """Return an aggregate expression for the root mean squared error."""
    error = absolute_error(forecast, actual)
    return F.sqrt(F.avg(error * error))


def mae(forecast: str = "forecast", actual: str = "line_count") -> Column:
    """Return an aggregate expression for the mean absolute error."""
    return F.avg(absolute_error(forecast, actual))


def mean_error(forecast: str = "forecast", actual: str = "line_count") -> Column:
    """Return an aggregate expression for the bias, which is positive when forecasts are too high."""
    return F.avg(forecast_errors(forecast, actual)["delta"])


def mape(forecast: str = "forecast", actual: str = "line_count") -> Column:
    """Return an aggregate expression for the mean absolute percentage error as a fraction, ignoring zero actuals."""
    return F.avg(forecast_errors(forecast, actual)["error_rate_abs"])


def sigma_band(mean: Column, stddev: Column, k: float = 3) -> dict[str, Column]:
    """Return the lower and upper bounds at ``k`` standard deviations from the mean."""
    return {"lower_bound": mean - k * stddev, "upper_bound": mean + k * stddev}
