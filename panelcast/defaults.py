"""Business constants for the forecast, used as default arguments by operators and jobs."""

# Months are zero-indexed; history ends just before the forecast month.
FORECAST_MONTH = 34

# Lag feature offsets, in calendar months.
LAGS = (1, 2, 3, 6, 12)

# Unit counts are clamped to this range so that returns and bulk orders do not skew the models.
UNITS_RANGE = (0.0, 20.0)

# Fallback forecast, in units, for a shop-item pair with no history.
PRIOR = 0.3343

FORECAST_DECIMALS = 4
ENCODING_FOLDS = 5
VALIDATION_FOLDS = 4
WALK_FORWARD_LENGTH = 6
HOLDOUT_FRACTION = 0.2
SEED = 1234


def holdout_month(forecast_month: int) -> int:
    """Return the last month of history, which is held out from training for validation."""
    return forecast_month - 1


def walk_forward_months(forecast_month: int) -> range:
    """Return the backtest months, which immediately precede the holdout month."""
    end = holdout_month(forecast_month)
    return range(end - WALK_FORWARD_LENGTH, end)
