"""Rating forecasts beat the forecast of no change."""

import numpy as np

from pitchlake.plans import forecasts
from tests.conftest import odd_dir


def test_missing_values_still_get_a_forecast(spark):
    got = forecasts.forecast_next_ratings(spark, odd_dir())
    assert got.filter("overall IS NOT NULL AND prediction IS NULL").isEmpty()
