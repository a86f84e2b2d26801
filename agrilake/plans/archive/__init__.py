"""Weather archive payloads: daily, hourly and soil time series per city."""
