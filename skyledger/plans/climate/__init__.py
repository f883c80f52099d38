"""Per-city weather and climate statistics, from individual readings to full time series."""
