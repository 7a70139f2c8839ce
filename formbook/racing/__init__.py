"""DataFrame transformations for race history, the betting market and external forecasts."""
