"""Weekly disease cases per city: data preparation, count regression and ensemble forecasts."""
