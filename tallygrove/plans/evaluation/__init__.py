"""Jobs that evaluate logged predictions and forecasts."""
