"""Demand totals, profiles, weather sensitivity, load shapes and forecasts."""
