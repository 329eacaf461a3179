"""Sensor reading enrichment, validation, cleaning, dashboard summaries and message encoding."""
