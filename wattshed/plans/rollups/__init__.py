"""Rollups of sensor readings, and the jobs that keep the stored hourly rollup up to date."""
