"""Default timestamps for named queries called from Python.

The CLI, jobs and operators never fall back on these defaults.
"""

from wattshed.functions.times import utc

# Demand, weather, price and outage data begin at PERIOD_START; station telemetry begins at TELEMETRY_START.
PERIOD_START = utc(2024, 2, 2)
TELEMETRY_START = utc(2024, 3, 1)
PERIOD_END = utc(2024, 3, 15)
# The period's last scheduled run, and the arrival-time cutoff of the rollup backfill that precedes it.
LAST_RUN = utc(2024, 3, 14, 23, 45)
BACKFILLED_UNTIL = utc(2024, 3, 14, 22)
# Run times of the topic-to-rollup job.
TOPIC_RUNS = (BACKFILLED_UNTIL, LAST_RUN, PERIOD_END)
# Start and end of the scheduler downtime.
SCHEDULER_DOWNTIME = (utc(2024, 3, 7, 6), utc(2024, 3, 7, 18))
# Arrival-time cutoffs that split readings into load batches for the rollup and the time-series store.
ROLLUP_LOAD_CUTOFFS = (utc(2024, 3, 6, 10, 20), utc(2024, 3, 11, 16, 40))
STORE_LOAD_CUTOFFS = (utc(2024, 3, 8),)
# The time range read back from the time-series store.
SCAN_START = utc(2024, 3, 5, 6, 30)
SCAN_END = utc(2024, 3, 9, 18)
# Train/test split for demand models. The gap between the two equals the maximum forecast horizon.
DEMAND_TRAINING_END = utc(2024, 3, 1)
DEMAND_TEST_START = utc(2024, 3, 8)
# The failure model is trained on outages that had started by this time.
FAILURE_TRAINING_END = utc(2024, 3, 10)
