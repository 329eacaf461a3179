"""Table definitions for the store.

``raw`` holds ingested data and rejected records; ``staging`` holds cleaned and aggregated data;
``analytics`` holds the tables that serve dashboards and end users.
"""

from dataclasses import replace

from wattshed.sources.definitions import LOAD_TIME, TableDefinition
from wattshed.sources.inputs import INPUT_SCHEMAS

NAMESPACES = ("raw", "staging", "analytics")
TICKET_SCHEMA = (
    "ticket string, revision bigint, status string, station_id string, start_time timestamp, end_time timestamp, "
    "kind string, note string"
)

SENSOR_READINGS = TableDefinition(
    "raw.sensor_readings",
    "time timestamp, sensor_id string, location string, reading_type string, value double, unit string, "
    "quality_flag int",
    time_column="time",
    origin="append",
    cluster_by=("sensor_id",),
    required=("time", "sensor_id", "reading_type"),
    max_lengths={"sensor_id": 50, "location": 100, "reading_type": 50, "unit": 20},
    defaults={"quality_flag": 0},
)
GRID_STATIONS = TableDefinition(
    "raw.grid_stations",
    "station_id string, station_name string, station_type string, latitude double, longitude double, "
    "capacity_mw double, region string, created_at timestamp, updated_at timestamp",
    key=("station_id",),
    cluster_by=("station_id",),
    required=("station_id",),
    max_lengths={
        "station_id": 50,
        "station_name": 200,
        "station_type": 50,
        "region": 100,
    },
    defaults={"created_at": LOAD_TIME, "updated_at": LOAD_TIME},
)
POWER_GENERATION = TableDefinition(
    "raw.power_generation",
    INPUT_SCHEMAS["power_generation"],
    time_column="time",
    origin="append",
    cluster_by=("station_id",),
    required=("time", "station_id"),
    max_lengths={"station_id": 50, "fuel_type": 50},
)
POWER_DEMAND = TableDefinition(
    "raw.power_demand",
    INPUT_SCHEMAS["power_demand"],
    time_column="time",
    origin="append",
    cluster_by=("region",),
    required=("time", "region"),
    max_lengths={"region": 100},
)
LOADED_READINGS = TableDefinition(
    "raw.loaded_readings",
    "time timestamp, sensor_id string, reading_type string, value double, load int",
    divide_by=("load",),
    time_column="time",
)
WEATHER = TableDefinition(
    "raw.weather",
    "time timestamp, region string, temp_c double, wind_kph double, doc_id bigint, file_id bigint, list_position int",
    key=("time", "region"),
    time_column="time",
    cluster_by=("region",),
)
MARKET_PRICES = TableDefinition(
    "raw.market_prices",
    f"{INPUT_SCHEMAS['market_prices']}, source string",
    key=("node", "time"),
    time_column="time",
    cluster_by=("node",),
)
PRICE_MESSAGES = TableDefinition(
    "raw.price_messages",
    f"{INPUT_SCHEMAS['market_prices']}, batch bigint",
    time_column="time",
    cluster_by=("node",),
    required=("time", "node", "price", "published_at"),
)
OUTAGE_REVISIONS = TableDefinition(
    "raw.outage_revisions",
    f"{TICKET_SCHEMA}, file_id bigint, record_number int",
    key=("ticket",),
)
ASSET_EXPORTS = TableDefinition(
    "raw.asset_exports",
    "station_id string, exported_at timestamp, file_id bigint, "
    "assets array<struct<asset_id: string, kind: string, rating_mva: double, installed_on: date>>",
    key=("station_id", "exported_at"),
)
INTERCHANGE_SCHEDULES = TableDefinition(
    "raw.interchange_schedules",
    "schedule_id string, revision bigint, from_region string, to_region string, start_time timestamp, "
    "end_time timestamp, mw double",
    key=("schedule_id",),
)
ANCILLARY_AWARDS = TableDefinition(
    "raw.ancillary_awards",
    "time timestamp, region string, product string, cleared_mw double, price double",
    key=("time", "region", "product", "cleared_mw", "price"),
    time_column="time",
)
MAINTENANCE_LOG = TableDefinition(
    "raw.maintenance_log",
    "work_id string, station_id string, done_at timestamp, action string, cost double, "
    "components array<string>, note string",
    key=("work_id", "station_id", "done_at", "action", "cost", "components", "note"),
    time_column="done_at",
    required=("work_id", "station_id", "done_at"),
)
TOPIC_LOG = TableDefinition(
    "raw.topic_log",
    INPUT_SCHEMAS["topic_messages"],
    divide_by=("topic",),
    time_column="logged_at",
)

REJECTED_ROWS = TableDefinition(
    "raw.rejected_rows",
    "table_name string, violations array<string>, record string",
    divide_by=("table_name",),
)
REJECTED_STATION_UPDATES = TableDefinition(
    "raw.rejected_station_updates",
    f"{INPUT_SCHEMAS['station_updates']}, violations array<string>",
    key=("update_id",),
)
REJECTED_STATION_VERSIONS = replace(
    REJECTED_STATION_UPDATES,
    name="raw.rejected_station_versions",
    key=("update_id", "station_id", "updated_at"),
)
# Each topic and feed has its own dead-letter table, based on one of these two definitions.
REJECTED_MESSAGES = TableDefinition(
    "raw.rejected_messages",
    f"{INPUT_SCHEMAS['topic_messages']}, reason string",
    key=("partition_id", "message_offset"),
    time_column="logged_at",
)
REJECTED_LINES = TableDefinition(
    "raw.rejected_lines",
    "file_name string, line string, reason string",
    key=("file_name", "line"),
)
LATE_READINGS = TableDefinition(
    "raw.late_readings", INPUT_SCHEMAS["sensor_readings"], time_column="received_at"
)
OUT_OF_ORDER_READINGS = TableDefinition(
    "raw.out_of_order_readings",
    "job string, batch bigint, reason string, record string",
    divide_by=("job", "batch"),
)

STATION_REGISTRY = replace(
    GRID_STATIONS,
    name="staging.station_registry",
    columns=INPUT_SCHEMAS["grid_stations"],
)
STATION_VERSIONS = TableDefinition(
    "staging.station_versions",
    INPUT_SCHEMAS["station_updates"],
    key=("station_id", "updated_at"),
    required=("station_id", "updated_at"),
    max_lengths=GRID_STATIONS.max_lengths,
)
STATION_HISTORY = TableDefinition(
    "staging.station_history",
    "station_id string, valid_from timestamp, valid_to timestamp, station_name string, station_type string, "
    "latitude double, longitude double, capacity_mw double, region string, cost_per_mwh double",
    cluster_by=("station_id", "valid_from"),
)
OUTAGE_TICKETS = TableDefinition(
    "staging.outage_tickets", f"{TICKET_SCHEMA}, already_reported boolean"
)
ASSETS = TableDefinition(
    "staging.assets",
    "station_id string, asset_id string, kind string, rating_mva double, installed_on date, first_seen timestamp, "
    "last_seen timestamp, retired_at timestamp",
    cluster_by=("station_id", "asset_id"),
)
HOURLY_AGGREGATES = TableDefinition(
    "staging.hourly_aggregates",
    "hour timestamp, station_id string, reading_type string, avg_value double, min_value double, "
    "max_value double, reading_count bigint",
    key=("hour", "station_id", "reading_type"),
    time_column="hour",
    hourly=True,
)
# The same table, extended with the check results of the run that wrote each row.
CHECKED_AGGREGATES = replace(
    HOURLY_AGGREGATES,
    columns=f"{HOURLY_AGGREGATES.columns}, run_time timestamp, recent_count bigint, anomaly_count bigint",
)
REPAIRED_AGGREGATES = replace(
    HOURLY_AGGREGATES,
    name="staging.repaired_aggregates",
    columns=f"{HOURLY_AGGREGATES.columns}, first_load int, last_load int",
    hourly=False,
)
SLIDING_AGGREGATES = TableDefinition(
    "staging.sliding_aggregates",
    "window_start timestamp, reading_type string, reading_count bigint, flagged_count bigint, "
    "avg_value double, min_value double, max_value double",
    key=("window_start", "reading_type"),
    time_column="window_start",
)
CHECK_REPORTS = TableDefinition(
    "staging.check_reports",
    "as_of timestamp, check_name string, value bigint, failed boolean, error string",
    key=("as_of", "check_name"),
    time_column="as_of",
)
STATEMENT_REPORTS = replace(
    CHECK_REPORTS,
    name="staging.statement_reports",
    columns="as_of timestamp, check_name string, result array<bigint>, failed boolean, error string",
)
CLEAN_READINGS = TableDefinition(
    "staging.clean_readings",
    "sensor_id string, time timestamp, reading_type string, value double, quality_flag int",
    key=("sensor_id", "time"),
    time_column="time",
    hourly=True,
    cluster_by=("sensor_id",),
)
VALIDATED_READINGS = replace(
    CLEAN_READINGS,
    name="staging.validated_readings",
    columns=f"{CLEAN_READINGS.columns}, deviation double, out_of_band boolean",
    hourly=False,
)
STATION_HOUR_COUNTS = TableDefinition(
    "staging.station_hour_counts",
    "hour timestamp, station_id string, bronze_count bigint, silver_count bigint, usable_count bigint, "
    "good_count bigint",
    key=("hour", "station_id"),
    time_column="hour",
)
INVALID_READINGS = TableDefinition(
    "staging.invalid_readings",
    f"{SENSOR_READINGS.columns}, reason string",
    time_column="time",
)
INTERPOLATED_GAPS = TableDefinition(
    "staging.interpolated_gaps",
    "sensor_id string, hour timestamp, value double, is_interpolated boolean",
    time_column="hour",
    cluster_by=("sensor_id",),
)
BALANCE_TOTALS = TableDefinition(
    "staging.balance_totals",
    "hour timestamp, region string, side string, member string, total_mw double, sample_count bigint, "
    "batch bigint",
    key=("hour", "region", "side", "member"),
    time_column="hour",
)

HOURLY_STATION_STATS = TableDefinition(
    "analytics.hourly_station_stats",
    "hour timestamp, station_id string, reading_type string, avg_value double, min_value double, "
    "max_value double, stddev_value double, reading_count bigint, flagged_count bigint",
    time_column="hour",
    cluster_by=("station_id",),
)
DAILY_METRICS = TableDefinition(
    "analytics.daily_metrics",
    "day date, level string, scope string, reading_type string, reading_count bigint, flagged_count bigint, "
    "avg_value double, min_value double, max_value double",
    time_column="day",
    cluster_by=("level", "scope"),
)
EQUIPMENT_HEALTH = TableDefinition(
    "analytics.equipment_health",
    "station_id string, day date, usable_count bigint, good_count bigint, health_index double",
    time_column="day",
    cluster_by=("station_id",),
)
LIVE_HEALTH = TableDefinition(
    "analytics.live_health",
    "day date, station_id string, bronze_count bigint, silver_count bigint, health_index double",
    time_column="day",
    cluster_by=("station_id",),
)
SEASONAL_DEMAND_FORECASTS = TableDefinition(
    "analytics.seasonal_demand_forecasts",
    "region string, hour timestamp, trend_mw double, forecast_mw double",
    time_column="hour",
    cluster_by=("region",),
)
BOOSTED_DEMAND_FORECASTS = TableDefinition(
    "analytics.boosted_demand_forecasts",
    "region string, target_time timestamp, horizon_minutes int, actual_mw double, baseline_mw double, "
    "forecast_mw double",
    time_column="target_time",
    cluster_by=("region",),
)
RECURRENT_DEMAND_FORECASTS = replace(
    BOOSTED_DEMAND_FORECASTS, name="analytics.recurrent_demand_forecasts"
)
DEMAND_OUTLOOK = TableDefinition(
    "analytics.demand_outlook",
    "region string, target_time timestamp, horizon_minutes int, forecast_mw double",
    cluster_by=("region",),
)
FORECAST_LEDGER = TableDefinition(
    "analytics.forecast_ledger",
    "region string, issued_at timestamp, horizon_minutes int, target_time timestamp, forecast_mw double, "
    "lower_mw double, upper_mw double, baseline_mw double, actual_mw double",
    key=("region", "issued_at", "horizon_minutes"),
    time_column="issued_at",
    cluster_by=("region",),
)
FORECAST_REPORT = TableDefinition(
    "analytics.forecast_report",
    "horizon_minutes int, settled_count bigint, mean_error_mw double, mean_baseline_error_mw double, "
    "band_coverage double, mean_band_mw double",
)
LOAD_SHAPE_CENTROIDS = TableDefinition(
    "analytics.load_shape_centres",
    "cluster int, day_count bigint, centre array<double>",
)
TRADING_PLANS = TableDefinition(
    "analytics.trading_plans",
    "region string, hour timestamp, demand_mw double, price double, expected_capacity_mw double, "
    "output_mw double, purchase_mw double, sale_mw double, unserved_mw double, running_cost double, "
    "net_cost double, action string",
    time_column="hour",
    cluster_by=("region",),
)
ANOMALIES = TableDefinition(
    "analytics.anomalies",
    "time timestamp, sensor_id string, reading_type string, value double, quality_flag int, reason string",
    time_column="time",
)
ALERT_OUTBOX = TableDefinition(
    "analytics.alert_outbox",
    "subscriber string, sensor_id string, time timestamp, subscription_id bigint",
    key=("subscriber", "sensor_id", "time"),
    time_column="time",
    cluster_by=("subscriber",),
)
LIVE_STATE = TableDefinition(
    "analytics.live_state",
    "sensor_id string, last_time timestamp, last_value double, last_flag int, reading_count bigint, "
    "last_flagged_time timestamp",
    key=("sensor_id",),
    buckets=16,
    cluster_by=("sensor_id",),
)
CURRENT_PRICES = TableDefinition(
    "analytics.current_prices",
    "node string, time timestamp, region string, price double, published_at timestamp, message_count bigint, "
    "batch bigint",
    key=("node",),
    buckets=4,
    cluster_by=("node",),
)
SILENCES = TableDefinition(
    "analytics.silences",
    "sensor_id string, last_heard_at timestamp, resumed_at timestamp",
    key=("sensor_id", "last_heard_at"),
    time_column="last_heard_at",
)
BREAKER_CHANGES = TableDefinition(
    "analytics.breaker_changes",
    "sensor_id string, time timestamp, change string, previous_since timestamp",
    key=("sensor_id", "time"),
    time_column="time",
)
REGIONAL_BALANCE = TableDefinition(
    "analytics.regional_balance",
    "region string, hour timestamp, demand_mw double, generation_mw double, surplus_mw double",
    key=("region", "hour"),
    time_column="hour",
    cluster_by=("region",),
)
