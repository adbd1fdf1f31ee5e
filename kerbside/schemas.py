"""Explicit schemas for messages, input tables and stored tables. Schema inference is never used."""

TELEMETRY_MESSAGE = """
    trip_id string, driver_id string, vehicle_id string, lat double, lon double, speed double,
    status string, fare double, timestamp string"""

EXPENSE_MESSAGE = """
    expense_id string, vehicle_id string, fuel_cost double, maintenance_cost double,
    distance_covered double, service_flag string, expense_date string, generated_at string"""

TOPIC = """
    message_id bigint, topic_partition int, topic_offset bigint, received_at timestamp,
    msg_key string, msg_value string"""

INPUTS = {
    "telemetry_raw": """
        message_id bigint, received_at timestamp, trip_id string, driver_id string,
        vehicle_id string, lat double, lon double, speed double, status string, fare double,
        event_time string""",
    "telemetry_topic": TOPIC,
    "expense_raw": f"message_id bigint, received_at timestamp, {EXPENSE_MESSAGE}",
    "expense_topic": TOPIC,
    "expense_files": "file_name string, line_no bigint, line_text string",
    "fleet_roster": "vehicle_id string, driver_id string",
    "log_lines": "line_id bigint, site string, log_source string, line_text string",
    "metric_samples": """
        site string, metric string, label_set string, sampled_at timestamp, sample_value double""",
    "alert_rules": """
        rule_name string, rule_kind string, metric string, other_metric string,
        label_filter string, comparator string, threshold double, hold_seconds int,
        severity string""",
}

EVENT = """
    message_id bigint, received_at timestamp, event_id string, trip_id string, driver_id string,
    vehicle_id string, latitude double, longitude double, speed double, status string,
    fare double, zone string, time_of_day string, event_timestamp timestamp"""

FLEET_METRICS = """
    window_start timestamp, window_end timestamp, zone string, time_of_day string,
    active_vehicles bigint, idle_vehicles bigint, enroute_vehicles bigint,
    on_trip_vehicles bigint, trips bigint, earnings double"""

CLAIM = """
    expense_id string, vehicle_id string, fuel_cost double, maintenance_cost double,
    distance_covered double, service_flag string, expense_date date, generated_at timestamp"""

# Claim lineage. Deduplication keeps the claim with the highest origin per vehicle and day.
CLAIM_ORIGIN = """
    feed int, received_at timestamp, message_id bigint, file_name string, line_no bigint"""

PROFITABILITY = """
    vehicle_id string, report_date date, earnings double, fuel_cost double,
    maintenance_cost double, operating_cost double, profit double, profit_margin double,
    distance_covered double, service_flag string, profitability_status string"""

REPORT_DETAIL = """
    vehicle_id string, report_date date, earnings double, operating_cost double, profit double,
    profit_margin double, service_flag string, profitability_status string"""

MAX_FARE_READING = """
    trip_id string, fare double, event_timestamp timestamp, message_id bigint, zone string,
    time_of_day string"""

DAILY_FARE = "vehicle_id string, report_date date, trip_id string, fare double"

EARNINGS = "zone string, time_of_day string, trips bigint, earnings double"

IDLE_TIME = """
    vehicle_id string, zone string, status string, last_seen_at timestamp,
    last_active_at timestamp, idle_minutes double"""

ALERT_STATE = """
    site string, rule_name string, label_set string, last_sampled_at timestamp, observed double,
    active_since timestamp, alert_state string, times_fired bigint"""

ALERT_TEXT = "rule_name string, summary string, description string, decimals int"

GAUGE = "metric string, label_set string, sample_value double"


def types(schema: str) -> dict[str, str]:
    """Parse a flat DDL schema from this module into an ordered map of column name to type name."""
    return dict(field.split() for field in schema.split(","))


def names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema from this module."""
    return list(types(schema))
