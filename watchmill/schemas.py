"""Explicit schemas for inputs and stored tables. Schema inference is never used."""

BRONZE_EVENTS = """
    _id string, _index string, _type string, _score double,
    _source struct<Contract: string, Mac: string, TotalDuration: bigint, AppName: string>,
    file_date date, line_no bigint"""

# Read all leaf fields as strings so a type mismatch affects one field, not the whole record.
LANDING_EVENT = """
    _id string, _index string, _type string, _score string,
    _source struct<Contract: string, Mac: string, TotalDuration: string, AppName: string>"""

LANDING_LINES = (
    "file_name string, uploaded_at timestamp, line_no bigint, line_text string"
)

DATED_LINES = LANDING_LINES + ", file_date date"

UPLOAD_DECISIONS = """
    file_name string, uploaded_at timestamp, decision string, reject_reason string, name_ok boolean,
    line_count bigint, blank_lines bigint, object_lines bigint, corrupt_lines bigint,
    incomplete_lines bigint, non_digit_durations bigint, accepted boolean"""

OUI_REGISTRY = (
    "assignment string, organization_name string, organization_address string"
)

OUI_LOOKUP = (
    "oui_hex string, manufacturer string, country_code string, address_raw string"
)

APP_SEGMENTS = "apps string, segment string"

CONTRACT_REGIONS = "prefix string, region_name string"

SILVER = """
    event_id string, contract_id string, total_duration_seconds bigint, app_name string,
    batch_date string, event_date date, fraud_reasons string, device_mac string,
    device_flag string, is_fraudulent boolean"""

# Sort order within each date partition. Improves compression here and in all downstream models.
SILVER_SORT_COLUMNS = ("contract_id", "device_mac")

ENRICHED = """
    event_id string, contract_id string, device_mac string, mac_oui string, app_name string,
    total_duration_seconds bigint, total_duration_minutes double, batch_date string,
    view_year string, view_month string, view_day string, app_segment string,
    device_manufacturer string, device_country string"""

FACT_VIEWS = """
    fact_view_key string, contract_key string, app_key string, device_key string, date_key int,
    total_duration_seconds bigint, total_duration_minutes double, duration_seconds bigint"""

FACT_BY_LOOKUP = """
    fact_key string, event_id string, app_key string, device_key string, contract_key string,
    date_key string, total_duration_seconds bigint, total_duration_minutes double"""

DIM_APP = "app_key string, app_name string, app_category string"

DIM_CONTRACT = "contract_key string, contract_id string, customer_segment string"

DIM_DEVICE = """
    device_key string, device_mac string, oui_prefix string, manufacturer string,
    country_code string, device_type string"""

DIM_DATE = """
    date_key int, full_date date, month string, day_of_week int, day_of_month int,
    week_of_year int, quarter_of_year int, year_number int, is_holiday boolean"""

ONE_BIG_TABLE = """
    fact_view_key string, duration_seconds bigint, duration_minutes double, event_date date,
    day_of_week int, month string, year_number int, quarter_of_year int, device_mac string,
    manufacturer string, device_origin string, device_type string, app_name string,
    app_category string, contract_id string, customer_segment string"""

DAILY_APP_MART = """
    pk string, batch_date string, app_name string, total_sessions bigint,
    unique_contracts bigint, unique_devices bigint, total_seconds bigint, total_hours double,
    avg_minutes_per_session double"""

AUDIENCE_SKETCHES = """
    batch_date string, app_name string, session_count bigint, contracts binary, devices binary"""
