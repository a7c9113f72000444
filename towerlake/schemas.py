"""Column names and schemas for the lake's tables.

A *batch* is one day's input. Its date, ``processing_date``, is part of every key and partitions every layer,
so loading multiple days in one job produces the same tables as loading them one at a time.
"""

BATCH_COLUMN = "processing_date"

# Columns required in every daily file, in the order reports list them.
REQUIRED_COLUMNS = (
    "tower_id",
    "region",
    "timestamp",
    "signal_strength",
    "data_volume_mb",
)
NUMERIC_COLUMNS = ("tower_id", "timestamp", "signal_strength", "data_volume_mb")

READING_KEY = ("tower_id", "timestamp")
BATCH_KEY = (BATCH_COLUMN, *READING_KEY)
READING_VALUE_COLUMNS = ("region", "signal_strength", "data_volume_mb")

# The network's regions. Readings with an unknown region are kept; only reports distinguish them.
KNOWN_REGIONS = ("NORTH", "SOUTH", "EAST", "WEST")
MISSING_REGION = "NONE"

_RAW_FIELDS = "tower_id string, region string, timestamp string, signal_strength string, data_volume_mb string"
_TYPED_FIELDS = """
    tower_id bigint, region string, timestamp bigint, signal_strength double, data_volume_mb double,
    event_time timestamp, date date, hour int
"""
_LINEAGE_FIELDS = (
    "source_order bigint, source_file string, ingestion_timestamp timestamp"
)

# Extra source columns are stored in a map keyed by their exact names. Silver also stores each as its own column.
_EXTRA_FIELDS = "extra_columns map<string, string>"

# Input schemas for upstream systems: raw rows with lineage, and cleaned rows from earlier loads.
RAW_READINGS_SCHEMA = f"{_RAW_FIELDS}, {_LINEAGE_FIELDS}, processing_date date"
CLEAN_READINGS_SCHEMA = """
    tower_id bigint, region string, timestamp bigint, signal_strength double, data_volume_mb double,
    event_time timestamp, processing_date date
"""

BRONZE = f"{_RAW_FIELDS}, {_EXTRA_FIELDS}, malformed boolean, {_LINEAGE_FIELDS}, processing_date date"

# repaired_columns is populated only for rows recovered from quarantine.
SILVER = f"{_TYPED_FIELDS}, {_EXTRA_FIELDS}, repaired_columns array<string>, {_LINEAGE_FIELDS}, processing_date date"

QUARANTINE_SCHEMA = f"""
    reason string, kept_source_order bigint, {_RAW_FIELDS}, {_EXTRA_FIELDS}, {_LINEAGE_FIELDS}, processing_date date
"""

# One job writes both silver and quarantine, so the raw strings are nested in a struct alongside the typed columns.
QUARANTINE_FILES_SCHEMA = f"""
    reason string, kept_source_order bigint, raw struct<{_RAW_FIELDS}>, {_EXTRA_FIELDS}, {_LINEAGE_FIELDS},
    processing_date date
"""

GOLD_HOURLY = """
    date date, hour int, region string, total_data_volume_mb double, avg_signal_strength double, record_count bigint,
    min_signal double, max_signal double, load_timestamp timestamp, processing_date date
"""

GOLD_DAILY = """
    date date, region string, daily_data_volume_mb double, daily_avg_signal_strength double, daily_records bigint,
    min_signal double, max_signal double, data_volume_gb double, load_timestamp timestamp, processing_date date
"""

QUALITY_REPORT_SCHEMA = f"""
    initial_count bigint, final_count bigint, removed_count bigint, duplicate_count bigint, bad_type_count bigint,
    lag_days int, missing_columns array<string>, null_rates map<string, struct<nulls: bigint, pct: double>>,
    signal_out_of_range_count bigint, anomalies_sample array<struct<source_order bigint, {_TYPED_FIELDS},
    {_EXTRA_FIELDS}, source_file string, ingestion_timestamp timestamp>>, created_at timestamp, processing_date date
"""

QUALITY_METRICS_SCHEMA = "metric string, value bigint, processing_date date"

LOAD_CHECKS_SCHEMA = "metric string, value double, warn boolean, checked_at timestamp, processing_date date"

GATE_CHECKS_SCHEMA = "check string, severity string, passed boolean, checked_at timestamp, processing_date date"

TOWER_SKETCHES_SCHEMA = (
    "date date, region string, readings bigint, towers binary, processing_date date"
)
