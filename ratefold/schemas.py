"""Declared schemas of the landing tables and the tables built from them.

Every identifier (NPI, TIN, group id, billing and service codes) is text.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 columns of a payer rate export, in file order.
RATE_LANDING_COLUMNS = [
    "reporting_entity_type", "reporting_entity_name", "name", "description",
    "negotiated_type", "negotiated_rate", "negotiation_arrangement", "billing_code",
    "billing_code_type", "billing_class", "service_code", "expiration_date",
    "provider_references",
]

# The 4 columns of a provider export, in file order.
PROVIDER_LANDING_COLUMNS = ["provider_group_id", "tin_type", "npi", "tin_value"]

RATE_LANDING_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RATE_LANDING_COLUMNS])
PROVIDER_LANDING_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in PROVIDER_LANDING_COLUMNS])

# Where each line came from: the file path under the stage and its line number.
LINE_ORIGIN_FIELDS = [
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
]

RATE_LINES_SCHEMA = T.StructType(
    LINE_ORIGIN_FIELDS + [T.StructField("file_modified_at", T.TimestampType())]
    + list(RATE_LANDING_SCHEMA.fields))
GROUP_LINES_SCHEMA = T.StructType(
    LINE_ORIGIN_FIELDS + [T.StructField("file_modified_at", T.TimestampType())]
    + list(PROVIDER_LANDING_SCHEMA.fields))

RATES_SCHEMA = T.StructType([
    T.StructField("reporting_entity_type", T.StringType()),
    T.StructField("reporting_entity_name", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("negotiated_type", T.StringType()),
    T.StructField("negotiated_rate", T.DecimalType(10, 2)),
    T.StructField("negotiation_arrangement", T.StringType()),
    T.StructField("billing_code", T.StringType()),
    T.StructField("billing_code_type", T.StringType()),
    T.StructField("billing_class", T.StringType()),
    T.StructField("service_code", T.StringType()),
    T.StructField("expiration_date", T.DateType()),
    T.StructField("provider_group_id", T.StringType()),
])
RATES_COLUMNS = RATES_SCHEMA.fieldNames()

PROVIDERS_COLUMNS = ["npi", "provider_group_id", "tin_type", "tin_value"]

FLATTENED_RATES_COLUMNS = [
    "name", "description", "billing_class", "billing_code", "billing_code_type",
    "negotiated_rate", "provider_group_id", "npi",
]

RATES_EXPANDED_COLUMNS = [
    "service_code_array" if c == "service_code" else c for c in RATES_COLUMNS
] + ["service_code"]

# Ingest bookkeeping.
# An upload cut into slices, since it may be larger than one binary value can hold.
UPLOAD_SLICES_SCHEMA = T.StructType([
    T.StructField("data_file", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("slice_no", T.LongType()),
    T.StructField("content", T.BinaryType()),
])
TASK_RUNS_SCHEMA = T.StructType([
    T.StructField("data_file", T.StringType()),
    T.StructField("task_name", T.StringType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("task_ret_status", T.StringType()),
    T.StructField("inserted_at", T.TimestampType()),
])
# Status records of all ingest runs of a file, earlier ones included.
STATUS_LOG_SCHEMA = T.StructType(
    [TASK_RUNS_SCHEMA["data_file"], T.StructField("run_started_at", T.TimestampType()),
     *TASK_RUNS_SCHEMA.fields[1:]])
TASK_RANGES_SCHEMA = T.StructType([
    T.StructField("bucket", T.StringType()),
    T.StructField("data_file", T.StringType()),
    T.StructField("assigned_task_name", T.StringType()),
    T.StructField("from_idx", T.LongType()),
    T.StructField("to_idx", T.LongType()),
    T.StructField("segments_record_count", T.LongType()),
    T.StructField("inserted_at", T.TimestampType()),
])

# Uploaded payer documents: one row per upload, bytes as stored.
PAYER_FILES_SCHEMA = T.StructType([
    T.StructField("data_file", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("content", T.BinaryType()),
])
