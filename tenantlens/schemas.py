"""Declared schemas of the exported tables and of the documents inside them.

Reading with a declared schema (instead of inferring one) keeps column types stable
when a file is empty or a column is entirely null, and lets Spark prune columns and push
filters into the Parquet scan.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S = StringType()
TS = TimestampType()

CONNECTION_LISTING = _struct(
    ("connection_id", S),
    ("connection_name", S),
    ("gateway_id", S),
    ("connectivity_type", S),
    ("connection_path", S),
    ("connection_type", S),
    ("privacy_level", S),
    ("credential_type", S),
    ("single_sign_on_type", S),
    ("connection_encryption", S),
    ("skip_test_connection", BooleanType()),
    ("listed_at", TS),
)

# The eleven connection attributes stored in the inventory (the listing minus listed_at).
CONNECTION_COLUMNS = [f.name for f in CONNECTION_LISTING.fields if f.name != "listed_at"]

ASSIGNMENT_FIELDS = ["connection_role_assignment_id", "principal_id", "principal_type", "role"]

ASSIGNMENT_ELEMENT = _struct(*[(name, S) for name in ASSIGNMENT_FIELDS])

ASSIGNMENT_ROWS = _struct(
    ("connection_role_assignment_id", S),
    ("principal_id", S),
    ("principal_type", S),
    ("role", S),
    ("connection_id", S),
    ("fetch_seq", LongType()),
    ("fetched_at", TS),
)

ASSIGNMENT_PAGES = _struct(
    ("connection_id", S),
    ("page_seq", LongType()),
    ("fetched_at", TS),
    ("assignments", ArrayType(ASSIGNMENT_ELEMENT, True)),
)

DIRECTORY_OBJECTS = _struct(
    ("id", S),
    ("display_name", S),
    ("object_type", S),
    ("synced_at", TS),
)

PRINCIPAL_CACHE = _struct(
    ("principal_id", S),
    ("principal_name", S),
    ("resolved_at", TS),
)

PIPELINE_REQUESTS = _struct(
    ("spec_id", LongType()),
    ("payload", S),
    ("submitted_by", S),
    ("submitted_at", TS),
)

GRANT_REQUESTS = _struct(
    ("grant_id", LongType()),
    ("pipeline_id", S),
    ("payload", S),
    ("submitted_at", TS),
)

CREATED_PIPELINES = _struct(
    ("response", S),
    ("received_at", TS),
)

WORKSPACE_BINDINGS = _struct(
    ("pipeline_id", S),
    ("stage_order", IntegerType()),
    ("workspace_id", S),
    ("requested_at", TS),
)

EXPORT_SCHEMAS = {
    "connection_listing": CONNECTION_LISTING,
    "assignment_rows": ASSIGNMENT_ROWS,
    "assignment_pages": ASSIGNMENT_PAGES,
    "directory_objects": DIRECTORY_OBJECTS,
    "principal_cache": PRINCIPAL_CACHE,
    "pipeline_requests": PIPELINE_REQUESTS,
    "grant_requests": GRANT_REQUESTS,
    "created_pipelines": CREATED_PIPELINES,
    "workspace_bindings": WORKSPACE_BINDINGS,
}

# The stored connections table: eleven connection columns, then the four assignment ones.
INVENTORY = _struct(*[(f.name, f.dataType) for f in CONNECTION_LISTING.fields
                      if f.name != "listed_at"],
                    *[(name, S) for name in ASSIGNMENT_FIELDS])

PRINCIPALS = _struct(("principal_id", S), ("principal_name", S))

ACCESS_REPORT_COLUMNS = [
    "connection_id",
    "connection_name",
    "gateway_id",
    "connectivity_type",
    "connection_path",
    "connection_type",
    "principal_id",
    "principal_type",
    "principal_name",
    "role",
]

# A created deployment pipeline as the service returns it.
CREATED_PIPELINE_DOC = _struct(
    ("id", S),
    ("displayName", S),
    ("description", S),
    ("stages", ArrayType(_struct(
        ("id", S),
        ("displayName", S),
        ("description", S),
        ("isPublic", BooleanType()),
    ), True)),
)
