"""Explicit schemas for all datasets. Avoiding inference preserves partition column types."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
TIME = TimestampNTZType()


def columns(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns from keyword arguments."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# Maps the five sales fields from lake column names to the names used in CSV headers and messages.
FIELDS = {
    "year": "Year",
    "month": "Month",
    "make": "Make",
    "quantity": "Quantity",
    "pct": "Pct",
}

_RAW_FIELD_TYPES = dict.fromkeys(FIELDS, TEXT)
_PARSED_FIELD_TYPES = {
    "year": LONG,
    "month": LONG,
    "make": TEXT,
    "quantity": LONG,
    "pct": DOUBLE,
}

LANDED_FILES = columns(
    file_id=LONG, file_name=TEXT, feed=TEXT, landed_at=TIME, content=TEXT
)
FEED = columns(load_id=LONG, line_no=LONG, ingested_at=TIME, **_RAW_FIELD_TYPES)
AUDITED_LOADS = columns(
    load_id=LONG,
    ingested_at=TIME,
    lines=ArrayType(columns(**_RAW_FIELD_TYPES)),
    verdict=TEXT,
)
CLAIMED_FILES = columns(path=TEXT, load_id=LONG, cycle=LONG)

SALES = columns(**_PARSED_FIELD_TYPES, ingested_at=TIME, ingestion_date=TEXT)
REJECTS = columns(**_RAW_FIELD_TYPES, validation_errors=TEXT, ingestion_date=TEXT)

# Stored rows also include lineage columns, which are read as null from files that lack them.
BRONZE = StructType([*SALES, *columns(load_id=LONG, line_no=LONG)])
RAW_RECORD = columns(header=ArrayType(TEXT), fields=ArrayType(TEXT))
QUARANTINE = StructType(
    [*REJECTS, *columns(ingested_at=TIME, load_id=LONG, line_no=LONG), *RAW_RECORD]
)
SILVER = StructType([*SALES, *columns(load_id=LONG)])

SERVING = columns(
    manufacturer=TEXT, year_month=TEXT, quantity=LONG, market_share_pct=DOUBLE
)
SERVING_KEY = ("manufacturer", "year_month")
SERVED_MONTHS = columns(manufacturer=TEXT, months=ArrayType(TEXT), serving_version=LONG)

LOOKUP_REQUESTS = columns(
    request_id=LONG,
    requested_at=TIME,
    route_key=TEXT,
    path_parameters=columns(manufacturer=TEXT),
    query_parameters=columns(year=TEXT),
)
PUBLISH_RUNS = columns(
    run_id=LONG, run_name=TEXT, status=TEXT, started_at=TIME, stopped_at=TIME
)
BRAND_LIST = columns(manufacturer=TEXT)

DAILY_UNITS = columns(year=LONG, make=TEXT, quantity=LONG, ingestion_date=TEXT)
YEARLY_UNITS = columns(year=LONG, make=TEXT, total_units=LONG)
LEADERBOARD = StructType([*YEARLY_UNITS, *columns(ranking=LONG)])
BRAND_YEARS = StructType(
    [*LEADERBOARD, *columns(prev_year_units=LONG, entry_year=LONG)]
)
