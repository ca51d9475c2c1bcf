"""Explicit schemas for all datasets the warehouse reads and writes.

All fields are nullable and ids are 64-bit. Timestamps are ``TIMESTAMP_NTZ``, so results do not
depend on the session time zone.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INTEGER = LongType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()


def record(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


FLIGHT = record(
    flight_id=INTEGER,
    departure_airport=TEXT,
    destination_airport=TEXT,
    departing_timestamp=TIMESTAMP,
    duration_hours=INTEGER,
    price_baht=INTEGER,
    flight_class=TEXT,
)
BOOKING = record(
    booking_id=INTEGER,
    booking_timestamp=TIMESTAMP,
    flight_id=INTEGER,
    customer_id=INTEGER,
    quantity=INTEGER,
)
CUSTOMER = record(
    customer_id=INTEGER,
    first_name=TEXT,
    last_name=TEXT,
    email=TEXT,
    phone=TEXT,
    country_code=TEXT,
)
FACT = record(
    FLIGHT,
    booking_id=INTEGER,
    booking_timestamp=TIMESTAMP,
    customer_id=INTEGER,
    quantity=INTEGER,
)

RAW_AIRPORT = record(
    airport_code=TEXT,
    airport_name=TEXT,
    city_name=TEXT,
    country_name=TEXT,
    country_code=TEXT,
    time_zone=TEXT,
    city_name_geo_name_id=TEXT,
    country_name_geo_name_id=TEXT,
    coordinates=TEXT,
)
RAW_COUNTRY = record(
    row_index=INTEGER, country=TEXT, dial_prefix=TEXT, iso_codes=TEXT, population=TEXT
)

FLIGHT_CAPACITY = record(flight_id=INTEGER, seat_capacity=INTEGER)

EXPORT_LINE = record(line_no=INTEGER, line=TEXT)
FILE_LINE = record(file_name=TEXT, line_no=INTEGER, line=TEXT)
STORED_PAGE = record(page_id=INTEGER, fetched_at=TIMESTAMP, url=TEXT, html=TEXT)

FLIGHT_UPDATE = record(
    record(update_id=INTEGER, updated_at=TIMESTAMP, is_deleted=BooleanType()), FLIGHT
)
CUSTOMER_UPDATE = record(record(update_id=INTEGER, updated_at=TIMESTAMP), CUSTOMER)

CUSTOMER_ATTRIBUTES = [name for name in CUSTOMER.names if name != "customer_id"]

# Column headers exactly as they appear in the airport and country source files.
AIRPORT_HEADERS = [
    "Airport Code",
    "Airport Name",
    "City Name",
    "Country Name",
    "Country Code",
    "Time Zone",
    "City Name geo_name_id",
    "Country Name geo_name_id",
    "coordinates",
]
COUNTRY_HEADERS = ["COUNTRY", "DIAL PREFIX", "ISO CODES", "POPULATION"]
