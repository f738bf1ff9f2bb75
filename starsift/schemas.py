"""Names, schemas and value constraints for the five raw datasets."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The source data's null placeholder, and the fill values that cleaning uses for missing data.
NULL_PLACEHOLDER = "None"
MISSING_TEXT = "NA"
MISSING_CATEGORY = "unknownCategory"

MAX_ID_LENGTH = 22
MAX_STATE_LENGTH = 2
OPEN_FLAGS = (0, 1)

ID_COLUMNS = ("review_id", "user_id", "business_id")
LONG_TEXT_COLUMNS = ("text", "friends")
SIGNUP_COLUMN = "member_since"
NESTED_COLUMNS = ("attributes", "hours")
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
ATTRIBUTES = (
    "AcceptsCards",
    "Alcohol",
    "BikeParking",
    "Delivery",
    "GoodForKids",
    "NoiseLevel",
    "OutdoorSeating",
    "Parking",
    "PriceRange",
    "WiFi",
)
VOTES = ("useful", "funny", "cool")
USER_COUNTERS = ("review_count", *VOTES, "fans")
COMPLIMENTS = tuple(
    f"compliment_{kind}"
    for kind in "hot more profile cute list note plain cool funny writer photos".split()
)


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


BUSINESS_SCHEMA = StructType(
    _fields(
        StringType(), "business_id", "name", "address", "city", "state", "postal_code"
    )
    + _fields(DoubleType(), "latitude", "longitude", "stars")
    + _fields(LongType(), "review_count", "is_open")
    + _fields(StringType(), "categories")
    + _fields(StructType(_fields(StringType(), *ATTRIBUTES)), "attributes")
    + _fields(StructType(_fields(StringType(), *sorted(WEEKDAYS))), "hours")
)
CHECKIN_SCHEMA = StructType(_fields(StringType(), "business_id", "date"))
REVIEW_SCHEMA = StructType(
    _fields(StringType(), *ID_COLUMNS)
    + _fields(DoubleType(), "stars")
    + _fields(StringType(), "date", "text")
    + _fields(LongType(), *VOTES)
)
USER_SCHEMA = StructType(
    _fields(StringType(), "user_id", "name")
    + _fields(LongType(), "review_count")
    + _fields(StringType(), SIGNUP_COLUMN, "friends")
    + _fields(LongType(), *VOTES, "fans")
    + _fields(StringType(), "elite")
    + _fields(DoubleType(), "average_stars")
    + _fields(LongType(), *COMPLIMENTS)
)
TIP_SCHEMA = StructType(
    _fields(StringType(), "user_id", "business_id", "date", "text")
    + _fields(LongType(), "compliment_count")
)

_UPDATE_HEADER = _fields(LongType(), "update_id") + _fields(
    TimestampNTZType(), "changed_at"
)
BUSINESS_UPDATE_SCHEMA = StructType(_UPDATE_HEADER + BUSINESS_SCHEMA.fields)
REVIEW_UPDATE_SCHEMA = StructType(_UPDATE_HEADER + REVIEW_SCHEMA.fields)
DELIVERED_LINE_SCHEMA = StructType(
    _fields(LongType(), "line_id")
    + _fields(StringType(), "dataset", "file_name")
    + _fields(TimestampNTZType(), "received_at")
    + _fields(StringType(), "raw_line")
)

# Dataset names mapped to table names, in the order the jobs process them.
DATASET_TABLES = {
    "business": "businesses",
    "checkin": "checkins",
    "review": "reviews",
    "user": "user_profiles",
    "tip": "tips",
}
TABLE_SCHEMAS = {
    "businesses": BUSINESS_SCHEMA,
    "checkins": CHECKIN_SCHEMA,
    "reviews": REVIEW_SCHEMA,
    "user_profiles": USER_SCHEMA,
    "tips": TIP_SCHEMA,
    "business_updates": BUSINESS_UPDATE_SCHEMA,
    "review_updates": REVIEW_UPDATE_SCHEMA,
    "json_lines": DELIVERED_LINE_SCHEMA,
}
DATASET_SCHEMAS = {
    dataset: TABLE_SCHEMAS[table] for dataset, table in DATASET_TABLES.items()
}
