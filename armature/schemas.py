"""Declared schemas of the tables the jobs read and write.

Visitor ids look like decimals (two digit runs joined by a dot), so every file
read declares its schema: inferring it would turn ids into doubles and lose
digits.
"""

from __future__ import annotations

from pyspark.sql import types as T

UNIT = "user_pseudo_id"
VARIANT = "test_version"
EXPOSURE = "page_view"
CONVERSION = "purchase_click"

PARAM_VALUE = T.StructType(
    [
        T.StructField("string_value", T.StringType()),
        T.StructField("int_value", T.LongType()),
    ]
)

PARAM_LIST = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", PARAM_VALUE)])
)

PARAM_MAP = T.MapType(T.StringType(), PARAM_VALUE)

DEVICE = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("operating_system", T.StringType()),
        T.StructField("browser", T.StringType()),
    ]
)

GEO = T.StructType([T.StructField("country", T.StringType())])


def raw_events(params: T.DataType = PARAM_LIST) -> T.StructType:
    """Raw page-tag events: one row per event, parameters as a key/value list or map."""
    return T.StructType(
        [
            T.StructField("event_date", T.StringType()),
            T.StructField("event_timestamp", T.TimestampType()),
            T.StructField("event_name", T.StringType()),
            T.StructField("event_params", params),
            T.StructField("user_pseudo_id", T.StringType()),
            T.StructField("device", DEVICE),
            T.StructField("geo", GEO),
        ]
    )


RAW_EVENTS = raw_events(PARAM_LIST)
CONNECTOR_EVENTS = raw_events(PARAM_MAP)

BASE_EVENTS = T.StructType(
    [
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("test_version", T.StringType()),
    ]
)

VISITOR_RESULTS = T.StructType(
    [
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("test_version", T.StringType()),
        T.StructField("is_converted", T.BooleanType(), False),
    ]
)

PARSED_FEEDBACK = T.StructType(
    [
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("test_version", T.StringType()),
        T.StructField("comment_text", T.StringType()),
        T.StructField("star_rating", T.IntegerType()),
        T.StructField("time_to_convert_seconds", T.DoubleType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
    ]
)

FEEDBACK_DOCUMENTS = T.StructType(
    [
        T.StructField("_id", T.StructType([T.StructField("$oid", T.StringType())])),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("test_version", T.StringType()),
        T.StructField("comment_text", T.StringType()),
        T.StructField("star_rating", T.IntegerType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("time_to_convert_seconds", T.DoubleType()),
        T.StructField("timestamp", T.DoubleType()),
    ]
)

FEEDBACK_LINES = T.StructType(
    [
        T.StructField("export_file", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("document", T.StringType()),
    ]
)

FEEDBACK_BY_TAG = T.StructType(
    [
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("test_version", T.StringType()),
        T.StructField("comment_text", T.StringType()),
        T.StructField("star_rating", T.IntegerType()),
        T.StructField("time_to_convert_seconds", T.DoubleType()),
        T.StructField("feedback_tag", T.StringType()),
    ]
)

ARMS = T.StructType(
    [
        T.StructField("test_version", T.StringType()),
        T.StructField("page_path", T.StringType()),
        T.StructField("page_title", T.StringType()),
        T.StructField("button_color", T.StringType()),
        T.StructField("planned_share", T.DoubleType()),
    ]
)


def check_schema(actual: T.StructType, declared: T.StructType, what: str) -> None:
    """Fail when a table's columns or types differ from its declared schema.

    Nullability is not compared: Parquet writers differ in what they mark as
    required, and the jobs treat every column as nullable.
    """

    def shape(dt: T.DataType):
        if isinstance(dt, T.StructType):
            return tuple((f.name, shape(f.dataType)) for f in dt.fields)
        if isinstance(dt, T.ArrayType):
            return ("array", shape(dt.elementType))
        if isinstance(dt, T.MapType):
            return ("map", shape(dt.keyType), shape(dt.valueType))
        return dt.simpleString()

    if shape(actual) != shape(declared):
        raise ValueError(
            f"{what}: schema {actual.simpleString()} differs from declared {declared.simpleString()}"
        )
