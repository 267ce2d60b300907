"""Typed schemas and the fixed vocabularies of the event model."""

from pyspark.sql import types as T

# The five funnel stages, in funnel order.
FUNNEL_STAGES = ("session_start", "view_item", "add_to_cart", "begin_checkout", "purchase")

# Fact-table flag column for each stage, same order as FUNNEL_STAGES.
STAGE_FLAGS = ("is_session_start", "is_view_item", "is_add_to_cart", "is_begin_checkout", "is_purchase")

# Device categories a clean session may carry.
ACCEPTED_DEVICES = ("mobile", "desktop", "tablet")

# Placeholder that means "no value" in device, OS, country and city.
NOT_SET = "(not set)"

# Source and medium labels that normalise to a common name.
SOURCE_MAP = {"(data deleted)": "Unknown", "<Other>": "Unknown", "(direct)": "Direct"}
MEDIUM_UNKNOWN = ("(data deleted)", "(none)", "<Other>")

# Text that stands for NULL inside the traffic surrogate key.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"

# Lifetime-value segment names by quartile 1..4.
SEGMENT_NAMES = ("Low", "Mid", "High", "VIP")

RAW_COLUMNS = (
    "event_date",
    "event_time",
    "event_name",
    "user_pseudo_id",
    "session_id",
    "device_category",
    "operating_system",
    "country",
    "city",
    "traffic_source",
    "traffic_medium",
    "purchase_revenue",
    "total_item_quantity",
)

REVENUE_TYPE = T.DecimalType(18, 2)
MONEY_SUM_TYPE = T.DecimalType(28, 2)

RAW_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.IntegerType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("device_category", T.StringType()),
        T.StructField("operating_system", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("traffic_source", T.StringType()),
        T.StructField("traffic_medium", T.StringType()),
        T.StructField("purchase_revenue", REVENUE_TYPE),
        T.StructField("total_item_quantity", T.IntegerType()),
    ]
)

RAW_LOAD_SCHEMA = T.StructType(RAW_SCHEMA.fields + [T.StructField("load_id", T.LongType())])

_PARAM_VALUE = T.StructType(
    [
        T.StructField("string_value", T.StringType()),
        T.StructField("int_value", T.LongType()),
        T.StructField("double_value", T.DoubleType()),
    ]
)

EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.StringType()),
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField(
            "event_params",
            T.ArrayType(T.StructType([T.StructField("key", T.StringType()), T.StructField("value", _PARAM_VALUE)])),
        ),
        T.StructField(
            "device",
            T.StructType([T.StructField("category", T.StringType()), T.StructField("operating_system", T.StringType())]),
        ),
        T.StructField("geo", T.StructType([T.StructField("country", T.StringType()), T.StructField("city", T.StringType())])),
        T.StructField(
            "traffic_source",
            T.StructType(
                [
                    T.StructField("name", T.StringType()),
                    T.StructField("medium", T.StringType()),
                    T.StructField("source", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "ecommerce",
            T.StructType(
                [
                    T.StructField("purchase_revenue", T.DoubleType()),
                    T.StructField("total_item_quantity", T.LongType()),
                    T.StructField("transaction_id", T.StringType()),
                ]
            ),
        ),
    ]
)

EXTRACT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

FACT_COLUMNS = (
    "session_id",
    "customer_id",
    "traffic_sk",
    "device_category",
    *STAGE_FLAGS,
    "session_revenue",
)

CUSTOMER_COLUMNS = ("customer_id", "main_country", "lifetime_value", "total_orders")

TRAFFIC_COLUMNS = ("traffic_sk", "traffic_source", "traffic_medium")
