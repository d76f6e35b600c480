"""Declared schemas of the data the jobs read and write.

Schemas are declared rather than inferred: re-inference would turn the 32-bit
``Quantity`` into ``bigint`` and timestamps into strings.
"""

from pyspark.sql import types as T

# One transaction as it travels on the topic (eight nullable fields).
TRANSACTION_FIELDS = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
]

TRANSACTION = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.IntegerType()),
        T.StructField("InvoiceDate", T.StringType()),
        T.StructField("UnitPrice", T.DoubleType()),
        T.StructField("CustomerID", T.StringType()),
        T.StructField("Country", T.StringType()),
    ]
)

# A landed line: the transaction plus the time its micro-batch ran.
LANDED = T.StructType(TRANSACTION.fields + [T.StructField("processed_time", T.TimestampType())])

# A raw message as a stream source (or a dump of one) delivers it.
MESSAGE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The same from a source that includes headers.
HEADER = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])
MESSAGE_WITH_HEADERS = T.StructType(MESSAGE.fields + [T.StructField("headers", T.ArrayType(HEADER))])

# The loaded first sheet of a workbook.
SHEET = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.DoubleType()),
        T.StructField("InvoiceDate", T.TimestampType()),
        T.StructField("UnitPrice", T.DoubleType()),
        T.StructField("CustomerID", T.DoubleType()),
        T.StructField("Country", T.StringType()),
    ]
)

SCORING_REQUEST = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# The model store: a shared standardiser, k centres per model, and a registry.
SCALER = T.StructType(
    [
        T.StructField("feature", T.StringType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("scale", T.DoubleType()),
    ]
)

CENTERS = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("cluster", T.IntegerType()),
        T.StructField("center", T.ArrayType(T.DoubleType())),
    ]
)

REGISTRY = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("data_size", T.LongType()),
        T.StructField("silhouette_score", T.DoubleType()),
        T.StructField("training_time", T.TimestampType()),
    ]
)

# A model released for scoring, with its own standardiser and its centres in the order of their ids.
MODEL_RELEASE = T.StructType(
    [
        T.StructField("release", T.LongType()),
        T.StructField("released_at", T.TimestampType()),
        T.StructField("model", T.StringType()),
        T.StructField("silhouette_score", T.DoubleType()),
        T.StructField("quantity_mean", T.DoubleType()),
        T.StructField("quantity_scale", T.DoubleType()),
        T.StructField("price_mean", T.DoubleType()),
        T.StructField("price_scale", T.DoubleType()),
        T.StructField("centers", T.ArrayType(T.ArrayType(T.DoubleType()))),
    ]
)

# Output structs of the lifetime-value scoring.
LIFETIME_VALUE_PREDICTION = T.StructType(
    [
        T.StructField("estimated_clv", T.DoubleType()),
        T.StructField("annual_value_estimate", T.DoubleType()),
        T.StructField("three_year_value", T.DoubleType()),
        T.StructField("value_tier", T.StringType()),
    ]
)
