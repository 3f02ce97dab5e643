"""Fixed schemas of the coupon logs and of the merchant summary export."""

from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

#: Online interaction log, seven text columns in file order.
ONLINE_COLUMNS = ("User_id", "Merchant_id", "Action", "Coupon_id", "Discount_rate", "Date_received", "Date")

#: Offline receipt and purchase log, seven text columns in file order.
OFFLINE_COLUMNS = ("User_id", "Merchant_id", "Coupon_id", "Discount_rate", "Distance", "Date_received", "Date")

#: Offline receipts to score: the offline columns without the use date.
SCORING_COLUMNS = OFFLINE_COLUMNS[:-1]

#: Merchant consumption summary as exported: the ID and three class counts.
SUMMARY_COLUMNS = ("Merchant_id", "negative_count", "normal_count", "positive_count")


def text_schema(columns) -> StructType:
    """All-text, all-nullable schema, bound to CSV fields by position."""
    return StructType([StructField(c, StringType(), True) for c in columns])


ONLINE_SCHEMA = text_schema(ONLINE_COLUMNS)
OFFLINE_SCHEMA = text_schema(OFFLINE_COLUMNS)
SCORING_SCHEMA = text_schema(SCORING_COLUMNS)
SUMMARY_TEXT_SCHEMA = text_schema(SUMMARY_COLUMNS)

#: The summary with integer counts, as written by the merchant job and reloaded.
SUMMARY_SCHEMA = StructType(
    [StructField("Merchant_id", StringType(), True)]
    + [StructField(c, LongType(), True) for c in SUMMARY_COLUMNS[1:]]
)

#: Raw lines of the daily online CSV files.
FEED_SCHEMA = StructType(
    [
        StructField("file_name", StringType(), True),
        StructField("line_no", LongType(), True),
        StructField("ingested_at", TimestampType(), True),
        StructField("line", StringType(), True),
    ]
)

#: The six model inputs, in the order they are packed into the feature vector.
MODEL_INPUTS = ("discount_rate_num", "distance_num", "month", "weekday", "is_weekend", "is_end_of_year")
