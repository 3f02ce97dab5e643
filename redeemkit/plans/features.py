"""Jobs that add the model features to the offline log and the test receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from redeemkit import schemas
from redeemkit.operators import features, model
from redeemkit.operators.usage import preview
from redeemkit.plans import _sql as _q
from redeemkit.plans._common import offline_log, scoring_log
from redeemkit.sources.csv_io import profile_tables
from redeemkit.sources.tables import load_table


def discount_rate_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offline rows with the numeric discount parsed as the established features do."""
    return features.with_discount(offline_log(spark, tables_dir), "reference")


def discount_rate_feature_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offline rows with the discount as the fraction of the price saved."""
    return features.with_discount(offline_log(spark, tables_dir), "corrected")


def distance_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offline rows with the numeric distance, 11 for unknown."""
    return features.with_distance(offline_log(spark, tables_dir))


def redemption_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offline rows with the label: used within 15 integer date steps after receipt."""
    return features.with_label(offline_log(spark, tables_dir), "reference")


def redemption_label_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offline rows with the label: used 0 to 15 calendar days after receipt."""
    return features.with_label(offline_log(spark, tables_dir), "corrected")


def month_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offline rows with the receipt month from the date digits."""
    return features.with_month(offline_log(spark, tables_dir), "reference")


def month_feature_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offline rows with the calendar month of receipt."""
    return features.with_month(offline_log(spark, tables_dir), "corrected")


def weekday_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offline rows with the day-of-month weekday number."""
    return features.with_weekday(offline_log(spark, tables_dir), "reference")


def weekday_feature_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offline rows with the ISO weekday of receipt."""
    return features.with_weekday(offline_log(spark, tables_dir), "corrected")


def weekend_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offline rows with the day-of-month weekend flag."""
    return features.with_weekend_flag(offline_log(spark, tables_dir), "reference")


def weekend_flag_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offline rows flagged when received on a Saturday or Sunday."""
    return features.with_weekend_flag(offline_log(spark, tables_dir), "corrected")


def year_end_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offline rows flagged when the receipt month digits are 11 or 12."""
    return features.with_year_end_flag(offline_log(spark, tables_dir), "reference")


def year_end_flag_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offline rows flagged when received on a real November or December date."""
    return features.with_year_end_flag(offline_log(spark, tables_dir), "corrected")


def coupon_type_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offline rows with the coupon type from the shape of the discount text."""
    return features.with_coupon_type(offline_log(spark, tables_dir), "reference")


def coupon_type_feature_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offline rows with both colon forms typed as spend-threshold coupons."""
    return features.with_coupon_type(offline_log(spark, tables_dir), "corrected")


def training_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every offline row with all features and the label, nothing filled."""
    return features.build_features(offline_log(spark, tables_dir), True, "reference")


def training_features_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every offline row with all corrected features and the calendar label, nothing filled."""
    return features.build_features(offline_log(spark, tables_dir), True, "corrected")


def scoring_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every test receipt with all features, no label."""
    return features.build_features(scoring_log(spark, tables_dir), False, "reference")


def scoring_features_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every test receipt with all corrected features, no label."""
    return features.build_features(scoring_log(spark, tables_dir), False, "corrected")


def filled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training table with NULL and NaN model inputs set to 0."""
    return features.fill_features(training_features(spark, tables_dir))


def assembled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The offline rows with the six filled inputs packed into ``features`` beside the label."""
    packed = model.features_as_array(model.assemble_features(filled_features(spark, tables_dir)))
    return packed.select(*schemas.OFFLINE_COLUMNS, "features", "label")


#: Columns and order of the training feature preview.
PREVIEW_COLUMNS = ("User_id", "Merchant_id", "Coupon_id", "discount_rate_num", "distance_num", "month", "weekday", "is_weekend", "label")
PREVIEW_ORDER = ("User_id", "Merchant_id", "Coupon_id", "Date_received", "Date", "Discount_rate", "Distance")


def feature_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five training-feature rows in a fixed order, unfilled."""
    return preview(training_features(spark, tables_dir), PREVIEW_COLUMNS, PREVIEW_ORDER, 5)


def profile_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and column names of the model job's two inputs, as stored."""
    return profile_tables(
        offline_records=load_table(spark, tables_dir, "offline_records"),
        offline_test=load_table(spark, tables_dir, "offline_test"),
    )


# Reference SQL (DuckDB) restating each job over the tables as views. ----------


def _with(expr: str, name: str) -> str:
    return f"SELECT {_q.OFFLINE}, {expr} AS {name} FROM offline_records"


DISCOUNT_RATE_FEATURE_SQL = _with(_q.discount(), "discount_rate_num")
DISCOUNT_RATE_FEATURE_CORRECTED_SQL = _with(_q.discount(mode="corrected"), "discount_rate_num")
DISTANCE_FEATURE_SQL = _with(_q.distance(), "distance_num")
REDEMPTION_LABEL_SQL = _with(_q.label(), "label")
REDEMPTION_LABEL_CORRECTED_SQL = _with(_q.label(mode="corrected"), "label")
MONTH_FEATURE_SQL = _with(_q.month(), "month")
MONTH_FEATURE_CORRECTED_SQL = _with(_q.month(mode="corrected"), "month")
WEEKDAY_FEATURE_SQL = _with(_q.weekday(), "weekday")
WEEKDAY_FEATURE_CORRECTED_SQL = _with(_q.weekday(mode="corrected"), "weekday")
WEEKEND_FLAG_SQL = _with(_q.weekend(), "is_weekend")
WEEKEND_FLAG_CORRECTED_SQL = _with(_q.weekend(mode="corrected"), "is_weekend")
YEAR_END_FLAG_SQL = _with(_q.year_end(), "is_end_of_year")
YEAR_END_FLAG_CORRECTED_SQL = _with(_q.year_end(mode="corrected"), "is_end_of_year")
COUPON_TYPE_FEATURE_SQL = _with(_q.coupon_type(), "coupon_type")
COUPON_TYPE_FEATURE_CORRECTED_SQL = _with(_q.coupon_type(mode="corrected"), "coupon_type")

TRAINING_FEATURES_SQL = f"SELECT {_q.OFFLINE},\n       {_q.feature_select(True)}\nFROM offline_records"
TRAINING_FEATURES_CORRECTED_SQL = (
    f"SELECT {_q.OFFLINE},\n       {_q.feature_select(True, 'corrected')}\nFROM offline_records"
)
SCORING_FEATURES_SQL = f"SELECT {_q.SCORING},\n       {_q.feature_select(False)}\nFROM offline_test"
SCORING_FEATURES_CORRECTED_SQL = (
    f"SELECT {_q.SCORING},\n       {_q.feature_select(False, 'corrected')}\nFROM offline_test"
)

_FILLED = _q.filled_inputs("t.")

FILLED_FEATURES_SQL = f"""
SELECT {", ".join("t." + c for c in _q.OFFLINE.split(", "))},
       {_FILLED[0]} AS discount_rate_num, {_FILLED[1]} AS distance_num, t.label,
       {_FILLED[2]} AS month, {_FILLED[3]} AS weekday, {_FILLED[4]} AS is_weekend,
       {_FILLED[5]} AS is_end_of_year, t.coupon_type
FROM ({TRAINING_FEATURES_SQL}) t
"""

ASSEMBLED_FEATURES_SQL = f"""
SELECT {", ".join("t." + c for c in _q.OFFLINE.split(", "))},
       list_value({", ".join(f"CAST({f} AS DOUBLE)" for f in _FILLED)}) AS features,
       t.label
FROM ({TRAINING_FEATURES_SQL}) t
"""

FEATURE_PREVIEW_SQL = f"""
SELECT {", ".join(PREVIEW_COLUMNS)}
FROM ({TRAINING_FEATURES_SQL}) t
ORDER BY {", ".join(c + " ASC NULLS FIRST" for c in PREVIEW_ORDER)}
LIMIT 5
"""

PROFILE_INPUTS_SQL = """
SELECT 'offline_records' AS table_name, (SELECT COUNT(*) FROM offline_records) AS row_count,
       (SELECT list(column_name ORDER BY ordinal_position) FROM information_schema.columns
        WHERE table_name = 'offline_records') AS columns
UNION ALL
SELECT 'offline_test', (SELECT COUNT(*) FROM offline_test),
       (SELECT list(column_name ORDER BY ordinal_position) FROM information_schema.columns
        WHERE table_name = 'offline_test')
"""
