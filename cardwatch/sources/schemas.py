"""Declared schemas of the monitoring tables.

Inputs are always read with these schemas, never inferred, so a column
that drifts in type fails at read time instead of deep inside a job.
"""

from pyspark.sql import types as T

CARD_TXN = T.StructType([
    T.StructField("trans_num", T.StringType()),
    T.StructField("cc_num", T.LongType()),
    T.StructField("trans_date_trans_time", T.TimestampType()),
    T.StructField("amt", T.DecimalType(18, 2)),
    T.StructField("category", T.StringType()),
    T.StructField("merchant", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("is_fraud", T.IntegerType()),
    T.StructField("ingested_at", T.TimestampType()),
])

CARD_HOLDER = T.StructType([
    T.StructField("cc_num", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("dob", T.DateType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zip", T.StringType()),
    T.StructField("city_pop", T.LongType()),
    T.StructField("job", T.StringType()),
    T.StructField("card_opened", T.DateType()),
])

CHARGEBACK = T.StructType([
    T.StructField("case_id", T.LongType()),
    T.StructField("trans_num", T.StringType()),
    T.StructField("cc_num", T.LongType()),
    T.StructField("filed_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("reason_code", T.StringType()),
    T.StructField("disputed_amt", T.DecimalType(18, 2)),
])

SPEND_CATEGORY = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("description", T.StringType()),
])

RULE_SETTING = T.StructType([
    T.StructField("rule_id", T.IntegerType()),
    T.StructField("rule_name", T.StringType()),
    T.StructField("flag_column", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("categories", T.ArrayType(T.StringType())),
    T.StructField("counts_to_score", T.BooleanType()),
    T.StructField("enabled", T.BooleanType()),
])

TABLES = {
    "card_txn": CARD_TXN,
    "card_holder": CARD_HOLDER,
    "chargeback": CHARGEBACK,
    "spend_category": SPEND_CATEGORY,
    "rule_setting": RULE_SETTING,
}

# Column order of a transaction once it leaves the feed.
TXN_COLUMNS = [f.name for f in CARD_TXN.fields]
