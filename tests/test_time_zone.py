"""Calendar dates and clock hours are UTC whatever the session time zone."""

import os

from cardwatch.operators import reports, sequences
from cardwatch.operators.rules import flag_transactions
from cardwatch.sources.tables import load_transactions

from tests.oracle import spark_rows


def test_results_do_not_depend_on_session_zone(spark, data_root):
    tx = load_transactions(spark, os.path.join(data_root, "sf0.001"))

    def run():
        flagged = flag_transactions(tx)
        return (spark_rows(reports.daily_alert_summary(flagged)),
                spark_rows(flagged.select("trans_num", "velocity_flag")),
                spark_rows(sequences.rolling_30d_card_baseline(tx)))

    spark.conf.set("spark.sql.session.timeZone", "UTC")
    utc = run()
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert run() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
