"""Column expressions shared by the operators."""

from cardwatch.functions.columns import (
    flag, hit, pct, ratio, half_up_cents_mean, epoch_seconds, hour_key, utc_date,
    utc_hour, month_start, norm_category, norm_state, fold_merchant, NULL_HOUR_KEY,
)
