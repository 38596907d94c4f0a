"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; nothing round-trips through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hour key given to rows without a time; no real instant maps to it, so those
# rows form one bucket per card of their own.
NULL_HOUR_KEY = -(2 ** 62)


def flag(predicate: Column) -> Column:
    """0/1 integer flag of a predicate; a NULL predicate gives 0."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def hit(flag_col: Column | str, label: Column | str = "is_fraud") -> Column:
    """1 when the flag is 1 on a row labelled fraud, else 0."""
    f = F.col(flag_col) if isinstance(flag_col, str) else flag_col
    y = F.col(label) if isinstance(label, str) else label
    return flag((f == 1) & (y == 1))


def _int_div(a: Column, b: Column) -> Column:
    """Exact floor division of non-negative decimal(38,0) integers."""
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")


def _half_up(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero to an integer, for ``den > 0``.

    Both arguments are integral; the result is exact decimal(38,0).
    """
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    magnitude = _int_div(F.abs(n) * F.lit(2) + d, d * F.lit(2))
    return F.when(n < 0, -magnitude).otherwise(magnitude)


def pct(numerator: Column, denominator: Column) -> Column:
    """``100 * n / d`` rounded half away from zero to 2 places, as double.

    Exact: the result in hundredths is ``10000 * n / d`` rounded half away
    from zero in integer arithmetic.  NULL when ``d`` is 0 or NULL.
    """
    d = denominator.cast("long")
    hundredths = _half_up(numerator.cast("decimal(38,0)") * F.lit(10000), d)
    value = hundredths.cast("double") / F.lit(100.0)
    return F.when(d.isNull() | (d == 0), F.lit(None).cast("double")).otherwise(value)


def ratio(numerator: Column, denominator: Column) -> Column:
    """``n / d`` as double; NULL when ``d`` is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def half_up_cents_mean(total: Column, count: Column) -> Column:
    """Exact mean of a money column, rounded half away from zero to cents, as double.

    ``total`` is the decimal(., 2) sum and ``count`` the number of summed values.
    """
    cents = (total * F.lit(100)).cast("decimal(38,0)")
    value = _half_up(cents, count).cast("double") / F.lit(100.0)
    return F.when(count.isNull() | (count == 0), F.lit(None).cast("double")).otherwise(value)


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 UTC."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_seconds(c)


def hour_key(ts: Column | str) -> Column:
    """Index of the UTC clock hour (calendar date and hour) of a timestamp.

    NULL times map to :data:`NULL_HOUR_KEY`, so they share one bucket.
    """
    return F.coalesce(F.floor(epoch_seconds(ts) / F.lit(3600)), F.lit(NULL_HOUR_KEY).cast("long"))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(epoch_seconds(ts) / F.lit(86400)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """UTC hour of day, 0-23."""
    return F.pmod(F.floor(epoch_seconds(ts) / F.lit(3600)), F.lit(24)).cast("int")


def month_start(ts: Column | str) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def norm_category(c: Column | str) -> Column:
    """Category trimmed of white space and lower-cased."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(col))


def norm_state(c: Column | str) -> Column:
    """State trimmed and upper-cased."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(col))


#: White space of Unicode, as a set of characters to trim.
WHITE_SPACE = "".join(map(chr, [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


def trim_space(c: Column | str) -> Column:
    """Text without white space of any kind at its ends."""
    return F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(WHITE_SPACE))


def fold_merchant(c: Column | str) -> Column:
    """Merchant name trimmed and case-folded; NULL when empty.

    Upper case first: it writes out letters whose capitals take two, such as
    a sharp s, so that both spellings meet.  The trim stands between the two
    because the optimizer drops an upper case directly inside a lower case.
    The dotless i is set aside, since its capital is that of the dotted one.
    """
    col = F.col(c) if isinstance(c, str) else c
    folded = F.lower(trim_space(F.upper(F.replace(col, F.lit("\u0131"), F.lit("\ue000")))))
    return F.when(folded == "", F.lit(None)).otherwise(folded)
