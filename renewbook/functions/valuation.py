"""Valuation expressions.

All money stays in exact decimal arithmetic and is rounded once per measure,
half away from zero.  Operand types are pinned so Spark's decimal precision
rules never drop the digits a correct rounding needs.
"""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from renewbook.config import DEFAULT_FX_RATES

LINE_VALUE_TYPE = "decimal(20,4)"
TERM_TYPE = "decimal(5,1)"
RATE_TYPE = "decimal(6,5)"
CENTS_TYPE = "decimal(20,2)"
# Numerators of a division carry at most nine decimals (five of a rate, four
# of a price); 31 digits leave 22 for the integer part and let the quotient by
# a decimal(5,1) term keep 15 decimals, far more than one rounding to cents needs.
NUMERATOR_TYPE = "decimal(31,9)"
_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_31_DAYS = 31 * _MICROS_PER_DAY


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def agreement_label(number, revision) -> Column:
    """'<number>:<revision>'; a NULL part is written as empty text."""
    return F.concat(
        F.coalesce(_col(number), F.lit("")),
        F.lit(":"),
        F.coalesce(_col(revision).cast("string"), F.lit("")),
    )


def _micros_of_day(ts: Column) -> Column:
    seconds = F.extract(F.lit("SECOND"), ts)  # decimal(8,6), fraction included
    whole = F.hour(ts).cast("long") * 3600 + F.minute(ts).cast("long") * 60
    return (whole.cast("decimal(20,6)") + seconds) * F.lit(1_000_000)


def months_between_exact(later, earlier) -> Column:
    """Fractional months from ``earlier`` to ``later``, exactly.

    12 × year difference + month difference, plus the day-of-month and
    time-of-day difference over a 31-day month; the fraction is zero when
    both days of month are equal or both are the last day of their months.
    """
    e, b = _col(later), _col(earlier)
    whole = (F.year(e) - F.year(b)) * 12 + (F.month(e) - F.month(b))
    same_day = F.dayofmonth(e) == F.dayofmonth(b)
    both_month_end = (F.to_date(e) == F.last_day(e)) & (F.to_date(b) == F.last_day(b))
    micros = (
        (F.dayofmonth(e) - F.dayofmonth(b)).cast("decimal(20,6)") * F.lit(_MICROS_PER_DAY)
        + _micros_of_day(e)
        - _micros_of_day(b)
    )
    fraction = micros.cast("decimal(24,6)") / F.lit(_MICROS_PER_31_DAYS).cast("decimal(14,0)")
    return whole.cast("decimal(10,0)") + F.when(same_day | both_month_end, F.lit(0)).otherwise(fraction)


def term_months(start, end) -> Column:
    """Term length in months, counting the end day, to one decimal.

    The end is the last day of the term, inclusive, so one day is added
    before measuring.  NULL when either timestamp is NULL, and for a term too
    long for the column (from 10,000 months), as an end in the year 9999 gives.
    """
    end_excl = _col(end) + F.expr("INTERVAL 1 DAY")
    return F.round(months_between_exact(end_excl, _col(start)), 1).try_cast(TERM_TYPE)


def line_value(extended_price, quantity, unit_price) -> Column:
    """Extended price, or quantity × unit price when it is NULL (0 stays 0)."""
    return F.coalesce(
        _col(extended_price).cast(LINE_VALUE_TYPE),
        (_col(quantity) * _col(unit_price)).cast(LINE_VALUE_TYPE),
    )


def round_money(amount) -> Column:
    """Round to cents, half away from zero."""
    return F.round(_col(amount), 2).cast(CENTS_TYPE)


def monthly_commitment(value, months, strict: bool = False) -> Column:
    """Contract value ÷ term months, to cents.

    NULL on a NULL input or a zero term; with ``strict`` a zero term under a
    non-NULL value raises a division-by-zero error instead.
    """
    v, m = _col(value), _col(months).cast(TERM_TYPE)
    if strict:
        quotient = F.when(v.isNotNull() & m.isNotNull(), v / m)
    else:
        quotient = F.try_divide(v, m)
    return round_money(quotient)


def annualize(amount, months) -> Column:
    """Scale an amount to twelve months of a term, to cents.

    Multiplies before dividing (amount × 12 / months) so no intermediate
    quotient is rounded.  NULL for a NULL amount or a NULL or zero term.
    """
    twelve = F.lit(Decimal(12)).cast("decimal(2,0)")
    numerator = (_col(amount).cast("decimal(29,9)") * twelve).cast(NUMERATOR_TYPE)
    divisor = F.nullif(_col(months).cast(TERM_TYPE), F.lit(Decimal("0.0")).cast(TERM_TYPE))
    return round_money(numerator / divisor)


def fx_rate(currency, rates: Iterable[tuple[str, Decimal]] = DEFAULT_FX_RATES, default=Decimal(1)) -> Column:
    """Conversion rate to USD by exact currency code; others get ``default``."""
    cur = _col(currency)
    expr = None
    for code, rate in rates:
        value = F.lit(Decimal(rate)).cast(RATE_TYPE)
        expr = F.when(cur == F.lit(code), value) if expr is None else expr.when(cur == F.lit(code), value)
    fallback = F.lit(Decimal(default)).cast(RATE_TYPE)
    return fallback if expr is None else expr.otherwise(fallback)


def convert_currency(amount, currency, rates=DEFAULT_FX_RATES, default=Decimal(1)) -> Column:
    """Amount × the currency's rate, exact (not rounded)."""
    return _col(amount) * fx_rate(currency, rates, default)


def percent_of(part, whole) -> Column:
    """part × 100 / whole to two decimals, half away from zero; NULL for a zero whole.

    Both sides are narrowed to decimal(24,9) so the quotient keeps 19
    decimals before the single rounding.
    """
    hundred = F.lit(Decimal(100)).cast("decimal(3,0)")
    numerator = _col(part).cast("decimal(24,9)") * hundred
    return F.round(F.try_divide(numerator, _col(whole).cast("decimal(24,9)")), 2).cast("decimal(20,2)")
