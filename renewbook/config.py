"""Run parameters of the renewal reports."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace
from decimal import Decimal

# Fixed conversion rates to USD by billing currency code, matched exactly;
# every other currency, NULL included, converts at 1.
DEFAULT_FX_RATES: tuple[tuple[str, Decimal], ...] = (
    ("GBP", Decimal("1.28")),
    ("EUR", Decimal("1.12281")),
)

# Product codes left out of the standard reports: a block of sixteen
# consecutive catalogue codes, PRD-100001 through PRD-100016.
STANDARD_EXCLUDED_PRODUCTS: tuple[str, ...] = tuple(f"PRD-{n}" for n in range(100001, 100017))

# The core platform product flagged by the optional "has core product" column.
STANDARD_CORE_PRODUCTS: tuple[str, ...] = ("PRD-100000",)


@dataclass(frozen=True)
class ReportConfig:
    """Parameters shared by every report of one run.

    as_of          the instant the book is taken at (no time zone); agreements
                   must end strictly after it.  Never the wall clock, so that
                   reruns are reproducible.
    business_unit  exact name of the selling unit (case and spaces count).
    status         exact agreement status that counts as live.
    excluded_products  product codes whose lines are removed before summing.
    fx_rates       (currency, rate) pairs; other currencies convert at
                   ``default_rate``.
    strict         raise on a zero term instead of returning NULL.
    """

    as_of: dt.datetime
    business_unit: str = "United Kingdom"
    status: str = "Active"
    excluded_products: tuple[str, ...] = ()
    fx_rates: tuple[tuple[str, Decimal], ...] = DEFAULT_FX_RATES
    default_rate: Decimal = Decimal("1")
    strict: bool = False
    core_products: tuple[str, ...] = field(default=STANDARD_CORE_PRODUCTS)

    def __post_init__(self) -> None:
        if any(code is None for code in self.excluded_products):
            # A NULL inside NOT IN would silently drop every line.
            raise ValueError("excluded_products must not contain None")
        for _, rate in self.fx_rates:
            if Decimal(rate).as_tuple().exponent < -5:
                raise ValueError("fx rates carry at most five decimal places")

    def with_(self, **changes) -> "ReportConfig":
        return replace(self, **changes)

    @property
    def run_stamp(self) -> str:
        """Run date as yyyyMMdd, taken from as_of."""
        return self.as_of.strftime("%Y%m%d")


def standard_config(**changes) -> ReportConfig:
    """The standard run: the United Kingdom book as of 2026-01-01 00:00."""
    base = ReportConfig(
        as_of=dt.datetime(2026, 1, 1, 0, 0, 0),
        excluded_products=STANDARD_EXCLUDED_PRODUCTS,
    )
    return base.with_(**changes) if changes else base
