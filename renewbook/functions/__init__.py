"""Column-valued building blocks: valuation and display formatting."""

from renewbook.functions.valuation import (
    agreement_label,
    annualize,
    convert_currency,
    fx_rate,
    line_value,
    monthly_commitment,
    round_money,
    term_months,
)

__all__ = [
    "agreement_label",
    "annualize",
    "convert_currency",
    "fx_rate",
    "line_value",
    "monthly_commitment",
    "round_money",
    "term_months",
]
