"""Column expressions: rounding, dates, derived line features and header names."""

from orderlens.functions.dates import is_bad_date, parse_date, parse_dates, utc_date
from orderlens.functions.features import (
    add_features,
    discount_band,
    is_loss,
    order_day,
    order_month,
    order_month_name,
    order_quarter,
    order_year,
    profit_margin,
    shipping_days,
)
from orderlens.functions.headers import normalize_name, normalize_name_column
from orderlens.functions.rounding import (
    HALF_EVEN,
    HALF_UP,
    cents,
    exact_amount,
    exact_mean,
    exact_ratio,
    plain_number_text,
    round_metric,
)

__all__ = [
    "HALF_EVEN", "HALF_UP", "add_features", "cents", "discount_band", "exact_amount",
    "exact_mean", "exact_ratio", "is_bad_date", "is_loss", "normalize_name",
    "normalize_name_column", "order_day", "order_month", "order_month_name",
    "order_quarter", "order_year", "parse_date", "parse_dates", "plain_number_text", "profit_margin", "round_metric",
    "shipping_days", "utc_date",
]
