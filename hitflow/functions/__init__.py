"""Column-level helpers shared by the table jobs."""

from hitflow.functions.columns import (
    NULL_TOKEN,
    REVENUE_DECIMAL,
    decimal_sum,
    pct,
    product_revenue,
    round2,
    surrogate_key,
    trim_ws,
    url_host,
    url_path,
    utc_date,
)

__all__ = [
    "NULL_TOKEN",
    "REVENUE_DECIMAL",
    "decimal_sum",
    "pct",
    "product_revenue",
    "round2",
    "surrogate_key",
    "trim_ws",
    "url_host",
    "url_path",
    "utc_date",
]
