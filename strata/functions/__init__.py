"""Column expressions shared by the jobs; all run inside the JVM."""

from strata.functions.dates import (
    lateness_days,
    month_start,
    order_year,
    parse_order_time,
    utc_date,
    utc_year,
)
from strata.functions.text import (
    email_domain,
    email_local_part,
    full_name,
    name_token,
    normalized_label,
)

__all__ = [
    "email_domain",
    "email_local_part",
    "full_name",
    "lateness_days",
    "month_start",
    "name_token",
    "normalized_label",
    "order_year",
    "parse_order_time",
    "utc_date",
    "utc_year",
]
