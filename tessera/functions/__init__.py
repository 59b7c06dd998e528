"""Column expressions shared by the operators (all JVM built-ins, no UDFs)."""

from tessera.functions.codes import normalize_code
from tessera.functions.dates import month_start, parse_compact_date, parse_iso_date, utc_date
from tessera.functions.maths import safe_div, safe_log

__all__ = [
    "month_start",
    "normalize_code",
    "parse_compact_date",
    "parse_iso_date",
    "safe_div",
    "safe_log",
    "utc_date",
]
