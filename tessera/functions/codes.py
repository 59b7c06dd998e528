"""Entity-code normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware: strips tabs, non-breaking spaces and the like, which trim() keeps.
_OUTER_SPACE = r"(?U)^[\s\p{Z}]+|[\s\p{Z}]+$"
# Printable ASCII without a space: nearly every code, and nothing to strip.
_PLAIN = r"^[!-~]*+\z"


def strip_outer_space(col: Column | str) -> Column:
    """Removes leading and trailing white space of any kind."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(_PLAIN), c).otherwise(F.regexp_replace(c, _OUTER_SPACE, ""))


def normalize_code(col: Column | str) -> Column:
    """Upper-cases a code after stripping outer white space of any kind."""
    return F.upper(strip_outer_space(col))
