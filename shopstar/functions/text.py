"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space: spaces, tabs and line breaks.
_EDGE_SPACE = r"^\s+|\s+$"


def strip(c: Column) -> Column:
    """Remove leading and trailing white space; inner spaces and case are kept."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def strip_blank_to_null(c: Column) -> Column:
    """Strip edge white space and turn a value empty after stripping into NULL."""
    s = strip(c)
    return F.when(s != F.lit(""), s)


def normalise_key(c: Column) -> Column:
    """Stripped and lower-cased text for identity matching; empty becomes NULL."""
    return F.lower(strip_blank_to_null(c))
