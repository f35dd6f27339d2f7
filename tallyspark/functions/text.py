"""Text normalisation expressions."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() treats as white space (tabs, line
# breaks, no-break and other Unicode spaces).  Spark's trim() removes only the
# plain space, so edges are stripped with btrim over this set instead.
UNICODE_WHITESPACE = "".join(ch for ch in map(chr, range(sys.maxunicode + 1)) if ch.isspace())


def strip_edges(col: str | Column) -> Column:
    """Remove leading and trailing Unicode white space; inner spaces stay."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(UNICODE_WHITESPACE))


def normalize_code(col: str | Column) -> Column:
    """Stripped and upper-cased, the form stock codes and descriptions are compared in."""
    return F.upper(strip_edges(col))
