"""Row predicates used by several reports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.config import (
    DEFAULT_CUTOFF,
    MERCHANDISE_CODE_PATTERN,
    NON_MERCHANDISE_TERMS,
    RETURN_PREFIX,
)


def is_return_invoice(invoice_no: str | Column = "invoice_no", prefix: str = RETURN_PREFIX) -> Column:
    """Cancellation invoices start with ``prefix`` (case-sensitive); NULL is not a return."""
    c = F.col(invoice_no) if isinstance(invoice_no, str) else invoice_no
    return F.coalesce(c.startswith(prefix), F.lit(False))


def is_merchandise(
    stock_code: str | Column = "stock_code",
    description: str | Column = "description",
    terms: Sequence[str] = NON_MERCHANDISE_TERMS,
    code_pattern: str = MERCHANDISE_CODE_PATTERN,
) -> Column:
    """Code starts with five digits and the description holds none of ``terms``.

    Terms match as case-insensitive substrings, so COFFEE is rejected by FEE.
    A NULL description carries no term and passes.
    """
    code = F.col(stock_code) if isinstance(stock_code, str) else stock_code
    desc = F.col(description) if isinstance(description, str) else description
    # One case-insensitive (Unicode) scan for all terms instead of one
    # upper-case copy and search per term.
    pattern = "(?iu)" + "|".join(f"\\Q{t}\\E" for t in terms)
    has_term = desc.rlike(pattern)
    return F.coalesce(code.rlike(code_pattern), F.lit(False)) & ~F.coalesce(has_term, F.lit(False))


def in_year_two(invoice_date: str | Column = "invoice_date", cutoff: dt.datetime = DEFAULT_CUTOFF) -> Column:
    """True from the cutoff instant on (midnight of the cutoff is year two)."""
    c = F.col(invoice_date) if isinstance(invoice_date, str) else invoice_date
    return c >= ntz_literal(cutoff)


def ntz_literal(value: dt.datetime) -> Column:
    """A zone-free timestamp literal (independent of the session time zone)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
