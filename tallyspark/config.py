"""Business parameters of the reports, with their default values.

Every threshold is a field so callers can run the same report with other
cut-offs; the defaults are the ones the sales review was defined with.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Year one is everything before this instant, year two everything from it on.
DEFAULT_CUTOFF = dt.datetime(2010, 12, 1, 0, 0, 0)

# Invoice numbers of cancellations (returns) start with this prefix.
RETURN_PREFIX = "C"

# Words that mark a line as a fee or charge rather than merchandise; matched
# case-insensitively as substrings of the description.
NON_MERCHANDISE_TERMS = ("ADJUST", "CHARGE", "FEE", "POSTAGE", "CARRIAGE")

# Merchandise stock codes start with five ASCII digits.
MERCHANDISE_CODE_PATTERN = "^[0-9]{5}"

# Raw stock codes picked for the review sample as known-dirty lines.
REVIEW_EXTRA_CODES = ("POST", "M", "ADJUST", "BANK CHARGES")


@dataclass(frozen=True)
class DeclineParams:
    cutoff: dt.datetime = DEFAULT_CUTOFF
    min_base: float = 1000
    max_ratio: float = 0.7


@dataclass(frozen=True)
class ProductParams:
    min_orders: int = 5
    min_price: float = 20
    max_units: int = 250


@dataclass(frozen=True)
class ReturnRiskParams:
    min_sales: float = 5000
    min_orders: int = 5
    min_rate: float = 0.15
