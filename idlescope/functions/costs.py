"""Storage size and cost of a table.

A gigabyte is 10^9 bytes and costs 0.02 a month. Costs use the unrounded
size, are computed in doubles in a fixed order, and round halves up. Only the
annual cost is discounted; it is the discounted monthly cost, rounded, times
twelve, so tables under 25 GB cost nothing.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTES_PER_GB = 1e9
PRICE_PER_GB_MONTH = 0.02


def validate_discount(discount) -> float:
    """Return the discount as a float in [0, 1]; anything else is an error.

    0.05 means a 5% discount.
    """
    if isinstance(discount, bool):
        raise ValueError(f"discount must be a number in [0, 1], got {discount!r}")
    try:
        value = float(discount)
    except (TypeError, ValueError):
        raise ValueError(f"discount must be a number in [0, 1], got {discount!r}") from None
    if math.isnan(value) or not 0.0 <= value <= 1.0:
        raise ValueError(f"discount must be a number in [0, 1], got {discount!r}")
    return value


def _gigabytes(size_bytes: Column) -> Column:
    return size_bytes.cast("double") / F.lit(BYTES_PER_GB)


def size_gb(size_bytes: Column) -> Column:
    return F.round(_gigabytes(size_bytes), 0)


def monthly_cost(size_bytes: Column, price: float = PRICE_PER_GB_MONTH) -> Column:
    return F.round(_gigabytes(size_bytes) * F.lit(price), 0)


def annual_cost(size_bytes: Column, discount: float = 0.0,
                price: float = PRICE_PER_GB_MONTH) -> Column:
    keep = 1.0 - validate_discount(discount)
    monthly = F.round(_gigabytes(size_bytes) * F.lit(keep) * F.lit(price), 0)
    return monthly * F.lit(12.0)
