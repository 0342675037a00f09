"""Exact monetary aggregations. Amounts remain decimals until they are output."""

# A scale of 7 fits a percentage fee on a price with scale 4. Spark silently reduces the scale when
# a result's precision would exceed 38, so these types leave headroom for further arithmetic.
DECIMAL_SCALE = 7
LINE_AMOUNT_TYPE = f"DECIMAL(23,{DECIMAL_SCALE})"
COPIES_TYPE = "DECIMAL(14,0)"
TOTAL_TYPE = f"DECIMAL(28,{DECIMAL_SCALE})"


def multiply_by_copies(amount: str) -> str:
    """Multiply an amount by ``copies``, the number of identical rows that the row represents."""
    return f"(CAST({amount} AS {LINE_AMOUNT_TYPE}) * CAST(copies AS {COPIES_TYPE}))"


def sum_amount(amount: str) -> str:
    """Build an aggregate expression for the exact sum, treating null as 0."""
    return f"CAST(coalesce(sum({amount}), 0) AS {TOTAL_TYPE})"


def sum_weighted_by_copies(amount: str) -> str:
    return sum_amount(multiply_by_copies(amount))


def parcel_sum(amount: str) -> str:
    """Sum a parcel's lines, weighted by ``copies``, as a double. Null if all amounts are null.

    Amounts are summed as whole multiples of the smallest unit, which is much faster than decimal
    addition. The result is exact up to 200 million; above that, it has the precision of the output
    double.
    """
    return f"(sum(rint(DOUBLE({amount}) * 1e{DECIMAL_SCALE}) * copies) / 1e{DECIMAL_SCALE})"


def exact_parcel_sum(amount: str) -> str:
    """Compute ``parcel_sum`` in decimal arithmetic, for amounts that may be arbitrarily large."""
    return f"CAST(sum({multiply_by_copies(amount)}) AS {TOTAL_TYPE})"


def to_exact_decimal(amount: str) -> str:
    """Cast a ``parcel_sum`` result from double back to decimal for further aggregation."""
    return f"CAST({amount} AS {TOTAL_TYPE})"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null if the denominator is 0."""
    return f"try_divide(DOUBLE({numerator}), DOUBLE({denominator}))"
