"""Deterministic rounding of floating-point aggregates."""

# A few dozen ULPs of a double, which exceeds the variation in a daily total caused by summation order.
RELATIVE_EPSILON = 2e-14


def round_half_up(value: str, decimals: int = 0) -> str:
    """Round ``value`` half away from zero, even when floating-point error leaves it just short of the midpoint.

    Without the epsilon, such values would vary with partitioning or batching and appear as spurious changes.
    """
    return f"round(({value}) * {1 + RELATIVE_EPSILON}D, {decimals})"
