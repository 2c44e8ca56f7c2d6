"""Exact integer arithmetic and deterministic pseudorandom numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, shiftrightunsigned, xxhash64

_MANTISSA_BITS = 53


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient of ``dividend`` and ``divisor`` without converting to floating point."""
    return call_function("div", dividend, lit(divisor))


def choose_two(n: Column) -> Column:
    """Return the number of unordered pairs among ``n`` items."""
    return integer_divide(n * (n - 1), 2)


def deterministic_uniform(key: Column | str, seed: int) -> Column:
    """Hash the key and seed to a uniform value in [0, 1), so results are reproducible across retries and reruns."""
    return shiftrightunsigned(xxhash64(lit(seed), key), 64 - _MANTISSA_BITS) / float(
        2**_MANTISSA_BITS
    )
