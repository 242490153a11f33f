"""Array expressions that run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside lambdas.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def total(items: Column, func: Callable[[Column], Column]) -> Column:
    """Return the sum of ``func`` over the elements of an array, as a long."""
    return F.aggregate(items, F.lit(0).cast("long"), lambda acc, x: acc + func(x))


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running sum or maximum of an int array, using an O(n log n) Hillis-Steele scan."""
    numbers = numbers.cast("array<int>")

    def apply_step(values: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            values,
            lambda x, i: F.when(i >= stride, combine(x, values[i - stride])).otherwise(
                x
            ),
        )

    def scan(values: Column) -> Column:
        last_step = F.log2(F.greatest(F.size(values), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), values, apply_step)

    return let(numbers, scan)
