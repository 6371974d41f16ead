"""Column expression helpers that scale to very long arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_CHARS = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark may inline a named column into a lambda that references it, re-evaluating it for every
    element. Binding the value to a lambda variable prevents this.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def doubling_steps(length: Column) -> Column:
    """Return the powers of two 1, 2, 4, ... that do not exceed ``max(length, 1)``."""
    max_exp = F.floor(F.log2(F.greatest(length, F.lit(1)))).cast("int")
    return F.transform(
        F.sequence(F.lit(0), max_exp), lambda exp: F.pow(2, exp).cast("int")
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, such as a running sum, in O(n log n).

    Appending to an array copies it, so a fold over the elements would take quadratic time.
    """

    def apply_step(acc: Column, step: Column) -> Column:
        return F.transform(
            acc,
            lambda value, i: F.when(i >= step, combine(acc[i - step], value)).otherwise(
                value
            ),
        )

    return let(
        values, lambda arr: F.aggregate(doubling_steps(F.size(arr)), arr, apply_step)
    )


def split_text_blocks(text: Column) -> Column:
    """Split text into fixed-size blocks for fast repeated slicing with ``slice_text_blocks``."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0)


def slice_text_blocks(blocks: Column, start: Column, end: Column) -> Column:
    """Return the substring ``[start, end)``, using zero-based code point offsets.

    Calling ``substring`` on the full text would scan from the beginning for every slice.
    """
    first_block, last_block = (
        F.floor(pos / _BLOCK_CHARS).cast("int") for pos in (start, end)
    )
    joined = F.array_join(
        F.slice(blocks, first_block + 1, last_block - first_block + 1), ""
    )
    return F.substring(joined, start % _BLOCK_CHARS + 1, end - start)
