"""Column expressions over words of a text, shared by the jobs that stay in SQL functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements that are added up or joined one by one; longer arrays are handled in blocks of this size.
BLOCK = 256

#: The characters between words: space, tab, newline, vertical tab, form feed, carriage return.
WORD_GAP = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WORD_GAP), lambda w: w != "")


def with_value(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result(value)`` with ``value`` evaluated once per row, however often it is used.

    An expression used inside an array function is otherwise evaluated anew for each element.
    """
    return F.transform(F.array(value), result)[0]


def in_blocks(values: Column, result: Callable[[Column], Column]) -> Column:
    """``result`` of each run of BLOCK elements of an array, as an array; empty for an empty one."""
    starts = F.when(F.size(values) > 0, F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int")))
    blocks = F.transform(starts, lambda i: with_value(F.slice(values, i * BLOCK + 1, F.lit(BLOCK)), result))
    return F.coalesce(blocks, F.slice(F.array(result(values)), 1, 0))


def sums_before(values: Column) -> Column:
    """For each number of an array, the sum of those before it.

    Appending to an array copies it, so that the time would grow with the square of a
    long array's size if it weren't added up in blocks.
    """

    def added(numbers: Column) -> Column:
        def add(so_far: Column, x: Column) -> Column:
            return F.struct((so_far["total"] + x).alias("total"), F.concat(so_far["sums"], F.array(so_far["total"])).alias("sums"))

        return F.aggregate(numbers, F.struct(F.lit(0).alias("total"), F.expr("cast(array() as array<int>)").alias("sums")), add)

    def joined(blocks: Column) -> Column:
        offsets = added(F.transform(blocks, lambda b: b["total"]))["sums"]
        return F.flatten(F.zip_with(blocks, offsets, lambda b, offset: F.transform(b["sums"], lambda s: s + offset)))

    return with_value(values, lambda v: with_value(in_blocks(v, added), joined))
