"""Column expressions for words, regex matches and spans, all linear or near-linear in the text length."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    element_at,
    get,
    least,
    length,
    lit,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: func(bound))[0]


def indices(start: Column, stop: Column) -> Column:
    """Return an array of the integers in ``[start, stop)``."""
    return when(start < stop, sequence(start, stop - 1)).otherwise(array())


def prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Return the n + 1 prefix aggregates (sums by default) of an n-element integer array, starting from 0.

    Appending to an array copies it, so the result is built in blocks of sqrt(n) elements.
    """

    def scan(values: Column, initial: Column) -> Column:
        return aggregate(
            values,
            array(initial),
            lambda acc, x: concat(acc, array(combine(element_at(acc, -1), x))),
        )

    def scan_in_blocks(values: Column) -> Column:
        size = F.size(values)
        block_size = sqrt(size).cast("int") + 1

        def append_block(acc: Column, offset: Column) -> Column:
            block = transform(
                indices(offset, least(offset + block_size, size)), lambda i: values[i]
            )
            return concat(acc, F.slice(scan(block, element_at(acc, -1)), 2, block_size))

        return aggregate(
            sequence(lit(0), size, block_size), array(lit(0)), append_block
        )

    return bind(numbers, scan_in_blocks)


def find_all(
    text: Column, pattern: Column, length_func: Callable[[Column], Column] = length
) -> Column:
    """Find all leftmost non-overlapping matches of a pattern, which must not match the empty string.

    Each match is a struct of its ``start`` and exclusive ``end`` offsets in units of ``length_func``,
    its ``value``, and the unmatched text ``before`` and ``after`` it.
    """

    def locate_matches(segments: Column) -> Column:
        values = segments["values"]
        gaps = segments["gaps"]
        offset_deltas = transform(
            values, lambda value, i: length_func(gaps[i]) + length_func(value)
        )

        def build_match_structs(ends: Column) -> Column:
            return transform(
                values,
                lambda value, i: struct(
                    (ends[i + 1] - length_func(value)).alias("start"),
                    ends[i + 1].alias("end"),
                    value.alias("value"),
                    gaps[i].alias("before"),
                    gaps[i + 1].alias("after"),
                ),
            )

        return bind(prefix_scan(offset_deltas), build_match_structs)

    values = regexp_extract_all(text, pattern, 0)
    gaps = split(text, pattern)
    return bind(struct(values.alias("values"), gaps.alias("gaps")), locate_matches)


def merge_spans(spans: Column, can_merge: Callable[[Column, Column], Column]) -> Column:
    """Merge each span in a sorted array into its predecessor when ``can_merge(predecessor, span)`` is true.

    A merged span keeps the fields of its first span and takes the ``end`` of its last.
    """

    def merge(items: Column) -> Column:
        first_spans = F.filter(
            items, lambda span, i: (i == 0) | ~can_merge(get(items, i - 1), span)
        )
        last_spans = F.filter(
            items,
            lambda span, i: (i == F.size(items) - 1)
            | ~can_merge(span, get(items, i + 1)),
        )
        return zip_with(
            first_spans,
            last_spans,
            lambda first, last: first.withField("end", last["end"]),
        )

    return bind(spans, merge)


def deterministic_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a uniform value in [0, 1), so that task retries produce the same result."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(2**53)
