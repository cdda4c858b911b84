"""Helpers for array columns, such as the lines of a file or the months of a series."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Longer than any array that fits in a Spark row.
_MAX_SLICE_LENGTH = 1 << 30


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once regardless of how often `func` references it."""
    return F.transform(F.array(value), func)[0]


def array_drop_first(items: Column, count: Column | int) -> Column:
    """Drop the first `count` elements of the array."""
    return F.slice(items, count + 1, _MAX_SLICE_LENGTH)


def count_leading_nulls(items: Column) -> Column:
    """Count the nulls before the first non-null element. Returns the array size if all elements are null."""
    first_non_null = F.get(F.array_except(items, F.array(F.lit(None))), 0)
    return F.coalesce(
        F.array_position(items, first_non_null).cast("int") - 1, F.array_size(items)
    )


def trim_nulls(items: Column) -> Column:
    """Remove leading and trailing nulls from the array."""
    start = count_leading_nulls(items)
    stop = F.array_size(items) - count_leading_nulls(F.reverse(items))
    return F.slice(items, start + 1, F.greatest(stop - start, F.lit(0)))


def pad_with_nulls(items: Column, n_before: Column, size: Column) -> Column:
    """Prepend `n_before` nulls, then right-pad the array with nulls to length `size`."""
    typed_null = F.get(items, -1)
    return F.concat(
        F.array_repeat(typed_null, n_before),
        items,
        F.array_repeat(typed_null, size - n_before - F.size(items)),
    )


def array_sum(numbers: Column | str) -> Column:
    """Sum the elements. Returns 0 for an empty array and null if any element is null."""
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)


def sort_non_null(numbers: Column | str) -> Column:
    """Return the non-null elements in ascending order."""
    return F.sort_array(F.array_compact(numbers))


def array_median(numbers: Column | str) -> Column:
    """Return the exact median of the non-null elements, averaging the middle two when their count is even."""

    def median_of_sorted(sorted_values: Column) -> Column:
        size = F.size(sorted_values)
        return (
            F.get(sorted_values, F.shiftright(size - 1, 1))
            + F.get(sorted_values, F.shiftright(size, 1))
        ) / 2

    return bind(sort_non_null(numbers), median_of_sorted)


def keep_last_per_key(records: Column, key: str) -> Column:
    """Sort an array of structs and deduplicate it by `key`, keeping the last struct for each key.

    The leading struct fields must be `key` and a position. Structs with a null key are all kept.
    """

    def deduplicate(sorted_records: Column) -> Column:
        def is_last(item: Column, index: Column) -> Column:
            return F.coalesce(
                item[key] != F.get(sorted_records, index + 1)[key], F.lit(True)
            )

        return F.filter(sorted_records, is_last)

    return bind(F.sort_array(records), deduplicate)
