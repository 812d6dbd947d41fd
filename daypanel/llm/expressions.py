"""Text column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    crc32,
    get,
    greatest,
    least,
    lit,
    sequence,
    size,
    split,
    transform,
    when,
)

# Word delimiters: the space character and U+0009 to U+000D.
WHITESPACE_CHARS = " \t\n\x0b\x0c\r"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce("text", lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text``, to avoid column name collisions."""
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Catalyst may otherwise inline the expression into a lambda and re-evaluate it for every element.
    """
    return transform(F.array(value), lambda bound: func(bound))[0]


def split_words(text: Column | str, separator: str = WHITESPACE_PATTERN) -> Column:
    """Split ``text`` on the ``separator`` regex and drop empty tokens."""
    return array_remove(split(text, separator), "")


def index_range(count: Column) -> Column:
    """Return the array 0 to ``count`` - 1, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(F.array())


def sliding_windows(
    values: Column, width: int, combine: Callable[..., Column], keep_short: bool = False
) -> Column:
    """Apply ``combine(*window)`` to each sliding window of ``width`` values, in linear time.

    With ``keep_short``, a non-empty array shorter than ``width`` yields one null-padded window.
    """

    def build_windows(array: Column) -> Column:
        n_windows = size(array) - (width - 1)
        if keep_short:
            n_windows = greatest(n_windows, least(size(array), lit(1)))
        return transform(
            index_range(n_windows),
            lambda start: combine(
                *(get(array, start + offset) for offset in range(width))
            ),
        )

    return bind_once(values, build_windows)


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``n_folds``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
