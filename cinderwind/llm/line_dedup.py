"""Deduplicate passages across the corpus by matching sliding windows of consecutive lines.

Only hashes and line numbers are shuffled to find duplicates, and map-side aggregation reduces a frequent window
to one row per task first. Everything here is a built-in Spark expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    get,
    inline,
    isnull,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cinderwind.llm.identity import document_key, partition_salt, join_decisions
from cinderwind.llm.texts import WORD_PATTERN
from cinderwind.operators.skew import salted_join
from cinderwind.workspace import materialize

_PADDING = " \t\x0b\x0c\r"
_WINDOW_HASH_COLUMNS = ["hash_high", "hash_low"]


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove from each ``text`` the lines covered by a window that occurs earlier anywhere in the corpus.

    Windows overlap, skip blank lines and ignore leading and trailing whitespace. The first occurrence has the
    lowest ``doc_id``, nulls last, and then the lowest line number. Adds ``removed_spans``, the merged ranges of
    removed lines as zero-based ``first_line`` and ``last_line``, and ``n_lines_removed``.

    Every row is returned, even if all its lines are removed. Null texts, empty texts and texts shorter than a window
    are unchanged. Rows with the same id and text count as one document and get the same result; different texts
    with the same id are ordered by hash.
    """
    spans = coalesce("spans", array())
    n_removed = aggregate(
        spans, lit(0), lambda total, span: total + span.last_line - span.first_line + 1
    )
    row = (
        col("row")
        .withField("removed_spans", spans)
        .withField("n_lines_removed", n_removed.cast("long"))
    )
    return (
        _remove_duplicate_spans(docs, window_lines)
        .select(row.alias("row"))
        .select("row.*")
    )


def deduplicate_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Like ``remove_repeated_lines``, but keep the input schema and drop modified rows that have no words left."""
    deduplicated = _remove_duplicate_spans(docs, window_lines)
    return deduplicated.filter(
        isnull("spans") | col("row.text").rlike(WORD_PATTERN)
    ).select("row.*")


def _remove_duplicate_spans(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return each ``row`` with its deduplicated text and the removed ``spans``, which are null if there are none."""
    if window_lines < 1:
        raise ValueError("A window needs at least one line.")
    keyed = docs.select(document_key().alias("key"), "text")
    windows = materialize(
        keyed.select("key", inline(_hash_line_windows(col("text"), window_lines))),
        "line-windows",
    )
    position = struct("key", "first_line")
    repeated = windows.groupBy(*_WINDOW_HASH_COLUMNS).agg(
        F.min(position).alias("earliest"), count("*").alias("n")
    )
    repeated = materialize(repeated.filter(col("n") > 1).drop("n"), "repeated-windows")
    duplicates = salted_join(
        windows,
        repeated,
        _WINDOW_HASH_COLUMNS,
        [position, partition_salt()],
        condition=position > col("earliest"),
    )
    duplicates_by_doc = duplicates.groupBy("key").agg(
        collect_set(struct("first_line", "last_line")).alias("windows")
    )
    spans_to_remove = duplicates_by_doc.select(
        "key", _evaluate_once(sort_array("windows"), _merged).alias("spans")
    )
    text, spans = col("row.text"), col("spans")
    row = col("row").withField(
        "text", when(spans.isNull(), text).otherwise(_remove_spans(text, spans))
    )
    return join_decisions(docs, document_key(), spans_to_remove).select(
        row.alias("row"), "spans"
    )


def _hash_line_windows(text: Column, window_lines: int) -> Column:
    """Return each window's line range and a 128-bit hash, enough to avoid collisions among trillions of windows."""
    numbered_lines = transform(
        split(text, "\n"),
        lambda line, n: struct(btrim(line, lit(_PADDING)).alias("text"), n.alias("n")),
    )

    def hash_window(lines: Column, start: Column) -> Column:
        line_texts = [lines[start + offset]["text"] for offset in range(window_lines)]
        return struct(
            *(
                xxhash64(lit(name), *line_texts).alias(name)
                for name in _WINDOW_HASH_COLUMNS
            ),
            lines[start]["n"].alias("first_line"),
            lines[start + window_lines - 1]["n"].alias("last_line"),
        )

    def hash_all_windows(lines: Column) -> Column:
        starts = sequence(lit(0), size(lines) - window_lines)
        return when(
            size(lines) >= window_lines,
            transform(starts, lambda start: hash_window(lines, start)),
        )

    return _evaluate_once(
        F.filter(numbered_lines, lambda line: line["text"] != ""), hash_all_windows
    )


def _merged(windows: Column) -> Column:
    """Merge sorted windows into contiguous line spans. No window contains another, so only neighbours are compared."""

    def has_gap_after(i: Column) -> Column:
        return coalesce(
            get(windows, i + 1).first_line > get(windows, i).last_line + 1, lit(True)
        )

    starts = F.filter(windows.first_line, lambda _, i: has_gap_after(i - 1))
    ends = F.filter(windows.last_line, lambda _, i: has_gap_after(i))
    return zip_with(
        starts,
        ends,
        lambda start, end: struct(start.alias("first_line"), end.alias("last_line")),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def get_remaining_lines(lines: Column) -> Column:
        starts = array_prepend(transform(spans, lambda span: span.last_line + 1), 0)
        stops = array_append(spans.first_line, size(lines))
        return flatten(
            zip_with(
                starts,
                stops,
                lambda start, stop: F.slice(lines, start + 1, stop - start),
            )
        )

    return array_join(_evaluate_once(split(text, "\n"), get_remaining_lines), "\n")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if lambdas in ``func`` reference it for every element."""
    return transform(array(value), func)[0]
