"""Find, format and redact text spans using only built-in SQL functions.

A span is a struct with ``start`` and ``end`` (zero-based code point offsets, end exclusive) and a ``kind``.
All functions operate within a row, in near-linear time in the text length regardless of the number of spans.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from tillstream.llm.columns import let, named_struct, prefix_scan

# Decoding strips a leading byte order mark, so prepend one to each slice to preserve its contents.
_UTF_32_BOM = bytes.fromhex("0000feff")


class Match(NamedTuple):
    """A regex match, with all the text between it and the previous and next matches."""

    start: Column
    end: Column
    text: Column
    before: Column
    after: Column


def find_all(
    text: Column,
    pattern: str,
    map_match: Callable[[Match], Column],
    hint: Column | None = None,
) -> Column:
    """Return an array of ``map_match(match)`` for the leftmost non-overlapping matches, which must be non-empty.

    ``hint`` is a cheap prefilter that must be true for every text containing a match. Other texts are skipped.
    """

    def map_matches(matches: Column, gaps: Column) -> Column:
        def map_match_at(end: Column, i: Column) -> Column:
            match = get(matches, i)
            return map_match(
                Match(end - length(match), end, match, get(gaps, i), get(gaps, i + 1))
            )

        segment_lengths = transform(
            matches, lambda match, i: length(get(gaps, i)) + length(match)
        )
        return transform(
            prefix_scan(segment_lengths, lambda acc, x: acc + x), map_match_at
        )

    def split_and_map(matches: Column) -> Column:
        return let(
            when(size(matches) > 0, split(text, pattern)),
            lambda gaps: map_matches(matches, gaps),
        )

    search_text = text if hint is None else when(hint, text).otherwise("")
    return let(regexp_extract_all(search_text, lit(pattern), 0), split_and_map)


def sort_by_keys(items: Column, *keys: Callable[[Column], Column]) -> Column:
    """Sort an array in ascending order of the keys, breaking ties by element value."""
    keyed = transform(
        items,
        lambda item: named_struct(key=struct(*[key(item) for key in keys]), item=item),
    )
    return sort_array(keyed)["item"]


def drop_nested_spans(spans: Column, stays: Callable[[Column], Column]) -> Column:
    """Sort spans by start and drop those contained in another span, unless they satisfy the ``stays`` predicate."""

    def drop_nested(sorted_spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(
                sorted_spans,
                lambda span, i: stays(span)
                | (i == 0)
                | (span["end"] > get(max_ends, i - 1)),
            )

        return let(prefix_scan(sorted_spans["end"], greatest), filter_spans)

    return let(
        sort_by_keys(
            spans, lambda s: s["start"], lambda s: -s["end"], lambda s: ~stays(s)
        ),
        drop_nested,
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    return array_join(
        transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder such as ``[EMAIL]``. Overlapping spans share the first one's placeholder."""

    def replace_spans(context: Column) -> Column:
        sorted_spans = context["ordered"]
        max_ends = context["reach"]

        # Indexing a string scans it from the start. UTF-32's fixed four bytes per code point allow direct access.
        def slice_text(start: Column, end: Column) -> Column:
            encoded_slice = substring(context["wide"], 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(_UTF_32_BOM), encoded_slice), "UTF-32")

        def redact_segment(span: Column, i: Column) -> Column:
            previous_end = coalesce(get(max_ends, i - 1), lit(0))
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= previous_end,
                concat(slice_text(previous_end, span["start"]), placeholder),
            )

        trailing_text = slice_text(element_at(max_ends, -1), length(text))
        return concat(
            array_join(transform(sorted_spans, redact_segment), ""), trailing_text
        )

    def build_context(sorted_spans: Column) -> Column:
        return named_struct(
            ordered=sorted_spans,
            reach=prefix_scan(sorted_spans["end"], greatest),
            wide=encode(text, "UTF-32"),
        )

    sorted_spans = sort_by_keys(
        spans, lambda span: span["start"], lambda span: -span["end"]
    )
    return when(
        size(spans) > 0, let(let(sorted_spans, build_context), replace_spans)
    ).otherwise(text)
