"""Tests for tokenization and word and phrase counts, using handcrafted lines."""

import pytest
from pyspark.sql.functions import col

from tests.support import timestamp_at, create_df, collect_sorted_tuples
from tillstream import schemas
from tillstream.functions.text import space_tokens, url_host
from tillstream.jobs.text import phrases, words


def create_lines_df(spark, *rows):
    return create_df(
        spark,
        schemas.TEXT_LINES,
        [(seq, timestamp_at(second), line) for seq, (second, line) in enumerate(rows)],
    )


def apply_to_texts(spark, column_fn, texts):
    return dict(
        collect_sorted_tuples(
            create_df(spark, "text string", zip(texts)).select(
                "text", column_fn(col("text"))
            )
        )
    )


def test_only_trailing_empty_tokens_are_dropped(spark):
    expected_tokens = {
        "a  b  ": ["a", "", "b"],
        " a": ["", "a"],
        "": [""],
        "  ": None,
        None: None,
        "a\tb \n": ["a\tb", "\n"],
    }
    assert apply_to_texts(spark, space_tokens, expected_tokens) == expected_tokens


def test_url_host_extracts_and_normalizes_host(spark):
    expected_hosts = {
        "HTTP://Shop.Ä:80/x": "shop.Ä",
        " a.b ?q": "a.b",
        " http://a": "http",
        "/path": "",
        "a\nb#c": "a\nb",
    }
    assert apply_to_texts(spark, url_host, expected_hosts) == expected_hosts


def test_word_counts_reset_each_batch(spark):
    counts_df = words.batch_word_counts(
        create_lines_df(spark, (0, "x x y"), (0.999, "x y z"), (1, "z z"))
    )
    assert collect_sorted_tuples(counts_df) == [
        (timestamp_at(0), "x", 3),
        (timestamp_at(0), "y", 2),
        (timestamp_at(0), "z", 1),
        (timestamp_at(1), "z", 2),
    ]


def test_window_word_counts_sum_batches_in_window(spark):
    counts_df = words.window_word_counts(
        create_lines_df(spark, (0, "x"), (1, "x")), window_seconds=2
    )
    assert collect_sorted_tuples(counts_df) == [
        (timestamp_at(-1), timestamp_at(1), "x", 1),
        (timestamp_at(0), timestamp_at(2), "x", 2),
        (timestamp_at(1), timestamp_at(3), "x", 1),
    ]


def test_phrases_ignore_case_and_punctuation_and_do_not_span_lines(spark, tmp_path):
    (tmp_path / "a.txt").write_text("Red, RED fox\nfox\n")
    (tmp_path / "b.txt").write_text("red-fox")
    top_phrases_df = phrases.top_phrases_of_files(
        spark, [f"{tmp_path}/a.txt", f"{tmp_path}/b.txt"]
    )
    assert collect_sorted_tuples(top_phrases_df) == [
        (2, 1, "red fox", 2),
        (2, 2, "red red", 1),
        (3, 1, "red red fox", 1),
    ]


def test_top_phrases_requires_at_least_one_path(spark):
    with pytest.raises(ValueError, match="usage"):
        phrases.top_phrases_of_files(spark, [])
