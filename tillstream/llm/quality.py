"""Line-level quality filtering: remove non-prose lines, then reject documents that lost too much text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    exists,
    greatest,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    rtrim,
    size,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
)

from tillstream.llm.batches import iter_slice_bounds
from tillstream.llm.columns import (
    let,
    named_struct,
    text_or_empty,
    total,
    with_struct_fields,
)

LINE_RULES = ("navigation", "punctuation", "boilerplate")

_WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"
_SYMBOLS = "#*$%&|<>"
# Separators between menu and breadcrumb entries.
_SEPARATOR_PATTERN = r"[|•·»›]|\s[>/]\s"
_SENTENCE_END_PATTERN = r"[.!?…:;。！？؟।]"
# Link and button labels, matched against whole lines.
LINK_LABEL_PATTERN = (
    "home|menu|search|log ?in|log ?out|sign (?:in|up|out)|register|next(?: page)?|previous(?: page)?|back to top"
    "|skip to (?:main )?content|read more|learn more|share(?: this)?|contact(?: us)?|about(?: us)?"
)
# Phrases from site-wide notices.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "use of cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "javascript is disabled",
    "subscribe to our newsletter",
    "lorem ipsum",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality filters."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.4
    # A line with two or more separators is a menu unless it averages more than this many characters per entry.
    menu_entry_chars: int = 30
    max_symbol_share: float = 0.15
    # Longer lines are treated as prose even if they contain a boilerplate phrase.
    max_notice_chars: int = 200
    phrases: tuple[str, ...] = BOILERPLATE_PHRASES


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add each document's cleaned text, quality metrics and ``kept`` flag.

    A line is removed by the first of these rules that it violates, and counted in ``n_<rule>_lines``:

    - navigation: it is a list of short, delimited entries, or a link label;
    - punctuation: it has too many symbols or exclamation marks, or most of it is outside complete sentences;
    - boilerplate: it is a short standard notice, or duplicates an earlier line in the document.

    ``clean_text`` holds the remaining lines, including blank ones, and ``lost_share`` is the fraction of line
    characters removed. The base metrics describe the original text: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words`` (words in repeated trigrams). ``base_failed`` flags documents with too few
    words or too many repeated words. A document is kept unless it fails these checks or loses too much text.

    Null text is treated as empty and fails the minimum word count. Each row is evaluated independently and in full,
    so other columns and duplicate rows have no effect, and no shuffle is required.
    """
    text = text_or_empty()

    def build_assessment(stats: Column) -> Column:
        word_stats = stats["words"]
        line_stats = stats["lines"]
        is_repetitive = (
            100 * word_stats["n_repeat_words"]
            > rules.max_repeat_percent * word_stats["n_words"]
        )
        base_failed = (word_stats["n_words"] < rules.min_words) | is_repetitive
        return named_struct(
            **{
                name: word_stats[name]
                for name in ("n_words", "word_chars", "n_symbols", "n_repeat_words")
            },
            **{f"n_{name}_lines": line_stats[name] for name in ("dup", *LINE_RULES)},
            base_failed=base_failed,
            lost_share=line_stats["lost_share"],
            kept=~base_failed & (line_stats["lost_share"] <= rules.max_lost_share),
            clean_text=line_stats["clean_text"],
        )

    word_stats_udf = arrow_udf(
        _compute_word_stats,
        "n_words long, word_chars long, n_symbols long, n_repeat_words long",
    )
    line_stats = let(split(text, "\n"), lambda lines: _clean_lines(lines, rules))
    return with_struct_fields(
        docs,
        let(
            named_struct(words=word_stats_udf(text), lines=line_stats), build_assessment
        ),
    )


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with ``text`` cleaned and all other columns unchanged."""
    passing_docs = assess_quality(
        docs.select("text", struct("*").alias("row")), rules
    ).where("kept")
    return passing_docs.select(
        col("row").withField("text", col("clean_text")).alias("row")
    ).select("row.*")


def find_violated_rule(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the name of the first rule that a non-blank line violates, or null."""
    length = F.length(line)
    separator_count = regexp_count(line, lit(_SEPARATOR_PATTERN))
    is_menu = let(
        separator_count,
        lambda count: (count >= 2) & (length <= rules.menu_entry_chars * (count + 1)),
    )
    is_link_label = line.rlike(rf"(?i)^\P{{L}}*+(?:{LINK_LABEL_PATTERN})\P{{L}}*+$")
    has_excess_symbols = regexp_count(line, lit(f"[{_SYMBOLS}!]")) > greatest(
        rules.max_symbol_share * length, lit(2)
    )
    is_fragment = 2 * F.length(
        regexp_extract(line, f"(?s)^.*{_SENTENCE_END_PATTERN}", 0)
    ) < F.length(rtrim(line))
    phrases = array(*map(lit, rules.phrases)).cast("array<string>")
    has_boilerplate = let(
        lower(line),
        lambda lowered: exists(phrases, lambda phrase: lowered.contains(phrase)),
    )
    return (
        when(is_menu | is_link_label, "navigation")
        .when(has_excess_symbols | is_fragment, "punctuation")
        .when((length <= rules.max_notice_chars) & has_boilerplate, "boilerplate")
    )


def _clean_lines(lines: Column, rules: QualityRules) -> Column:
    # Lines never contain a newline, so it is a safe sentinel for blank lines. The index keeps them from being deduplicated.
    def tag_blank_line(line: Column, index: Column) -> Column:
        return when(line.rlike(_WORD_CHAR_PATTERN), line).otherwise(
            concat(lit("\n"), index, lit("\n"), line)
        )

    def classify_line(line: Column) -> Column:
        blank = named_struct(
            line=substring_index(line, "\n", -1), rule=lit(None).cast("string")
        )
        return when(line.startswith("\n"), blank).otherwise(
            named_struct(line=line, rule=find_violated_rule(line, rules))
        )

    def count_chars(line_array: Column) -> Column:
        return total(transform(line_array, lambda line: F.length(line)))

    def summarize(distinct_lines: Column) -> Column:
        def count_violations(rule: str) -> Column:
            return size(
                F.filter(distinct_lines, lambda entry: entry["rule"] == rule)
            ).cast("long")

        duplicate_count = (size(lines) - size(distinct_lines)).cast("long")
        counts = {rule: count_violations(rule) for rule in LINE_RULES} | {
            "boilerplate": count_violations("boilerplate") + duplicate_count
        }
        valid_lines = F.filter(distinct_lines, lambda entry: entry["rule"].isNull())[
            "line"
        ]
        removed_ratio = coalesce(
            1 - try_divide(count_chars(valid_lines), count_chars(lines)), lit(0.0)
        )
        return named_struct(
            dup=duplicate_count,
            **counts,
            lost_share=removed_ratio,
            clean_text=array_join(valid_lines, "\n"),
        )

    return let(
        transform(array_distinct(transform(lines, tag_blank_line)), classify_line),
        summarize,
    )


def _compute_word_stats(texts: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _compute_slice_stats(texts[start:end])
            for start, end in iter_slice_bounds(texts)
        ]
    )


def _compute_slice_stats(texts: pa.Array) -> pa.StructArray:
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).dictionary_encode()
    word_ids = words.indices.to_numpy()
    doc_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    symbol_counts = sum(
        pc.count_substring(words.dictionary, symbol).to_numpy() for symbol in _SYMBOLS
    )
    weights_by_metric = {
        "n_words": None,
        "word_chars": pc.utf8_length(words.dictionary).to_numpy()[word_ids],
        "n_symbols": symbol_counts[word_ids],
        "n_repeat_words": _flag_repeated_trigrams(
            word_ids.astype(np.int64), doc_indices
        ),
    }
    sums = [
        np.bincount(doc_indices, weights, len(texts)).astype(np.int64)
        for weights in weights_by_metric.values()
    ]
    return pa.StructArray.from_arrays(sums, list(weights_by_metric))


def _flag_repeated_trigrams(
    word_ids: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    """Return a mask of the words that belong to a trigram occurring more than once in their document."""
    starts = np.flatnonzero(doc_indices[:-2] == doc_indices[2:])
    ngram_keys = doc_indices[starts]
    for offset in range(3):
        # Dictionary-encode the prefixes after each word so the keys fit in 64 bits without collisions.
        ngram_keys = (
            pa.array(ngram_keys.astype(np.int64) << 32 | word_ids[starts + offset])
            .dictionary_encode()
            .indices.to_numpy()
        )
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[
        starts[np.bincount(ngram_keys)[ngram_keys] > 1, None] + np.arange(3)
    ] = True
    return is_repeated
