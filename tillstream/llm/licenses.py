"""Recognizing licences sentence by sentence, with SQL functions alone.

The method is that of German et al., "A Sentence-Matching Method for Automatic License Identification of Source
Code Files" (2010): a text becomes the sequence of its known sentences, which is matched against ordered rules.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    coalesce,
    concat,
    create_map,
    flatten,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    transform,
    trim,
    when,
)

from tillstream.llm.columns import let, named_struct, text_or_empty, with_struct_fields
from tillstream.llm.license_rules import (
    ANY_TERMS,
    CATEGORIES,
    NEGATED_GRANT,
    KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

UNKNOWN = "unknown"
ALL_RIGHTS_RESERVED = "all-rights-reserved"

_OTHER_SENTENCE, _OTHER_TERMS = "-", "other-terms"
_SENTENCE_BREAK_PATTERN = (
    # A closing mark that doesn't end an abbreviation, a blank line even within a comment, or the end of an SPDX tag.
    r"(?i)[.!?](?<!\bv\.|\bver\.|\binc\.|\bltd\.)(?=\s|$)|\n[^\w\n]*+\n|\n(?<=spdx-license-identifier:.{1,80}\n)"
)


def scan_licenses(docs: DataFrame, rules: tuple[LicenseRule, ...] = RULES) -> DataFrame:
    """Add the ``licenses`` that the whole ``text`` states, and the ``category`` of the most restrictive of them.

    ``sentence_ids`` lists the known sentences in their order, as evidence. Licence terms that no rule accounts for,
    such as clauses out of order, give the licence ``unknown``. A reservation of all rights counts only where there
    is no licence, since open licences begin with one too. Merely mentioning a licence states none.

    A null or empty text has no licences and a null category. Rows are scanned one by one, so neither other
    columns nor repeated rows matter, and nothing is shuffled.
    """
    categories = {rule.license: rule.category for rule in rules}
    categories |= {UNKNOWN: "unknown", ALL_RIGHTS_RESERVED: "proprietary"}
    ranks = create_map(
        *[
            lit(item)
            for name, kind in categories.items()
            for item in (name, CATEGORIES.index(kind))
        ]
    )

    def report(ids: Column) -> Column:
        def with_category(licenses: Column) -> Column:
            category = get(
                lit(list(CATEGORIES)),
                array_max(transform(licenses, lambda name: ranks[name])),
            )
            return named_struct(
                licenses=licenses,
                category=category,
                sentence_ids=array_remove(ids, _OTHER_SENTENCE),
            )

        return let(_match_rules(ids, rules), with_category)

    return with_struct_fields(docs, let(sentence_ids(text_or_empty()), report))


def sentence_ids(text: Column) -> Column:
    """The identifiers of a text's sentences in their order, with a dash for each that isn't known."""

    def identify(sentence: Column) -> Column:
        def or_other_terms(known: Column) -> Column:
            return when(size(known) > 0, known).otherwise(lit([_OTHER_TERMS]))

        known = array(
            *[
                when(sentence.rlike(pattern), name)
                for name, pattern in SENTENCE_PATTERNS.items()
            ]
        )
        speaks_of_terms = sentence.rlike(ANY_TERMS) & ~sentence.rlike(NEGATED_GRANT)
        return when(
            speaks_of_terms, let(array_compact(known), or_other_terms)
        ).otherwise(lit([_OTHER_SENTENCE]))

    relevant = when(text.rlike(KEYWORDS), text).otherwise("")
    sentences = transform(split(relevant, _SENTENCE_BREAK_PATTERN), _normalise)
    # What has no letter, such as the number of a clause, is no sentence.
    return flatten(
        transform(
            F.filter(sentences, lambda sentence: sentence.rlike(r"\p{L}")), identify
        )
    )


def _normalise(sentence: Column) -> Column:
    without_marks = regexp_replace(
        lower(sentence), r"[^\p{L}0-9. ]|(?<![0-9])\.|\.(?![0-9])", " "
    )
    return replace(
        trim(regexp_replace(without_marks, "  +", " ")), lit("licenc"), lit("licens")
    )


def _match_rules(ids: Column, rules: tuple[LicenseRule, ...]) -> Column:
    """The sorted licences for a sequence of identifiers. Each rule in turn strikes out the sentences it matches."""

    def pattern(rule: LicenseRule) -> str:
        return rf"(?: \S+){{0,{rule.slack}}}?".join(
            f" {name}(?= )" for name in rule.sentences
        )

    def conclusion(marked: Column) -> Column:
        found = regexp_extract_all(marked, lit(r" =(\S+)"))
        unexplained = when(
            marked.rlike(r" (?!copyright |all-rights |as-is )\w"), UNKNOWN
        )
        reserved = when(
            marked.contains(" all-rights ") & ~marked.contains("="), ALL_RIGHTS_RESERVED
        )
        return sort_array(
            array_distinct(
                array_compact(array_append(found, coalesce(unexplained, reserved)))
            )
        )

    sequence = concat(lit(" "), array_join(ids, " "), lit(" "))
    for rule in rules:
        sequence = regexp_replace(sequence, pattern(rule), f" ={rule.license}")
    return let(sequence, conclusion)
