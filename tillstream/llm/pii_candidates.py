"""High-recall generators of candidate PII spans, and the features used to score them."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    concat,
    element_at,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    reverse,
    substring,
    transform,
    translate,
    when,
)

from tillstream.llm.columns import let, named_struct, total
from tillstream.llm.spans import Match, find_all

KINDS = ("email", "ip", "card", "phone")

_CONTEXT_CHARS = 32
_DIGITS = tuple("0123456789")
# Keywords that typically precede each of KINDS, followed by keywords for non-PII numbers.
_CONTEXT_KEYWORDS = (
    r"e-?mail|mail|contact|write|reach|courriel|correo",
    r"ip|ipv[46]|address|host|client|server|logged|ping",
    r"card|visa|mastercard|amex|credit|debit|pay|paid|karte|carte|tarjeta",
    r"phone|tel|call|mobile|cell|fax|dial|text|telefon|téléphone|teléfono",
    r"order|invoice|tracking|parcel|isbn|serial|sku|part|ref|reference|ticket|id|version|build|release|section"
    r"|total|price|date|timestamp|score|scores|years|population",
)


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from regex matches. Matches that satisfy ``certain`` are PII based on format alone."""

    kind: str
    pattern: str
    # Prefilter: any text with a match contains at least one of these substrings.
    hints: tuple[str, ...]
    certain: Callable[[Column], Column] | None = None


def passes_luhn(text: Column) -> Column:
    """Return whether the digits in ``text`` pass the Luhn checksum."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .otherwise(translate(digit, "123456789", "246813579"))
            .cast("int")
        )

    return (
        total(
            transform(regexp_extract_all(reverse(text), lit("[0-9]"), 0), weight_digit)
        )
        % 10
        == 0
    )


def _count_digits(text: Column) -> Column:
    return length(text) - length(translate(text, "0123456789", ""))


def _is_ipv4_address(text: Column) -> Column:
    return text.rlike(
        r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})(?:\.|$)){4}$"
    )


_AT_PATTERN = r"(?: ?[\[({](?:at|AT)[\])}] ?| @ | at | AT )"
_DOT_PATTERN = r"(?: ?[\[({](?:dot|DOT)[\])}] ?| dot | DOT |\.)"

# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflows on very long runs.
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        ("@",),
        certain=lambda text: lit(True),
    ),
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _DIGITS, certain=_is_ipv4_address
    ),
    CandidateGenerator(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        _DIGITS,
        certain=lambda text: _count_digits(text).between(16, 19) & passes_luhn(text),
    ),
    CandidateGenerator(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        ("+",),
        certain=lambda text: _count_digits(text).between(8, 15),
    ),
    CandidateGenerator(
        "email",
        rf"(?<![\w.+-])[\w.+-]++{_AT_PATTERN}[A-Za-z0-9-]++(?:{_DOT_PATTERN}[a-z][a-z0-9-]++)++",
        ("at]", "at)", "at}", "AT]", "AT)", "AT}", " @ ", "dot", "DOT", " at ", " AT "),
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])", (":",)
    ),
    CandidateGenerator(
        "card",
        r"(?<![0-9])[0-9]{4}([ .-]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{1,7}|[0-9]{6}\1[0-9]{4,5})(?![0-9])",
        _DIGITS,
    ),
    CandidateGenerator(
        "phone",
        r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\) ?|[0-9]{2,5}[ ./-]?)?[0-9]{3,4}[ .-]?[0-9]{4}(?![0-9])"
        r"|(?<![0-9])0[0-9](?:[ .][0-9]{2}){4}(?![0-9])",
        _DIGITS,
    ),
)


def find_candidates(text: Column) -> Column:
    """Return the possibly overlapping spans from all generators, each with ``certain`` and a ``features`` array."""

    def generate_spans(generator: CandidateGenerator) -> Column:
        def build_span(match: Match) -> Column:
            return named_struct(
                start=match.start,
                end=match.end,
                kind=lit(generator.kind),
                certain=(
                    generator.certain(match.text) if generator.certain else lit(False)
                ),
                text=match.text,
                before=substring(match.before, -_CONTEXT_CHARS, _CONTEXT_CHARS),
                after=substring(match.after, 1, _CONTEXT_CHARS),
            )

        has_hint = reduce(
            lambda acc, condition: acc | condition,
            [text.contains(hint) for hint in generator.hints],
        )
        return find_all(text, generator.pattern, build_span, has_hint)

    def with_features(span: Column) -> Column:
        fields = {name: span[name] for name in ("start", "end", "kind", "certain")}
        return named_struct(
            **fields,
            features=_extract_features(
                span["kind"], span["text"], span["before"], span["after"]
            ),
        )

    return transform(concat(*map(generate_spans, CANDIDATE_GENERATORS)), with_features)


def _extract_features(
    kind: Column, text: Column, before: Column, after: Column
) -> Column:
    def build_feature_array(keyword_flags: Column) -> Column:
        kind_index = array_position(lit(list(KINDS)), kind).cast("int")
        format_features = [
            *[kind == name for name in KINDS],
            length(text),
            _count_digits(text),
            *[
                regexp_count(text, lit(pattern))
                for pattern in (" ", r"\.", "-", ":", r"[\[({]")
            ],
            (length(text) < 32) & passes_luhn(text),
            _is_ipv4_address(text),
            text.startswith("+"),
            text.startswith("0"),
            text.contains("@"),
            text.contains("::"),
            text.rlike(r"(?i)\bdot\b"),
            text.rlike(r"^[2-6]"),
            text.rlike(r"^(?:19|20)[0-9]{2}[ ./-]|[ ./-](?:19|20)[0-9]{2}$"),
            text.rlike(r"^\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}$"),
            text.rlike(r"^[0-9]{4}([ .-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}$"),
        ]
        context_features = [
            element_at(keyword_flags, kind_index),
            element_at(keyword_flags, -1),
            before.rlike(r"(?:[\p{L}_/$€£]|[0-9][.,-])$"),
            before.rlike(r"[0-9)] $"),
            after.rlike(r"^(?:[\p{L}_/]|[.,-][0-9])"),
            after.rlike(r"^ [0-9]"),
        ]
        return array(
            *[
                least(value.cast("int"), lit(255))
                for value in format_features + context_features
            ]
        )

    return let(
        array(
            *[
                before.rlike(rf"(?iU)\b(?:{keywords})\b")
                for keywords in _CONTEXT_KEYWORDS
            ]
        ),
        build_feature_array,
    )
