"""Secret scanning that links the parts of a credential: identifier, secret and endpoint.

A random-looking string, a username or a URL is harmless on its own, and reporting each would hide real leaks among
false positives. These weak candidates are reported only when a complementary part is nearby in the same scope.
The scan is row-wise and uses only SQL functions, so it requires no shuffle.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    greatest,
    least,
    lit,
    reverse,
    size,
    sort_array,
    transform,
    when,
    zip_with,
)

from tillstream.llm.columns import (
    let,
    named_struct,
    prefix_scan,
    text_or_empty,
    with_struct_fields,
)
from tillstream.llm.spans import (
    Match,
    drop_nested_spans,
    find_all,
    redact,
    sort_by_keys,
)

IDENTIFIER, SECRET, ENDPOINT = ROLES = ("identifier", "secret", "endpoint")


@dataclass(frozen=True)
class Detector:
    """Detection rule for one kind of credential part. Matches of ``pattern`` that fail the ``check`` regex are dropped."""

    kind: str
    role: str
    pattern: str
    strong: bool = False
    check: str = ""
    # Prefilter: any text with a match must contain at least one of these substrings.
    hints: tuple[str, ...] = ("",)


_ASSIGNMENT_PATTERN = r"""["']?\x20*+[:=]\x20*+["']?"""
_NAME_START_PATTERN = "(?i)(?<![a-z])"

DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]+",
        strong=True,
        check=rf"^[A-Za-z_]++{_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]{{6}}",
        hints=(":", "="),
    ),
    Detector("access", IDENTIFIER, "AKIA[A-Z0-9]{16,}", strong=True, hints=("AKIA",)),
    Detector("hex", SECRET, "(?<![0-9a-f])[0-9a-f]{24,}", strong=True),
    Detector(
        "account",
        IDENTIFIER,
        r"\b(?:(?:ASIA|AIDA|AROA)[A-Z0-9]{16}|AC[0-9a-f]{32})\b",
        hints=("ASIA", "AIDA", "AROA", "AC"),
    ),
    Detector(
        "user",
        IDENTIFIER,
        rf"{_NAME_START_PATTERN}(?:user(?:_?name)?|login|uid|(?:client|app|account|tenant|key)[_-]?id)"
        rf"{_ASSIGNMENT_PATTERN}[\w.@+-]{{3,}}",
        hints=(":", "="),
    ),
    Detector(
        "key",
        SECRET,
        r"(?<![\w+/.-])[\w+/-]{20,}+={0,2}",
        check="^(?=[^0-9]*+[0-9])(?=[^a-z]*+[a-z])(?=[^A-Z]*+[A-Z])(?!/)",
        hints=tuple("0123456789"),
    ),
    Detector(
        "password",
        SECRET,
        rf"""{_NAME_START_PATTERN}(?:pass(?:word|wd|phrase)?|pwd|(?:secret|access|account)_?key){_ASSIGNMENT_PATTERN}[^\s"';,]{{4,}}""",
        hints=(":", "="),
    ),
    Detector("userinfo", SECRET, r"(?<=://)[^\s:/@]*+:[^\s/@]++(?=@)", hints=("://",)),
    Detector(
        "endpoint",
        ENDPOINT,
        r"(?i)(?<![a-z0-9+])[a-z][a-z0-9+]*+://(?:[^\s/@]*+@)?[\w.-]*\w(?::[0-9]+)?"
        rf"|(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}[\w.-]++(?!://)(?::[0-9]+)?",
        hints=(":", "="),
    ),
)

# Two blank lines, a dashed separator line, or a config file section header.
SCOPE_BREAK_PATTERN = (
    r"\n[ \t\r]*+\n[ \t\r]*+\n|\n-{3,}+(?=\r?\n)|\n\[[\w .-]++\](?=\r?\n)"
)


def scan_secrets(
    docs: DataFrame, reach: int = 200, detectors: tuple[Detector, ...] = DETECTORS
) -> DataFrame:
    """Add a ``secrets`` column with the spans of credential parts in ``text``, sorted by start, then detector order.

    Each span has ``start``, ``end``, ``kind``, ``role`` and ``strong``. Its ``identifier``, ``secret`` and
    ``endpoint`` fields hold the start offset of the nearest part of each other role in the same scope (see
    ``SCOPE_BREAK_PATTERN``) and within ``reach`` code points, or null if there is none.

    Strong parts are always reported. A weak secret requires an identifier or an endpoint, and a weak identifier or
    endpoint requires a secret. Weak parts nested inside another reported part are dropped.

    Null or empty text produces no spans. Each row is scanned independently and in full, so other columns and
    duplicate rows don't affect the result.
    """
    return with_struct_fields(
        docs, named_struct(secrets=find_secret_spans(text_or_empty(), reach, detectors))
    )


def redact_secrets(
    docs: DataFrame, reach: int = 200, detectors: tuple[Detector, ...] = DETECTORS
) -> DataFrame:
    """Replace each ``scan_secrets`` span in ``text`` with a placeholder. All rows are kept, and null text stays null."""
    spans = find_secret_spans(text_or_empty(), reach, detectors)
    return docs.withColumn(
        "text", let(spans, lambda secret_spans: redact(col("text"), secret_spans))
    )


def find_secret_spans(
    text: Column, reach: int = 200, detectors: tuple[Detector, ...] = DETECTORS
) -> Column:
    """Return the spans described in ``scan_secrets`` as a column expression."""

    def should_report(part: Column) -> Column:
        linked_start = when(
            part["role"] == SECRET, coalesce(part[IDENTIFIER], part[ENDPOINT])
        ).otherwise(part[SECRET])
        return part["strong"] | linked_start.isNotNull()

    def link_parts(parts: Column) -> Column:
        breaks = find_all(
            text,
            SCOPE_BREAK_PATTERN,
            lambda match: _build_part(match, None),
            hint=size(parts) > 1,
        )
        return let(
            _with_scopes(sort_array(concat(parts, breaks))),
            lambda scoped: _join_intervals(scoped, reach),
        )

    parts = let(
        concat(*[_find_candidates(text, detector) for detector in detectors]),
        link_parts,
    )
    kinds = lit([detector.kind for detector in detectors])
    spans = drop_nested_spans(
        F.filter(parts, should_report), stays=lambda part: part["strong"]
    )
    return sort_by_keys(
        spans,
        lambda span: span["start"],
        lambda span: array_position(kinds, span["kind"]),
    )


def _find_candidates(text: Column, detector: Detector) -> Column:
    def build_if_valid(match: Match) -> Column:
        return when(match.text.rlike(detector.check), _build_part(match, detector))

    has_hint = reduce(
        lambda acc, condition: acc | condition,
        [text.contains(hint) for hint in detector.hints],
    )
    return F.filter(
        find_all(text, detector.pattern, build_if_valid, has_hint),
        lambda part: part.isNotNull(),
    )


def _build_part(match: Match, detector: Detector | None) -> Column:
    """Build a candidate struct, or a scope break marker if ``detector`` is None."""
    kind, role, strong = (
        (detector.kind, detector.role, detector.strong) if detector else ("", "", False)
    )
    return named_struct(
        start=match.start,
        end=match.end,
        kind=lit(kind),
        role=lit(role),
        strong=lit(strong),
    )


def _with_scopes(parts_and_breaks: Column) -> Column:
    """Return the parts in order, each with a ``scope`` field set to the number of preceding scope breaks."""

    def assign_scopes(items: Column) -> Column:
        scopes = prefix_scan(
            transform(items, lambda item: (item["role"] == "").cast("int")),
            lambda a, b: a + b,
        )
        scoped = zip_with(
            items, scopes, lambda item, scope: item.withField("scope", scope)
        )
        return F.filter(scoped, lambda item: item["role"] != "")

    return let(parts_and_breaks, assign_scopes)


def _join_intervals(parts: Column, reach: int) -> Column:
    """Join each sorted part to the nearest part of each other role within ``reach`` and in the same scope.

    This is a sort-merge interval join. For each role, a forward scan tracks the part that ends last and a backward
    scan tracks the part that starts first. No other part can be closer, so pairs are never enumerated.
    """

    def find_nearest(role: str) -> Column:
        def scan_boundaries(items: Column, boundary_field: str, combine) -> Column:
            def to_boundary(part: Column) -> Column:
                return when(
                    part["role"] == role,
                    named_struct(
                        scope=part["scope"],
                        edge=part[boundary_field],
                        start=part["start"],
                    ),
                )

            return prefix_scan(transform(items, to_boundary), combine)

        def select_closest(part: Column, neighbors: Column) -> Column:
            def to_candidate(neighbor: Column, gap: Column) -> Column:
                is_eligible = (
                    (part["role"] != role)
                    & (neighbor["scope"] == part["scope"])
                    & (gap <= reach)
                )
                return when(is_eligible, named_struct(gap=gap, start=neighbor["start"]))

            left = neighbors["left"]
            right = neighbors["right"]
            candidates = to_candidate(left, part["start"] - left["edge"]), to_candidate(
                right, right["edge"] - part["end"]
            )
            return least(*candidates)["start"]

        preceding = scan_boundaries(parts, "end", greatest)
        following = reverse(scan_boundaries(reverse(parts), "start", least))
        return zip_with(
            parts,
            zip_with(preceding, following, lambda a, b: named_struct(left=a, right=b)),
            select_closest,
        )

    def with_nearest(joined: Column, role: str) -> Column:
        return zip_with(
            joined,
            find_nearest(role),
            lambda part, linked_start: part.withField(role, linked_start),
        )

    return reduce(with_nearest, ROLES, parts)
