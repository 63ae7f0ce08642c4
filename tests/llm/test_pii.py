"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import collect_by_doc_id, create_documents_df, get_executed_plan
from tests.support import get_data_dir, create_df, collect_sorted_tuples
from tillstream.llm import queries
from tillstream.llm.boosting import fit_boosted_trees, fit_calibration, sigmoid
from tillstream.llm.pii import fit_pii_model, redact_pii, scan_pii
from tillstream.llm.pii_examples import (
    ANNOTATIONS_SCHEMA,
    generate_synthetic_annotations,
)
from tillstream.llm.tables import read_documents


def extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def is_card(text: str) -> bool:
    reversed_digits = extract_digits(text)[::-1]
    luhn_checksum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 16 <= len(reversed_digits) <= 19 and luhn_checksum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_high_confidence_spans(text: str) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(generate_synthetic_annotations(spark))


def test_high_confidence_spans_match_reference_on_random_texts(spark, model):
    parts = [
        "a",
        "@",
        "b.c",
        ".",
        "1.",
        "0255.",
        "256",
        "4111 1111 ",
        "1111",
        "+4",
        "-",
        " ",
        "(",
        ")",
        "_",
        "😀",
        "\n",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(1500)]
    texts += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "1.2.3.4\n"]
    spans_by_doc = collect_by_doc_id(
        scan_pii(create_documents_df(spark, texts), model), "pii"
    )
    high_confidence_spans = [
        [
            (span["kind"], span["start"], span["end"])
            for span in spans
            if span["certain"]
        ]
        for spans in spans_by_doc
    ]
    assert high_confidence_spans == [
        reference_high_confidence_spans(text) for text in texts
    ]


def test_held_out_precision_and_recall(spark, model):
    predicted, expected = set(), set()
    for i, row in enumerate(
        scan_pii(generate_synthetic_annotations(spark, 2000, seed=99), model).collect()
    ):
        predicted |= {(i, span.start, span.end) for span in row.pii}
        expected |= {(i, span.start, span.end) for span in row.spans}
    assert len(predicted & expected) >= 0.97 * len(expected) and len(
        predicted & expected
    ) >= 0.93 * len(predicted)


def test_redacts_based_on_format_and_context(spark, model):
    redactions = {
        "Reach jo [at] example [dot] org today.": "Reach [EMAIL] today.",
        "Call 2025550143 now.": "Call [PHONE] now.",
        "Dinner? (202) 555-0143": "Dinner? [PHONE]",
        "My card 4111 1111 1111 1112 was refused.": "My card [CARD] was refused.",
        "Visa 4111 1111 1111 1111 12/29": "Visa [CARD] 12/29",
        "From 2001:db8::7:334 and 192.0.2.1, é jo@example.org": "From [IP] and [IP], é [EMAIL]",
    }
    non_pii_texts = [
        None,
        "",
        "Order 2025550143 is late.",
        "Tracking number 4111111111111112",
        "At 12:30:45 on 2024-05-06",
    ]
    non_pii_texts += [
        "Version 10.0.19045.3803 is out.",
        "Look at example.com for more.",
    ]
    assert collect_by_doc_id(
        redact_pii(create_documents_df(spark, [*redactions, *non_pii_texts]), model),
        "text",
    ) == [*redactions.values(), *non_pii_texts]


def test_scan_handles_many_spans_and_long_character_runs(spark, model):
    texts = ["é jo@example.org " * 10_000, "7" * 300_000, "a" * 300_000 + " @ at"]
    texts += ["a@b" + ".c" * 100_000, "1 " * 100_000]
    assert list(
        map(
            len,
            collect_by_doc_id(
                scan_pii(create_documents_df(spark, texts), model), "pii"
            ),
        )
    ) == [10_000, 0, 0, 1, 0]


def test_rejects_annotations_without_both_classes(spark):
    with pytest.raises(ValueError, match="right and wrong"):
        fit_pii_model(
            create_df(
                spark, ANNOTATIONS_SCHEMA, [(None, None), ("Order 2025550143", [])]
            )
        )


def test_boosted_trees_learn_feature_interaction_and_sql_margins_match(spark):
    features = np.random.default_rng(0).integers(0, 10, (600, 3))
    labels = (features[:, 0] > 6) != (features[:, 1] > 2)
    trees = fit_boosted_trees(features[:400], labels[:400])
    assert ((trees.margins(features[400:]) > 0) == labels[400:]).all()
    features_df = create_df(
        spark, "doc_id int, features array<int>", enumerate(features.tolist())
    )
    margins = collect_by_doc_id(
        features_df.withColumn("margin", trees.margin_column(col("features"))), "margin"
    )
    assert margins == pytest.approx(trees.margins(features))


def test_calibration_corrects_overconfidence():
    rng = np.random.default_rng(0)
    log_odds = rng.normal(0, 2, 20_000)
    labels = rng.random(len(log_odds)) < sigmoid(log_odds)
    assert fit_calibration(4 * log_odds + 2, labels) == pytest.approx(
        (0.25, -0.5), abs=0.05
    )


def test_sample_documents_match_reference_without_python_udf_or_shuffle(spark):
    result_df = queries.personal_data(spark, get_data_dir("sf0.01"))
    texts = collect_sorted_tuples(
        read_documents(spark, get_data_dir("sf0.01")), "doc_id", "text"
    )
    for (doc_id, text), (*actual, all_spans) in zip(
        texts, collect_sorted_tuples(result_df), strict=True
    ):
        spans = reference_high_confidence_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        assert actual == [
            doc_id,
            *counts,
            hashlib.sha256(",".join(serialized_spans).encode()).hexdigest(),
        ]
        assert set(serialized_spans) <= set(all_spans.split(",")) and (
            extract_digits(text) or not all_spans
        )
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result_df))
