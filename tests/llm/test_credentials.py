"""Tests for secret detection and redaction. All credentials in this file are fake."""

import hashlib
import random
import re

from tests.llm.corpus import (
    collect_by_doc_id,
    create_documents_df,
    get_executed_plan,
    generate_sentence,
)
from tests.support import get_data_dir, collect_sorted_tuples
from tillstream.llm import queries
from tillstream.llm.credentials import redact_secrets, scan_secrets
from tillstream.llm.tables import read_documents

ACCESS_KEY_ID = "AKIA" + "EXAMPLE0" * 2
KEY = "mAdeUp0/ForTheTest+1mAdeUp0ForTheTest123"
CREDENTIAL_KINDS = ("assign", "access", "hex")


def reference_strong_spans(text: str) -> list[tuple[str, int, int]]:
    assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assign_pattern, text)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: (span[1], CREDENTIAL_KINDS.index(span[0])))


def get_detected_credentials(spark, texts):
    detected = collect_by_doc_id(
        scan_secrets(create_documents_df(spark, texts)), "secrets"
    )
    return [
        [(span["kind"], text[span["start"] : span["end"]]) for span in spans]
        for text, spans in zip(texts, detected)
    ]


def test_strong_spans_match_reference_regexes_on_random_texts(spark):
    fragments = ["token", "PassWd", "api_key", "ſecret", "=", ":", " ", '"', "'"]
    fragments += ["abc", "AKIA", "0" * 8, "f" * 12, "😀", "\n"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(500)] + [
        "token=token: abcdefg",
        "apikey=" + "a" * 30,
    ]
    detected = collect_by_doc_id(
        scan_secrets(create_documents_df(spark, texts)), "secrets"
    )
    strong_spans = [
        [(span["kind"], span["start"], span["end"]) for span in spans if span["strong"]]
        for spans in detected
    ]
    assert strong_spans == [reference_strong_spans(text) for text in texts]


def test_weak_spans_require_complementary_span_in_scope(spark):
    cases = {
        f"Checksum {KEY} of the file.": [],
        "See https://db.example.com as user=alice.": [],
        f"{KEY} and {KEY}": [],
        f"{ACCESS_KEY_ID} {KEY}": [("access", ACCESS_KEY_ID), ("key", KEY)],
        f"{KEY}\n\nhttps://api.example.com:8443/v1": [
            ("key", KEY),
            ("endpoint", "https://api.example.com:8443"),
        ],
        f"{ACCESS_KEY_ID} {generate_sentence(60)} {KEY}": [("access", ACCESS_KEY_ID)],
        f"{ACCESS_KEY_ID}\n[other profile]\n{KEY}": [("access", ACCESS_KEY_ID)],
        f"user: alice\n---\n{KEY}\n\n\nhost=db": [],
        "Server=db;Uid=bob;Pwd=s3!x;": [
            ("endpoint", "Server=db"),
            ("user", "Uid=bob"),
            ("password", "Pwd=s3!x"),
        ],
        "postgres://bob:s3!x@db.example.com/shop": [
            ("endpoint", "postgres://bob:s3!x@db.example.com")
        ],
        "login=bob token=abcdef": [("user", "login=bob"), ("assign", "token=abcdef")],
    }
    assert get_detected_credentials(spark, list(cases)) == list(cases.values())


def test_links_each_span_to_nearest_complementary_span(spark):
    rng = random.Random(1)
    texts = [
        " ".join(
            rng.choices(
                [ACCESS_KEY_ID, "a" * 24, "." * 70, "\n\n\n"], [3, 3, 5, 1], k=30
            )
        )
        for _ in range(60)
    ]
    for text, spans in zip(
        texts,
        collect_by_doc_id(scan_secrets(create_documents_df(spark, texts)), "secrets"),
    ):
        for span in spans:
            linked_role = "identifier" if span["role"] == "secret" else "secret"
            candidates = [other for other in spans if other["role"] == linked_role]
            gaps = [
                (
                    text[min(span["end"], c["end"]) : max(span["start"], c["start"])],
                    c["start"],
                )
                for c in candidates
            ]
            in_scope = [
                (len(gap), start)
                for gap, start in gaps
                if len(gap) <= 200 and "\n" not in gap
            ]
            assert span[linked_role] == min(in_scope, default=(0, None))[1]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = [None, "", "Nothing here.", f'﻿😀 token = "{"ab" * 20}"﻿ é {ACCESS_KEY_ID}']
    expected = [None, "", "Nothing here.", '﻿😀 [ASSIGN]"﻿ é [ACCESS]']
    assert (
        collect_by_doc_id(redact_secrets(create_documents_df(spark, texts)), "text")
        == expected
    )


def test_redaction_handles_many_spans_and_long_character_runs(spark):
    docs = create_documents_df(
        spark,
        [
            f"é {ACCESS_KEY_ID} {KEY}\n" * 10_000,
            "a" * 1_000_000 + " :1",
            "token" + " " * 500_000 + "x:",
        ],
    )
    assert collect_by_doc_id(redact_secrets(docs), "text")[:2] == [
        "é [ACCESS] [KEY]\n" * 10_000,
        "[HEX] :1",
    ]


def test_sample_data_matches_reference_without_python_udfs_or_shuffle(spark):
    expected = []
    for doc_id, text in collect_sorted_tuples(
        read_documents(spark, get_data_dir("sf0.01")), "doc_id", "text"
    ):
        spans = reference_strong_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in CREDENTIAL_KINDS]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    result = queries.document_secrets(spark, get_data_dir("sf0.01"))
    assert collect_sorted_tuples(result) == expected and not re.search(
        "Python|Arrow|Exchange", get_executed_plan(result)
    )
