"""Test every operator and stage with nulls, duplicate rows, empty input and column name collisions."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import generate_sentence
from tests.support import get_data_dir, create_df
from tillstream.llm.credentials import scan_secrets
from tillstream.llm.decontamination import find_contamination
from tillstream.llm.language import fit_language_model, identify_language
from tillstream.llm.licenses import scan_licenses
from tillstream.llm.page_templates import extract_main_text
from tillstream.llm.pii import fit_pii_model, scan_pii
from tillstream.llm.pii_examples import generate_synthetic_annotations
from tillstream.llm.quality import assess_quality
from tillstream.llm.simhash import near_duplicate_groups
from tillstream.llm.tables import BENCHMARK_SCHEMA, DOCUMENTS_SCHEMA
from tillstream.llm.token_counts import count_tokens

EDGE_CASE_ROWS = [
    (None, None, None, None, None),
    (None, generate_sentence(60, 1), "en", None, None),
    (1, "", "en", "web", 0),
    *[(2, generate_sentence(60, 2), None, "web", 1)] * 2,
    (2, generate_sentence(60, 3), "fr", "web", None),
]
CONFLICTING_COLUMNS = "row identity leader fingerprint document item words host page template length rank ids offset kept".split()
CONFLICTING_COLUMNS += (
    "SCORE secrets pii licenses n_tokens clean_text draw key mask _ col a.b".split()
)


def get_stage_operator(name):
    return lambda docs: dict(corpus_pipeline.STAGES)[name](
        docs.sparkSession, docs, get_data_dir("sf0.001")
    )


# Maps each name to its operator and the expected output row count for EDGE_CASE_ROWS.
OPERATORS = {
    "groups": (near_duplicate_groups, 6),
    "language": (lambda docs: identify_language(docs, fit_language_model(docs)), 6),
    "tokens": (lambda docs: count_tokens(docs, {"a": -1.0}), 6),
    "secrets": (scan_secrets, 6),
    "quality": (assess_quality, 6),
    "licenses": (scan_licenses, 6),
    "leaks": (
        lambda docs: find_contamination(
            docs,
            create_df(
                docs.sparkSession, BENCHMARK_SCHEMA, [(1, generate_sentence(60, 2))]
            ),
        ),
        1,
    ),
    "pii": (
        lambda docs: scan_pii(
            docs, fit_pii_model(generate_synthetic_annotations(docs.sparkSession, 100))
        ),
        6,
    ),
    "pages": (
        lambda docs: extract_main_text(
            docs.selectExpr("*", "doc_id page_id", "source url", "text html")
        ),
        6,
    ),
    "quality_rules": (get_stage_operator("quality_rules"), 4),
    "simhash_near_dedup": (get_stage_operator("simhash_near_dedup"), 4),
    "benchmark_decontamination": (get_stage_operator("benchmark_decontamination"), 6),
    "secret_scan": (get_stage_operator("secret_scan"), 6),
    "best_fit_packing": (get_stage_operator("best_fit_packing"), 6),
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future per selected operator and input. They run concurrently as they mostly wait on small Spark jobs."""
    docs = create_df(spark, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS)
    docs_with_conflicts = docs.withColumns(
        {column: lit("extra") for column in CONFLICTING_COLUMNS}
    )
    inputs = {
        "plain": docs,
        "crowded": docs_with_conflicts,
        "empty": create_df(spark, DOCUMENTS_SCHEMA, []),
    }
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def run_operator(name, variant):
        return OPERATORS[name][0](inputs[variant]).toArrow()

    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            (name, variant): pool.submit(run_operator, name, variant)
            for name in selected_names
            for variant in inputs
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_nulls_duplicates_and_conflicting_columns(results, name):
    baseline = results[name, "plain"].result()
    with_conflicts = results[name, "crowded"].result()
    assert baseline.num_rows == OPERATORS[name][1]
    assert sorted(
        map(str, with_conflicts.select(baseline.column_names).to_pylist())
    ) == sorted(map(str, baseline.to_pylist()))
    assert all(
        set(column.to_pylist()) == {"extra"}
        for column in with_conflicts.drop_columns(baseline.column_names).columns
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(results, name):
    assert results[name, "empty"].result().num_rows == 0
