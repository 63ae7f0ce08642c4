import random

import pytest

from tests.llm.corpus import (
    collect_by_doc_id,
    create_documents_df,
    get_executed_plan,
    generate_sentence,
    generate_words,
)
from tests.support import (
    assert_matches_sql,
    get_data_dir,
    collect_sorted_tuples,
    write_tables,
)
from tillstream.llm import queries
from tillstream.llm.quality import assess_quality, clean_documents
from tillstream.llm.sql import DOCUMENT_QUALITY

BAD_LINES = {
    "Home | News | Sport | Contact": "navigation",
    "Shop > Garden > Tools": "navigation",
    "  Read more…": "navigation",
    "click here for the best offers": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "win$$$ big### today***.": "punctuation",
    "© 2020 Example. All Rights Reserved.": "boilerplate",
    generate_sentence(60): "boilerplate",
}


def test_each_rule_removes_only_matching_lines(spark):
    valid_lines = [
        generate_sentence(60),
        "",
        "  ",
        "It costs $5!",
        f"{generate_sentence(150, 1)} We read the privacy policy. It was",
        "她说：“home。”",
    ]
    texts = [
        "\n".join([*valid_lines[:2], line, *valid_lines[2:]]) for line in BAD_LINES
    ]
    for rule, row in zip(
        BAD_LINES.values(),
        collect_by_doc_id(assess_quality(create_documents_df(spark, texts))),
        strict=True,
    ):
        assert (
            row["kept"]
            and row["clean_text"] == "\n".join(valid_lines)
            and row[f"n_{rule}_lines"] == 1
        )


def test_drops_short_repetitive_or_heavily_filtered_documents(spark):
    menu = " | ".join(generate_words(60, 2))
    texts = [
        None,
        "",
        generate_sentence(49),
        generate_sentence(50),
        generate_sentence(30) + " " + generate_sentence(30),
    ]
    texts += [f"{generate_sentence(60)}\n{menu}", f"{generate_sentence(600)}\n{menu}"]
    assert collect_sorted_tuples(
        clean_documents(create_documents_df(spark, texts)), "doc_id", "text"
    ) == [(3, generate_sentence(50)), (6, generate_sentence(600))]


def test_edge_case_texts_match_reference_sql(spark, tmp_path):
    parts = [
        "a",
        "b",
        "é😀",
        " ",
        " ",
        "\n",
        "\t",
        "\r",
        "\x0b",
        "\x1c",
        "\xa0",
        "\x85",
    ]
    parts += ["|", ">", "#", ".", "!", "home"]
    rng = random.Random(0)
    texts = [
        None,
        "",
        "\n",
        "a a a a",
        "a b c\na b c",
        generate_sentence(150_000),
        "x\n" * 50_000,
    ]
    texts += ["".join(rng.choices(parts, k=rng.randrange(300))) for _ in range(300)]
    data_dir = write_tables(tmp_path, documents=enumerate(texts))
    assert_matches_sql(
        queries.document_quality(spark, data_dir), data_dir, DOCUMENT_QUALITY
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_sample_documents_match_reference_sql_and_labels(spark, scale):
    result_df = queries.document_quality(spark, get_data_dir(scale))
    assert_matches_sql(result_df, get_data_dir(scale), DOCUMENT_QUALITY)
    labelled_df = result_df.join(
        spark.read.parquet(f"{get_data_dir(scale)}/labels.parquet"), "doc_id"
    ).where("n_words >= 50")
    assert (
        labelled_df.where("kept != (quality = 1)").count() <= 0.01 * labelled_df.count()
    )


def test_cleaning_evaluates_udf_once_without_shuffle(spark):
    plan = get_executed_plan(
        clean_documents(
            spark.read.parquet(f"{get_data_dir('sf0.001')}/documents.parquet")
        )
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
