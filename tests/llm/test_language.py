import random
import zlib

import numpy as np
import pytest

from tests.llm.corpus import collect_by_doc_id, create_documents_df
from tests.support import get_data_dir, create_df, collect_sorted_tuples
from tillstream.llm import queries
from tillstream.llm.language import fit_language_model, identify_language
from tillstream.llm.output_codes import OutputCodeModel, make_codewords
from tillstream.llm.tables import read_documents

LABELLED_SCHEMA = "lang string, text string"


def generate_language_text(language_id: int, count: int, seed: int) -> str:
    """Generate ``count`` words in a synthetic language with its own set of twelve syllables."""
    syllable_rng = random.Random(language_id)
    syllables = [
        syllable_rng.choice("bdfgklmnprstvz") + syllable_rng.choice("aeiouäé")
        for _ in range(12)
    ]
    word_rng = random.Random(seed)
    return " ".join(
        "".join(word_rng.choices(syllables, k=word_rng.randint(1, 3)))
        for _ in range(count)
    )


@pytest.fixture(scope="module")
def nine_languages(spark):
    rows = [
        (f"l{lang}", generate_language_text(lang, 40, seed))
        for lang in range(9)
        for seed in range(200 if lang == 0 else 25)
    ]
    rows += [*rows[:50], (None, "text"), ("l1", None), ("zz", "12")]
    return fit_language_model(create_df(spark, LABELLED_SCHEMA, rows), max_texts=270)


def test_identifies_languages_of_unseen_texts(spark, nine_languages):
    assert nine_languages.languages == tuple(f"l{lang}" for lang in range(9))
    texts = [generate_language_text(i % 9, 25, 1000 + i) for i in range(90)]
    predictions = collect_by_doc_id(
        identify_language(create_documents_df(spark, texts), nine_languages)
    )
    assert [(row["lang_pred"], row["ambiguous"]) for row in predictions] == [
        (f"l{i % 9}", False) for i in range(90)
    ]


def test_uses_full_text_and_flags_evenly_mixed_languages_as_ambiguous(
    spark, nine_languages
):
    texts = [
        f"{generate_language_text(1, 1000, 1)} {generate_language_text(2, 100_000, 2)}"
    ]
    texts += [
        f"{generate_language_text(3, count, 1)} {generate_language_text(4, 400 - count, 2)}"
        for count in range(100, 301, 20)
    ]
    long_text_row, *mixed_rows = collect_by_doc_id(
        identify_language(create_documents_df(spark, texts), nine_languages)
    )
    assert long_text_row["lang_pred"] == "l2"
    assert {row["lang_pred"] for row in mixed_rows} == {"l3", "l4"} and any(
        row["ambiguous"] for row in mixed_rows
    )


def test_texts_without_letters_are_undetermined(spark, nine_languages):
    *no_letter_rows, unseen_script_row = collect_by_doc_id(
        identify_language(
            create_documents_df(spark, [None, "", " 12 ?!", "語"]), nine_languages
        )
    )
    assert [(row["lang_pred"], row["score"]) for row in no_letter_rows] == [
        ("und", 0)
    ] * 3
    assert (
        unseen_script_row["lang_pred"] in nine_languages.languages
        and unseen_script_row["score"] > 0
    )


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0.0)), ([("fi", "yksi")], ("fi", 1.0))]
)
def test_model_trained_on_zero_or_one_language(spark, rows, expected):
    model = fit_language_model(create_df(spark, LABELLED_SCHEMA, rows))
    assert collect_sorted_tuples(
        identify_language(create_documents_df(spark, ["kaksi"]), model),
        "lang_pred",
        "score",
    ) == [expected]


@pytest.mark.parametrize("classes", [4, 6, 40])
def test_decoding_corrects_bit_errors(classes):
    codewords = make_codewords(classes)
    min_distance = min(
        (left != right).sum()
        for i, left in enumerate(codewords)
        for right in codewords[:i]
    )
    model = OutputCodeModel(
        codewords,
        np.empty(0),
        np.full(codewords.shape, 1 / codewords.shape[1]),
        sharpness=4,
    )
    corrupted = codewords * np.where(
        np.arange(codewords.shape[1]) < (min_distance - 1) // 2, -1, 1
    )
    assert min_distance >= 4 and model.decode(corrupted).argmax(
        axis=1
    ).tolist() == list(range(classes))


def test_held_out_accuracy_on_sample_data(spark):
    labels = dict(
        collect_sorted_tuples(
            read_documents(spark, get_data_dir("sf0.01")), "doc_id", "lang"
        )
    )
    rows = queries.document_languages(spark, get_data_dir("sf0.01")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )
