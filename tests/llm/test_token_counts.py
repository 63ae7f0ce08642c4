import math

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import collect_by_doc_id, create_documents_df, generate_sentence
from tests.support import get_data_dir, collect_sorted_tuples
from tillstream.llm import queries
from tillstream.llm.tables import PIECE_TOKENIZER, read_documents, get_tokenizer_path
from tillstream.llm.token_counts import (
    WORD_START,
    ScoredTrie,
    count_tokens,
    load_unigram_scores,
)


def reference_viterbi(
    word: str, scores: dict[str, float], unknown_score: float
) -> tuple[int, float]:
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        starts = [
            start for start in range(max(0, end - 20), end) if word[start:end] in scores
        ]
        candidates = [
            (best[start][0] + scores[word[start:end]], best[start][1] - 1)
            for start in starts
        ]
        if word[end - 1] not in scores:
            candidates.append(
                (best[-1][0] + unknown_score, best[-1][1] - len(word[end - 1].encode()))
            )
        best.append(max(candidates))
    return -best[-1][1], best[-1][0]


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4),
        st.integers(-4, -1).map(float),
        min_size=1,
    ),
    st.lists(st.text("abé語", max_size=12)),
    st.integers(1, 60),
)
def test_trie_segmentation_matches_reference_viterbi(scores, pre_tokens, max_nodes):
    trie = ScoredTrie(scores, max_nodes)
    unknown_score = min(scores.values()) - 10
    assert [trie.insert(word) for word in pre_tokens] == [
        reference_viterbi(word, scores, unknown_score) for word in pre_tokens
    ]


def test_shared_prefix_is_scored_once():
    trie = ScoredTrie({"a": -1.0}, 100)
    for word in ["abcd", "abce", "ab", "abcd"]:
        trie.insert(word)
    assert len(trie) == 1 + 5


def test_document_token_counts_match_reference_viterbi(spark):
    scores = load_unigram_scores(get_tokenizer_path(PIECE_TOKENIZER))
    assert sum(map(math.exp, scores.values())) == pytest.approx(1)
    texts = [
        None,
        "",
        " ",
        "two  spaces\nand a line",
        "😀 語 \U0001d11e",
        "x" * 20_000,
        generate_sentence(3000),
        generate_sentence(3000),
    ]
    unknown_score = min(scores.values()) - 10
    for text, row in zip(
        texts,
        collect_by_doc_id(
            count_tokens(create_documents_df(spark, texts), scores, max_trie_nodes=500)
        ),
        strict=True,
    ):
        word_results = [
            reference_viterbi(WORD_START + word, scores, unknown_score)
            for word in (text.split(" ") if text else [])
        ]
        assert (row["n_pre_tokens"], row["n_tokens"]) == (
            len(word_results),
            sum(count for count, _ in word_results),
        )
        assert row["log_prob"] == pytest.approx(sum(score for _, score in word_results))


def test_sample_document_token_counts_approximate_sentencepiece(spark):
    texts = [
        text
        for (text,) in collect_sorted_tuples(
            read_documents(spark, get_data_dir("sf0.001")), "text"
        )
    ]
    expected_total = sum(
        map(
            len,
            sentencepiece.SentencePieceProcessor(
                model_file=get_tokenizer_path(PIECE_TOKENIZER)
            ).encode(texts),
        )
    )
    counts = collect_by_doc_id(
        queries.document_token_counts(spark, get_data_dir("sf0.001")), "n_tokens"
    )
    assert sum(counts) == pytest.approx(expected_total, rel=0.1)
