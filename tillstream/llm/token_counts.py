"""Count tokens under a unigram model, sharing dynamic programming state between words with a common prefix.

A unigram tokenizer picks the most probable segmentation of a word into vocabulary pieces (Kudo, "Subword
Regularization", 2018). The best score of a prefix doesn't depend on what follows it, so distinct words are inserted
into a trie, each node is scored once, and a word's token count is read from its terminal node.
"""

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tillstream.llm.batches import iter_slice_bounds
from tillstream.llm.columns import text_or_empty, with_struct_fields

# SentencePiece's marker for the space before a word.
WORD_START = "▁"

_UNKNOWN_PENALTY = 10.0
_SLICE_BYTES = 4 * 2**20


def load_unigram_scores(model_path: str) -> dict[str, float]:
    """Load the log-probability of each non-special piece in a SentencePiece model.

    Unigram models store these directly. BPE models only store ranks, so probabilities are derived using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    normal_ids = [
        i
        for i in range(len(model))
        if not any(is_special(i) for is_special in special_checks)
    ]
    scores = {model.id_to_piece(i): model.get_score(i) for i in normal_ids}
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    ranked_pieces = sorted(scores, key=scores.get, reverse=True)
    return {
        piece: -math.log(rank * harmonic_sum)
        for rank, piece in enumerate(ranked_pieces, start=1)
    }


def count_tokens(
    docs: DataFrame, scores: Mapping[str, float], max_trie_nodes: int = 750_000
) -> DataFrame:
    """Add ``n_pre_tokens``, ``n_tokens`` and ``log_prob`` for the most probable segmentation of the whole ``text``.

    As in SentencePiece, a pre-token begins at the start of the text and at each space, and an out-of-vocabulary
    character falls back to one token per UTF-8 byte. Ties go to the segmentation with the fewest tokens. Each task
    keeps one trie and resets it when it exceeds ``max_trie_nodes``, which bounds memory without affecting results.

    A null or empty text has no tokens and ``log_prob`` 0. Other columns and duplicate rows don't affect the counts,
    and no shuffle is needed.
    """
    broadcast_scores = docs.sparkSession.sparkContext.broadcast(dict(scores))

    @arrow_udf("n_pre_tokens long, n_tokens long, log_prob double")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trie = ScoredTrie(broadcast_scores.value, max_trie_nodes)
        for texts in batches:
            yield pa.concat_arrays(
                [
                    _count_slice_tokens(texts[start:end], trie)
                    for start, end in iter_slice_bounds(texts, _SLICE_BYTES)
                ]
            )

    return with_struct_fields(docs, count(text_or_empty()))


class ScoredTrie:
    """A trie of pre-tokens in which each node stores the forward score and token count of its prefix."""

    def __init__(self, scores: Mapping[str, float], max_nodes: int):
        self._scores, self._max_nodes = scores, max_nodes
        self._unknown_score = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._piece_starts = {
            piece[:end] for piece in scores for end in range(len(piece) + 1)
        } | {""}
        self._endings: dict[str, tuple[str, list[tuple[int, float, int]]]] = {}
        self._clear()

    def __len__(self) -> int:
        return len(self._forward)

    def insert(self, pre_token: str) -> tuple[int, float]:
        """Insert a pre-token, scoring only new prefixes, and return its token count and log-probability."""
        if len(self._forward) > self._max_nodes:
            self._clear()
        children = self._children
        forward = self._forward
        counts = self._counts
        tails = self._tails
        node, path = 0, [0]
        for character in pre_token:
            parent = node
            node = children.setdefault(node << 21 | ord(character), len(forward))
            if node == len(forward):
                tail = tails[parent] + character
                tail, pieces = self._endings.get(tail) or self._find_endings(tail)
                best_score, best_count = -math.inf, 0
                for length, piece_score, num_tokens in pieces:
                    ancestor = path[-length]
                    score = forward[ancestor] + piece_score
                    if score > best_score or (
                        score == best_score
                        and counts[ancestor] + num_tokens < best_count
                    ):
                        best_score = score
                        best_count = counts[ancestor] + num_tokens
                forward.append(best_score)
                counts.append(best_count)
                tails.append(tail)
            path.append(node)
        return counts[node], forward[node]

    def _clear(self) -> None:
        # A node's tail is the longest suffix of its text that is also a prefix of a vocabulary piece.
        self._children, self._forward, self._counts, self._tails = {}, [0.0], [0], [""]
        if len(self._endings) > self._max_nodes // 4:
            self._endings.clear()

    def _find_endings(self, text: str) -> tuple[str, list[tuple[int, float, int]]]:
        """Compute and cache the tail of ``text`` and the (length, score, token count) of each piece it ends with."""
        suffixes = [text[start:] for start in range(len(text) + 1)]
        pieces = [
            (len(suffix), self._scores[suffix], 1)
            for suffix in suffixes
            if suffix and suffix in self._scores
        ]
        if text[-1] not in self._scores:
            pieces.append((1, self._unknown_score, len(text[-1].encode())))
        result = self._endings[text] = (
            next(suffix for suffix in suffixes if suffix in self._piece_starts),
            pieces,
        )
        return result


def _count_slice_tokens(texts: pa.Array, trie: ScoredTrie) -> pa.StructArray:
    word_lists = pc.split_pattern(texts, " ")
    words = word_lists.flatten().dictionary_encode()
    distinct_word_stats = np.array(
        [trie.insert(WORD_START + word) for word in words.dictionary.to_pylist()]
    )
    text_indices = pc.list_parent_indices(word_lists).to_numpy()
    word_stats = distinct_word_stats[words.indices.to_numpy()]
    # Splitting an empty text yields one empty word, which must not count as a pre-token.
    has_text = pc.binary_length(texts).to_numpy() > 0
    sums = [
        np.where(has_text, np.bincount(text_indices, weights), 0)
        for weights in (None, *word_stats.T)
    ]
    columns = [sums[0], sums[1].astype(np.int64), sums[2]]
    return pa.StructArray.from_arrays(columns, ["n_pre_tokens", "n_tokens", "log_prob"])
