"""Convert texts to sequences of word hashes, so that matching ignores case, punctuation and whitespace."""

import unicodedata

import numpy as np

from tillstream.llm.batches import to_code_points

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
# Thai and Lao, kana, and the Han ideographs are written without spaces, so each character counts as a word.
_UNSPACED_SCRIPT_RANGES = (
    range(0x0E00, 0x0F00),
    range(0x3040, 0x3100),
    range(0x3400, 0xA000),
    range(0x20000, 0x32400),
)
_UNSEEN, _SEPARATOR, _IN_WORD, _WHOLE_WORD = range(4)


class WordHasher:
    """Splits texts into words (runs of letters, digits and combining marks) and hashes them."""

    def __init__(self) -> None:
        self._kinds = np.full(0x110000, _UNSEEN, np.uint8)
        self._values = np.zeros(0x110000, np.uint64)

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the signed hashes of all words, and each text's start offset into them plus a final end offset."""
        code_points = to_code_points(" ".join(["", *texts, ""]))
        if not (kinds := self._kinds.take(code_points)).all():
            self._learn(np.unique(code_points[kinds == _UNSEEN]))
            kinds = self._kinds.take(code_points)
        boundaries = (
            np.flatnonzero((kinds[1:] != kinds[:-1]) | (kinds[1:] == _WHOLE_WORD)) + 1
        )
        starts = boundaries[kinds[boundaries] != _SEPARATOR]
        ends = boundaries[kinds[boundaries - 1] != _SEPARATOR]

        # Polynomial hash: sum a word's character values, each weighted by a power of the base for its position.
        powers = np.cumprod(np.full(len(code_points), _HASH_BASE))
        prefix_sums = np.cumsum(self._values.take(code_points) * powers)
        hashes = (
            (prefix_sums[ends - 1] - prefix_sums[starts - 1])
            * powers[::-1][starts]
            * _modular_inverse(powers[-1])
        )
        text_starts = np.cumsum([0, *[len(text) + 1 for text in texts]])
        return _mix_bits(hashes).view(np.int64), np.searchsorted(starts, text_starts)

    def _learn(self, code_points: np.ndarray) -> None:
        for code_point in code_points.tolist():
            character = chr(code_point)
            if unicodedata.category(character)[0] not in "LNM":
                self._kinds[code_point] = _SEPARATOR
            else:
                self._kinds[code_point] = (
                    _WHOLE_WORD
                    if any(code_point in script for script in _UNSPACED_SCRIPT_RANGES)
                    else _IN_WORD
                )
            self._values[code_point] = ord(character.casefold()[0])
        self._values[code_points] = _mix_bits(self._values[code_points])


def hash_ngrams(word_hashes: np.ndarray, max_n: int) -> list[np.ndarray]:
    """Return the hashes of all word n-grams for each n from 1 to ``max_n``."""
    hashes = [word_hashes.view(np.uint64)]
    for offset in range(1, max_n):
        hashes.append(hashes[-1][:-1] * _HASH_BASE + hashes[0][offset:])
    return [ngram_hashes.view(np.int64) for ngram_hashes in hashes]


def _modular_inverse(odd_value: np.uint64) -> np.uint64:
    return np.uint64(pow(int(odd_value), -1, 2**64))


def _mix_bits(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values = (values ^ values >> 32) * _HASH_MULTIPLIER
    return values ^ values >> 32
