"""Tokenize documents and split them into pieces that each fit in one training sequence."""

import json
import re
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tillstream.llm.batches import concat_ranges, split_batches
from tillstream.llm.columns import text_or_empty

PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

# Pre-tokenization pattern used by byte-level BPE tokenizers.
_PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# tiktoken's regex engine overflows its stack on whitespace runs not much longer than this.
_LONG_WHITESPACE_CHARS = 500_000
_LONG_WHITESPACE_PATTERN = re.compile(rf"(?<!\s)\s{{{_LONG_WHITESPACE_CHARS}}}")


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, eos_token_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id``, and split it only if it exceeds ``capacity`` tokens.

    A long document's first piece holds the remainder, so all later pieces are full. Each output row is one
    zero-indexed ``piece`` of a ``doc_id``, with ``start`` (its token offset in the document), ``length`` and ``ids``
    encoded as little-endian uint32. ``tokenizer_path`` points to a ``tokenizers`` library file, which is broadcast,
    so executors need no local copy.

    Null or empty text yields one piece containing only ``eos_token_id``. Each row is a separate document, even if
    its ``doc_id`` is null or duplicated. Other columns are ignored, and empty input yields empty output.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_json, _as_tiktoken(json.loads(tokenizer_json)))
    )

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = _Encoder(*tokenizer_broadcast.value)
        for batch in split_batches(batches):
            yield _build_pieces_batch(
                batch["doc_id"],
                [encode(text) for text in batch["text"].to_pylist()],
                capacity,
                eos_token_id,
            )

    return docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    ).mapInArrow(tokenize_partition, PIECES_SCHEMA)


class _Encoder:
    """Encodes text with a ``tokenizers`` config, using tiktoken (several times faster) when it yields the same ids."""

    def __init__(self, tokenizer_json: str, fast_encoding: tiktoken.Encoding | None):
        self._specification = tokenizer_json
        self._fast = fast_encoding
        self._general = None

    def __call__(self, text: str) -> np.ndarray:
        if self._fast and (
            len(text) < _LONG_WHITESPACE_CHARS
            or not _LONG_WHITESPACE_PATTERN.search(text)
        ):
            return self._fast.encode_to_numpy(text, allowed_special="all")
        if self._general is None:
            self._general = Tokenizer.from_str(self._specification)
            self._general.no_truncation()
            self._general.no_padding()
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )


def _as_tiktoken(config: dict) -> tiktoken.Encoding | None:
    """Convert a tokenizer to tiktoken if it is plain byte-level BPE with ids in merge order, else return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (model["type"], pre_tokenizer.get("type"), config["normalizer"]) != (
        "BPE",
        "ByteLevel",
        None,
    ):
        return None
    unsupported_options = [
        pre_tokenizer["add_prefix_space"],
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported_options += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported_options += [
        token[name]
        for token in config["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if any(unsupported_options) or merged_ids != sorted(merged_ids):
        return None
    # In a byte-level vocabulary, printable bytes map to themselves and the rest to code points starting at U+0100.
    printable = [byte for byte in range(33, 256) if chr(byte).isprintable()]
    byte_decoder = dict(enumerate(sorted(set(range(256)) - set(printable)), start=256))
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    regular_tokens = {
        token: rank
        for token, rank in model["vocab"].items()
        if token not in special_tokens
    }
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in regular_tokens.items()
    }
    return tiktoken.Encoding(
        "byte-level-bpe",
        pat_str=_PRE_TOKEN_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def _build_pieces_batch(
    doc_ids: pa.Array, encoded_docs: list[np.ndarray], capacity: int, eos_token_id: int
) -> pa.RecordBatch:
    eos = np.array([eos_token_id], np.uint32)
    token_ids = np.concatenate(
        [part for document in encoded_docs for part in (document, eos)]
    ).astype("<u4", copy=False)
    doc_lengths = np.array([len(document) + 1 for document in encoded_docs])
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = doc_lengths[doc_indices] - capacity * (
        piece_counts[doc_indices] - 1 - piece_indices
    )
    starts = np.maximum(ends - capacity, 0)
    chunks = [
        chunk.tobytes() for chunk in np.split(token_ids, np.cumsum(ends - starts)[:-1])
    ]
    columns = [
        doc_ids.take(doc_indices),
        piece_indices.astype(np.int32),
        starts,
        ends - starts,
        pa.array(chunks, pa.binary()),
    ]
    return pa.record_batch(columns, names=["doc_id", "piece", "start", "length", "ids"])
