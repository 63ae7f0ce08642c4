"""Detect benchmark items in training documents, including edited or paraphrased copies.

Rare n-grams from the items serve as seeds. Document passages containing seeds are joined to the items by seed, and
each candidate pair is then aligned word by word. Only those passages are shuffled, as hashes. The benchmark stays
a distributed table, so it can be of any size.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from tillstream.llm.alignment import MATCH, compute_local_alignment_scores
from tillstream.llm.batches import split_batches
from tillstream.llm.columns import named_struct, text_or_empty
from tillstream.llm.hash_filter import (
    broadcast_bloom_filter,
    might_contain,
    probe_bloom_filter,
)
from tillstream.llm.word_hashes import WordHasher, hash_ngrams
from tillstream.operators.lookup import SALT, join_skewed
from tillstream.plans.lineage import Iterations, materialize

_HASHES = pa.list_(pa.int64())
_HITS = pa.list_(pa.struct({"seed": pa.int64(), "at": pa.int32()}))
_NUM_FALLBACK_SEEDS = 2
# Target number of items per salted join key. Each seed gets as many salts as it needs to meet this.
_ITEMS_PER_SALT = 32


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for selecting seeds and accepting matches."""

    shortest_seed: int = 3
    longest_seed: int = 6
    # An n-gram is rare if its per-position probability under the corpus unigram frequencies is below 2**-seed_bits.
    seed_bits: float = 28.0
    # A match must score this fraction of an exact copy and at least min_words words, or else reach sure_words.
    min_similarity: float = 0.45
    min_words: int = 8
    sure_words: int = 13


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` and ``item_id`` pair whose texts share a passage, compared as lowercased words.

    ``score`` is the best local alignment score: 2 per matching word and -1 per substitution, insertion or deletion.
    ``similarity`` is that score as a fraction of an exact copy's. Items shorter than ``min_words`` must match
    exactly, and items shorter than ``shortest_seed`` are too short to count as contamination.

    Null and empty texts never match, and the result is empty if either input is. Null ids are reported as null.
    Duplicate rows produce a single pair, items with identical text are each reported, and other columns are ignored.
    """
    matches = _find_matches(docs, benchmark, config)
    item_ids = benchmark.select(xxhash64("text").alias("item"), "item_id").distinct()
    return join_skewed(matches, item_ids, ["item"]).select(
        "document.doc_id", "item_id", "score", "similarity"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, keeping all columns. Only Bloom filter hits are shuffled."""
    contaminated = _find_matches(docs, benchmark, config).select("document")
    keyed_docs = docs.select(
        _document_key().alias("document"), struct("*").alias("row")
    )
    is_candidate = might_contain(contaminated)
    return (
        keyed_docs.where(~is_candidate)
        .union(
            keyed_docs.where(is_candidate).join(contaminated, "document", "left_anti")
        )
        .select("row.*")
    )


def _document_key() -> Column:
    """Build a composite key that distinguishes documents even when ids are null or duplicated."""
    return named_struct(doc_id=col("doc_id").cast("long"), text_hash=xxhash64("text"))


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return matching ``document`` and ``item`` (text hash) pairs with their ``score`` and ``similarity``."""
    texts = docs.select(
        _document_key().alias("document"), text_or_empty().alias("text")
    )
    with Iterations() as checkpoints:
        word_hashes = arrow_udf(_hash_words, "array<long>")("text").alias("words")
        items = (
            benchmark.select("text")
            .dropna()
            .distinct()
            .select(xxhash64("text").alias("item"), word_hashes)
        )
        items, stats = checkpoints.save(
            items, words=F.sum(F.size("words")), longest=F.max(F.size("words"))
        )
        seeds = checkpoints.keep(
            _select_rare_seeds(
                items,
                checkpoints.keep(_count_words(texts, items, stats["words"] or 0)),
                config,
            )
        )
        passages = checkpoints.keep(
            _extract_passages(
                texts, seeds, stats["words"] or 0, 2 * (stats["longest"] or 0), config
            )
        )

        pairs = _find_candidates(passages, seeds).join(items, "item")
        score = arrow_udf(_scores, "int")("words", "window").alias("score")
        aligned = pairs.select("document", "item", F.size("words").alias("size"), score)
        best_scores = aligned.groupBy("document", "item", "size").agg(
            F.max("score").alias("score")
        )
        score_in_words = col("score") / MATCH
        size = col("size")
        threshold = greatest(
            config.min_similarity * size, least(lit(config.min_words), size)
        )
        matches = best_scores.where(
            score_in_words >= least(threshold, lit(config.sure_words))
        )
        return materialize(
            matches.select(
                "document", "item", "score", (score_in_words / size).alias("similarity")
            )
        )


def _count_words(texts: DataFrame, items: DataFrame, num_item_words: int) -> DataFrame:
    """Count the corpus occurrences of each ``word`` in the items. The row with a null word holds the corpus total."""
    bloom_filter = broadcast_bloom_filter(
        items.select(explode("words")), num_item_words
    )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in split_batches(batches):
            words, _ = hasher(batch["text"].to_pylist())
            matched_words, counts = np.unique(
                words[probe_bloom_filter(bloom_filter.value, words)], return_counts=True
            )
            keys = pa.concat_arrays([pa.array(matched_words), pa.nulls(1, pa.int64())])
            yield pa.record_batch(
                [keys, np.append(counts, len(words))], names=["word", "count"]
            )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "word bigint, count bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _select_rare_seeds(
    items: DataFrame, word_counts: DataFrame, config: MatchConfig
) -> DataFrame:
    """Select the shortest rare n-gram starting at each ``item`` and ``position`` as its ``seed``.

    Rarity is estimated from unigram frequencies, so an item keeps its seeds even if it has leaked many times.
    The number of items sharing a seed only determines its number of ``salts``. An item's rarest and least shared
    n-grams always qualify as seeds, so items made up entirely of common words are still detected.
    """
    (num_corpus_words,) = word_counts.where("word IS NULL").agg(F.sum("count")).first()
    surprisal = log2(lit((num_corpus_words or 0) + 1) / (coalesce("count", lit(0)) + 1))
    words = items.select("item", posexplode("words").alias("position", "word")).join(
        word_counts, "word", "left"
    )
    scored_words = words.groupBy("item").agg(
        sort_array(collect_list(struct("position", "word", surprisal.alias("bits"))))
    )

    def explode_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _generate_ngrams(*batch.columns, config)

    schema = "item long, size long, position long, seed long, bits double"
    ngrams = scored_words.toDF("item", "words").mapInArrow(explode_ngrams, schema)
    items_per_seed = ngrams.groupBy("seed").agg(count_distinct("item").alias("items"))
    rarity_rank = row_number().over(
        Window.partitionBy("item").orderBy(desc("bits"), "position")
    )
    item_count_rank = row_number().over(
        Window.partitionBy("item").orderBy("items", desc("bits"), "position")
    )
    ranked = join_skewed(ngrams, items_per_seed, ["seed"]).withColumn(
        "rank", least(rarity_rank, item_count_rank)
    )
    eligible = ranked.where(
        (col("bits") >= config.seed_bits) | (col("rank") <= _NUM_FALLBACK_SEEDS)
    )
    shortest_ngram = F.min(
        struct("bits", "seed", ceil(col("items") / _ITEMS_PER_SALT).alias("salts"))
    )
    seeds = eligible.groupBy("item", "size", "position").agg(
        shortest_ngram.alias("ngram")
    )
    return seeds.select("item", "size", "position", "ngram.seed", "ngram.salts")


def _generate_ngrams(
    items: pa.Array, scored_words: pa.ListArray, config: MatchConfig
) -> Iterator[pa.RecordBatch]:
    positions, words, surprisal = (
        field.to_numpy() for field in scored_words.flatten().flatten()
    )
    lengths = scored_words.value_lengths().to_numpy().astype(np.int64)
    item_hashes = np.repeat(items.to_numpy(), lengths)
    sizes = np.repeat(lengths, lengths)
    for n, hashes in list(enumerate(hash_ngrams(words, config.longest_seed), 1))[
        config.shortest_seed - 1 :
    ]:
        starts = np.flatnonzero(positions + n <= sizes)
        ngram_surprisal = sum(surprisal[starts + i] for i in range(n))
        columns = [
            item_hashes[starts],
            sizes[starts],
            positions[starts].astype(np.int64),
            hashes[starts],
            ngram_surprisal,
        ]
        yield pa.record_batch(
            columns, names=["item", "size", "position", "seed", "bits"]
        )


def _extract_passages(
    texts: DataFrame,
    seeds: DataFrame,
    num_seeds: int,
    context_size: int,
    config: MatchConfig,
) -> DataFrame:
    """Extract each ``passage`` of word hashes that contains seeds, with its offset ``first`` and its seed ``hits``.

    Documents are split into sections of ``context_size`` words. A passage covers one section's hits plus
    ``context_size`` words on either side, so its size is bounded by the longest item regardless of document length.
    """
    bloom_filter = broadcast_bloom_filter(seeds.select("seed"), num_seeds)

    def extract_from_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in split_batches(batches):
            words, offsets = hasher(batch["text"].to_pylist())
            hits_by_section: dict[tuple[int, int], list[tuple[int, int]]] = {}
            for hashes in hash_ngrams(words, config.longest_seed)[
                config.shortest_seed - 1 :
            ]:
                hit_indices = probe_bloom_filter(bloom_filter.value, hashes)
                rows = np.searchsorted(offsets, hit_indices, side="right") - 1
                for row, pos, seed in zip(
                    rows.tolist(),
                    (hit_indices - offsets[rows]).tolist(),
                    hashes[hit_indices].tolist(),
                ):
                    hits_by_section.setdefault((row, pos // context_size), []).append(
                        (seed, pos)
                    )
            starts, passages = [], []
            for (row, _), hits in hits_by_section.items():
                starts.append(max(0, min(pos for _, pos in hits) - context_size))
                passages.append(
                    words[offsets[row] : offsets[row + 1]][
                        starts[-1] : max(pos for _, pos in hits) + context_size
                    ]
                )
            rows, section_ids = (
                np.array(list(hits_by_section), np.int32).reshape(-1, 2).T
            )
            columns = [
                batch["document"].take(rows),
                section_ids,
                pa.array(starts, pa.int32()),
                pa.array(passages, _HASHES),
            ]
            columns.append(pa.array(list(hits_by_section.values()), _HITS))
            yield pa.record_batch(
                columns, names=["document", "section", "first", "passage", "hits"]
            )

    schema = "document struct<doc_id: long, text_hash: long>, section int, first int, passage array<long>"
    return texts.mapInArrow(
        extract_from_partition, f"{schema}, hits array<struct<seed: long, at: int>>"
    )


def _find_candidates(passages: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the ``document`` and ``item`` pairs that share seeds, with the ``window`` of words to align against."""
    hits = _join_items_salted(
        passages.select("document", "section", inline("hits")), seeds
    )
    # Each hit implies a start offset for the item. Hits with similar offsets are grouped into a band and aligned once.
    item_start = col("at") - col("position")
    size = col("size")
    bands = hits.groupBy(
        "document", "section", "item", "size", floor(item_start / size).alias("band")
    ).agg(
        F.min(item_start - ceil(size / 2)).alias("low"),
        F.max(item_start + size + ceil(size / 2)).alias("high"),
    )
    window_start = greatest("low", "first")
    window = F.slice(
        "passage",
        (window_start - col("first") + 1).cast("int"),
        (col("high") - window_start).cast("int"),
    )
    candidates = bands.join(passages.drop("hits"), ["document", "section"])
    return candidates.select("document", "item", window.alias("window"))


def _join_items_salted(hits: DataFrame, seeds: DataFrame) -> DataFrame:
    """Join each hit to every item with the same seed, salting the join key to avoid skew from widely shared seeds."""
    hits_with_salt_counts = join_skewed(
        hits, seeds.select("seed", "salts").distinct(), ["seed"]
    )
    replicated_hits = hits_with_salt_counts.withColumn(
        SALT, explode(sequence(lit(0), col("salts") - 1))
    )
    salted_seeds = seeds.withColumn(SALT, pmod("item", "salts"))
    return (
        replicated_hits.drop("salts")
        .join(salted_seeds.drop("salts"), ["seed", SALT])
        .drop(SALT)
    )


def _hash_words(texts: pa.Array) -> pa.Array:
    words, offsets = WordHasher()(texts.to_pylist())
    return pa.ListArray.from_arrays(offsets.astype(np.int32), words)


def _scores(items: pa.Array, windows: pa.Array) -> pa.Array:
    def to_numpy_arrays(lists: pa.ListArray) -> list[np.ndarray]:
        return np.split(
            lists.flatten().to_numpy(), np.cumsum(lists.value_lengths())[:-1]
        )

    return pa.array(
        compute_local_alignment_scores(to_numpy_arrays(items), to_numpy_arrays(windows))
    )
