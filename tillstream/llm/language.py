"""Language identification: binary character n-gram classifiers predict the bits of each language's codeword."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    create_map,
    get,
    greatest,
    length,
    lit,
    pmod,
    posexplode,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from tillstream.llm.batches import to_code_points
from tillstream.llm.columns import text_or_empty, with_struct_fields
from tillstream.llm.output_codes import (
    OutputCodeModel,
    SparseFeatures,
    fit_output_codes,
)
from tillstream.operators.ranking import top_k_per_group

UNDETERMINED = "und"

_FEATURE_BITS = 16
_MAX_NGRAM_LENGTH = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_VALIDATE_EVERY = 5
_EXCERPT_CHARS = (8, 16, 32, 64, 128)


@dataclass(frozen=True)
class LanguageModel:
    """A classifier and its language labels in class order. ``classifier`` is None if there are no languages."""

    languages: tuple[str, ...] = ()
    classifier: OutputCodeModel | None = None


def fit_language_model(labelled_df: DataFrame, max_texts: int = 4000) -> LanguageModel:
    """Train on ``text`` and ``lang`` from at most ``max_texts`` distinct rows, with an equal quota per language.

    Rows are sampled from the full input by text hash. Each text is used both in full and as a short excerpt, so
    that short texts are recognized too. Rows with a null ``lang`` or no letters are dropped, and duplicates count
    once. Raises ``ValueError`` if there are more languages than ``max_texts``.
    """
    valid_df = labelled_df.where(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    ).select("lang", "text")
    valid_df = valid_df.withColumn("draw", shiftrightunsigned(xxhash64("text"), 1))
    counts = dict(
        valid_df.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .limit(max_texts + 1)
        .collect()
    )
    if len(counts) > max_texts:
        raise ValueError(
            f"max_texts={max_texts} doesn't allow one text for each language"
        )
    if not counts:
        return LanguageModel()

    quota = max_texts // len(counts)
    # Prefilter so that only texts that may be among a language's lowest hashes are shuffled and vectorized.
    sample_rates = {
        lang: (1.2 * quota + 20) / max(count, 1) for lang, count in counts.items()
    }
    sample_rate = create_map(
        *[lit(item) for pair in sample_rates.items() for item in pair]
    )[col("lang")]
    sample_df = top_k_per_group(
        valid_df.where(col("draw") / 2.0**63 <= sample_rate).distinct(),
        ["lang"],
        ["draw"],
        quota,
        "rank",
    )
    excerpt_len = get(
        lit(list(_EXCERPT_CHARS)), pmod(F.hash("draw"), lit(len(_EXCERPT_CHARS)))
    )
    excerpt = substring(
        "text",
        1 + pmod("draw", greatest(length("text") - excerpt_len, lit(1))).cast("int"),
        excerpt_len,
    )
    vectorize_udf = arrow_udf(_vectorize_texts, "positions binary, values binary")
    examples = sample_df.select("lang", "rank", posexplode(F.array("text", excerpt)))
    examples = sorted(
        examples.select(
            "lang", "rank", "pos", vectorize_udf("col").alias("vector")
        ).collect()
    )

    languages = tuple(sorted({example.lang for example in examples}))
    classifier = fit_output_codes(
        [
            (
                np.frombuffer(row.vector[0], np.uint16),
                np.frombuffer(row.vector[1], np.float32),
            )
            for row in examples
        ],
        classes=np.array([languages.index(example.lang) for example in examples]),
        validating=np.array(
            [example.rank % _VALIDATE_EVERY == 0 for example in examples]
        ),
        features=2**_FEATURE_BITS,
    )
    return LanguageModel(languages, classifier)


def identify_language(
    docs: DataFrame, model: LanguageModel, min_probability_gap: float = 0.5
) -> DataFrame:
    """Add ``lang_pred``, the language whose codeword is nearest to the classifier outputs for the full ``text``.

    ``score`` is its probability. ``ambiguous`` is true if the gap to the second most likely language is below
    ``min_probability_gap``, as is typical of mixed-language and very short texts. Ties are broken alphabetically.

    Texts that are null or have no letters get ``und`` with score 0 and are not ambiguous. The same applies to all
    texts if the model is untrained. Each row is classified independently from its text alone, without a shuffle.
    """

    def classify(text: str) -> tuple[str, float, bool]:
        if model.classifier is None or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, False
        (probabilities,) = model.classifier.decode(
            model.classifier.margins([build_ngram_vector(text)])
        )
        second_prob, top_prob = sorted([0.0, *probabilities.tolist()])[-2:]
        return (
            model.languages[probabilities.argmax()],
            top_prob,
            top_prob - second_prob < min_probability_gap,
        )

    @arrow_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: pa.Array) -> pa.Array:
        result_type = pa.struct(
            {"lang_pred": pa.string(), "score": pa.float64(), "ambiguous": pa.bool_()}
        )
        return pa.array([classify(text.as_py()) for text in texts], result_type)

    return with_struct_fields(docs, predict(text_or_empty()))


def build_ngram_vector(text: str) -> SparseFeatures:
    """Build a sparse unit-norm vector from the square roots of the relative frequencies of hashed character n-grams."""
    code_points = to_code_points(f" {text.lower()} ")
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    buckets = []
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (
            hashes[:-1] ^ hashes[:-1] >> 15 ^ code_points[offset:]
        ) * _HASH_MULTIPLIER
        buckets.append(hashes >> (32 - _FEATURE_BITS))
    indices, counts = np.unique(np.concatenate(buckets), return_counts=True)
    return indices.astype(np.uint16), np.sqrt(counts / counts.sum(), dtype=np.float32)


def _vectorize_texts(texts: pa.Array) -> pa.Array:
    vectors = [
        tuple(array.tobytes() for array in build_ngram_vector(text.as_py()))
        for text in texts
    ]
    return pa.array(
        vectors, pa.struct({"positions": pa.binary(), "values": pa.binary()})
    )
