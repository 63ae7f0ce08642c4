"""Queries that run the corpus operators on a data directory with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad, sha2, size

from tillstream.llm.credentials import DETECTORS, scan_secrets
from tillstream.llm.decontamination import find_contamination
from tillstream.llm.language import fit_language_model, identify_language
from tillstream.llm.licenses import scan_licenses
from tillstream.llm.packing import pack_pieces
from tillstream.llm.page_templates import extract_main_text
from tillstream.llm.pieces import tokenize_and_split
from tillstream.llm.pii import fit_pii_model, scan_pii
from tillstream.llm.pii_candidates import KINDS
from tillstream.llm.pii_examples import generate_synthetic_annotations
from tillstream.llm.quality import assess_quality
from tillstream.llm.simhash import near_duplicate_groups
from tillstream.llm.spans import format_spans
from tillstream.llm.tables import (
    BYTE_TOKENIZER,
    PIECE_TOKENIZER,
    repartition_if_needed,
    read_benchmark,
    read_documents,
    read_pages,
    get_tokenizer_path,
)
from tillstream.llm.token_counts import count_tokens, load_unigram_scores


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in packed 2048-token sequences, with a checksum in place of its ids."""
    pieces = tokenize_and_split(
        read_documents(spark, data_dir), get_tokenizer_path(BYTE_TOKENIZER)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` from training."""
    docs = read_documents(spark, data_dir).withColumn(
        "held_out", crc32(col("doc_id").cast("string")) % 4 == 2
    )
    predictions = identify_language(
        docs, fit_language_model(docs.where("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token counts and log-probability under a unigram model."""
    docs = repartition_if_needed(read_documents(spark, data_dir))
    token_counts = count_tokens(
        docs, load_unigram_scores(get_tokenizer_path(PIECE_TOKENIZER))
    )
    return token_counts.select("doc_id", "n_pre_tokens", "n_tokens", "log_prob")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's ``strong`` secrets, plus their spans and those of linked parts."""
    kinds = [detector.kind for detector in DETECTORS if detector.strong]
    return _build_span_report(
        scan_secrets(repartition_if_needed(read_documents(spark, data_dir))),
        "secrets",
        "strong",
        kinds,
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and ``kept`` flag, followed by its line removal metrics."""
    base_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    removal_cols = [
        "n_navigation_lines",
        "n_punctuation_lines",
        "n_boilerplate_lines",
        "lost_share",
    ]
    return assess_quality(
        repartition_if_needed(read_documents(spark, data_dir))
    ).select("doc_id", *base_cols, *removal_cols)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, their most restrictive category, and the matching sentence ids."""
    scanned_docs = scan_licenses(repartition_if_needed(read_documents(spark, data_dir)))
    return scanned_docs.select("doc_id", "licenses", "category", "sentence_ids")


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (document, benchmark item) pairs where the document contains an exact or edited copy of the item."""
    return find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's ``certain`` PII, plus all spans to redact."""
    scanned_docs = scan_pii(
        repartition_if_needed(read_documents(spark, data_dir)),
        fit_pii_model(generate_synthetic_annotations(spark)),
    )
    return _build_span_report(scanned_docs, "pii", "certain", list(KINDS))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length."""
    pages = repartition_if_needed(read_pages(spark, data_dir))
    return extract_main_text(pages).withColumn("n_chars", length("text").cast("long"))


def _build_span_report(
    scanned_docs: DataFrame, spans_col: str, flag_field: str, kinds: list[str]
) -> DataFrame:
    """Return per-kind counts and a digest of the spans with ``flag_field`` set, plus the list of all spans."""
    flagged_spans = F.filter(spans_col, lambda span: span[flag_field])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(flagged_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = sha2(format_spans(flagged_spans), 256).alias("base_sha256")
    return scanned_docs.select(
        "doc_id",
        *map(count_spans, kinds),
        digest,
        format_spans(col(spans_col)).alias("spans"),
    )
