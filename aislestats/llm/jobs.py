"""Jobs that run each corpus operator over its full input table.

Cleaned texts and token ids are reduced to digests, so the results are small enough to store for
every run and compare across runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length, sha2

from aislestats.llm.corpus import is_held_out, read_corpus_table
from aislestats.llm.decontamination import find_leaks
from aislestats.llm.fingerprints import with_fingerprints
from aislestats.llm.html_text import extract_main_text
from aislestats.llm.language_id import identify_languages, train_language_model
from aislestats.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from aislestats.llm.packing import pack_pieces
from aislestats.llm.quality import score_quality, train_quality_model
from aislestats.llm.simhash import find_near_duplicate_groups
from aislestats.llm.substring_dedup import remove_duplicate_substrings
from aislestats.llm.token_matrices import unpack_pieces, write_token_matrices
from aislestats.llm.tokens import DocumentEncoder, tokenize_into_pieces
from aislestats.storage import files
from aislestats.storage.workspace import resolve_output_folder


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's winnowing fingerprints and their positions."""
    return with_fingerprints(_read_document_texts(spark, data_dir)).drop("text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    model = train_language_model(docs_df.filter(~is_held_out()))
    return identify_languages(docs_df.select("doc_id", "text"), model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "lang_spans"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's article text and its length in code points."""
    pages_df = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages_df.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and a cleaned-text digest."""
    return remove_duplicate_substrings(
        _read_document_texts(spark, data_dir)
    ).selectExpr(
        "doc_id",
        "n_words",
        "aggregate(repeats, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "sha2(kept_text, 256) AS kept_sha256",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with rules trained without the held-out labels."""
    docs_df = _read_document_texts(spark, data_dir)
    labels_df = read_corpus_table(spark, data_dir, "labels")
    scored_df = score_quality(
        docs_df, train_quality_model(docs_df, labels_df.filter(~is_held_out()))
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contaminated word count and a digest of matched benchmark item ids."""
    leaks_df = find_leaks(
        _read_document_texts(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return leaks_df.selectExpr(
        "doc_id",
        "n_words",
        "aggregate(leaks, 0L, (total, span) -> total + span.end_word - span.start_word) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(leaks) > 0 AS contaminated",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack tokenized documents; return each piece's sequence, offset and token id checksum."""
    pieces_df = tokenize_into_pieces(
        _read_document_texts(spark, data_dir), DocumentEncoder()
    )
    return pack_pieces(pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by many documents; return line counts and a cleaned-text digest."""
    docs_df = _read_document_texts(spark, data_dir)
    return apply_bitmaps(docs_df, build_keep_bitmaps(docs_df)).select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    return find_near_duplicate_groups(_read_document_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def token_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus to ``token_matrices``; return each piece with a checksum of its stored ids."""
    path = files.join(resolve_output_folder(spark, output_dir), "token_matrices")
    pieces_df = unpack_pieces(
        write_token_matrices(
            _read_document_texts(spark, data_dir), path, DocumentEncoder()
        )
    )
    return pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids")


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


JOBS = {
    job.__name__: job
    for job in (
        document_fingerprints,
        document_languages,
        page_texts,
        repeated_passages,
        document_quality,
        benchmark_leaks,
        packed_sequences,
        common_lines,
        near_duplicates,
        token_export,
    )
}
