"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All but the last preserve the input columns, including extra
ones. Null text is treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, struct, when

from aislestats.llm.corpus import is_held_out, read_corpus_table
from aislestats.llm.decontamination import find_leaks
from aislestats.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from aislestats.llm.packing import pack_pieces
from aislestats.llm.quality import filter_by_quality, train_quality_model
from aislestats.llm.simhash import drop_near_duplicates
from aislestats.llm.tokens import DocumentEncoder, tokenize_into_pieces
from aislestats.storage.workspace import materialize_scoped


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality model trained on the labelled documents."""
    train_labels = read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out())
    return filter_by_quality(docs, train_quality_model(docs, train_labels))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents, and update ``n_chars``.

    Documents with no common lines are unchanged. Those that lose every line are kept with empty text.
    """
    cleaned = apply_bitmaps(_pack_extra_columns(docs), build_keep_bitmaps(docs))
    has_dropped_lines = col("n_dropped") > 0
    text = when(has_dropped_lines, col("kept_text")).otherwise(col("text"))
    cleaned = cleaned.withColumn("text", text)
    if "n_chars" in docs.columns:
        n_chars = when(has_dropped_lines, length("text")).otherwise(
            col("extras.n_chars")
        )
        cleaned = cleaned.withColumn(
            "extras", col("extras").withField("n_chars", n_chars)
        )
    return _unpack_extra_columns(cleaned, docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id from each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark phrase, since the surrounding text may leak the answer."""
    annotated = find_leaks(
        _pack_extra_columns(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _unpack_extra_columns(annotated.filter(size("leaks") == 0), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into pieces of token ``ids`` and assign each a sequence and offset."""
    pieces = tokenize_into_pieces(docs, DocumentEncoder())
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_scoped(spark, partial(stage, spark, docs, sf_dir))
    return docs


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Nest all columns except ``text`` in a struct so that operators cannot overwrite them."""
    extra_columns = [
        col(_quote_identifier(name)) for name in docs.columns if name != "text"
    ]
    return docs.select("doc_id", "text", struct(*extra_columns).alias("extras"))


def _unpack_extra_columns(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    return packed_df.select("text", "extras.*").select(
        *map(_quote_identifier, docs.columns)
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
