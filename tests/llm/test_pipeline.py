"""Each pipeline stage removes the bad data seeded for it, and every job handles empty tables."""

from __future__ import annotations

import pytest

import corpus_pipeline
from aislestats.cli import main
from aislestats.llm.corpus import read_corpus_table
from aislestats.llm.jobs import JOBS
from aislestats.session import run_concurrently
from aislestats.storage.workspace import materialize
from tests.llm.corpus import random_text, token_ids, write_corpus
from tests.support import collect_rows

FOOTER = "All rights reserved."
CLEAN_DOCS = {doc_id: random_text(200 + 7 * doc_id, doc_id) for doc_id in range(30)}
# Synthetic spam, duplicates and a benchmark-contaminated document.
LOW_QUALITY_DOCS = {doc_id: "BUY NOW!!! " * doc_id for doc_id in range(100, 120)}
DUPLICATE_DOCS = {200: CLEAN_DOCS[1], 201: CLEAN_DOCS[29].replace(" ", "  ", 1)}
CONTAMINATED_DOCS = {300: f"{random_text(200, 300)} {random_text(12, 301)}"}


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    texts = {
        n: f"{text}\n{FOOTER}" if n < 12 else text for n, text in CLEAN_DOCS.items()
    }
    texts |= LOW_QUALITY_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS
    return write_corpus(
        tmp_path_factory.mktemp("planted"),
        documents=[
            dict(doc_id=n, text=text, n_chars=len(text)) for n, text in texts.items()
        ],
        labels=[
            dict(doc_id=n, quality=int(n in CLEAN_DOCS))
            for n in CLEAN_DOCS | LOW_QUALITY_DOCS
        ],
        benchmark=[dict(item_id=1, text=random_text(30, 301))],
    )


def test_pipeline_packs_clean_documents_without_footer(spark, planted_dir):
    token_counts_df = (
        corpus_pipeline.run(spark, planted_dir).groupBy("doc_id").sum("length")
    )
    assert collect_rows(token_counts_df) == [
        (doc_id, len(token_ids(text))) for doc_id, text in CLEAN_DOCS.items()
    ]


def test_stages_preserve_extra_columns_and_deduplicate_rows(spark, planted_dir):
    extra_columns = [
        "score",
        "kept_text",
        "n_dropped",
        "leaks",
        "n_words",
        "extras",
        "row",
        "a.b",
    ]
    docs_df = read_corpus_table(spark, planted_dir, "documents")
    docs_df = docs_df.union(docs_df).selectExpr(
        "*", *[f"'extra' AS `{name}`" for name in extra_columns]
    )
    expected_dtypes = docs_df.dtypes
    high_quality_ids = [*CLEAN_DOCS, *DUPLICATE_DOCS, *CONTAMINATED_DOCS]
    expected_ids_by_stage = [
        high_quality_ids * 2,
        high_quality_ids * 2,
        [*CLEAN_DOCS, *CONTAMINATED_DOCS],
        [*CLEAN_DOCS],
    ]
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        docs_df = materialize(stage(spark, docs_df, planted_dir))
        rows = docs_df.collect()
        assert docs_df.dtypes == expected_dtypes and sorted(
            row.doc_id for row in rows
        ) == sorted(expected_ids)
        assert all(
            row.n_chars == len(row.text) and set(row[5:]) == {"extra"} for row in rows
        )


def test_every_stage_handles_all_null_row(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=[{}], labels=[{}], benchmark=[{}])
    docs_df = read_corpus_table(spark, data_dir, "documents")
    stages = [stage for _, stage in corpus_pipeline.STAGES]
    *filtered, packed = run_concurrently(
        spark, lambda stage: collect_rows(stage(spark, docs_df, data_dir)), stages
    )
    assert filtered == [[(None,) * 5]] * 4 and [piece[:4] for piece in packed] == [
        (None, 0, 0, 1)
    ]


def test_empty_tables_produce_no_rows(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    all_jobs = [corpus_pipeline.run, *JOBS.values()]
    assert not any(
        run_concurrently(
            spark, lambda job: collect_rows(job(spark, data_dir)), all_jobs
        )
    )


def test_job_runs_from_cli(spark, planted_dir, tmp_path):
    assert (
        main(["common_lines", planted_dir, "--save-as", str(tmp_path / "lines")], JOBS)
        == 0
    )
    assert (
        spark.read.parquet(str(tmp_path / "lines")).filter("n_dropped = 1").count()
        == 12
    )
