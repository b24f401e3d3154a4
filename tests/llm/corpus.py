"""Test helpers for synthetic texts and corpus tables."""

from __future__ import annotations

import os
import random
import re
import string
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tests.support import assert_same_rows

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SCHEMAS = {
    "documents": "doc_id:int64 text:string lang:string source:string n_chars:int64",
    "labels": "doc_id:int64 quality:int32",
    "benchmark": "item_id:int64 text:string",
    "pages": "page_id:int64 url:string html:string",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "É\u00a0é 和\N{HERB} \x00",
    "a\n\nA\r\n",
]


def random_text(num_words: int, seed: int, vocabulary: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


@cache
def tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    loaded_tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))
    loaded_tokenizer.encode_special_tokens = True
    return loaded_tokenizer


def token_ids(text: str | None, name: str = "byte_bpe_50k.json") -> list[int]:
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, 2]


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))


def write_corpus(output_dir: Path, **tables: list[dict]) -> str:
    """Write all corpus tables as Parquet. Omitted tables are written empty."""
    for table_name, fields in _SCHEMAS.items():
        schema = pa.schema([tuple(field.split(":")) for field in fields.split()])
        table = pa.Table.from_pylist(tables.get(table_name, []), schema)
        pq.write_table(table, output_dir / f"{table_name}.parquet")
    return str(output_dir)


def assert_matches_corpus_sql(df: DataFrame, data_dir: str, query: str) -> None:
    with duckdb.connect() as connection:
        for table in _SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = connection.sql(query)
        assert df.columns == expected.columns
        assert_same_rows(df.collect(), expected.fetchall())
