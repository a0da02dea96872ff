"""Small synthetic corpora, including the edge-case rows that every operator must handle."""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterable, Sequence

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staycourse.llm.tokens import get_tokenizer_path
from staycourse.operators.frames import create_local_df

Row = tuple[int | None, str | None]

COLLIDING_COLUMN_NAMES = """row chosen spans lines words start stop tokens position seed item kind value names
    score fingerprint component_id toxic length ids bucket offset n_removed level hash rank
    shard""".split()


def generate_words(seed: int, count: int, vocabulary: int = 5000) -> list[str]:
    """Generate random alphabetic words; different seeds share no long word sequence."""
    rng = random.Random(seed)
    numbers = (f"{rng.randrange(vocabulary):04}" for _ in range(count))
    return [
        number.translate(str.maketrans("0123456789", "abdeginort"))
        for number in numbers
    ]


def make_edge_case_rows(first_id: int = 1000) -> list[Row]:
    long_text = "\n".join(
        " ".join(generate_words(first_id + line, 30)) for line in range(1000)
    )
    texts = [None, "", " \t\r\n", "one", "Ünï cödé 数据 🙂 a\x00b c\x0bd", long_text]
    rows: list[Row] = list(enumerate(texts, first_id))
    duplicate_id_rows = [(first_id + 10, "same row twice")] * 2 + [
        (first_id + 11, "a"),
        (first_id + 11, "b"),
    ]
    return [
        *rows,
        *duplicate_id_rows,
        (None, "a row without an id"),
        (-(2**40), "low id"),
        (2**40, "high id"),
    ]


def frame(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Create a multi-partition documents DataFrame.

    Adds extra columns whose names collide with those the operators use.
    """
    documents_df = create_local_df(
        spark, rows, "doc_id bigint, text string"
    ).repartition(3)
    return documents_df.withColumns(
        {name: F.lit("clash") for name in COLLIDING_COLUMN_NAMES}
    )


def get_canonical_texts(rows: Iterable[Row]) -> dict[int, str]:
    """Return the lexicographically greatest text for each non-null ID, sorted by ID."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def tokenize_texts(
    tokenizer_name: str, texts: dict[int, str], end_id: int
) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, end_id]
        for doc_id, text in texts.items()
    }


def checksum(token_ids: Sequence[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


def decode_token_ids(encoded_ids: bytes) -> list[int]:
    return np.frombuffer(encoded_ids, "<u4").tolist()


def query_documents(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return pa.table(connection.sql(query).arrow())


def read_stored_texts(data_dir: str) -> dict[int, str]:
    table = query_documents(data_dir, "SELECT doc_id, text FROM documents")
    return get_canonical_texts(zip(*table.to_pydict().values(), strict=True))
