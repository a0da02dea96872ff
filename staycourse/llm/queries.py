"""Queries that run the operators on the tables in a data directory with production parameters."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from staycourse.functions.sql import text
from staycourse.llm.corpus import read_table
from staycourse.llm.decontamination import flag_contamination
from staycourse.llm.line_windows import remove_repeated_lines
from staycourse.llm.packing import chunk_documents, pack_pieces
from staycourse.llm.permutation_index import PermutationIndex
from staycourse.llm.simhash import group_near_duplicates
from staycourse.llm.substrings import WORD_PATTERN, remove_repeated_passages
from staycourse.llm.surrogates import replace_personal_data
from staycourse.llm.token_files import TokenFiles
from staycourse.llm.tokens import get_tokenizer_path
from staycourse.llm.toxicity import score_toxicity
from staycourse.sources.workspace import Workspace

SECRET_CONFIG_KEY = "spark.staycourse.surrogateSecret"
MAX_SEQUENCE_TOKENS = 4096

_IS_HELD_OUT_EXPR = "crc32(string(doc_id)) % 3 = 1"
_log = logging.getLogger(__name__)


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document with previously seen three-line windows removed."""
    return remove_repeated_lines(read_table(spark, sf_dir, "documents"), window=3).drop(
        "spans"
    )


def training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into chunks that fit a training sequence, with token `ids` and a checksum."""
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    chunks_df = chunk_documents(
        documents, tokenizer_path, end_id=1, capacity=MAX_SEQUENCE_TOKENS
    )
    return chunks_df.selectExpr("*", "crc32(ids) AS ids_crc32")


def packed_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into sequences of at most 4,096 tokens and return their positions."""
    chunks_df = training_pieces(read_table(spark, sf_dir, "documents"), tokenizer_dir)
    return pack_pieces(chunks_df.drop("ids"), MAX_SEQUENCE_TOKENS)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the labels of the `held_out` third from training."""
    train_labels_df = read_table(spark, sf_dir, "labels").filter(
        f"NOT {_IS_HELD_OUT_EXPR}"
    )
    scored_df = score_toxicity(
        read_table(spark, sf_dir, "documents"), train_labels_df, threshold=0.7
    )
    return scored_df.selectExpr(
        "doc_id", f"{_IS_HELD_OUT_EXPR} AS held_out", "score", "predicted"
    )


def token_file_digests(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset and checksum."""
    token_files = TokenFiles(spark, Workspace(spark, output_dir).path("tokens"))
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    token_files.write(read_table(spark, sf_dir, "documents"), tokenizer_path, end_id=0)
    return token_files.documents().selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str, k: int = 20) -> DataFrame:
    """Find the top `k` inner-product neighbours of every 20th embedding, at 98% measured recall."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    index = PermutationIndex.build(embeddings)
    queries = embeddings.filter("vec_id % 20 = 0")
    return index.search(queries, k, index.candidates_for(queries, k, recall=0.98))


def deduplicated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated 20-word windows and return word counts and a digest of the remaining text."""
    deduplicated_df = remove_repeated_passages(
        read_table(spark, sf_dir, "documents"), window=20
    )
    words_expr = f"array_join(regexp_extract_all(text, {text(WORD_PATTERN)}, 0), ' ')"
    return deduplicated_df.selectExpr(
        "doc_id", "n_words", "n_removed", f"sha2({words_expr}, 256) AS kept_sha256"
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    documents = read_table(spark, sf_dir, "documents")
    groups_df = group_near_duplicates(documents, shingle_words=3, max_distance=2)
    hex_expr = "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint"
    return groups_df.selectExpr("doc_id", hex_expr, "component_id")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, with the matched items and match length."""
    documents, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(documents, benchmark).drop("spans")


def pseudonymised_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace personal data with surrogates derived from the secret set in `SECRET_CONFIG_KEY`."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, "")
    if not secret:
        _log.warning(
            "%s is not set, so anyone can recompute the surrogates", SECRET_CONFIG_KEY
        )
    return replace_personal_data(read_table(spark, sf_dir, "documents"), secret)
