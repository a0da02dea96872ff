"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the data directory. Every stage drops
rows with a null `doc_id`, deduplicates by `doc_id` and treats null text as empty. All stages except
the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycourse.functions.sql import quoted
from staycourse.llm.corpus import select_document_texts, deduplicate_by_id, read_table
from staycourse.llm.decontamination import flag_contamination
from staycourse.llm.line_windows import remove_line_spans, find_repeated_line_spans
from staycourse.llm.packing import pack_pieces
from staycourse.llm.queries import MAX_SEQUENCE_TOKENS, training_pieces
from staycourse.llm.simhash import group_near_duplicates
from staycourse.llm.toxicity import score_toxicity
from staycourse.operators.lookup import LookupTable
from staycourse.session import materialise
from staycourse.sources.workspace import Workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents predicted to be toxic by a classifier trained on the `labels` table."""
    scored = score_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return _exclude_documents(docs, scored.filter("predicted = 1"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeats of earlier three-line spans and update `n_chars` for modified documents."""
    rows = deduplicate_by_id(docs).select("doc_id", "text", F.struct("*").alias("row"))
    rows = rows.withColumn("row", F.col("row").withField("text", F.lit("")))
    cleaned = remove_line_spans(
        rows, find_repeated_line_spans(select_document_texts(docs), window=3)
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.expr("IF(n_removed > 0, length(text), row.n_chars)")
        )
    return cleaned.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest `doc_id` in each SimHash group; all empty texts fall into one group."""
    groups = group_near_duplicates(docs, shingle_words=3, max_distance=2)
    return _exclude_documents(docs, groups.filter("doc_id <> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table."""
    flagged = flag_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return _exclude_documents(docs, flagged.filter("contaminated"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into 4,096-token sequences; return each chunk's position and `ids`."""
    return pack_pieces(training_pieces(docs), MAX_SEQUENCE_TOKENS).selectExpr(
        "* EXCEPT (ids)", "ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on `documents`, writing each output as Parquet for the next stage to read.

    `output_dir` must not already contain stage outputs. It defaults to a new shared directory.
    """
    workspace = Workspace(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(workspace.path(name))
        docs = spark.read.parquet(workspace.path(name))
    return docs


def _exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    rejected_ids = LookupTable(materialise(rejected.select("doc_id")), "doc_id")
    return rejected_ids.join(deduplicate_by_id(docs), "left_anti").select(
        *map(quoted, docs.columns)
    )
