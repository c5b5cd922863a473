"""Five-stage pipeline that converts raw documents to token IDs for training.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory.
It receives the previous stage's output, read back from Parquet. Every stage except the last
preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from smogmill.llm.contamination.leaks import drop_contaminated
from smogmill.llm.language import fit_language_identifier
from smogmill.llm.near_copies.groups import drop_near_duplicates
from smogmill.llm.queries import PIECE_MODEL
from smogmill.llm.secret_scan import redact_secrets
from smogmill.llm.tables import BENCHMARK, DOCUMENTS
from smogmill.llm.tokens.pieces import encode_and_verify
from smogmill.sources.scratch import Workspace, materialize_as_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the corpus and drop documents it cannot confidently identify."""
    return fit_language_identifier(docs).keep_identified(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% five-word shingle overlap)."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute `n_chars`."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("bigint"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece IDs and flag whether the encoding round-trips."""
    return encode_and_verify(docs, PIECE_MODEL).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents. Their tables go below `spark.checkpoint.dir`."""
    docs = DOCUMENTS.read(spark, sf_dir)
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with Workspace(spark) as workspace:
        for stage in intermediate_stages:
            docs = workspace.table(stage(spark, docs, sf_dir))
        return materialize_as_parquet(final_stage(spark, docs, sf_dir))
