"""Builders for small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, unhex, when

BENCHMARK_ITEM = (
    "Which of the seven lighthouses on the northern coast was the last one to be built?"
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "42 !",
    "\x00",
    "é",
    "中文 😀",
    "a b c",
    "▁ x▁",
]


def generate_random_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghiklmnoprstu"
) -> str:
    """Generate text from random words that are very unlikely to repeat."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(4, 8))) for _ in range(n_words)
    )


def generate_fuzz_texts(
    fragments: Sequence[str], n_texts: int, max_fragments: int, seed: int = 0
) -> list[str]:
    """Generate fuzz inputs by concatenating randomly chosen fragments."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(n_texts)
    ]


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | None], **columns: list
) -> DataFrame:
    """Build a DataFrame from texts and any extra columns; `doc_id` defaults to 0, 1, 2, ..."""
    texts = pa.array(texts, pa.string())
    ids = pa.array(columns.pop("doc_id", range(len(texts))), pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": texts, **columns})
    ).coalesce(3)


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, sorted by `doc_id`."""
    table = df.toArrow().sort_by("doc_id")
    values = [table[name].to_pylist() for name in columns]
    return values[0] if len(columns) == 1 else list(zip(*values))


def read_rows(data_dir: Path | str, table_name: str) -> list[dict]:
    """Read a sample table's rows, sorted by its first column."""
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return table.sort_by(table.column_names[0]).to_pylist()


def make_edge_case_documents_df(spark: SparkSession) -> DataFrame:
    """Build a DataFrame of edge-case documents.

    Covers nulls in every input column, a duplicate row, a very long text, invalid UTF-8 and
    column name collisions.
    """
    rng = random.Random(0)
    duplicate_text = generate_random_text(rng, 100)
    long_text = f"{generate_random_text(rng, 150_000)} {BENCHMARK_ITEM}"
    docs = make_documents_df(
        spark,
        [
            None,
            "",
            duplicate_text,
            duplicate_text,
            long_text,
            "broken ",
            BENCHMARK_ITEM,
        ],
        doc_id=[0, 1, 2, 2, 3, 4, None],
        lang=["aa", None, "aa", "aa", "aa", None, "aa"],
        source=[None, "", "h", "h", "h", None, "h"],
        n_chars=[None, 0, 1, 1, 1, 1, 1],
        toxic=[1, None, 0, 0, 1, 7, 0],
        quality=pa.nulls(7, pa.int32()),
    )
    invalid_utf8 = concat("text", unhex(lit("FF")).cast("string"))
    colliding_names = "Score kept secrets n_tokens token_ids kept_bytes lang_pred label results digest a.b"
    return docs.withColumns(
        {"text": when(col("doc_id") == 4, invalid_utf8).otherwise(col("text"))}
        | dict.fromkeys(colliding_names.split(), lit("mine"))
    )
