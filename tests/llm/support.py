"""Synthetic documents, and reference implementations of text primitives shared by operators."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.workspace import create_local_table

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row kept size key score count blob findings length offset start shard label copies "
    "component_id n_words cell rank _salt"
).split()


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences of random synthetic words from the given seed."""
    rng = random.Random(seed)
    syllables = ["ba", "ke", "li", "mo", "nu", "ré", "sa", "to", "vi", "zö"]
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(token + "." * (i % 9 == 8) for i, token in enumerate(tokens)) + "."


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "\n\nTwo  words\r\n",
    "no\u00a0break\u2003here \x00 \x1c 😀 ÉCOLE école <|endoftext|> it's  \u00a0  a.b,c\n\n d",
    "x" * 20_000,
    "la " * 3_000,
    generate_prose(999, 60_000),
]


def documents(
    spark: SparkSession, texts: list, doc_ids=None, sources=None
) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns to test name conflicts."""
    doc_ids = range(len(texts)) if doc_ids is None else doc_ids
    sources = sources or ["web"] * len(texts)
    rows = [
        (doc_id, text, None, source, text and len(text) or None)
        for doc_id, text, source in zip(doc_ids, texts, sources)
    ]
    return with_conflicting_columns(create_local_table(spark, rows, DOCUMENTS_SCHEMA))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant column for each name in ``CONFLICTING_COLUMNS``."""
    return df.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMNS})


def make_label_table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``label`` columns."""
    return create_local_table(spark, rows, {"doc_id": "bigint", "label": "int"})


def words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items: list[str], width: int) -> list[tuple[str, ...]]:
    """Return all windows of ``width`` consecutive items."""
    return list(zip(*(items[offset:] for offset in range(width))))


def read_sample_rows(dataset_dir: str, table_name: str) -> list[dict]:
    """Read a table from a sample dataset without using Spark."""
    return pq.read_table(f"{dataset_dir}/{table_name}.parquet").to_pylist()


def compute_holdout_recall(
    scores_df: DataFrame, dataset_dir: str, label_column: str
) -> tuple[float, float]:
    """Return the recall for labels 0 and 1 on the held-out documents."""
    true_labels = {
        row["doc_id"]: row[label_column]
        for row in read_sample_rows(dataset_dir, "labels")
    }
    label_pairs = [
        (true_labels.get(row.doc_id), row.predicted)
        for row in scores_df.collect()
        if row.held_out
    ]
    return tuple(
        label_pairs.count((k, k)) / sum(actual == k for actual, _ in label_pairs)
        for k in (0, 1)
    )
