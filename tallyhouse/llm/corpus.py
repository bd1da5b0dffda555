"""Readers for corpus tables, and sampling of labelled documents for classifier training."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.texts import select_id_and_text
from tallyhouse.operators.lookup import lookup_join
from tallyhouse.sources.workspace import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
FOLDS = 5


@dataclass(frozen=True)
class Corpus:
    """Reads the ``<name>.parquet`` tables in ``folder``."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Read the documents table, whose columns are ``DOCUMENT_COLUMNS``."""
        return self._read("documents")

    def pages(self) -> DataFrame:
        """Read the raw web pages: ``page_id``, ``url`` and ``html``."""
        return self._read("pages")

    def embeddings(self) -> DataFrame:
        """Read the embedding vectors: ``vec_id`` and ``embedding``."""
        return self._read("embeddings")

    def labels(self) -> DataFrame:
        """Read ``doc_id`` and the 0/1 ``quality`` and ``toxic`` labels of a subset of documents."""
        return self._read("labels")

    def training_labels(self, label_column: str) -> DataFrame:
        """Return ``doc_id`` and ``label_column`` aliased to ``label``, excluding the holdout set."""
        train_df = self.labels().filter(~held_out())
        return train_df.select("doc_id", F.col(label_column).alias("label"))

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")


def held_out() -> Column:
    """Return true if ``doc_id`` is in the 20% evaluation holdout set. A null id yields false."""
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)


def sample_labelled_docs(
    docs_df: DataFrame, labels_df: DataFrame, per_class: int
) -> DataFrame:
    """Sample ``doc_id``, ``text`` and ``label`` for up to ``per_class`` documents per class (0, 1).

    Sampling is deterministic by id. Rows with a null id or label, and labels with no matching
    document, are dropped. Ids are deduplicated by taking the maximum label and minimum text.
    """
    texts_df = select_id_and_text(docs_df)
    matched_labels_df = (
        labels_df.select(F.col("doc_id").cast("bigint"), F.col("label").cast("int"))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(texts_df.select("doc_id").distinct(), "doc_id", "semi")
    )
    negatives_df, positives_df = (
        matched_labels_df.filter(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(per_class)
        for label in (0, 1)
    )
    sampled_labels_df = materialize(negatives_df.union(positives_df))
    sample_df = lookup_join(
        texts_df, sampled_labels_df, ["doc_id"], "inner", nulls_match=False
    )
    return sample_df.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
