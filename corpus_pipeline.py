"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All but
the last return only the ``documents`` columns. Handling of nulls, duplicate rows and empty tables
follows each stage's underlying operator. Every stage configures the session to use small Arrow
batches, and the setting also applies to work that is evaluated lazily after the stage returns.
"""

from argparse import ArgumentParser
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import DOCUMENT_COLUMNS, Corpus
from tallyhouse.llm.mixing import mix_documents
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.quality_model import fit_quality_model
from tallyhouse.llm.queries import (
    MIN_QUALITY_SCORE,
    MIXTURE,
    build_packing_manifest,
    get_session_ledger,
    training_sequences,
)
from tallyhouse.llm.secret_scan import redact
from tallyhouse.llm.stage_store import StageStore
from tallyhouse.llm.texts import configure_arrow_batch_size
from tallyhouse.session import build_session
from tallyhouse.sources.workspace import materialize_result


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the corpus's labels."""
    configure_arrow_batch_size(spark)
    corpus = Corpus(spark, sf_dir)
    model = fit_quality_model(corpus.documents(), corpus.training_labels("quality"))
    return docs.select(*DOCUMENT_COLUMNS).filter(
        model.score("text") >= MIN_QUALITY_SCORE
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% overlap of 5-word shingles), keeping the lowest id per group."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars``. Documents with no findings are unchanged."""
    configure_arrow_batch_size(spark)
    scanned = get_session_ledger(spark).scan(docs.select(*DOCUMENT_COLUMNS))
    is_clean = F.array_size("findings") == 0
    text = F.when(is_clean, F.col("text")).otherwise(redact("text", "findings"))
    n_chars = F.when(is_clean, F.col("n_chars")).otherwise(F.length("text"))
    return (
        scanned.withColumn("text", text).withColumn("n_chars", n_chars).drop("findings")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their mixture weights. Each document appears zero, one or two times."""
    configure_arrow_batch_size(spark)
    return mix_documents(docs.select(*DOCUMENT_COLUMNS), MIXTURE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence. A document sampled twice is packed twice."""
    configure_arrow_batch_size(spark)
    return build_packing_manifest(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_copy),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result as input to the next stage."""

    def run_stages() -> DataFrame:
        docs = Corpus(spark, sf_dir).documents()
        for _, stage in STAGES:
            docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
        return docs

    return materialize_result(spark, run_stages)


def build_training_set(
    spark: SparkSession, folder: str, output: str
) -> dict[str, DataFrame]:
    """Write each stage's documents and the final token ``sequences`` under ``output``.

    Returns the tables keyed by name. An interrupted run resumes after its last completed stage.
    """
    corpus = Corpus(spark, folder)
    docs, tables = corpus.documents(), {}
    store = StageStore.open(spark, output, [docs, corpus.labels()])
    for name, stage in STAGES[:-1]:
        docs = tables[name] = store.result(name, partial(stage, spark, docs, folder))
    return tables | {
        "sequences": store.result("sequences", partial(training_sequences, docs))
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Build a training set from a corpus, and print the rows that each stage leaves."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--corpus", required=True, help="folder of the documents and their labels"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder, or that of a stopped run"
    )
    args = parser.parse_args(argv)
    tables = build_training_set(
        build_session("corpus-pipeline"), args.corpus, args.output
    )
    for name, table in tables.items():
        print(f"{name}\t{table.count()}")


if __name__ == "__main__":
    main()
