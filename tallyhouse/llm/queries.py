"""Queries that run each operator with its production settings on a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import Corpus, held_out
from tallyhouse.llm.html_text import extract_main_text
from tallyhouse.llm.line_rules import clean_lines
from tallyhouse.llm.minhash import MinHash
from tallyhouse.llm.mixing import MixtureConfig, plan_mixture
from tallyhouse.llm.near_duplicates import near_duplicates
from tallyhouse.llm.neighbours import SearchConfig, find_nearest_neighbours
from tallyhouse.llm.packing import assemble_sequences, pack_pieces
from tallyhouse.llm.quality_model import fit_quality_model
from tallyhouse.llm.repeated_passages import remove_repeated_passages
from tallyhouse.llm.secret_scan import BASE_RULES, SecretLedger
from tallyhouse.llm.tokens import tokenize_to_pieces
from tallyhouse.llm.toxicity import fit_toxicity_model
from tallyhouse.sources.workspace import new_workspace_path

LEDGER_SETTING = "spark.tallyhouse.secrets.ledger"
MIN_QUALITY_SCORE = 0.3
MIN_TOXICITY_SCORE = 0.5
MIXTURE = MixtureConfig(weights=(3, 1, 2), scale=1.5, max_epochs=2)
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 4-word shingles and an 80% similarity threshold."""
    return near_duplicates(Corpus(spark, sf_dir).documents(), MinHash(shingle_words=4))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page, stripping markup, menus and adverts."""
    texts = (
        Corpus(spark, sf_dir)
        .pages()
        .select("page_id", "url", extract_main_text("html").alias("text"))
    )
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def line_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word counts, failing lines, and whether it is kept after cleaning."""
    return clean_lines(Corpus(spark, sf_dir).documents()).drop("clean_text")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every vector whose id is divisible by 20."""
    vectors = Corpus(spark, sf_dir).embeddings()
    return find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 20 = 0"), SearchConfig(neighbours=20)
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest for the three base kinds."""
    scanned = get_session_ledger(spark).scan(
        Corpus(spark, sf_dir).documents().select("doc_id", "text")
    )

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scanned.select(
        "doc_id",
        *(
            F.array_size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model fitted on the training split."""
    corpus = Corpus(spark, sf_dir)
    docs = corpus.documents()
    model = fit_toxicity_model(docs, corpus.training_labels("toxic"))
    scored = docs.select("doc_id", model.assess("text").alias("found"))
    return _select_predictions(
        scored.select("doc_id", "found.*"), MIN_TOXICITY_SCORE, "worst_word"
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model fitted on the training split."""
    corpus = Corpus(spark, sf_dir)
    docs = corpus.documents()
    model = fit_quality_model(docs, corpus.training_labels("quality"))
    scored = docs.select("doc_id", model.score("text").alias("score"))
    return _select_predictions(scored, MIN_QUALITY_SCORE)


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 1024-token sequences."""
    return build_packing_manifest(Corpus(spark, sf_dir).documents())


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plan the words sampled per document for a mix of 150% of the corpus, capped at two epochs."""
    return plan_mixture(Corpus(spark, sf_dir).documents(), MIXTURE)


def passage_removals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents; return counts and a digest of kept text."""
    cleaned = remove_repeated_passages(
        Corpus(spark, sf_dir).documents(), window_words=13
    )
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack documents, replacing each piece's token ids with a checksum to avoid shuffling them."""
    pieces = tokenize_to_pieces(docs, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def training_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents and return each sequence with its token ids and document ids."""
    pieces = tokenize_to_pieces(docs, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID)
    return assemble_sequences(pack_pieces(pieces, SEQUENCE_TOKENS))


def get_session_ledger(spark: SparkSession) -> SecretLedger:
    """Return the ledger at the path configured by ``LEDGER_SETTING``, or a new one if unset."""
    return SecretLedger(
        spark,
        spark.conf.get(LEDGER_SETTING, None) or new_workspace_path(spark, "ledger"),
    )


def _select_predictions(
    scored: DataFrame, threshold: float, *extra_cols: str
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted, *extra_cols
    )
