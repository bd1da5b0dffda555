"""A toxicity classifier: a string-kernel support vector machine (SVM) over sentences.

A sentence's toxicity is that of its most toxic word, so each sentence is represented by its
highest-margin word (multiple-instance SVM; Andrews et al., 2002). Text labels are propagated to
sentences. All sentences of a clean text are labelled clean. In a toxic text, the highest-scoring
sentence is labelled toxic, as is any other that the model already classifies as toxic. Training
alternates between this labelling step, which runs in Spark, and fitting the SVM on a bounded number
of representative words.

Normalization strips non-letter characters from words and joins spaced-out letters. The kernel
handles inserted and missing letters.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    segment_bounds,
    to_list_array,
    segment_ids,
    to_struct_array,
    run_start_mask,
)
from tallyhouse.llm.boosted_trees import logistic
from tallyhouse.llm.corpus import sample_labelled_docs
from tallyhouse.llm.minhash import MinHash
from tallyhouse.llm.string_kernel import KernelMachine, SubsequenceKernel
from tallyhouse.llm.texts import (
    TextBatch,
    WordSpans,
    iter_chunks,
    map_texts,
    to_string_array,
)
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.workspace import discarding_steps, materialize

MarginFunction = Callable[[pa.Array], np.ndarray]

SENTENCE_ENDS = list(b".!?")
WORD_ENDS = list(b".!?,;:")
# A seed word must be this many times more likely in toxic texts and reach this log-likelihood ratio.
SEED_WORD_RATIO = 10
SEED_WORD_EVIDENCE = 12.0
# Placeholder for any inserted character when augmenting the training data with toxic word variants.
INSERTED_CHAR = "*"
EVIDENCE_WORDS = 2


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits and hyperparameters for training.

    Up to ``per_class`` texts are sampled from each class. Each of the ``passes`` collects up to
    ``toxic_words`` representative words from toxic sentences and the ``clean_words`` hardest
    negatives from clean sentences, then selects ``landmarks`` of them as kernel landmarks. ``cost``
    trades off training errors against margin width.
    """

    per_class: int = 3000
    passes: int = 4
    toxic_words: int = 1000
    clean_words: int = 3000
    landmarks: int = 640
    cost: float = 3.0
    kernel: SubsequenceKernel = SubsequenceKernel()


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted SVM with logistic ``calibration`` weights for a text's highest margins."""

    machine: KernelMachine
    calibration: np.ndarray

    def assess(self, text: Column | str) -> Column:
        """Return a struct of the full text's ``score`` (0 to 1) and its highest-margin ``worst_word``.

        A text that is null or has no words scores as clearly clean, with a null word. Ties go to
        the first word.
        """

        def score_batch(texts: TextBatch) -> pa.Array:
            features, top_words = SentenceBatch(texts).evidence(self.machine.margins)
            return to_struct_array(
                score=logistic(features @ self.calibration), worst_word=top_words
            )

        return map_texts(score_batch, "struct<score: double, worst_word: string>", text)


class SentenceBatch:
    """A batch of texts encoded as indices (``words``) into a ``vocabulary`` of normalized words."""

    def __init__(self, texts: TextBatch):
        spans = WordSpans(texts)
        lengths = spans.ends - spans.starts
        last_bytes = texts.data[spans.ends - 1]
        is_single_char = (lengths == 1) | (
            (lengths == 2) & np.isin(last_bytes, WORD_ENDS)
        )
        is_word_start = np.ones(len(lengths) + 1, bool)
        is_word_start[1:-1] = ~((lengths[:-1] == 1) & is_single_char[1:])
        is_word_start[spans.bounds] = True
        word_bounds = np.flatnonzero(is_word_start)

        raw = to_string_array(
            texts.data[spans.solid], segment_bounds(lengths)[word_bounds]
        ).dictionary_encode()
        letters_only = pc.replace_substring_regex(
            pc.utf8_lower(raw.dictionary), r"[^\pL\pM]+", ""
        )
        normalized = letters_only.dictionary_encode()
        self.vocabulary = normalized.dictionary.cast(pa.string())
        self.words = normalized.indices.to_numpy()[raw.indices.to_numpy()]
        self.text_bounds = np.searchsorted(word_bounds, spans.bounds)

        is_sentence_end = np.isin(last_bytes, SENTENCE_ENDS) | (
            np.append(texts.data, 0)[spans.ends] == ord("\n")
        )
        is_sentence_start = np.append(True, is_sentence_end)
        is_sentence_start[spans.bounds] = True
        self.sentence_bounds = np.flatnonzero(is_sentence_start[word_bounds])

    def labelled(self, margin_fn: MarginFunction, labels: np.ndarray) -> pa.RecordBatch:
        """Return the ``margin`` and count of ``sentences`` per ``label`` and representative ``word``."""
        vocab_margins = margin_fn(self.vocabulary)
        margins = vocab_margins[self.words]
        top_indices = _segment_argmax(margins, self.sentence_bounds)
        sentence_labels = np.repeat(labels, np.diff(self.text_bounds))[top_indices]
        is_labelled = (sentence_labels == 0) | (margins[top_indices] > 0)
        is_labelled |= np.isin(
            top_indices, _segment_argmax(margins, self.text_bounds)
        ) & (margins[top_indices] > -1)
        keys, counts = np.unique(
            (2 * self.words[top_indices] + sentence_labels)[is_labelled],
            return_counts=True,
        )
        words = self.vocabulary.take(keys // 2)
        columns = [(keys % 2).astype(np.int32), words, vocab_margins[keys // 2], counts]
        return pa.record_batch(columns, ["label", "word", "margin", "sentences"])

    def evidence(self, margin_fn: MarginFunction) -> tuple[np.ndarray, pa.Array]:
        """Return each text's features (top margins and a bias term) and its highest-margin word."""
        margins = margin_fn(self.vocabulary)[self.words]
        has_words = np.diff(self.text_bounds) > 0
        features = np.full((len(has_words), EVIDENCE_WORDS + 1), -1.0)
        top_word_ids = np.zeros(len(has_words), np.int64)
        top_word_ids[has_words] = self.words[_segment_argmax(margins, self.text_bounds)]
        for rank in range(EVIDENCE_WORDS):
            top_indices = _segment_argmax(margins, self.text_bounds)
            features[has_words, rank] = margins[top_indices].clip(-1, 1)
            margins[top_indices] = -np.inf
        return features, self.vocabulary.take(pa.array(top_word_ids, mask=~has_words))

    def word_counts(self, labels: np.ndarray) -> pa.RecordBatch:
        """Count the ``toxic`` and ``clean`` texts that contain each ``word``."""
        vocab_size = len(self.vocabulary)
        pair_keys = np.sort(
            segment_ids(np.diff(self.text_bounds)) * vocab_size + self.words
        )
        text_ids, word_ids = np.divmod(
            pair_keys[run_start_mask(pair_keys)], max(vocab_size, 1)
        )
        toxic, clean = (
            np.bincount(word_ids[labels[text_ids] == label], minlength=vocab_size)
            for label in (1, 0)
        )
        return pa.record_batch(
            {"word": self.vocabulary, "toxic": toxic, "clean": clean}
        )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on a bounded sample of labelled texts, which may be sentences or whole documents.

    ``labels`` has ``doc_id`` and ``label`` (1 for toxic). Nulls and duplicate rows are handled as in
    :func:`sample_labelled_docs`, and other columns are ignored. Identical texts and most
    near-duplicates are deduplicated. If there are no toxic examples, every text scores as clean.
    """
    spark = docs.sparkSession
    with discarding_steps(spark):
        signature = MinHash(shingle_words=3, bands=1, rows=1).sketch("text")[
            "signature"
        ]
        sample = materialize(
            sample_labelled_docs(docs, labels, config.per_class)
            .groupBy("label", signature.alias("likeness"))
            .agg(F.min("text").alias("text"))
            .repartition(
                min(
                    get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
                )
            )
        )
        margin_fn, clean = _estimate_initial_margins(sample, config.toxic_words), {}
        for _ in range(config.passes):
            toxic, hard_negatives = _select_representative_words(
                sample, margin_fn, config
            )
            clean = hard_negatives | {
                word: count
                for word, count in clean.items()
                if word not in hard_negatives
            }
            svm = _fit_kernel_machine(toxic, clean, config)
            margin_fn = svm.margins
        return ToxicityModel(svm, _calibrate(sample, svm))


def _segment_argmax(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the index of the first maximum in each non-empty segment."""
    bounds = bounds[run_start_mask(bounds)]
    maxima = np.repeat(np.maximum.reduceat(values, bounds[:-1]), np.diff(bounds))
    max_indices = np.flatnonzero(values == maxima)
    return max_indices[np.searchsorted(max_indices, bounds[:-1])]


def _map_sample_batches(
    sample: DataFrame,
    batch_fn: Callable[[SentenceBatch, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in iter_chunks(batch["text"])
        ):
            yield batch_fn(
                SentenceBatch(TextBatch(chunk["text"])), chunk["label"].to_numpy()
            )

    return sample.mapInArrow(process_batches, schema)


def _estimate_initial_margins(sample: DataFrame, max_seed_words: int) -> MarginFunction:
    """Estimate first-pass margins from the log-likelihood ratios of words typical of toxic texts."""
    class_counts = dict(sample.groupBy("label").count().collect())
    toxic_prior = (class_counts.get(1, 0) + 1) / (sum(class_counts.values()) + 2)
    toxic_count = F.sum("toxic")
    clean_count = F.sum("clean")
    log_likelihood_ratio = sum(
        count
        * F.ln(F.greatest(count, F.lit(1)) / ((toxic_count + clean_count) * prior))
        for count, prior in ((toxic_count, toxic_prior), (clean_count, 1 - toxic_prior))
    )
    exceeds_seed_ratio = toxic_count / toxic_prior > SEED_WORD_RATIO * clean_count / (
        1 - toxic_prior
    )
    seeds = (
        _map_sample_batches(
            sample, SentenceBatch.word_counts, "word string, toxic bigint, clean bigint"
        )
        .groupBy("word")
        .agg(
            F.when(exceeds_seed_ratio & (toxic_count > 1), log_likelihood_ratio).alias(
                "evidence"
            )
        )
        .dropna()
        .orderBy(F.desc("evidence"), "word")
        .limit(max_seed_words)
        .toArrow()
    )
    seed_words = seeds["word"].combine_chunks()
    margins = np.append(seeds["evidence"].to_numpy() / SEED_WORD_EVIDENCE, 0) - 1
    return lambda words: margins[
        pc.index_in(words, seed_words).fill_null(-1).to_numpy()
    ]


def _select_representative_words(
    sample: DataFrame, margin_fn: MarginFunction, config: TrainingConfig
) -> tuple[dict[str, int], dict[str, int]]:
    """Return sentence counts for the most frequent toxic words and the highest-margin clean words."""
    labelled = _map_sample_batches(
        sample,
        lambda sentences, labels: sentences.labelled(margin_fn, labels),
        "label int, word string, margin double, sentences bigint",
    )
    word_stats = materialize(
        labelled.groupBy("label", "word").agg(
            F.sum("sentences").alias("sentences"),
            F.round(F.max("margin"), 6).alias("margin"),
        )
    )
    toxic = word_stats.filter("label = 1").orderBy(F.desc("sentences"), "word")
    clean = word_stats.filter("label = 0").orderBy(
        F.desc("margin"), F.desc("sentences"), "word"
    )
    top_per_class = (toxic.limit(config.toxic_words), clean.limit(config.clean_words))
    return tuple(dict(df.select("word", "sentences").collect()) for df in top_per_class)


def _fit_kernel_machine(
    toxic: dict[str, int], clean: dict[str, int], config: TrainingConfig
) -> KernelMachine:
    """Fit the SVM on the representative words, augmenting toxic landmarks by character insertion."""
    landmarks = list(toxic)[: config.landmarks // 2]
    examples = [
        ("", -1, 100.0)
    ]  # Words with no similarity to any known word default to clean.
    examples += [(word, 1, np.log1p(count)) for word, count in toxic.items()]
    examples += [(word, -1, np.log1p(count)) for word, count in clean.items()]
    examples += [
        (word[:pos] + INSERTED_CHAR + word[pos:], 1, np.log(toxic[word]) / len(word))
        for word in landmarks
        for pos in range(1, len(word), len(word) // 16 + 1)
    ]
    landmarks += list(clean)[: config.landmarks - len(landmarks)]
    words, labels, weights = zip(*examples)
    return KernelMachine.fit(
        config.kernel,
        pa.array(landmarks, pa.string()),
        pa.array(words, pa.string()),
        np.array(labels),
        config.cost * np.array(weights),
    )


def _calibrate(sample: DataFrame, svm: KernelMachine) -> np.ndarray:
    """Fit a logistic regression on each text's top margins, regularized toward the sign of the highest."""

    def extract_features(
        sentences: SentenceBatch, labels: np.ndarray
    ) -> pa.RecordBatch:
        features, _ = sentences.evidence(svm.margins)
        feature_lists = to_list_array(
            np.arange(len(features) + 1) * features.shape[1], features.ravel()
        )
        return pa.record_batch({"label": labels, "evidence": feature_lists})

    examples = _map_sample_batches(
        sample, extract_features, "label int, evidence array<double>"
    ).toArrow()
    features = (
        pc.list_flatten(examples["evidence"]).to_numpy().reshape(-1, EVIDENCE_WORDS + 1)
    )
    weights = prior = 4.0 * np.eye(features.shape[1])[0]
    for _ in range(50):
        probabilities = logistic(features @ weights)
        gradient = (
            features.T @ (examples["label"].to_numpy() - probabilities)
            + prior
            - weights
        )
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + np.eye(len(prior))
        weights = weights + np.linalg.solve(hessian, gradient).clip(-1, 1)
    return weights
