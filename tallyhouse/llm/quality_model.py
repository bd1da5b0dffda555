"""Text quality classifier using gradient-boosted trees on document-level features."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from tallyhouse.llm.arrays import to_list_array, sums
from tallyhouse.llm.boosted_trees import GradientBoosting, TreeEnsemble
from tallyhouse.llm.corpus import sample_labelled_docs
from tallyhouse.llm.texts import TextBatch, WordSpans, map_texts
from tallyhouse.sources.workspace import discarding_steps

CHAR_SHARE_FEATURES = (
    "lower",
    "upper",
    "digit",
    "wide",
    "exclamation",
    "symbol",
    "other",
)
WORD_RATE_FEATURES = ("visible", "period", "pause", "symbol", "newline")
REPEAT_WIDTHS = (1, 2, 5)
LONG_WORD_BYTES = 20


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier, small enough (a few kilobytes of arrays) to ship in task closures."""

    forest: TreeEnsemble

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is high quality. Null text is treated as empty."""
        return map_texts(
            lambda texts: pa.array(
                self.forest.probability(extract_text_features(texts))
            ),
            "double",
            text,
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = 10_000,
    booster: GradientBoosting = GradientBoosting(),
) -> QualityModel:
    """Train on up to ``max_per_class`` documents per class, collecting features rather than text.

    ``labels`` has ``doc_id`` and ``label`` (1 for high quality). Nulls and duplicates are handled
    as in :func:`sample_labelled_docs`, and other columns are ignored. With no labelled documents
    every text scores 0.5; with a single class, every text gets that label.
    """

    def featurize(texts: TextBatch) -> pa.Array:
        features = extract_text_features(texts)
        return to_list_array(
            np.arange(len(features) + 1) * features.shape[1], features.ravel()
        )

    with discarding_steps(docs.sparkSession):
        featurized = sample_labelled_docs(docs, labels, max_per_class).select(
            "doc_id",
            "label",
            map_texts(featurize, "array<double>", "text").alias("statistics"),
        )
        sample = featurized.toArrow().sort_by("doc_id")
    values = pc.list_flatten(sample["statistics"]).to_numpy()
    features = values.reshape(len(sample), -1 if len(sample) else 0)
    return QualityModel(booster.fit(features, sample["label"].to_numpy()))


def extract_text_features(texts: TextBatch) -> np.ndarray:
    """Return one row per text of word count, character class, word length and repetition features."""
    char_counts = texts.count_kinds()
    words = WordSpans(texts)
    hashes = words.own_hashes()
    lengths = words.ends - words.starts
    feature_counts = [
        *(char_counts[kind] for kind in WORD_RATE_FEATURES),
        *(words.count_repeated(hashes, width) for width in REPEAT_WIDTHS),
        sums(lengths <= 3, words.bounds),
        sums(lengths >= LONG_WORD_BYTES, words.bounds),
    ]
    return np.column_stack(
        [
            words.counts,
            *(
                char_counts[kind] / np.maximum(char_counts["visible"], 1)
                for kind in CHAR_SHARE_FEATURES
            ),
            *(count / np.maximum(words.counts, 1) for count in feature_counts),
        ]
    )
