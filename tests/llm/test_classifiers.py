import random
from collections import defaultdict
from itertools import combinations
from math import sqrt

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.boosted_trees import GradientBoosting
from tallyhouse.llm.corpus import Corpus, held_out
from tallyhouse.llm.quality_model import fit_quality_model
from tallyhouse.llm.queries import quality_scores, toxicity_scores
from tallyhouse.llm.string_kernel import SubsequenceKernel
from tallyhouse.llm.toxicity import TrainingConfig, fit_toxicity_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    compute_holdout_recall,
    make_label_table,
    generate_prose,
)
from tests.support import get_dataset_dir

# These insults are made up for the tests.
INSULTS = ["grumpfish", "dwerpling", "quoxhead"]


def score_texts(spark, score_column, texts):
    rows = documents(spark, texts).select("doc_id", score_column).collect()
    return [score for _, score in sorted(rows)]


def test_boosted_trees_learn_xor_and_match_reference_traversal():
    samples = np.random.default_rng(0).normal(size=(3000, 4))
    labels = (samples[:, 0] > 0.3) ^ (samples[:, 1] > -0.2)
    model = GradientBoosting().fit(samples[:2000], labels[:2000].astype(int))
    assert ((model.probability(samples[2000:]) > 0.5) == labels[2000:]).mean() > 0.97

    margin = model.base
    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves
    ):
        node = 0
        while node < len(features):
            node = 2 * node + (
                2 if samples[0, features[node]] > thresholds[node] else 1
            )
        margin += leaves[node - len(features)]
    assert model.probability(samples[:1])[0] == pytest.approx(1 / (1 + np.exp(-margin)))


def test_subsequence_kernel_matches_brute_force():
    kernel = SubsequenceKernel()

    def vectorize(word):
        padded = f"\n{word}\n"
        weights = defaultdict(float)
        for indices in combinations(range(len(padded)), kernel.length):
            gaps = indices[-1] - indices[0] + 1 - kernel.length
            if gaps <= kernel.max_gaps:
                weights["".join(padded[i] for i in indices)] += kernel.decay**gaps
        norm = sqrt(sum(weight**2 for weight in weights.values()))
        return {subsequence: weight / norm for subsequence, weight in weights.items()}

    tokens = ["", "a", "banana", "bandana", "bananas", "éléphant", "élphant", "aaaaaaa"]
    vectors = list(map(vectorize, tokens))
    expected = [
        [sum(w * y.get(key, 0) for key, w in x.items()) for y in vectors]
        for x in vectors
    ]
    np.testing.assert_allclose(
        kernel.matrix(pa.array(tokens), pa.array(tokens)), expected, 1e-5
    )


def test_quality_model_has_high_holdout_recall(spark):
    dataset_dir = get_dataset_dir("sf0.1")
    assert (
        min(
            compute_holdout_recall(
                quality_scores(spark, dataset_dir), dataset_dir, "quality"
            )
        )
        > 0.98
    )


def test_toxicity_model_has_high_holdout_recall(spark):
    dataset_dir = get_dataset_dir("sf0.1")
    clean_recall, toxic_recall = compute_holdout_recall(
        toxicity_scores(spark, dataset_dir), dataset_dir, "toxic"
    )
    assert clean_recall > 0.99 and toxic_recall > 0.9


def test_training_labels_exclude_holdout_set(spark, small_data):
    labels_df = Corpus(spark, small_data).training_labels("toxic")
    assert not labels_df.isEmpty() and labels_df.filter(held_out()).isEmpty()


def test_quality_model_handles_edge_cases(spark):
    texts = [
        generate_prose(n, 50).upper() if n % 2 else generate_prose(n, 50)
        for n in range(60)
    ] + EDGE_CASE_TEXTS
    labels = [(n, 1 - n % 2) for n in range(62)] + [(None, 1), (62, None), (0, 1)]
    model = fit_quality_model(documents(spark, texts), make_label_table(spark, labels))
    eval_texts = [
        generate_prose(100, 50),
        generate_prose(100, 50).upper(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    good_score, bad_score, *edge_scores = score_texts(
        spark, model.score("text"), eval_texts
    )
    assert good_score > 0.7 and bad_score < 0.3
    assert (
        all(0 <= score <= 1 for score in edge_scores)
        and edge_scores[0] == edge_scores[1]
        and edge_scores[:9] == edge_scores[9:]
    )


def test_detects_obfuscated_insults_anywhere_in_text(spark):
    rng = random.Random(0)
    sentences = [
        f"{generate_prose(n, 4)[:-1]} {rng.choice(INSULTS) * (n % 3 == 0)} {generate_prose(-n, 4)}"
        for n in range(1, 301)
    ]
    labels = [(n, int(n % 3 == 2)) for n in range(300)] + [
        (n, 0) for n in range(300, 309)
    ]
    docs_df = documents(spark, sentences + EDGE_CASE_TEXTS)
    model = fit_toxicity_model(
        docs_df, make_label_table(spark, [*labels, (None, 1)]), TrainingConfig(passes=2)
    )

    obfuscated = [
        "GRUMPFISH!",
        "g.r.u.m.p.f.i.s.h",
        "q u o x h e a d",
        "dwerxpling",
        "grummpfish",
    ]
    toxic_texts = [
        f"{generate_prose(500, 20)} {word} {generate_prose(501, 20)}"
        for word in obfuscated
    ]
    toxic_texts.append(f"{EDGE_CASE_TEXTS[-1]} quoxhead")
    scores = score_texts(
        spark,
        model.assess("text")["score"],
        [*toxic_texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS],
    )
    edge_scores = scores[len(toxic_texts) :]
    assert min(scores[: len(toxic_texts)]) > 0.5
    assert (
        all(0 <= score < 0.5 for score in edge_scores)
        and edge_scores[0] == edge_scores[1]
        and edge_scores[:9] == edge_scores[9:]
    )


def test_empty_training_set_gives_neutral_quality_and_low_toxicity(spark):
    docs_df = documents(spark, [])
    labels_df = make_label_table(spark, [])
    quality_column = fit_quality_model(docs_df, labels_df).score("text")
    toxicity_column = fit_toxicity_model(
        docs_df, labels_df, TrainingConfig(passes=1)
    ).assess("text")["score"]
    assert docs_df.select(quality_column, toxicity_column).collect() == []
    assert score_texts(spark, quality_column, ["some text", None]) == [0.5, 0.5]
    assert max(score_texts(spark, toxicity_column, ["some text", None])) < 0.5
