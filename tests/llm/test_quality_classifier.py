from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from fieldtally.llm.quality_classifier import (
    FactorisationMachine,
    TrainingConfig,
    score_documents,
    train_classifier,
)
from tests.llm.corpus import create_documents_df, edge_case_rows, generate_text
from tests.support import create_df, collect_rows

LABELS = "doc_id long, label int"
FEATURES = np.array([0, 2, 3, 5, 1, 2])
VALUES = np.array([0.5, 1, 2, -1, 1, 3])
OFFSETS = np.array([0, 4, 6])


@pytest.fixture
def parameters() -> np.ndarray:
    return np.random.default_rng(0).normal(0, 0.4, (6, 4))


def test_linear_time_score_matches_pairwise_sum(parameters):
    def compute_logit(entries: slice) -> float:
        terms = parameters[FEATURES[entries]] * VALUES[entries, None]
        return terms[:, 0].sum() + sum(
            left @ right for left, right in combinations(terms[:, 1:], 2)
        )

    expected = 1 / (1 + np.exp([-compute_logit(slice(4)), -compute_logit(slice(4, 6))]))
    assert FactorisationMachine(parameters).probabilities(
        FEATURES, VALUES, OFFSETS
    ) == pytest.approx(expected)


def test_log_loss_gradient_matches_finite_differences(parameters):
    def log_loss(delta: np.ndarray) -> float:
        positive_score, negative_score = FactorisationMachine(
            parameters + delta
        ).probabilities(FEATURES, VALUES, OFFSETS)
        return -np.log(positive_score * (1 - negative_score))

    gradient = np.zeros_like(parameters)
    labels = np.array([1, 0])
    np.add.at(
        gradient,
        FEATURES,
        FactorisationMachine(parameters).gradient(FEATURES, VALUES, OFFSETS, labels),
    )
    steps = 1e-5 * np.eye(parameters.size).reshape(-1, *parameters.shape)
    assert gradient.ravel() == pytest.approx(
        [(log_loss(step) - log_loss(-step)) / 2e-5 for step in steps], abs=1e-5
    )


def test_learns_interaction_between_word_and_metadata(spark, draw):
    """Neither the word nor the source predicts the label on its own, so a linear model cannot fit this data."""
    rows = [
        (n, f"{draw.choice(['up', 'down'])} the of", "en", draw.choice(["up", "down"]))
        for n in range(1_500)
    ]
    labels = {doc_id: int(text.startswith(source)) for doc_id, text, _, source in rows}
    docs_df = create_documents_df(spark, rows)
    metadata = [col("source")]
    model = train_classifier(
        docs_df,
        create_df(spark, list(labels.items())[:1_200], LABELS),
        metadata,
        TrainingConfig(shards=2),
    )
    holdout_scores = collect_rows(
        score_documents(docs_df.filter("doc_id >= 1200"), model, metadata)
    )
    assert all((score > 0.5) == labels[doc_id] for doc_id, score in holdout_scores)


def test_detects_low_quality_text_regardless_of_partitioning(spark, draw, tiny_batches):
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text[:9] * 40,
    ]
    texts = [generate_text(draw, draw.randint(20, 150)) for _ in range(400)]
    rows = [
        (n, text if n % 4 else draw.choice(corruptions)(text))
        for n, text in enumerate(texts)
    ]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 7),
        (-9, 1),
        (-9, 0),
        (-8, 1),
        (-1, 0),
        (9_999, 1),
    ]
    labels_df = create_df(
        spark, [*((n, int(n % 4 > 0)) for n in range(300)), *edge_case_labels], LABELS
    )
    docs_df = create_documents_df(spark, rows + edge_case_rows())
    config = TrainingConfig(max_examples=250)

    model = train_classifier(docs_df, labels_df, training=config)
    assert np.allclose(
        model.parameters,
        train_classifier(docs_df.repartition(5), labels_df, (), config).parameters,
    )
    scores = collect_rows(score_documents(docs_df, model))
    assert len(scores) == len(rows + edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert (
        sum((score > 0.5) == (n % 4 > 0) for n, score in scores if n and n >= 300) >= 97
    )


def test_scores_are_neutral_without_labels(spark):
    docs_df = create_documents_df(spark, edge_case_rows())
    model = train_classifier(
        docs_df, create_df(spark, [], LABELS), training=TrainingConfig(epochs=1)
    )
    assert all(
        score == pytest.approx(0.5, abs=0.01)
        for _, score in collect_rows(score_documents(docs_df, model))
    )
    assert score_documents(create_documents_df(spark, []), model).count() == 0
