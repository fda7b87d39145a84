"""Document quality classifier based on a factorisation machine (Rendle, ICDM 2010).

A document's features are its hashed words, binned structural statistics, and hashed metadata. Every feature has a
weight and a latent vector, and each pairwise interaction is the dot product of two latent vectors. The sum over
all pairs takes linear time: it is half the difference between the vectors' squared sum and their sum of squares.

Training uses iterative parameter mixing (McDonald et al., 2010). In each epoch, every shard of a bounded sample
runs AdaGrad from the same model, and Spark averages the updates. Sharding and ordering depend only on the ids,
so the model is reproducible across clusters and task retries.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, pmod, struct, xxhash64

from fieldtally.llm import arrays
from fieldtally.llm.columns import doc_id_column, text_column
from fieldtally.llm.hashing import hashed_words
from fieldtally.llm.shared import PortableBroadcast
from fieldtally.operators.joins import broadcast_if_small
from fieldtally.sources.scratch import materialize

# Words and metadata are hashed to this many bits.
HASH_BITS = 16
# Byte classes whose relative frequencies describe a text's structure. All other bytes form one extra class.
BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\r\n",
    b".,;:",
    b"!?",
    b"#*$%&<>",
    b"|",
)
BINS_PER_STATISTIC = 16
# One per byte class, plus word count, mean word length, and the fractions of words that are distinct, that are the
# most frequent word, and that repeat the previous word.
NUM_STATISTICS = len(BYTE_CLASSES) + 1 + 5
NUM_FEATURES = (1 << HASH_BITS) + NUM_STATISTICS * BINS_PER_STATISTIC

_BYTE_TO_CLASS = np.array(
    [
        next(
            (i for i, byte_class in enumerate(BYTE_CLASSES, 1) if byte in byte_class), 0
        )
        for byte in range(256)
    ]
)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. Training uses at most ``max_examples`` labelled documents: those with the smallest id hashes."""

    max_examples: int = 24_000
    rank: int = 8
    shards: int = 8
    epochs: int = 3
    min_steps_per_epoch: int = 32
    batch_size: int = 32
    learning_rate: float = 0.15
    shrinkage: float = 0.01
    seed: int = 0


DEFAULT_TRAINING_CONFIG = TrainingConfig()


@dataclass(frozen=True)
class FactorisationMachine:
    """A model with one row of ``parameters`` per feature: its weight followed by its latent vector.

    No separate bias term is needed, because every document has exactly one active bin per statistic.
    """

    parameters: np.ndarray

    def probabilities(
        self, features: np.ndarray, values: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        return self._forward(features, values, offsets)[0]

    def gradient(
        self,
        features: np.ndarray,
        values: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
    ) -> np.ndarray:
        """Return the log loss gradient with respect to the parameters of each entry of ``features``."""
        probabilities, terms, sums = self._forward(features, values, offsets)
        row_indices = arrays.offsets_to_row_indices(offsets)
        logit_gradients = sums[row_indices] - terms
        logit_gradients[:, 0] = 1
        return (
            logit_gradients
            * ((probabilities - labels).astype(np.float32)[row_indices] * values)[
                :, None
            ]
        )

    def _forward(
        self, features: np.ndarray, values: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        terms = self.parameters.take(features, axis=0) * values[:, None]
        sums = np.add.reduceat(terms, offsets[:-1])
        sum_of_squares = np.add.reduceat(
            np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), offsets[:-1]
        )
        logits = sums[:, 0] + (np.square(sums[:, 1:]).sum(axis=1) - sum_of_squares) / 2
        return (1 + np.tanh(logits.astype(np.float64) / 2)) / 2, terms, sums


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column] = (),
    training: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> FactorisationMachine:
    """Train on documents whose ``doc_id`` has a ``label`` of 0 or 1. ``metadata`` columns are categorical features.

    Other label values, null labels and labels for unknown or null ids are ignored. Conflicting labels are averaged,
    and examples are deduplicated by id. With no labels, the model scores every document at about 0.5.
    """
    valid_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy(doc_id_column(labels))
        .agg(avg("label").alias("label"))
    )
    matched_labels = valid_labels.join(
        docs.select(doc_id_column(docs)).distinct(), "doc_id"
    )
    sampled_labels = materialize(
        matched_labels.orderBy(xxhash64("doc_id")).limit(training.max_examples),
        "label-sample",
    )

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            features, values, offsets = _extract_features(batch)
            columns = [
                batch["doc_id"],
                batch["label"],
                *(arrays.to_list_array(x, offsets) for x in (features, values)),
            ]
            yield pa.record_batch(columns, ["doc_id", "label", "features", "values"])

    examples = (
        _select_inputs(docs, metadata)
        .join(broadcast_if_small(sampled_labels), "doc_id")
        .mapInArrow(
            featurize_batches,
            "doc_id bigint, label double, features array<int>, values array<float>",
        )
        .groupBy("doc_id")
        .agg(F.min(struct("label", "features", "values")).alias("example"))
        .select(
            "doc_id",
            "example.*",
            pmod(F.hash("doc_id"), training.shards).alias("shard"),
        )
    )
    examples = materialize(examples, "examples")
    parameters = (
        np.random.default_rng(training.seed)
        .normal(0, 0.01, (NUM_FEATURES, 1 + training.rank))
        .astype(np.float32)
    )
    parameters[:, 0] = 0
    for epoch in range(training.epochs):
        parameters = _train_distributed_epoch(examples, parameters, training, epoch)
    return FactorisationMachine(parameters)


def score_documents(
    docs: DataFrame, model: FactorisationMachine, metadata: Sequence[Column] = ()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability of label 1. ``metadata`` must match training.

    Null and empty texts are scored on their statistics and metadata. Null metadata is treated as its own category.
    """
    broadcast_model = PortableBroadcast(docs.sparkSession, model)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": broadcast_model.value.probabilities(
                        *_extract_features(batch)
                    ),
                }
            )

    return _select_inputs(docs, metadata).mapInArrow(
        score_batches, "doc_id bigint, score double"
    )


def _select_inputs(docs: DataFrame, metadata: Sequence[Column]) -> DataFrame:
    hashes = array(*(xxhash64(lit(i), column) for i, column in enumerate(metadata)))
    return docs.select(
        doc_id_column(docs),
        text_column(docs),
        hashes.cast("array<bigint>").alias("metadata"),
    )


def _train_distributed_epoch(
    examples: DataFrame, parameters: np.ndarray, training: TrainingConfig, epoch: int
) -> np.ndarray:
    """Run one epoch of parameter mixing. The driver collects only the mean update, bounded by the model size."""
    broadcast_parameters = examples.sparkSession.sparkContext.broadcast(parameters)
    delta_columns = [f"change_{i}" for i in range(parameters.shape[1])]

    def train_shard(shard: pa.Table) -> pa.Table:
        delta = _compute_adagrad_update(
            broadcast_parameters.value,
            shard.sort_by("doc_id").combine_chunks().to_batches()[0],
            training,
            epoch,
        )
        updated_features = np.flatnonzero(delta.any(axis=1))
        return pa.table(
            [updated_features, *delta[updated_features].T], ["feature", *delta_columns]
        )

    deltas = examples.groupBy("shard").applyInArrow(
        train_shard,
        ", ".join(["feature bigint", *(f"{name} float" for name in delta_columns)]),
    )
    features, *mean_deltas = (
        deltas.groupBy("feature").avg(*delta_columns).toArrow().columns
    )
    broadcast_parameters.destroy()
    updated_parameters = parameters.copy()
    updated_parameters[features.to_numpy()] += np.column_stack(
        [mean.to_numpy() for mean in mean_deltas]
    )
    return updated_parameters


def _compute_adagrad_update(
    initial_parameters: np.ndarray,
    examples: pa.RecordBatch,
    training: TrainingConfig,
    epoch: int,
) -> np.ndarray:
    """Return the parameter delta after one AdaGrad pass over the examples, or several passes for a small shard."""
    model = FactorisationMachine(initial_parameters.copy())
    squared_gradient_sums = np.ones_like(initial_parameters)
    shuffled_indices = np.random.default_rng([training.seed, epoch]).permutation(
        len(examples)
    )
    n_steps = max(
        -(-len(shuffled_indices) // training.batch_size), training.min_steps_per_epoch
    )
    for batch_indices in np.array_split(
        np.resize(shuffled_indices, max(len(shuffled_indices), 4 * n_steps)), n_steps
    ):
        batch = examples.take(batch_indices)
        (features, offsets), (values, _) = arrays.flatten_lists(
            batch["features"]
        ), arrays.flatten_lists(batch["values"])
        entry_gradients = model.gradient(
            features, values, offsets, batch["label"].to_numpy()
        )
        active_features, inverse_indices = np.unique(features, return_inverse=True)
        gradient = np.column_stack(
            [np.bincount(inverse_indices, column) for column in entry_gradients.T]
        )
        gradient += training.shrinkage * model.parameters[active_features]
        squared_gradient_sums[active_features] += gradient**2
        model.parameters[active_features] -= (
            training.learning_rate
            * gradient
            / np.sqrt(squared_gradient_sums[active_features])
        )
    return model.parameters - initial_parameters


def _extract_features(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return CSR feature indices, values and offsets. A word's value is the square root of its relative frequency."""
    hashes, word_offsets = hashed_words(batch["text"])
    n_words = np.maximum(np.diff(word_offsets), 1)
    row_word_keys = arrays.offsets_to_row_indices(
        word_offsets
    ) << HASH_BITS | _hashes_to_buckets(hashes)
    n_consecutive_repeats = np.bincount(
        row_word_keys[1:][row_word_keys[1:] == row_word_keys[:-1]] >> HASH_BITS,
        minlength=len(batch),
    )
    row_word_keys, counts = np.unique(row_word_keys, return_counts=True)
    row_indices, word_features = np.divmod(row_word_keys, 1 << HASH_BITS)
    word_frequencies = counts / n_words[row_indices]

    statistics = np.column_stack(
        [
            _compute_text_statistics(
                batch["text"], n_words, row_indices, word_frequencies
            ),
            n_consecutive_repeats / n_words,
        ]
    )
    bins = np.minimum(statistics * BINS_PER_STATISTIC, BINS_PER_STATISTIC - 1).astype(
        np.int64
    )
    bin_features = (
        (1 << HASH_BITS) + BINS_PER_STATISTIC * np.arange(NUM_STATISTICS) + bins
    )
    categorical_features = np.hstack(
        [
            bin_features,
            _hashes_to_buckets(arrays.flatten_lists(batch["metadata"])[0]).reshape(
                len(batch), -1
            ),
        ]
    )

    offsets = np.searchsorted(row_indices, np.arange(len(batch) + 1))
    row_ends = np.repeat(offsets[1:], categorical_features.shape[1])
    return (
        np.insert(word_features, row_ends, categorical_features.ravel()).astype(
            np.int32
        ),
        np.insert(np.sqrt(word_frequencies), row_ends, 1).astype(np.float32),
        offsets + categorical_features.shape[1] * np.arange(len(offsets)),
    )


def _compute_text_statistics(
    texts: pa.Array,
    n_words: np.ndarray,
    row_indices: np.ndarray,
    word_frequencies: np.ndarray,
) -> np.ndarray:
    """Return per-text statistics scaled to roughly [0, 1]. Square roots give low frequencies finer bins."""
    data, offsets = arrays.flatten_strings(texts)
    n_classes = len(BYTE_CLASSES) + 1
    n_bytes = np.diff(offsets)
    row_class_keys = np.repeat(
        n_classes * np.arange(len(texts)), n_bytes
    ) + _BYTE_TO_CLASS.take(data)
    class_frequencies = (
        np.bincount(row_class_keys, minlength=n_classes * len(texts)).reshape(
            -1, n_classes
        )
        / np.maximum(n_bytes, 1)[:, None]
    )
    max_word_frequency = np.zeros(len(texts))
    np.maximum.at(max_word_frequency, row_indices, word_frequencies)
    distinct_word_ratio = np.bincount(row_indices, minlength=len(texts)) / n_words
    return np.column_stack(
        [
            np.sqrt(class_frequencies),
            np.log2(n_words) / 16,
            n_bytes / n_words / 16,
            distinct_word_ratio,
            max_word_frequency,
        ]
    )


def _hashes_to_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes.view(np.uint64) >> 64 - HASH_BITS).view(np.int64)
