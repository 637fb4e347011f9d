"""A fastText-style subword classifier, based on Joulin et al., "Bag of Tricks for Efficient Text Classification".

Words, word bigrams and character n-grams are hashed into a single embedding table. A document is represented by
the mean of its embeddings and scored with a two-class softmax. The model is trained on a bounded sample and then
applied to every document without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, explode, lit, xxhash64

from ledgerloom.functions.expressions import aliased_columns
from ledgerloom.llm.arrays import (
    GOLDEN_GAMMA,
    to_bytes_list,
    mix64,
    lengths_to_parent_indices,
)
from ledgerloom.llm.columns import select_exact_columns, isolate_input_columns
from ledgerloom.llm.words import CASE_SENSITIVE_TABLE, split_words
from ledgerloom.llm.workers import map_text_batches, text_bytes
from ledgerloom.operators.versions import first_per_key
from ledgerloom.sources.scratch import materialized

CHAR_NGRAM_SIZES = (3, 4)


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The sample is capped at ``max_documents`` labelled documents and ``max_bytes`` of text."""

    max_documents: int = 10_000
    max_bytes: int = 12 << 20
    buckets: int = 1 << 19
    dimensions: int = 8
    epochs: int = 5
    learning_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class SubwordModel:
    """An embedding per hash bucket, and the output weights and biases that map a document vector to two logits."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        return _predict_probabilities(texts, *self.margins())

    def margins(self) -> tuple[np.ndarray, float]:
        """Return the margin (logit 1 minus logit 0) of each bucket and of the bias.

        Averaging the bucket margins gives the same result as averaging the embeddings first.
        """
        return self.embeddings @ (self.output[:, 1] - self.output[:, 0]), float(
            self.bias[1] - self.bias[0]
        )


class _HashedFeatures:
    """Hashed features for a batch of texts. Each word contributes its unigram, its bigram and its n-grams' mean."""

    def __init__(self, texts: Sequence[bytes], buckets: int) -> None:
        def to_buckets(hashes: np.ndarray) -> np.ndarray:
            return (((mix64(hashes) >> 32) * buckets) >> 32).view(np.int64)

        self.words = split_words(texts, CASE_SENSITIVE_TABLE)
        hashes = self.words.vocabulary_hashes()
        self.word_buckets = to_buckets(hashes)

        # Bigrams use the difference of their word hashes, so all bigrams of a repeated word map to the same feature.
        token_hashes = hashes.take(self.words.ids)
        previous_hashes = np.append(GOLDEN_GAMMA, token_hashes)
        previous_hashes[self.words.bounds] = GOLDEN_GAMMA
        self.pair_buckets = to_buckets(token_hashes - previous_hashes[:-1])

        vocabulary_text = b" ".join(
            [b"", *to_bytes_list(self.words.vocabulary), b""]
        ).decode(errors="replace")
        code_points = np.frombuffer(vocabulary_text.encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        word_ids = np.cumsum(code_points == ord(" ")) - 1
        rolling_hashes = code_points
        ngram_hashes = []
        ngram_word_ids = []
        for size in range(2, max(CHAR_NGRAM_SIZES) + 1):
            rolling_hashes = (
                rolling_hashes[:-1] * GOLDEN_GAMMA + code_points[size - 1 :]
            )
            if size in CHAR_NGRAM_SIZES:
                within_word_indices = np.flatnonzero(
                    word_ids[: len(rolling_hashes)] == word_ids[size - 2 : -1]
                )
                ngram_hashes.append(rolling_hashes.take(within_word_indices))
                ngram_word_ids.append(word_ids.take(within_word_indices))
        self.gram_buckets = to_buckets(np.concatenate(ngram_hashes))
        self.gram_words = np.concatenate(ngram_word_ids)
        self.gram_shares = 1 / np.bincount(self.gram_words).take(self.gram_words)

    def averages(self, values: np.ndarray) -> np.ndarray:
        """Average the per-bucket ``values`` over each text's features. Texts with no words get 0."""
        counts = self.words.counts
        ngram_means = np.bincount(
            self.gram_words, values.take(self.gram_buckets) * self.gram_shares
        )
        word_sums = (values.take(self.word_buckets) + ngram_means).take(
            self.words.ids
        ) + values.take(self.pair_buckets)
        return np.bincount(
            lengths_to_parent_indices(counts), word_sums, len(counts)
        ) / np.maximum(3 * counts, 1)

    def bag(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bag of features for a single text: its distinct buckets and their normalized weights."""
        counts = np.bincount(self.words.ids)
        buckets = np.concatenate(
            [self.word_buckets, self.pair_buckets, self.gram_buckets]
        )
        weights = np.concatenate(
            [
                counts,
                np.ones(len(self.pair_buckets)),
                counts[self.gram_words] * self.gram_shares,
            ]
        )
        distinct, inverse = np.unique(buckets, return_inverse=True)
        return distinct.astype(np.int32), (
            np.bincount(inverse, weights) / max(weights.sum(), 1)
        ).astype(np.float32)


def train_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SubwordModel:
    """Train a model on the ``text`` of documents whose ``doc_id`` has a ``label`` of 0 or 1.

    Sampling uses a hash of the id, so training is deterministic. Texts are never truncated; any text that exceeds
    the remaining byte budget is skipped. Null ids and other label values are ignored, conflicting labels for an id
    are averaged, and documents are deduplicated by id. If there are no labels, every score is 0.5.
    """
    docs = select_exact_columns(docs, "doc_id", "text")
    labels = select_exact_columns(labels, "doc_id", "label")
    targets = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(*aliased_columns(target="avg(label)"))
    )
    sampled_ids_df = targets.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_ids_df = sampled_ids_df.withColumn(
        "draw", xxhash64("doc_id", lit(config.seed))
    )
    sampled_ids_df = sampled_ids_df.orderBy("draw").limit(config.max_documents)
    sampled_docs_df = docs.select("doc_id", text_bytes().alias("text")).join(
        broadcast(sampled_ids_df), "doc_id"
    )
    with materialized(
        first_per_key(sampled_docs_df, ["doc_id"], ["xxhash64(text)"])
    ) as candidates_df:
        remaining_bytes, selected_keys = config.max_bytes, []
        for sample_key, size in sorted(
            candidates_df.selectExpr("draw", "length(text)").collect()
        ):
            if size <= remaining_bytes:
                remaining_bytes -= size
                selected_keys.append(sample_key)
        selected_df = docs.sparkSession.createDataFrame(
            pa.table({"draw": pa.array(selected_keys, pa.int64())})
        )
        sample = (
            candidates_df.join(broadcast(selected_df), "draw", "left_semi")
            .toArrow()
            .sort_by("draw")
        )
    return fit(sample["text"].to_pylist(), sample["target"].to_pylist(), config)


def fit(
    texts: Sequence[bytes], targets: Sequence[float], config: TrainingConfig
) -> SubwordModel:
    """Minimize cross-entropy with SGD, using one text per step and a learning rate that decays linearly to zero."""
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((config.buckets, config.dimensions), np.float32)
    output = rng.normal(
        scale=config.dimensions**-0.5, size=(config.dimensions, 2)
    ).astype(np.float32)
    bias = np.zeros(2, np.float32)
    bags = [_HashedFeatures([text], config.buckets).bag() for text in texts]
    example_order = [
        index for _ in range(config.epochs) for index in rng.permutation(len(bags))
    ]
    for step, index in enumerate(example_order):
        (buckets, weights), target = bags[index], targets[index]
        vectors = embeddings.take(buckets, axis=0)
        doc_vector = weights @ vectors
        logits = doc_vector @ output + bias
        exp_logits = np.exp(logits - logits.max())
        learning_rate = config.learning_rate * (1 - step / len(example_order))
        error = learning_rate * (
            np.float32([1 - target, target]) - exp_logits / exp_logits.sum()
        )
        # Averaging shrinks each embedding's gradient; rescale so the update size is independent of document length.
        embeddings[buckets] = vectors + np.outer(
            weights / (weights @ weights or 1), output @ error
        )
        output += np.outer(doc_vector, error)
        bias += error
    return SubwordModel(embeddings, output, bias)


@isolate_input_columns("text")
def score_documents(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Add or replace ``score``, the probability of label 1 computed solely from the full ``text``.

    Null texts and texts with no words are scored from the model's bias. Identical texts get identical scores, and
    no rows are dropped. The broadcast holds one value per bucket, regardless of corpus size.
    """
    margins_bc = docs.sparkSession.sparkContext.broadcast(model.margins())
    score = map_text_batches(
        docs.sparkSession,
        lambda texts: pa.array(_predict_probabilities(texts, *margins_bc.value)),
        "double",
    )
    return docs.select("*", explode(array(score)).alias("score"))


def _predict_probabilities(
    texts: Sequence[bytes], margins: np.ndarray, bias: float
) -> np.ndarray:
    """Compute the two-class softmax as the sigmoid of the logit difference."""
    return (
        1 + np.tanh((_HashedFeatures(texts, len(margins)).averages(margins) + bias) / 2)
    ) / 2
