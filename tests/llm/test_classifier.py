from __future__ import annotations

import zlib

import numpy as np
import pytest
import xxhash

from ledgerloom.llm import classifier, queries
from ledgerloom.llm.arrays import GOLDEN_GAMMA, mix64
from ledgerloom.llm.classifier import (
    SubwordModel,
    TrainingConfig,
    fit,
    score_documents,
    train_classifier,
)
from ledgerloom.llm.tables import read_table
from tests.comparing import rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TABLES,
    frame,
    generate_text,
    with_extra_columns,
    write_corpus,
)


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_classifies_held_out_documents_of_both_classes(spark, sample_root):
    scored_df = queries.quality_scores(spark, sample_root).join(
        read_table(spark, sample_root, "labels"), "doc_id"
    )
    positive_rates = dict(
        scored_df.filter("held_out").groupBy("quality").avg("predicted").collect()
    )
    assert positive_rates[1] > 0.95 and positive_rates[0] < 0.2


def test_edge_case_documents_are_scored_and_held_out_labels_have_no_effect(
    spark, odd_root, tmp_path
):
    scores = rows(queries.quality_scores(spark, odd_root))
    assert len(scores) == len(EDGE_CASE_DOCUMENTS)
    for doc_id, held_out, score, predicted in scores:
        assert (
            held_out == is_held_out(doc_id)
            and 0 <= score <= 1
            and predicted == (score >= 0.3)
        )

    labels = [
        *EDGE_CASE_TABLES["labels"],
        *((doc[0], 0) for doc in EDGE_CASE_DOCUMENTS if is_held_out(doc[0])),
    ]
    assert (
        rows(
            queries.quality_scores(
                spark, write_corpus(tmp_path, EDGE_CASE_TABLES | {"labels": labels})
            )
        )
        == scores
    )


def test_out_of_vocabulary_words_are_scored_by_subwords():
    texts = [
        generate_text(seed).replace(" ", "qx " if seed % 2 else " ").encode()
        for seed in range(200)
    ]
    model = fit(texts, [seed % 2 for seed in range(200)], TrainingConfig(epochs=20))
    score_with_suffix, score_without_suffix = model.scores(
        [b"bababababababaqx", b"bababababababa"]
    )
    assert score_with_suffix > score_without_suffix
    assert model.scores(texts[:4]) == pytest.approx(
        np.concatenate([model.scores([text]) for text in texts[:4]])
    )


def test_training_sample_respects_byte_and_document_limits_without_truncation(
    spark, monkeypatch
):
    monkeypatch.setattr(classifier, "fit", lambda texts, targets, config: texts)
    docs_df = frame(
        spark, [(0, LONG_TEXT), *((doc_id, "ten bytes!") for doc_id in range(1, 30))]
    )
    labels_df = docs_df.selectExpr("doc_id", "1 AS label")
    assert (
        train_classifier(docs_df, labels_df, TrainingConfig(max_bytes=55))
        == [b"ten bytes!"] * 5
    )
    assert (
        len(
            train_classifier(
                with_extra_columns(docs_df, "draw", "TEXT"),
                labels_df,
                TrainingConfig(max_documents=7),
            )
        )
        == 7
    )


def test_scores_default_to_one_half_without_labels(spark):
    docs_df = with_extra_columns(frame(spark, [(1, None), (2, "word")]), "score")
    assert rows(
        score_documents(docs_df, fit([], [], TrainingConfig())), "doc_id", "score"
    ) == [(1, 0.5), (2, 0.5)]


def reference_score(text: str | None, model: SubwordModel) -> float:
    """Compute the softmax score from a document's mean embedding, looping over each word and n-gram."""

    def embed_feature(feature_hash: int) -> np.ndarray:
        (mixed_hash,) = mix64(np.array([feature_hash % 2**64], np.uint64)).tolist()
        return model.embeddings[(mixed_hash >> 32) * len(model.embeddings) >> 32]

    def embed_ngram(ngram: str) -> np.ndarray:
        return embed_feature(
            sum(
                ord(char) * int(GOLDEN_GAMMA) ** power
                for power, char in enumerate(reversed(ngram))
            )
        )

    vectors, prev_hash = [], int(GOLDEN_GAMMA)
    for word in (text or "").encode().split():
        word_hash, padded = xxhash.xxh3_64_intdigest(word), f" {word.decode()} "
        ngrams = [
            padded[start : start + size]
            for size in (3, 4)
            for start in range(len(padded) - size + 1)
        ]
        vectors += [
            embed_feature(word_hash),
            embed_feature(word_hash - prev_hash),
            np.mean(list(map(embed_ngram, ngrams)), axis=0),
        ]
        prev_hash = word_hash
    exp_logits = np.exp(
        (np.mean(vectors, axis=0) @ model.output if vectors else 0) + model.bias
    )
    return exp_logits[1] / exp_logits.sum()


def test_scores_match_softmax_of_mean_word_bigram_and_char_ngram_embeddings(spark):
    rng = np.random.default_rng(1)
    model = SubwordModel(
        rng.normal(size=(997, 4)) * 3, rng.normal(size=(4, 2)), rng.normal(size=2)
    )
    texts = [doc[1] for doc in EDGE_CASE_DOCUMENTS if doc[1] != LONG_TEXT]
    scores = [
        score
        for _, score in rows(
            score_documents(frame(spark, enumerate(texts)), model), "doc_id", "score"
        )
    ]
    assert scores == pytest.approx([reference_score(text, model) for text in texts])
