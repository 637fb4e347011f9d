from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerloom.llm import queries
from ledgerloom.llm.quality_rules import (
    COUNT_COLUMNS,
    SIGNALS,
    drop_low_quality,
    fit_outlier_thresholds,
    judge,
    measure,
    sketch_signals,
)
from ledgerloom.llm.tables import read_table
from tests.comparing import column, get_executed_plan, rows
from tests.llm.corpus import frame, generate_text, to_multiset, with_extra_columns


def reference_counts(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * num_repeated_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def make_tabular_text(seed: int) -> str:
    return generate_text(seed).replace(" ", "| ")


@pytest.mark.parametrize("tables", ["sample_root", "odd_root"])
def test_counts_match_reference(spark, request, tables):
    root = request.getfixturevalue(tables)
    expected = Counter(
        (doc.doc_id, *reference_counts(doc.text))
        for doc in read_table(spark, root, "documents").collect()
    )
    verdicts_df = queries.quality_verdicts(spark, root)
    assert (
        to_multiset(verdicts_df.drop("kept", "reason")) == expected
        and verdicts_df.filter("base_failed AND kept").isEmpty()
    )


def test_verdicts_agree_with_quality_labels(spark, sample_root):
    verdicts_df = queries.quality_verdicts(spark, sample_root).join(
        read_table(spark, sample_root, "labels"), "doc_id"
    )
    verdicts_df = verdicts_df.filter("NOT base_failed").selectExpr(
        "quality", "int(kept)"
    )
    pass_rate_by_label = dict(verdicts_df.groupBy("quality").avg("kept").collect())
    assert pass_rate_by_label[1] > 0.99 and pass_rate_by_label[0] < 0.1


def test_outliers_are_detected_per_source(spark):
    prose_docs = [(i, generate_text(i), "en", None) for i in range(400)]
    tabular_docs = [
        (1000 + i, make_tabular_text(i), "en", "tables") for i in range(100)
    ]
    outlier_candidates = [
        (2000, make_tabular_text(0), "en", None),
        (2001, make_tabular_text(0), "en", "tiny"),
    ]
    outlier_candidates.append((2002, generate_text(0).upper(), "en", "tables"))
    verdicts_df = judge(
        with_extra_columns(
            measure(frame(spark, prose_docs + tabular_docs + outlier_candidates)),
            "kept",
            "fences",
            "peers",
        )
    )
    assert rows(verdicts_df.filter("NOT kept"), "doc_id", "reason", "fences") == [
        (2000, "symbols", "fences"),
        (2002, "shouting", "fences"),
    ]


def test_homogeneous_sources_pass_regardless_of_size(spark):
    prose_docs = [(i, generate_text(i), "en", "essays") for i in range(400)]
    tabular_docs = [
        (None, make_tabular_text(i), "en", f"{size} tables")
        for size in (1, 9, 99, 100)
        for i in range(size)
    ]
    assert (
        judge(measure(frame(spark, prose_docs + tabular_docs)))
        .filter("NOT kept")
        .isEmpty()
    )


@pytest.mark.parametrize("tables", ["sample_root", "odd_root"])
def test_verdicts_match_exact_quartile_reference(spark, request, tables):
    verdicts_df = judge(
        measure(read_table(spark, request.getfixturevalue(tables), "documents")).drop(
            "text"
        )
    )
    groups = defaultdict(list)
    for lang, source, *doc in rows(
        verdicts_df.filter("n_words > 0"),
        "lang",
        "source",
        "kept",
        "base_failed",
        *(signal.value for signal in SIGNALS.values()),
    ):
        groups[lang, source].append(doc)
    min_iqrs, two_sided = np.array([signal[1:] for signal in SIGNALS.values()]).T
    for docs in map(np.array, groups.values()):
        kept = docs[:, 0] > 0
        base_failed = docs[:, 1] > 0
        values = docs[:, 2:]
        q1, q3 = np.quantile(values, [0.25, 0.75], axis=0, method="inverted_cdf")
        margins = 4 * np.maximum(q3 - q1, min_iqrs)
        within_bounds = (values <= q3 + margins) & (
            values >= (q1 - margins) * two_sided
        )
        assert np.array_equal(kept, within_bounds.all(axis=1) & ~base_failed)


def test_thresholds_are_independent_of_partitioning(spark):
    count_exprs = [
        f"pmod(xxhash64(id, '{name}'), 5000) + 1 AS {name}" for name in COUNT_COLUMNS
    ]
    threshold_dfs = [
        fit_outlier_thresholds(
            sketch_signals(
                spark.range(0, 200_000, 1, num_partitions).selectExpr(
                    "'en' AS lang", "'web' AS source", *count_exprs
                )
            )
        )
        for num_partitions in (1, 13)
    ]
    assert threshold_dfs[0].collect() == threshold_dfs[1].collect()


def test_merged_partial_sketches_match_full_dataset_thresholds(spark):
    metrics_df = measure(
        frame(spark, [(i, generate_text(i), "en", "web") for i in range(120)])
    )
    partial_sketches_df = sketch_signals(metrics_df.filter("doc_id < 50")).union(
        sketch_signals(metrics_df.filter("doc_id >= 50"))
    )
    assert (
        fit_outlier_thresholds(partial_sketches_df).collect()
        == fit_outlier_thresholds(sketch_signals(metrics_df)).collect()
    )

    docs_df = frame(
        spark,
        [
            (1, make_tabular_text(1), "en", "web"),
            (2, make_tabular_text(1), "xx", "web"),
            (3, None, "xx", "web"),
        ],
    )
    filtered_df = drop_low_quality(
        with_extra_columns(docs_df, "kept", "n_words"),
        fit_outlier_thresholds(partial_sketches_df),
    )
    assert column(filtered_df, "doc_id") == [2] and rows(
        filtered_df, "kept", "n_words"
    ) == [("kept", "n_words")]


def test_filtering_on_counts_does_not_repeat_tokenization(spark, odd_root):
    metrics_df = measure(read_table(spark, odd_root, "documents"))
    base_plan = get_executed_plan(metrics_df)
    filtered_plan = get_executed_plan(metrics_df.filter("n_repeat_words > n_words / 2"))
    assert (
        base_plan.count("regexp_extract_all")
        == filtered_plan.count("regexp_extract_all")
        > 0
        and "Python" not in base_plan
    )
