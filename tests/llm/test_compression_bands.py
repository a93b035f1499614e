"""Test quality rules: word counts against a Python reference, and filtering of low-quality text."""

from __future__ import annotations

import base64
import random
import re
from collections import Counter

import pytest

from tabletrace.llm.batches import MAX_SLICE_BYTES
from tabletrace.llm.compression_bands import QualityRules, fit_bands, evaluate_quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    table,
    add_conflicting_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_reference_counts(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def generate_noise(n_words: int) -> str:
    """Generate random base64 strings. They resemble keys but are synthetic test data."""
    rng = random.Random(0)
    return " ".join(
        base64.b64encode(rng.randbytes(30)).decode() for _ in range(n_words)
    )


def generate_spam(seed: int, n_words: int) -> str:
    """Generate synthetic prose padded with symbols."""
    return generate_prose(seed, n_words).replace(" ", "%%% ")


def get_rejection_reasons(spark, texts, rules=QualityRules()) -> list[str | None]:
    results = (
        evaluate_quality(documents(spark, texts), rules).orderBy("doc_id").collect()
    )
    assert all(row.kept == (row.reason is None) for row in results)
    return [row.reason for row in results]


def test_counts_match_python_reference(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("ab# \n\t", k=rng.randrange(400))) for _ in range(60)
    ]
    half_repeated = " ".join([f"w{n}" for n in range(30)] + ["a b c"] * 10)
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        half_repeated,
        generate_prose(1, 49),
        generate_prose(1, 50),
    ]
    texts.append(generate_prose(2, 5000) * (MAX_SLICE_BYTES // 25_000))
    results = (
        evaluate_quality(documents(spark, texts))
        .select("doc_id", *COUNT_COLUMNS)
        .collect()
    )
    assert [row[1:] for row in sorted(results)] == [
        compute_reference_counts(text or "") for text in texts
    ]


def test_each_rule_rejects_with_expected_reason(spark):
    listing = " ".join(f"catalogue-entry-number-{n}" for n in range(400))
    reason_by_text = {
        generate_prose(1, 60): None,
        generate_prose(2, 20_000): None,
        generate_prose(3, 900, "east"): None,
        generate_prose(4, 20): "too_few_words",
        generate_prose(5, 40) * 9: "repeated_words",
        listing: "repetitive",
        generate_noise(200): "incompressible",
        f"{listing} {generate_noise(250)}": "odd_chunks",
    }
    assert get_rejection_reasons(spark, reason_by_text) == list(reason_by_text.values())


def test_fitted_bands_accept_prose_and_are_robust_to_duplicates(spark):
    clean = [generate_prose(seed, round(60 * 1.008**seed)) for seed in range(450)]
    padded = generate_prose(0, 180).replace(" ", "%%%%% ")
    rules = QualityRules(fit_bands(documents(spark, clean + [padded] * 300)))
    assert get_rejection_reasons(spark, [padded]) == [None]
    assert get_rejection_reasons(spark, [padded, *clean], rules) == ["repetitive"] + [
        None
    ] * len(clean)


@pytest.mark.parametrize("n_texts", [20, 60, 900])
def test_fits_thresholds_for_long_texts_across_corpus_sizes(spark, n_texts):
    clean = [
        generate_prose(seed, round(60 * 30 ** (seed / n_texts)))
        for seed in range(n_texts)
    ]
    clean += [generate_prose(1, 6000), generate_prose(2, 60_000)]
    spam = [generate_spam(3, 5000), generate_spam(4, 50_000)]
    rules = QualityRules(fit_bands(documents(spark, spam + clean)))
    assert get_rejection_reasons(spark, spam + clean, rules) == ["repetitive"] * 2 + [
        None
    ] * len(clean)


def test_long_duplicates_do_not_skew_threshold_for_their_length(spark):
    clean = [generate_prose(seed, round(60 * 1.02**seed)) for seed in range(200)] + [
        generate_prose(1, 9000)
    ]
    rules = QualityRules(
        fit_bands(documents(spark, clean + [generate_spam(0, 4000)] * 100))
    )
    assert get_rejection_reasons(spark, [generate_spam(0, 4000), *clean], rules) == [
        "repetitive"
    ] + [None] * len(clean)


@pytest.mark.parametrize("usual_words", [4, 200, 5000])
def test_accepts_prose_outside_fitted_length_range(spark, usual_words):
    training_texts = [
        generate_prose(seed, usual_words + seed % 5) for seed in range(90)
    ]
    rules = QualityRules(fit_bands(documents(spark, training_texts)))
    assert (
        get_rejection_reasons(
            spark, [generate_prose(1, n) for n in (60, 1000, 60_000)], rules
        )
        == [None] * 3
    )


@pytest.mark.parametrize("n_copies", [0, 300])
def test_fitted_chunk_thresholds_detect_padding_with_mixed_character_widths(
    spark, n_copies
):
    clean = [
        generate_prose(n, round(150 * 1.04**n), language)
        for language in ("north", "east")
        for n in range(100)
    ]
    # The noise offsets the padding, so the document-level compression ratio looks normal.
    mixed = f"{generate_spam(1, 1000)} {generate_prose(2, 1500)} {generate_noise(40)}"
    rules = QualityRules(
        fit_bands(documents(spark, clean + [generate_spam(3, 2000)] * n_copies))
    )
    assert get_rejection_reasons(spark, [mixed, *clean], rules) == ["odd_chunks"] + [
        None
    ] * len(clean)


def test_single_large_document_does_not_skew_chunk_thresholds(spark):
    df = documents(
        spark,
        [generate_spam(0, 200_000), *(generate_prose(seed, 400) for seed in range(40))],
    )
    outliers_df = evaluate_quality(df, QualityRules(fit_bands(df))).where(
        "odd_chunk_share > 0.3"
    )
    assert [row.doc_id for row in outliers_df.collect()] == [0]


def test_bands_require_matching_chunk_size(spark):
    texts = [generate_prose(seed, 300) for seed in range(5)]
    bands = fit_bands(documents(spark, texts), chunk_bytes=256)
    assert (
        get_rejection_reasons(spark, texts, QualityRules(bands, chunk_bytes=256))
        == [None] * 5
    )
    with pytest.raises(ValueError, match="chunks of 1024 bytes"):
        QualityRules(bands)


def test_rare_script_is_not_rejected_by_common_script_bands(spark):
    common = [generate_prose(seed, round(60 * 1.008**seed)) for seed in range(450)]
    rare = [generate_prose(seed, 100 + 30 * seed, "east") for seed in range(12)]
    rules = QualityRules(fit_bands(documents(spark, common + rare)))
    assert get_rejection_reasons(spark, rare, rules) == [None] * len(rare)


def test_handles_null_ids_duplicates_column_conflicts_and_empty_input(spark):
    text = generate_prose(1, 80)
    df = add_conflicting_columns(
        table(spark, [(None, text), (1, text), (1, text)]), "KEPT", "size", "band"
    )
    result_df = evaluate_quality(df, QualityRules(fit_bands(df)))
    assert (
        result_df.select("kept", "size", "`a.b c`").collect()
        == [(True, "other", "other")] * 3
    )
    assert evaluate_quality(df.limit(0)).count() == 0
    assert fit_bands(df.limit(0)) == {}


def test_invalid_utf8_byte_counts_as_one_character(spark):
    df = spark.sql("SELECT CAST(X'61FF2062' AS STRING) AS text")
    assert evaluate_quality(df).select("n_words", "word_chars").first() == (2, 3)


def test_quality_filter_evaluates_udf_once_without_shuffle(spark, capsys):
    evaluate_quality(table(spark, [(1, "a")])).where("kept").explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan
