"""Language identification tests: Viterbi against a reference, and held-out and mixed texts."""

from __future__ import annotations

import numpy as np
import pytest

from tabletrace.llm.language_id import fit_language_model, identify_languages
from tabletrace.llm.viterbi import viterbi_decode
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_prose,
    table,
    add_conflicting_columns,
)

LABELLED_SCHEMA = "text STRING, lang STRING"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_prose(seed, 200, lang), lang)
        for lang in SYLLABLES
        for seed in range(10)
    ]
    return fit_language_model(
        table(
            spark, [*rows, (None, "north"), ("x", None), ("1", "none")], LABELLED_SCHEMA
        )
    )


def collect_language_predictions(spark, model, texts):
    return (
        identify_languages(documents(spark, texts), model).orderBy("doc_id").collect()
    )


def compute_best_total_score(scores: np.ndarray, penalty: int) -> int:
    totals = np.zeros(len(scores))
    for column in scores.T:
        totals = column + np.maximum(totals, totals.max() - penalty)
    return totals.max()


@pytest.mark.parametrize("penalty", [0, 7, 60, 5000])
@pytest.mark.parametrize("silence", [0, 0.995])
def test_batched_viterbi_finds_optimal_path_per_sequence(penalty, silence):
    rng = np.random.default_rng(penalty)
    scores = (rng.integers(-20, 1, (3, 2560)) * (rng.random(2560) >= silence)).astype(
        "i4"
    )
    starts = np.array([0, 1, 128, 130, 1900])
    labels = viterbi_decode(scores, starts, penalty)
    for seq_scores, path in zip(
        np.split(scores, starts[1:], 1), np.split(labels, starts[1:]), strict=True
    ):
        total = seq_scores[path, range(len(path))].sum() - penalty * np.count_nonzero(
            np.diff(path)
        )
        assert total == compute_best_total_score(seq_scores, penalty)
        assert (path == viterbi_decode(seq_scores, np.array([0]), penalty)).all()


def test_identifies_language_of_held_out_texts(spark, model):
    expected = [lang for lang in SYLLABLES for _ in range(20)]
    texts = [
        generate_prose(100 + seed, 4 + seed, lang).upper()
        for seed, lang in enumerate(expected)
    ]
    rows = collect_language_predictions(spark, model, texts)
    assert model.languages == ("east", "north", "south")
    assert [row.lang_pred for row in rows] == expected
    assert all(0.9 < row.score <= 1 and len(row.spans) == 1 for row in rows)


def test_spans_split_on_language_and_script_changes_but_not_loanwords(spark, model):
    north = generate_prose(50, 400) + " 12 "
    south = generate_prose(51, 100, "south") + " "
    mixed_row, loanword_row = collect_language_predictions(
        spark, model, [f"{north}{south}мира", f"{north}lacióndo {north}"]
    )
    script_boundary = len(north + south)
    assert mixed_row.spans == [
        (0, len(north), "north"),
        (len(north), script_boundary, "south"),
        (script_boundary, script_boundary + 4, "east"),
    ]
    assert (mixed_row.lang_pred, round(mixed_row.score, 1)) == ("north", 0.8)
    assert [span.lang for span in loanword_row.spans] == ["north"]


def test_long_text_is_not_truncated(spark, model):
    (row,) = collect_language_predictions(
        spark,
        model,
        [f"{generate_prose(1, 40_000)} {generate_prose(2, 90_000, 'south')}"],
    )
    assert (row.lang_pred, len(row.spans)) == ("south", 2)


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 3.4 !?", "漢字"]
    rows = collect_language_predictions(spark, model, texts)
    for text, row in zip(texts, rows, strict=True):
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= row.score <= 1
    assert rows[-1].score == rows[-2].score == 0


def test_handles_null_ids_duplicates_conflicting_columns_and_empty_input(spark, model):
    text = generate_prose(7, 30, "south")
    df = add_conflicting_columns(
        table(spark, [(None, text), (1, text), (1, text)]), "lang", "score", "spans"
    )
    assert [row.lang_pred for row in identify_languages(df, model).collect()] == [
        "south"
    ] * 3
    assert identify_languages(df.limit(0), model).count() == 0
    assert (
        identify_languages(df, fit_language_model(df.limit(0))).first().lang_pred
        == "und"
    )


def test_fit_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_language_model(
            table(spark, [("a", "x"), ("b", "y")], LABELLED_SCHEMA), max_languages=1
        )
