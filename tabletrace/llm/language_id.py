"""Language identification for texts that may mix languages.

A word's candidate languages are those that use its script. Candidates are scored using character
n-gram counts from labelled documents. The Viterbi algorithm then labels all the words of a text,
with a penalty for each language switch, so a loanword does not start a new span.

This only ranks the trained languages. To detect texts in an unknown language, the familiarity of
their highest-order n-grams to the predicted language is compared with that of its training texts.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletrace.llm.batches import (
    sizes_to_offsets,
    iter_slices,
    sanitize_text,
    with_computed_columns,
)
from tabletrace.llm.scripts import N_SCRIPTS, NO_LETTER, script_table
from tabletrace.llm.viterbi import viterbi_decode
from tabletrace.llm.words import split_words
from tabletrace.workers import Batches, map_batches

UNDETERMINED = "und"

_MAX_NGRAM_ORDER = 4
_BUCKET_BITS = 17
_N_BUCKETS = 1 << _BUCKET_BITS
# Feature layout: hash buckets for all n-grams, then for the highest order only, then scripts.
# Bucket 0 collects positions with no valid n-gram.
_FEATURE_OFFSETS = (_N_BUCKETS, 2 * _N_BUCKETS)
_N_FEATURES = 2 * _N_BUCKETS + N_SCRIPTS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SMOOTHING_WEIGHT = 0.02
_MIN_SCRIPT_SHARE = 0.02
# Scores are integers in units of 1/16 nat, and a language's loss per word is capped at eight nats.
_UNITS_PER_NAT = 16
_MAX_WORD_LOSS = 8 * _UNITS_PER_NAT
# Goodness of fit rises from 0 to 1 between these ratios of observed to expected familiarity.
_FIT_RATIO_RANGE = (0.4, 0.8)
# Pseudocount added to every text's familiarity, so that a few rare words cannot dominate the fit.
_PRIOR_FAMILIARITY = 10.0
# For familiarity, counts are capped at this quantile of all buckets, subject to a minimum cap.
_CAP_QUANTILE, _MIN_CAP = 0.97, 16
_WORD_PATTERN = re.compile(r"\S+", re.ASCII)

_SPANS_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "end": pa.int64(), "lang": pa.string()})
)
_RESULT_SCHEMA = """
    lang_pred STRING, score DOUBLE, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT, lang: STRING>>"""


@dataclass(frozen=True)
class LanguageModel:
    """Per-language n-gram weights, priors and script bitmasks.

    `familiarity` ranges from 0 to 1 for each highest-order n-gram; `usual_familiarity` is its mean
    over the language's training texts.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    priors: np.ndarray
    scripts: np.ndarray
    familiarity: np.ndarray
    usual_familiarity: np.ndarray


def fit_language_model(documents: DataFrame, max_languages: int = 256) -> LanguageModel:
    """Train on the full `text` of every document whose `lang` is not null.

    Counts are pre-aggregated within each task. The model takes one megabyte per language
    regardless of corpus size. Raises `ValueError` if there are more than `max_languages` labels.
    """
    labelled = documents.select(
        F.col("lang").cast("string"), sanitize_text("text").alias("text")
    )
    labelled = labelled.where("lang IS NOT NULL")
    language_rows = (
        labelled.select("lang")
        .distinct()
        .orderBy("lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(language_rows) > max_languages:
        raise ValueError(f"There are more than {max_languages} languages.")
    languages = [row.lang for row in language_rows]

    partial_counts = map_batches(
        labelled,
        partial(_count_features, languages),
        "language BIGINT, feature BIGINT, n BIGINT",
    )
    totals = partial_counts.groupBy("language", "feature").sum("n").toArrow()
    language_ids, feature_ids, feature_counts = (
        column.to_numpy() for column in totals.columns
    )
    counts = np.zeros((len(languages), _N_FEATURES), np.float32)
    counts[language_ids, feature_ids] = feature_counts
    return _build_model(languages, counts)


def identify_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = 20.0
) -> DataFrame:
    """Add language predictions based only on the `text` column, without a shuffle.

    `spans` cover the text as half-open code point ranges. `lang_pred` is the language whose spans
    contain the most letters, with ties broken by name. `score` is the product of the fraction of
    letters that match that language, its probability within its spans, and a goodness of fit that
    falls from 1 to 0 as the n-grams in those spans diverge from its training texts.
    `switch_penalty` is in nats.

    A text that is null or has no letters is `und` with score 0 and no spans, as is every text if
    the model is empty. A text in an unknown script gets score 0. Texts are never truncated. Rows
    are labelled independently, so duplicate rows and null ids have no effect, and empty input
    gives empty output. Result columns replace input columns of the same names.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    label_batch = partial(
        _label, broadcast_model, round(switch_penalty * _UNITS_PER_NAT)
    )
    return with_computed_columns(
        documents, sanitize_text("text"), label_batch, _RESULT_SCHEMA
    )


class _NormalizedWords:
    """Lowercased words concatenated into one code point array, with non-letters set to zero."""

    def __init__(self, vocabulary: pa.Array) -> None:
        lowered = pc.utf8_lower(vocabulary)
        codes = np.frombuffer(
            " ".join([*lowered.to_pylist(), ""]).encode("utf-32-le"), "<u4"
        )
        self.lengths = pc.utf8_length(lowered).to_numpy() + 1
        self.starts = sizes_to_offsets(self.lengths)[:-1]
        self.scripts = script_table()[codes]
        self.is_letter = self.scripts != NO_LETTER
        self.codes = codes * self.is_letter

    def ngrams(self) -> Iterator[np.ndarray]:
        """For each order, yield the bucket of the within-word n-gram ending at each position."""
        hashes = np.zeros_like(self.codes)
        is_ngram = self.is_letter
        has_letters_inside = np.ones_like(self.is_letter)
        for order in range(1, _MAX_NGRAM_ORDER + 1):
            hashes = (
                np.roll(hashes, 1) + self.codes + np.uint32(order)
            ) * _HASH_MULTIPLIER
            hashes ^= hashes >> 15
            if order == 2:
                is_ngram = self.is_letter | np.roll(self.is_letter, 1)
            elif order > 2:
                is_ngram = has_letters_inside = np.roll(
                    has_letters_inside & self.is_letter, 1
                )
            yield ((hashes >> (32 - _BUCKET_BITS)) * is_ngram).astype(np.intp)

    def letter_counts(self) -> np.ndarray:
        return np.add.reduceat(self.is_letter, self.starts, dtype=np.int64)

    def script_bits(self) -> np.ndarray:
        return np.bitwise_or.reduceat(np.uint32(1) << self.scripts, self.starts)


def _count_features(languages: list[str], batches: Batches) -> Batches:
    counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(_N_FEATURES))
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            totals = counts[language]
            for chunk in iter_slices(texts):
                words = split_words(texts[chunk])
                normalized = _NormalizedWords(words.vocabulary)
                frequencies = np.bincount(words.ids, minlength=len(words.vocabulary))
                frequencies = np.repeat(frequencies.astype(float), normalized.lengths)
                ngram_counts, max_order_counts, script_counts = np.split(
                    totals, _FEATURE_OFFSETS
                )
                for buckets in normalized.ngrams():
                    bucket_counts = np.bincount(buckets, frequencies, _N_BUCKETS)
                    ngram_counts += bucket_counts
                max_order_counts += bucket_counts
                script_counts += np.bincount(normalized.scripts, frequencies, N_SCRIPTS)
    for language, totals in counts.items():
        totals[[0, _N_BUCKETS, 2 * _N_BUCKETS + NO_LETTER]] = 0
        feature_ids = np.flatnonzero(totals)
        language_ids = np.full(len(feature_ids), languages.index(language.as_py()))
        yield pa.record_batch(
            {
                "language": language_ids,
                "feature": feature_ids,
                "n": totals[feature_ids].astype(int),
            }
        )


def _build_model(languages: list[str], counts: np.ndarray) -> LanguageModel:
    """Build a model, smoothed with the mean of all languages so an unseen n-gram favours none."""
    trained_ids = np.flatnonzero(counts[:, :_N_BUCKETS].any(axis=1))
    ngram_counts, max_order_counts, script_counts = np.split(
        counts[trained_ids], _FEATURE_OFFSETS, axis=1
    )
    probs = ngram_counts / ngram_counts.sum(axis=1, keepdims=True)
    pooled_probs = probs.sum(axis=0) / max(len(trained_ids), 1) + 1e-12
    letter_counts = script_counts.sum(axis=1)
    uses_script = script_counts >= _MIN_SCRIPT_SHARE * letter_counts[:, None]
    priors = _UNITS_PER_NAT * np.log(letter_counts / letter_counts.max(initial=1))
    # Without a cap, a heavily duplicated text would make all others in its language fit poorly.
    caps = np.quantile(max_order_counts, _CAP_QUANTILE, axis=1, keepdims=True).clip(
        _MIN_CAP
    )
    max_order_counts = np.minimum(max_order_counts, caps, dtype=np.float32)
    # A scored text may be in the training set, so one occurrence of each n-gram is discounted. The
    # baseline discounts one more, which makes it the expected familiarity of a held-out text.
    baseline = (max_order_counts * _ngram_posterior(max_order_counts, 2)).sum(
        axis=1
    ) / max_order_counts.sum(axis=1).clip(1)
    return LanguageModel(
        languages=tuple(languages[language_id] for language_id in trained_ids),
        weights=np.log(probs / pooled_probs + _SMOOTHING_WEIGHT)
        * (_UNITS_PER_NAT / _MAX_NGRAM_ORDER),
        priors=priors.clip(-_MAX_WORD_LOSS).astype(np.int32),
        scripts=(uses_script @ (1 << np.arange(N_SCRIPTS))).astype(np.uint32),
        familiarity=_ngram_posterior(max_order_counts, 1),
        usual_familiarity=baseline,
    )


def _ngram_posterior(counts: np.ndarray, discount: int) -> np.ndarray:
    """Return the probability that an n-gram comes from the language, not a uniform distribution."""
    discounted = (counts - discount).clip(0)
    return discounted / (discounted + counts.mean(axis=1, keepdims=True) + 1e-12)


def _label(
    shared: Broadcast[LanguageModel], penalty: int, texts: pa.Array
) -> dict[str, pa.Array]:
    model = shared.value
    # Memory scales with words times languages, so use smaller chunks when there are many languages.
    chunk_size = -(-len(texts) // (1 + len(model.languages) // 8))
    predictions = [
        prediction
        for start in range(0, len(texts), chunk_size)
        for prediction in _predict_languages(
            model, penalty, texts[start : start + chunk_size]
        )
    ]
    languages, scores, spans = zip(*predictions, strict=True)
    return {
        "lang_pred": pa.array(languages, pa.string()),
        "score": pa.array(scores, pa.float64()),
        "spans": pa.array(spans, _SPANS_TYPE),
    }


def _predict_languages(
    model: LanguageModel, penalty: int, texts: pa.Array
) -> list[tuple]:
    predictions: list[tuple] = [(UNDETERMINED, 0.0, [])] * len(texts)
    words = split_words(texts)
    normalized = _NormalizedWords(words.vocabulary)
    vocab_letter_counts = normalized.letter_counts()
    words = words.where(vocab_letter_counts > 0)
    if not model.languages or not words.ids.size:
        return predictions

    is_candidate = (model.scripts[:, None] & normalized.script_bits()) != 0
    ngrams = list(normalized.ngrams())
    scores = _score_words(model, normalized, ngrams, is_candidate, penalty).take(
        words.ids, axis=1
    )
    text_starts = words.bounds[:-1][np.diff(words.bounds) > 0]
    scores[:, text_starts] += model.priors[:, None]
    labels = viterbi_decode(scores, text_starts, penalty)
    n_letters = vocab_letter_counts[words.ids]
    n_in_script = n_letters * is_candidate[labels, words.ids]
    observed, expected = _word_familiarity(
        model, normalized, ngrams[-1], labels, words.ids
    )

    # From here on, values are aggregated per run of consecutive words with the same label.
    run_starts = np.union1d(text_starts, 1 + np.flatnonzero(np.diff(labels)))
    labels = labels[run_starts]
    scores, n_letters, n_in_script = (
        np.add.reduceat(values, run_starts, axis=-1, dtype=np.int64)
        for values in (scores, n_letters, n_in_script)
    )
    observed = np.add.reduceat(observed, run_starts)
    expected = np.add.reduceat(expected, run_starts)
    for row, (start, stop) in enumerate(
        pairwise(np.searchsorted(run_starts, words.bounds))
    ):
        if start < stop:
            best_label = np.bincount(labels[start:stop], n_letters[start:stop]).argmax()
            best_runs = start + np.flatnonzero(labels[start:stop] == best_label)
            logits = scores[:, best_runs].sum(axis=1) / _UNITS_PER_NAT
            odds = np.exp(logits - logits.max())
            score = (
                n_in_script[best_runs].sum()
                / n_letters[start:stop].sum()
                * odds[best_label]
                / odds.sum()
            )
            score *= _goodness_of_fit(
                observed[best_runs].sum(), expected[best_runs].sum()
            )
            span_languages = [model.languages[label] for label in labels[start:stop]]
            spans = _build_spans(
                texts[row].as_py(),
                run_starts[start + 1 : stop] - run_starts[start],
                span_languages,
            )
            predictions[row] = (model.languages[best_label], score, spans)
    return predictions


def _score_words(
    model: LanguageModel,
    normalized: _NormalizedWords,
    ngrams: list[np.ndarray],
    is_candidate: np.ndarray,
    penalty: int,
) -> np.ndarray:
    """Return `[language, word]` scores relative to each word's best candidate language."""
    scores = np.zeros(is_candidate.shape, np.int32)
    for language in np.flatnonzero(is_candidate.any(axis=1)):
        position_scores = sum(
            model.weights[language].take(buckets) for buckets in ngrams
        )
        scores[language] = np.add.reduceat(position_scores, normalized.starts).clip(
            -1e9, 1e9
        )
    scores -= scores.max(axis=0, where=is_candidate, initial=-(10**9))
    # Switching language for one word and back again must cost less than a script mismatch.
    wrong_script_score = -2 * (penalty + _MAX_WORD_LOSS) - 1
    return np.where(
        is_candidate, scores.clip(-_MAX_WORD_LOSS), np.int32(wrong_script_score)
    )


def _word_familiarity(
    model: LanguageModel,
    normalized: _NormalizedWords,
    buckets: np.ndarray,
    labels: np.ndarray,
    word_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's observed and expected total n-gram familiarity under its language."""
    totals = np.zeros((len(model.languages), len(normalized.starts)))
    for language in np.flatnonzero(np.bincount(labels)):
        position_scores = model.familiarity[language].take(buckets)
        totals[language] = np.add.reduceat(position_scores, normalized.starts)
    n_ngrams = np.add.reduceat(buckets > 0, normalized.starts, dtype=float)
    return (
        totals[labels, word_ids],
        n_ngrams[word_ids] * model.usual_familiarity[labels],
    )


def _goodness_of_fit(observed: float, expected: float) -> float:
    ratio = (observed + _PRIOR_FAMILIARITY) / (expected + _PRIOR_FAMILIARITY)
    return np.interp(ratio, _FIT_RATIO_RANGE, (0, 1))


def _build_spans(
    text: str, switch_indices: np.ndarray, span_languages: list[str]
) -> list[tuple[int, int, str]]:
    """Convert language switches, indexed over words containing a letter, into text spans."""
    boundaries = [0, len(text)]
    if switch_indices.size:
        word_offsets = [
            word.start()
            for word in _WORD_PATTERN.finditer(text)
            if any(map(str.isalpha, word[0]))
        ]
        boundaries[1:1] = [word_offsets[index] for index in switch_indices]
    return [
        (*bounds, language)
        for bounds, language in zip(pairwise(boundaries), span_languages, strict=True)
    ]
