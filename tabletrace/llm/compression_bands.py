"""Text quality rules based on compression ratio: low ratios indicate repetition, high ones noise.

The ratio is the zstandard-compressed size divided by the raw size. It decreases with text length,
so each length has its own band of accepted ratios. It also depends on a text's *width*, the rounded
bytes per character, which distinguishes Latin from Cyrillic or Han. Fixed-size chunks are checked
too, because a repetitive half and a noisy half can average out to a normal ratio.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from zstandard import ZstdCompressor

from tabletrace.llm.batches import (
    sizes_to_offsets,
    sanitize_text,
    with_computed_columns,
)
from tabletrace.llm.words import split_words
from tabletrace.operators.columns import grouped

_SYMBOLS = b"#*$%&|<>"
_BANDS_PER_DOUBLING = 2
# Histogram bin width, in units of log ratio.
_LOG_RATIO_BIN_WIDTH = 0.004
_IQR_PER_STDDEV = 1.349
_BAND_LENGTHS = 2 ** ((np.arange(31 * _BANDS_PER_DOUBLING) + 0.5) / _BANDS_PER_DOUBLING)
# The log ratio of prose is roughly linear in this transform of length. The default lower bounds
# follow the slope below, which is steep for prose.
_LENGTH_FACTORS = _BAND_LENGTHS**-0.25
_DEFAULT_SLOPE = 5.0
# Shorter texts barely compress. They are excluded from the fit and covered by extrapolation.
_COMPRESSIBLE_BYTES = 128
_CHUNK_BYTES = 1024
# A text's weight is split across its chunks. Integer weights keep sums independent of row order.
_TEXT_WEIGHT = 1 << 24

_METRICS_SCHEMA = "size BIGINT, width BIGINT, ratio DOUBLE, chunk_ratios ARRAY<DOUBLE>"
_RESULT_SCHEMA = """
    n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT,
    base_failed BOOLEAN, kept BOOLEAN, reason STRING, ratio DOUBLE, odd_chunk_share DOUBLE"""


@dataclass(frozen=True)
class ChunkBand:
    """Typical log ratio for chunks of `size` bytes, and the margin for a single chunk."""

    size: int
    centre: float
    margin: float
    min_margin: float

    def among(self, n_chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return ratio bounds by chunk count, wider where a single outlier can reject a text."""
        # Assume half of the variance is between texts, so more chunks do not reduce that half.
        margins = np.maximum(
            self.margin * np.sqrt(0.5 + 0.5 / n_chunks), self.min_margin
        )
        return np.exp(self.centre - margins), np.exp(self.centre + 3 * margins)


@dataclass(frozen=True)
class Bands:
    """Lower and upper ratio bounds at reference lengths in bytes, interpolated in between.

    The defaults are wide enough for prose in any common script. Fitting adds a band for `chunks`.
    """

    lengths: tuple[float, ...] = (1, 16, 64, 256, 1024, 4096, 16384, 65536, 1 << 20)
    lowest: tuple[float, ...] = (0.0, 0.45, 0.45, 0.34, 0.25, 0.19, 0.16, 0.14, 0.12)
    highest: tuple[float, ...] = (12.0, 2.0, 1.3, 1.0, 0.77, 0.71, 0.68, 0.66, 0.66)
    chunks: ChunkBand | None = None

    def at(self, lengths: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper ratio bounds for the given text lengths."""
        log_lengths = np.log2(np.maximum(lengths, 1))
        knots = np.log2(self.lengths)
        return np.interp(log_lengths, knots, self.lowest), np.interp(
            log_lengths, knots, self.highest
        )


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    `bands` is keyed by width, and missing widths use the default bands. A chunk is an outlier
    ("odd") if its ratio is outside `chunk_bands` or outside the chunk band fitted for its width.
    """

    bands: Mapping[int, Bands] = field(default_factory=dict)
    chunk_bands: Bands = Bands()
    chunk_bytes: int = _CHUNK_BYTES
    max_odd_chunk_share: float = 0.3
    min_words: int = 50
    max_repeat_percent: int = 50

    def __post_init__(self) -> None:
        if any(
            bands.chunks and bands.chunks.size != self.chunk_bytes
            for bands in self.bands.values()
        ):
            raise ValueError(
                f"The bands were not fitted to chunks of {self.chunk_bytes} bytes."
            )


def fit_bands(
    documents: DataFrame,
    n_stddevs: float = 4.0,
    min_margin: float = 0.08,
    min_texts: int = 30,
    chunk_bytes: int = _CHUNK_BYTES,
) -> dict[int, Bands]:
    """Narrow the default bands to the typical ratios in `documents`, per width and length.

    The lower bound is `n_stddevs` robust standard deviations below the median, with a relative
    margin of at least `min_margin`. The upper margin is three times as large, since names and
    numbers raise the ratio of valid text. Adjacent lengths are pooled until they hold `min_texts`
    texts, or a third of a small table, and the fitted curve is extrapolated to all lengths. Pool
    estimates are median-smoothed with their neighbours, so mass duplicates cannot skew a band.
    Widths with fewer than `min_texts` texts are still fitted, with wider margins for smaller samples.

    The same pass fits one chunk band per width, which applies to texts of any length. Only a
    histogram is collected to the driver, and its size is independent of the number of documents.
    """
    measure = partial(_measure_compression, chunk_bytes=chunk_bytes)
    metrics_df = with_computed_columns(
        documents, sanitize_text("text"), measure, _METRICS_SCHEMA
    )
    ratios_df = metrics_df.where("size > 0").selectExpr(
        "width",
        f"floor({_BANDS_PER_DOUBLING} * log2(size)) AS band",
        "size(chunk_ratios) AS n_chunks",
        "posexplode(array_prepend(chunk_ratios, ratio)) AS (pos, ratio)",
    )
    binned_df = ratios_df.selectExpr(
        "*", "pos > 0 AS is_chunk", f"round(ln(ratio) / {_LOG_RATIO_BIN_WIDTH}) AS cell"
    )
    histogram_df = grouped(
        binned_df,
        ["width", "is_chunk", "band", "cell"],
        n_texts=f"sum({_TEXT_WEIGHT} DIV IF(is_chunk, n_chunks, 1)) / {_TEXT_WEIGHT}",
    )
    histogram = np.array(sorted(histogram_df.collect())).reshape(-1, 5)
    bands_by_width = {}
    fit_params = (n_stddevs, min_margin, min_texts)
    for width in np.unique(histogram[:, 0]):
        rows = histogram[histogram[:, 0] == width]
        chunk_band = _fit_chunk_band(
            rows[rows[:, 1] == 1, 2:], chunk_bytes, *fit_params
        )
        bands_by_width[int(width)] = replace(
            _fit_width_bands(rows[rows[:, 1] == 0, 2:], *fit_params), chunks=chunk_band
        )
    return bands_by_width


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add word counts, compression ratios and a pass/fail result per `text`, without a shuffle.

    Words are runs of characters other than ASCII whitespace. `n_dup_lines` counts non-blank lines
    that duplicate an earlier line, and `n_repeat_words` counts the words in trigrams that occur
    more than once. `base_failed` means too few words or too many repeated ones. `reason` is the
    first rule that a document fails, or null if it is `kept`.

    A null or empty text has zero counts, a null ratio and the reason `too_few_words`. Texts are
    never truncated. Rows are evaluated independently, so duplicate rows and null ids have no effect,
    and empty input gives empty output. Result columns overwrite input columns with the same names.
    """
    return with_computed_columns(
        documents,
        sanitize_text("text"),
        partial(_evaluate_texts, rules),
        _RESULT_SCHEMA,
    )


def _fit_width_bands(
    histogram: np.ndarray, n_stddevs: float, min_margin: float, min_texts: int
) -> Bands:
    """Fit the bands for one width from its sorted `(band, cell, count)` histogram rows."""
    lower, upper = Bands().at(_BAND_LENGTHS)
    lengths = _BAND_LENGTHS[histogram[:, 0].astype(int)]
    histogram = histogram[
        _within_default_bands(histogram, lengths) & (lengths >= _COMPRESSIBLE_BYTES)
    ]
    if histogram.size:
        median_bands, curve, stddevs = _estimate_band_ratios(
            _pool_bands(histogram, min_texts)
        )
        margins = np.maximum(n_stddevs * stddevs, min_margin) * _uncertainty_factor(
            histogram, min_texts
        )
        # The extrapolated curve may be too steep, so hold constant whichever bound it would tighten.
        bands = np.arange(len(_BAND_LENGTHS))
        lower = np.maximum(
            lower, np.exp(curve[np.maximum(bands, median_bands[0])] - margins)
        )
        upper = np.minimum(
            upper, np.exp(curve[np.minimum(bands, median_bands[-1])] + 3 * margins)
        )
    return Bands(*(tuple(values.tolist()) for values in (_BAND_LENGTHS, lower, upper)))


def _fit_chunk_band(
    histogram: np.ndarray,
    chunk_bytes: int,
    n_stddevs: float,
    min_margin: float,
    min_texts: int,
) -> ChunkBand | None:
    """Fit the chunk band as the median over length pools, so mass duplicates affect only one value."""
    histogram = histogram[_within_default_bands(histogram, chunk_bytes)]
    if not histogram.size:
        return None
    pool_stats = [
        _median_and_deviation(pool[:, 1] * _LOG_RATIO_BIN_WIDTH, pool[:, 2])
        for pool in _pool_bands(histogram, min_texts)
    ]
    centre, stddev = np.median(pool_stats, axis=0).tolist()
    uncertainty = _uncertainty_factor(histogram, min_texts)
    return ChunkBand(
        chunk_bytes, centre, n_stddevs * stddev * uncertainty, min_margin * uncertainty
    )


def _within_default_bands(
    histogram: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Return a mask of the histogram rows within the default bands, to exclude clear outliers."""
    lower, upper = Bands().at(lengths)
    ratios = np.exp(histogram[:, 1] * _LOG_RATIO_BIN_WIDTH)
    return (ratios >= lower) & (ratios <= upper)


def _uncertainty_factor(histogram: np.ndarray, min_texts: int) -> float:
    """Return the factor that widens margins for samples smaller than `min_texts`."""
    return max(float(min_texts / histogram[:, 2].sum()), 1.0) ** 0.5


def _pool_bands(histogram: np.ndarray, min_texts: int) -> list[np.ndarray]:
    """Pool adjacent bands to a minimum size, longest first; the first pool takes the remainder."""
    starts = np.unique(histogram[:, 0], return_index=True)[1]
    cum_counts = np.append(0, histogram[:, 2].cumsum())
    min_pool_size = min(min_texts, cum_counts[-1] / 3)
    splits = [len(histogram)]
    for start in starts[:0:-1]:
        if (
            min(cum_counts[splits[0]] - cum_counts[start], cum_counts[start])
            >= min_pool_size
        ):
            splits.insert(0, start)
    return np.split(histogram, splits[:-1])


def _estimate_band_ratios(
    pools: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each pool's median band, and each band's log ratio and robust standard deviation."""
    median_bands = np.array(
        [_median_and_deviation(pool[:, 0], pool[:, 2])[0] for pool in pools], int
    )
    curve = _DEFAULT_SLOPE * _LENGTH_FACTORS
    # Text lengths vary within a pool, so iterate on the residuals against the current curve.
    for _ in range(4):
        residuals, stddevs = np.transpose(
            [_residual_stats(curve, pool) for pool in pools]
        )
        curve = _interpolate_ratio_curve(
            median_bands, _smooth_centres(median_bands, curve[median_bands] + residuals)
        )
    if len(pools) > 2:
        smoothed = _rolling_median_of_three(stddevs)
        stddevs = [max(stddevs[0], smoothed[0]), *smoothed, smoothed[-1]]
    return median_bands, curve, np.interp(np.arange(len(curve)), median_bands, stddevs)


def _residual_stats(curve: np.ndarray, pool: np.ndarray) -> tuple[float, float]:
    bands, bins, counts = pool.T
    return _median_and_deviation(
        bins * _LOG_RATIO_BIN_WIDTH - curve[bands.astype(int)], counts
    )


def _median_and_deviation(
    values: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    quartiles = np.quantile(
        values, [0.25, 0.5, 0.75], weights=counts, method="inverted_cdf"
    )
    return quartiles[1], (quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV


def _rolling_median_of_three(values: np.ndarray) -> np.ndarray:
    return np.median([values[:-2], values[1:-1], values[2:]], axis=0)


def _smooth_centres(median_bands: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Apply a rolling median, imputing each endpoint's missing neighbour from the default slope."""
    if len(centres) < 3:
        return centres
    smoothed = _rolling_median_of_three(centres)
    ends = [0, -1]
    deltas = _DEFAULT_SLOPE * (
        _LENGTH_FACTORS[median_bands[ends]] - _LENGTH_FACTORS[median_bands[[1, -2]]]
    )
    first, last = np.median(
        [centres[ends], smoothed[ends], smoothed[ends] + deltas], axis=0
    )
    return np.array([first, *smoothed, last])


def _interpolate_ratio_curve(
    median_bands: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Interpolate a log ratio for every band from the pool centres.

    Extrapolation uses the default slope for shorter texts, and the slope over the last three
    doublings for longer ones.
    """
    curve = np.interp(-_LENGTH_FACTORS, -_LENGTH_FACTORS[median_bands], centres)
    curve += _DEFAULT_SLOPE * np.maximum(
        _LENGTH_FACTORS - _LENGTH_FACTORS[median_bands[0]], 0
    )
    end = max(median_bands[-1], 3 * _BANDS_PER_DOUBLING)
    start = end - 3 * _BANDS_PER_DOUBLING
    slope = (curve[start] - curve[end]) / (
        _LENGTH_FACTORS[start] - _LENGTH_FACTORS[end]
    )
    return curve + max(slope, 0) * np.minimum(_LENGTH_FACTORS - _LENGTH_FACTORS[end], 0)


def _create_compressor() -> ZstdCompressor:
    return ZstdCompressor(level=3, write_content_size=False)


def _measure_compression(texts: pa.Array, chunk_bytes: int) -> dict[str, pa.Array]:
    compress = _create_compressor().compress
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    sizes = pc.binary_length(texts).to_numpy()
    widths = np.rint(sizes / np.maximum(pc.utf8_length(texts).to_numpy(), 1))
    chunk_ratios = [
        [len(compress(c)) / len(c) for c in _iter_chunks(t, chunk_bytes)]
        for t in raw_texts
    ]
    return {
        "size": pa.array(sizes, pa.int64()),
        "width": pa.array(widths, pa.int64()),
        "ratio": pa.array(
            [len(compress(t)) / len(t) if t else None for t in raw_texts], pa.float64()
        ),
        "chunk_ratios": pa.array(chunk_ratios, pa.list_(pa.float64())),
    }


def _iter_chunks(text: bytes, size: int) -> Iterator[bytes]:
    """Yield fixed-size chunks, the last aligned to the end; texts shorter than `size` yield none."""
    last_start = len(text) - size
    starts = [*range(0, last_start, size), last_start] if last_start >= 0 else []
    return (text[start : start + size] for start in starts)


def _evaluate_texts(rules: QualityRules, texts: pa.Array) -> dict[str, pa.Array]:
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    counts = _count_words(texts, raw_texts)
    metrics = _measure_compression(texts, rules.chunk_bytes)
    ratios = metrics["ratio"].to_numpy(zero_copy_only=False)
    sizes = metrics["size"].to_numpy()
    widths = metrics["width"].to_numpy()
    lower, upper = Bands().at(sizes)
    for width, bands in rules.bands.items():
        lower[widths == width], upper[widths == width] = bands.at(
            sizes[widths == width]
        )
    outlier_fractions = _outlier_chunk_fractions(metrics["chunk_ratios"], widths, rules)

    too_few_words = counts["n_words"] < rules.min_words
    too_many_repeats = (
        100 * counts["n_repeat_words"] > rules.max_repeat_percent * counts["n_words"]
    )
    violations = {
        "too_few_words": too_few_words,
        "repeated_words": too_many_repeats,
        "repetitive": ratios < lower,
        "incompressible": ratios > upper,
        "odd_chunks": outlier_fractions > rules.max_odd_chunk_share,
    }
    reasons = np.select(list(violations.values()), list(violations), "")
    return {name: pa.array(values, pa.int64()) for name, values in counts.items()} | {
        "base_failed": pa.array(too_few_words | too_many_repeats),
        "kept": pa.array(reasons == ""),
        "reason": pa.array(reasons, pa.string(), mask=reasons == ""),
        "ratio": metrics["ratio"],
        "odd_chunk_share": pa.array(outlier_fractions),
    }


def _outlier_chunk_fractions(
    chunk_ratios: pa.Array, widths: np.ndarray, rules: QualityRules
) -> np.ndarray:
    """Return the fraction of each text's chunk ratios that fall outside their band."""
    ratios = chunk_ratios.flatten().to_numpy()
    n_chunks = chunk_ratios.value_lengths().to_numpy()
    rows = np.repeat(np.arange(len(chunk_ratios)), n_chunks)
    lower, upper = rules.chunk_bands.at(rules.chunk_bytes)
    is_outlier = (ratios < lower) | (ratios > upper)
    for width, bands in rules.bands.items():
        if bands.chunks:
            width_mask = widths[rows] == width
            lower, upper = bands.chunks.among(n_chunks[rows[width_mask]])
            is_outlier[width_mask] |= (ratios[width_mask] < lower) | (
                ratios[width_mask] > upper
            )
    return np.bincount(rows, is_outlier, len(chunk_ratios)) / np.maximum(n_chunks, 1)


def _count_words(texts: pa.Array, raw_texts: list[bytes]) -> dict[str, np.ndarray]:
    words = split_words(texts)
    char_offsets = sizes_to_offsets(
        pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
    )
    trigrams = _trigram_keys(words.ids, len(words.vocabulary))
    n_repeats = [
        _count_words_in_repeated_trigrams(trigrams[start : max(start, stop - 2)])
        for start, stop in pairwise(words.bounds.tolist())
    ]
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": np.diff(char_offsets[words.bounds]),
        "n_symbols": np.array(
            [len(text) - len(text.translate(None, _SYMBOLS)) for text in raw_texts]
        ),
        "n_dup_lines": np.array([_count_duplicate_lines(text) for text in raw_texts]),
        "n_repeat_words": np.array(n_repeats),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _trigram_keys(word_ids: np.ndarray, vocab_size: int) -> np.ndarray:
    """Encode each word trigram as a collision-free integer key."""
    bigrams = word_ids[:-2].astype(np.int64) * vocab_size + word_ids[1:-1]
    if vocab_size**3 > np.iinfo(np.int64).max:
        bigrams = np.unique(bigrams, return_inverse=True)[1]
    return bigrams * vocab_size + word_ids[2:]


def _count_words_in_repeated_trigrams(trigrams: np.ndarray) -> int:
    order = trigrams.argsort()
    duplicates = np.flatnonzero(trigrams[order[1:]] == trigrams[order[:-1]])
    if not duplicates.size:
        return 0
    starts = order[np.concatenate([duplicates, duplicates + 1])]
    covered = np.zeros(len(trigrams) + 2, bool)
    covered[starts] = covered[starts + 1] = covered[starts + 2] = True
    return int(np.count_nonzero(covered))
