"""Language identification with one interpolated Kneser-Ney character model per language.

Each text is assigned the language with the lowest per-character cross-entropy. Texts are normalized
by lowercasing letters and collapsing each run of other characters to one space, so that
capitalization, digits and punctuation are not penalized.
"""

import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from rucklens.llm import arrays
from rucklens.llm.frames import checkpoint, text_or_empty, with_struct_fields
from rucklens.toolkit.combine import create_literal_df

UNDETERMINED = "und"

_BLOCK_BYTES = 1 << 20
_NUM_CODE_POINTS = 0x110000
_SPACE = ord(" ")
_CALIBRATION_STRIDE = 4
_MIN_CALIBRATION_TEXTS = 20
_EXCERPT_CHARS = (4, 12, 40, 150)
_SHARPNESS_GRID = np.geomspace(0.05, 5, 41)

# Number and length of fallback prefixes, sized to match the holdout set of a default-size sample.
_OPENINGS, _OPENING_CHARS = 1000, 2000

# Below this length, sampling noise affects cross-entropy more than topic and style do.
_NOISY_LENGTH = 200

# Unlabelled texts vary more than the calibration set, so set the threshold well beyond its tail.
_LIMIT_MARGIN = 1.5

# Rounding keeps cross-entropy cardinality low, which bounds the state of an exact quantile.
_DECIMALS = 3


class _HashLookup(NamedTuple):
    """A lookup table keyed by sorted 64-bit hashes."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        indices = np.minimum(np.searchsorted(self.hashes, keys), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == keys, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """Discounted probabilities and context backoff weights for each n-gram length, starting at 1.

    N-grams are stored as matrix columns. The first row is the predicted character, and the
    remaining rows are the preceding characters, most recent first.
    """

    levels: tuple[tuple[_HashLookup, _HashLookup], ...]

    @classmethod
    def fit(cls, ngrams: np.ndarray) -> "CharacterModel":
        """Fit using raw counts for the highest order and continuation counts for lower orders."""
        levels = []
        for length in range(len(ngrams), 0, -1):
            hashes, first_indices, counts = np.unique(
                _hash(ngrams[:length]), True, return_counts=True
            )
            ngrams = ngrams[:length, first_indices]
            n_singletons = np.sum(counts == 1)
            n_doubletons = np.sum(counts == 2)
            discount = np.clip(
                n_singletons / max(n_singletons + 2 * n_doubletons, 1), 0.1, 0.9
            )
            contexts, context_ids, n_successors = np.unique(
                _hash(ngrams[1:]), False, True, True
            )
            totals = np.bincount(context_ids, counts)
            discounted = _HashLookup(
                hashes, ((counts - discount) / totals[context_ids]).astype(np.float32)
            )
            backoff = _HashLookup(
                contexts, (discount * n_successors / totals).astype(np.float32)
            )
            levels.append((discounted, backoff))
        return cls(tuple(reversed(levels)))

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal, in bits, of each n-gram's last character."""
        probability = np.full(ngrams.shape[1], 1 / _NUM_CODE_POINTS)
        for length, (discounted, backoff) in enumerate(self.levels, 1):
            probability *= backoff.get(_hash(ngrams[1:length]), 1.0)
            probability += discounted.get(_hash(ngrams[:length]), 0.0)
        return -np.log2(probability)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models, with parameters calibrated on held-out texts.

    ``usual`` is each language's baseline cross-entropy on its own texts, and ``limit`` is the
    rejection threshold: the largest accepted excess over that baseline. ``sharpness`` is the
    inverse temperature used to convert cross-entropies to probabilities.
    """

    languages: tuple[str, ...]
    models: tuple[CharacterModel, ...]
    usual: np.ndarray
    sharpness: float = 1.0
    limit: float = np.inf

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return bits per character by text and language, and text lengths (0 if no letters)."""
        ngrams, offsets, has_letter = character_grams(texts, len(self.models[0].levels))
        codes, unique_hashes = pd.factorize(_hash(ngrams), size_hint=1 << 16)
        unique_indices = np.empty(len(unique_hashes), np.int64)
        unique_indices[codes] = np.arange(len(codes))
        ngrams, lengths = ngrams[:, unique_indices], np.diff(offsets)
        totals = [
            arrays.segment_sums(model.bits(ngrams)[codes], offsets)
            for model in self.models
        ]
        return (
            np.column_stack(totals) / np.maximum(lengths, 1)[:, None],
            lengths * has_letter,
        )

    def excess(self, entropies: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the best language's cross-entropy above baseline, discounted for short texts."""
        raw_excess = entropies.min(axis=1) - self.usual[entropies.argmin(axis=1)]
        return raw_excess * _length_reliability(lengths)

    def best_fits(self, texts: pa.Array) -> pa.Array:
        """Return each text's best ``language``, with its ``entropy`` and ``reliability``."""
        entropies, lengths = self.cross_entropies(texts)
        fits = (
            entropies.argmin(axis=1),
            entropies.min(axis=1),
            _length_reliability(lengths),
        )
        return pa.StructArray.from_arrays(fits, ["language", "entropy", "reliability"])

    def predict(self, texts: pa.Array, min_score: float) -> pa.Array:
        """Return a struct array of the columns that :func:`identify_languages` adds."""
        entropies, lengths = self.cross_entropies(texts)
        best_lang_ids = np.where(
            lengths > 0, entropies.argmin(axis=1), len(self.languages)
        )
        score = _posteriors(entropies, lengths, self.sharpness).max(axis=1) * (
            lengths > 0
        )
        is_outlier = self.excess(entropies, lengths) > self.limit
        rejected = (lengths == 0) | (score < min_score) | is_outlier
        predictions = pa.array([*self.languages, UNDETERMINED]).take(best_lang_ids)
        return pa.StructArray.from_arrays(
            [predictions, score, rejected], ["lang_pred", "score", "rejected"]
        )


def train_identifier(
    labelled: DataFrame,
    order: int = 4,
    max_training_chars: int = 8_000_000,
    false_rejection_rate: float = 0.001,
) -> LanguageIdentifier:
    """Fit the classifier on a sample of the rows with a non-null ``lang`` and a letter in ``text``.

    Rows are sampled by text hash, up to ``max_training_chars`` split evenly across languages, which
    bounds the size of the model sent to tasks. Every fourth sampled text is held out to calibrate
    the scores. If the texts are so long that fewer than 20 are held out, prefixes of texts not used
    in training are used instead.

    The rejection threshold is calibrated on all labelled texts not used in training, so that the
    fraction rejected for poor fit is at most ``false_rejection_rate``. Duplicates count once
    throughout. The threshold is disabled only if the whole corpus has fewer than 20 such texts.
    """
    valid_df = labelled.select(
        F.col("lang").cast("string"),
        text_or_empty().alias("text"),
        (F.shiftrightunsigned(F.xxhash64(text_or_empty()), 11) / 2**53).alias("draw"),
    ).where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    samples = _sample_by_language(valid_df, max_training_chars)
    models, holdout, train_keys = [], {}, []
    holdout_slice = slice(_CALIBRATION_STRIDE - 1, None, _CALIBRATION_STRIDE)
    for lang_id, rows in enumerate(samples.values()):
        holdout[lang_id] = [row.text for row in rows[holdout_slice]]
        del rows[holdout_slice]
        train_keys += [(row.draw,) for row in rows]
        texts = pa.array([row.text for row in rows])
        models.append(CharacterModel.fit(character_grams(texts, order)[0]))
    identifier = LanguageIdentifier(
        tuple(samples), tuple(models), np.zeros(len(models))
    )
    if not models:
        return identifier
    train_keys_df = create_literal_df(
        valid_df.sparkSession, valid_df.select("draw").schema, train_keys
    )
    unseen_df = valid_df.join(F.broadcast(train_keys_df), "draw", "left_anti")
    if _has_too_few_texts(holdout):
        holdout = _sample_text_prefixes(unseen_df, identifier.languages)
    if _has_too_few_texts(holdout):
        return identifier
    identifier = _calibrate_on_corpus(identifier, unseen_df, false_rejection_rate)
    return _calibrate_on_excerpts(identifier, holdout, false_rejection_rate)


def identify_languages(
    docs: DataFrame, identifier: LanguageIdentifier, min_score: float = 0.5
) -> DataFrame:
    """Add ``lang_pred``, its probability as ``score``, and ``rejected``, based only on ``text``.

    A text is rejected if its score is below ``min_score``, or if even its best language exceeds the
    calibrated rejection threshold; that language is still reported as ``lang_pred``. Null texts and
    texts without letters are labelled ``und``, scored 0 and rejected, as are all texts if the
    identifier has no languages. Ties are broken by language name. Duplicate rows get the same
    result, and empty input yields empty output. Other columns are preserved unless an output column
    has the same name.
    """
    if not identifier.languages:
        defaults = {"lang_pred": UNDETERMINED, "score": 0.0, "rejected": True}
        return docs.withColumns(
            {name: F.lit(value) for name, value in defaults.items()}
        )
    predict_udf = arrays.batched_udf(
        lambda texts: identifier.predict(texts, min_score),
        "lang_pred string, score double, rejected boolean",
        _BLOCK_BYTES,
    )
    return with_struct_fields(docs, predict_udf(text_or_empty()))


def character_grams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the n-gram at each normalized character, per-text offsets and a has-letter mask."""
    strings = texts.to_pylist()
    code_points = np.frombuffer(" ".join([*strings, ""]).encode("utf-32-le"), np.uint32)
    offsets = arrays.sizes_to_offsets([len(text) + 1 for text in strings])

    alphabet = np.flatnonzero(np.bincount(code_points))
    symbol_lookup = np.full(alphabet[-1] + 1, _SPACE, np.uint32)
    is_letter = np.zeros(len(symbol_lookup), bool)
    for code_point in alphabet:
        category = unicodedata.category(chr(code_point))[0]
        if category in "LM":
            symbol_lookup[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )

    symbols, prev_symbols = arrays.lagged(
        symbol_lookup[code_points], offsets, 2, _SPACE
    )
    keep_mask = (symbols != _SPACE) | (prev_symbols != _SPACE)
    ngram_offsets = arrays.sizes_to_offsets(arrays.segment_sums(keep_mask, offsets))
    ngrams = np.stack(arrays.lagged(symbols[keep_mask], ngram_offsets, order, _SPACE))
    return (
        ngrams,
        ngram_offsets,
        np.logical_or.reduceat(is_letter[code_points], offsets[:-1]),
    )


def _hash(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(ngrams.shape[1], np.uint64)
    for characters in ngrams:
        hashes += characters
        hashes *= arrays.GOLDEN_GAMMA
    return hashes


def _length_reliability(lengths: np.ndarray) -> np.ndarray:
    return np.sqrt(lengths / (lengths + _NOISY_LENGTH))


def _posteriors(
    entropies: np.ndarray, lengths: np.ndarray, sharpness: float
) -> np.ndarray:
    """Compute posteriors, scaling logits by sqrt(length) because characters are not independent."""
    entropy_gaps = entropies - entropies.min(axis=1, keepdims=True)
    odds = np.exp(-sharpness * np.sqrt(lengths)[:, None] * entropy_gaps)
    return odds / odds.sum(axis=1, keepdims=True)


def _sample_by_language(df: DataFrame, max_chars: int) -> dict[str, list[Row]]:
    """Sample rows per language in ``draw`` order, truncating the last text to fit the quota."""
    per_language = df.groupBy("lang").agg(
        F.sum(F.octet_length("text")).alias("available"), F.min("draw").alias("lowest")
    )
    language_stats = checkpoint(per_language, "languages")
    quota = max_chars // max(language_stats.count(), 1)

    # Prefilter to twice the quota during the scan to avoid sorting all of a language's rows.
    oversampled = (
        df.join(language_stats, "lang")
        .where(F.col("draw") <= F.greatest("lowest", 2 * quota / F.col("available")))
        .select("lang", "draw", F.left("text", F.lit(quota)).alias("text"))
        .distinct()
    )
    preceding_rows = (
        Window.partitionBy("lang")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_chars = quota - F.zeroifnull(F.sum(F.length("text")).over(preceding_rows))
    sampled = (
        oversampled.withColumn("room", remaining_chars)
        .where("room > 0")
        .select("lang", "draw", F.left("text", F.col("room").cast("int")).alias("text"))
    )
    samples: dict[str, list[Row]] = {}
    for row in sorted(sampled.collect()):
        samples.setdefault(row.lang, []).append(row)
    return samples


def _has_too_few_texts(texts: Mapping[int, Sequence[str]]) -> bool:
    return sum(map(len, texts.values())) < _MIN_CALIBRATION_TEXTS


def _sample_text_prefixes(
    texts: DataFrame, languages: Sequence[str]
) -> dict[int, list[str]]:
    """Return prefixes of the distinct ``texts`` with the lowest ``draw``, by language index."""
    prefixes = texts.select(
        "draw", "lang", F.left("text", F.lit(_OPENING_CHARS)).alias("text")
    )
    rows = prefixes.distinct().orderBy("draw", "lang").limit(_OPENINGS).collect()
    return {
        i: [row.text for row in rows if row.lang == lang]
        for i, lang in enumerate(languages)
    }


def _calibrate_on_corpus(
    identifier: LanguageIdentifier, texts: DataFrame, false_rejection_rate: float
) -> LanguageIdentifier:
    """Calibrate ``usual`` and ``limit`` on all distinct ``texts``, shuffling only their metrics."""

    def quantile(value: Column, fraction: float) -> Column:
        return F.percentile(F.round(value, _DECIMALS), fraction)

    best_fit_udf = arrays.batched_udf(
        identifier.best_fits,
        "language long, entropy double, reliability double",
        _BLOCK_BYTES,
    )
    metrics = texts.select("draw", best_fit_udf("text").alias("fit")).select(
        "draw", "fit.*"
    )
    fits = checkpoint(metrics.distinct(), "language-fits")
    medians = dict(
        fits.groupBy("language").agg(quantile(F.col("entropy"), 0.5)).collect()
    )
    max_median = max(medians.values(), default=0.0)
    baselines = [
        medians.get(lang_id, max_median) for lang_id in range(len(identifier.languages))
    ]
    raw_excess = F.col("entropy") - F.lit(baselines)[F.col("language")]
    (tail,) = fits.agg(
        quantile(raw_excess * F.col("reliability"), 1 - false_rejection_rate)
    ).first()
    return replace(
        identifier, usual=np.array(baselines), limit=_LIMIT_MARGIN * (tail or 0.0)
    )


def _calibrate_on_excerpts(
    identifier: LanguageIdentifier,
    holdout: Mapping[int, Sequence[str]],
    false_rejection_rate: float,
) -> LanguageIdentifier:
    """Fit ``sharpness`` on the held-out texts and their short excerpts, which are error-prone.

    Also raise the rejection threshold as far as these examples require, since a small corpus
    underrepresents the tail of the distribution.
    """
    full_texts = [
        (lang_id, text) for lang_id, texts in holdout.items() for text in texts
    ]
    examples = full_texts + [
        (lang_id, text[:size])
        for size in _EXCERPT_CHARS
        for lang_id, text in full_texts
    ]
    labels = np.array([lang_id for lang_id, _ in examples])
    entropies, lengths = identifier.cross_entropies(
        pa.array([text for _, text in examples])
    )
    label_indices = np.arange(len(examples)), labels

    def log_loss(sharpness: float) -> float:
        # The probability floor keeps a few mislabelled texts from flattening every score.
        return -np.log(
            _posteriors(entropies, lengths, sharpness)[label_indices] + 1e-3
        ).sum()

    tail = np.quantile(
        np.abs(identifier.excess(entropies, lengths)), 1 - false_rejection_rate
    )
    limit = max(identifier.limit, _LIMIT_MARGIN * tail)
    return replace(
        identifier, sharpness=min(_SHARPNESS_GRID, key=log_loss), limit=limit
    )
