"""Language identification with span-level labels for mixed-language text.

A word's script determines its candidate languages. Candidates are scored with naive Bayes over the word's character
n-grams, and Viterbi decoding assigns a language to each word, with a penalty for every language switch. The model
has a fixed size per language, and documents are not shuffled.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.quoting import column
from faultline.limits import MODEL_BYTES
from faultline.llm.arrays import (
    sizes_to_offsets,
    expand_ranges,
    lists_by_row,
    run_start_mask,
    struct_array,
)
from faultline.llm.texts import (
    SLICE_BYTES,
    WHITESPACE_TRANSLATION,
    map_text_slices,
    split_words,
    text_slices,
)

UNDETERMINED = "und"
DOCS_PER_LANGUAGE = 5_000
SWITCH_PENALTY = 10.0
MIN_SCORE = 0.3

# The Unicode blocks of each script, as inclusive ranges of code points.
SCRIPT_RANGES = {
    "Latin": [
        (0x41, 0x2FF),
        (0x1D00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F), (0xA640, 0xA69F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF), (0xFB1D, 0xFB4F)],
    "Arabic": [
        (0x600, 0x6FF),
        (0x750, 0x77F),
        (0x8A0, 0x8FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Gurmukhi": [(0xA00, 0xA7F)],
    "Gujarati": [(0xA80, 0xAFF)],
    "Oriya": [(0xB00, 0xB7F)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Kannada": [(0xC80, 0xCFF)],
    "Malayalam": [(0xD00, 0xD7F)],
    "Sinhala": [(0xD80, 0xDFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Lao": [(0xE80, 0xEFF)],
    "Tibetan": [(0xF00, 0xFFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Han": [(0x3005, 0x3007), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
}
# Script ids follow these two reserved ids, in the order above. A word takes the highest script id among its letters.
_NO_LETTER, _OTHER_SCRIPT = 0, 1
_N_SCRIPTS = len(SCRIPT_RANGES) + 2

_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 17
_N_FEATURES = 1 << _FEATURE_BITS
# A language is a candidate for a script if at least this fraction of its training words use that script.
_MIN_SCRIPT_SHARE = 0.02
# Interpolation weight for smoothing each language's n-gram frequencies toward the mean over all languages.
_SMOOTHING = 0.01
# Lower bound on a candidate's n-gram score, so that a single outlier word cannot outweigh the switch penalty.
_MIN_WORD_SCORE = -8.0
_NON_CANDIDATE_SCORE = -1000.0
_STRIDE, _STRIDES_TO_AGREE = 256, 4


class LanguageModel(NamedTuple):
    """Model parameters learned by `fit_language_model`.

    Attributes:
        languages: Language labels, in sorted order.
        log_priors: Log of each language's fraction of the labelled documents.
        weights: Log ratio of n-gram frequency to the mean over all languages, indexed by (language, hashed n-gram).
        candidates: Whether a language is written in a script, indexed by (script, language).
    """

    languages: tuple[str, ...]
    log_priors: np.ndarray
    weights: np.ndarray
    candidates: np.ndarray


def fit_language_model(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    docs_per_language: int = DOCS_PER_LANGUAGE,
) -> LanguageModel:
    """Fit a model on the full text of rows with non-null text and language. The model is empty if there are none.

    Languages with more than ``docs_per_language`` rows are downsampled to about that many by hashing id and text.
    Priors are computed before sampling. Raises ``ValueError`` if the model would exceed ``spark.faultline.modelBytes``.
    """
    spark = docs.sparkSession
    labelled = docs.select(
        column(lang_col).cast("string").alias("lang"),
        column(text_col).cast("string").alias("text"),
        F.xxhash64(column(id_col), column(text_col)).alias("draw"),
    ).dropna()
    max_languages = MODEL_BYTES.of(spark) // (4 * _N_FEATURES)
    doc_counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(max_languages + 1)
        .toArrow()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"A model of more than {max_languages} languages needs a larger {MODEL_BYTES.setting}"
        )

    language_lookup = doc_counts.append_column(
        "language", pa.array(range(len(doc_counts)), pa.int32())
    )
    totals = (
        labelled.join(F.broadcast(spark.createDataFrame(language_lookup)), "lang")
        .filter(F.pmod("draw", "count") < docs_per_language)
        .select("language", "text")
        .mapInArrow(_count_features, "language int, feature int, n double")
        .groupBy("language", "feature")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    feature_counts = np.zeros(
        (len(doc_counts), _N_FEATURES + _N_SCRIPTS), dtype=np.float32
    )
    feature_counts[totals["language"].to_numpy(), totals["feature"].to_numpy()] = (
        totals["n"].to_numpy()
    )
    return _build_model(
        tuple(doc_counts["lang"].to_pylist()),
        doc_counts["count"].to_numpy(),
        feature_counts,
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    switch_penalty: float = SWITCH_PENALTY,
) -> DataFrame:
    """Label each full text independently. Returns ``doc_id``, ``lang_pred``, ``score`` and ``spans``.

    Each span has a ``lang`` and a character range ``[start, end)``. ``lang_pred`` is the language assigned to the most
    words, with ties broken by sort order. ``score`` is its fraction of the words times its posterior over those words.
    Words in an unknown script are labelled from their neighbours or the priors, and lower the score.

    Null texts and texts without letters are labelled ``und`` with score 0 and no spans, as are all texts if the model
    is empty. Ids may be null or non-unique, and other columns are ignored. Empty input produces empty output.
    """
    prediction = _language_label_column(docs, model, text_col, switch_penalty)
    return docs.select(
        column(id_col).alias("doc_id"), prediction.alias("labelled")
    ).select("doc_id", "labelled.*")


def filter_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    wanted: Iterable[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows that `identify_languages` labels with a ``wanted`` language and a score of at least ``min_score``.

    All columns are preserved. ``wanted`` defaults to every language in the model, which drops only texts that have no
    letters, use an unknown script or are too mixed to classify. An empty model cannot distinguish languages; by
    default it drops only texts without letters.
    """
    if wanted is None and not model.languages:
        return docs.filter(column(text_col).cast("string").rlike(r"\p{L}"))
    prediction = _language_label_column(docs, model, text_col, SWITCH_PENALTY)
    is_wanted = F.col("labelled.lang_pred").isin(
        list(model.languages if wanted is None else wanted)
    )
    rows = docs.select(F.struct("*").alias("row"), prediction.alias("labelled"))
    return rows.filter(is_wanted & (F.col("labelled.score") >= min_score)).select(
        "row.*"
    )


def viterbi(
    scores: np.ndarray,
    word_counts: np.ndarray,
    log_priors: np.ndarray,
    switch_penalty: float,
    stride: int = _STRIDE,
) -> np.ndarray:
    """Decode the best language for each word, given a (word, language) score matrix and each text's word count.

    Decoding starts in parallel from every ``stride``-th word. The stride does not affect results.
    """
    positions = expand_ranges(np.zeros_like(word_counts), word_counts)
    gaps = _path_score_gaps(scores, positions, log_priors, switch_penalty, stride)
    path = gaps.argmax(axis=1)
    within_penalty = gaps >= -switch_penalty
    # An unambiguous word's label does not depend on later words, so backtrack from all such words in parallel.
    is_ambiguous = (np.count_nonzero(within_penalty, axis=1) > 1) & (
        np.roll(positions, -1) > 0
    )
    active = np.flatnonzero(is_ambiguous & ~np.roll(is_ambiguous, -1))
    while len(active):
        self_transitions = active[within_penalty[active, path[active + 1]]]
        path[self_transitions] = path[self_transitions + 1]
        active = active[is_ambiguous[active - 1]] - 1
    return path


def _path_score_gaps(
    scores: np.ndarray,
    positions: np.ndarray,
    log_priors: np.ndarray,
    switch_penalty: float,
    stride: int,
) -> np.ndarray:
    """Return the best path score for each (word, language), relative to the best score at that word.

    The switch penalty quickly makes a forward pass independent of its initial state. Passes therefore start at every
    stride, and each corrects the next until they converge (Maleki, Musuvathi and Mytkowicz, 2014). If they have not
    converged after a few strides, only the earliest continues to the end of the text, which keeps the work linear.
    """
    gaps = np.full_like(scores, np.nan)
    has_next = np.roll(positions, -1) > 0
    active = np.flatnonzero(positions % stride == 0)
    prev_scores = log_priors.astype(scores.dtype)
    steps_left = _STRIDES_TO_AGREE * stride
    while len(active):
        new_gaps = np.asfortranarray(scores.take(active, axis=0) + prev_scores)
        new_gaps -= new_gaps.max(axis=1, keepdims=True)
        if steps_left:
            pending = np.asfortranarray(new_gaps != gaps.take(active, axis=0)).any(
                axis=1
            )
            steps_left = steps_left - 1
        else:
            pending = run_start_mask(active - positions[active])
        gaps[active] = new_gaps
        continuing = np.flatnonzero(pending & has_next[active])
        active = active[continuing] + 1
        prev_scores = np.maximum(new_gaps, -switch_penalty).take(continuing, axis=0)
    return gaps


def _language_label_column(
    docs: DataFrame, model: LanguageModel, text_col: str, switch_penalty: float
) -> Column:
    result_type = "struct<lang_pred: string, score: double, spans: array<struct<lang: string, start: long, end: long>>>"
    if not model.languages:
        return F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.array()).cast(result_type)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))
    # Each task holds one score per word and language in memory, so use smaller slices for more languages.
    slice_bytes = SLICE_BYTES * 8 // max(len(model.languages), 8)

    def predict(texts: list[bytes]) -> pa.Array:
        return _label_slice(
            texts, LanguageModel(*broadcast_model.value), switch_penalty
        )

    return map_text_slices(predict, result_type, column(text_col), slice_bytes)


def _label_slice(
    texts: list[bytes], model: LanguageModel, switch_penalty: float
) -> pa.Array:
    words = split_words(texts, WHITESPACE_TRANSLATION)
    n_texts = len(texts)
    n_languages = len(model.languages)
    word_features = _extract_word_features(words.vocabulary)
    word_indices = np.flatnonzero(word_features.scripts[words.codes] != _NO_LETTER)
    codes = words.codes[word_indices]
    text_ids = words.text_of(word_indices)
    word_counts = np.bincount(text_ids, minlength=n_texts)
    scores = _word_scores(word_features, model).take(codes, axis=0)
    path = viterbi(scores, word_counts, model.log_priors, switch_penalty)

    votes = np.bincount(text_ids * n_languages + path, minlength=n_texts * n_languages)
    best = votes.reshape(n_texts, n_languages).argmax(axis=1)
    is_match = (path == best[text_ids]) & model.candidates.any(axis=1)[
        word_features.scripts
    ][codes]
    logits = (
        np.column_stack(
            [np.bincount(text_ids, score * is_match, n_texts) for score in scores.T]
        )
        + model.log_priors
    )
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    posterior = odds[np.arange(n_texts), best] / odds.sum(axis=1)
    coverage = np.bincount(text_ids, is_match, n_texts) / np.maximum(word_counts, 1)

    labels = pa.array([*model.languages, UNDETERMINED])
    is_start = run_start_mask(text_ids, path)
    start, end = words.char_spans(
        word_indices[is_start], word_indices[np.roll(is_start, -1)]
    )
    spans = lists_by_row(
        text_ids[is_start],
        struct_array(lang=labels.take(path[is_start]), start=start, end=end),
        n_texts,
    )
    return struct_array(
        lang_pred=labels.take(np.where(word_counts, best, n_languages)),
        score=coverage * posterior,
        spans=spans,
    )


class _WordFeatures(NamedTuple):
    """Per-word features: word ``i`` has ``scripts[i]`` and n-grams ``features[:, bounds[i]:bounds[i + 1]]``.

    A feature id of 0 means no n-gram.
    """

    scripts: np.ndarray
    features: np.ndarray
    bounds: np.ndarray


def _extract_word_features(vocabulary: pa.Array) -> _WordFeatures:
    """Hash the character n-grams of each word's letter runs, lowercased and padded with a space on both sides."""
    text = (
        b" ".join([*vocabulary.to_numpy(zero_copy_only=False), b""])
        .decode(errors="replace")
        .lower()
    )
    code_points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    bounds = np.concatenate([[0], np.flatnonzero(code_points == ord(" ")) + 1])
    script_lookup, is_letter_or_mark = _character_tables(code_points)
    is_letter = is_letter_or_mark[code_points]
    letters = np.where(is_letter, code_points, np.uint32(ord(" ")))

    features = np.empty((_MAX_NGRAM_LENGTH, len(code_points)), dtype=np.int32)
    hashes = np.zeros_like(letters)
    is_valid_ngram = is_letter
    prev_is_letter = np.roll(is_letter, 1)
    for length in range(1, _MAX_NGRAM_LENGTH + 1):
        hashes = (np.roll(hashes, 1) + letters) * np.uint32(0x9E3779B1)
        features[length - 1] = (hashes >> (32 - _FEATURE_BITS)) * is_valid_ngram
        is_valid_ngram = (
            is_letter | prev_is_letter
            if length == 1
            else np.roll(is_valid_ngram, 1) & prev_is_letter
        )
    return _WordFeatures(
        np.maximum.reduceat(script_lookup[code_points], bounds[:-1]), features, bounds
    )


def _character_tables(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables for the given code points: each letter's script id, and a letter-or-mark flag."""
    counts = np.bincount(code_points, minlength=1)
    script_lookup = np.full(len(counts), _OTHER_SCRIPT, dtype=np.uint8)
    categories = np.full(len(counts), "C")
    for script, ranges in enumerate(SCRIPT_RANGES.values(), start=_OTHER_SCRIPT + 1):
        for first, last in ranges:
            script_lookup[first : last + 1] = script
    for code_point in np.flatnonzero(counts).tolist():
        categories[code_point] = unicodedata.category(chr(code_point))[0]
    script_lookup[categories != "L"] = _NO_LETTER
    return script_lookup, np.isin(categories, ["L", "M"])


def _word_scores(word_features: _WordFeatures, model: LanguageModel) -> np.ndarray:
    """Return (word, language) scores relative to each word's best candidate, or 0 for words with no candidates."""
    scores = np.empty(
        (len(word_features.scripts), len(model.languages)), dtype=np.float32
    )
    for language, weights in enumerate(model.weights):
        char_scores = sum(weights.take(ngrams) for ngrams in word_features.features)
        # N-grams of different lengths cover the same letters, so average their scores to avoid overcounting.
        scores[:, language] = (
            np.add.reduceat(char_scores, word_features.bounds[:-1]) / _MAX_NGRAM_LENGTH
        )
    candidates = model.candidates[word_features.scripts]
    scores -= scores.max(axis=1, keepdims=True, where=candidates, initial=-np.inf)
    masked_scores = np.where(
        candidates, np.maximum(scores, _MIN_WORD_SCORE), _NON_CANDIDATE_SCORE
    )
    return masked_scores * candidates.any(axis=1, keepdims=True)


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each language's n-grams and words per script. Script feature ids are offset by ``_N_FEATURES``."""
    for batch in batches:
        for language in pc.unique(batch["language"]):
            counts = np.zeros(_N_FEATURES + _N_SCRIPTS)
            for texts in text_slices(
                [batch["text"].filter(pc.equal(batch["language"], language))]
            ):
                words = split_words(texts, WHITESPACE_TRANSLATION)
                word_features = _extract_word_features(words.vocabulary)
                word_freqs = np.bincount(words.codes)
                char_weights = np.repeat(word_freqs, np.diff(word_features.bounds))
                for ngrams in word_features.features:
                    counts[:_N_FEATURES] += np.bincount(
                        ngrams, char_weights, _N_FEATURES
                    )
                counts[_N_FEATURES:] += np.bincount(
                    word_features.scripts, word_freqs, _N_SCRIPTS
                )
            counts[[0, _N_FEATURES + _NO_LETTER]] = 0
            ids = np.flatnonzero(counts).astype(np.int32)
            yield pa.record_batch(
                {
                    "language": pa.repeat(language, len(ids)),
                    "feature": ids,
                    "n": counts[ids],
                }
            )


def _build_model(
    languages: tuple[str, ...], n_docs: np.ndarray, counts: np.ndarray
) -> LanguageModel:
    ngrams, scripts = (
        part / part.sum(axis=1, keepdims=True).clip(min=1)
        for part in np.hsplit(counts, [_N_FEATURES])
    )
    mean = ngrams.sum(axis=0) / max(len(languages), 1)
    ratio = np.divide(ngrams, mean, out=np.ones_like(ngrams), where=mean > 0)
    weights = np.log((1 - _SMOOTHING) * ratio + _SMOOTHING)
    return LanguageModel(
        languages,
        np.log(n_docs / max(n_docs.sum(), 1)),
        weights,
        scripts.T >= _MIN_SCRIPT_SHARE,
    )
