"""Span-level language identification.

A word is a run of letters in one script, and its candidates are the languages that use that
script. Each word is scored with the candidates' character n-gram frequencies. Viterbi decoding
then finds the best label sequence for the text, with a penalty for each language switch.

Predictions depend only on a row's full text, so duplicate rows get the same result and other
columns are ignored. Ties go to the language that sorts first.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exists, make_valid_utf8

from tillwatch.functions.basic import ColumnOrName
from tillwatch.llm.arrays import (
    changes,
    make_list_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    make_struct_array,
    segment_sums,
)
from tillwatch.llm.lanes import run_state_machine
from tillwatch.llm.texts import (
    BLOCK_BYTES,
    CASE_FOLD_TABLE,
    Spans,
    TextBlock,
    iter_blocks,
    map_texts,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Inclusive code point ranges for each script. All other letters share one fallback script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02FF), (0x1E00, 0x1EFF), (0xA720, 0xA7FF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

# A language is a candidate for any script that makes up at least this fraction of its letters.
_MIN_SCRIPT_SHARE = 0.01

_BUCKET_BITS = 16
_NUM_BUCKETS = 2**_BUCKET_BITS
_NUM_SCRIPTS = len(SCRIPT_RANGES) + 2
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Scores are fixed-point integers, so results do not depend on summation order.
_LOG_PROB_SCALE = 100
_EXCLUDED_SCORE = -(2**29)

_RESULT_SCHEMA = "lang string, score double, spans array<struct<start: long, end: long, lang: string>>"


def _build_script_table() -> np.ndarray:
    scripts = np.ones(len(CASE_FOLD_TABLE), np.uint8)
    for script_id, script_ranges in enumerate(SCRIPT_RANGES.values(), start=2):
        for first, last in script_ranges:
            scripts[first : last + 1] = script_id
    return scripts * np.strings.isalpha(CASE_FOLD_TABLE.view("U1"))


# Lookup table from code point to script ID. Non-letters map to 0.
_SCRIPT_BY_CODE_POINT = _build_script_table()


@dataclass(frozen=True)
class LanguageModel:
    """Per-language scaled log-probabilities of hashed n-grams (``points``) and script usage."""

    languages: list[str]
    points: np.ndarray
    uses_script: np.ndarray


def train_language_model(
    docs: DataFrame, max_languages: int = MAX_LANGUAGES
) -> LanguageModel:
    """Train a model from n-gram and script counts in the ``text`` of documents with a ``lang``.

    Each task emits one table of counts per language, and the model has a fixed size per language.
    Raises ``ValueError`` if there are more than ``max_languages`` languages.
    """
    labelled_df = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"),
        make_valid_utf8(col("text").cast("string")).alias("text"),
    )
    if labelled_df.select("lang").distinct().count() > max_languages:
        raise ValueError(f"the documents have more than {max_languages} languages")
    totals = (
        labelled_df.mapInArrow(_count_features, "lang string, feature long, count long")
        .groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages, language_ids = np.unique(totals["lang"].to_numpy(), return_inverse=True)
    counts = np.zeros((len(languages), _NUM_BUCKETS + _NUM_SCRIPTS))
    counts[language_ids, totals["feature"].to_numpy()] = totals["count"].to_numpy()
    ngram_freqs, script_freqs = (
        part / part.sum(1, keepdims=True) for part in np.hsplit(counts, [_NUM_BUCKETS])
    )
    # Each letter contributes three n-grams. Unseen n-grams get the same score in every language.
    log_probs = np.log(ngram_freqs + 0.02 / _NUM_BUCKETS) / 3
    ngram_scores = np.round(log_probs * _LOG_PROB_SCALE).astype(np.int16)
    return LanguageModel(
        list(languages), ngram_scores, script_freqs >= _MIN_SCRIPT_SHARE
    )


def identify_language(
    text: ColumnOrName, model: LanguageModel, switch_penalty: float = 12.0
) -> Column:
    """Return a struct of the primary ``lang``, its ``score`` and labelled ``spans`` in code points.

    The primary language is the one with the most letters. Its score is its fraction of the letters
    times its probability on those letters; letters in scripts it does not use lower the score.
    Null texts and texts without letters return ``und`` with score 0, as do all texts if the model
    has no languages. ``switch_penalty`` is in nats.
    """
    penalty = round(switch_penalty * _LOG_PROB_SCALE)
    block_bytes = BLOCK_BYTES // max(1, len(model.languages) // 8)
    return map_texts(
        text,
        partial(_identify_block_languages, model=model, penalty=penalty),
        _RESULT_SCHEMA,
        block_bytes,
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Keep rows whose ``text`` has an identified language scoring at least ``min_score``.

    All columns are preserved. If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    predictions = array(identify_language("text", model))
    return docs.filter(
        exists(
            predictions,
            lambda pred: (pred["lang"] != UNDETERMINED) & (pred["score"] >= min_score),
        )
    )


def viterbi_decode(scores: np.ndarray, offsets: np.ndarray, penalty: int) -> np.ndarray:
    """Return the row labels that maximise each sequence's total score minus switch penalties."""
    # No switch penalty applies at the first word of a text, so texts are decoded independently.
    penalties = np.where(changes(offsets_to_segment_ids(offsets)), 0, penalty).astype(
        np.int32
    )[:, np.newaxis]

    def forward_step(path_scores: np.ndarray, words: np.ndarray) -> np.ndarray:
        totals = np.maximum(path_scores, -words[:, :1]) + words[:, 1:]
        return totals - totals.max(axis=1, keepdims=True)

    def backtrack_step(labels: np.ndarray, backpointers: np.ndarray) -> np.ndarray:
        return backpointers[np.arange(len(labels)), labels]

    labels = np.arange(scores.shape[1], dtype=np.int32)
    path_scores = run_state_machine(
        forward_step, np.zeros_like(labels), np.hstack([penalties, scores])
    )
    keeps_label = path_scores > -np.roll(penalties, -1)
    backpointers = np.where(
        keeps_label, labels, path_scores.argmax(axis=1, keepdims=True).astype(np.int32)
    )
    return run_state_machine(backtrack_step, np.int32(0), backpointers[::-1])[::-1]


@dataclass(frozen=True)
class _Letters:
    """Positions, script IDs and 1-, 2- and 3-gram hash buckets for the letters in a block."""

    positions: np.ndarray
    scripts: np.ndarray
    grams: list[np.ndarray]
    text_offsets: np.ndarray

    @classmethod
    def of(cls, block: TextBlock) -> "_Letters":
        code_points, text_offsets = block.code_points()
        scripts = _SCRIPT_BY_CODE_POINT.take(code_points)
        casefolded = CASE_FOLD_TABLE.take(code_points)
        positions = np.flatnonzero(scripts)
        hashes, ngram_buckets = np.uint32(0), []
        for shift in (0, -1, 1):
            hashes = (
                (hashes ^ hashes >> 15) + casefolded[positions + shift]
            ) * _HASH_MULTIPLIER
            ngram_buckets.append((hashes >> 32 - _BUCKET_BITS).astype(np.intp))
        return cls(positions, scripts[positions], ngram_buckets, text_offsets)

    def words(self) -> tuple[Spans, np.ndarray]:
        """Return the word spans and the script ID of each word."""
        gaps_before = self.positions - np.arange(len(self.positions))
        first_letters = np.flatnonzero(changes(gaps_before, self.scripts))
        starts = self.positions[first_letters]
        ends = starts + np.diff(first_letters, append=len(self.positions))
        return (
            Spans(starts, ends, np.searchsorted(starts, self.text_offsets)),
            self.scripts[first_letters],
        )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_NUM_BUCKETS + _NUM_SCRIPTS, np.int64))
    for batch in batches:
        encoded_langs = batch["lang"].dictionary_encode()
        for code, language in enumerate(encoded_langs.dictionary.to_pylist()):
            for _, block in iter_blocks(
                batch["text"].filter(encoded_langs.indices.to_numpy() == code)
            ):
                letters = _Letters.of(block)
                for buckets in letters.grams:
                    counts[language][:_NUM_BUCKETS] += np.bincount(
                        buckets, minlength=_NUM_BUCKETS
                    )
                counts[language][_NUM_BUCKETS:] += np.bincount(
                    letters.scripts, minlength=_NUM_SCRIPTS
                )
    for language, totals in counts.items():
        feature_ids = np.flatnonzero(totals)
        columns = [
            pa.repeat(language, len(feature_ids)),
            feature_ids,
            totals[feature_ids],
        ]
        yield pa.record_batch(columns, ["lang", "feature", "count"])


def _identify_block_languages(
    block: TextBlock, model: LanguageModel, penalty: int
) -> pa.Array:
    if not model.languages:
        ngram_scores = np.zeros((1, _NUM_BUCKETS), np.int16)
        scripts = np.zeros((1, _NUM_SCRIPTS), bool)
        model = LanguageModel([UNDETERMINED], ngram_scores, scripts)
    letters = _Letters.of(block)
    words, scripts = letters.words()
    candidate_mask = model.uses_script[:, scripts]
    scores = _score_words(letters, words, model.points, candidate_mask)
    labels = viterbi_decode(scores.T, words.offsets, penalty)

    text_ids = offsets_to_segment_ids(words.offsets)
    valid_label_mask = (
        labels == np.arange(len(scores))[:, np.newaxis]
    ) & candidate_mask
    letter_counts = segment_sums(valid_label_mask * words.lengths, words.offsets)
    primary_labels = letter_counts.argmax(axis=0)
    letter_fraction = letter_counts.max(axis=0) / np.maximum(
        segment_sums(words.lengths, words.offsets), 1
    )
    log_likelihoods = (
        segment_sums(scores * (labels == primary_labels[text_ids]), words.offsets)
        / _LOG_PROB_SCALE
    )
    likelihood_ratios = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
    probability = likelihood_ratios[
        primary_labels, np.arange(len(block))
    ] / likelihood_ratios.sum(axis=0)

    language_names = pa.array([*model.languages, UNDETERMINED])
    first_words = np.flatnonzero(changes(labels, text_ids))
    last_words = np.append(first_words, len(labels))[1:] - 1
    text_starts = letters.text_offsets[text_ids[first_words]]
    spans = make_struct_array(
        start=words.starts[first_words] - text_starts,
        end=words.ends[last_words] - text_starts,
        lang=language_names.take(labels[first_words]),
    )
    return make_struct_array(
        lang=language_names.take(
            np.where(
                np.diff(words.offsets) > 0, primary_labels, len(language_names) - 1
            )
        ),
        score=letter_fraction * probability,
        spans=make_list_array(spans, np.searchsorted(first_words, words.offsets)),
    )


def _score_words(
    letters: _Letters,
    words: Spans,
    ngram_scores: np.ndarray,
    candidate_mask: np.ndarray,
) -> np.ndarray:
    """Return scores by language and word, relative to the best candidate (0 if there is none)."""
    letter_offsets = sizes_to_offsets(words.lengths)
    totals = np.array(
        [
            segment_sums(sum(map(row.take, letters.grams)), letter_offsets)
            for row in ngram_scores
        ]
    )
    totals = np.where(candidate_mask, totals, np.iinfo(np.int64).min // 2)
    return np.maximum(totals - totals.max(axis=0), _EXCLUDED_SCORE).astype(np.int32)
