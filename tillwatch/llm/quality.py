"""Text quality scoring with an additive model over surface-level text statistics.

The features need no word lists, so they work for any language with space-delimited words. Scores
depend only on a row's full text: null is treated as empty, duplicate rows get the same score, and
other columns are ignored.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tillwatch.functions.basic import ColumnOrName
from tillwatch.llm.additive import AdditiveModel, BoostingSettings, fit_additive_model
from tillwatch.llm.arrays import (
    distinct,
    hash_spans,
    make_list_array,
    offsets_to_segment_ids,
    segment_sums,
)
from tillwatch.llm.corpus import sample_labelled_documents
from tillwatch.llm.texts import (
    NON_SPACE_MASK,
    TextBlock,
    build_byte_mask,
    hash_ngrams,
    map_texts,
)

MAX_TRAINING_ROWS = 50_000

_LETTER = build_byte_mask(rb"[A-Za-z\x80-\xFE]")
_SENTENCE_END = build_byte_mask(rb"[.!?\"]")
_IN_LINE = build_byte_mask(rb"[^\r\n]")

# Each feature is the fraction of a text's bytes that belong to the character class.
_BYTE_CLASS_FEATURES = {
    "letter_share": _LETTER,
    "capital_share": build_byte_mask(rb"[A-Z]"),
    "digit_share": build_byte_mask(rb"[0-9]"),
    "space_share": build_byte_mask(rb"\s"),
    "stop_share": build_byte_mask(rb"[.]"),
    "comma_share": build_byte_mask(rb"[,;:]"),
    "exclamation_share": build_byte_mask(rb"[!?]"),
    "symbol_share": build_byte_mask(rb"[^A-Za-z0-9\x80-\xFE\s.,;:!?]"),
}


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    settings: BoostingSettings = BoostingSettings(),
) -> AdditiveModel:
    """Train a model to predict ``labels.quality`` from at most ``max_rows`` labelled documents.

    Features are extracted on the executors, so the texts are never collected to the driver. With
    no labelled documents, the model scores every text 0.5.
    """

    def extract_features(block: TextBlock) -> pa.Array:
        features = _build_feature_matrix(block)
        return make_list_array(
            features.ravel(), np.arange(len(block) + 1) * features.shape[1]
        )

    sample = (
        sample_labelled_documents(docs, labels, "quality", max_rows)
        .select(
            "doc_id",
            "label",
            map_texts("text", extract_features, "array<double>").alias("row"),
        )
        .toArrow()
        .sort_by("doc_id")
    )
    values = sample["row"].combine_chunks().flatten().to_numpy()
    features = values.reshape(len(sample), -1 if len(sample) else 0)
    return fit_additive_model(features, sample["label"].to_numpy(), settings)


def quality_score(text: ColumnOrName, model: AdditiveModel) -> Column:
    """Return the predicted probability that the text is high quality."""
    return map_texts(
        text,
        lambda block: pa.array(model.probabilities(_build_feature_matrix(block))),
        "double",
    )


def compute_text_statistics(block: TextBlock) -> dict[str, np.ndarray]:
    """Return the features by name, in the model's feature index order."""
    lowercased = block.lowered()
    words = block.words(NON_SPACE_MASK)
    lines = block.words(_IN_LINE)
    word_hashes = hash_spans(lowercased, words.starts, words.ends)
    mean_word_length = _segment_means(words.lengths, words.offsets)
    byte_counts = np.bincount(
        offsets_to_segment_ids(block.offsets) << 8 | block.data, None, len(block) << 8
    )
    byte_counts = byte_counts.reshape(len(block), 256)
    return {
        "log_words": np.log1p(np.diff(words.offsets)),
        **{
            name: byte_counts[:, mask].sum(axis=1) / np.maximum(block.lengths, 1)
            for name, mask in _BYTE_CLASS_FEATURES.items()
        },
        "word_length": mean_word_length,
        "word_length_variance": _segment_means(words.lengths**2, words.offsets)
        - mean_word_length**2,
        "short_word_share": _segment_means(words.lengths <= 3, words.offsets),
        "lettered_word_share": _segment_means(
            _LETTER[block.data[words.starts]], words.offsets
        ),
        "log_line_length": np.log1p(_segment_means(lines.lengths, lines.offsets)),
        "short_line_share": _segment_means(lines.lengths < 30, lines.offsets),
        "lettered_line_share": _segment_means(
            _LETTER[block.data[lines.starts]], lines.offsets
        ),
        "ended_line_share": _segment_means(
            _SENTENCE_END[block.data[lines.ends - 1]], lines.offsets
        ),
        "repeated_word_share": _duplicate_fraction(word_hashes, words.offsets),
        "repeated_trigram_share": _duplicate_fraction(
            *hash_ngrams(word_hashes, words.offsets, 3)
        ),
        "repeated_line_share": _duplicate_fraction(
            hash_spans(lowercased, lines.starts, lines.ends), lines.offsets
        ),
    }


def _build_feature_matrix(block: TextBlock) -> np.ndarray:
    return np.column_stack(list(compute_text_statistics(block).values()))


def _segment_means(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return segment_sums(values, offsets) / np.maximum(np.diff(offsets), 1)


def _duplicate_fraction(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    counts = np.diff(offsets)
    distinct_counts = np.diff(distinct(hashes, offsets)[1])
    return (counts - distinct_counts) / np.maximum(counts, 1)
