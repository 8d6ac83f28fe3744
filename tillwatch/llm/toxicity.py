"""Toxicity scoring with a factorization machine over hashed terms.

In addition to per-term weights, the model learns pairwise interactions, such as an insult
co-occurring with the name of a group. Terms are lowercased words and their prefixes, which
approximate stems. Feature values are based on term density, so a single occurrence has little
effect in a long text.

A row's score depends only on its own full text: null text is treated as empty, duplicate rows get
the same score, and all other columns are ignored.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, explode

from tillwatch.functions.basic import ColumnOrName
from tillwatch.llm.arrays import (
    hash_spans,
    make_list_array,
    offsets_to_segment_ids,
    make_struct_array,
)
from tillwatch.llm.corpus import sample_labelled_documents
from tillwatch.llm.factorization import (
    OptimizerSettings,
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
)
from tillwatch.llm.texts import CASE_FOLD_TABLE, Spans, TextBlock, map_texts
from tillwatch.sources import scratch

MAX_TRAINING_ROWS = 30_000

# The vocabulary combines the terms most associated with the label and the most frequent terms,
# which may matter in interactions even if they are not predictive on their own.
NUM_DISCRIMINATIVE_TERMS = 1000
NUM_FREQUENT_TERMS = 200

_STEM_LENGTH = 5

# Feature values grow linearly with term density (count / words) up to about here, then saturate.
_SATURATION_DENSITY = 0.02


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine and its vocabulary, with one term hash per feature column."""

    terms: np.ndarray
    machine: FactorizationMachine


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    settings: OptimizerSettings = OptimizerSettings(),
) -> ToxicityModel:
    """Train a model to predict ``labels.toxic`` on at most ``max_rows`` labelled documents.

    Term counting and selection run in Spark; only the sparse feature vectors are collected.
    With no labelled documents, the model scores every text 0.5.
    """
    labelled_df = sample_labelled_documents(docs, labels, "toxic", max_rows)
    with scratch.scope():
        sample_df = scratch.materialize(labelled_df)
        vocabulary = _select_terms(sample_df)

        def vectorize_block(block: TextBlock) -> pa.Array:
            features = _vectorize_texts(block, vocabulary)
            return make_list_array(
                make_struct_array(column=features.columns, value=features.values),
                features.offsets,
            )

        features_col = map_texts(
            "text", vectorize_block, "array<struct<column: int, value: float>>"
        )
        table = (
            sample_df.select("doc_id", "label", features_col.alias("row"))
            .toArrow()
            .sort_by("doc_id")
        )
    feature_array = table["row"].combine_chunks()
    columns, values = (field.to_numpy() for field in feature_array.flatten().flatten())
    features = SparseRows(columns, values, feature_array.offsets.to_numpy())
    machine = fit_factorization_machine(
        features, table["label"].to_numpy(), len(vocabulary), settings
    )
    return ToxicityModel(vocabulary, machine)


def toxicity_score(text: ColumnOrName, model: ToxicityModel) -> Column:
    """Return the probability that the text is toxic."""

    def score_block(block: TextBlock) -> pa.Array:
        return pa.array(
            model.machine.probabilities(_vectorize_texts(block, model.terms))
        )

    return map_texts(text, score_block, "double")


def _hash_terms(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each term's text index and 32-bit hash, and each text's word count."""
    code_points, text_offsets = block.code_points()
    letters = CASE_FOLD_TABLE.take(code_points)
    words = Spans.of_runs(letters > 0, text_offsets)
    text_ids = offsets_to_segment_ids(words.offsets)
    has_stem = words.lengths > _STEM_LENGTH
    starts = np.concatenate([words.starts, words.starts[has_stem]])
    ends = np.concatenate([words.ends, words.starts[has_stem] + _STEM_LENGTH])
    hashes = hash_spans(
        letters.view(np.uint8), starts * letters.itemsize, ends * letters.itemsize
    )
    terms = (hashes >> 32).view(np.int64)
    return np.concatenate([text_ids, text_ids[has_stem]]), terms, np.diff(words.offsets)


def _count_terms(
    text_ids: np.ndarray, terms: np.ndarray, text_count: int
) -> SparseRows:
    keys, counts = np.unique(text_ids << 32 | terms, return_counts=True)
    offsets = np.searchsorted(keys, np.arange(text_count + 1) << 32)
    return SparseRows(keys & 0xFFFFFFFF, counts, offsets)


def _vectorize_texts(block: TextBlock, vocabulary: np.ndarray) -> SparseRows:
    """Encode each text as a sparse vector over the vocabulary, with values from 0 to 1."""
    text_ids, terms, word_counts = _hash_terms(block)
    columns = pc.index_in(terms, pa.array(vocabulary)).fill_null(-1).to_numpy()
    counts = _count_terms(text_ids[columns >= 0], columns[columns >= 0], len(block))
    density = counts.values / word_counts[offsets_to_segment_ids(counts.offsets)]
    values = np.tanh(density / _SATURATION_DENSITY).astype(np.float32)
    return SparseRows(counts.columns.astype(np.int32), values, counts.offsets)


def _select_terms(sample_df: DataFrame) -> np.ndarray:
    def extract_distinct_terms(block: TextBlock) -> pa.Array:
        counts = _count_terms(*_hash_terms(block)[:2], len(block))
        return make_list_array(counts.columns, counts.offsets)

    toxic_rate = sample_df.agg(avg("label")).first()[0] or 0.0
    counts = scratch.materialize(
        sample_df.withColumn(
            "terms", map_texts("text", extract_distinct_terms, "array<long>")
        )
        .select("label", explode("terms").alias("term"))
        .groupBy("term")
        .agg(count("*").alias("texts"), F.sum("label").alias("toxic"))
        .filter("texts > 1")
    )
    chi_square = (col("toxic") - toxic_rate * col("texts")) ** 2 / col("texts")
    discriminative_df = counts.orderBy(chi_square.desc(), "term").limit(
        NUM_DISCRIMINATIVE_TERMS
    )
    frequent_df = counts.orderBy(desc("texts"), "term").limit(NUM_FREQUENT_TERMS)
    return np.unique(discriminative_df.union(frequent_df).toArrow()["term"].to_numpy())
