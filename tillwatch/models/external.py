"""Scoring with a user-supplied model, such as a scikit-learn or XGBoost classifier."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf, struct

from tillwatch import layouts
from tillwatch.functions.basic import zero_if_null
from tillwatch.models.trees import with_decision
from tillwatch.workers import register_pickle_by_value

# The model is serialized to every executor. Larger models should load their weights lazily.
MAX_MODEL_BYTES = 512 * 2**20

register_pickle_by_value(__name__)


class Classifier(Protocol):
    """A picklable model that predicts class probabilities."""

    def predict_proba(self, features: pd.DataFrame) -> np.ndarray:
        """Return the non-fraud and fraud probabilities for each input row."""


@dataclass(frozen=True)
class ExternalModel:
    """A classifier with its ordered feature names and decision threshold."""

    classifier: Classifier
    feature_names: Sequence[str]
    threshold: float = 0.5

    def score(
        self, df: DataFrame, keep: Sequence[str] = ("transaction_id",)
    ) -> DataFrame:
        """Return the ``keep`` columns with the fraud probability, prediction and threshold.

        Rows are scored in batches, with nulls replaced by 0. A missing feature raises
        ``SchemaError`` immediately; invalid probabilities fail the task.
        """
        classifier = self.classifier
        feature_names = self.feature_names
        layouts.require_numeric_columns(df, feature_names, "the external model")
        if (size := len(cloudpickle.dumps(classifier))) > MAX_MODEL_BYTES:
            raise ValueError(
                f"the model pickles to {size} bytes, over {MAX_MODEL_BYTES}"
            )

        @pandas_udf("double")
        def external_probability(features: pd.DataFrame) -> pd.Series:
            return _predict_validated_probabilities(classifier, features)

        features = struct(*(zero_if_null(name).alias(name) for name in feature_names))
        scored_df = df.select(
            *keep, external_probability(features).alias("fraud_probability")
        )
        return with_decision(scored_df, self.threshold)


@dataclass(frozen=True)
class Scorecard:
    """A logistic classifier with manually set weights on the log-odds scale."""

    base_log_odds: float
    weights: Mapping[str, float]

    def predict_proba(self, features: pd.DataFrame) -> np.ndarray:
        """Return the non-fraud and fraud probabilities for each input row."""
        weighted_sum = features[list(self.weights)].to_numpy(float) @ list(
            self.weights.values()
        )
        fraud_probability = 1 / (1 + np.exp(-self.base_log_odds - weighted_sum))
        return np.column_stack([1 - fraud_probability, fraud_probability])


def build_baseline_model() -> ExternalModel:
    """Build an uncalibrated scorecard over the risk flags, for use before labels are available."""
    weights = {
        "is_night_txn": 0.75,
        "is_rapid_txn": 1.0,
        "is_high_amount": 0.75,
        "is_very_high_amount": 0.75,
        "exceeds_monthly_limit": 0.5,
        "is_unusual_spending": 1.0,
        "risk_score": 0.2,
    }
    return ExternalModel(Scorecard(-5.0, weights), tuple(weights), threshold=0.2)


def _predict_validated_probabilities(
    classifier: Classifier, features: pd.DataFrame
) -> pd.Series:
    probabilities = np.asarray(classifier.predict_proba(features), dtype=float)
    if probabilities.shape != (len(features), 2):
        raise ValueError(
            f"the model gave shape {probabilities.shape} for {len(features)} rows"
        )
    if not ((probabilities >= 0) & (probabilities <= 1)).all():
        raise ValueError("the model gave values that are not probabilities")
    return pd.Series(probabilities[:, 1])
