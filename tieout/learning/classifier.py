"""Binary classifier over feature tokens such as ``balance:lost`` or ``portfolio=102``."""

from __future__ import annotations

import logging
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if

from tieout.sources.readers import create_literal_table
from tieout.sources.stored import StoredTable
from tieout.sources.workspace import checkpoint_eagerly

logger = logging.getLogger(__name__)

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

_NUM_FEATURES = 1 << 15
_MAX_ITERATIONS = 40
# Gradient summation order is nondeterministic, so round scores to keep them stable across runs.
_SCORE_DIGITS = 5
_METRICS_SCHEMA = (
    "model_path string, n_train long, n_test long, roc_auc double, brier_score double"
)


def train_and_score(examples: DataFrame, output_dir: str) -> DataFrame:
    """Fit on the training split and return all rows with ``score`` in place of ``tokens``.

    ``examples`` must have ``tokens``, a boolean ``label`` and a ``split``. The score is the
    positive-class probability. The model is saved under ``output_dir``, and its path and test
    metrics are appended to the ``output_dir/quality`` table.
    """
    spark = examples.sparkSession
    examples = checkpoint_eagerly(examples)
    train_df = examples.filter(col("split") == TRAIN)
    n_train = train_df.count()
    model = fit(train_df, n_train)
    model_path = f"{output_dir}/model-{uuid.uuid4().hex}"
    model.save(model_path)

    scored_df = score(model, examples)
    metrics = (
        model_path,
        n_train,
        *_evaluate_predictions(scored_df.filter(col("split") == TEST)),
    )
    StoredTable(spark, f"{output_dir}/quality").append(
        create_literal_table(spark, [metrics], _METRICS_SCHEMA)
    )
    logger.info("%s: %s train rows, %s test rows, ROC AUC %s, Brier score %s", *metrics)
    return scored_df


def fit(train_df: DataFrame, n_train: int) -> PipelineModel:
    """Fit logistic regression with a standard normal prior (L2) to shrink rare-token weights."""
    # Add one featureless row per class so the fit is defined for tiny or single-class datasets.
    prior_df = train_df.sparkSession.range(2, numPartitions=1).select(
        array().cast("array<string>"), col("id").cast("double")
    )
    stages = [
        HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=_NUM_FEATURES,
            binary=True,
        ),
        LogisticRegression(
            labelCol="outcome",
            family="binomial",
            regParam=1 / (n_train + 2),
            standardization=False,
            maxIter=_MAX_ITERATIONS,
        ),
    ]
    labelled_df = train_df.select(
        "tokens", col("label").cast("double").alias("outcome")
    )
    return Pipeline(stages=stages).fit(labelled_df.union(prior_df))


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return ``examples`` with the predicted probability as ``score``, dropping ``tokens``."""
    probability = F.round(vector_to_array(col("probability"))[1], _SCORE_DIGITS)
    return (
        model.transform(examples)
        .select(*examples.columns, probability.alias("score"))
        .drop("tokens")
    )


def _evaluate_predictions(test_df: DataFrame) -> tuple[int, float | None, float | None]:
    """Return the test row count, ROC AUC (``None`` unless both classes occur) and Brier score."""
    predictions = test_df.select("score", col("label").cast("double").alias("label"))
    n_test, n_positive, brier_score = predictions.agg(
        count("*"), count_if(col("label") == 1), avg((col("score") - col("label")) ** 2)
    ).first()
    if not 0 < n_positive < n_test:
        return n_test, None, brier_score
    roc_auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(
        predictions
    )
    return n_test, roc_auc, brier_score
