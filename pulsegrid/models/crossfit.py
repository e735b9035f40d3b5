"""Cross-fitting: out-of-fold predictions with folds grouped by participant."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    get,
    lit,
    sqrt,
    stddev,
    when,
)

from pulsegrid.operators.clean import drop_missing
from pulsegrid.operators.ordering import add_rank
from pulsegrid.schema import PARTICIPANT
from pulsegrid.session import run_concurrently, materialize

FOLDS = 3

# A small L2 penalty keeps coefficients finite with separable classes or collinear features.
_RIDGE_PENALTY = 0.01


def add_fold(df: DataFrame, n_folds: int = FOLDS) -> DataFrame:
    """Add ``fold``, assigning participants round-robin in id order."""
    ranks = add_rank(df.select(PARTICIPANT).distinct(), [PARTICIPANT], "rank")
    fold = ((col("rank") - 1) % n_folds).cast("int")
    return df.join(ranks.select(PARTICIPANT, fold.alias("fold")), PARTICIPANT)


def cross_fit(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    output_col: str,
    untrained: float,
) -> DataFrame:
    """Add ``fold`` and an out-of-fold prediction of the label as ``output_col``.

    Boolean labels use logistic regression and get a probability; others use linear regression.
    Rows with a null label are scored but excluded from training. Features must not be null. If the
    other folds have no training examples, the prediction falls back to ``untrained``.
    """
    with_folds = add_fold(materialize(df, "examples"))
    is_classification = dict(df.dtypes)[label] == "boolean"
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    examples = (
        assembler.transform(drop_missing(with_folds, label))
        .select("fold", "features", col(label).cast("double").alias("label"))
        .persist()
    )
    try:
        label_ranges = (
            examples.groupBy("fold").agg(F.min("label"), F.max("label")).collect()
        )

        def fit_fold(fold: int) -> Column:
            label_bounds = {
                value
                for fold_id, *bounds in label_ranges
                if fold_id != fold
                for value in bounds
            }
            if len(label_bounds) < 2:
                return lit(min(label_bounds, default=untrained))
            return _fit(
                examples.where(col("fold") != fold), features, is_classification
            )

        predictions = run_concurrently(
            df.sparkSession, *(partial(fit_fold, fold) for fold in range(FOLDS))
        )
    finally:
        examples.unpersist()
    return with_folds.withColumn(output_col, get(array(*predictions), "fold"))


def _fit(
    train_df: DataFrame, features: Sequence[str], is_classification: bool
) -> Column:
    """Train a model and return its prediction as a column expression over the features."""
    if is_classification:
        model = LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4).fit(train_df)
    else:
        model = LinearRegression(regParam=_RIDGE_PENALTY, solver="normal").fit(train_df)
    terms = (
        col(name) * float(weight) for name, weight in zip(features, model.coefficients)
    )
    score = sum(terms, lit(model.intercept))
    return 1 / (1 + exp(-score)) if is_classification else score


def classification_quality(
    scored: DataFrame, label: str, probability: Column
) -> DataFrame:
    """Return one row with ROC AUC, Brier score, accuracy, sensitivity and specificity.

    The last three use a decision threshold of 0.5.
    """
    predictions = scored.select(
        col(label).cast("double").alias("label"),
        probability.cast("double").alias("score"),
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(predictions)
    is_positive = col("label") == 1
    is_correct = ((col("score") >= 0.5) == is_positive).cast("int")
    return predictions.agg(
        count("*").alias("n_rows"),
        when(F.min("label") < F.max("label"), auc).alias("auc"),
        avg(F.pow(col("score") - col("label"), 2)).alias("brier"),
        avg(is_correct).alias("accuracy"),
        avg(when(is_positive, is_correct)).alias("sensitivity"),
        avg(when(~is_positive, is_correct)).alias("specificity"),
    )


def regression_quality(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """Return one row with RMSE, MAE and the label's standard deviation over labelled rows."""
    error = col(prediction) - col(label)
    return scored.agg(
        count(label).alias("n_rows"),
        sqrt(avg(error * error)).alias("rmse"),
        avg(F.abs(error)).alias("mae"),
        stddev(label).alias("label_sd"),
    )
