"""Logistic regression helpers for binary classification."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import atan, col, lit, pi

from forecourt.sources.workspace import materialize


def fit_classifier(
    df: DataFrame, feature_columns: Sequence[str], label_column: str
) -> PipelineModel:
    """Fit a logistic regression that predicts the boolean ``label_column`` from non-null numeric features."""
    training = df.select(
        col(label_column).cast("double").alias("label"), *feature_columns
    )
    # Add one all-zero row per class so that the fit is defined when the training data is empty or has a single class.
    dummy_rows = df.sparkSession.range(2, numPartitions=1).select(
        "id", *[lit(0.0) for _ in feature_columns]
    )
    stages = [
        VectorAssembler(inputCols=list(feature_columns), outputCol="features"),
        LogisticRegression(regParam=0.001, probabilityCol="chances"),
    ]
    model = Pipeline(stages=stages).fit(materialize(training.union(dummy_rows)))
    # Drop the training summary: it references the session, which is no longer serializable once it has observed a query.
    model.stages[-1]._java_obj.setSummary(df.sparkSession._jvm.scala.Option.empty())
    return model


def with_probability(
    df: DataFrame, model: PipelineModel, output_column: str
) -> DataFrame:
    """Add the predicted probability of the positive class, rounded to remove floating-point noise."""
    return model.transform(df).select(
        *df.columns, F.round(vector_to_array("chances")[1], 6).alias(output_column)
    )


def squash_share(share: Column) -> Column:
    """Map a share into (-2, 2) with a strictly increasing arctangent transform that preserves 0 and 1."""
    return atan(share) * 4 / pi()
