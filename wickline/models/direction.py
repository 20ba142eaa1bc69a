"""Predict whether the next hourly close is higher, using one logistic regression for all pairs."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, every, lit, some

from wickline.models.examples import FEATURE_COLUMNS
from wickline.schema import CLOSE

LABEL = "went_up"


def with_direction_label(examples: DataFrame) -> DataFrame:
    """Add a boolean label that is true when the next close is strictly higher."""
    return examples.withColumn(LABEL, col("next_close") > col(CLOSE))


def fit(train_df: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression on labelled examples, or return None if either class is missing."""
    if not train_df.agg(some(LABEL) & ~every(LABEL)).first()[0]:
        return None
    assembler = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features")
    assembled = assembler.transform(train_df).withColumn(
        "label", col(LABEL).cast("double")
    )
    return PipelineModel(
        [assembler, LogisticRegression(maxIter=300, tol=1e-8).fit(assembled)]
    )


def score(df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``up_probability``, which is null if ``model`` is None."""
    if model is None:
        return df.withColumn("up_probability", lit(None).cast("double"))
    up_probability = vector_to_array(col("probability"))[1]
    return model.transform(df).select(
        *df.columns, up_probability.alias("up_probability")
    )
