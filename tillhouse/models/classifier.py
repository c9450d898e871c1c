"""Train, save and apply logistic regression models on categorical features."""

from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, lit

from tillhouse.session import cached

_NUM_HASH_FEATURES = 1 << 14

# L2 penalty as an equivalent number of examples, so its effect shrinks as the training set grows.
_REGULARIZATION_STRENGTH = 10.0


def traits(features: Mapping[str, Column]) -> Column:
    """Encode features as ``name=value`` tokens. Null is a category; unseen ones have no effect."""
    tokens = [
        concat_ws("=", lit(name), value.cast("string"))
        for name, value in features.items()
    ]
    return array(*tokens)


def train(examples: DataFrame, label_col: str, model_path: str) -> None:
    """Fit a model on ``traits`` and a boolean label, and save it to a path that must not exist.

    Identical examples are aggregated into one weighted row, so the optimizer iterates over
    distinct feature combinations rather than the full log.
    """
    weighted = examples.groupBy(
        "traits", col(label_col).cast("double").alias("label")
    ).count()
    # One featureless example of each class keeps the fit finite when a class never occurs.
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        array().cast("array<string>").alias("traits"),
        col("id").cast("double").alias("label"),
        lit(1).alias("count"),
    )
    with cached(weighted.unionByName(prior).hint("rebalance")) as training_df:
        example_ct = training_df.agg(F.sum("count")).first()[0]
        stages = [
            HashingTF(
                inputCol="traits", outputCol="features", numFeatures=_NUM_HASH_FEATURES
            ),
            LogisticRegression(
                weightCol="count",
                regParam=_REGULARIZATION_STRENGTH / example_ct,
                standardization=False,
                tol=1e-5,
            ),
        ]
        Pipeline(stages=stages).fit(training_df).save(model_path)


def score(rows: DataFrame, model_path: str) -> DataFrame:
    """Add the positive-class ``probability`` that the saved model predicts from ``traits``."""
    scored = PipelineModel.load(model_path).transform(rows)
    return scored.select(
        *rows.columns, vector_to_array("probability")[1].alias("probability")
    )
