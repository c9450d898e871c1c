"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    count,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillhouse.functions.measures import sum_money
from tillhouse.functions.values import parse_day
from tillhouse.operators.columns import filter_not_null, with_non_null_column
from tillhouse.plans.orders import deduplicate_by_id
from tillhouse.session import cached
from tillhouse.sources.shop import Shop
from tillhouse.storage.scratch import materialize

_RFM_COLUMNS = ("order_ct", "amount", "recency_days")
_KMEANS_RUNS = 2


def buyer_segments(
    spark: SparkSession, data_dir: str, num_segments: int = 5
) -> DataFrame:
    """Cluster buyers with k-means on log-transformed, standardized RFM features.

    Segments are numbered from 0 in ascending order of centroid spending.
    """
    orders = filter_not_null(Shop.open(spark, data_dir).order_info.read(), "user_id")
    dated_orders = with_non_null_column(orders, "dt", parse_day(F.col("create_time")))
    buyers = materialize(
        deduplicate_by_id(dated_orders, "order_id")
        .groupBy("user_id")
        .agg(
            count("*").alias("order_ct"),
            sum_money(greatest("total_amount", lit(0))).alias("amount"),
            F.max("dt").alias("last_dt"),
        )
    )
    latest_date = buyers.agg(F.max("last_dt")).first()[0]
    buyers = buyers.withColumn(
        "recency_days", datediff(lit(latest_date), "last_dt")
    ).drop("last_dt")
    if latest_date is None:
        return buyers.withColumn("segment", lit(0))

    buyer_features = _with_features(buyers)
    with cached(buyer_features.select("features")) as features:
        # k-means can converge to a poor local optimum, so keep the best of several seeds.
        kmeans = KMeans(k=num_segments, maxIter=50, tol=0.01)
        models = [
            kmeans.fit(features, {kmeans.seed: seed}) for seed in range(_KMEANS_RUNS)
        ]
        model = min(models, key=lambda candidate: candidate.summary.trainingCost)
    spending = [
        centroid[_RFM_COLUMNS.index("amount")] for centroid in model.clusterCenters()
    ]
    clusters_by_spending = sorted(range(len(spending)), key=spending.__getitem__)
    segment = array_position(lit(clusters_by_spending), F.col("prediction")) - 1
    return model.transform(buyer_features).select(
        *buyers.columns, segment.cast("int").alias("segment")
    )


def _with_features(buyers: DataFrame) -> DataFrame:
    log_cols = [log1p(name) for name in _RFM_COLUMNS]
    moments = buyers.agg(
        *(struct(avg(col), stddev_pop(col)) for col in log_cols)
    ).first()
    standardized = [
        (col - mean) / stddev if stddev > 1e-12 else lit(0.0)
        for col, (mean, stddev) in zip(log_cols, moments, strict=True)
    ]
    return buyers.withColumn("features", array_to_vector(array(*standardized)))
