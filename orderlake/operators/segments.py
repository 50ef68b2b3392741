"""Customer segments learned from recency, frequency and money.

Instead of fixed money thresholds, customers are grouped by k-means over
standardised features (recency in days, order rows, and the logarithm of
money, which is heavy-tailed). Training is Spark ML's distributed k-means
(k-means|| initialisation), so it scales with the number of customers.
Clusters are numbered by their mean money, 0 for the lowest, so labels are
stable across runs with the same seed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.analytics import customer_measures
from orderlake.sinks.staging import stored

FEATURES = ["recency_days", "frequency", "log_monetary"]


def rfm_features(rfm: DataFrame) -> DataFrame:
    """RFM rows with a log-money feature; rows lacking a feature are
    dropped from training but kept for assignment with zeros."""
    money = F.coalesce(F.col("monetary_value").cast("double"), F.lit(0.0))
    return rfm.withColumns(
        {
            "log_monetary": F.log1p(F.greatest(money, F.lit(0.0))),
            "recency_days": F.coalesce(F.col("recency_days"), F.lit(0)).cast("double"),
            "frequency": F.col("frequency").cast("double"),
        }
    )


def cluster_customers(rfm: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Assign each RFM row a cluster in ``0 .. k-1`` ordered by mean money."""
    feats = rfm_features(rfm)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="_raw_features", handleInvalid="keep"),
            StandardScaler(inputCol="_raw_features", outputCol="_features", withMean=True, withStd=True),
            KMeans(featuresCol="_features", predictionCol="_cluster", k=k, seed=seed, maxIter=max_iter),
        ]
    )
    # Training passes over the features several times; write the one row per
    # customer rather than re-aggregating it.
    feats = stored(feats)
    model = pipeline.fit(feats)
    assigned = model.transform(feats)
    # One row per cluster: a bounded side table (k rows).
    order = assigned.groupBy("_cluster").agg(F.avg("log_monetary").alias("_m"))
    order = order.withColumn("cluster", (F.row_number().over(Window.orderBy("_m", "_cluster")) - 1).cast("int"))
    return assigned.join(F.broadcast(order.select("_cluster", "cluster")), "_cluster").drop(
        "_cluster", "_raw_features", "_features", "log_monetary"
    )


def customer_value_clusters(
    fact: DataFrame, k: int = 4, as_of: _dt.date | None = None, seed: int = 7
) -> DataFrame:
    """Per customer: recency, frequency, money and a learned value cluster."""
    out = cluster_customers(customer_measures(fact, as_of), k=k, seed=seed)
    return out.select(
        "customer_id",
        F.col("recency_days").cast("int").alias("recency_days"),
        F.col("frequency").cast("bigint").alias("frequency"),
        "monetary_value",
        "cluster",
    )
