"""Clustering customers by value with k-means."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans.silver_view import open_silver
from tillhouse.reports.customers import compute_rfm_metrics

VALUE_MEASURES = ("recency_days", "orders", "revenue")
NUM_VALUE_CLUSTERS = 5

_CUSTOMERS_PER_TASK = 500_000
_MIN_TASKS = 4


def cluster_customers(
    customers: DataFrame, num_clusters: int = NUM_VALUE_CLUSTERS
) -> DataFrame:
    """Add each customer's ``cluster``, numbered from 0 in ascending order of revenue.

    Features are log-transformed and scaled to unit variance. K-means initialization depends on partitioning,
    so rows are repartitioned and sorted using only the row count and customer ids, which makes the result
    reproducible on any Spark cluster.
    """
    row_count = customers.count()
    if not row_count:
        return customers.withColumn("cluster", F.lit(0))
    features = customers.withColumn(
        "logs", array_to_vector(F.array(*map(F.log1p, VALUE_MEASURES)))
    )
    num_partitions = _MIN_TASKS + row_count // _CUSTOMERS_PER_TASK
    partitioned = features.repartition(
        num_partitions, "customer_id"
    ).sortWithinPartitions("customer_id")
    stages = [
        StandardScaler(inputCol="logs", outputCol="features"),
        KMeans(k=num_clusters, seed=1, maxIter=100, tol=5e-3),
    ]
    model = Pipeline(stages=stages).fit(partitioned)

    revenues = [
        centroid[VALUE_MEASURES.index("revenue")]
        for centroid in model.stages[-1].clusterCenters()
    ]
    clusters_by_revenue = sorted(range(len(revenues)), key=revenues.__getitem__)
    cluster = F.array_position(F.lit(clusters_by_revenue), F.col("prediction")) - 1
    return model.transform(features).select(
        *customers.columns, cluster.cast("int").alias("cluster")
    )


def customer_value_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five clusters of similar recency, order count and revenue."""
    return cluster_customers(compute_rfm_metrics(open_silver(spark, data_dir)))
