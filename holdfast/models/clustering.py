"""K-means customer segmentation on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.numbers import finite_or_null
from holdfast.models.fitting import fitting_tasks
from holdfast.operators.preparation import scales
from holdfast.runtime import collect_small, materialize

_AXES = ("recency_z", "frequency_z", "money_z")
_RESTARTS = 10


def customer_segments(
    snapshot: DataFrame, num_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Return standardized RFM features and ``segment`` for one cutoff's customers. Segment 1 is the largest."""
    customers = _standardize(snapshot)
    feature_vector = array_to_vector(F.array(*_AXES))
    # Deduplicate identical feature vectors into weighted points so the initial centroids are distinct.
    points = materialize(
        customers.groupBy(*_AXES).agg(
            F.count("*").alias("size"), F.min("customer_id").alias("lowest_id")
        )
    )
    num_points = points.count()
    if num_points < 2:
        return customers.withColumn("segment", F.lit(1))
    points = points.coalesce(fitting_tasks(num_points)).withColumn(
        "features", feature_vector
    )
    k = min(num_segments, num_points)
    for restart in range(_RESTARTS):
        kmeans = KMeans(
            k=k,
            weightCol="size",
            seed=seed + restart,
            initSteps=2 + restart,
            maxIter=300,
            tol=1e-3,
        )
        model = kmeans.fit(points)
        clusters = (
            model.transform(points)
            .groupBy("prediction")
            .agg(-F.sum("size"), F.min("lowest_id"))
        )
        clusters_by_size = [
            row.prediction
            for row in sorted(collect_small(clusters), key=lambda row: row[1:])
        ]
        if len(clusters_by_size) == k:
            segment_ids = F.lit(
                [clusters_by_size.index(cluster) + 1 for cluster in range(k)]
            )
            predictions = model.transform(
                customers.withColumn("features", feature_vector)
            )
            return predictions.select(
                *customers.columns, F.get(segment_ids, "prediction").alias("segment")
            )
    raise RuntimeError(
        f"k-means left one of {k} segments empty in each of {_RESTARTS} starts"
    )


def _standardize(snapshot: DataFrame) -> DataFrame:
    rfm_columns = (
        F.col("recency_days_obs").cast("double"),
        F.log1p("invoice_count_obs"),
        F.log1p(F.greatest(finite_or_null("net_revenue_obs"), F.lit(0.0))),
    )
    rfm_df = snapshot.select("customer_id", *rfm_columns).toDF("customer_id", *_AXES)
    scaling_params = zip(_AXES, scales(rfm_df.select(*_AXES)))
    return rfm_df.withColumns(
        {
            name: (F.col(name) - center) / scale
            for name, (center, scale) in scaling_params
        }
    )
