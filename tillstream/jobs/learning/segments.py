"""User segmentation by page-view, cart, purchase and payment activity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_min, count, lit, log1p, struct

from tillstream.jobs.users.activity import union_activity
from tillstream.plans.lineage import materialize

_COUNT_COLUMNS = ("view_rows", "cart_rows", "txn_rows", "payment_rows")
# K-means converges once no centroid moves further than this in log space, about a 1% change in a count.
_TOLERANCE = 0.01
_MAX_ITERATIONS = 10_000


def segment_users(
    views: DataFrame,
    carts: DataFrame,
    sales: DataFrame,
    payments: DataFrame,
    segments: int = 6,
) -> DataFrame:
    """Cluster users with k-means on their log-scaled row counts. Segment 0 is the least active."""
    # Only page views can have duplicate rows with the same seq.
    tables = (views.select("user_id", "seq").distinct(), carts, sales, payments)
    activity = union_activity(
        *[
            df.select("user_id", lit(1).alias(name))
            for df, name in zip(tables, _COUNT_COLUMNS)
        ]
    )
    users = materialize(
        activity.groupBy("user_id").agg(
            *[count(name).alias(name) for name in _COUNT_COLUMNS]
        )
    )

    # Collapse users with identical counts into one weighted point, which greatly reduces the training set.
    features = [log1p(name) for name in _COUNT_COLUMNS]
    points = (
        users.groupBy(*_COUNT_COLUMNS)
        .count()
        .select(array_to_vector(array(*features)).alias("features"), "count")
    )
    if len(points.take(2)) < 2:
        return users.withColumn("segment", lit(0))
    kmeans = KMeans(
        k=segments, weightCol="count", tol=_TOLERANCE, maxIter=_MAX_ITERATIONS, seed=0
    )
    model = kmeans.fit(points)
    if model.summary.numIter >= _MAX_ITERATIONS:
        raise RuntimeError(
            f"the segments haven't settled after {_MAX_ITERATIONS} iterations"
        )
    centroids = sorted(
        (centroid.tolist() for centroid in model.clusterCenters()), key=sum
    )
    distances = [
        struct(
            sum((feature - value) ** 2 for feature, value in zip(features, centroid)),
            lit(index).alias("segment"),
        )
        for index, centroid in enumerate(centroids)
    ]
    return users.withColumn("segment", array_min(array(*distances))["segment"])
