"""Item recommendations using matrix factorization of purchase history."""

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from tillstream.jobs.sales.reports import filter_purchases
from tillstream.operators.inner_products import top_k_items
from tillstream.operators.ordered import OrderedRows, running_count
from tillstream.plans.lineage import Iterations, materialize
from tillstream.plans.sizing import get_shuffle_partitions
from tillstream.sources.tables import empty_dataframe

_RECOMMENDATIONS_SCHEMA = "user_id string, rec_rank int, item_id string, score double"
_PAIRS_PER_BLOCK = 250_000


def recommend_items(
    sales: DataFrame,
    top: int = 10,
    rank: int = 64,
    confidence: float = 40.0,
    regularization: float = 7.0,
) -> DataFrame:
    """Recommend the ``top`` items each buyer hasn't purchased, or all such items if there are fewer.

    Fits ALS over all user-item pairs (Hu et al., "Collaborative Filtering for Implicit Feedback Datasets", 2008).
    Users and items each get ``rank`` latent factors, and ``confidence`` weights purchases relative to unobserved pairs.
    """
    spark = sales.sparkSession
    with Iterations() as checkpoints:
        pairs = (
            filter_purchases(sales)
            .where(col("item_id").isNotNull())
            .select("user_id", "item_id")
            .distinct()
        )
        pairs, metrics = checkpoints.save(pairs, pairs=count("*"))
        if not metrics["pairs"]:
            return empty_dataframe(spark, _RECOMMENDATIONS_SCHEMA)
        user_index, item_index = (
            checkpoints.keep(_build_id_index(pairs, name)) for name in ("user", "item")
        )
        interactions = checkpoints.keep(
            pairs.join(user_index, "user_id")
            .join(item_index, "item_id")
            .select("user", "item")
        )
        als = ALS(
            implicitPrefs=True,
            rank=rank,
            alpha=confidence,
            regParam=regularization,
            seed=0,
        )
        als.setNumBlocks(
            min(get_shuffle_partitions(spark), 1 + metrics["pairs"] // _PAIRS_PER_BLOCK)
        )
        model = als.fit(interactions.withColumn("rating", lit(1.0)))

        top_items = top_k_items(
            model.userFactors, model.itemFactors, interactions, top
        ).withColumnRenamed("rank", "rec_rank")
        recommendations = top_items.join(user_index, "user").join(item_index, "item")
        return materialize(
            recommendations.select(
                "user_id", "rec_rank", "item_id", col("score").cast("double")
            )
        )


def _build_id_index(pairs: DataFrame, name: str) -> DataFrame:
    """Map each ``<name>_id`` to an integer index ``<name>`` for MLlib, along with its pair ``count``."""
    ids = pairs.groupBy(f"{name}_id").count().withColumn("all", lit(True))
    return (
        OrderedRows.of(ids, ["all"], [f"{name}_id"])
        .with_columns(**{name: running_count()})
        .rows.drop("all")
    )
