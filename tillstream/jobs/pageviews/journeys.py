"""User journey analysis: sessionization, page transitions, PageRank, and purchase attribution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tillstream.functions.time import MINUTE, plus_seconds
from tillstream.jobs.pageviews.cleaning import VIEW_FIELDS, clean_views
from tillstream.operators.asof import join_as_of
from tillstream.operators.graph import pagerank
from tillstream.operators.lookup import join_skewed
from tillstream.operators.ordered import OrderedRows, previous_row, running_sum
from tillstream.plans.lineage import materialize

VISIT_GAP_SECONDS = 30 * MINUTE

_VIEWING_ORDER = ("event_time", "page_view_id")


def page_visits(views: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Sessionize each user's clean views into visits, which end after more than ``gap_seconds`` of inactivity."""
    starts_visit = (~_continues_visit(gap_seconds)).cast("int")
    sessionized = (
        _with_previous_view(views).with_columns(visit_no=running_sum(starts_visit)).rows
    )
    sort_key = struct(*_VIEWING_ORDER)
    return sessionized.groupBy("user_id", "visit_no").agg(
        F.min("event_time").alias("start_time"),
        F.max("event_time").alias("end_time"),
        count("*").alias("view_count"),
        min_by("url", sort_key).alias("entry_url"),
        max_by("url", sort_key).alias("exit_url"),
    )


def page_transitions(
    views: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS
) -> DataFrame:
    """Count page-to-page transitions within visits and compute the transition probabilities."""
    transitions = materialize(
        _build_page_transitions(views, gap_seconds)
        .where(col("from_url").isNotNull())
        .groupBy("from_url", "to_url")
        .agg(
            count("*").alias("move_count"),
            count_distinct("user_id").alias("user_count"),
        )
    )
    # Use a join rather than a window because from_url can be skewed: the home page may lead to nearly every page.
    outgoing_totals = transitions.groupBy("from_url").agg(
        F.sum("move_count").alias("leaving")
    )
    probability = (col("move_count") / col("leaving")).alias("probability")
    return join_skewed(transitions, outgoing_totals, ["from_url"]).select(
        *transitions.columns, probability
    )


def page_importance(
    views: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS, damping: float = 0.85
) -> DataFrame:
    """Score pages with PageRank over the page transition graph, weighted by transition count."""
    edges = materialize(
        _build_page_transitions(views, gap_seconds)
        .groupBy(col("from_url").alias("src"), col("to_url").alias("dst"))
        .agg(count("*").alias("weight"))
    )
    nodes = edges.select(col("dst").alias("node")).distinct()
    scores = pagerank(nodes, edges.where(col("src").isNotNull()), damping)
    return scores.withColumnRenamed("node", "url")


def attribute_purchases(
    views: DataFrame, sales: DataFrame, within_seconds: int = 30 * MINUTE
) -> DataFrame:
    """Attribute each sale with a positive amount to the buyer's last clean view in the prior ``within_seconds``."""
    purchases = sales.where(col("amount") > 0).withColumns(
        {"event_time": col("arrival_ts"), "page_view_id": col("seq")}
    )
    cleaned_views = clean_views(views).select(*VIEW_FIELDS)
    joined = join_as_of(
        purchases,
        cleaned_views,
        "user_id",
        "event_time",
        "page_view_id",
        facts_guide=views,
    )
    attributed_view = when(
        col("match.event_time") >= plus_seconds("arrival_ts", -within_seconds),
        col("match"),
    )
    return joined.select(
        "seq",
        "user_id",
        "item_id",
        "amount",
        attributed_view["page_view_id"].alias("page_view_id"),
        attributed_view["url"].alias("url"),
        attributed_view["event_time"].alias("view_time"),
    )


def _with_previous_view(views: DataFrame) -> OrderedRows:
    by_user = OrderedRows.of(
        clean_views(views).select(*VIEW_FIELDS),
        ["user_id"],
        _VIEWING_ORDER,
        guide=views,
    )
    return by_user.with_columns(previous=previous_row("event_time", "url"))


def _continues_visit(gap_seconds: int) -> Column:
    return coalesce(
        col("event_time") <= plus_seconds("previous.event_time", gap_seconds),
        lit(False),
    )


def _build_page_transitions(views: DataFrame, gap_seconds: int) -> DataFrame:
    """Pair each clean view's URL (``to_url``) with the previous one (``from_url``, null at the start of a visit)."""
    from_url = when(_continues_visit(gap_seconds), col("previous.url")).alias(
        "from_url"
    )
    return _with_previous_view(views).rows.select(
        "user_id", from_url, col("url").alias("to_url")
    )
