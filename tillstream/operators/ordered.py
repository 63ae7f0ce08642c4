"""Skew-aware window functions that distribute each hot key's ordered rows across tasks.

A regular window sends all rows of a key to one task. ``OrderedRows`` first samples the input for keys with more than
half an average task's rows, and range-partitions each into *buckets* by sort order. Windows then run per bucket. The
carry-over from earlier buckets (their count, sum, maximum or last value) is aggregated from the same shuffle and
joined back as one row per bucket. All other keys have a single bucket, so without hot keys this is a regular window.
Sampling only affects load balancing: any bucket boundaries give the same, exact result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    greatest,
    inline,
    last,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from tillstream.plans.barriers import with_columns_no_pushdown
from tillstream.plans.sizing import estimate_size_bytes, get_shuffle_partitions
from tillstream.runtime import configure

# Session setting for the minimum rows per bucket. Below this size, splitting costs more than it saves.
MIN_BUCKET_ROWS_CONF = "spark.tillstream.minPartRows"
_DEFAULT_MIN_BUCKET_ROWS = 50_000
_HOT_KEY_PARTITION_FRACTION = 0.5
_BUCKETS_PER_PARTITION = 8
_SAMPLES_PER_BUCKET = 32
_BUCKET = "_part"
_IS_HOT = "_is_hot"


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate of ``value`` over a key's rows up to the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    # Merges the aggregate within the current bucket with the carry-over from earlier buckets; either may be null.
    combine: Callable[[Column, Column], Column]
    include_current: bool = True
    backward: bool = False

    def over(
        self,
        value: Column,
        keys: Sequence[str],
        order_by: Sequence[str],
        include_current: bool,
    ) -> Column:
        """Return the aggregate as a window expression."""
        window = Window.partitionBy(*keys).orderBy(
            *[desc(name) if self.backward else name for name in order_by]
        )
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
        )

    def total(self, order_by: Sequence[str]) -> Column:
        """Return the aggregate of an entire bucket, whose rows need not be sorted."""
        if self.aggregate is not _last_non_null:
            return self.aggregate(self.value)
        sort_key = when(self.value.isNotNull(), struct(*order_by))
        return (min_by if self.backward else max_by)(self.value, sort_key)


def running_sum(
    value: Column, include_current: bool = True, start: int = 0
) -> RunningAggregate:
    """Return the running sum, offset by ``start``. Decimals stay exact up to a scale of six."""

    def add(bucket_sum: Column, carry_over: Column) -> Column:
        return coalesce(bucket_sum, lit(0)) + coalesce(carry_over + start, lit(start))

    return RunningAggregate(value, F.sum, add, include_current)


def running_count() -> RunningAggregate:
    """Return the 1-based row number within each key."""
    return running_sum(lit(1))


def running_max(value: Column, include_current: bool = True) -> RunningAggregate:
    """Return the running maximum."""
    return RunningAggregate(value, F.max, greatest, include_current)


def running_min(value: Column) -> RunningAggregate:
    """Return the running minimum."""
    return RunningAggregate(value, F.min, least)


def nearest_non_null(value: Column, backward: bool = False) -> RunningAggregate:
    """Return the nearest non-null value at or before the current row, or at or after it if ``backward``."""
    return RunningAggregate(value, _last_non_null, coalesce, backward=backward)


def previous_row(*columns: Column | str) -> RunningAggregate:
    """Return the previous row's columns as a struct (like ``lag``), or null for a key's first row."""
    return RunningAggregate(
        struct(*columns), _last_non_null, coalesce, include_current=False
    )


def next_row(*columns: Column | str) -> RunningAggregate:
    """Return the next row's columns as a struct (like ``lead``), or null for a key's last row."""
    return RunningAggregate(
        struct(*columns), _last_non_null, coalesce, include_current=False, backward=True
    )


@dataclass(frozen=True)
class OrderedRows:
    """Rows partitioned by ``keys`` and sorted by ``order``, ascending with nulls first.

    Successive ``with_columns`` calls reuse one shuffle, so the input is computed only once.
    """

    _rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    _is_shuffled: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        guide: DataFrame | None = None,
    ) -> "OrderedRows":
        """Detect and split hot keys. Ties in ``order_by`` share a bucket, so collapse heavily duplicated rows first.

        If ``df`` is expensive to compute, pass a cheaper DataFrame as ``guide`` to be sampled instead. It should
        have roughly the same keys and sort values, as the source table of ``df`` would.
        """
        boundaries = _compute_hot_key_boundaries(
            (df if guide is None else guide).select(*keys, *order_by), keys, order_by
        )
        return cls(
            (
                df
                if boundaries is None
                else _assign_buckets(df, keys, order_by, boundaries)
            ),
            keys,
            order_by,
        )

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with the columns added so far."""
        return self._rows.drop(_BUCKET, _IS_HOT)

    @property
    def is_split(self) -> bool:
        """Whether any hot key was split into buckets."""
        return _BUCKET in self._rows.columns

    def where(self, condition: Column) -> "OrderedRows":
        """Filter the rows. Subsequent running aggregates include only those that match."""
        return replace(self, _rows=self._rows.where(condition))

    def with_columns(self, **aggregates: RunningAggregate) -> "OrderedRows":
        """Add running aggregates as columns."""
        if self.is_split and not self._is_shuffled:
            return self._shuffled().with_columns(**aggregates)
        partition_cols = [*self.keys, _BUCKET, _IS_HOT] if self.is_split else self.keys
        df = self._rows
        if self.is_split:
            # Broadcasts one row per hot-key bucket: up to about 16 per shuffle partition, regardless of data size.
            df = df.join(
                broadcast(self._carried_into_parts(aggregates)), _BUCKET, "left"
            )
        columns = {}
        for name, agg in aggregates.items():
            bucket_value = agg.over(
                agg.value, partition_cols, self.order, agg.include_current
            )
            columns[name] = agg.combine(
                bucket_value, col("_carried")[name] if self.is_split else lit(None)
            )
        return replace(self, _rows=df.withColumns(columns).drop("_carried"))

    def _shuffled(self) -> "OrderedRows":
        """Repartition by key and bucket. Spark would otherwise reuse an existing partitioning on the key alone.

        The windows and bucket totals reuse the exchange only if both read the same rows and columns. The columns
        therefore pass through a generator, which blocks column pruning and pushdown of the hot-key filter.
        """
        partition_cols = [*self.keys, _BUCKET]
        payload = struct(
            *self._rows.drop(*partition_cols).columns,
            col(_BUCKET).isNotNull().alias(_IS_HOT),
        )
        df = self._rows.repartition(*partition_cols).select(
            *partition_cols, inline(array(payload))
        )
        return replace(
            self, _rows=df.select(*self._rows.columns, _IS_HOT), _is_shuffled=True
        )

    def _carried_into_parts(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        bucket_totals = (
            self._rows.where(_IS_HOT)
            .groupBy(*self.keys, _BUCKET)
            .agg(
                *[
                    agg.total(self.order).alias(f"_total_{name}")
                    for name, agg in aggregates.items()
                ]
            )
        )
        carry_over_cols = [
            agg.over(
                col(f"_total_{name}"), self.keys, [_BUCKET], include_current=False
            ).alias(name)
            for name, agg in aggregates.items()
        ]
        return bucket_totals.select(_BUCKET, struct(*carry_over_cols).alias("_carried"))


def _compute_hot_key_boundaries(
    guide: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> pa.Table | None:
    """Return one row per hot key with its sorted bucket boundaries, or None if no key is hot. Scans ``guide`` once."""
    spark = configure(guide.sparkSession)
    min_bucket_rows = int(
        spark.conf.get(MIN_BUCKET_ROWS_CONF, str(_DEFAULT_MIN_BUCKET_ROWS))
    )
    # Rows with distinct sort values take up bytes, so an input this small has no key worth splitting.
    if estimate_size_bytes(guide) < min_bucket_rows:
        return None
    samples_per_bucket = min(_SAMPLES_PER_BUCKET, min_bucket_rows)
    sample = guide.sample(samples_per_bucket / min_bucket_rows, seed=0).persist()
    try:
        sample_size = sample.count()
        if sample_size <= samples_per_bucket:
            return None
        # The partition count bounds the number of buckets, and so of boundaries, regardless of data size.
        num_partitions = get_shuffle_partitions(spark)
        num_buckets = min(
            sample_size / samples_per_bucket, _BUCKETS_PER_PARTITION * num_partitions
        )
        boundaries = (
            sample.sample(
                min(1.0, num_buckets * samples_per_bucket / sample_size), seed=1
            )
            .withColumn(
                "_rank", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
            )
            .where(col("_rank") % samples_per_bucket == 0)
            .groupBy(*[col(key).alias(f"_hot_{key}") for key in keys])
            .agg(sort_array(collect_list(struct(*order_by))).alias("_cuts"))
            .where(
                size("_cuts")
                >= int(_HOT_KEY_PARTITION_FRACTION * num_buckets / num_partitions)
            )
            .toArrow()
        )
        return boundaries if boundaries.num_rows else None
    finally:
        sample.unpersist()


def _assign_buckets(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], boundaries: pa.Table
) -> DataFrame:
    """Add each row's bucket ID by binary search over its key's boundaries. The ID is null for keys that aren't hot."""
    max_boundaries = max(len(key_boundaries) for key_boundaries in boundaries["_cuts"])
    bucket_offsets = [
        index * (max_boundaries + 1) for index in range(boundaries.num_rows)
    ]
    # Passing the boundaries as literal data keeps them stable when Spark recomputes a lost partition.
    hot_keys = df.sparkSession.createDataFrame(
        boundaries.append_column("_first_part", [bucket_offsets])
    )
    join_condition = [col(key).eqNullSafe(col(f"_hot_{key}")) for key in keys]
    search_df = df.join(broadcast(hot_keys), join_condition, "left").withColumn(
        "_passed", lit(0)
    )
    for bit in reversed(range(max_boundaries.bit_length())):
        probe_position = col("_passed") + 2**bit
        should_advance = get("_cuts", probe_position - 1) <= struct(*order_by)
        search_df = search_df.withColumn(
            "_passed", when(should_advance, probe_position).otherwise(col("_passed"))
        )
    # Each step references the previous one several times, so a pushed-down predicate would grow exponentially.
    bucket_col = {_BUCKET: col("_first_part") + col("_passed")}
    return with_columns_no_pushdown(search_df, bucket_col).select(*df.columns, _BUCKET)


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)
