"""Item enrichment from a catalog that may change while a job runs."""

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, unix_seconds

from tillstream import schemas
from tillstream.operators.lookup import join_lookup
from tillstream.sources.files import Location
from tillstream.sources.tables import empty_dataframe

# Defaults for items missing from the catalog.
DEFAULT_DESCRIPTION = "some_description"
DEFAULT_DISCOUNT = Decimal("10.00")

_VERSION_PARTITION_PREFIX = "valid_from="


def with_item_details(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``description`` and ``discount`` by looking up ``item_id``, using defaults for missing values."""
    return join_lookup(df, catalog, "item_id").select(
        *df.columns,
        coalesce("description", lit(DEFAULT_DESCRIPTION)).alias("description"),
        coalesce("discount", lit(DEFAULT_DISCOUNT)).alias("discount"),
    )


def publish_edition(items: DataFrame, catalog: str, valid_from: int) -> None:
    """Write a full snapshot as a new version under ``catalog``, effective from ``valid_from`` (epoch seconds)."""
    if (
        Location(
            items.sparkSession, f"{catalog}/{_VERSION_PARTITION_PREFIX}{valid_from}"
        ).create_once(items.write.parquet)
        is None
    ):
        raise FileExistsError(
            f"{catalog} already has an edition that is valid from {valid_from}"
        )


def with_item_details_as_of(df: DataFrame, catalog: str, time_col: str) -> DataFrame:
    """Like ``with_item_details``, but reload the catalog and use the version effective at each row's ``time_col``.

    ``catalog`` is a directory of versioned snapshots; only those overlapping the input's time range are read. The
    catalog is empty before its first version. A path without versions is read as a static Parquet table that
    applies to all timestamps.
    """
    spark = df.sparkSession
    epoch_seconds = unix_seconds(time_col)
    reader = spark.read.schema(schemas.ITEM_CATALOG)
    names = Location(spark, catalog).names()
    version_starts = sorted(
        int(name.removeprefix(_VERSION_PARTITION_PREFIX))
        for name in names
        if name.startswith(_VERSION_PARTITION_PREFIX)
    )
    if not version_starts:
        return with_item_details(df, reader.parquet(catalog))

    min_ts, max_ts = df.agg(F.min(epoch_seconds), F.max(epoch_seconds)).first()
    enriched_dfs = [
        with_item_details(
            df.where(epoch_seconds < version_starts[0]),
            empty_dataframe(spark, schemas.ITEM_CATALOG),
        )
    ]
    for start, end in zip(
        version_starts, [*version_starts[1:], 2**63 - 1], strict=True
    ):
        if min_ts is not None and start <= max_ts and min_ts < end:
            snapshot = reader.parquet(f"{catalog}/{_VERSION_PARTITION_PREFIX}{start}")
            enriched_dfs.append(
                with_item_details(
                    df.where((epoch_seconds >= start) & (epoch_seconds < end)), snapshot
                )
            )
    return reduce(DataFrame.union, enriched_dfs)
