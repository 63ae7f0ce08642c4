"""Tests for stored tables, Avro I/O and the shared work directory."""

import os
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import col, raise_error

from tests.support import create_df, settings, collect_sorted_tuples
from tillstream.jobs.pageviews.archive import (
    COUNTED_VIEW_AVRO_SCHEMA,
    VIEW_AVRO_SCHEMA,
    compact_runs,
)
from tillstream.plans.lineage import materialize, removing_intermediates
from tillstream.runtime import work_folder
from tillstream.sources.avro import read_avro, write_avro
from tillstream.sources.stored import AppendTable, KeyedTable, SnapshotTable

KEY_VALUE_SCHEMA = "key int, value string"
AVRO_COLUMNS = "page_view_id bigint, user_id string, url string, event_timestamp double, views_counter bigint"


def test_append_is_idempotent_per_label(spark, output):
    table = AppendTable(spark, output, KEY_VALUE_SCHEMA)
    assert collect_sorted_tuples(table.read()) == []
    for label, key in [("a", 1), ("a", 2), ("b", 3)]:
        table.append(create_df(spark, KEY_VALUE_SCHEMA, [(key, label)]), label)
    assert (
        collect_sorted_tuples(table.read())
        == collect_sorted_tuples(spark.read.parquet(output), "key", "batch")
        == [(1, "a"), (3, "b")]
    )


def test_append_rejects_missing_column(spark, output):
    with pytest.raises(ValueError, match="value"):
        AppendTable(spark, output, KEY_VALUE_SCHEMA).append(
            create_df(spark, "key int", [(1,)]), "a"
        )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_upserts_keep_the_last_write_across_compactions(spark, output, broadcast_limit):
    table = KeyedTable(spark, output, KEY_VALUE_SCHEMA, ["key"], compact_every=3)
    expected = {}
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        for step in range(8):
            previous_rows, changes = sorted(expected.items()), {
                0: str(step),
                1 + step % 3: None if step % 2 else "even",
            }
            table.upsert(
                create_df(spark, KEY_VALUE_SCHEMA, changes.items()), f"step-{step}"
            )
            table.upsert(
                create_df(spark, KEY_VALUE_SCHEMA, [(0, "retried")]), f"step-{step}"
            )
            expected |= changes
            matched_df = table.lookup(create_df(spark, "key int", [(0,), (0,), (9,)]))
            assert collect_sorted_tuples(
                matched_df.join(matched_df.select("key"), "key")
            ) == [(0, str(step))]
            assert collect_sorted_tuples(table.read()) == sorted(expected.items())
        assert collect_sorted_tuples(table.read(before="step-7")) == previous_rows
    assert len(os.listdir(output)) <= 4


def test_compaction_drops_rows_failing_the_retention_predicate(spark, output):
    table = KeyedTable(spark, output, KEY_VALUE_SCHEMA, ["key"], compact_every=2)
    for key in range(3):
        table.upsert(
            create_df(spark, KEY_VALUE_SCHEMA, [(key, "")]), keep=col("key") >= key - 1
        )
    assert collect_sorted_tuples(table.read(), "key") == [(1,), (2,)]


def count_scanned_rows(df):
    """Execute a query and return the total number of rows output by its Parquet scans."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaves.apply(i)
        for i in range(leaves.size())
        if "parquet" in leaves.apply(i).nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def test_small_lookups_and_upserts_avoid_full_table_scan_and_rewrite(spark, output):
    table = KeyedTable(spark, output, KEY_VALUE_SCHEMA, ["key"], compact_every=3)
    table.create(spark.range(1_000_000).selectExpr("id AS key", "string(id) AS value"))
    for key in range(7):
        table.upsert(
            create_df(spark, KEY_VALUE_SCHEMA, [(key, "changed"), (99, str(key))])
        )
    assert (
        sum("full" in name for name in os.listdir(output)) == 1
        and len(os.listdir(output)) <= 5
    )

    keys = [0, 6, 99, *range(1000, 999_000, 150_000)]
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = table.lookup(create_df(spark, "key bigint", zip([-1, *keys])))
        assert 0 < count_scanned_rows(matched_df) < 5_000
    assert collect_sorted_tuples(matched_df) == list(
        zip(keys, ["changed", "changed", "6", *map(str, keys[3:])])
    )
    assert (
        table.lookup(spark.range(4000).toDF("key")).count() == 4000
        and table.read().count() == 1_000_000
    )


def test_cleanup_removes_only_intermediates_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with removing_intermediates():
        files = materialize(spark.range(3)).inputFiles()
    assert outer_df.count() == 3 and not any(
        os.path.exists(file.removeprefix("file:")) for file in files
    )


def test_failed_write_preserves_previous_state(spark, output):
    table = KeyedTable(spark, output, KEY_VALUE_SCHEMA, ["key"])
    table.create(create_df(spark, KEY_VALUE_SCHEMA, [(1, "kept")]))
    with pytest.raises(PySparkException, match="halfway"):
        table.upsert(
            spark.range(9).select(
                col("id").alias("key"), raise_error("halfway").alias("value")
            ),
            "a",
        )
    assert collect_sorted_tuples(table.read()) == [(1, "kept")]


def test_replace_preserves_snapshots_from_other_runs(spark, output):
    SnapshotTable(spark, output, KEY_VALUE_SCHEMA).replace(
        create_df(spark, KEY_VALUE_SCHEMA, [(0, "earlier run")])
    )
    previous_snapshots = set(os.listdir(output))
    table = SnapshotTable(spark, output, KEY_VALUE_SCHEMA)
    for key in range(4):
        table.replace(create_df(spark, KEY_VALUE_SCHEMA, [(key, "this run")]))
    assert collect_sorted_tuples(table.read()) == [(3, "this run")]
    assert previous_snapshots < set(os.listdir(output)) and len(os.listdir(output)) == 3


def test_materialize_writes_to_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    files = materialize(session.range(3)).inputFiles()
    assert files and all(str(tmp_path) in file for file in files)


def test_work_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        work_folder(SimpleNamespace(conf={}, sparkContext=context), "rows")


def test_avro_round_trip(spark, output):
    rows = [(2**40, "1", " é" + "x" * 5000, 12345.0, 12)]
    write_avro(create_df(spark, AVRO_COLUMNS, rows), output, COUNTED_VIEW_AVRO_SCHEMA)
    assert (
        collect_sorted_tuples(read_avro(spark, [output], COUNTED_VIEW_AVRO_SCHEMA))
        == rows
    )


def test_avro_reader_schema_widens_types_drops_fields_and_applies_defaults(
    spark, output
):
    def make_record_schema(*fields):
        return {"type": "record", "name": "Sample", "fields": list(fields)}

    writer_schema = make_record_schema(
        {"name": "key", "type": "int"}, {"name": "value", "type": "string"}
    )
    reader_schema = make_record_schema(
        {"name": "key", "type": "double"},
        {"name": "added", "type": "long", "default": 7},
    )
    write_avro(
        create_df(spark, KEY_VALUE_SCHEMA, [(1, "dropped")]), output, writer_schema
    )
    assert collect_sorted_tuples(read_avro(spark, [output], reader_schema)) == [
        (1.0, 7)
    ]


def test_avro_rejects_null_field_and_missing_path(spark, output):
    with pytest.raises((PySparkException, Py4JJavaError), match="user_id"):
        write_avro(
            create_df(spark, AVRO_COLUMNS, [(1, None, "/", 0.0, 1)]),
            output,
            COUNTED_VIEW_AVRO_SCHEMA,
        )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_avro(spark, [f"{output}/missing"], VIEW_AVRO_SCHEMA)


def test_compaction_deduplicates_by_earliest_run_and_preserves_input_files(
    spark, tmp_path, output
):
    runs_dir = tmp_path / "2025" / "all runs"
    write_avro(
        create_df(spark, AVRO_COLUMNS, [(1, "u", "/early", 86400.0, 1)]),
        f"{runs_dir}/99/batch-0",
        COUNTED_VIEW_AVRO_SCHEMA,
    )
    write_avro(
        create_df(
            spark, AVRO_COLUMNS, [(1, "u", "/a", 0.0, 1), (2, "u", "/b", -1.0, 1)]
        ),
        f"{runs_dir}/100",
        VIEW_AVRO_SCHEMA,
    )
    input_files = sorted(Path(runs_dir).rglob("*"))
    for _ in range(2):
        compacted_rows = collect_sorted_tuples(
            compact_runs(spark, str(runs_dir), output), "url", "run_epoch", "event_day"
        )
        assert compacted_rows == [
            ("/b", 100, date(1969, 12, 31)),
            ("/early", 99, date(1970, 1, 2)),
        ]
    assert sorted(Path(runs_dir).rglob("*")) == input_files
