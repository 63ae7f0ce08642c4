import random

import pytest

from tests.llm.corpus import create_documents_df, get_executed_plan
from tests.support import collect_sorted_tuples
from tillstream.llm.tables import repartition_if_needed, read_documents


@pytest.mark.parametrize(
    ("rows", "files", "is_dealt_out"),
    [(1000, 1, True), (1000, 4, False), (10, 1, False), (0, 1, False)],
)
def test_repartitions_only_when_cores_would_be_idle(
    spark, tmp_path, monkeypatch, rows, files, is_dealt_out
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    docs_df = create_documents_df(
        spark, [random.Random(seed).randbytes(5000).hex() for seed in range(rows)]
    )
    docs_df.repartition(files).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = repartition_if_needed(read_documents(spark, str(tmp_path)))
    assert ("Exchange" in get_executed_plan(result_df)) == is_dealt_out
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(docs_df)
