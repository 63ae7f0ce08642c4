import numpy as np
import pytest

from tests.llm.corpus import create_documents_df, get_executed_plan, generate_sentence
from tests.support import create_df, settings, collect_sorted_tuples
from tillstream.llm import hash_filter
from tillstream.llm.decontamination import drop_contaminated
from tillstream.llm.hash_filter import might_contain
from tillstream.llm.simhash import drop_near_duplicates
from tillstream.llm.tables import BENCHMARK_SCHEMA


def test_might_contain_has_no_false_negatives_and_few_false_positives(spark):
    matched_ids = (
        spark.range(100_000)
        .where(might_contain(spark.range(0, 100_000, 10)))
        .toArrow()["id"]
        .to_numpy()
    )
    assert (
        np.count_nonzero(matched_ids % 10 == 0) == 10_000 and len(matched_ids) < 10_020
    )


def test_empty_filter_matches_no_rows(spark):
    assert spark.range(10).where(might_contain(spark.range(0))).isEmpty()


@pytest.mark.parametrize(
    "limit, value", [("_MAX_INDEX_BITS", 1), ("_MOST_HASHES_TO_SCREEN", 1)]
)
def test_exceeding_filter_capacity_does_not_change_results(
    spark, monkeypatch, limit, value
):
    monkeypatch.setattr(hash_filter, limit, value)
    docs = create_documents_df(
        spark, [generate_sentence(60, i % 100) for i in range(150)]
    )
    assert collect_sorted_tuples(drop_near_duplicates(docs), "doc_id") == list(
        zip(range(100))
    )
    benchmark = create_df(
        spark, BENCHMARK_SCHEMA, [(i, generate_sentence(60, i)) for i in range(50, 100)]
    )
    assert collect_sorted_tuples(drop_contaminated(docs, benchmark), "doc_id") == list(
        zip([*range(50), *range(100, 150)])
    )


def test_deduplication_does_not_shuffle_texts(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        deduplicated_docs = drop_near_duplicates(
            create_documents_df(
                spark, [generate_sentence(60, i % 20) for i in range(50)]
            )
        )
        assert "Exchange" not in get_executed_plan(deduplicated_docs)
        assert collect_sorted_tuples(deduplicated_docs, "doc_id") == list(
            zip(range(20))
        )
