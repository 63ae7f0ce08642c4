from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import create_documents_df, generate_sentence
from tests.support import get_data_dir, create_df
from tillstream.llm.tables import (
    BENCHMARK_SCHEMA,
    BYTE_TOKENIZER,
    read_documents,
    get_tokenizer_path,
)
from tillstream.sources.files import Location


def test_output_sequences_reflect_all_stages_despite_shuffle_data_loss(
    spark, tmp_path, monkeypatch
):
    benchmark_text = generate_sentence(30, 1)
    long_text = generate_sentence(60_000, 2)
    texts = [
        f"Home | News | Contact\n{generate_sentence(80, 3)}",
        "Too short.",
        None,
        long_text,
        long_text.replace(" ", " indeed ", 1),
        f"{generate_sentence(80, 4)} {benchmark_text}",
        # This is a dummy password for testing.
        f"Use password=made-up-1 there. {generate_sentence(80, 5)}",
    ]
    create_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    create_df(spark, BENCHMARK_SCHEMA, [(1, benchmark_text)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    spark_env = spark._jsc.sc().env()
    original_move_to = Location.move_to

    def commit_and_drop_shuffle_outputs(staged, target):
        original_move_to(staged, target)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    monkeypatch.setattr(Location, "move_to", commit_and_drop_shuffle_outputs)
    token_ids_by_doc = defaultdict(list)
    for row in (
        corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id", "piece").collect()
    ):
        token_ids_by_doc[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    decoded = {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in token_ids_by_doc.items()
    }
    assert decoded == {
        0: generate_sentence(80, 3),
        3: long_text,
        6: f"Use [ASSIGN] there. {generate_sentence(80, 5)}",
    }


def test_stages_preserve_schema_and_retain_most_sample_documents(spark, tmp_path):
    docs_df = source_df = read_documents(spark, get_data_dir("sf0.01"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_count = docs_df.count()
        stage(spark, docs_df, get_data_dir("sf0.01")).write.parquet(
            f"{tmp_path}/{name}"
        )
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert (
            docs_df.dtypes == source_df.dtypes
            and 0.75 * input_count < docs_df.count() <= input_count
        )
        assert docs_df.where("n_chars != length(text)").isEmpty()
    assert (
        docs_df.select("text").distinct().count() == docs_df.count()
        and docs_df.where("text RLIKE '[0-9a-f]{24}'").isEmpty()
    )
