from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm.made_up import TextGenerator, collect_by_id, make_documents_df

STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_applies_every_stage(spark, tmp_path):
    generator_a = TextGenerator(1, "abcdefghijklm")
    generator_b = TextGenerator(2, "hijklmnopqrstuvwxyz")
    benchmark_item = generator_a.text(30)
    rows = [
        (i, *((generator_a.text(200), "aa"), (generator_b.text(200), "bb"))[i % 2])
        for i in range(30)
    ]
    rows += [
        (100, "12345 !!!", "aa"),
        (101, "слова на чужом языке", None),
        (102, rows[0][1].replace(" ", "\n"), "aa"),
        (103, generator_b.edited(rows[1][1], 2), "bb"),
        (
            104,
            f"{generator_a.text(99)} {generator_a.edited(benchmark_item, 3)} {generator_a.text(99)}",
            "aa",
        ),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs.coalesce(2).write.parquet(f"{tmp_path}/documents.parquet")
    make_documents_df(spark, {1: benchmark_item}, "item_id").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("starsift-*"))

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()

    assert {row.doc_id for row in pieces} == set(range(30))
    assert sum(row.length for row in pieces) == sum(
        row.doc_tokens for row in pieces if row.start == 0
    )
    assert len(set(checkpoint_dir.glob("starsift-*")) - existing_paths) == 1


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("language_id", {0, 1, 2, 3}),
        ("exact_dedup", {1, 6, 8}),
        ("jaccard_join", {6, 8}),
        ("decontamination", set()),
    ],
)
def test_filters_preserve_schema_and_text_of_edge_case_rows(
    spark, odd_docs, odd_texts, small_dir, name, dropped
):
    filtered_df = STAGES[name](spark, odd_docs, small_dir)
    assert filtered_df.dtypes == odd_docs.dtypes
    expected = {
        doc_id: text for doc_id, text in odd_texts.items() if doc_id not in dropped
    }
    assert {
        doc_id: row.text for doc_id, row in collect_by_id(filtered_df).items()
    } == expected


def test_packing_handles_edge_case_rows(spark, odd_docs, odd_texts, small_dir):
    pieces = STAGES["packing"](spark, odd_docs, small_dir).select("doc_id").collect()
    assert {row.doc_id for row in pieces} == odd_texts.keys()


def test_empty_tables_pass_through_all_stages(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    make_documents_df(spark, {}, "item_id").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
