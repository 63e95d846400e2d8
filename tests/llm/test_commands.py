import pytest
from pyspark import TaskContext

from starsift.llm import jaccard, queries, suffix_dedup
from starsift.llm.__main__ import main
from tests.llm.made_up import TextGenerator, make_documents_df


@pytest.fixture(scope="module")
def docs(spark):
    generator = TextGenerator()
    first_text = generator.text(200)
    second_text = generator.text(200)
    return make_documents_df(
        spark,
        {
            1: first_text,
            2: first_text,
            3: generator.edited(first_text, 1),
            4: second_text,
        },
    )


@pytest.fixture(scope="module")
def folder(docs, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("tables")
    docs.selectExpr("*", "'xx' lang", "int(doc_id = 4) toxic").write.parquet(
        f"{tables_dir}/docs"
    )
    docs.filter("doc_id = 4").toDF("item_id", "text").write.parquet(
        f"{tables_dir}/items"
    )
    return tables_dir


@pytest.mark.parametrize(
    "command, rows, column",
    [
        ("scan-licenses {0}/docs", 4, "license"),
        ("score-toxicity {0}/docs {0}/docs", 4, "score"),
        ("identify-languages {0}/docs {0}/docs", 4, "lang_pred"),
        ("score-fluency {0}/docs {0}/docs", 4, "perplexity"),
        ("drop-copies {0}/docs", 3, "lang"),
        ("drop-near-copies {0}/docs", 2, "lang"),
        ("cut-repeats {0}/docs", 4, "text"),
        ("decontaminate {0}/docs {0}/items", 3, "lang"),
        ("pack {0}/docs {1} 2", 3, "ids"),
        ("shard {0}/docs 2", 4, "shard"),
    ],
)
def test_command_writes_output(
    spark, folder, tokenizer_dir, tmp_path, command, rows, column
):
    tokenizer_path = f"{tokenizer_dir}/{queries.TOKENIZER_FILE}"
    main(
        [
            *(arg.format(folder, tokenizer_path) for arg in command.split()),
            f"{tmp_path}/out",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/out").select(column).count() == rows


@pytest.mark.parametrize(
    "operator", [jaccard.find_near_copies, suffix_dedup.remove_repeats, queries.pack]
)
def test_task_retries_do_not_change_results(docs, operator):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    flaky_df = docs.coalesce(1).mapInArrow(fail_on_first_attempt, docs.schema)
    assert sorted(operator(flaky_df).collect()) == sorted(operator(docs).collect())
