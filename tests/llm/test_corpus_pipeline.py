from pyspark.sql import functions as F

import corpus_pipeline
from forecourt.llm.frames import stored
from tests.llm.support import random_text, with_conflicting_columns, words_of
from tests.support import make_df, collect_rows

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BENCHMARK_TEXT = random_text(-1, 30)


def write_tables(spark, folder, rows):
    with_conflicting_columns(
        make_df(spark, SCHEMA, rows), "leaks", "n_dropped"
    ).write.parquet(f"{folder}/documents.parquet")
    make_df(
        spark, "item_id bigint, text string", [(1, BENCHMARK_TEXT), (2, None)]
    ).write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_drops_only_the_documents_it_targets(spark, tmp_path):
    clean_texts = {doc_id: random_text(doc_id + 10, 60) for doc_id in range(20)} | {
        20: random_text(30, 400_000)
    }
    bad_texts = {
        30: None,
        31: "",
        32: "123 !!",
        33: "Accept all cookies",
        34: f"{clean_texts[3]} more",
        35: clean_texts[4],
    }
    bad_texts[36] = f"{random_text(40, 50)} {BENCHMARK_TEXT}"
    texts = {
        doc_id: f"Accept all cookies\n{text}" for doc_id, text in clean_texts.items()
    } | bad_texts
    rows = [
        (key, text, "en" if key % 7 else None, ["a", None][key % 2], None)
        for key, text in texts.items()
    ]
    write_tables(spark, tmp_path, [*rows, rows[0]])
    docs, dropped_ids = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output = stored(stage(spark, docs, str(tmp_path)))
        assert output.dtypes == docs.dtypes
        dropped_ids.append(
            sorted(
                row[0]
                for row in collect_rows(
                    docs.select("doc_id").exceptAll(output.select("doc_id"))
                )
            )
        )
        docs = output
    assert dropped_ids == [[30, 31, 32], [33], [0, 34, 35], [36]]
    expected = [
        (doc_id, text, len(text), "mine") for doc_id, text in clean_texts.items()
    ]
    assert (
        sorted(collect_rows(docs, "doc_id", "text", "n_chars", "n_dropped")) == expected
    )
    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    total_words = sum(len(words_of(text)) for text in clean_texts.values())
    assert dict(collect_rows(mixed.groupBy("source").agg(F.sum("n_words")))) == {
        None: 1800,
        "a": total_words - 1800,
    }


def test_empty_input_produces_empty_output(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
