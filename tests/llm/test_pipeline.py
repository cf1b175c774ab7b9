from __future__ import annotations

import corpus_pipeline
from tests.compare import collect_rows
from tests.llm.corpus import documents, prose, supplied, replace_words
from varitide.runtime import stage

SCHEMA = "doc_id long, text string, lang string, source string"


def test_each_stage_drops_only_expected_rows(spark, data_root):
    (benchmark_text,), *_ = supplied(data_root, "benchmark", "text")
    clean_rows = [(n, prose(n, 300), "xx", f"source {n % 3}") for n in range(40)]
    clean_rows += [
        (None, prose(50, 300), None, None),
        (60, prose(60, 40_000), "xx", None),
    ]
    drops_by_stage = {
        "language_id": [
            (100, None),
            (101, ""),
            (102, "1 2 3"),
            (103, "Совсем другой язык"),
        ],
        "exact_dedup": [(110, prose(1, 300).replace(" ", "\n")), (2, prose(2, 300))],
        "near_dedup": [(120, replace_words(prose(3, 300), [10, 200]))],
        "decontamination": [
            (130, f"{prose(70, 200)} {replace_words(benchmark_text, [7])}")
        ],
    }
    injected_rows = [
        (*row, None, "planted") for rows in drops_by_stage.values() for row in rows
    ]
    docs_df = documents(spark, clean_rows + injected_rows, SCHEMA)
    expected_columns = docs_df.columns
    expected_rows = [row[:2] for row in clean_rows + injected_rows]
    for stage_name, transform in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(transform(spark, docs_df, f"{data_root}/sf0.01"))
        for row in drops_by_stage[stage_name]:
            expected_rows.remove(row)
        assert docs_df.columns == expected_columns
        assert sorted(
            collect_rows(docs_df.select("doc_id", "text")), key=str
        ) == sorted(expected_rows, key=str)

    mixed_rows = collect_rows(
        corpus_pipeline.mix_sources(spark, docs_df, "").select("mix_position", "text")
    )
    assert sorted(position for position, _ in mixed_rows) == list(
        range(1, len(mixed_rows) + 1)
    )
    assert len(mixed_rows) > len(clean_rows) and {text for _, text in mixed_rows} <= {
        row[1] for row in clean_rows
    }


def test_empty_inputs_return_empty_mix(spark, tmp_path):
    documents(spark, [], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark_df = spark.createDataFrame([], "item_id long, text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
