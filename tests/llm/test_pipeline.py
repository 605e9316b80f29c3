from random import Random

from pyspark.sql import functions as F

import corpus_pipeline
from siptally.llm.tables import store
from siptally.llm.token_store import read_token_store
from siptally.sources.tables import create_local_table
from tests.llm.corpus import (
    apply_random_edits,
    preserves_conflicting_columns,
    generate_words,
    with_conflicting_columns,
)

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string",
    "labels": "doc_id bigint, toxic int",
    "benchmark": "item_id bigint, text string",
}


def write_tables(spark, data_dir, **tables):
    for name, schema in SCHEMAS.items():
        create_local_table(spark, tables.get(name, []), schema).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_removes_expected_content(spark, configure, tmp_path):
    # Synthetic corpus: 100 clean documents, then toxic ones, duplicates and leaked benchmark items.
    rng = Random(9)
    clean_texts = [generate_words(rng, 400, 900) for _ in range(100)]
    benchmark_item = generate_words(rng, 15)
    texts = clean_texts + [
        generate_words(rng, 80, 900) + ["idiot", "vile", "loser", "crap"]
        for _ in range(20)
    ]
    texts += [
        clean_texts[0],
        apply_random_edits(rng, clean_texts[1], 3),
        generate_words(rng, 50) + benchmark_item,
    ]
    texts += [generate_words(rng, 500) + benchmark_item]
    rows = [
        (doc_id, " ".join(words), "en", "books" if doc_id % 10 == 0 else "web")
        for doc_id, words in enumerate(texts)
    ]
    rows += [rows[5], (200, None, None, None), (None, "", "en", "web")]
    labels = [(doc_id, int(100 <= doc_id < 120)) for doc_id in range(0, 120, 2)]
    benchmark = [(1, " ".join(benchmark_item))]
    docs = write_tables(
        spark, tmp_path, documents=rows, labels=labels, benchmark=benchmark
    )
    docs = with_conflicting_columns(
        docs.withColumn("n_chars", F.length("text")), "score", "topic", "selected"
    )
    configure({corpus_pipeline.OUTPUT_SETTING: str(tmp_path / "tokens")})

    rows_by_stage, input_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        docs = store(stage(spark, docs, str(tmp_path)), name)
        rows_by_stage[name] = docs.collect()
        assert (
            name == "token_ids"
            or docs.dtypes == input_dtypes
            and preserves_conflicting_columns(rows_by_stage[name])
        )
    ids_by_stage = {
        name: {row.doc_id for row in stage_rows}
        for name, stage_rows in rows_by_stage.items()
    }

    assert ids_by_stage["toxicity"] == {row[0] for row in rows} - set(range(100, 120))
    assert ids_by_stage["near_duplicates"] == ids_by_stage["toxicity"] - {120, 121}
    assert len(rows_by_stage["near_duplicates"]) == len(ids_by_stage["near_duplicates"])
    assert ids_by_stage["decontamination"] == ids_by_stage["near_duplicates"] - {122}
    (trimmed_row,) = (
        row for row in rows_by_stage["decontamination"] if row.doc_id == 123
    )
    assert trimmed_row.text.split() == texts[123][:500] and trimmed_row.n_chars == len(
        trimmed_row.text
    )
    assert (
        ids_by_stage["token_ids"]
        == ids_by_stage["mixing"]
        < ids_by_stage["decontamination"]
    )
    assert sum(row.source == "books" for row in rows_by_stage["mixing"]) > 0.15 * len(
        rows_by_stage["mixing"]
    )
    assert read_token_store(spark, str(tmp_path / "tokens")).count() == len(
        rows_by_stage["mixing"]
    )


def test_cli_handles_empty_tables(spark, configure, capsys, tmp_path):
    write_tables(spark, tmp_path)
    configure({corpus_pipeline.OUTPUT_SETTING: "replaced by the option"})
    corpus_pipeline.main(["--data", str(tmp_path), "--output", f"{tmp_path}/tokens"])
    assert capsys.readouterr().out.startswith("0 documents, 0 tokens")
    assert read_token_store(spark, f"{tmp_path}/tokens").collect() == []
