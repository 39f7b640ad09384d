import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from motionfeed.llm.tokenizing import load_tokenizer
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    apply_random_edits,
    random_text,
    rows_by_id,
)

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "n_chars": pa.int32()}
)


def write_folder(folder, texts, labels, items):
    rows = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or "")}
        for doc_id, text in texts
    ]
    docs = pa.Table.from_pylist(rows, DOCUMENT_SCHEMA)
    for name in CONFLICTING_COLUMNS:
        docs = docs.append_column(name, pa.nulls(len(rows), pa.string()))
    label_columns = {
        "doc_id": pa.array(labels, pa.int64()),
        "quality": pa.array(labels.values(), pa.int32()),
    }
    benchmark_columns = {
        "item_id": pa.array(range(len(items)), pa.int64()),
        "text": pa.array(items, pa.string()),
    }
    for name, table in (
        ("documents", docs),
        ("labels", pa.table(label_columns)),
        ("benchmark", pa.table(benchmark_columns)),
    ):
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    passage = random_text("passage", 70)
    item = random_text("item", 20)
    clean = {n: random_text(n, 150) for n in range(30)} | {
        30: None,
        31: "",
        32: random_text("long", 30_000),
    }
    low_quality = {
        100 + n: random_text(100 + n, 150).upper().replace(" ", "!! ")
        for n in range(15)
    }
    duplicates = {200: clean[0], 201: apply_random_edits(clean[1], 0, 2)}
    overlapping = {
        300: f"{random_text(300, 150)}<{passage}>",
        301: f"[{passage}]{random_text(301, 150)}",
    }
    contaminated = {400: f"{random_text(400, 150)} {item}"}
    texts = clean | low_quality | duplicates | overlapping | contaminated
    labels = dict.fromkeys(range(10, 32), 1) | dict.fromkeys(range(100, 110), 0)
    folder = write_folder(tmp_path, [*texts.items(), (2, clean[2])], labels, [item])
    stripped = {
        doc_id: text.replace(passage, "") for doc_id, text in overlapping.items()
    }
    expected_by_stage = [
        clean | duplicates | overlapping | contaminated,
        clean | overlapping | contaminated,
        clean | stripped | contaminated,
        clean | stripped,
    ]

    docs = input_docs = spark.read.parquet(f"{folder}/documents.parquet")
    for (name, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        assert docs.dtypes == input_docs.dtypes
        assert {row[:3] for row in docs.collect()} == {
            (doc_id, text, len(text or "")) for doc_id, text in expected.items()
        }
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder).withColumn(
        "text", load_tokenizer().decode()
    )
    assert {n: row["text"] for n, row in rows_by_id(tokens).items()} == {
        n: text or "" for n, text in expected.items()
    }


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_folder(tmp_path, [], {}, []))
    assert result.columns == ["doc_id", "ids", "n_tokens", "round_trip"]
    assert result.collect() == []
