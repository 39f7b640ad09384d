"""Synthetic test corpora, including edge-case texts that every operator must handle."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "two words",
    "Ünï çödé 漢字 🙂",
    "nul\0inside",
    "a" * 700,
    "ha " * 400,
    "x",
]

# Column names the operators use internally, for testing name collisions with input columns.
CONFLICTING_COLUMNS = [
    "version",
    "score",
    "spans",
    "rest",
    "row",
    "data",
    "cut",
    "leaks",
    "digest",
    "label",
    "is_copy",
    "a.b",
]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed, n_words):
    rng = random.Random(seed)
    syllables = [
        "ba",
        "ké",
        "lo",
        "mi",
        "nu",
        "ra",
        "sö",
        "ti",
        "vu",
        "ze",
        "cho",
        "pli",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [
            f"edit{rng.randrange(3)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def repetitive_texts():
    """Return a corpus with exact and near duplicates, a passage in a third of the texts, periodic texts and one long text."""
    passage = random_text("passage", 60)
    base = random_text("base", 150)
    texts = [
        *EDGE_CASE_TEXTS,
        base,
        base,
        base.upper(),
        base.replace(" ", "\t\n"),
        "ab" * 3000,
        "one two three " * 900,
    ]
    texts += [apply_random_edits(base, seed, seed % 7) for seed in range(40)]
    texts += [
        f"{random_text(seed, seed)} {passage[: 60 + 11 * seed]} {random_text(-seed - 1, 30)}"
        for seed in range(40)
    ]
    texts += [random_text(1000 + seed, 10 * seed) for seed in range(20)]
    texts += [f"{random_text('long', 30_000)} {passage} {random_text('long', 25)}"]
    random.Random(0).shuffle(texts)
    return texts


def make_documents(spark, texts, ids=None, clashing=False):
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    }
    columns["text"] = pa.array(texts, pa.string())
    columns |= {
        name: pa.array([name] * len(texts), pa.string())
        for name in CONFLICTING_COLUMNS
        if clashing
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def rows_by_id(df, key="doc_id"):
    rows = df.toArrow().to_pylist()
    by_id = {row[key]: row for row in rows}
    assert len(by_id) == len(rows)
    return by_id


def sample_rows(data_dir, table):
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def run_sql(sql, data_dir, table):
    with duckdb.connect() as connection:
        connection.read_parquet(str(Path(data_dir, f"{table}.parquet"))).create_view(
            table
        )
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]
