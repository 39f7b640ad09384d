"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination and tokenization.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the data directory containing the labels and benchmark.
Every stage except the last preserves its input columns. See ``motionfeed.llm`` for how null and empty texts,
duplicate rows and extra columns are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionfeed.llm.decontamination import parse_benchmark_items, drop_contaminated
from motionfeed.llm.frames import materialize_step
from motionfeed.llm.jaccard_join import drop_near_duplicates
from motionfeed.llm.quality import filter_by_quality
from motionfeed.llm.queries import fit_quality_model, read_corpus_table
from motionfeed.llm.suffix_dedup import remove_repeated_bytes
from motionfeed.llm.tokenizing import load_tokenizer, tokenize_documents


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in ``sf_dir`` and drop documents that score below 0.5."""
    return filter_by_quality(docs, fit_quality_model(spark, sf_dir))


def dedupe_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates.

    Uses a Jaccard similarity threshold of 0.8 on five-word shingles. Documents with no words are always kept.
    """
    return drop_near_duplicates(docs)


def dedupe_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every repeated 200-byte substring and recompute ``n_chars``. The resulting text may be empty."""
    deduped_docs = remove_repeated_bytes(docs)
    if "n_chars" not in docs.columns:
        return deduped_docs
    return deduped_docs.withColumn(
        "n_chars",
        F.length(F.coalesce("text", F.lit(""))).cast(docs.schema["n_chars"].dataType),
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated with an item from the benchmark in ``sf_dir``."""
    return drop_contaminated(
        docs, parse_benchmark_items(read_corpus_table(spark, sf_dir, "benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids using the default model in ``TOKENIZER_DIR``."""
    return tokenize_documents(docs, load_tokenizer())


STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", dedupe_documents),
    ("suffix_array_dedup", dedupe_passages),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_step(stage(spark, docs, sf_dir), name)
    return docs
