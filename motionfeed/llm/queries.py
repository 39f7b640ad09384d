"""Queries that run the corpus operators over the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motionfeed.llm.decontamination import parse_benchmark_items, find_leaks
from motionfeed.llm.fingerprints import fingerprint_documents
from motionfeed.llm.jaccard_join import JaccardJoinConfig, find_similarity_components
from motionfeed.llm.quality import QualityModel, train_quality_model
from motionfeed.llm.substring_dedup import compute_word_dedup
from motionfeed.llm.suffix_dedup import compute_byte_dedup
from motionfeed.llm.templates import extract_main_text
from motionfeed.llm.tokenizing import load_tokenizer, tokenize_documents
from motionfeed.llm.toxicity import (
    SEVERITY_SHARES,
    grade_documents,
    train_toxicity_model,
)
from motionfeed.llm.training import is_held_out
from motionfeed.llm.urls import apply_url_rules, create_rule_table
from motionfeed.sources.datasets import dataset_path

# URL filtering rules for the crawl, as (verdict, host, path).
URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(dataset_path(data_dir, name))


def fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality model on the labelled documents in ``data_dir``, excluding the holdout set."""
    return train_quality_model(
        read_corpus_table(spark, data_dir), _training_labels(spark, data_dir)
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Order MinHash fingerprint of each document."""
    return fingerprint_documents(read_corpus_table(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag whether its label was ``held_out`` from training."""
    score = fit_quality_model(spark, data_dir).score().alias("score")
    scored = read_corpus_table(spark, data_dir).select(
        "doc_id", is_held_out().alias("held_out"), score
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each document's toxicity from 0 to 3. The labels are only binary, so grades are derived from them."""
    docs = read_corpus_table(spark, data_dir)
    return grade_documents(
        docs,
        train_toxicity_model(
            docs, _training_labels(spark, data_dir), "toxic", SEVERITY_SHARES
        ),
    )


def repeated_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in previously seen 20-word sequences, and hash the remaining words joined by single spaces."""
    deduped = compute_word_dedup(read_corpus_table(spark, data_dir))
    normalized_text = F.trim(F.regexp_replace("kept", r"\s{2,}|[\x09-\x0D]", " "))
    return deduped.select(
        "doc_id",
        "n_words",
        _total_span_length().alias("n_removed"),
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items leaked by each document."""
    return find_leaks(
        read_corpus_table(spark, data_dir),
        parse_benchmark_items(read_corpus_table(spark, data_dir, "benchmark")),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select(
        "page_id", "url", "text", n_chars, "n_template_chars", "n_markup_chars"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at a Jaccard threshold of 0.9 over three-word shingles."""
    return find_similarity_components(
        read_corpus_table(spark, data_dir), JaccardJoinConfig(words=3, threshold=0.9)
    )


def document_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Tokenize each document and check that its token ids decode back to the original text."""
    return tokenize_documents(
        read_corpus_table(spark, data_dir), load_tokenizer(model_path)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` to each page's URL. URLs that match no rule are allowed."""
    return apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes in 200-byte substrings that occur more than once, and hash the remaining bytes."""
    deduped = compute_byte_dedup(read_corpus_table(spark, data_dir))
    count_cols = [
        _total_span_length().alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
    ]
    return deduped.select(
        "doc_id", "n_bytes", *count_cols, F.sha2("kept", 256).alias("kept_sha256")
    )


def _training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def _total_span_length() -> Column:
    return F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
