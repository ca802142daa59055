"""Queries that run each corpus operator on a full input table and return row-level reports.

Reports contain counts and checksums instead of text and token IDs, so runs are cheap to compare.
Queries that write files accept an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bonusbook.llm.common.tokenizer import SharedTokenizer
from bonusbook.llm.dedup.near_copies import SimilarityConfig, find_near_duplicates
from bonusbook.llm.dedup.repeats import remove_repeated_substrings
from bonusbook.llm.filters import (
    quality_classifier,
    quality_rules,
    secret_scan,
    toxicity,
)
from bonusbook.llm.filters.decontamination import find_contamination
from bonusbook.llm.formats import packing, token_files, warc
from bonusbook.llm.tables import read_documents, read_table
from bonusbook.plans.staging import new_staging_path

SEQUENCE_TOKENS = 4096
SEQUENCE_END_ID = 1
FILE_END_ID = 2

# DuckDB reference queries for two of the results, independent of the Spark implementation.
BENCHMARK_OVERLAP_SQL = (
    files(__name__).joinpath("benchmark_overlap.sql").read_text("utf-8")
)
NEAR_COPY_GROUPS_SQL = (
    files(__name__).joinpath("near_copy_groups.sql").read_text("utf-8")
)


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages as WARC, using revisit records for duplicate payloads, and read them back."""
    folder = output_dir or new_staging_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), f"{folder}/warc")
    entries = warc.scan_archives(spark, f"{folder}/warc").drop("payload")
    pages = warc.resolve_revisits(warc.salvage_records(entries, folder).records)
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write documents as range-coded token files, then read back and summarize each document."""
    folder = output_dir or new_staging_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    token_files.write_token_files(
        docs, folder, SharedTokenizer.load(spark), FILE_END_ID
    )
    tokenized = token_files.read_token_files(spark, folder)
    return tokenized.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of all documents, holding out a third of them from model training."""
    docs = read_documents(spark, data_dir)
    is_holdout = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    ).eqNullSafe(1)
    labels = read_table(spark, data_dir, "labels").filter(~is_holdout)
    model = quality_classifier.fit_quality_model(docs, labels, metadata=["n_chars"])
    scored = quality_classifier.score_quality(docs, model)
    return scored.select("doc_id", is_holdout.alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate documents with count-based rules and n-gram similarity to those labelled good."""
    docs = read_documents(spark, data_dir)
    reference_docs = quality_rules.filter_labelled_good(
        docs, read_table(spark, data_dir, "labels")
    )
    evaluated = quality_rules.apply_quality_rules(
        docs, quality_rules.fit_ngram_ratios(reference_docs, docs)
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "log_ratio"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 200 bytes and report per-document statistics."""
    deduplicated = remove_repeated_substrings(
        read_documents(spark, data_dir), min_bytes=200
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences using the minimum bin slack heuristic."""
    docs = read_documents(spark, data_dir)
    tokenizer = SharedTokenizer.load(spark)
    chunks = packing.split_documents(docs, tokenizer, SEQUENCE_END_ID, SEQUENCE_TOKENS)
    return packing.pack(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark, based on word 10-grams."""
    docs = read_documents(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in each document: pattern matches and other random-looking strings.

    A pattern's span covers the full match, so an assignment's span includes the variable name.
    """
    docs = read_documents(spark, data_dir)
    model = secret_scan.fit_randomness_model(secret_scan.samples_from_corpus(docs))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    kinds = secret_scan.PATTERN_KINDS
    return secret_scan.find_secrets(docs, model, whole_assignments=True).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components at 90% three-word shingle similarity."""
    config = SimilarityConfig(shingle_words=3, percent=90)
    components = find_near_duplicates(read_documents(spark, data_dir), config)
    return components.select("doc_id", "n_shingles", "component_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag toxic documents and report overall and per-category toxicity probabilities."""
    docs = read_documents(spark, data_dir)
    classifier_chain = toxicity.fit_chain_from_toxic_labels(
        docs, read_table(spark, data_dir, "labels")
    )
    return toxicity.score_toxicity(docs, classifier_chain).select(
        "doc_id",
        F.col("flagged").alias("toxic"),
        F.col("p_toxic").alias("score"),
        *(f"p_{category}" for category in toxicity.CATEGORIES[:-1]),
    )
