"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. All but the last
preserve their input columns. The first stage filters out null and empty texts; later stages pass
them through if they receive any. Empty input produces empty output at every stage.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bonusbook import build_session
from bonusbook.llm.common.tokenizer import SharedTokenizer
from bonusbook.llm.dedup.near_copies import SimilarityConfig, drop_near_duplicates
from bonusbook.llm.filters import decontamination, quality_rules, secret_scan
from bonusbook.llm.formats import packing
from bonusbook.llm.queries import SEQUENCE_END_ID, SEQUENCE_TOKENS
from bonusbook.llm.tables import read_documents, read_table
from bonusbook.plans.staging import new_staging_path
from bonusbook.sources.tables import store_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _nest_source_row(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest the source in ``row`` to avoid collisions with operator columns."""
    return docs.select("text", F.struct("*").alias("row"))


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that are too short, too repetitive, or unlike those labelled as good."""
    reference_docs = quality_rules.filter_labelled_good(
        docs, read_table(spark, data_dir, "labels")
    )
    ratios = quality_rules.fit_ngram_ratios(reference_docs, docs)
    return (
        quality_rules.apply_quality_rules(_nest_source_row(docs), ratios)
        .filter("kept")
        .select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of five-word shingles, keeping the smallest id."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item."""
    benchmark = read_table(spark, data_dir, "benchmark")
    findings = decontamination.find_contamination(
        _nest_source_row(docs), benchmark, window_words=10
    )
    return decontamination.drop_contaminated(findings).select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars`` for redacted texts."""
    model = secret_scan.fit_randomness_model(secret_scan.samples_from_corpus(docs))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("text") != F.col("row.text"), F.length("text"))
        row = row.withField("n_chars", n_chars.otherwise(F.col("row.n_chars")))
    redacted = secret_scan.redact_secrets(_nest_source_row(docs), model)
    return redacted.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and chunk documents, then assign each chunk to a sequence of at most 4096 tokens.

    ``packing.assemble_sequences`` turns the result into one row per sequence.
    """
    chunks = packing.split_documents(
        docs, SharedTokenizer.load(spark), SEQUENCE_END_ID, SEQUENCE_TOKENS
    )
    return packing.pack(chunks, SEQUENCE_TOKENS).withColumn("ids_crc32", F.crc32("ids"))


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", keep_good_documents),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``data_dir`` and return the packed chunks.

    Each stage's output is written as Parquet under its name in ``output_dir``, by default a new
    directory under ``spark.checkpoint.dir``, and the next stage reads it from there.
    """
    output_root = output_dir or new_staging_path(spark, "corpus")
    df = read_documents(spark, data_dir)
    for name, stage in STAGES:
        df = store_table(stage(spark, df, data_dir), f"{output_root}/{name}")
    return df


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="where each stage's result is stored")
    run(build_session(), **vars(parser.parse_args()))
