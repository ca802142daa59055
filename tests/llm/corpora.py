"""Helpers for building small test corpora. All texts are synthetic."""

import random
import string
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = (
    "ba",
    "ko",
    "mi",
    "ten",
    "ra",
    "sul",
    "de",
    "ni",
    "por",
    "la",
    "ve",
    "shu",
)
_COMMON_WORDS = ("the", "of", "and", "to", "in", "a")

EDGE_CASE_TEXTS = (
    *(None, "", " \t\n", "one", "One  TWO", "a\0b", "\r\n\r\nWARC/1.1\r\n"),
    *("İ ẞ É ǰ J̌ ſ K", "🙂 李雷 x y", "it's <|endoftext|>, <|ENDOFTEXT|>.'S"),
)
# Names of the operators' output and intermediate columns, plus one that requires escaping.
CONFLICTING_COLUMN_NAMES = (
    *(
        "digest",
        "row",
        "hits",
        "document",
        "spans",
        "count",
        "owner",
        "draw",
        "group",
        "length",
    ),
    *(
        "SCORE",
        "n_words",
        "kept",
        "component_id",
        "n_bytes",
        "secrets",
        "offset",
        "a.b `c`",
    ),
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate random text from a large synthetic vocabulary mixed with common words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        rare_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        return rng.choice(_COMMON_WORDS) if rng.random() < 0.3 else rare_word

    return " ".join(generate_word() for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with unique tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for edit, position in enumerate(rng.sample(range(len(words)), n_edits)):
        words[position] = f"edit{seed}x{edit}"
    return " ".join(words)


def random_key(
    seed: int, length: int, alphabet: str = string.ascii_letters + string.digits
) -> str:
    """Generate a random string to use as a fake credential."""
    return "".join(random.Random(seed).choices(alphabet, k=length))


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Build a documents DataFrame. ``place`` is the input index and the default ``doc_id``."""
    positions = pa.array(range(len(texts)), pa.int64())
    columns = {
        "doc_id": positions if ids is None else pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "place": positions,
    }
    return spark.createDataFrame(pa.table(columns))


def make_edge_case_documents(
    spark: SparkSession, texts: Sequence[str | None]
) -> DataFrame:
    """Build documents with ids from :func:`make_edge_case_ids` and all conflicting column names."""
    docs = documents(spark, texts, make_edge_case_ids(len(texts)))
    return docs.select(
        "*", *(F.lit("theirs").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def make_edge_case_ids(count: int) -> list[int | None]:
    """Return descending ids that include nulls and duplicates."""
    return [None if i % 7 == 3 else (count - i) * 4 // 5 - 2 for i in range(count)]


def sort_by_input_order(df: DataFrame) -> list:
    """Collect the rows and sort them in the order of the input texts."""
    return sorted(df.collect(), key=lambda row: row.place)
