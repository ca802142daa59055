"""An exact Jaccard similarity self-join on word shingles, using a token-group matrix.

1. Filter out texts with too many corpus-unique shingles to be similar to any other text.
2. Sort the rest by min-hash and split them into groups of bounded size, each stored with the union
   of its tokens. Most near-duplicates fall in the same group, where they are compared exactly.
3. Index the matrix by token to find candidate pairs of groups. Only those pairs are joined, and
   only members that pass the bound given by the token union are compared.

A very large cluster of near-duplicates spans many groups. Each is first compared with a single hub
group, and after that groups are paired only for members that are not yet connected. This keeps the
work linear in the cluster size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bonusbook.llm.common.columns import (
    with_struct_fields,
    columns_except,
    text_digest,
    text_or_empty,
)
from bonusbook.llm.common.tasks import (
    Batches,
    Columns,
    to_column_batches,
    map_partitions,
    map_texts,
    materialize,
    text_chunks,
)
from bonusbook.llm.dedup import sieve
from bonusbook.llm.dedup.links import spanning_edges
from bonusbook.llm.dedup.token_groups import (
    GROUP_SCHEMA,
    MAX_MEMBERS,
    Group,
    shingle_sets,
)
from bonusbook.plans.components import component_labels, apply_labels
from bonusbook.plans.joins import NUMERIC_ROW_WEIGHT, skew_aware_join
from bonusbook.plans.sizing import num_output_partitions
from bonusbook.plans.skew import KeyDistribution

# Extra fraction of each set that the prefilter checks, beyond what a similar set may be missing.
_PREFILTER_MARGIN = 0.2
_MAX_GROUP_TOKENS = 2**20
_SKETCH_SCHEMA = "n_shingles long, min_hash long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``percent`` percent. ``group_size`` is the maximum number of texts per group and does not
    affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    group_size: int = MAX_MEMBERS

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word or more, and the percentage must be 1 to 100."
            )
        if not 0 < self.group_size <= MAX_MEMBERS:
            raise ValueError(f"A group holds 1 to {MAX_MEMBERS} texts.")

    @property
    def sifted_share(self) -> float:
        """The fraction of the token hash space that the prefilter checks."""
        return min(1 - self.percent / 100 + _PREFILTER_MARGIN, 1.0)


def _force_shuffle_join(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side of a join with ``rows`` is broadcast.

    Spark estimates an exploded array or a task's output to be no larger than its input rows, so it
    would otherwise collect millions of tokens in one process as if they were a small table.
    """
    return rows.hint("merge")


def _compute_sketches(texts: list[bytes], similarity: SimilarityConfig) -> Columns:
    token_sets = list(shingle_sets(texts, similarity.shingle_words))
    return {
        "n_shingles": [len(tokens) for tokens in token_sets],
        "min_hash": [
            int(tokens[0]) >> 1 if len(tokens) else None for tokens in token_sets
        ],
    }


def _prefilter_tokens(
    texts: list[bytes], similarity: SimilarityConfig
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each text's lowest token hashes, byte-swapped to cover the full 64-bit range again.

    Each token's position field carries the size of the text's shingle set.
    """
    max_hash = np.uint64(int(similarity.sifted_share * 2**32) * 2**32 - 1)
    for tokens in shingle_sets(texts, similarity.shingle_words):
        sampled = tokens[tokens <= max_hash]
        yield sampled.byteswap(), np.full(len(sampled), len(tokens))


def _find_candidates(
    docs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the distinct ``texts`` that the prefilter cannot rule out as near-duplicates."""
    n_tokens = texts.agg(F.sum("n_shingles")).first()[0] or 0
    singletons = sieve.find_fingerprint_positions(
        docs.select("text"),
        partial(_prefilter_tokens, similarity=similarity),
        int(n_tokens * similarity.sifted_share),
        want_repeated=False,
    )
    # If two texts collide on an owner key, their set sizes differ and neither is filtered out.
    singleton_counts = singletons.filter(
        F.array_min("places") == F.array_max("places")
    ).select(
        "owner",
        F.col("places")[0].alias("n_shingles"),
        F.size("places").alias("n_lone"),
    )
    max_overlap = F.col("n_shingles") - F.coalesce("n_lone", F.lit(0))
    return (
        texts.filter(F.col("n_shingles") > 0)
        .join(_force_shuffle_join(singleton_counts), ["owner", "n_shingles"], "left")
        .filter(100 * max_overlap >= similarity.percent * F.col("n_shingles"))
        .select("digest", "first_id", "min_hash")
    )


def _iter_members(
    batches: Batches, similarity: SimilarityConfig
) -> Iterator[tuple[int, bytes, np.ndarray]]:
    """Yield the min-hash, digest and shingle set of each distinct text.

    Rows must be sorted so that exact duplicates are adjacent.
    """
    previous_key = None
    for batch in batches:
        for rows, texts in text_chunks(batch["text"]):
            keys = zip(
                batch["min_hash"][rows].to_pylist(), batch["digest"][rows].to_pylist()
            )
            for key, tokens in zip(keys, shingle_sets(texts, similarity.shingle_words)):
                if key != previous_key:
                    yield *key, tokens
                previous_key = key


def _chunk_members(members: Iterator[tuple], group_size: int) -> Iterator[list[tuple]]:
    chunk, n_tokens = [], 0
    for member in members:
        chunk.append(member)
        n_tokens += len(member[-1])
        if len(chunk) == group_size or n_tokens >= _MAX_GROUP_TOKENS:
            yield chunk
            chunk, n_tokens = [], 0
    if chunk:
        yield chunk


def _form_groups(batches: Batches, similarity: SimilarityConfig) -> Iterator[Columns]:
    def iter_group_rows() -> Iterator[dict]:
        for _, bucket in groupby(
            _iter_members(batches, similarity), key=lambda member: member[0]
        ):
            for members in _chunk_members(bucket, similarity.group_size):
                _, digests, token_sets = zip(*members)
                for group in Group.split(token_sets, similarity.percent):
                    yield group.to_row() | {"digests": digests[: len(group.roots)]}
                    digests = digests[len(group.roots) :]

    return to_column_batches(
        iter_group_rows(), lambda row: row["tokens"].nbytes + len(row["bits"])
    )


def _build_groups(
    docs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build and materialize the token-group matrix.

    Range partitioning spreads even a single frequent min-hash across many tasks.
    """
    texts = docs.select(
        text_digest(text_or_empty(docs)).alias("text_digest"), "doc_id", "text"
    )
    is_first = F.expr("text_digest = digest AND doc_id <=> first_id")
    members = texts.join(_force_shuffle_join(candidates), is_first).select(
        "min_hash", "digest", "text"
    )
    groups = map_partitions(
        members.orderBy("min_hash", "digest").coalesce(num_output_partitions(docs)),
        partial(_form_groups, similarity=similarity),
        f"{GROUP_SCHEMA}, digests array<binary>",
    )
    # A member's node id is its group id plus the index of its root within the group.
    return materialize(
        groups.withColumn("group", F.monotonically_increasing_id() * MAX_MEMBERS)
    )


def _emit_prefix_tokens(batches: Batches, percent: int) -> Iterator[Columns]:
    for batch in batches:
        for row in batch.to_struct_array():
            group = Group.from_row(row)
            group_id = row["group"].as_py()
            tokens, counts = (
                column.to_numpy() for column in row["shared"].values.flatten()
            )
            frequencies = np.ones(len(group.tokens), np.int64)
            frequencies[np.searchsorted(group.tokens, tokens)] = counts
            prefixes = group.prefix_tokens(frequencies, percent)
            if len(roots := prefixes.pop("root")):
                yield prefixes | {
                    "group": np.full(len(roots), group_id),
                    "node": group_id + roots,
                }


def _with_token_stats(entries: DataFrame, token_stats: DataFrame) -> DataFrame:
    """Join per-token statistics to ``entries``, handling skew from large duplicate clusters."""
    materialized_stats = materialize(
        token_stats.coalesce(num_output_partitions(entries))
    )
    distribution = KeyDistribution(entries, ["token"], ["group", "node"])
    return skew_aware_join(
        entries,
        materialized_stats,
        ["token"],
        left_loads=[distribution],
        weight=NUMERIC_ROW_WEIGHT,
    )


def _build_postings(groups: DataFrame, percent: int) -> DataFrame:
    """Build an inverted index by token, keeping only the postings that could link two groups.

    A token's ``hub`` is the group with the most overlap slack (the highest ``room / size``).
    """
    entries = groups.select("group", F.explode("tokens").alias("token"))
    frequencies = entries.groupBy("token").count().filter(F.col("count") > 1)
    shared_tokens = (
        entries.join(
            _force_shuffle_join(
                materialize(frequencies.coalesce(num_output_partitions(groups)))
            ),
            "token",
        )
        .groupBy("group")
        .agg(F.collect_list(F.struct("token", "count")).alias("shared"))
    )
    prefixes = materialize(
        map_partitions(
            groups.drop("digests")
            .join(_force_shuffle_join(shared_tokens), "group")
            .coalesce(num_output_partitions(groups)),
            partial(_emit_prefix_tokens, percent=percent),
            "token long, group long, node long, size long, room long",
        )
    )
    hub_score = F.struct(F.col("room") / F.col("size"), "group")
    token_stats = prefixes.groupBy("token").agg(
        F.min("size").alias("least_size"),
        F.max("room").alias("most_room"),
        F.max_by("group", hub_score).alias("hub"),
        (F.min("group") < F.max("group")).alias("is_shared"),
    )
    length_filter = (F.col("room") >= F.col("least_size")) & (
        F.col("size") <= F.col("most_room")
    )
    joined = _with_token_stats(prefixes, token_stats.filter("is_shared"))
    postings = joined.filter(length_filter).select(*prefixes.columns, "hub")
    return materialize(postings.coalesce(num_output_partitions(prefixes)))


def _canonicalize_pairs(pairs: DataFrame, one: str, other: str) -> DataFrame:
    return pairs.select(
        F.greatest(one, other).alias("one"), F.least(one, other).alias("other")
    )


def _find_unresolved_pairs(postings: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the group pairs whose members share a token but are not yet in the same component.

    Only entries outside each token's largest component probe for matches, so pairs within that
    component are never generated.
    """
    entries = materialize(apply_labels(postings, "node", labels))
    largest_components = (
        entries.groupBy("token", "node")
        .count()
        .groupBy("token")
        .agg(F.max(F.struct("count", "node"))["node"].alias("largest"))
    )
    probes = _with_token_stats(entries, largest_components).filter(
        F.col("node") != F.col("largest")
    )
    pairs = (
        probes.alias("a")
        .join(_force_shuffle_join(entries).alias("b"), "token")
        .filter(
            "a.node != b.node AND a.group != b.group AND a.room >= b.size AND b.room >= a.size"
        )
    )
    return _canonicalize_pairs(pairs, "a.group", "b.group").distinct()


def _compare_group_pairs(batches: Batches, percent: int) -> Iterator[Columns]:
    for batch in batches:
        edges = []
        for left, right in zip(batch["one"], batch["other"]):
            left_roots, right_roots = Group.from_row(left).links_to(
                Group.from_row(right), percent
            )
            nodes = (
                left["group"].as_py() + left_roots,
                right["group"].as_py() + right_roots,
            )
            edges.append(spanning_edges(*nodes))
        yield spanning_edges(
            *(np.concatenate([chunk[column] for chunk in edges]) for column in edges[0])
        )


def _links(pairs: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Compare each pair of groups (``one``, ``other``) and return edges connecting the matches.

    The hub side is joined last, where skewed partitions can be split.
    """
    group_struct = F.struct("group", "tokens", "bits", "roots")
    for side in ("one", "other"):
        group_data = groups.select(
            F.col("group").alias(side), group_struct.alias("stored")
        )
        pairs = pairs.join(_force_shuffle_join(group_data), side)
        pairs = pairs.withColumn(side, F.col("stored")).drop("stored")
    compare = partial(_compare_group_pairs, percent=percent)
    return map_partitions(
        pairs.coalesce(num_output_partitions(groups)), compare, "node long, other long"
    )


def _label_member_components(groups: DataFrame, percent: int) -> DataFrame:
    """Return each grouped text's ``digest`` with its connected component label in ``node``."""
    members = groups.select("group", F.inline(F.arrays_zip("digests", "roots"))).select(
        F.col("digests").alias("digest"),
        (F.col("group") + F.col("roots")).alias("node"),
    )
    postings = _build_postings(groups, percent)
    non_hub_postings = postings.filter(F.col("group") != F.col("hub"))
    hub_pairs = non_hub_postings.select(
        F.col("group").alias("one"), F.col("hub").alias("other")
    ).distinct()
    labels = component_labels(_links(hub_pairs, groups, percent))
    members = apply_labels(members, "node", labels)
    compared = _canonicalize_pairs(non_hub_postings, "group", "hub").distinct()
    remaining = _find_unresolved_pairs(postings, labels).join(
        _force_shuffle_join(compared), ["one", "other"], "left_anti"
    )
    remaining = materialize(remaining.coalesce(num_output_partitions(postings)))
    if remaining.isEmpty():
        return members
    edges = apply_labels(
        apply_labels(_links(remaining, groups, percent), "node", labels),
        "other",
        labels,
    )
    return apply_labels(members, "node", component_labels(edges))


def _cluster_texts(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the ``digest``, ``first_id``, ``n_shingles`` and ``leader`` of each distinct text.

    ``leader`` is the component's representative: the text with the smallest id.
    """
    text = text_or_empty(docs)
    keyed_docs = docs.select(
        "doc_id",
        "text",
        text_digest(text).alias("digest"),
        sieve.owner_of(text).alias("owner"),
    )
    sketch = map_texts(
        keyed_docs, partial(_compute_sketches, similarity=similarity), _SKETCH_SCHEMA
    )
    texts = materialize(
        with_struct_fields(keyed_docs, sketch)
        .groupBy("digest", "owner", "n_shingles", "min_hash")
        .agg(F.min("doc_id").alias("first_id"))
        .coalesce(num_output_partitions(docs))
    )
    groups = _build_groups(docs, _find_candidates(docs, texts, similarity), similarity)
    members = _label_member_components(groups, similarity.percent)
    sort_key = F.struct(
        F.col("first_id").isNull().alias("is_null"), "first_id", "digest"
    )
    components = members.join(_force_shuffle_join(texts), "digest").groupBy("node")
    leaders = materialize(
        components.agg(F.min(sort_key).alias("leader")).coalesce(
            num_output_partitions(texts)
        )
    )
    members_with_leader = skew_aware_join(
        members, leaders, ["node"], weight=NUMERIC_ROW_WEIGHT
    )
    return materialize(
        texts.join(_force_shuffle_join(members_with_leader), "digest", "left")
        .select(
            "digest",
            "first_id",
            "n_shingles",
            F.coalesce("leader", sort_key).alias("leader"),
        )
        .coalesce(num_output_partitions(texts))
    )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the connected component.

    Words are split on ASCII whitespace, with A-Z lowercased, and shingles are compared by 64-bit
    hash. A text with too few words for a full shingle counts as one shingle. A null text or one
    with no words matches nothing, not even its exact duplicates. The similarity threshold is
    inclusive. Rows are connected only by text, not by equal ids, and null ids are ignored when
    finding the smallest.
    """
    texts = _cluster_texts(docs, similarity)
    component_id = F.when(texts["n_shingles"] > 0, texts["leader.first_id"]).otherwise(
        docs["doc_id"]
    )
    # Adaptive query execution splits partitions skewed by a heavily duplicated text.
    return docs.join(
        _force_shuffle_join(texts), text_digest(text_or_empty(docs)) == texts["digest"]
    ).select(
        *columns_except(docs, ["n_shingles", "component_id"]),
        texts["n_shingles"],
        component_id.alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each ``find_near_duplicates`` component.

    Exactly one row is kept even if ids tie or are null. Rows with no words are always kept.
    """
    texts = _cluster_texts(docs, similarity)
    leaders = texts.filter(
        (F.col("n_shingles") > 0) & (F.col("digest") == F.col("leader.digest"))
    )
    # A struct join key is null-safe. Deduplicate before the join so both steps share a shuffle.
    join_key = F.struct(
        text_digest(text_or_empty(docs)).alias("digest"),
        docs["doc_id"].alias("first_id"),
    )
    rows = docs.select(
        F.struct("*").alias("row"), join_key.alias("key")
    ).dropDuplicates(["key"])
    leader_keys = leaders.select(F.struct("digest", "first_id").alias("key"))
    deduplicated = rows.join(
        _force_shuffle_join(leader_keys), "key", "left_semi"
    ).select("row.*")
    return deduplicated.union(
        docs.filter(~text_or_empty(docs).rlike(r"[^\x20\x09-\x0D]"))
    )
