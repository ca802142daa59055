"""Tests for the corpus-level reports and the pipeline, run against the sample tables."""

import base64
import hashlib
import shutil
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from bonusbook.llm import queries
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, make_edge_case_documents, generate_text
from tests.support.compare import to_multiset


def _table(folder, name):
    return pq.read_table(f"{folder}/{name}").to_pylist()


def _checksum(ids):
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.fixture(scope="module")
def texts(sample_dir):
    return {
        doc["doc_id"]: doc["text"] for doc in _table(sample_dir, "documents.parquet")
    }


@pytest.fixture(scope="module")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def labels(medium_dir):
    return {label["doc_id"]: label for label in _table(medium_dir, "labels.parquet")}


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.benchmark_overlap, queries.BENCHMARK_OVERLAP_SQL),
        (queries.near_copy_groups, queries.NEAR_COPY_GROUPS_SQL),
    ],
    ids=["benchmark_overlap", "near_copy_groups"],
)
def test_report_matches_reference_sql(spark, medium_dir, query, sql):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{medium_dir}/{table}.parquet'"
        )
    assert to_multiset(query(spark, medium_dir)) == to_multiset(
        connection.sql(sql).fetchall()
    )


def test_archived_pages_reports_sizes_and_digests(spark, sample_dir):
    pages = {
        page["page_id"]: page["html"].encode()
        for page in _table(sample_dir, "pages.parquet")
    }
    digests = {
        i: base64.b32encode(hashlib.sha1(pages[i]).digest()).decode() for i in pages
    }
    expected = [(i, len(pages[i]), digests[i], "response", None) for i in pages]
    assert to_multiset(queries.archived_pages(spark, sample_dir)) == to_multiset(
        expected
    )


def test_stored_tokens_reports_offsets_and_checksums(
    spark, sample_dir, texts, library_ids
):
    expected, start = [], 0
    for doc_id in sorted(texts):
        ids = [*library_ids(texts[doc_id]), 2]
        expected.append((doc_id, start, len(ids), _checksum(ids)))
        start += len(ids)
    assert to_multiset(queries.stored_tokens(spark, sample_dir)) == to_multiset(
        expected
    )


def test_packed_sequence_count_is_near_optimal(spark, sample_dir, texts, library_ids):
    pieces = queries.packed_sequences(spark, sample_dir).collect()
    tokens = {doc_id: [*library_ids(text), 1] for doc_id, text in texts.items()}
    for piece in pieces:
        assert piece.ids_crc32 == _checksum(
            tokens[piece.doc_id][piece.start : piece.start + 4096]
        )
    assert (
        len({piece.sequence_id for piece in pieces})
        < sum(map(len, tokens.values())) / 4096 + 2
    )


def test_repeated_passages_match_brute_force(spark, sample_dir, texts):
    expected = []
    for doc_id, spans in zip(texts, brute_force.repeated_spans(texts.values(), 200)):
        deduped = bytearray(content := texts[doc_id].encode())
        for start, end in reversed(spans):
            del deduped[start:end]
        digest = hashlib.sha256(deduped).hexdigest()
        expected.append(
            (doc_id, len(content), len(content) - len(deduped), len(spans), digest)
        )
    assert to_multiset(queries.repeated_passages(spark, sample_dir)) == to_multiset(
        expected
    )


def test_secret_findings_list_the_pattern_spans(spark, sample_dir, texts):
    for row in queries.secret_findings(spark, sample_dir).collect():
        secrets = brute_force.pattern_secrets(texts[row.doc_id], whole_assignments=True)
        spans = [f"{kind}:{start}:{end}" for kind, start, end in secrets]
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.spans == ",".join(spans)


def test_secret_findings_span_the_whole_assignment(spark, tmp_path):
    # These are fake test credentials.
    text = f'é🙂 Token = "{"ab" * 16}" secret=short api_key:AKIA{"A" * 12}'
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    (row,) = queries.secret_findings(spark, str(tmp_path)).collect()
    assert (row.n_assign, row.n_access, row.n_hex) == (2, 1, 1)
    expected_spans = b"assign:3:44,hex:12:44,assign:59:83,access:67:83"
    assert row.base_sha256 == hashlib.sha256(expected_spans).hexdigest()


def test_quality_is_predicted_for_held_out_documents(spark, medium_dir, labels):
    rows = queries.quality_scores(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    held_out = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id]["quality"] for row in held_out])
        > 0.95
    )


def test_quality_rules_separate_high_and_low_quality_documents(
    spark, medium_dir, labels
):
    rows = (
        queries.quality_verdicts(spark, medium_dir).filter("NOT base_failed").collect()
    )
    kept_by_label = [[], []]
    for row in (row for row in rows if row.doc_id in labels):
        kept_by_label[labels[row.doc_id]["quality"]].append(row.kept)
    assert np.mean(kept_by_label[1]) > 0.99
    assert np.mean(kept_by_label[0]) < 0.25


@pytest.mark.parametrize(
    ("size", "max_bad"), [("sf0.001", 0.4), ("sf0.01", 0.25), ("sf0.1", 0)]
)
def test_quality_rules_keep_held_out_high_quality_documents(
    spark, data_root, tmp_path, size, max_bad
):
    """With fewer trusted texts, more low-quality documents score within the high-quality range."""
    table = pq.read_table(data_root / size / "labels.parquet")
    quality = {label["doc_id"]: label["quality"] for label in table.to_pylist()}
    held_out_ids = {i for i in quality if zlib.crc32(b"%d" % i) % 3 == 1}
    train_labels = table.filter(
        [i not in held_out_ids for i in table["doc_id"].to_pylist()]
    )
    pq.write_table(train_labels, tmp_path / "labels.parquet")
    shutil.copy(data_root / size / "documents.parquet", tmp_path)
    rows = (
        queries.quality_verdicts(spark, str(tmp_path))
        .filter("NOT base_failed")
        .collect()
    )
    good_kept = [
        row.kept
        for row in rows
        if row.doc_id in held_out_ids and quality[row.doc_id] == 1
    ]
    bad_kept = [row.kept for row in rows if quality.get(row.doc_id) == 0]
    assert np.mean(good_kept) > 0.995
    assert np.mean(bad_kept) <= max_bad


def test_toxic_documents_are_flagged(spark, medium_dir, labels):
    scored = queries.toxicity_scores(spark, medium_dir).collect()
    rows = [row for row in scored if row.doc_id in labels]
    assert np.mean([row.toxic == labels[row.doc_id]["toxic"] for row in rows]) > 0.95


def test_each_pipeline_stage_processes_previous_stage_output(
    spark, medium_dir, tmp_path, library_ids
):
    pieces = corpus_pipeline.run(spark, medium_dir, str(tmp_path)).collect()
    outputs = [_table(tmp_path, name) for name, _ in corpus_pipeline.STAGES[:-1]]
    assert all(
        list(docs[0]) == ["doc_id", "text", "lang", "source", "n_chars"]
        for docs in outputs
    )
    filtered, deduped, decontaminated, redacted = (
        {doc["doc_id"]: doc["text"] for doc in docs} for docs in outputs
    )
    assert (
        1000 > len(filtered) > len(deduped) > len(decontaminated) == len(redacted) > 600
    )

    ids = sorted(filtered)
    component_roots = brute_force.near_duplicate_components(
        [filtered[i] for i in ids], 5, 80
    )
    assert set(deduped) == {ids[root] for root in component_roots}
    items = [tuple(item.values()) for item in _table(medium_dir, "benchmark.parquet")]
    hits = brute_force.benchmark_hits(deduped.values(), items, 10)
    assert decontaminated == {
        i: deduped[i] for i, (_, n_hit, _) in zip(deduped, hits) if not n_hit
    }
    ids_with_secrets = {
        i for i in decontaminated if brute_force.pattern_secrets(decontaminated[i])
    }
    assert (
        ids_with_secrets
        == {i for i in redacted if redacted[i] != decontaminated[i]}
        != set()
    )
    assert not any(map(brute_force.pattern_secrets, redacted.values()))
    assert all(doc["n_chars"] == len(doc["text"]) for doc in outputs[-1])

    tokens = {i: [*library_ids(text), 1] for i, text in redacted.items()}
    assert sum(piece.length for piece in pieces) == sum(map(len, tokens.values()))
    for piece in pieces:
        ids = tokens[piece.doc_id][piece.start : piece.start + 4096]
        assert np.frombuffer(piece.ids, "<u4").tolist() == ids


@pytest.mark.parametrize(
    "texts",
    [[], [*EDGE_CASE_TEXTS, generate_text(1, 50_000), *[generate_text(2, 80)] * 2]],
)
def test_every_stage_handles_edge_case_rows_and_empty_input(spark, sample_dir, texts):
    docs = make_edge_case_documents(spark, texts)

    def run_stage(stage):
        return stage(spark, docs, sample_dir).collect()

    with ThreadPoolExecutor() as pool:
        *filtered, pieces = pool.map(run_stage, dict(corpus_pipeline.STAGES).values())
    assert all(to_multiset(rows) <= to_multiset(docs) for rows in filtered)
    assert [len(rows) for rows in filtered[1:]] == (
        [12, 13, 13] if texts else [0, 0, 0]
    )
    assert sum(piece.piece == 0 for piece in pieces) == len(texts)
