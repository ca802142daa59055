"""Tests for tokenisation, range coding, token files and sequence packing."""

import io
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bonusbook.llm.common import tokenizer as tokenizers
from bonusbook.llm.formats import packing, range_coder, token_files
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    make_edge_case_ids,
    generate_text,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(seed, seed * 7) for seed in range(30)),
    generate_text(0, 60_000),
    "one",
]
EDGE_CASE_FRAGMENTS = [*"aJs'.,=<|>7 \n\t\x1c\x85éÉß×àíΣ̸́̌ \0", "<|endoftext|>", "'LL"]


def _ids(content):
    return np.frombuffer(content, "<u4").tolist()


@pytest.fixture(scope="module")
def word_encoder(tokenizer_file):
    return tokenizers.create_encoder(tokenizer_file.read_text(encoding="utf-8"))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2)).map(
            "".join
        )
    )
)
def test_word_encoder_matches_full_text_encoding(word_encoder, library_ids, texts):
    assert isinstance(word_encoder, tokenizers.WordEncoder)
    ids, lengths = word_encoder.encode([text.encode() for text in texts])
    assert ids.tolist() == [token for text in texts for token in library_ids(text)]
    assert lengths.tolist() == [len(library_ids(text)) for text in texts]


def test_full_word_cache_does_not_change_token_ids(
    tokenizer_file, library_ids, monkeypatch
):
    monkeypatch.setattr(tokenizers._WordCache, "SLOT_BITS", 4)
    monkeypatch.setattr(tokenizers._WordCache, "ROOM", 500)
    encoder = tokenizers.create_encoder(tokenizer_file.read_text(encoding="utf-8"))
    for text in [*TEXTS[10:30], "x" * 5000]:
        assert encoder.encode([text.encode()])[0].tolist() == library_ids(text)


def test_whitespace_preserving_tokenizer_encodes_full_texts(tokenizer_file):
    tokenizer_json = tokenizer_file.with_name("byte_bpe_50k.json").read_text(
        encoding="utf-8"
    )
    encoder = tokenizers.create_encoder(tokenizer_json)
    assert (
        encoder.tokenizer.decode(encoder.encode([b"Two  Words\n"])[0].tolist())
        == "Two  Words\n"
    )


@pytest.mark.parametrize("count", [1, 2, 511, 513, 40_000])
@pytest.mark.parametrize("vocabulary", [1, 3, 50_000, range_coder.MAX_VOCABULARY])
def test_range_coding_is_lossless(count, vocabulary):
    rng = np.random.default_rng(count)
    ids = np.where(
        rng.random(count) < 0.5, vocabulary - 1, rng.integers(0, vocabulary, count)
    )
    encoded = range_coder.encode(ids.astype("<u4"), vocabulary)
    assert (range_coder.decode(encoded, count, vocabulary) == ids).all()


def test_range_coder_uses_each_context_order():
    """The three streams need order-0, order-1 and order-2 contexts, respectively, to compress."""
    skewed = np.random.default_rng(0).integers(0, 16, 60_000)
    cycle = np.arange(60_000) % 1000
    recurrence = [0, 1]
    for _ in range(60_000):
        recurrence.append((recurrence[-1] + 19 * recurrence[-2]) % 31)
    for ids, max_bits_per_token in [
        (skewed, 4.6),
        (cycle, 1.0),
        (np.array(recurrence), 1.0),
    ]:
        encoded = range_coder.encode(ids.astype("<u4"), 1000)
        assert (range_coder.decode(encoded, len(ids), 1000) == ids).all()
        assert 8 * len(encoded) / len(ids) < max_bits_per_token


@pytest.fixture(scope="module")
def token_folder(spark_at_scale, tokenizer, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("token files")
    docs = make_edge_case_documents(spark_at_scale, TEXTS)
    token_files.write_token_files(
        docs.union(docs), str(output_dir), tokenizer, 2, block_tokens=1000
    )
    return output_dir


def test_token_files_contain_all_rows_in_doc_id_order(spark, token_folder, library_ids):
    rows = (
        token_files.read_token_files(spark, str(token_folder))
        .orderBy("start")
        .collect()
    )
    expected = [
        (i, *library_ids(text), 2)
        for i, text in zip(make_edge_case_ids(len(TEXTS)), TEXTS)
    ]
    assert Counter((row.doc_id, *_ids(row.ids)) for row in rows) == Counter(
        2 * expected
    )
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows])[:-1],
    ]
    sort_keys = [(row.doc_id is not None, row.doc_id) for row in rows]
    assert sort_keys == sorted(sort_keys)
    assert len(list(token_folder.glob("*.tokens"))) > 1


def test_blocks_decode_independently_and_corruption_is_detected(token_folder):
    contents = sorted(
        (file.read_bytes() for file in token_folder.glob("*.tokens")), key=len
    )
    concatenated_blocks = list(
        token_files.read_blocks(io.BytesIO(contents[1] + contents[0]))
    )
    (single_block,) = token_files.read_blocks(io.BytesIO(contents[0]))
    assert (concatenated_blocks[-1].ids == single_block.ids).all()
    for position in [*range(30), *range(30, len(contents[0]), 97)]:
        # Deliberately flip one bit to simulate corruption.
        corrupted = bytearray(contents[0])
        corrupted[position] ^= 4
        for content in (corrupted, contents[0][: position + 1][:-1] or b"T"):
            with pytest.raises(token_files.CorruptBlockError):
                list(token_files.read_blocks(io.BytesIO(content)))


def test_write_token_files_rejects_non_empty_directory(spark, token_folder, tokenizer):
    with pytest.raises(FileExistsError):
        token_files.write_token_files(
            documents(spark, ["a"]), str(token_folder), tokenizer, 2
        )


def test_empty_input_produces_no_tokens_or_sequences(spark, tokenizer, tmp_path):
    token_files.write_token_files(documents(spark, []), str(tmp_path), tokenizer, 2)
    assert token_files.read_token_files(spark, str(tmp_path)).isEmpty()
    assert packing.pack(
        packing.split_documents(documents(spark, []), tokenizer, 1, 64), 64
    ).isEmpty()


@pytest.mark.parametrize("seed", range(30))
def test_subset_sum_solution_is_optimal(seed):
    rng = random.Random(seed)
    lengths = rng.choices(range(5, 40), k=9)
    capacity = rng.randint(0, 120)
    solution = packing.solve_subset_sum(
        Counter(sorted(lengths, reverse=True)), capacity
    )
    sums = (sum(subset) for size in range(10) for subset in combinations(lengths, size))
    assert solution <= Counter(lengths)
    assert sum(solution.elements()) == max(total for total in sums if total <= capacity)


def test_minimum_slack_uses_fewer_bins_than_first_fit():
    """First fit would put both length-4 pieces in the same bin and need three bins in total."""
    assert list(packing.plan_bins({4: 2, 3: 4}, 10)) == [({4: 1, 3: 2}, 2)]


def test_packing_includes_each_token_once_with_little_unused_capacity(
    spark_at_scale, tokenizer, library_ids
):
    docs = make_edge_case_documents(spark_at_scale, TEXTS)
    pieces_df = packing.split_documents(docs.union(docs), tokenizer, 1, 256)
    packed_df = packing.pack(
        pieces_df.selectExpr("*", "'x' AS offset", "'theirs' AS row"), 256
    )
    sequences = {
        row.sequence_id: _ids(row.ids)
        for row in packing.assemble_sequences(packed_df).collect()
    }

    expected = Counter()
    for doc_id, text in zip(make_edge_case_ids(len(TEXTS)), TEXTS):
        ids = [*library_ids(text), 1]
        for piece, start in enumerate(range(0, len(ids), 256)):
            expected[doc_id, piece, start, *ids[start : start + 256]] += 2
    actual = Counter()
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_df.collect(), key=lambda row: row.offset):
        assert (row.offset, row.row) == (sequence_lengths[row.sequence_id], "theirs")
        sequence_lengths[row.sequence_id] += row.length
        ids = sequences[row.sequence_id][row.offset : row.offset + row.length]
        actual[row.doc_id, row.piece, row.start, *ids] += 1
    assert actual == expected
    assert max(sequence_lengths.values()) == 256
    assert len(sequence_lengths) <= sum(sequence_lengths.values()) / 256 + 2


def test_pack_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack(spark.sql("SELECT explode(array(0, 5, 9, NULL)) AS length"), 8)
