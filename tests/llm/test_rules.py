"""Tests for the rule-based filters: quality, secret scanning and benchmark decontamination."""

import math
import re
import string

import pytest

from bonusbook.llm.filters import decontamination, quality_rules, secret_scan
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    sort_by_input_order,
    make_edge_case_documents,
    generate_text,
    random_key,
)
from tests.support.compare import get_physical_plan

GOOD_TEXTS = [generate_text(seed, 200) for seed in range(150)]
JUNK_TEXTS = [
    generate_text(seed, 200).upper().replace(" ", "!! ") for seed in range(20)
]


def _has_native_plan(df):
    return not re.search("Python|Pandas|Arrow|Exchange", get_physical_plan(df))


@pytest.fixture(scope="module")
def ratios(spark):
    return quality_rules.fit_ngram_ratios(
        documents(spark, GOOD_TEXTS[:60]),
        make_edge_case_documents(spark, [*GOOD_TEXTS, *JUNK_TEXTS, *EDGE_CASE_TEXTS]),
    )


def test_text_counts_match_brute_force(spark, ratios):
    half_repeated = " ".join(f"w{i}" for i in [*range(45), *range(15)])
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            "a a a",
            "a a a a",
            "x y z 1 x y z",
            "l\n \nl\n \nl\r\nl",
            "#*$%&|<>@ \x0b\x0c\x1c",
        ),
        *(
            generate_text(1, 49),
            generate_text(1, 50),
            half_repeated,
            f"{half_repeated} w15",
            generate_text(2, 40_000) * 2,
        ),
    ]
    scored_df = quality_rules.apply_quality_rules(
        make_edge_case_documents(spark, texts), ratios
    )
    assert _has_native_plan(scored_df)
    for row, text in zip(sort_by_input_order(scored_df), texts, strict=True):
        counts = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        assert (counts, row["a.b `c`"]) == (brute_force.text_counts(text), "theirs")
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)


def test_keeps_text_similar_to_trusted_corpus_and_rejects_junk(spark, ratios):
    scored_df = quality_rules.apply_quality_rules(
        documents(spark, GOOD_TEXTS[60:] + JUNK_TEXTS), ratios
    )
    assert [row.kept for row in sort_by_input_order(scored_df)] == [True] * 90 + [
        False
    ] * 20


@pytest.mark.parametrize("n_edits", [0, 3], ids=["exact", "near"])
@pytest.mark.parametrize("n_trusted", [0, 1, 85])
def test_large_duplicate_cluster_counts_as_one_text(spark, n_trusted, n_edits):
    duplicates = [
        replace_random_words(generate_text(999, 200), seed, n_edits)
        for seed in range(85)
    ]
    docs = documents(spark, GOOD_TEXTS + duplicates + JUNK_TEXTS)

    def fit_and_score(cluster):
        trusted_docs = documents(spark, GOOD_TEXTS[:60] + cluster[:n_trusted])
        ratios = quality_rules.fit_ngram_ratios(
            trusted_docs, documents(spark, GOOD_TEXTS + cluster + JUNK_TEXTS)
        )
        return sort_by_input_order(quality_rules.apply_quality_rules(docs, ratios))

    rows = fit_and_score(duplicates)
    baseline = [row.log_ratio for row in fit_and_score(duplicates[:1])]
    assert [row.kept for row in rows] == [True] * 235 + [False] * 20
    assert [row.log_ratio for row in rows] == pytest.approx(
        baseline, abs=0.01 if n_edits else 0
    )


def test_log_ratio_is_mean_over_unigrams_and_bigrams(spark):
    """The raw corpus has eight n-grams; the trusted corpus has the four from "a b", once each."""
    docs = documents(spark, ["a b", "c d"])
    ratios = quality_rules.fit_ngram_ratios(
        docs.where("doc_id = 0"), docs, prior_count=1
    )
    test_docs = documents(spark, ["a b", "c d", "a z", None])
    scored_df = quality_rules.apply_quality_rules(test_docs, ratios)
    trusted_score = math.log(2 / 1.5)
    raw_only_score = math.log(1 / 1.5)
    expected = pytest.approx(
        [trusted_score, raw_only_score, trusted_score / 2, 0], abs=1e-3
    )
    assert [row.log_ratio for row in sort_by_input_order(scored_df)] == expected


def test_empty_trusted_corpus_gives_zero_log_ratios(spark):
    empty_docs = documents(spark, [])
    ratios = quality_rules.fit_ngram_ratios(empty_docs, documents(spark, JUNK_TEXTS))
    assert ratios == quality_rules.fit_ngram_ratios(empty_docs, empty_docs)
    assert set(ratios.log_ratios) == {0}
    assert quality_rules.apply_quality_rules(empty_docs, ratios).isEmpty()


@pytest.mark.parametrize("n_trusted", [1, 5])
def test_small_trusted_corpus_does_not_reject_good_texts(spark, n_trusted):
    trusted_docs = documents(spark, GOOD_TEXTS[:n_trusted])
    raw_docs = documents(spark, GOOD_TEXTS + JUNK_TEXTS)
    scored_df = quality_rules.apply_quality_rules(
        raw_docs, quality_rules.fit_ngram_ratios(trusted_docs, raw_docs)
    )
    assert all(row.kept for row in sort_by_input_order(scored_df)[: len(GOOD_TEXTS)])


@pytest.fixture(scope="module")
def randomness(spark):
    samples = secret_scan.samples_from_corpus(
        make_edge_case_documents(spark, [*GOOD_TEXTS, *EDGE_CASE_TEXTS])
    )
    return secret_scan.fit_randomness_model(samples)


# These are fake test credentials.
HEX_TOKEN = random_key(1, 32, "0123456789abcdef")
ACCESS_KEY = "AKIA" + random_key(2, 12, string.ascii_uppercase + string.digits)
TEXTS_WITH_SECRETS = [
    f'é🙂 Token" : "{HEX_TOKEN}" and API_KEY={ACCESS_KEY}, {ACCESS_KEY[:-1]} {HEX_TOKEN[:-1]}',
    "password=1234567 passwd  =  '12345678' secret=token:abcdefghi ſecret=abcdefghi",
    f"{HEX_TOKEN}{ACCESS_KEY}{HEX_TOKEN}",
    f"apikey:{HEX_TOKEN}.{HEX_TOKEN}\ntoken =\nabcdefghij {random_key(3, 40)}",
    " é ".join([f"token={HEX_TOKEN}", ACCESS_KEY, "secret=no"] * 3000),
    "f" * 200_000,
]


def test_pattern_spans_match_brute_force_and_redaction_covers_all_spans(
    spark, randomness
):
    texts = [*EDGE_CASE_TEXTS, *TEXTS_WITH_SECRETS, TEXTS_WITH_SECRETS[0]]
    scanned_df = secret_scan.find_secrets(
        make_edge_case_documents(spark, texts), randomness
    )
    redacted_df = secret_scan.redact_secrets(scanned_df, randomness)
    assert _has_native_plan(redacted_df)
    for row, text in zip(sort_by_input_order(redacted_df), texts, strict=True):
        pattern_matches = [secret for secret in row.secrets if secret.kind != "random"]
        assert (pattern_matches, row.spans) == (
            brute_force.pattern_secrets(text),
            "theirs",
        )
        spans = [secret[1:] for secret in row.secrets]
        assert row.text == (text and brute_force.redact(text, spans, "[SECRET]"))


def test_distinguishes_unseen_random_strings_from_identifiers(spark, randomness):
    alphabets = [
        string.ascii_letters + string.digits + "+/",
        string.ascii_uppercase + "234567",
    ]
    keys = [
        random_key(seed, 24 + seed % 20, alphabets[seed % 2]) for seed in range(200)
    ]
    word_lists = [generate_text(seed, 6).split() for seed in range(1000, 1100)]
    identifiers = [
        *map("_".join, word_lists),
        *("".join(map(str.title, words)) for words in word_lists),
    ]
    docs = documents(spark, [f"see {token}." for token in keys + identifiers])
    findings = [
        row.secrets
        for row in sort_by_input_order(secret_scan.find_secrets(docs, randomness))
    ]
    assert (
        sum(
            spans == [("random", 4, 4 + len(key))] for spans, key in zip(findings, keys)
        )
        >= 196
    )
    assert not any(findings[len(keys) :])


def test_keys_are_found_and_redacted_inside_urls_and_assignments(spark, randomness):
    # The keys and URLs are fake test data.
    path, name = (sep.join(generate_text(7, 30).split()) for sep in "/_")
    templates = [
        f"é https://example.com/{path}/{{0}}",
        f"{name}={{0}}",
        f"{{0}}/{path}",
        f"🙂 {path}/{{0}}/{path}/{name}={{1}}/{path}.",
    ]
    keys = [(random_key(seed, 32), random_key(seed + 100, 24)) for seed in range(25)]
    cases = [
        (template.format(*pair), pair[: template.count("{")])
        for template in templates
        for pair in keys
    ]
    scanned_df = secret_scan.find_secrets(
        documents(spark, [text for text, _ in cases]), randomness
    )
    for row, (text, embedded_keys) in zip(
        sort_by_input_order(secret_scan.redact_secrets(scanned_df, randomness)), cases
    ):
        for key, secret in zip(embedded_keys, row.secrets, strict=True):
            assert key in text[secret.start : secret.end]
            assert secret.end - secret.start <= len(key) + 12
        assert row.text == brute_force.redact(
            text, [s[1:] for s in row.secrets], "[SECRET]"
        )


def test_randomness_model_without_samples_has_zero_log_ratios(spark):
    untrained = secret_scan.fit_randomness_model(
        secret_scan.samples_from_corpus(documents(spark, []))
    )
    assert set(untrained.log_ratios) == {0}
    assert secret_scan.find_secrets(documents(spark, []), untrained).isEmpty()


QUESTION = generate_text(1, 30)
BENCHMARK_ITEMS = [
    *(
        (10, QUESTION),
        (9, QUESTION.upper()),
        (9, QUESTION),
        (2, "Émile's X-ray"),
        (3, "solo"),
    ),
    *((4, None), (5, "?!"), (None, "no id here"), (6, generate_text(2, 3000))),
]
CONTAMINATED_TEXTS = [
    *EDGE_CASE_TEXTS,
    *(" ".join(QUESTION.split()[5:end]) for end in (14, 15, 15, 30)),
    " ".join(QUESTION.split()[:5]),
    " ".join(QUESTION.split()[5:10]),
    f"é {QUESTION.title().replace(' ', ', ')}! Solo solos; no id here",
    *(
        "émile s x ray",
        "Émile S x_RAY",
        generate_text(3, 80_000) + " " + generate_text(2, 3000)[-200:],
    ),
]


@pytest.mark.parametrize("shard_bytes", [2**24, 6000])
def test_benchmark_hits_match_brute_force(spark, shard_bytes):
    benchmark = spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")
    docs = make_edge_case_documents(spark, CONTAMINATED_TEXTS)
    scanned_df = decontamination.find_contamination(docs, benchmark, 10, shard_bytes)
    rows = sort_by_input_order(scanned_df)
    expected = brute_force.benchmark_hits(CONTAMINATED_TEXTS, BENCHMARK_ITEMS, 10)
    assert [(row.n_words, row.n_hit, row.item_ids) for row in rows] == expected
    assert all(
        row.contaminated == (row.n_hit > 0) and row.hits == "theirs" for row in rows
    )


def test_contaminated_documents_are_redacted_or_dropped(spark):
    benchmark = spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")
    docs = documents(spark, [f"é: {QUESTION}. Fine, solo!", "clean", None])
    scanned_df = decontamination.find_contamination(docs, benchmark)
    assert "Exchange" not in get_physical_plan(scanned_df)
    redacted = [
        row.text
        for row in sort_by_input_order(decontamination.redact_contamination(scanned_df))
    ]
    assert redacted == ["é: [removed]. Fine, [removed]!", "clean", None]
    assert [
        row.doc_id
        for row in sort_by_input_order(decontamination.drop_contaminated(scanned_df))
    ] == [1, 2]


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    original_window_hashes = decontamination.window_hashes
    monkeypatch.setattr(
        decontamination,
        "window_hashes",
        lambda *args: original_window_hashes(*args) * 0,
    )
    index = decontamination.BenchmarkIndex(["1", "2"], ["a b c", "d e f"], 3)
    assert index.scan([b"a b d", b"x d e f"])["item_ids"] == [[], ["2"]]


def test_empty_corpus_or_benchmark_returns_no_hits(spark):
    benchmark = spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")
    assert decontamination.find_contamination(documents(spark, []), benchmark).isEmpty()
    row = decontamination.find_contamination(
        documents(spark, ["solo"]), benchmark.limit(0)
    ).first()
    assert (row.n_words, row.contaminated) == (1, False)
