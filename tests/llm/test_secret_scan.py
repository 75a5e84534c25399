"""Test secret detection against Python reference regexes. All keys and passwords are fake test data."""

from __future__ import annotations

import re
import string
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import array_contains, col, lit

from fleetvitals.llm import queries, secret_scan
from tests.llm.support import EDGE_CASE_TEXTS, make_df, write_corpus
from tests.support import data_dir, records, collect_tuples

RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
FAKE_API_KEY = "q7ZfX2kLp9VwB4nRt8YcJ3mH"
NON_SECRET_TEXT = """
    internationalization Donaudampfschifffahrtsgesellschaft calculateMonthlyInterestRate MAX_RETRY_BACKOFF_MILLIS
    usr/share/doc/python3/changelog state-of-the-art-benchmark XMLHttpRequestUpload 4111111111111111
    2025-09-01-release-notes snake_case_variable_name counterrevolutionaries AbstractSingletonProxyFactoryBean
    ------------------------ parseUtf8ByteOrderMark
""".split()


def reference_spans(text: str) -> list[tuple]:
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(RULES.items())
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@pytest.fixture(scope="module")
def model(spark):
    docs = queries.read_corpus(spark, data_dir("sf0.01"), "documents")
    return secret_scan.fit_randomness_model(secret_scan.bootstrap_samples(docs))


def test_base_spans_match_reference_regexes(spark, tmp_path):
    rng = Random(15)
    fragments = [
        "token",
        "API_Key",
        "paſſword",
        "toKen",
        "=",
        ": ",
        "'",
        '"',
        " ",
        "\n",
        "é😀",
        "abc",
        "0123456789ab",
        "AKIA",
        "ABCDEFGH",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=40)) for _ in range(600)
    ]
    texts += [
        "token=token = abcdefgh",
        "f" * 23 + " " + "f" * 24,
        "😀 passwd:abcdef " * 20_000,
        "9a" * 100_000,
    ]
    result = records(
        queries.secret_spans(
            spark, write_corpus(tmp_path, documents=list(enumerate(texts)))
        )
    )
    for row, text in zip(result, texts, strict=True):
        spans = reference_spans(text or "")
        expected = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert [row[f"n_{kind}"] for kind in RULES] == [
            sum(span[0] == kind for span in spans) for kind in RULES
        ]
        assert row["base_sha256"] == sha256(",".join(expected).encode()).hexdigest()
        assert [
            span
            for span in row["spans"].split(",")
            if span and not span.startswith("random")
        ] == expected


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    text = f"😀 Token = '{'ab12' * 6}' passwd: short"
    (row,) = records(
        queries.secret_spans(spark, write_corpus(tmp_path, documents=[(0, text)]))
    )
    assert row["base_sha256"] == sha256(b"assign:2:35,hex:11:35").hexdigest()


def test_detects_bare_keys_without_flagging_ordinary_identifiers(spark, model):
    rng = Random(16)
    alphabets = [
        string.ascii_letters + string.digits + extra_chars
        for extra_chars in ("", "+/", "-_")
    ] + [string.ascii_uppercase + "234567"]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(20, 44)))
        for alphabet in alphabets * 100
    ]
    docs = make_df(
        spark,
        "documents",
        [(i, f"é {token}.") for i, token in enumerate(keys + NON_SECRET_TEXT)],
    )
    detections = [
        spans
        for _, spans in collect_tuples(
            secret_scan.scan_secrets(docs, model), "doc_id", "secrets"
        )
    ]
    assert (
        np.mean(
            [
                {"kind": "random", "start": 2, "end": 2 + len(key)} in spans
                for key, spans in zip(keys, detections)
            ]
        )
        > 0.98
    )
    assert [
        name for name, spans in zip(NON_SECRET_TEXT, detections[len(keys) :]) if spans
    ] == []


def test_unseen_prose_has_no_random_spans_and_plan_has_no_python_udf_or_shuffle(
    spark, model, capsys
):
    scanned_df = secret_scan.scan_secrets(
        queries.read_corpus(spark, data_dir("sf0.1"), "documents"), model
    )
    assert scanned_df.filter(array_contains("secrets.kind", "random")).isEmpty()
    scanned_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_log_likelihood_ratio_sign_matches_training_labels(spark):
    samples = spark.createDataFrame(
        [("ababab", True), ("aaaa", False), (None, True), ("zz", None)],
        ["sample", "is_random"],
    )
    llr = secret_scan.fit_randomness_model(samples).log_likelihood_ratio
    random_llr, text_llr, oov_llr = (
        spark.range(1)
        .select(*(llr(lit(text)) for text in ("abab", "aaa", "a b")))
        .first()
    )
    assert text_llr < oov_llr == 0 < random_llr


def test_redaction_merges_overlapping_spans(spark, model):
    cases = {
        f"\ufeff😀 token = '{'ab12' * 8}' and {FAKE_API_KEY}\ufeff": "\ufeff😀 token = '[SECRET]' and [SECRET]\ufeff",
        f"secret: x.{'0' * 24}.y.{'1' * 24}.z!": "secret: [SECRET]!",
        f"é {FAKE_API_KEY}" * 5000: "é [SECRET]" * 5000,
        **{text: text for text in EDGE_CASE_TEXTS[:10]},
    }
    scanned_df = secret_scan.scan_secrets(
        make_df(spark, "documents", [(None, text) for text in cases] * 2, "secrets"),
        model,
    )
    pairs = collect_tuples(
        scanned_df.select(
            "text", secret_scan.redact_spans(col("text"), col("secrets")).alias("clean")
        )
    )
    assert (len(pairs), dict(pairs)) == (2 * len(cases), cases)


def test_log_likelihood_ratio_matches_reference_markov_chains(spark):
    rng = Random(9)
    char_classes = [
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        "+/_-",
    ]
    keys = ["".join(rng.choices("".join(char_classes), k=30)) for _ in range(50)]

    def transition_prob(samples: list[str], prev_char: str, next_char: str) -> float:
        bigrams = [pair for sample in samples for pair in zip(sample, sample[1:])]
        prev_class, next_class = (
            next(chars for chars in char_classes if c in chars)
            for c in (prev_char, next_char)
        )
        successors = [b for a, b in bigrams if a in prev_class]
        class_prob = (
            (sum(b in next_class for b in successors) + 1)
            / (len(successors) + 4)
            / len(next_class)
        )
        pair_prob = (bigrams.count((prev_char, next_char)) + class_prob) / (
            sum(a == prev_char for a, _ in bigrams) + 1
        )
        return 0.3 * class_prob + 0.7 * pair_prob

    training_rows = [(key, True) for key in keys] + [
        (name, False) for name in NON_SECRET_TEXT
    ]
    chains = secret_scan.fit_randomness_model(
        spark.createDataFrame(training_rows, "sample string, is_random boolean")
    )
    tokens_df = spark.createDataFrame(
        [(FAKE_API_KEY,), ("readConfigFile_2",), ("x",)], "token string"
    )
    for token, llr in tokens_df.select(
        "token", chains.log_likelihood_ratio(col("token"))
    ).collect():
        terms = (
            np.log(
                transition_prob(keys, *pair) / transition_prob(NON_SECRET_TEXT, *pair)
            )
            for pair in zip(token, token[1:])
        )
        assert llr == pytest.approx(sum(round(term, 2) for term in terms))
