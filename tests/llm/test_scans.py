"""Tests for PII and secret detection. All names, addresses, numbers and credentials are synthetic."""

import math
import re
from collections import Counter
from dataclasses import replace
from hashlib import sha256
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from foldgrade.llm import inputs, queries, randomness
from foldgrade.llm.crf import Crf, Graph
from foldgrade.llm.pii import find_pii
from foldgrade.llm.pii_examples import generate_synthetic_examples
from foldgrade.llm.pii_patterns import find_pattern_spans
from foldgrade.llm.secret_scan import THRESHOLDS, compute_class_thresholds, scan_secrets
from foldgrade.session import create_small_df
from tests.llm.corpus import documents, read_texts
from tests.support import assert_rows_equal, data_dir, collect_rows


def is_luhn_valid(number):
    doubled = "".join(
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(number))
    )
    return sum(map(int, doubled)) % 10 == 0


def extract_digits(match):
    return re.sub(r"\D", "", match[0])


IDENTIFIER_TERMS = "get set user name value index buffer stream reader factory handler request config table item"

PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 12 <= len(extract_digits(match)) <= 19
        and is_luhn_valid(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 32),
}


def reference_spans(text, rules):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]


def report(text, rules):
    spans = sorted(reference_spans(text, rules), key=lambda span: span[1])
    counts = Counter(span[0] for span in spans)
    serialized = ",".join(":".join(map(str, span)) for span in spans)
    return *(counts[kind] for kind in rules), sha256(serialized.encode()).hexdigest()


def quoted(text, spans):
    return [(span["kind"], text[span["start"] : span["end"]]) for span in spans]


@pytest.mark.parametrize(
    ("query", "kinds"),
    [(queries.personal_data, PII_RULES), (queries.secrets, SECRET_RULES)],
)
def test_queries_preserve_regex_spans_and_rarely_flag_clean_texts(
    spark, corpus, query, kinds
):
    rows = collect_rows(query(spark, corpus))
    assert_rows_equal(
        [row[:-1] for row in rows],
        [(doc_id, *report(text, kinds)) for doc_id, text in read_texts(corpus)],
    )
    for *_, digest, spans in rows:
        regex_spans = ",".join(
            span for span in spans.split(",") if span.partition(":")[0] in kinds
        )
        assert sha256(regex_spans.encode()).hexdigest() == digest
    clean_doc_spans = [row[-1] for row in rows if not any(row[1:-2])]
    assert sum(map(bool, clean_doc_spans)) <= 0.01 * len(clean_doc_spans)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [*"a_@.. -+()01é", "b.c", "256", "1.2.3.4", "4111 1111 ", "1111"]
        )
    ).map("".join)
)
def test_linear_time_patterns_match_reference_regexes(text):
    assert find_pattern_spans(text) == reference_spans(text, PII_RULES)


def test_long_repetitive_inputs_scan_in_linear_time(tagger):
    texts = [
        "a" * 500_000 + " @",
        "1" * 500_000,
        "1 " * 100_000,
        "0" * 5_000 + ".0.0.1",
        "@a.b " * 50_000,
    ]
    spans_per_text = tagger.spans(pa.array(texts)).to_pylist()
    assert [
        sum(span["kind"] in PII_RULES for span in spans) for spans in spans_per_text
    ] == [0, 0, 0, 1, 0]


def test_skip_edges_propagate_labels_to_distant_mentions(tagger):
    uncued_text = "it was with Quillon that the work is done, and so on é. Quillon was there as well."
    title_text = f"we met Dr. Quillon and {uncued_text}"
    email_text = f"write to quillon.7@example.org as {uncued_text}"
    texts = [uncued_text, title_text, email_text]
    actual = [
        quoted(text, spans)
        for text, spans in zip(texts, tagger.spans(pa.array(texts)).to_pylist())
    ]
    name = ("name", "Quillon")
    assert actual == [[], [name] * 3, [("email", "quillon.7@example.org"), name, name]]
    linear_chain_tagger = replace(
        tagger, crf=Crf(tagger.crf.unary, tagger.crf.pairwise * [[[1]], [[0]]])
    )
    assert quoted(
        title_text, linear_chain_tagger.spans(pa.array([title_text]))[0].as_py()
    ) == [name]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "we met Dr. Quillon and it was with quillon that the work is done",
            ["Quillon", "quillon"],
        ),
        (
            "write to jsmith@example.org with username: jsmith in it",
            ["jsmith@example.org", "jsmith"],
        ),
        ("it has username: jsmith and that is all", ["jsmith"]),
        (
            "we met Dr. 王伟 and it was with 王伟 that the work is done",
            ["王伟", "王伟"],
        ),
        ("we met Dr. राम and it was with राम that the work is done", ["राम", "राम"]),
        ("it was with quillon that we handle the work", []),
    ],
)
def test_labels_uncapitalized_mentions(tagger, text, expected):
    assert [
        word for _, word in quoted(text, tagger.spans(pa.array([text]))[0].as_py())
    ] == expected


def test_tagger_precision_and_recall_on_held_out_examples(spark, tagger):
    docs = inputs.read(spark, data_dir("sf0.01"), "documents")
    held_out_df = (
        generate_synthetic_examples(docs, 2_400)
        .exceptAll(generate_synthetic_examples(docs))
        .withColumnRenamed("spans", "given")
    )
    expected, predicted = set(), set()
    for row_index, (_, gold_spans, spans) in enumerate(
        find_pii(held_out_df, tagger).collect()
    ):
        regex_offsets = {
            offset
            for span in spans
            if span.kind in PII_RULES
            for offset in range(span.start, span.end)
        }
        expected |= {
            (row_index, span.kind, span.start)
            for span in gold_spans
            if span.start not in regex_offsets
        }
        predicted |= {
            (row_index, span.kind, span.start)
            for span in spans
            if span.kind not in PII_RULES
        }
    assert len(expected) > 500 and len(expected & predicted) >= 0.9 * max(
        len(expected), len(predicted)
    )


def test_sentence_initial_word_with_name_like_suffix_is_not_tagged(tagger):
    first_words = ["Chosen", "Reason", "Cotton", "Barley", "Human", "Smaller"]
    texts = pa.array(
        [f"It rained. {word} goods were sold there." for word in first_words]
    )
    assert tagger.spans(texts).to_pylist() == [[]] * len(first_words)


def test_beliefs_are_independent_of_edge_batch_size(monkeypatch):
    rng = np.random.default_rng(1)
    crf = Crf(rng.normal(size=(3, 9)) * 30, rng.normal(size=(2, 3, 3)))
    graph = Graph(rng.integers(0, 9, (2, 50)), list(rng.integers(0, 50, (2, 2, 60))))
    single_batch_result = crf.infer(graph)
    monkeypatch.setattr("foldgrade.llm.crf._EDGES_AT_ONCE", 7)
    for expected, actual in zip(single_batch_result, crf.infer(graph)):
        assert np.abs(actual - expected).max() < 1e-3


def test_beliefs_are_exact_on_tree_and_approximate_on_loopy_graph():
    rng = np.random.default_rng(0)
    crf = Crf(rng.normal(size=(3, 4)), rng.normal(size=(2, 3, 3)) / 2)
    for skip_edges, tolerance in (([[0], [3]], 1e-5), ([[0, 2], [3, 3]], 0.02)):
        graph, exact_marginals = (
            Graph(
                np.arange(4)[None], [np.array([[0, 1], [1, 2]]), np.array(skip_edges)]
            ),
            np.zeros((3, 4)),
        )
        for labels in map(np.array, product(range(3), repeat=4)):
            pairwise_score = sum(
                weights[labels[src], labels[dst]].sum()
                for weights, (src, dst) in zip(crf.pairwise, graph.edges)
            )
            exact_marginals[labels, range(4)] += np.exp(
                crf.unary[labels, range(4)].sum() + pairwise_score
            )
        assert (
            np.abs(
                crf.infer(graph)[0] - exact_marginals / exact_marginals.sum(axis=0)
            ).max()
            < tolerance
        )


def test_secret_patterns_match_reference_regexes(spark, tagger):
    rng = Random(0)
    fragments = [
        *" =:\"'𝔘é\nx",
        "Token",
        "API_key",
        "paſſwd",
        "secret=",
        "AKIA",
        "AB12CD34",
        "0a1b2c3d4e5f6a7b",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(1_500)] + [
        "token=abcdefgh " * 30_000,
        "f" * 300_000,
    ]
    docs = documents(spark, enumerate(texts), "spans", "known", "tested")
    for doc_id, spans in scan_secrets(docs).collect():
        regex_spans = [tuple(span) for span in spans if span.kind in SECRET_RULES]
        assert regex_spans == sorted(
            reference_spans(texts[doc_id], SECRET_RULES), key=lambda span: span[1]
        )
    assert find_pii(docs, tagger).columns == docs.columns


def chi_squared_deviation(values, n_bins):
    expected_count = len(values) / n_bins
    variance = 2 / (9 * (n_bins - 1))
    statistic = (
        (np.bincount(values, minlength=n_bins) - expected_count) ** 2 / expected_count
    ).sum()
    return ((statistic / (n_bins - 1)) ** (1 / 3) - 1 + variance) / math.sqrt(variance)


def test_randomness_p_values_match_reference_formulas(spark):
    rng = Random(1)
    normal_sf = lambda z: math.erfc(z / math.sqrt(2)) / 2
    tokens = [
        "".join(rng.choices(alphabet, k=150))
        for alphabet in randomness.ALPHABETS.values()
    ] + ["a1" * 15, "0123456789abcdef"]
    encodings_df = documents(spark, enumerate(tokens)).select(
        "text", randomness.encoding(F.col("text")).alias("name")
    )
    rows = encodings_df.withColumn(
        "p", randomness.p_values(F.col("text"), F.col("name"))
    ).collect()
    assert [row.name for row in rows] == [*randomness.ALPHABETS, "hex", "hex"]
    for token, encoding, actual in rows:
        values = np.array(
            [randomness.ALPHABETS[encoding].index(char) for char in token]
        )
        alphabet_size = len(randomness.ALPHABETS[encoding])
        n_pairs = len(token) - 1
        standardized = (values - np.arange(alphabet_size).mean()) / np.arange(
            alphabet_size
        ).std()
        expected = [
            normal_sf(chi_squared_deviation(values, alphabet_size)),
            normal_sf(chi_squared_deviation(4 * values // alphabet_size, 4)),
            2
            * normal_sf(
                abs(np.diff(standardized > 0).sum() - n_pairs / 2)
                / math.sqrt(n_pairs / 4)
            ),
            2
            * normal_sf(abs(standardized[1:] @ standardized[:-1]) / math.sqrt(n_pairs)),
        ]
        assert np.allclose(actual, expected, atol=1e-6)


def reference_threshold(p_values, max_fdr):
    n_upper_half = sum(p >= 0.5 for p in p_values)
    estimated_n_random = 2 * (n_upper_half + math.sqrt(n_upper_half) + 1)
    for threshold in THRESHOLDS:
        n_passed = sum(p >= threshold for p in p_values)
        if (
            n_passed
            and n_passed - estimated_n_random * (1 - threshold) <= max_fdr * n_passed
        ):
            return threshold
    return None


def test_class_thresholds_match_reference(spark):
    rng = Random(3)
    p_values_by_class = {
        f"{n_keys}:{n_names}:{max_p}": [
            rng.random() * (1 if i < n_keys else max_p) for i in range(n_keys + n_names)
        ]
        for n_keys, n_names, max_p in product(
            [0, 5, 300], [0, 40, 900], [0.00001, 0.02, 0.12, 0.45]
        )
    } | {"ties": [*THRESHOLDS, 0.5] * 9}
    rows = [
        (name, digest, p)
        for name, p_values in p_values_by_class.items()
        for digest, p in enumerate(p_values)
    ]
    p_values_df = create_small_df(
        spark, rows + rows[::3], "class STRING, digest BIGINT, p DOUBLE"
    )
    expected = {
        name: reference_threshold(p_values, 0.05)
        for name, p_values in p_values_by_class.items()
    }
    assert len(set(expected.values())) > 3
    assert_rows_equal(
        compute_class_thresholds(p_values_df, 0.05),
        [pair for pair in expected.items() if pair[1]],
    )


def test_detects_random_keys_among_many_identifiers(spark):
    rng = Random(2)
    terms = IDENTIFIER_TERMS.split()
    identifiers = [
        "".join(term.title() for term in rng.sample(terms, rng.randint(4, 8)))
        for _ in range(4_000)
    ]
    paths = ["/".join(rng.sample(terms, 5)) + str(i) for i in range(1_000)]
    alphabets = [
        randomness.ALPHABETS[name]
        for name in ("upper_hex", "base32", "base36", "base64", "base64url")
    ]
    keys = {
        "".join(rng.choices(alphabet, k=length))
        for alphabet in alphabets
        for length in (24, 40, 64)
        for _ in range(20)
    }
    texts = [f"see {token} here" for token in [*identifiers, *paths, *keys]]
    rows = scan_secrets(documents(spark, enumerate(texts))).collect()
    detected = {
        value for doc_id, spans in rows for _, value in quoted(texts[doc_id], spans)
    }
    assert len(detected & keys) >= 0.9 * len(keys) and len(
        detected - keys
    ) <= 0.1 * len(detected)
