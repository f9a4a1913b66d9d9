"""Tests for spelling variant grouping against a brute-force pairwise reference. All words are synthetic."""

import re
from collections import Counter
from random import Random

import pytest

from foldgrade.llm import queries
from foldgrade.llm.spelling_variants import group_variants, extract_word_occurrences
from foldgrade.llm.word_trie import with_shared_paths
from foldgrade.session import create_small_df
from tests.llm.corpus import documents, make_edge_case_documents, write_tables
from tests.support import assert_rows_equal, collect_rows


def is_within_one_edit(word: str, other: str) -> bool:
    shorter, longer = sorted((word, other), key=len)
    if word == other or len(longer) - len(shorter) > 1:
        return False
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return (
        longer[prefix_len + 1 :]
        == shorter[prefix_len + (len(shorter) == len(longer)) :]
    )


def brute_force_variants(
    words: list[str], min_length: int = 5, min_count: int = 3
) -> list[tuple]:
    counts = {
        word: n
        for word, n in Counter(words).items()
        if len(word) >= min_length and n >= min_count
    }
    neighbors = {
        word: sorted(other for other in counts if is_within_one_edit(word, other))
        for word in counts
    }
    top_neighbors = {
        word: max(others, key=counts.get, default=word)
        for word, others in neighbors.items()
    }
    parents = {
        word: neighbor
        for word, neighbor in top_neighbors.items()
        if counts[neighbor] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return [
        (
            word,
            parents.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(parents.get(word)),
        )
        for word, n in counts.items()
    ]


def make_occurrences_df(spark, words: list):
    return create_small_df(
        spark,
        [(word, "x", "y") for word in words],
        "word STRING, n STRING, root STRING",
    )


@pytest.mark.parametrize("letters_per_stretch", [1_000_000, 150])
def test_dense_vocabulary_with_repeated_characters_and_ties(spark, letters_per_stretch):
    rng = Random(0)
    words = ["".join(rng.choices("aab\n𝔘￿", k=rng.randint(0, 5))) for _ in range(3_000)]
    variants_df = group_variants(
        make_occurrences_df(spark, [*words, None]),
        0,
        1,
        letters_per_stretch=letters_per_stretch,
    )
    assert_rows_equal(variants_df, brute_force_variants(words, 0, 1))


def test_long_chains_exact_ratios_and_very_long_words(spark):
    chain = [
        "b" * step + "a" * (10 - step) for step in range(10) for _ in range(3 << step)
    ]
    long_word = "ab" * 100_000
    words = [
        *chain,
        *["hello"] * 7,
        *["hallo"] * 4,
        *[long_word] * 6,
        *[long_word[:-1], f"{long_word[:9]}c{long_word[9:]}"] * 3,
    ]
    expected = brute_force_variants(words)
    assert ("a" * 10, "b" + "a" * 9, "b" * 9 + "a", 3, 1, 6) in expected
    assert_rows_equal(group_variants(make_occurrences_df(spark, words)), expected)


def test_equal_prefixes_share_node_id_across_partitions(spark):
    rng = Random(1)
    words = {
        "x" * rng.choice([0, 70]) + "".join(rng.choices("abc", k=5)) for _ in range(300)
    }
    paths_df = with_shared_paths(
        create_small_df(spark, zip(words), "word STRING"), "word", "path", 500
    )
    rows = sorted(collect_rows(paths_df), key=lambda row: row[2])
    assert [row[0] for row in rows] == sorted(words)
    prefix_nodes = {
        (word[:depth], node)
        for word, path, _ in rows
        for depth, node in enumerate(path)
    }
    assert (
        len(prefix_nodes)
        == len({prefix for prefix, _ in prefix_nodes})
        == len({node for _, node in prefix_nodes})
    )
    prefix_counts = Counter(
        word[:depth] for word in words for depth in range(len(word) + 1)
    )
    assert all(
        len(path) > len(word) or prefix_counts[word[: len(path)]] == 1
        for word, path, _ in rows
    )


def test_word_extraction_lowercases_only_ascii_letters(spark):
    rows = [*make_edge_case_documents(), (9, "ÉCOLE école×2 naïve\N{KELVIN SIGN}x İs")]
    expected = Counter(
        (doc_id, word.encode().lower().decode())
        for doc_id, text in rows
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    )
    assert (
        Counter(collect_rows(extract_word_occurrences(documents(spark, rows, "word"))))
        == expected
    )


@pytest.mark.parametrize("copies", [0, 3])
def test_spelling_variants_query(spark, tmp_path, copies):
    rows = [(1, "Colour, color; COLOR! col"), (2, None), (None, "")] * copies
    expected = brute_force_variants(["colour", "color", "color"] * copies)
    assert_rows_equal(
        queries.spelling_variants(spark, write_tables(tmp_path, rows)), expected
    )
