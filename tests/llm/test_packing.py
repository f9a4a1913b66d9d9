"""Test packing against a sequential reference implementation, and check that token ids round-trip."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from foldgrade.llm import inputs, queries
from foldgrade.llm.packing import assemble_sequences, chunk_documents, pack
from foldgrade.llm.packing_plan import PackingPlan
from foldgrade.llm.token_encoder import TokenEncoder
from foldgrade.session import create_small_df
from tests.llm.corpus import documents, read_texts
from tests.support import assert_rows_equal, collect_rows

TOKENIZER_FILE = "word_bpe_49k.json"


def reference_bin_fills(lengths: list[int], capacity: int) -> list[int]:
    """Pack the items sequentially and return the sorted bin loads."""
    large = sorted(length for length in lengths if 3 * length > capacity)
    loads = []
    while large:
        loads.append(large.pop())
        if paired_length := max(
            (length for length in large if loads[-1] + length <= capacity), default=0
        ):
            large.remove(paired_length)
            loads[-1] += paired_length
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if best_fit_load := max(
            (load for load in loads if load + length <= capacity), default=0
        ):
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    return sorted(loads)


def assert_packed(packed_rows: list[tuple], capacity: int) -> None:
    """Assert that rows ending in (length, bin, offset) fill their bins as :func:`reference_bin_fills` does."""
    bins = defaultdict(list)
    for *_, length, bin_id, offset in packed_rows:
        bins[bin_id].append((offset, length))
    assert sorted(bins) == list(range(len(bins)))
    loads = []
    for offsets, lengths in (zip(*sorted(items)) for items in bins.values()):
        *starts, load = accumulate(lengths, initial=0)
        assert list(offsets) == starts
        loads.append(load)
    assert sorted(loads) == reference_bin_fills(
        [row[-3] for row in packed_rows], capacity
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.integers(1, 30), st.data())
def test_plan_matches_sequential_packing(capacity, data):
    counts = data.draw(st.dictionaries(st.integers(1, capacity), st.integers(1, 9)))
    lengths = list(Counter(counts).elements())
    ranks = [lengths[:index].count(length) for index, length in enumerate(lengths)]
    placements = PackingPlan(Counter(lengths), capacity).locate(
        np.array(lengths, int), np.array(ranks, int)
    )
    assert_packed(list(zip(lengths, *placements)), capacity)


def test_plan_is_near_optimal_for_a_trillion_items():
    counts = {
        length: int(2e9 * np.exp(-length / 500)) + length for length in range(1, 2_049)
    }
    lower_bound = sum(length * count for length, count in counts.items()) / 2_048
    assert lower_bound <= PackingPlan(counts, 2_048).n_bins < 1.001 * lower_bound


def test_documents_are_chunked_and_packed(spark, corpus):
    tokenizer = Tokenizer.from_file(inputs.get_tokenizer_path(TOKENIZER_FILE))
    expected = []
    for doc_id, text in read_texts(corpus):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        chunks = enumerate(np.split(ids, range(2_048, len(ids), 2_048)))
        expected += [
            (doc_id, index, 2_048 * index, len(chunk), zlib.crc32(chunk))
            for index, chunk in chunks
        ]
    actual = collect_rows(queries.packed_sequences(spark, corpus))
    assert_rows_equal([row[:5] for row in actual], expected)
    assert_packed([(row[3], *row[5:]) for row in actual], 2_048)


def test_documents_round_trip_through_sequences(spark):
    rows = [(doc_id, "a " * doc_id) for doc_id in range(18)]
    encoder = TokenEncoder.load(inputs.get_tokenizer_path(TOKENIZER_FILE), end_id=0)
    chunks_df = chunk_documents(documents(spark, rows, "length", "ids"), encoder, 8)
    restored = defaultdict(dict)
    for _, n_tokens, ids, segments in assemble_sequences(pack(chunks_df, 8)).collect():
        assert len(ids) == 4 * n_tokens <= 32
        for offset, length, doc_id, chunk_index in segments:
            restored[doc_id][chunk_index] = np.frombuffer(ids, "<u4")[
                offset : offset + length
            ].tolist()
    token_id = restored[1][0][0]
    for doc_id, _ in rows:
        tokens = [token_id] * doc_id + [0]
        assert restored[doc_id] == {
            start // 8: tokens[start : start + 8] for start in range(0, len(tokens), 8)
        }


@pytest.mark.parametrize("items_per_slice", [1_000, 7])
def test_handles_skew_duplicates_invalid_lengths_and_column_name_collisions(
    spark, items_per_slice
):
    items = (
        [(f"d{n}", n % 9 + 1) for n in range(90)] + [("copy", 4)] * 60 + [(None, 10)]
    )
    invalid_items = [("misfit", length) for length in (None, 0, -1, 11)]
    df = create_small_df(spark, items + invalid_items, "`a.name` STRING, length BIGINT")
    packed_df = pack(
        df.selectExpr("*", "'x' AS offset", "1 AS rank", "2 AS size"),
        10,
        items_per_slice,
    )
    assert packed_df.columns == [
        "a.name",
        "length",
        "offset",
        "rank",
        "size",
        "sequence_id",
    ]
    actual = collect_rows(
        packed_df.select("`a.name`", "length", "sequence_id", "offset")
    )
    assert_rows_equal([row[:2] for row in actual], items + invalid_items)
    assert_rows_equal(
        [row for row in actual if row[0] == "misfit"],
        [(*row, None, None) for row in invalid_items],
    )
    assert_packed([row for row in actual if row[0] != "misfit"], 10)


def test_packing_is_independent_of_partitioning(spark):
    single_df, multi_df = (
        spark.range(0, 500, 1, n).selectExpr("id", "id % 7 + 1 AS length")
        for n in (1, 5)
    )
    assert_rows_equal(pack(multi_df, 16, 30), collect_rows(pack(single_df, 16, 30)))
