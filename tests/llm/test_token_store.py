"""Round-trip tests for token shards and their perfect hash index, checked against the tokenizers library."""

import zlib
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from foldgrade.llm import inputs, perfect_hash, queries
from foldgrade.llm.token_encoder import TokenEncoder
from foldgrade.llm.token_store import TokenStore
from foldgrade.session import create_small_df
from tests.llm.corpus import documents, prose, read_texts
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(inputs.get_tokenizer_path("word_bpe_49k.json"))


@pytest.fixture(scope="module")
def encoder():
    return TokenEncoder.load(
        inputs.get_tokenizer_path("word_bpe_49k.json"), end_id=2, by_word=True
    )


def encode_with_eos(tokenizer, text, eos_id=2):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]


def storage_order(doc):
    doc_id, text = doc
    text_hash = (
        42
        if text is None
        else int.from_bytes(xxhash.xxh64_digest(text.encode(), 42), signed=True)
    )
    return doc_id is not None, doc_id or 0, text_hash


def test_token_shards_query(spark, corpus, library):
    docs = [
        (doc_id, encode_with_eos(library, text))
        for doc_id, text in sorted(read_texts(corpus), key=storage_order)
    ]
    offsets = accumulate((len(ids) for _, ids in docs), initial=0)
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, ids), offset in zip(docs, offsets)
    ]
    assert_rows_equal(queries.token_shards(spark, corpus), expected)


def test_writes_shards_and_looks_up_by_key(spark, settings, tmp_path):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = Random(0)
    tokenizer_path = inputs.get_tokenizer_path("byte_bpe_50k.json")
    store_dir = tmp_path / "a store"
    docs = [(3 * i, prose(rng, i)) for i in range(60)]
    tokenizer = Tokenizer.from_file(tokenizer_path)
    uint32_encoder = TokenEncoder.load(tokenizer_path, end_id=70_000)
    expected = {
        doc_id: encode_with_eos(tokenizer, text, 70_000) for doc_id, text in docs
    }
    docs_df = documents(spark, rng.sample(docs, len(docs)), "copy", "shard", "key")
    TokenStore.write(
        docs_df, str(store_dir), uint32_encoder, shard_bytes=1_000, keys_per_part=2
    )

    shards = sorted((store_dir / "shards").iterdir())
    assert len(shards) > 3
    payload = np.concatenate([np.fromfile(shard, "<u4") for shard in shards])
    assert payload.tolist() == sum(expected.values(), [])
    store = TokenStore.open(str(store_dir))
    actual = {doc_id: store.get(doc_id) for doc_id in [None, *range(200)]}
    assert {
        doc_id: ids.tolist() for doc_id, ids in actual.items() if ids is not None
    } == expected
    assert store.get(3, copy=1) is None
    lookup_keys_df = create_small_df(
        spark, [(3,), (3,), (4,), (None,), (90,)], "doc_id BIGINT"
    )
    assert_rows_equal(
        store.lookup(lookup_keys_df).select("doc_id", "ids"),
        [(doc_id, expected[doc_id]) for doc_id in (3, 3, 90)],
    )
    with pytest.raises(FileExistsError):
        TokenStore.write(docs_df, str(store_dir), uint32_encoder)


@pytest.mark.parametrize("n_keys", [1, 2, 3, 17, 50_000])
def test_perfect_hash_is_minimal_and_collision_free(n_keys):
    keys = np.arange(n_keys, dtype=np.uint64) * 1_000
    pilots = perfect_hash.find_pilots(keys)
    slots = perfect_hash.assign_slots(
        keys, pilots[perfect_hash.assign_buckets(keys, n_keys)], n_keys
    )
    assert sorted(slots) == list(range(n_keys))


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        perfect_hash.find_pilots(np.array([5, 5], np.uint64))


FRAGMENTS = st.sampled_from(
    [*" \t\n\r.,!'$aAsé1Σİ̸́ \x1c\x85<=", "'re", "<|endoftext|>"]
)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(FRAGMENTS | st.text(max_size=3)).map("".join), min_size=1, max_size=5
    )
)
def test_by_word_encoding_matches_reference(encoder, library, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
        encode_with_eos(library, text) for text in texts
    ]


def test_by_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="word by word"):
        TokenEncoder.load(
            inputs.get_tokenizer_path("byte_bpe_50k.json"), end_id=2, by_word=True
        )
