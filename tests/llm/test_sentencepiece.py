"""Tests for encoding, decoding and token counting, with the sentencepiece library as the reference."""

from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import sentencepiece_model_pb2

from foldgrade.llm import inputs, piece_codec, queries
from foldgrade.llm.piece_model import PieceModel
from foldgrade.llm.token_counts import PieceAutomaton, Transducer, count_tokens
from foldgrade.session import create_small_df
from tests.llm.corpus import documents, read_texts
from tests.support import assert_rows_equal

# Long runs of a repeated fragment cause ties between BPE merges and span window and chunk boundaries.
FRAGMENTS = st.sampled_from(
    [
        " ",
        "▁",
        "a",
        "th",
        "e",
        "ing",
        "=",
        "-",
        "\n",
        "\r",
        "𝔘",
        "é",
        "中",
        "\x00",
        "<s>",
    ]
)
REPEATED_FRAGMENTS = st.builds(
    str.__mul__, FRAGMENTS | st.text(max_size=4), st.sampled_from([1, 1, 2, 3, 17, 150])
)
TEXTS = st.lists(
    st.lists(REPEATED_FRAGMENTS, max_size=8).map("".join), min_size=1, max_size=8
)


@pytest.fixture(scope="module")
def codec(piece_model):
    return piece_codec.Encoder(piece_model), piece_codec.Decoder(piece_model)


@pytest.fixture(scope="module")
def transducer(piece_model):
    return Transducer(piece_model, PieceAutomaton(piece_model), cached_states=1_000)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_roundtrip_query(spark, corpus, piece_library):
    encoded = [
        (doc_id, piece_library.encode(text or ""))
        for doc_id, text in read_texts(corpus)
    ]
    expected = [
        (
            doc_id,
            len(ids),
            digest(",".join(map(str, ids))),
            digest(piece_library.decode(ids)),
        )
        for doc_id, ids in encoded
    ]
    assert_rows_equal(queries.sentencepiece_roundtrip(spark, corpus), expected)


def test_token_counts_query(spark, corpus, piece_library):
    token_counts = [
        (doc_id, text or "", len(piece_library.encode(text or "")))
        for doc_id, text in read_texts(corpus)
    ]
    expected = [
        (doc_id, len(text.encode()), count, count > 4096)
        for doc_id, text, count in token_counts
    ]
    assert_rows_equal(queries.token_counts(spark, corpus), expected)


@settings(deadline=None, max_examples=60)
@given(TEXTS)
def test_encode_matches_reference(codec, piece_library, texts):
    assert codec[0].encode(pa.array(texts)).to_pylist() == piece_library.encode(texts)


@settings(deadline=None, max_examples=60)
@given(TEXTS, st.sampled_from([3, 16, 128]))
def test_counts_are_exact_for_any_chunk_size(
    transducer, piece_library, texts, chunk_bytes
):
    assert transducer.count(pa.array(texts), chunk_bytes).tolist() == list(
        map(len, piece_library.encode(texts))
    )


@pytest.mark.parametrize("unit", [" ", "a", "=-", "thequickbrownfox"])
def test_encodes_and_counts_very_long_word(codec, transducer, piece_library, unit):
    text = "x" + unit * (60_001 // len(unit))
    ids = piece_library.encode(text)
    assert codec[0].encode(pa.array([text])).to_pylist() == [ids]
    assert transducer.count(pa.array([text])).tolist() == [len(ids)]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([0, 1, 2, 35, 229, 153, 132, 264, 28705])
            | st.integers(0, 31_999)
        ),
        min_size=1,
    )
)
def test_decode_matches_reference(codec, piece_library, rows):
    decoded = codec[1].decode(pa.array(rows, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [piece_library.decode(ids) for ids in rows]


def test_periodic_text_converges_in_few_passes(transducer, monkeypatch):
    calls, original_run = [], transducer._run
    monkeypatch.setattr(
        transducer, "_run", lambda *args: calls.append(1) or original_run(*args)
    )
    transducer.count(pa.array(["a" * 200_000]))
    assert len(calls) < 30


def test_decode_handles_null_and_out_of_range_ids(spark, piece_model):
    ids_df = create_small_df(
        spark,
        [(1, None), (2, [264, None]), (3, [32_000]), (4, [-1]), (5, [264])],
        "n INT, ids ARRAY<INT>",
    )
    decoded_df = piece_codec.decode(ids_df, piece_model).drop("ids")
    assert_rows_equal(decoded_df, [(1, ""), (2, None), (3, None), (4, None), (5, "a")])


def test_overwrites_existing_output_columns_without_shuffle(spark, piece_model):
    docs = documents(spark, [(1, "a")], "ids", "decoded", "n_tokens", "result")
    result = count_tokens(
        piece_codec.decode(piece_codec.encode(docs, piece_model), piece_model),
        piece_model,
    )
    assert_rows_equal(result, [(1, "a", [264], "a", 1, "result", 1)])
    assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()


def test_rejects_non_bpe_model(tmp_path):
    proto = sentencepiece_model_pb2.ModelProto.FromString(
        Path(inputs.get_tokenizer_path("piece_bpe_32k.model")).read_bytes()
    )
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    (tmp_path / "unigram.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="BPE"):
        PieceModel.load(tmp_path / "unigram.model")
