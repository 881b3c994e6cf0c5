import hashlib
import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from crawlframe.llm.pieces import SentencePieceModel
from crawlframe.llm.queries import token_digests
from crawlframe.llm.tokenization import (
    DEFAULT_MODEL,
    decode_documents,
    encode_documents,
    load_tokenizer,
)
from tests.llm.corpus import EDGE_CASE_ROWS, create_df
from tests.support import assert_same_rows, load

thorough_settings = settings(deadline=None, database=None, max_examples=300)
fragments = st.sampled_from(
    [
        " ",
        "   ",
        "▁",
        "\n",
        "\t",
        "<s>",
        "<0x41>",
        "<unk>",
        "the",
        "ing",
        "aa",
        "==",
        "...",
    ]
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


@pytest.fixture(scope="module")
def model():
    return load_tokenizer()


@thorough_settings
@given(
    st.lists(
        st.lists(fragments | st.text(max_size=4), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encode_matches_sentencepiece(model, library, texts):
    assert model.encode(pa.array(texts)).to_pylist() == [
        library.encode(text) for text in texts
    ]


@thorough_settings
@given(
    st.lists(
        st.lists(st.integers(0, 280) | st.integers(0, 31_999), max_size=12),
        min_size=1,
        max_size=4,
    )
)
def test_decode_matches_sentencepiece(model, library, id_lists):
    assert model.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist() == [
        library.decode(ids) for ids in id_lists
    ]


def test_score_tie_breaking_matches_sentencepiece(model, library):
    texts = [
        prefix + char * length + suffix
        for length in range(70)
        for char in " -a"
        for prefix in ("", "x")
        for suffix in ("", "the")
    ]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(
        texts, num_threads=1
    )


def test_encode_matches_sentencepiece_for_full_vocabulary(model, library):
    pieces = list(model.ids)
    texts = [
        f"\n{piece}\n{piece}{other}"
        for piece, other in zip(pieces, pieces[7:] + pieces)
    ]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(
        texts, num_threads=1
    )


def test_edge_case_rows_round_trip(odd_docs, model, library):
    encoded_df = encode_documents(odd_docs, model)
    assert_same_rows(
        encoded_df,
        [(doc_id, library.encode(text or "")) for doc_id, text in EDGE_CASE_ROWS],
    )
    assert_same_rows(
        decode_documents(encoded_df, model),
        [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS],
    )


def test_null_token_ids_decode_to_empty_string(spark, model, library):
    encoded_df = create_df(
        spark,
        [(1, None), (2, [None, *library.encode("hi")])],
        "doc_id long, ids array<int>",
    )
    assert_same_rows(decode_documents(encoded_df, model), [(1, ""), (2, "hi")])


def test_token_digests_match_sentencepiece(spark, sample_dir, library):
    def compute_expected(ids):
        texts = ",".join(map(str, ids)), library.decode(ids)
        return len(ids), *(hashlib.sha256(text.encode()).hexdigest() for text in texts)

    expected = [
        (row["doc_id"], *compute_expected(library.encode(row["text"])))
        for row in load(sample_dir, "documents")
    ]
    assert_same_rows(token_digests(spark, sample_dir), expected)


def test_rejects_non_bpe_model():
    # A minimal serialized model that only sets the model type to unigram.
    with pytest.raises(ValueError, match="other than BPE"):
        SentencePieceModel(bytes([0x12, 2, 0x18, 1]))
