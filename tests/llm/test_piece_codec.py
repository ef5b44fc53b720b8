import hashlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from dockline.llm import piece_codec
from dockline.llm.tokens import tokenizer_file
from .rows import no_documents, odd_documents


@pytest.fixture(scope="module")
def model():
    return tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_file=model)


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.text(st.one_of(st.sampled_from(" \n\t▁'theranionsd,.12é́漢🙂<0x>"), st.characters(codec="utf-8"))), max_size=5))
def test_ids_match_the_library(model, library, texts):
    ids, offsets = piece_codec.piece_encoder(model).encode(pa.array([*texts, "".join(texts)], pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])] == library.encode([*texts, "".join(texts)])


@settings(max_examples=300, deadline=None)
@given(ids=st.lists(st.one_of(st.integers(0, 31999), st.integers(0, 262), st.just(28705)), max_size=12))
def test_any_ids_decode_as_in_the_library(model, library, ids):
    assert piece_codec.piece_decoder(model).decode(np.array(ids, np.int64)) == library.decode(ids)


def test_long_parts_without_a_cut(model, library):
    text = "abba" * 20_000 + " " * 5_000 + "漢" * 5_000
    ids, _ = piece_codec.piece_encoder(model).encode(pa.array([text]))
    assert ids.tolist() == library.encode(text)


def test_documents_come_back_whole(spark, model, library):
    documents = odd_documents(spark)
    encoded = piece_codec.encode_texts(documents, model, end_id=2)
    rows = piece_codec.decode_ids(encoded, model).collect()
    source = [(r.doc_id, r.text or "") for r in documents.collect()]
    key = lambda r: (r[0] or 0, r[1])
    assert sorted(((r.doc_id, r.text) for r in rows), key=key) == sorted(source, key=key)
    assert sorted(((r.doc_id, r.ids) for r in rows), key=key) == sorted(((i, library.encode(t) + [2]) for i, t in source), key=key)
    assert piece_codec.encode_texts(no_documents(spark), model).count() == 0


def test_digests_of_a_folder(spark, tmp_path, library):
    odd_documents(spark).write.parquet(f"{tmp_path}/documents.parquet")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in piece_codec.round_trip_digests(spark, str(tmp_path)).collect()}
    for r in odd_documents(spark).collect():
        ids = library.encode(r.text or "") + [2]
        assert got[r.doc_id] == (len(ids), digest(" ".join(map(str, ids))), digest(r.text or ""))
