import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dockline.llm import curve_packing, token_counts, wavelet_store
from dockline.llm.tokens import encoder, tokenizer_file
from .rows import no_documents, odd_documents

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def expected_ids(name, texts):
    got = Tokenizer.from_file(tokenizer_file(name)).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [e.ids for e in got]


@pytest.mark.parametrize("name", FILES)
@settings(max_examples=150, deadline=None)
@given(texts=st.lists(st.text(st.one_of(st.sampled_from(" \n\t 'stmrveld,.!<|>é́ßİ12a"), st.characters(codec="utf-8"))), max_size=5))
def test_pieces_encode_as_whole_texts(name, texts):
    ids, offsets = encoder(tokenizer_file(name)).encode(pa.array([*texts, "<|endoftext|>" + "".join(texts)], pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])] == expected_ids(name, [*texts, "<|endoftext|>" + "".join(texts)])


def test_counts_match_the_library(spark):
    documents = odd_documents(spark)
    rows = sorted((r.doc_id or 0, r.n_bytes, r.n_tokens, r.over_limit)
                  for r in token_counts.count_tokens(documents, tokenizer_file(FILES[0])).collect())
    source = [(r.doc_id or 0, r.text or "") for r in documents.collect()]
    sizes = expected_ids(FILES[0], [t for _, t in source])
    assert rows == sorted((i, len(t.encode()), len(e), len(e) > 1024) for (i, t), e in zip(source, sizes))
    assert token_counts.count_tokens(no_documents(spark), tokenizer_file(FILES[0])).count() == 0


def test_wavelet_matrix_answers_like_a_list():
    values = np.random.default_rng(3).integers(0, 9, 3000)
    matrix = wavelet_store.WaveletMatrix.build(values, 4)
    assert (matrix.decode() == values).all()
    for at in (0, 1, 511, 512, 513, 2999):
        assert matrix.access(at) == values[at]
    for token in (0, 5, 8, 12, 99):
        places = np.flatnonzero(values == token)
        assert matrix.count(token) == len(places)
        assert matrix.count(token, 100, 1700) == ((places >= 100) & (places < 1700)).sum()
        assert [matrix.find(token, n) for n in range(min(3, len(places)))] == places[:3].tolist()
        assert matrix.find(token, len(places)) is None


@pytest.mark.parametrize("shard_tokens", [50, 1 << 20])
def test_store_returns_what_was_written(spark, tmp_path, shard_tokens):
    documents = odd_documents(spark)
    path = str(tmp_path / "store")
    wavelet_store.write_token_store(documents, path, tokenizer_file(FILES[1]), 1, shard_tokens)
    rows = sorted(wavelet_store.read_token_store(spark, path).collect(), key=lambda r: r.start)
    source = sorted(((r.doc_id or 0, r.text) for r in documents.collect()), key=lambda r: r[0])
    ids = [e + [1] for e in expected_ids(FILES[1], [t for _, t in source])]
    assert [r.doc_id or 0 for r in rows] == [i for i, _ in source]
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == ids
    assert [r.start for r in rows] == np.cumsum([0, *map(len, ids)])[:-1].tolist()


def test_packing_puts_every_id_in_one_place(spark):
    documents = odd_documents(spark)
    pieces = curve_packing.pack_documents(documents, tokenizer_file(FILES[1]), length=64).collect()
    sequences: dict = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        held = sequences.setdefault(p.sequence_id, [])
        assert p.offset == len(held) and p.length * 4 == len(p.ids)
        held.extend(np.frombuffer(p.ids, "<u4").tolist())
    lengths = [len(sequences[k]) for k in sorted(sequences)]
    assert set(lengths[:-1]) == {64} and sorted(sequences) == list(range(len(lengths)))
    expected = [e + [2] for e in expected_ids(FILES[1], [r.text for r in documents.collect()])]
    assert sorted(x for s in sequences.values() for x in s) == sorted(x for e in expected for x in e)
    long = sorted((p for p in pieces if p.doc_id == 7), key=lambda p: p.start)
    assert b"".join(p.ids for p in long) == np.array(expected[6], "<u4").tobytes()
    assert curve_packing.piece_digests(documents.sparkSession.createDataFrame(pieces)).where(
        "doc_id = 3").first().ids_crc32 == zlib.crc32(np.array([2], "<u4").tobytes())
    assert curve_packing.pack_documents(no_documents(spark), tokenizer_file(FILES[1])).count() == 0
