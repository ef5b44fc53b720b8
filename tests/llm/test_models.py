import random
import tracemalloc

import numpy as np
import pyarrow as pa

from dockline.llm import curve_sharding, languages, quality
from dockline.llm.hilbert import hilbert_index
from .rows import no_documents, odd_documents, prose

#: Invented syllables of two languages and one in another script.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ein", "ber"], "cc": ["да", "не", "ко", "ри"]}


def spoken(lang, seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choices(SYLLABLES[lang], k=3)) for _ in range(n))


def test_languages_of_held_out_and_mixed_texts(spark):
    rows = [(i, spoken(lang, i, 40), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 40)]
    mixed = spoken("aa", 900, 45) + " " + spoken("bb", 901, 20)
    rows += [(500, mixed, None), (501, None, "aa"), (502, "12 + 3!", "aa"), (503, "", None)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = {r.doc_id: r for r in languages.predict_languages(documents).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows[:120])
    assert any(found[i].held_out for i in range(120))
    spans = found[500].spans
    assert [s.lang for s in spans] == ["aa", "bb"] and found[500].lang_pred == "aa" and 0.5 < found[500].score < 0.7
    assert mixed[spans[1].begin:spans[1].end] == spoken("bb", 901, 20)
    assert [(found[i].lang_pred, found[i].score) for i in (501, 502, 503)] == [("und", 0.0)] * 3


def test_languages_of_odd_tables(spark):
    assert languages.predict_languages(odd_documents(spark)).count() == 13
    assert languages.predict_languages(no_documents(spark)).count() == 0


def test_labelling_a_large_batch_takes_little_memory(spark, monkeypatch):
    monkeypatch.setattr(languages, "map_batches", lambda rows, function, schema: function)
    languages.letter_tables()
    model = languages.LanguageModel(["aa"], np.zeros((1, 2 << languages.TABLE_BITS), np.float32), np.ones((1, len(languages.SCRIPT_NAMES)), bool))
    label = languages.label_languages(no_documents(spark), model)
    batch = pa.record_batch({"doc_id": pa.array(range(400)), "text": [spoken("aa", 1, 3000)] * 400})
    tracemalloc.start()
    try:
        assert sum(b.num_rows for b in label(iter([batch]))) == 400
        assert tracemalloc.get_traced_memory()[1] < 150 << 20
    finally:
        tracemalloc.stop()


def test_best_labels_equal_trying_all_paths():
    import itertools
    r = np.random.default_rng(5)
    scores, offsets = r.normal(0, 2, (11, 3)).astype(np.float32), np.array([0, 5, 5, 11])
    labels = languages.best_labels(scores, offsets, price=1.5)
    for a, b in ((0, 5), (5, 11)):
        value = lambda p: sum(scores[a + i, k] for i, k in enumerate(p)) - 1.5 * sum(x != y for x, y in zip(p, p[1:]))
        assert tuple(labels[a:b]) == max(itertools.product(range(3), repeat=b - a), key=value)


def test_quality_of_held_out_texts():
    good = [prose(i, 80) for i in range(120)]
    bad = [prose(1000 + i, 80).upper().replace(" ", "!! ") for i in range(60)]
    texts, labels = np.array(good + bad, object), np.array([1.0] * 120 + [0.0] * 60)
    test = np.arange(180) % 4 == 2
    network = quality.ByteNetwork.fit(pa.array(texts[~test]), labels[~test], steps=150)
    assert ((network.score(pa.array(texts[test])) >= 0.7) == (labels[test] == 1)).mean() > 0.95


def test_gradients_match_small_steps():
    network = quality.ByteNetwork.start()
    network.bias += 0.05  # away from the kink at zero
    texts, target = pa.array([prose(1, 200), "short", prose(2, 30)]), np.array([1.0, 0.0, 0.0])
    chunks, at = quality.chunk_bytes(*quality.text_bytes(texts))
    found = network.gradients(chunks, at, target)

    def loss():
        p = network.score(texts)
        return -np.mean(target * np.log(p) + (1 - target) * np.log(1 - p))

    for part, gradient in list(zip(network.parts(), found))[1:]:
        place = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        part[place] += 2e-3
        up = loss()
        part[place] -= 4e-3
        down = loss()
        part[place] += 2e-3
        assert abs((up - down) / 4e-3 - gradient[place]) < 0.1 * abs(gradient[place]) + 1e-3


def test_quality_of_odd_tables(spark):
    documents = odd_documents(spark)
    labels = spark.createDataFrame([(1, 1), (6, 0), (None, 1), (3, None)], "doc_id bigint, quality int")
    scored = quality.score_quality(documents, quality.fit_quality(documents, labels)).collect()
    assert len(scored) == 13 and all(0 <= r.score <= 1 for r in scored)
    assert quality.score_quality(documents, quality.fit_quality(documents, labels.limit(0))).count() == 13


def test_hilbert_curve_visits_neighbours():
    bits, size = 3, 8
    points = np.stack(np.meshgrid(*[np.arange(size)] * 3), -1).reshape(-1, 3)
    order = np.argsort(hilbert_index(points, bits))
    assert sorted(hilbert_index(points, bits)) == list(range(size ** 3))
    assert (np.abs(np.diff(points[order], axis=0)).sum(1) == 1).all()


def test_shards_are_even_and_complete(spark, tmp_path):
    more = [(100 + i, prose(i, 5 + i % 40)) for i in range(90)]
    documents = odd_documents(spark, more)
    stored = curve_sharding.shard_documents(documents, str(tmp_path / "a"), ["lang", "n_chars", "doc_id"], 7, file_bytes=2000)
    rows = stored.collect()
    assert len(rows) == 103 and set(stored.columns) == {*documents.columns, "slot", "run"}
    counts = [sorted(r.slot for r in rows if r.shard == s) for s in range(7)]
    assert all(c == list(range(len(c))) for c in counts) and max(map(len, counts)) - min(map(len, counts)) <= 2
    assert sorted((r.doc_id or 0, r.text or "") for r in rows) == sorted((r.doc_id or 0, r.text or "") for r in documents.collect())
    assert curve_sharding.shard_documents(no_documents(spark), str(tmp_path / "b"), ["lang"]).count() == 0
