import math
import random
import re
from collections import Counter

from dockline.llm import cross_entropy
from .rows import no_documents, odd_documents, prose


def losses(rows, least_texts):
    """The definition word by word: bigram losses under counts of all other texts."""
    texts = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) for _, t, _ in rows]
    seen = Counter(w for t in texts for w in set(t))
    rings = [["<>", *(w if seen[w] >= least_texts else "?" for w in t), "<>"] if t else [] for t in texts]
    size = len({w for w in seen if seen[w] >= least_texts}) + 2
    pairs = [Counter(zip(r, r[1:])) for r in rings]
    tail = [Counter(r[1:]) for r in rings]
    target = [i for i, r in enumerate(rows) if r[2]]
    every = range(len(rows))
    total = {k: sum(sum(tail[i].values()) for i in k) for k in (tuple(target), tuple(every))}
    scale = total[tuple(target)] / total[tuple(every)]
    out = []
    for i, ring in enumerate(rings):
        found = []
        for members, s in ((target, 1.0), (every, scale)):
            words, others = sum((tail[j] for j in members), Counter()), [j for j in members if j != i]
            bigrams, begins = sum((pairs[j] for j in others), Counter()), sum((tail[j] for j in others), Counter())
            log = 0.0
            for v, w in zip(ring, ring[1:]):
                prior = (words[w] * s + cross_entropy.SMOOTHING) / (sum(words.values()) * s + cross_entropy.SMOOTHING * size)
                strength = cross_entropy.PRIOR_STRENGTH
                log += math.log((bigrams[v, w] * s + strength * prior) / (begins[v] * s + strength))
            found.append(-log / max(1, len(ring) - 1))
        out.append(found)
    return out


def check(spark, rows, least_texts):
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, in_target boolean")
    found = {r.doc_id: r for r in cross_entropy.compare_losses(documents, least_texts).collect()}
    for (i, _, _), (target, corpus) in zip(rows, losses(rows, least_texts)):
        assert math.isclose(found[i].target_loss, target, abs_tol=1e-9) and math.isclose(found[i].corpus_loss, corpus, abs_tol=1e-9)


ROWS = [(i, prose(i % 25, 5 + 3 * i), i % 3 == 0) for i in range(30)] + [(50, "a a a b a a", True), (51, None, True), (52, " ", None), (53, "new", None)]


def test_losses_equal_the_definition(spark):
    check(spark, ROWS, 2)


def test_words_stay_known_however_large_the_corpus(spark, monkeypatch):
    monkeypatch.setattr(cross_entropy, "SENT_SHARE", 100)
    check(spark, ROWS, 2)


def test_a_small_vocabulary_is_sent_whole_however_rare_its_words(spark, monkeypatch):
    monkeypatch.setattr(cross_entropy, "SENT_SHARE", 100)
    rows = [(i, "a " * 500 + "b", i == 0) for i in range(2)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, in_target boolean")
    assert cross_entropy.Vocabulary.choose(documents, 2).rare is None
    assert cross_entropy.Vocabulary.choose(spark.createDataFrame(ROWS, documents.schema).fillna(False), 2).rare is not None
    check(spark, rows, 2)


def test_only_tables_that_the_result_reads_are_left(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(cross_entropy, "SENT_SHARE", 100)
    monkeypatch.setattr("dockline.llm.ordering.new_work_dir", lambda _, purpose: str(tmp_path / purpose))
    check(spark, ROWS, 2)
    left = {p.name for p in tmp_path.iterdir()}
    assert {"losses", "bigrams"} <= left and not left & {"words", "rare-in-texts", "texts", "repeated"}


def test_joined_bigrams_count_like_those_sent_to_all_tasks(spark, monkeypatch):
    # Words stay known: only bigrams are too rare to be sent.
    vocabulary = cross_entropy.Vocabulary.choose.__func__

    def choose(cls, documents, least_texts):
        found = vocabulary(cls, documents, least_texts)
        monkeypatch.setattr(cross_entropy, "SENT_SHARE", 300)
        return found

    monkeypatch.setattr(cross_entropy.Vocabulary, "choose", classmethod(choose))
    check(spark, ROWS, 2)


def test_bigrams_are_counted_alike_in_many_ranges(spark, monkeypatch):
    monkeypatch.setattr(cross_entropy, "RANGE_STEPS", 20)
    check(spark, ROWS, 2)


def test_stored_steps_take_less_than_a_third_of_the_texts(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(cross_entropy, "SENT_SHARE", 2000)
    monkeypatch.setattr("dockline.llm.ordering.new_work_dir", lambda _, purpose: str(tmp_path / purpose))
    draw = random.Random(5)
    # Texts of words drawn at random, made up for the test: most of their bigrams occur once.
    rows = [(i, " ".join(f"word{draw.randrange(1000)}" for _ in range(500)), i % 3 == 0) for i in range(400)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, in_target boolean")
    assert cross_entropy.compare_losses(documents, 2).count() == 400
    assert sum(p.stat().st_size for p in tmp_path.rglob("*.parquet")) < sum(len(t) for _, t, _ in rows) / 3


def test_held_out_texts_like_the_target_score_higher(spark, monkeypatch):
    plain = [re.sub(r"\d", "", prose(i, 60)) for i in range(200)]
    rows = [(i, t if i % 2 else t.replace(" ", "!! ")) for i, t in enumerate(plain)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id bigint, quality int")
    everything = cross_entropy.likeness_to_good_texts(documents, labels).collect()
    monkeypatch.setattr(cross_entropy, "SENT_ID_BYTES", 0)
    shuffled = {r.doc_id: r for r in cross_entropy.likeness_to_good_texts(documents, labels).collect()}
    assert all(r.in_target == shuffled[r.doc_id].in_target and math.isclose(r.score, shuffled[r.doc_id].score, abs_tol=1e-9)
               for r in everything)
    scored = [r for r in everything if r.held_out]
    assert not any(r.in_target for r in scored)
    assert min(r.score for r in scored if r.doc_id % 2) > max(r.score for r in scored if r.doc_id % 2 == 0)


def test_odd_tables(spark):
    labels = spark.createDataFrame([(1, 1), (1, 0), (7, 1), (10, 1), (None, 1), (3, None)], "doc_id bigint, quality int")
    scored = cross_entropy.likeness_to_good_texts(odd_documents(spark), labels).collect()
    assert len(scored) == 13 and all(math.isfinite(r.score) for r in scored)
    assert [r.score for r in scored if r.doc_id in (3, 4, 5)] == [0.0] * 3
    unlabelled = cross_entropy.likeness_to_good_texts(odd_documents(spark), labels.limit(0)).collect()
    assert all(abs(r.score) < 1e-9 for r in unlabelled)
    assert cross_entropy.likeness_to_good_texts(no_documents(spark), labels).count() == 0
