import itertools
import re

import duckdb
import numpy as np
import pytest

from dockline.llm import decontamination, ngram_join, text_index
from dockline.llm.components import components
from .rows import no_documents, odd_documents, prose


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def near_copies():
    """Chains of edited copies, some just below and some just above the limit."""
    base = prose(50, 120).split()
    for k in range(12):
        words = list(base)
        for j in range(k):
            words[(j * 17 + k) % len(words)] = f"edit{k}-{j}"
        yield 100 + k, " ".join(words)
    yield 200, prose(51, 30) + " " + " ".join(base[:90])


def test_spanning_pairs_connect_what_all_pairs_connect():
    random = np.random.default_rng(1)
    for size in range(2, 40):
        ends = random.integers(0, size, (2, 3 * size))
        a, b = ends[:, ends[0] != ends[1]]
        likeness = random.integers(0, 5, len(a)) / 5
        label = random.integers(0, size, size)

        def forest(pairs):
            groups, kept = label.copy(), []
            for pair in sorted(pairs, key=lambda p: -likeness[p]):
                x, y = groups[a[pair]], groups[b[pair]]
                if x != y:
                    groups[groups == x] = y
                    kept.append(likeness[pair])
            return kept

        chosen = ngram_join.spanning_pairs(label, a, b, likeness)
        assert forest(chosen) == forest(range(len(a))) and len(chosen) == len(forest(chosen))


@pytest.mark.parametrize("task_links", [2, 1000])
def test_components_are_the_smallest_reachable_nodes(spark, task_links):
    links = [(5, 4), (4, 3), (3, 9), (9, 20), (7, 8), (8, 8), (30, 31), (31, 32), (32, 33), (33, 34), (34, 30)]
    found = components(spark.createDataFrame(links, "a bigint, b bigint"), task_links).collect()
    assert {r.node: r.label for r in found} == {3: 3, 4: 3, 5: 3, 9: 3, 20: 3, 7: 7, 8: 7, 30: 30, 31: 30, 32: 30, 33: 30, 34: 30}
    assert len(found) == 12


def test_copies_are_dealt_to_tiles_once(spark, monkeypatch):
    documents = spark.createDataFrame([(i, prose(60 + i % 3, 30)) for i in range(60)], "doc_id bigint, text string")
    profiles, total = ngram_join.rare_first(documents, 80)
    map_batches, dealt = ngram_join.map_batches, []

    def counted(rows, function, schema):
        dealt.append(rows.count())
        return map_batches(rows, function, schema)

    monkeypatch.setattr(ngram_join, "map_batches", counted)
    ngram_join.tile_members(profiles, total, 80)
    assert dealt == [3]


def test_large_tiles_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "TILE_BLOCK", 20)
    # One large component, one of 30 members, many small ones; a second tile fits into one block.
    label = [1] * 200 + [2] * 30 + [3 + k // 3 for k in range(70)]
    rows = [(7, k, 50, x) for k, x in enumerate(label)] + [(8, 0, 50, 1), (8, 900, 50, 9)]
    labelled = spark.createDataFrame(rows, "tile bigint, node bigint, n bigint, label bigint")
    drawn, met = {}, {}
    for r in ngram_join.random_blocks(labelled, ngram_join.PIVOT_MASKS[0]).collect():
        drawn.setdefault((r.tile, r.block), set()).add(r.node)
    assert set().union(*(b for (t, _), b in drawn.items() if t == 7)) == set(range(300))
    assert max(map(len, drawn.values())) < 60 and set.intersection(*(b for (t, _), b in drawn.items() if t == 7))
    for r in ngram_join.facing_blocks(labelled).collect():
        met.setdefault((r.tile, r.block), []).append(r)
    assert max(map(len, met.values())) < 100
    pairs = [(t, *sorted((a.node, b.node))) for (t, _), block in met.items() for a, b in itertools.combinations(block, 2)
             if a.label != b.label and (a.side == 0 or a.side != b.side)]
    assert sorted(pairs) == [(7, a, b) for a, b in itertools.combinations(range(300), 2) if label[a] != label[b]] + [(8, 0, 900)]


@pytest.mark.parametrize("tile_block", [3, 1000])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, tile_block):
    monkeypatch.setattr(ngram_join, "TILE_BLOCK", tile_block)
    documents = odd_documents(spark, near_copies())
    sets = {}
    for r in documents.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(r.text))
        sets[r.doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    smallest = {i: i for i in sets}
    for _ in sets:
        for (a, x), (b, y) in itertools.combinations(sets.items(), 2):
            if x and y and a is not None and b is not None and 100 * len(x & y) >= 80 * len(x | y):
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    rows = ngram_join.near_duplicates(documents).collect()
    assert len(rows) == documents.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), smallest[i]) for i, s in sets.items()}
    assert len({smallest[i] for i in range(100, 112)}) > 1
    assert ngram_join.near_duplicates(no_documents(spark)).count() == 0


def test_a_set_is_read_once_however_many_copies_it_has(spark):
    texts = [(1, prose(60, 30))] * 40 + [(None, prose(61, 30))] * 40 + [(2, prose(62, 30))]
    documents = spark.createDataFrame(texts, "doc_id bigint, text string").repartition(4)
    profiles, _ = ngram_join.rare_first(documents, 80)
    nodes = profiles.where("doc_id IS NULL OR doc_id = 1").select("node")
    sets = ngram_join.read_sets(documents, profiles, nodes, "grams", np.ndarray.tobytes).collect()
    assert sorted(r.node for r in sets) == sorted({r.node for r in nodes.collect()})
    assert {len(r.grams) for r in sets} == {26 * 8}


def test_exact_duplicates_match_sql(spark):
    documents = odd_documents(spark, [(20, "a  b\tc"), (21, "a b c"), (22, "a b c"), (23, "A b c")])
    found = sorted(map(tuple, text_index.exact_duplicates(documents).where("doc_id IS NOT NULL").collect()))
    table = documents.where("doc_id IS NOT NULL").toArrow()
    expected = duckdb.connect().from_arrow(table).query("documents", text_index.DOCUMENT_DUPLICATES_SQL).fetchall()
    assert found == sorted(expected)
    assert text_index.exact_duplicates(no_documents(spark)).count() == 0


def test_overfull_buckets_split(spark):
    crowded = spark.range(300).selectExpr("shiftrightunsigned(xxhash64(id), 7) AS key")
    entries = spark.range(1000).selectExpr("xxhash64(id) AS key").unionByName(crowded)
    placed = text_index.bucketed(entries, 100)
    sizes = placed.groupBy("depth", "bucket").count().collect()
    assert placed.count() == 1300 and max(r["count"] for r in sizes) <= 100
    assert len({r.depth for r in sizes}) > 3


@pytest.mark.parametrize("block_bytes", [200, 1 << 20])
def test_passages_equal_a_search_for_every_window(spark, block_bytes):
    items = [("a", prose(70, 40)), ("b", prose(71, 13)), ("c", "Short item, of six words"), ("d", ""), ("e", None),
             (None, prose(72, 20)), ("a", prose(73, 15)), ("f", prose(70, 40))]
    shared = prose(70, 40).split()
    more = [(30, prose(80, 50) + " " + " ".join(shared[5:18]) + " " + prose(81, 50)), (31, " ".join(shared[5:17])),
            (32, "the SHORT item of six - words"), (33, prose(71, 13) + " " + prose(73, 15)), (34, prose(72, 20))]
    documents, benchmark = odd_documents(spark, more), spark.createDataFrame(items, "item_id string, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text in items:
        words = word.findall(lower(text))
        n = min(13, len(words))
        for k in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[k:k + n]), set()).add(item or "")
    expected = []
    for r in documents.collect():
        words, names = word.findall(lower(r.text)), set()
        hit = [False] * len(words)
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if tuple(words[k:k + n]) in windows:
                    names |= windows[tuple(words[k:k + n])]
                    hit[k:k + n] = [True] * n
        expected.append((r.doc_id or 0, len(words), sum(hit), sorted(names)))
    found = decontamination.find_passages(documents, benchmark, block_bytes).withColumn(
        "n_hit", decontamination.covered_words("spans")).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit, r["items"]) for r in found) == sorted(expected)
    assert decontamination.contamination(no_documents(spark), benchmark).count() == 0
    assert decontamination.contamination(documents, benchmark.limit(0)).where("contaminated").count() == 0
