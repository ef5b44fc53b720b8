import numpy as np

import corpus_pipeline
from .rows import odd_documents, prose


def test_stages_reject_what_their_operators_find(spark, tmp_path):
    item = prose(70, 30)
    documents = odd_documents(spark, [(40, prose(60, 100)), (41, prose(60, 100) + " end"), (42, "start " + item)])
    spark.createDataFrame([("q", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    docs, kept = documents, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == documents.columns
        kept.append({r.doc_id for r in docs.collect()})
    assert {3, 4, 5, 12}.isdisjoint(kept[0]) and {1, 2, 41, 42} <= kept[0]
    assert 2 not in kept[1] and 1 in kept[1]
    assert 41 not in kept[2] and 40 in kept[2]
    assert 42 not in kept[3] and 1 in kept[3]
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} == kept[3]
    assert all(len(np.frombuffer(p.ids, "<u4")) == p.length for p in pieces)
