"""The corpus pipeline over the stored tables."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from quillcast.llm.simhash_dedup import near_duplicates


def test_pipeline_keeps_one_clean_copy_and_balances_shards(spark, odd):
    result = corpus_pipeline.run(spark, odd)
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    assert result.columns == [*docs.columns, "shard", "position"]
    rows = result.select("doc_id", "text", "shard", "position").collect()
    assert len(rows) == len({r.doc_id for r in rows}) > 0.7 * docs.count()
    assert sorted(r.position for r in rows) == list(range(len(rows)))
    groups = {r.doc_id: r.component_id for r in near_duplicates(docs, 3, 2).collect()}
    assert max(Counter(groups[r.doc_id] for r in rows).values()) == 1
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += len((r.text or "").encode()) + 1
    longest = max(len((r.text or "").encode()) + 1 for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 2 * longest


def test_stages_on_an_empty_table(spark, odd, tmp_path):
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(0)
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, odd).write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        assert docs.count() == 0
