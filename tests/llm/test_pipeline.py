"""All stages in turn on tables with odd rows and on empty ones."""

import pytest

import corpus_pipeline


@pytest.mark.parametrize("rows", [None, 0])
def test_pipeline_takes_odd_and_empty_tables(spark, data_root, scratch, rows):
    tables = {name: spark.read.parquet(f"{data_root}/odd/{name}.parquet") for name in ("documents", "benchmark")}
    for name, table in tables.items():
        (table if rows is None else table.limit(rows)).write.parquet(f"{scratch}/{name}.parquet")
    found = corpus_pipeline.run(spark, scratch)
    assert set(tables["documents"].columns) < set(found.columns)
    kept = {(r.doc_id, r.text) for r in found.select("doc_id", "text").collect()}
    assert kept <= {(r.doc_id, r.text) for r in tables["documents"].select("doc_id", "text").collect()}
    assert bool(kept) == (rows is None)
    shards = [(r.shard, r.slot) for r in found.select("shard", "slot").collect()]
    assert len(set(shards)) == len(shards)
