from txaudit.llm.sharding import shard_documents


def test_only_oversized_shards_split(documents, rows):
    limit = 20_000
    got = shard_documents(documents, limit).collect()
    assert sorted(r["doc_id"] for r in got) == [r[0] for r in rows]
    shards = {}
    for r in got:
        assert r["n_bytes"] == len((rows[r["doc_id"]][1] or "").encode())
        shards.setdefault(r["shard"], []).append(r)
    for name, own in shards.items():
        size = sum(r["n_bytes"] for r in own)
        assert {r["shard_bytes"] for r in own} == {size}
        assert size <= limit or len(own) == 1
        assert not any(other != name and other.startswith(name) for other in shards)
        parent = name[:-1]
        if name:
            assert sum(r["n_bytes"] for r in got if r["shard"].startswith(parent)) > limit


def test_small_limit_takes_more_rounds(spark):
    docs = spark.range(500).selectExpr("id AS doc_id", "repeat('x', 10) AS text")
    got = shard_documents(docs, 10)
    assert got.select("shard").distinct().count() == 500


def test_equal_rows_stay_together(spark):
    docs = spark.createDataFrame([(1, "abcdef")] * 5, "doc_id long, text string")
    got = shard_documents(docs, 10).collect()
    assert len(got) == 5 and {r["shard_bytes"] for r in got} == {30}


def test_no_rows(no_documents):
    assert shard_documents(no_documents, 10).count() == 0
