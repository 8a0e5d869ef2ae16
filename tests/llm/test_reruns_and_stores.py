"""Mixes agree whatever order rows arrive in, and archives open by Hadoop's names for stores. Texts are made up."""

import collections

from runoff.llm import mixing, warc


def test_mixes_of_texts_that_share_an_identifier_agree(spark):
    docs = spark.createDataFrame([(1, "word " * size, "a") for size in range(60)] + [(None, "x " * size, None) for size in range(40)], "doc_id long, text string, source string")
    mixes = []
    for order, parts in (("text", 3), ("source", 7)):
        rows = mixing.mix_sources(docs.orderBy(order).repartition(parts), share=0.5).collect()
        mixes.append(collections.Counter((r.doc_id, r.size, r.taken) for r in rows))
    assert mixes[0] == mixes[1]
    assert sum(taken * n for (_, _, taken), n in mixes[0].items()) in range(1274, 1277)


def test_schemes_of_stores():
    assert warc.pyarrow_uri("s3a://bucket/pages") == warc.pyarrow_uri("s3n://bucket/pages") == "s3://bucket/pages"
    assert warc.pyarrow_uri("file:///tmp/s3a:x") == "file:///tmp/s3a:x"
