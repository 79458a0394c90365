"""Shards of near equal bytes, places without gaps, and copies that stay together."""

import zlib
from collections import defaultdict

from corpus_rows import corpus, frame

from hidromet.llm.shards import assign_shards


def test_balance_places_and_copies(spark):
    texts = corpus(size=1500, words=40)[:-2]
    got = assign_shards(frame(spark, texts), 7, ["doc_id", "source"]).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    size, slots, homes = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in got:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 8, zlib.crc32(data))
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
        homes[texts[r.doc_id]].add(r.shard)
    mean = sum(size.values()) / 7
    assert sorted(size) == list(range(7)) and all(abs(s - mean) < 0.05 * mean for s in size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())


def test_one_text_in_most_rows_and_few_rows(spark):
    got = assign_shards(frame(spark, ["copy of a text"] * 3000 + ["another"] * 20), 4, ["doc_id"]).groupBy("shard").count().collect()
    assert len(got) == 4 and max(r["count"] for r in got) < 1.2 * 3020 / 4
    assert assign_shards(frame(spark, ["a", None]), 5, ["doc_id"]).count() == 2
    assert assign_shards(frame(spark, []), 5, ["doc_id"]).count() == 0
