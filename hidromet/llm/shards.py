"""Cut a corpus into shards of near equal bytes with a k-d tree over document metadata.

Each tree node covers some shards.  It is split at the weighted median of the
dimension in which it is widest, so that both sides hold bytes in proportion to
their shards.  All nodes of a level are split together.  A median is found from
sums over ranges of the coordinate, each pass refining the range that holds it,
so no row moves and no node is gathered in one task.

Copies of one text share their coordinates and stay together.  Only a group
larger than a twentieth of a shard is dealt out in parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hidromet.session import scratch_path

RANGE_BITS = 12
KEY_BITS = 60
GROUP_SHARE = 0.05


def _number(column: Column, kind: str) -> Column:
    """A coordinate: numbers on a logarithmic scale, other values by their hash."""
    if kind in ("tinyint", "smallint", "int", "bigint", "float", "double") or kind.startswith("decimal"):
        value = column.cast("double")
        return F.coalesce(F.signum(value) * F.log1p(F.abs(value)), F.lit(0.0))
    return F.pmod(F.xxhash64(column.cast("string")), F.lit(1 << 20)).cast("double")


def _split(cells: DataFrame, dims: list[str], parts: dict[int, int]) -> dict[int, tuple[str, int]]:
    """For each node with several shards, the dimension and the first key of its right side."""
    spans = cells.groupBy("node").agg(
        F.sum("bytes").alias("bytes"), *(f(d).alias(f"{name}_{d}") for d in dims for name, f in (("low", F.min), ("high", F.max)))
    )
    widest: dict[int, str] = {}
    goal: dict[int, float] = {}
    for r in spans.collect():  # one row per node, so never more than there are shards
        if parts.get(r.node, 1) > 1:
            widest[r.node] = max(dims, key=lambda d: r[f"high_{d}"] - r[f"low_{d}"])
            goal[r.node] = r.bytes * (parts[r.node] // 2) / parts[r.node]
    begin = dict.fromkeys(widest, 0)
    for shift in range(KEY_BITS - RANGE_BITS, -1, -RANGE_BITS):
        if not widest:
            break
        here = F.lit(False)
        bucket = F.lit(None).cast("long")
        for node, dim in widest.items():
            inside = (F.col("node") == node) & (F.shiftright(dim, shift + RANGE_BITS) == begin[node] >> (shift + RANGE_BITS))
            here, bucket = here | inside, F.when(inside, F.shiftright(dim, shift)).otherwise(bucket)
        sums = cells.where(here).groupBy("node", bucket.alias("bucket")).agg(F.sum("bytes").alias("bytes"))
        order = Window.partitionBy("node").orderBy("bucket")  # at most 4096 sums a node
        goals = F.create_map(*(F.lit(x) for n, g in goal.items() for x in (n, float(g))))
        passed = sums.withColumn("upto", F.sum("bytes").over(order)).withColumn("goal", goals[F.col("node")])
        first = passed.withColumn("last", F.max("bucket").over(Window.partitionBy("node")))
        first = first.where("upto >= goal or bucket = last").groupBy("node").agg(F.min_by(F.struct("bucket", "upto", "bytes"), "bucket").alias("x"))
        for r in first.collect():
            begin[r.node] = r.x.bucket << shift
            goal[r.node] -= r.x.upto - r.x.bytes
            if shift == 0 and goal[r.node] > r.x.bytes / 2:
                begin[r.node] += 1
    return {n: (widest[n], begin[n]) for n in widest}


def assign_shards(docs: DataFrame, shards: int, dimensions: list[str], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its size, text checksum, shard and place in the shard.

    The size is the text's UTF-8 bytes plus 8; a null text has none.  Repeated
    rows each get a place.  Fewer documents than shards leave some shards
    empty, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    kinds = dict(docs.dtypes)
    body = F.col(f"`{text}`").cast("string")
    rows = docs.select(
        F.col(f"`{doc_id}`").alias("id"),
        F.monotonically_increasing_id().alias("row"),
        (F.coalesce(F.octet_length(body), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(body, F.lit(""))).alias("text_crc32"),
        F.xxhash64(body).alias("text_hash"),
        *(_number(F.col(f"`{d}`"), kinds[d]).alias(f"d{i}") for i, d in enumerate(dimensions)),
    )
    path = scratch_path(spark, "shards")
    rows.write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    dims = [f"d{i}" for i in range(len(dimensions))]
    total = rows.agg(F.sum("size").alias("size"), *(F.struct(F.min(d), F.max(d)).alias(d) for d in dims)).first()
    part = max(1.0, GROUP_SHARE * (total.size or 0) / shards)
    # At most shards / GROUP_SHARE groups are that large.
    large = rows.groupBy("text_hash").agg(F.sum("size").alias("all")).where(F.col("all") > part)
    large = large.select("text_hash", F.ceil(F.col("all") / part).alias("parts"))
    rows = rows.join(F.broadcast(large), "text_hash", "left")
    rows = rows.withColumn("part", F.coalesce(F.pmod(F.xxhash64("row"), F.col("parts")), F.lit(0))).drop("parts")
    cells = rows.groupBy("text_hash", "part").agg(F.sum("size").alias("bytes"), *(F.min(d).alias(d) for d in dims))
    high = KEY_BITS // 2
    tie = F.pmod(F.xxhash64("text_hash", "part"), F.lit(1 << high))
    keys = []
    for d in dims:
        low, top = total[d] if total[d][0] is not None else (0.0, 0.0)
        scaled = (F.col(d) - low) / ((top - low) or 1.0) * ((1 << high) - 1)
        keys.append((F.shiftleft(scaled.cast("long"), high) + tie).alias(d))
    cells.select("text_hash", "part", "bytes", *keys).write.parquet(f"{path}/cells")
    tree = spark.read.parquet(f"{path}/cells").withColumn("node", F.lit(0))
    parts = {0: shards}
    while any(n > 1 for n in parts.values()):
        node = F.col("node")
        for n, (dim, key) in _split(tree, dims, parts).items():
            node = F.when((F.col("node") == n) & (F.col(dim) >= key), n + parts[n] // 2).otherwise(node)
        # Each level is written, so that no plan holds the conditions of all levels.
        tree.withColumn("node", node).write.parquet(f"{path}/{len(parts)}")
        tree = spark.read.parquet(f"{path}/{len(parts)}")
        parts = {k: v for n, count in parts.items() for k, v in ((n, max(1, count // 2)), (n + count // 2, count - count // 2))}
    placed = rows.join(tree.select("text_hash", "part", F.col("node").alias("shard")), ["text_hash", "part"])
    return _numbered(placed.select("id", "row", "size", "text_crc32", "shard"), f"{path}/placed").withColumnRenamed("id", doc_id)


def _numbered(rows: DataFrame, path: str) -> DataFrame:
    """Add ``slot``: places from 0 without gaps in each shard, counted by blocks of rows."""
    rows.withColumn("block", F.shiftright("row", 16)).write.parquet(path)
    rows = rows.sparkSession.read.parquet(path)
    blocks = rows.groupBy("shard", "block").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("shard", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy("row")) - 1
    out = rows.withColumn("within", within).join(blocks, ["shard", "block"])
    return out.select("id", "size", "text_crc32", "shard", (F.col("first") + F.col("within")).alias("slot"))
