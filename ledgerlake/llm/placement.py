"""Place documents on shards through a permutation-filled lookup table.

Every shard walks the slots of a prime-sized table in an order of its own; the
shards take turns, each claiming the next free slot of its order. A document's
key hashes to a slot. Shards get equal shares to within one slot, and adding or
removing a shard moves little besides that shard's own documents.
"""

from __future__ import annotations

from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import read_documents

TABLE_SIZE = 16_381


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def fill_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """Index into ``shards`` of the owner of each slot. ``size`` must be prime and at
    least the number of shards; names must differ, as each sets its shard's order."""
    if not _is_prime(size) or not 0 < len(shards) <= size or len(set(shards)) < len(shards):
        raise ValueError("need different shard names and a prime table size not below their number")
    orders = []
    for name in shards:
        digest = blake2b(name.encode(), digest_size=16).digest()
        offset, skip = int.from_bytes(digest[:8]) % size, int.from_bytes(digest[8:]) % max(size - 1, 1) + 1
        orders.append([offset, skip])
    owner, free = [-1] * size, size
    while free:
        for shard, order in enumerate(orders[:free]):
            while owner[order[0]] >= 0:
                order[0] = (order[0] + order[1]) % size
            owner[order[0]] = shard
            free -= 1
    return owner


def slot_table(spark: SparkSession, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """The lookup table as rows (slot, shard), ``size`` of them."""
    owners = F.from_json(F.lit(str(fill_table(shards, size))), "array<int>")
    names = F.array(*[F.lit(s) for s in shards])
    return (spark.range(1).select(F.posexplode(owners).alias("slot", "owner"))
            .select("slot", F.get(names, F.col("owner")).alias("shard")))


def place(docs: DataFrame, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """Return doc_id, slot and shard of every row of ``docs``, without shuffling them.

    Rows with the same doc_id share a shard. A NULL doc_id is placed by its text,
    a row with neither in the slot of the empty text. Other columns are ignored.
    """
    key = F.when(docs["doc_id"].isNotNull(), F.xxhash64(docs["doc_id"])).otherwise(
        F.xxhash64(F.coalesce(docs["text"], F.lit(""))))
    slotted = docs.select(docs["doc_id"], F.pmod(key, F.lit(size)).cast("int").alias("slot"))
    table = slot_table(docs.sparkSession, shards, size)  # ``size`` rows, whatever the documents
    return slotted.join(F.broadcast(table), "slot").select("doc_id", "slot", "shard")


def run_place_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of every document, on 64 shards."""
    return place(read_documents(spark, folder), [f"shard-{i:03d}" for i in range(64)])
