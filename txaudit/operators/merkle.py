"""One digest per month over the seals of the ledger (a Merkle tree)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txaudit.operators.ledger import period_of
from txaudit.operators.ordering import running_count
from txaudit.operators.seals import ledger_hash
from txaudit.session import materialize

# Levels of the tree that one group of rows goes up by: 2^10 digests of 32 bytes.
LEVELS = 10


def _parents(nodes: Column) -> Column:
    """The next level: SHA-256 of each pair, a last node without partner as it is."""
    def parent(i: Column) -> Column:
        left, right = F.get(nodes, 2 * i), F.get(nodes, 2 * i + 1)
        return F.when(right.isNull(), left).otherwise(F.unhex(F.sha2(F.concat(left, right), 256)))

    last = F.floor((F.size(nodes) + 1) / 2).cast("int") - 1
    return F.transform(F.sequence(F.lit(0), last), parent)


def merkle_roots(leaves: DataFrame, group: str, key: str, seal: str) -> DataFrame:
    """``group``, ``n`` (leaves) and ``root`` (hex): the Merkle root of the hex
    digests in ``seal``, in the order of ``key``, which is unique in its group.
    Rows without a group are left out.

    Blocks of 2^LEVELS neighbouring nodes are folded to one node each until every
    group has a single one left, so no task holds a whole group.
    """
    rows = leaves.where(F.col(group).isNotNull()).select(
        F.col(group).alias("_g"), F.col(key).alias("_k"), F.unhex(seal).alias("node"))
    placed = materialize(running_count(rows, ["_g", "_k"], F.lit(True), "_at"))
    sizes = placed.groupBy("_g").agg(F.min("_at").alias("_first"), F.count("*").alias("n"))
    nodes = placed.join(sizes, "_g").select("_g", "n", (F.col("_at") - F.col("_first")).alias("_at"),
                                            "node")
    left = sizes.agg(F.max("n")).first()[0] or 0
    while True:
        inside = F.transform(F.array_sort(F.collect_list(F.struct("_at", "node"))),
                             lambda x: x["node"])
        nodes = (nodes.groupBy("_g", "n", F.shiftright("_at", LEVELS).alias("_block")).agg(inside.alias("_nodes"))
                 .select("_g", "n", F.col("_block").alias("_at"),
                         F.aggregate(F.sequence(F.lit(1), F.lit(LEVELS)), F.col("_nodes"),
                                     lambda level, _: _parents(level))[0].alias("node")))
        left = -(-left // 2 ** LEVELS)
        if left <= 1:
            return nodes.select(F.col("_g").alias(group), "n", F.lower(F.hex("node")).alias("root"))


def monthly_seal_roots(current: DataFrame) -> DataFrame:
    """``periodo``, ``n_eventos`` and ``raiz``: the Merkle root of each month's
    recomputed event seals, by ``event_id``. Any change to a sealed field, and any
    event added or removed, changes its month's root; a lone event's root is its seal."""
    sealed = current.select("event_id", period_of(F.col("timestamp")).alias("periodo"),
                            ledger_hash(current).alias("sello"))
    return merkle_roots(sealed, "periodo", "event_id", "sello").select(
        "periodo", F.col("n").alias("n_eventos"), F.col("root").alias("raiz"))
