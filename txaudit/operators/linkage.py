"""Groups of customers who share an identifier.

Customers are nodes, and each shared national ID, e-mail address or account joins
its holders. A value's holders are all linked to the first of them, so a value that
thousands share adds thousands of links and not their square. The groups are the
connected components, found by alternating two steps on the table of links: every
node passes its smallest neighbour on to its greater neighbours, then to its smaller
ones. The number of rounds grows with the logarithm of a chain's length. Both steps
are an aggregation, combined on the map side, and a join with one row per node, of
which adaptive execution splits the partitions that hold a node with very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txaudit.session import work_dir


def identifiers(clientes: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each customer with every identifier value they hold: ``cliente_id``, ``tipo``,
    ``valor``.  National IDs are compared by digits and K alone, e-mail addresses
    without outer spaces and in lower case; null and empty values are left out."""
    rut = F.regexp_replace(F.translate("rut", "k", "K"), "[^0-9K]", "")
    own = clientes.select("cliente_id", F.explode(F.array(
        F.struct(F.lit("rut").alias("tipo"), rut.alias("valor")),
        F.struct(F.lit("email").alias("tipo"), F.lower(F.trim("email")).alias("valor"))))
        .alias("i")).select("cliente_id", "i.*")
    used = (ledger.select("cliente_id", F.lit("cuenta").alias("tipo"), F.col("cuenta_id").alias("valor"))
            .distinct().join(clientes.select("cliente_id"), "cliente_id", "left_semi"))
    return own.unionByName(used).where("valor != ''")


def _pass_on(links: DataFrame, to_greater: bool) -> DataFrame:
    """Links of ``a`` with a smaller ``b``, each node's smallest neighbour passed on to
    its greater or to its smaller neighbours."""
    near = links
    if to_greater:
        near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    met = near.join(least, "a")
    if to_greater:
        return met.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    return (met.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(least.select("a", F.col("m").alias("b"))).distinct())


def components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (columns ``a`` and ``b``, different text values) that is
    not the first of its component: the node ``a`` and that first one, ``b``."""
    spark = links.sparkSession
    folder = work_dir(spark, "components")
    state, k = None, 0
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        # Each round is written: the next ones read it, and its lineage ends here.
        links.write.parquet(f"{folder}/{k}")
        links = spark.read.parquet(f"{folder}/{k}")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return links
        state, k = now, k + 1
        links = _pass_on(_pass_on(links, to_greater=True), to_greater=False)


def linked_customers(clientes: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row per customer in a group of two or more, with the group's smallest id,
    its size and how many of it are blocked."""
    held = identifiers(clientes, ledger)
    first = held.groupBy("tipo", "valor").agg(F.min("cliente_id").alias("b"), F.max("cliente_id").alias("z"))
    links = (held.join(first.where("b != z").drop("z"), ["tipo", "valor"])
             .select(F.col("cliente_id").alias("a"), "b").where("a != b"))
    found = components(links)
    members = found.select(F.col("a").alias("cliente_id"), F.col("b").alias("grupo")).unionByName(
        found.select(F.col("b").alias("cliente_id"), F.col("b").alias("grupo")).distinct())
    known = members.join(clientes.select("cliente_id", "kyc_status"), "cliente_id")
    sizes = known.groupBy("grupo").agg(F.count("*").alias("n_clientes"),
                                       F.count_if(F.col("kyc_status") == "BLOCKED").alias("n_bloqueados"))
    return known.join(sizes, "grupo").select("cliente_id", "grupo", "kyc_status", "n_clientes",
                                             "n_bloqueados")
