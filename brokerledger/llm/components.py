"""Connected components of a graph given as a table of links.

Alternating star steps: every node links its larger neighbours to the smallest
one it knows, then its smaller neighbours to the smallest of them. The links
end as one star per component, centred on its smallest node, after a number
of rounds that grows with the logarithm of the component's size. A node's
neighbours are never held together: minima are taken before they are sent, and
adaptive execution splits the join of a node that has very many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from brokerledger.plans.store import new_run_dir, write_table


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("least"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("u").agg(F.min("v").alias("least"))
    moved = links.join(least, "u").where("v <> least").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return moved.unionByName(least.select("u", F.col("least").alias("v"))).distinct()


def _summary(links: DataFrame) -> Row:
    """The number of links and a checksum that any number of them leaves in range."""
    return links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()


def connected_components(links: DataFrame, left: str = "u", right: str = "v") -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node that has a link.

    Links count both ways; repeated links, links of a node to itself and links
    with a NULL end add nothing. The links of each round are written to the
    shared folder, so a lost executor costs one round at most.
    """
    folder = new_run_dir(links.sparkSession, "components")
    ends = F.greatest(left, right).alias("u"), F.least(left, right).alias("v")
    # greatest() skips NULLs, so links with a NULL end fall out as links of a node to itself.
    current = write_table(links.select(*ends).where("u <> v").distinct(), f"{folder}/0")
    before, turn = None, 0
    while True:
        state = _summary(current)
        if state[0] == 0 or state == before:
            break
        before, turn = state, turn + 1
        current = write_table(_small_star(_large_star(current)), f"{folder}/{turn}")
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
