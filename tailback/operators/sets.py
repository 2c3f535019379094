"""Operators on a family of sets, given as distinct rows of ``owner`` and ``item``."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    explode,
    floor,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tailback.operators.groups import lookup_join, with_group_aggregates
from tailback.session import spill_to_table


def count_overlaps(memberships: DataFrame, block_size: int = 512) -> DataFrame:
    """Return each pair ``owner_a`` < ``owner_b`` with items in common, and the number of those items in ``shared``.

    Items with the same owners are first collapsed into one weighted item. Every generated pair
    appears in the result, and is generated once per distinct set of owners rather than once per
    item. Items with many owners are salted into blocks to spread the self-join across tasks.
    """
    fingerprints = [
        bit_xor(xxhash64(lit(seed), "owner")).alias(f"fingerprint_{seed}")
        for seed in (0, 1)
    ]
    weighted_items = (
        memberships.groupBy("item")
        .agg(F.count("*").alias("owners"), *fingerprints)
        .filter(col("owners") > 1)
        .groupBy("owners", "fingerprint_0", "fingerprint_1")
        .agg(F.min("item").alias("item"), F.count("*").alias("weight"))
        .select("item", "weight", ceil(col("owners") / block_size).alias("blocks"))
    )
    shared_items = lookup_join(memberships, weighted_items, ["item"])
    owner_block = pmod(xxhash64("owner"), "blocks").alias("block")
    all_blocks = explode(sequence(lit(0), col("blocks") - 1)).alias("block")
    return (
        shared_items.select(
            "item", owner_block, col("owner").alias("owner_a"), "weight"
        )
        .join(
            shared_items.select("item", all_blocks, col("owner").alias("owner_b")).hint(
                "merge"
            ),
            ["item", "block"],
        )
        .filter(col("owner_a") < col("owner_b"))
        .groupBy("owner_a", "owner_b")
        .agg(F.sum("weight").alias("shared"))
    )


def find_minimal_set_cover(memberships: DataFrame) -> DataFrame:
    """Return owners that together cover every item, each with at least one item that none of the others has.

    Each iteration picks the largest owner of every uncovered item and drops the other owners. Any owner that
    is then the sole owner of an item is selected, and its items are marked as covered. Ties between owners of
    similar size are broken by hash, so a chain of increasingly large owners does not take one iteration each.
    """
    cover = memberships.select("owner").limit(0)
    for seed in count():
        if memberships.isEmpty():
            return cover
        sized_df = with_group_aggregates(
            memberships, ["owner"], floor(log2(F.count("*"))).alias("size")
        )
        priority = struct("size", xxhash64(lit(seed), "owner").alias("lot"), "owner")
        candidates = (
            sized_df.groupBy("item")
            .agg(F.max(priority)["owner"].alias("owner"))
            .select("owner")
            .distinct()
        )
        memberships = spill_to_table(
            lookup_join(memberships, candidates, ["owner"], "left_semi"), "cover"
        )
        owner_counts = memberships.groupBy("item").agg(
            F.count("*").alias("owners"), F.min("owner").alias("owner")
        )
        required_owners = spill_to_table(
            owner_counts.filter(col("owners") == 1).select("owner").distinct(), "cover"
        )
        covered_items = (
            lookup_join(memberships, required_owners, ["owner"], "left_semi")
            .select("item")
            .distinct()
        )
        memberships = spill_to_table(
            lookup_join(memberships, covered_items, ["item"], "left_anti"), "cover"
        )
        cover = cover.unionByName(required_owners)
