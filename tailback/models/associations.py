"""Association rule mining for alert types that co-occur with each other and with slow traffic."""

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_sort,
    col,
    collect_list,
    explode,
    lit,
    size,
    upper,
)

from tailback.functions.columns import all_not_null
from tailback.functions.times import HOUR, period_index
from tailback.functions.traffic import is_slow
from tailback.operators.groups import lookup_join
from tailback.schemas import STREET
from tailback.session import materialize


def mine_association_rules(
    alerts: DataFrame,
    jams: DataFrame,
    min_support: Fraction = Fraction(1, 200),
    min_confidence: Fraction = Fraction(1, 4),
) -> DataFrame:
    """Mine association rules of any length with FP-growth, using one basket per street and hour.

    A basket contains its upper-cased alert types, plus 'slow' if it has a slow jam. Thresholds are
    exact fractions so that rounding cannot drop a rule on the boundary.
    """
    basket_keys = [*STREET, "hour"]
    hour = period_index("timestamp", HOUR).alias("hour")
    has_basket_keys = all_not_null(*STREET, "timestamp")
    items = materialize(
        alerts.filter(has_basket_keys & (col("typealert") != ""))
        .select(*STREET, hour, upper("typealert").alias("item"))
        .union(
            jams.filter(has_basket_keys & is_slow()).select(*STREET, hour, lit("slow"))
        )
        .distinct()
    )
    total_baskets = items.select(basket_keys).distinct().count()
    itemsets = materialize(
        _find_frequent_itemsets(
            items, basket_keys, max(ceil(min_support * total_baskets), 1)
        )
    )

    rules = itemsets.withColumn("consequent", explode("items")).select(
        array_remove("items", col("consequent")).alias("antecedent"),
        "consequent",
        "baskets",
    )
    item_counts = itemsets.filter(size("items") == 1).select(col("items")[0], "baskets")
    confidence = col("baskets") / col("with_antecedent")
    return (
        rules.join(itemsets.toDF("antecedent", "with_antecedent"), "antecedent")
        .join(item_counts.toDF("consequent", "with_consequent"), "consequent")
        .filter(
            col("baskets") * min_confidence.denominator
            >= col("with_antecedent") * min_confidence.numerator
        )
        .select(
            array_join("antecedent", "+").alias("antecedent"),
            "consequent",
            "baskets",
            confidence.alias("confidence"),
            (confidence * total_baskets / col("with_consequent")).alias("lift"),
        )
    )


def _find_frequent_itemsets(
    items: DataFrame, basket_keys: list[str], min_baskets: int
) -> DataFrame:
    """Return the sorted ``items`` and ``baskets`` count of each itemset found in at least ``min_baskets`` baskets."""
    # Infrequent items cannot be in a frequent itemset. Pruning them first bounds basket size, even with dirty alert types.
    frequent_items = items.groupBy("item").count().filter(col("count") >= min_baskets)
    baskets = (
        lookup_join(items, frequent_items, ["item"], "left_semi")
        .groupBy(basket_keys)
        .agg(collect_list("item").alias("items"))
    )
    baskets = materialize(baskets.select("items"))
    basket_count = baskets.count()
    if basket_count == 0:
        return baskets.withColumn("baskets", lit(0).cast("long"))
    # FP-growth rounds the minimum support up to a whole number of baskets.
    model = FPGrowth(minSupport=(min_baskets - 0.5) / basket_count).fit(baskets)
    return model.freqItemsets.select(
        array_sort("items").alias("items"), col("freq").alias("baskets")
    )
