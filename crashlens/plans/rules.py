"""Charges and contributing factors that occur together in crashes, as rules with their strength.

A rule leads from a set of items (say, an alcohol factor) to one more item (an
intoxication charge). Spark's frequent-pattern growth finds all sets of items,
of any size, that occur in a large enough share of crashes.

Free-text charges give a crowded crash thousands of different items. Nearly all
of them are rare and can be in no rule, so items are counted first and only the
frequent ones, of which there are few by definition, are gathered per crash.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.labels import none_of
from crashlens.schema import CRASH
from crashlens.session import stored

NO_ITEM = ("NA", "UNKNOWN")
FACTORS = ("CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID")
RULE_SCHEMA = "antecedent ARRAY<STRING>, consequent STRING, crashes BIGINT, confidence DOUBLE, lift DOUBLE"


def crash_items(units: DataFrame, charges: DataFrame) -> DataFrame:
    """``(CRASH_ID, item)``: what each record says about its crash; NULL where it says nothing."""
    def items(df: DataFrame, kind: str, column: str) -> DataFrame:
        return df.select(CRASH, F.when(none_of(column, NO_ITEM), F.concat(F.lit(f"{kind}: "), column)).alias("item"))

    return items(units, "factor", FACTORS[0]).union(items(units, "factor", FACTORS[1])).union(items(charges, "charge", "CHARGE"))


def offence_factor_rules(units: DataFrame, charges: DataFrame, support: float = 0.005, confidence: float = 0.2) -> DataFrame:
    """``(antecedent, consequent, crashes, confidence, lift)`` of every rule that is frequent and sure enough.

    ``support`` is the least share of all crashes, those without items included, that hold all items of the rule.
    """
    found = crash_items(units, charges).distinct()
    total = found.agg(F.count_distinct(CRASH)).first()[0]
    if not total:
        return units.sparkSession.createDataFrame([], RULE_SCHEMA)
    least = max(1, math.ceil(Fraction(str(support)) * total))
    # Counting the items themselves leaves out NULL without a filter, so both uses of ``found`` share one shuffle.
    frequent = found.groupBy("item").agg(F.count("item").alias("crashes")).where(F.col("crashes") >= least)
    # At most (items per crash) / support labels.
    listed = F.broadcast(frequent.select(F.col("item").alias("frequent")))
    baskets = found.join(listed, F.col("item").eqNullSafe(F.col("frequent")), "left").groupBy(CRASH).agg(F.collect_set("frequent").alias("items"))
    # Fitting reads the baskets several times, and the rules read the frequent sets twice.
    baskets.persist(StorageLevel.DISK_ONLY)
    # Half a crash below the least count, so that rounding never moves the limit.
    model = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / total, minConfidence=confidence).fit(baskets)
    sets = model.freqItemsets.persist(StorageLevel.DISK_ONLY)
    rules = stored(model.associationRules, "rules")
    sets.unpersist()
    baskets.unpersist()
    return rules.select(
        F.sort_array("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        F.round(F.col("support") * total).cast("bigint").alias("crashes"),
        "confidence",
        "lift",
    )
