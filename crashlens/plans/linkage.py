"""Collisions filed under more than one crash number.

Every analysis counts such a collision twice. Reports of one collision share most
of what they say about vehicles and people and lie at most a day apart. They are
compared by their traits, the distinct values of a few columns:

1. Reports of one day with the same traits are one class; a large class takes
   part in the comparison once.
2. Traits are ordered from rare to common. Two sets that share four fifths of
   their traits also share a few of their first ones, so only reports with such a
   combination in common, on the same day or the next, are compared. Most reports
   are compared by three traits at a time: strangers of one day often share a ZIP
   code or a make, but seldom three rare traits.
3. Matches link reports into groups, directly or through others.

Traits are told apart by 64-bit hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.operators.components import connected_components
from crashlens.schema import CRASH
from crashlens.session import stored
from crashlens.sinks.writer import write_result

VEHICLE_TRAITS = ("VEH_MAKE_ID", "VEH_MOD_YEAR", "VEH_BODY_STYL_ID", "VEH_COLOR_ID", "VEH_LIC_STATE_ID")
PERSON_TRAITS = ("PRSN_AGE", "PRSN_GNDR_ID", "PRSN_ETHNICITY_ID", "DRVR_ZIP")


def report_traits(units: DataFrame, persons: DataFrame) -> DataFrame:
    """``(CRASH_ID, day, traits)`` of every report with a trait; traits from rare to common in the whole extract."""
    def values(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
        hashed = [F.when(F.col(c).isNotNull(), F.xxhash64(F.lit(c), F.col(c).cast("string"))) for c in columns]
        return df.select(CRASH, "CRASH_DATE", F.explode(F.array(*hashed)).alias("trait"))

    # One row per report and trait, the NULL trait included, as it may hold the earliest date.
    found = values(units, VEHICLE_TRAITS).union(values(persons, PERSON_TRAITS)).groupBy(CRASH, "trait").agg(F.min("CRASH_DATE").alias("day"))
    common = found.where("trait IS NOT NULL").groupBy("trait").agg(F.count("*").alias("reports"))
    ranked = found.join(common, "trait", "left")
    in_order = F.array_sort(F.collect_list(F.when(F.col("trait").isNotNull(), F.struct("reports", "trait"))))
    reports = ranked.groupBy(CRASH).agg(F.min("day").alias("day"), in_order.getField("trait").alias("traits"))
    return reports.where(F.size("traits") > 0)


def trait_combinations(traits: Column, percent: int) -> Column:
    """Hashes of combinations of the first traits; two sets that share ``percent`` of their traits have one in common.

    A set lacks at most ``spare`` of the traits that both have, so the first ``k`` they share are
    among its first ``spare + k``. The larger of the two sets decides on ``k``, which falls with its
    size to keep combinations few.
    """
    size = F.size(traits)

    def shared(n: Column) -> Column:
        return F.ceil(n * percent / 100).cast("int")

    def together(n: Column) -> Column:
        return F.least(F.when(n < 20, 3).when(n < 50, 2).otherwise(1), shared(n))

    def combined(k: Column) -> Column:
        first = F.slice(traits, 1, size - shared(size) + k)
        after = lambda i: F.slice(first, i + 2, F.size(first))
        pairs = F.flatten(F.transform(first, lambda a, i: F.transform(after(i), lambda b: F.xxhash64(a, b))))
        threes = F.transform(first, lambda a, i: F.flatten(F.transform(after(i), lambda b, j: F.transform(F.slice(first, i + j + 3, F.size(first)), lambda c: F.xxhash64(a, b, c)))))
        return F.when(k == 1, first).when(k == 2, pairs).otherwise(F.flatten(threes))

    partners = F.sequence(size, F.floor(size * 100 / percent).cast("int"))
    return F.array_distinct(F.flatten(F.transform(F.array_distinct(F.transform(partners, together)), combined)))


def matching_reports(units: DataFrame, persons: DataFrame, percent: int = 80) -> DataFrame:
    """``(a, b, score)``: reports at most a day apart that share at least ``percent`` of their joint traits.

    Of reports that agree in day and all traits, each is listed once, with the first of them, which
    stands for all in the other pairs.
    """
    reports = stored(report_traits(units, persons), "reports")
    classes = reports.groupBy("day", "traits").agg(F.min(CRASH).alias("a"))
    same = reports.join(classes, ["day", "traits"]).where(F.col(CRASH) != F.col("a")).select("a", F.col(CRASH).alias("b"), F.lit(1.0).alias("score"))
    classes = stored(classes, "report-classes")

    size = F.size("traits")
    first = classes.select("a", "day", size.alias("size"), F.explode(trait_combinations(F.col("traits"), percent)).alias("combination"))
    later = first.select(F.col("a").alias("b"), F.col("size").alias("other"), F.explode(F.array("day", F.date_sub("day", 1))).alias("day"), F.col("day").alias("b_day"), "combination")
    apart = (F.col("b_day") > F.col("day")) | (F.col("a") < F.col("b"))
    alike = (F.col("size") * 100 >= F.col("other") * percent) & (F.col("other") * 100 >= F.col("size") * percent)
    pairs = first.join(later, ["combination", "day"]).where(apart & alike).select("a", "b").distinct()

    pairs = pairs.join(classes.select("a", F.col("traits").alias("x")), "a").join(classes.select(F.col("a").alias("b"), F.col("traits").alias("y")), "b")
    both = F.size(F.array_intersect("x", "y"))
    either = F.size("x") + F.size("y") - both
    return pairs.where(both * 100 >= either * percent).select("a", "b", (both / either).alias("score")).union(same)


def duplicate_reports(units: DataFrame, persons: DataFrame, pairs: str, percent: int = 80) -> DataFrame:
    """``(CRASH_ID, collision_id)`` of every report in a group of two or more, by the group's smallest number.

    The matching pairs and their scores are written to ``pairs`` for review.
    """
    write_result(matching_reports(units, persons, percent), pairs)
    groups = connected_components(units.sparkSession.read.parquet(pairs))
    smallest = groups.groupBy("label").agg(F.min("node").alias("collision_id"))
    return groups.join(smallest, "label").select(F.col("node").alias(CRASH), "collision_id")
