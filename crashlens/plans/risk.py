"""How much airbag, helmet, role, gender and age each change the odds of dying in a crash.

A logistic regression holds the other fields equal, which a plain death rate per
label does not. Persons with the same five values are first counted together, so
the fit runs over a small table however many records there are, and the result
is that of fitting every single record.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIELDS = ("PRSN_TYPE_ID", "PRSN_AIRBAG_ID", "PRSN_HELMET_ID", "PRSN_GNDR_ID", "PRSN_AGE")
RISK_SCHEMA = "field STRING, value STRING, row_count BIGINT, deaths BIGINT, odds_ratio DOUBLE"


def death_risk_factors(persons: DataFrame, penalty: float = 1.0) -> DataFrame:
    """``(field, value, row_count, deaths, odds_ratio)``, one row per field and value.

    Ages count as tens. A field's most frequent value is its base, with odds ratio 1
    (on a tie the first in order, NULL last). Weights minimise the summed log loss plus half the
    ``penalty`` times their squares. Records without a death count are left out.
    """
    spark = persons.sparkSession
    ages = F.floor(F.col("PRSN_AGE") / 10).cast("string").alias("PRSN_AGE")
    known = persons.where("DEATH_CNT IS NOT NULL").select(*FIELDS[:-1], ages, (F.col("DEATH_CNT") > 0).cast("int").alias("died"))
    groups = known.groupBy(*FIELDS).agg(F.count("*").alias("rows"), F.sum("died").alias("deaths")).persist()
    values = []  # one short row per label of a field
    for field in FIELDS:
        per_value = groups.groupBy(F.col(field).alias("value")).agg(F.sum("rows").alias("rows"), F.sum("deaths").alias("deaths"))
        found = per_value.orderBy(F.desc("rows"), F.asc_nulls_last("value")).collect()
        values += [(field, r.value, r.rows, r.deaths, place == 0) for place, r in enumerate(found)]
    if not values:
        groups.unpersist()
        return spark.createDataFrame([], RISK_SCHEMA)
    weighed = [(field, value) for field, value, _, _, base in values if not base]
    total = sum(rows for field, _, rows, _, _ in values if field == FIELDS[0])
    ratios = {}
    if weighed:
        flags = [F.col(field).eqNullSafe(F.lit(value)).cast("double").alias(f"x{i}") for i, (field, value) in enumerate(weighed)]
        outcomes = F.inline(F.array(*[F.struct(F.lit(died).alias("label"), n.cast("double").alias("weight")) for died, n in ((1.0, F.col("deaths")), (0.0, F.col("rows") - F.col("deaths")))]))
        table = groups.select(*flags, outcomes).where("weight > 0")
        table = VectorAssembler(inputCols=[f"x{i}" for i in range(len(weighed))], outputCol="features").transform(table)
        fit = LogisticRegression(weightCol="weight", regParam=penalty / total, elasticNetParam=0.0, standardization=False, maxIter=1000, tol=1e-13)
        ratios = dict(zip(weighed, (math.exp(w) for w in fit.fit(table).coefficients), strict=True))
    groups.unpersist()
    return spark.createDataFrame([(f, v, n, d, ratios.get((f, v), 1.0)) for f, v, n, d, _ in values], RISK_SCHEMA)
