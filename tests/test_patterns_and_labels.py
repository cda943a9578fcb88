"""Rules, risk factors, label variants, bursts and double reports, against plain versions of each."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlens import catalog
from crashlens.plans import cleaning, linkage, risk, rules
from crashlens.schema import TABLE_NAMES
from crashlens.sources.tables import read_one, skewed_tables, tables_in_folder
from crashlens.streaming import bursts
from tests.conftest import as_multiset, duck_for, rows_of, sql_rows


def test_rules_equal_an_exhaustive_search(spark, odd_dir):
    units, charges = read_one(spark, odd_dir, "units"), read_one(spark, odd_dir, "charges")
    baskets = defaultdict(set)
    for crash, item in rows_of(rules.crash_items(units, charges)):
        baskets[crash] |= set() if item is None else {item}
    least = math.ceil(len(baskets) * 0.02)
    found = Counter(frozenset({item}) for basket in baskets.values() for item in basket)
    counts = {}
    while sets := [s for s, n in found.items() if n >= least]:
        counts |= {s: found[s] for s in sets}
        larger = {a | b for a in sets for b in counts if len(b) == 1 and not b <= a}
        found = Counter(s for basket in baskets.values() for s in larger if s <= basket)
    want = {}
    for whole, n in counts.items():
        for item in whole if len(whole) > 1 else ():
            rest = whole - {item}
            if n / counts[rest] >= 0.2:
                want[tuple(sorted(rest)), item] = (n, n / counts[rest], n / counts[rest] / (counts[frozenset({item})] / len(baskets)))
    got = {(tuple(r.antecedent), r.consequent): tuple(r)[2:] for r in rules.offence_factor_rules(units, charges, support=0.02).collect()}
    assert got.keys() == want.keys() and want
    assert all(got[k] == pytest.approx(v) for k, v in want.items())
    assert rows_of(rules.offence_factor_rules(units.limit(0), charges.limit(0))) == []


def test_rules_read_their_items_once(spark, monkeypatch):
    # Rows made up for the test: repeats, a missing crash number, and texts that say nothing.
    units = [(1, "A", "B"), (1, "A", "B"), (2, "A", None), (3, "NA", "UNKNOWN"), (4, None, None), (None, "A", "B")]
    charges = [(1, "C"), (1, "C"), (2, "C"), (5, None), (None, "C")]
    fit, seen = rules.FPGrowth.fit, []

    def watched(self, baskets):
        model = fit(self, baskets)
        seen.append((baskets.storageLevel.useDisk, baskets._jdf.queryExecution().executedPlan().toString()))
        return model

    monkeypatch.setattr(rules.FPGrowth, "fit", watched)
    found = rules.offence_factor_rules(
        spark.createDataFrame(units, "CRASH_ID bigint, CONTRIB_FACTR_1_ID string, CONTRIB_FACTR_2_ID string"),
        spark.createDataFrame(charges, "CRASH_ID bigint, CHARGE string"),
        support=0.4,
    )
    a, b, c = "factor: A", "factor: B", "charge: C"
    assert {(*r.antecedent, r.consequent): (r.crashes, r.confidence) for r in found.collect()} == {
        (a, b): (2, 2 / 3), (b, a): (2, 1), (a, c): (3, 1), (c, a): (3, 1), (b, c): (2, 1), (c, b): (2, 2 / 3),
        (a, b, c): (2, 1), (c, a, b): (2, 2 / 3), (c, b, a): (2, 1),
    }
    [(kept, plan)] = seen
    assert kept and "ReusedExchange" in plan


def test_risk_weights_are_the_optimum(spark, odd_dir):
    persons = read_one(spark, odd_dir, "persons")
    found = {r[:2]: r[2:] for r in rows_of(risk.death_risk_factors(persons))}
    records = [
        ({**{f: r[f] for f in risk.FIELDS}, "PRSN_AGE": None if r.PRSN_AGE is None else str(r.PRSN_AGE // 10)}, r.DEATH_CNT > 0)
        for r in persons.where("DEATH_CNT IS NOT NULL").collect()
    ]
    for field in risk.FIELDS:
        rows = Counter(values[field] for values, _ in records)
        assert {v: found[field, v][0] for f, v in found if f == field} == rows
        base = min(rows, key=lambda v: (-rows[v], v is None, v or ""))
        assert found[field, base][2] == 1
    died = np.array([d for _, d in records], dtype=float)
    score = np.array([sum(math.log(found[f, v][2]) for f, v in values.items()) for values, _ in records])
    low, high = -30.0, 30.0
    while high - low > 1e-12:  # the intercept at which expected and actual deaths agree
        middle = (low + high) / 2
        low, high = (middle, high) if (1 / (1 + np.exp(-score - middle))).sum() < died.sum() else (low, middle)
    gap = died - 1 / (1 + np.exp(-score - low))
    for (field, value), (_, _, ratio) in found.items():
        if ratio != 1:
            assert gap[[values[field] == value for values, _ in records]].sum() == pytest.approx(math.log(ratio), abs=2e-3)


def test_risk_without_deaths_or_records(spark, small_dir):
    persons = read_one(spark, small_dir, "persons").limit(50)
    ratios = risk.death_risk_factors(persons.withColumn("DEATH_CNT", F.lit(0))).select("odds_ratio").distinct()
    assert rows_of(ratios) == [(1.0,)]
    assert rows_of(risk.death_risk_factors(persons.limit(0))) == []


@pytest.mark.parametrize("name", ["small_dir", "odd_dir"])
def test_label_variants_and_cleaned_tables(spark, request, name, tmp_path):
    folder = request.getfixturevalue(name)
    tables = tables_in_folder(spark, folder)
    found = cleaning.clean_labels(spark, tables, str(tmp_path / "tables"), str(tmp_path / "report"))
    columns = {t: cleaning.label_columns(tables[t]) for t in TABLE_NAMES}
    assert as_multiset(rows_of(found)) == as_multiset(sql_rows(duck_for(folder), cleaning.variants_sql(columns))) != []
    proposals = {r[:3]: r[4] for r in rows_of(found)}
    for table in ("persons", "charges"):
        cleaned = spark.read.parquet(str(tmp_path / "tables" / table))
        assert rows_of(cleaning.label_variants(cleaned)) == []
        names = tables[table].columns
        want = [tuple(proposals.get((table, c, v), v) for c, v in zip(names, row, strict=True)) for row in rows_of(tables[table])]
        assert Counter(rows_of(cleaned.select(*names))) == Counter(want)


def test_bursts_stream_survives_a_restart(spark, odd_dir, tmp_path):
    persons = skewed_tables(spark, odd_dir)["persons"]
    piece = F.pmod(F.xxhash64("LOAD_TS"), F.lit(3))
    source, checkpoint, result = (str(tmp_path / n) for n in ("src", "chk", "out"))
    assert rows_of(bursts.read_crash_bursts(spark, result)) == []
    for i in (2, 0, 1):
        persons.where(piece == i).write.mode("append").parquet(source)
        for _ in range(2):  # the second run finds no new file
            bursts.start_crash_bursts(spark, source, checkpoint, result, max_files_per_trigger=2).awaitTermination()
    want = sql_rows(duck_for(odd_dir), bursts.CRASH_BURSTS_BY_ZIP_SQL)
    assert as_multiset(rows_of(bursts.read_crash_bursts(spark, result))) == as_multiset(want) != []


def test_double_reports_equal_comparing_all(spark, tmp_path):
    # Reports made up for the test: some refiled with changes, some with traits that many others have.
    rng, reports = Random(4), []
    for i in range(120):
        traits = [rng.choice("ABC"), rng.randint(2000, 2003), rng.choice("XY"), rng.choice("RG"), "TX"]
        people = [(rng.randint(20, 60), "MALE", rng.choice("PQ"), str(rng.randint(1, 9))) for _ in range(rng.randint(0, 3))]
        reports.append((i, dt.date(2024, 1, 1 + i % 6), traits, people))
        if i % 4 == 0:
            reports.append((1000 + i, dt.date(2024, 1, 2 + i % 6), traits[:3] + [None, "TX"], people))
    reports.append((5000, dt.date(2024, 1, 1), [None] * 5, [(None,) * 4]))
    units = spark.createDataFrame([(i, d, *t) for i, d, t, _ in reports], f"CRASH_ID bigint, CRASH_DATE date, {', '.join(c + (' int' if 'YEAR' in c else ' string') for c in linkage.VEHICLE_TRAITS)}")
    persons = spark.createDataFrame([(i, d, *p) for i, d, _, people in reports for p in people], f"CRASH_ID bigint, CRASH_DATE date, {', '.join(c + (' int' if 'AGE' in c else ' string') for c in linkage.PERSON_TRAITS)}")
    sets = {i: {(n, v) for n, v in enumerate(t) if v is not None} | {(9 + n, v) for p in people for n, v in enumerate(p) if v is not None} for i, _, t, people in reports}
    days, group = {i: d for i, d, *_ in reports}, {i: i for i, *_ in reports}
    for a, b in itertools.combinations(sorted(sets), 2):
        if abs((days[a] - days[b]).days) <= 1 and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    sizes = Counter(group.values())
    got = rows_of(linkage.duplicate_reports(units, persons, str(tmp_path / "pairs")))
    assert sorted(got) == sorted((i, g) for i, g in group.items() if sizes[g] > 1) != []
    for a, b, score in rows_of(spark.read.parquet(str(tmp_path / "pairs"))):
        assert score == pytest.approx(len(sets[a] & sets[b]) / len(sets[a] | sets[b])) and score >= 0.8


def test_strangers_with_a_rare_trait_in_common_are_not_compared(spark):
    rng, rows = Random(6), []
    for size in (1, 2, 3, 5, 9, 14, 16, 19, 24, 40, 60):
        for _ in range(20):
            one = sorted(rng.sample(range(1000), size))
            other = [t for t in one if rng.random() < 0.9] + rng.sample(range(1000, 1100), rng.randint(0, 1 + size // 9))
            rows.append((one, other))
    rows.append(([1, *range(10, 18)], [1, *range(20, 28)]))
    found = spark.createDataFrame(rows, "x array<bigint>, y array<bigint>")
    met = [r[0] for r in found.select(F.arrays_overlap(*[linkage.trait_combinations(F.col(c), 80) for c in "xy"])).collect()]
    alike = [10 * len({*x} & {*y}) >= 8 * len({*x} | {*y}) for x, y in rows]
    assert 50 < sum(alike) < len(rows) and all(m for m, a in zip(met, alike, strict=True) if a)
    assert not met[-1]


def test_named_queries(spark, small_dir):
    for query in (catalog.offence_factor_rules, catalog.death_risk_factors, catalog.label_cleaning, catalog.crash_extract_reconcile):
        assert query(spark, small_dir).count() > 0
