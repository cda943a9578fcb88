"""Generated small inputs checked against plain Python: pair counts, rankings, latest rows, text to int.

Each case is a few made-up rows with NULL keys and labels, repeated rows and
ties; the reduced plans must agree with a brute-force Python count, and the
answer must not depend on how the rows are partitioned.
"""

from __future__ import annotations

from collections import Counter
from itertools import product

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from crashlens.operators.latest import latest_per_key
from crashlens.operators.pairs import combination_counts, count_combinations_by
from crashlens.operators.ranking import top_k, top_per_group, with_position

keys = st.one_of(st.none(), st.integers(min_value=1, max_value=4))
labels = st.one_of(st.none(), st.sampled_from(["A", "B", "C", "NA"]))
rows_a = st.lists(st.tuples(keys, labels), max_size=12)
rows_b = st.lists(st.tuples(keys, labels), max_size=12)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, rows, key, label, parts):
    return spark.createDataFrame(rows, f"{key} BIGINT, {label} STRING").repartition(parts)


@SETTINGS
@given(a=rows_a, b=rows_b, parts=st.integers(min_value=1, max_value=4), anchor=st.sampled_from([None, 0, 1]))
def test_pair_counts_equal_brute_force(spark, a, b, parts, anchor):
    left = frame(spark, a, "CRASH_ID", "x", parts)
    right = frame(spark, b, "CRASH_ID", "y", parts)
    got = {(r.x, r.y): r.n for r in count_combinations_by([(left, ["x"]), (right, ["y"])], by=["x", "y"], anchor=anchor).collect()}
    want = Counter((xa, yb) for (ka, xa), (kb, yb) in product(a, b) if ka is not None and ka == kb)
    assert got == dict(want)


@SETTINGS
@given(a=rows_a, b=rows_b, c=rows_a)
def test_triple_counts_per_key(spark, a, b, c):
    sides = [(frame(spark, rows, "CRASH_ID", f"l{i}", 2), []) for i, rows in enumerate([a, b, c])]
    got = {r.CRASH_ID: r.n for r in combination_counts(sides, name="n").collect()}
    want = Counter(
        ka for (ka, _), (kb, _), (kc, _) in product(a, b, c) if ka is not None and ka == kb == kc
    )
    assert got == dict(want)


@SETTINGS
@given(a=rows_a, parts=st.integers(min_value=1, max_value=4))
def test_rankings_follow_the_tie_rule(spark, a, parts):
    df = frame(spark, a, "n", "key", parts).where("n IS NOT NULL")
    rows = [(n, key) for n, key in a if n is not None]
    expected = sorted(rows, key=lambda r: (-r[0], r[1] is None, r[1] or ""))
    assert [(r.n, r.key) for r in top_k(df, "n", "key", 3).collect()] == expected[:3]
    assert [(r.n, r.key) for r in top_k(df, "n", "key", 3, offset=2).collect()] == expected[2:5]
    positioned = sorted((r.pos, r.n, r.key) for r in with_position(df, "n", "key").collect())
    assert [(n, key) for _, n, key in positioned] == expected
    assert [p for p, _, _ in positioned] == list(range(1, len(expected) + 1))


@SETTINGS
@given(a=st.lists(st.tuples(st.sampled_from(["g1", "g2", None]), labels, st.integers(1, 3)), max_size=12))
def test_top_per_group_one_winner(spark, a):
    df = spark.createDataFrame(a, "g STRING, key STRING, n BIGINT")
    got = {r.g: (r.key, r.n) for r in top_per_group(df, "g", "n", "key").collect()}
    want = {}
    for g in {g for g, _, _ in a}:
        rows = sorted(((k, n) for gg, k, n in a if gg == g), key=lambda r: (-r[1], r[0] is None, r[0] or ""))
        want[g] = rows[0]
    assert got == want


@SETTINGS
@given(
    a=st.lists(
        st.tuples(st.integers(1, 3), st.integers(1, 2), st.one_of(st.none(), st.integers(0, 3)), labels), max_size=14
    ),
    parts=st.integers(min_value=1, max_value=4),
)
def test_latest_per_key_ignores_arrival_order(spark, a, parts):
    df = spark.createDataFrame(a, "CRASH_ID BIGINT, UNIT_NBR INT, LOAD_TS INT, MAKE STRING")
    one = sorted(tuple(r) for r in latest_per_key(df, ["CRASH_ID", "UNIT_NBR"], "LOAD_TS").collect())
    two = sorted(tuple(r) for r in latest_per_key(df.repartition(parts).orderBy("MAKE"), ["CRASH_ID", "UNIT_NBR"], "LOAD_TS").collect())
    assert one == two
    for crash, unit, ts, _ in one:
        seen = [r[2] for r in a if r[0] == crash and r[1] == unit and r[2] is not None]
        assert ts == (max(seen) if seen else None)


def python_text_to_int(text):
    if text is None:
        return None
    stripped = text.strip(" ")
    body = stripped[1:] if stripped[:1] in ("+", "-") else stripped
    if not body or not all("0" <= ch <= "9" for ch in body):
        return None
    value = int(stripped)
    return value if -(2**31) <= value < 2**31 else None


@SETTINGS
@given(texts=st.lists(st.one_of(st.none(), st.text(alphabet="0123456789+- .aZ\t", max_size=12)), max_size=20))
def test_text_to_int_matches_a_plain_parser(spark, texts):
    from crashlens.functions.labels import text_to_int

    df = spark.createDataFrame([(t,) for t in texts], "z STRING")
    got = [r.v for r in df.select(text_to_int("z").alias("v")).collect()]
    assert got == [python_text_to_int(t) for t in texts]


def test_stored_sketches_merge_to_the_direct_estimate(spark, small_dir):
    from pyspark.sql import functions as F

    from crashlens.operators.sketches import approx_distinct_by, distinct_sketches_by, merge_sketches_by
    from crashlens.sources.tables import read_one

    units = read_one(spark, small_dir, "units")
    halves = [units.where(F.col("LOAD_TS") < F.lit("2024-01-01").cast("timestamp")), units.where(F.col("LOAD_TS") >= F.lit("2024-01-01").cast("timestamp"))]
    stored = distinct_sketches_by(halves[0], "VEH_MAKE_ID", "CRASH_ID").unionByName(distinct_sketches_by(halves[1], "VEH_MAKE_ID", "CRASH_ID"))
    merged = {r.VEH_MAKE_ID: r.estimate for r in merge_sketches_by(stored, "VEH_MAKE_ID").collect()}
    direct = {r.VEH_MAKE_ID: r.estimate for r in approx_distinct_by(units, "VEH_MAKE_ID", "CRASH_ID").collect()}
    assert merged == direct


vehicle_rows = st.lists(st.tuples(st.integers(1, 3), st.integers(1, 3)), max_size=10)


@SETTINGS
@given(a=vehicle_rows, b=vehicle_rows, c=vehicle_rows)
def test_keys_present_in_every_side(spark, a, b, c):
    from crashlens.plans.strict import vehicles_in_all

    sides = [spark.createDataFrame(rows, "CRASH_ID BIGINT, UNIT_NBR INT") for rows in (a, b, c)]
    got = sorted(tuple(r) for r in vehicles_in_all(sides, ["CRASH_ID", "UNIT_NBR"]).collect())
    assert got == sorted(set(a) & set(b) & set(c))
