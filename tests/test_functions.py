"""The column helpers: exact rounding, strict dates and text keys."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from shoplens.functions import fold_key, iso_date, loose_name_key, month_index, month_label, rounded_ratio, strip_whitespace


def _expected(n: int, d: int, places: int, factor: int, scale: int):
    if d == 0:
        return None
    unit = Decimal(10) ** -scale
    value = Decimal(n) * unit * factor / (Decimal(d) * unit)
    return float(value.quantize(Decimal(10) ** -places, rounding=ROUND_HALF_UP))


def test_rounded_ratio_matches_decimal_half_up(spark):
    rng = random.Random(11)
    rows = []
    for _ in range(3000):
        d = rng.choice([0, rng.randint(-10**7, 10**7), rng.randint(1, 300), 8, 16, 40])
        n = rng.randint(-10**9, 10**9) if rng.random() < 0.5 else rng.randint(-50, 50)
        rows.append((n, d))
    # Exact ties at the rounding digit.
    rows += [(1, 16), (-1, 16), (5, 1000), (-5, 1000), (1, 8), (3, 8), (-3, 8), (1, 40), (7, 200)]
    df = spark.createDataFrame(rows, "n bigint, d bigint")
    cases = [(2, 100, 0), (1, 100, 0), (6, 1, 2), (2, 100, 2), (1, 1, 0)]
    cols = [
        rounded_ratio(F.col("n"), F.col("d"), p, factor=f, scale=s).alias(f"r{i}")
        for i, (p, f, s) in enumerate(cases)
    ]
    money = [F.col("n").cast("decimal(20,0)") / 100, F.col("d").cast("decimal(20,0)") / 100]
    for r in df.select("n", "d", *cols).collect():
        for i, (p, f, s) in enumerate(cases):
            n, d = r["n"], r["d"]
            assert r[f"r{i}"] == _expected(n, d, p, f, 0), (n, d, p, f)
    got = df.select("n", "d", rounded_ratio(money[0], money[1], 2, factor=100).alias("pct")).collect()
    for r in got:
        assert r["pct"] == _expected(r["n"], r["d"], 2, 100, 2)


def test_iso_date_is_strict(spark):
    texts = ["2023-01-05", "2023-1-5", "2024-02-29", "2023-02-29", "2023-02-30", "2023/01/05", "05.01.2023",
             "", " 2023-01-05", "2023-01-05 ", "+2023-01-05", "20230-01-05", "2023-13-01", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: r["d"] for r in df.select("t", iso_date("t").alias("d")).collect()}
    assert got == {
        "2023-01-05": dt.date(2023, 1, 5),
        "2023-1-5": None,
        "2024-02-29": dt.date(2024, 2, 29),
        "2023-02-29": None,
        "2023-02-30": None,
        "2023/01/05": None,
        "05.01.2023": None,
        "": None,
        " 2023-01-05": None,
        "2023-01-05 ": None,
        "+2023-01-05": None,
        "20230-01-05": None,
        "2023-13-01": None,
        None: None,
    }
    row = spark.createDataFrame([(dt.date(2024, 3, 9),)], "d date").select(
        month_label("d").alias("m"), month_index("d").alias("i")
    ).first()
    assert (row["m"], row["i"]) == ("2024-03", 2024 * 12 + 3)


def test_text_keys(spark):
    # Made-up names with tabs, non-breaking and other Unicode spaces.
    names = [" Ann  Lee ", "\tANN LEE", "ann\u00a0lee\u2003", "Zoë\t Öst", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    rows = df.select(
        "n", fold_key("n").alias("fold"), strip_whitespace("n").alias("strip"), loose_name_key("n").alias("loose")
    ).collect()
    got = {r["n"]: (r["fold"], r["strip"], r["loose"]) for r in rows}
    assert got[" Ann  Lee "] == ("ann  lee", "Ann  Lee", "ann lee")
    assert got["\tANN LEE"] == ("\tann lee", "ANN LEE", "ann lee")
    assert got["ann\u00a0lee\u2003"] == ("ann\u00a0lee\u2003", "ann\u00a0lee", "ann lee")
    assert got["Zoë\t Öst"] == ("zoë\t öst", "Zoë\t Öst", "zoë öst")
    assert got[None] == (None, None, None)


def test_large_run_conf_scales_with_input():
    from shoplens.session import large_run_conf

    small = large_run_conf(10 * 1024**3, executor_cores=4, executors=10)
    big = large_run_conf(100 * 1024**4)
    assert int(small["spark.sql.shuffle.partitions"]) == 80
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (2 * 1024**3)
    assert big["spark.sql.files.maxPartitionBytes"] == str(256 * 1024**2)
