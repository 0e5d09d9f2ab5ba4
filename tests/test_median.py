"""Compare the distributed median with statistics.median on histogram edge cases."""

import math
import random
import statistics

import pytest

from tests.builders import table
from tests.compare import collect_rows
from tillroll import frames, median_order_value

rng = random.Random(3)

SAMPLES = {
    "one value": [4.2],
    "two values": [1.0, 2.0],
    "middle values far apart": [-1e12, -1e12, 3e15, 3e15],
    "one value is most of the rows": [9.99] * 700
    + [rng.uniform(0, 20) for _ in range(300)],
    "cents": [round(rng.lognormvariate(6, 1), 2) for _ in range(2000)],
    "one bucket": [1e6 + rng.random() for _ in range(3001)],
    "neighbouring doubles": [500 + n * math.ulp(500) for n in range(1001)]
    + [500.01, 499.99],
    "around zero": [rng.gauss(0, 1e-7) for _ in range(500)] + [0.0, -0.0],
    "negative": [-5000 - rng.random() / 10 for _ in range(400)],
    "infinite ends": [-math.inf, 1.0, 2.0, 1e300, math.inf],
    None: [7.0, 8.0, 9.0],
}


@pytest.mark.parametrize(
    "name", ["two values", "cents", "one bucket", "neighbouring doubles"]
)
def test_global_median(spark, name):
    rows = [(value,) for value in [*SAMPLES[name], None, math.nan]]
    df = table(spark, "revenue double", rows).repartition(3)
    expected = pytest.approx(statistics.median(SAMPLES[name]), rel=4e-16, abs=0)
    assert collect_rows(median_order_value(df)) == [(expected,)]


@pytest.mark.parametrize("broadcast_rows", [frames.BROADCAST_ROWS, 0])
def test_grouped_median(spark, monkeypatch, set_conf, broadcast_rows):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = [(name, value) for name, values in SAMPLES.items() for value in values]
    df = table(spark, "sample string, revenue double", [*rows, ("no revenue", None)])
    expected = {name: statistics.median(values) for name, values in SAMPLES.items()}
    medians = dict(collect_rows(median_order_value(df, by=["sample"])))
    assert medians.pop("no revenue") is None
    assert medians == pytest.approx(expected, rel=4e-16, abs=0)


def test_median_of_all_null_column_is_null(spark):
    assert collect_rows(
        median_order_value(table(spark, "revenue double", [(None,)]))
    ) == [(None,)]
