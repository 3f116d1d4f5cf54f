"""Properties of the rolling detector on generated series."""

import datetime as dt

from hypothesis import HealthCheck, given, settings as hsettings, strategies as st
from pyspark.sql import functions as F

from tables import dataset
from metricwatch.operators import rolling
from metricwatch.sources import tables as sources

START = dt.datetime(2025, 3, 1)
values = st.lists(st.one_of(st.none(), st.integers(0, 60).map(float)), min_size=2, max_size=30)


def _series(spark, keyed):
    rows = [(key, "views", START + dt.timedelta(minutes=15 * i), v)
            for key, vals in keyed.items() for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, "slice string, metric string, bucket timestamp_ntz, value double")


def _verdicts(df, settings):
    return {(r["slice"], r["bucket"]): (r["lower"], r["upper"], r["is_anomaly"])
            for r in rolling.rolling_verdicts(df, settings, keys=["slice"]).collect()}


@hsettings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(a=values, b=values)
def test_order_partitioning_and_other_series_do_not_matter(spark, a, b):
    settings = sources.load_settings(spark, dataset("sf0.001"))
    both = _series(spark, {"a": a, "b": b})
    shuffled = both.repartition(5).orderBy(F.rand(3))
    alone = _verdicts(_series(spark, {"a": a}), settings)
    together = _verdicts(both, settings)
    assert _verdicts(shuffled, settings) == together
    assert {k: v for k, v in together.items() if k[0] == "a"} == alone


@hsettings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(a=values)
def test_a_wider_band_never_adds_an_anomaly(spark, a):
    narrow = sources.load_settings(spark, dataset("sf0.001"))
    wide = narrow.__class__({m: s.__class__(s.metric, s.label, s.window_rows, (s.k or 0) + 1.0, s.destination,
                                            s.chart_url, s.dashboard_url) for m, s in narrow.rolling.items()},
                            narrow.seasonal)
    df = _series(spark, {"a": a})
    n, w = _verdicts(df, narrow), _verdicts(df, wide)
    assert all(not w[k][2] or n[k][2] for k in n if w[k][2] is not None)
