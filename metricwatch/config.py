"""Constants shared by all jobs and the detector settings model."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The natural "now" of the bundled event span: checks default to it.
DEFAULT_AS_OF = dt.datetime(2025, 3, 16, 18, 7, 0)

# Bucket width of every product metric, in seconds (15 minutes).
BUCKET_SECONDS = 900

# Look-back spans of the two detectors, in seconds.
ROLLING_SPAN_SECONDS = 85_000          # today's scan of the rolling check
DAY_SECONDS = 86_400
SEASONAL_SPAN_SECONDS = 10 * DAY_SECONDS  # one current day plus nine history days

# Product metrics in display order: four from the feed log, two from the messenger log.
FEED_METRICS = ("feed_users", "views", "likes", "ctr")
MESSAGE_METRICS = ("msg_users", "messages")
METRICS = FEED_METRICS + MESSAGE_METRICS

DETECTORS = ("rolling", "seasonal")


def _int(v):
    return None if v is None else int(v)


def _float(v):
    return None if v is None or v != v else float(v)


@dataclass(frozen=True)
class RollingSpec:
    metric: str
    label: str
    window_rows: int | None
    k: float | None
    destination: str
    chart_url: str
    dashboard_url: str


@dataclass(frozen=True)
class SeasonalSpec:
    metric: str
    label: str
    k: float | None
    smooth_slots: int | None
    pre_offset: float | None
    post_offset: float | None
    destination: str
    chart_url: str
    dashboard_url: str


@dataclass(frozen=True)
class MonitorSettings:
    rolling: dict[str, RollingSpec]
    seasonal: dict[str, SeasonalSpec]

    @staticmethod
    def from_table(settings: DataFrame) -> "MonitorSettings":
        """Read the (small, fixed) settings table into frozen specs.

        Exact copies of a row collapse to one; unknown metrics or detectors are
        ignored here (``settings_problems`` reports them).  A missing number stays
        ``None``: a rolling band without a window is empty (NULL), a seasonal
        profile without its parameters has no bounds and scores nothing.
        """
        # One row for each known metric and detector, so the driver gets a dozen rows.
        known = F.col("metric").isin(*METRICS) & F.col("detector").isin(*DETECTORS)
        rows = settings.where(known).distinct().collect()
        rolling: dict[str, RollingSpec] = {}
        seasonal: dict[str, SeasonalSpec] = {}
        for r in rows:
            if r["detector"] == "rolling":
                rolling[r["metric"]] = RollingSpec(
                    r["metric"], r["label"], _int(r["window_rows"]), _float(r["k"]),
                    r["destination"], r["chart_url"], r["dashboard_url"])
            elif r["detector"] == "seasonal":
                seasonal[r["metric"]] = SeasonalSpec(
                    r["metric"], r["label"], _float(r["k"]), _int(r["smooth_slots"]),
                    _float(r["pre_offset"]), _float(r["post_offset"]),
                    r["destination"], r["chart_url"], r["dashboard_url"])
        return MonitorSettings(rolling, seasonal)

    def with_seasonal_k(self, k: float) -> "MonitorSettings":
        seasonal = {m: SeasonalSpec(s.metric, s.label, k, s.smooth_slots, s.pre_offset, s.post_offset,
                                    s.destination, s.chart_url, s.dashboard_url)
                    for m, s in self.seasonal.items()}
        return MonitorSettings(self.rolling, seasonal)

    def max_window_rows(self) -> int:
        return max([s.window_rows for s in self.rolling.values() if s.window_rows] or [1])

    def max_smooth_slots(self) -> int:
        return max([s.smooth_slots for s in self.seasonal.values() if s.smooth_slots] or [1])

    def without_offsets(self) -> "MonitorSettings":
        seasonal = {m: SeasonalSpec(s.metric, s.label, s.k, s.smooth_slots, 0.0, 0.0,
                                    s.destination, s.chart_url, s.dashboard_url)
                    for m, s in self.seasonal.items()}
        return MonitorSettings(self.rolling, seasonal)


def by_metric(values: dict[str, object], metric_col: str = "metric"):
    """A literal per-metric lookup as a Column (NULL for metrics not in ``values``)."""
    if not values:
        return F.lit(None)
    known = [v for v in values.values() if v is not None]
    if not known:
        return F.lit(None)
    kind = "string" if isinstance(known[0], str) else ("int" if isinstance(known[0], int) else "double")
    pairs = []
    for m, v in values.items():
        pairs += [F.lit(m), F.lit(v).cast(kind)]
    return F.create_map(*pairs)[F.col(metric_col)]
