"""metricwatch: product-metric monitoring and anomaly detection on Spark.

Raw feed and messenger event logs are rolled up into quarter-hour product
metrics (active users, views, likes, CTR, senders, messages).  Each metric gets
an expected band, either from its own recent values (rolling detector) or from
the same time of day on the previous nine days (seasonal detector).  Verdicts,
alert records and chart-ready series are written as tables.  Every step is a
DataFrame or Structured Streaming plan; nothing is pulled to the driver except
the fixed-size detector settings.
"""

__version__ = "0.1.0"
