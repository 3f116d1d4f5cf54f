"""Rendering alert fields as chat text (Markdown V2), entirely in Spark SQL functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from metricwatch.functions.timefns import col_of

# Characters that Markdown V2 chat messages reserve; each gets a backslash in front.
MARKDOWN_RESERVED = r"_*[]()~`>#+-=|{}.!\\"
_RESERVED_CLASS = r"([_*\[\]()~`>#+\-=|{}.!\\])"


def escape_markdown(c) -> Column:
    """Put a backslash before every reserved character (and before a backslash)."""
    return F.regexp_replace(col_of(c), _RESERVED_CLASS, r"\\$1")


def shortest_decimal(c, max_places: int = 20) -> Column:
    """The shortest plain decimal (no exponent, at least one digit after the point)
    that reads back as the same double, e.g. 20.97, 3.0, -0.5, 10000000.0."""
    v = col_of(c).cast("double")
    tries = []
    for places in range(1, max_places + 1):
        text = F.format_string(f"%.{places}f", v)
        tries.append(F.when(text.try_cast("double") == v, text))
    return F.coalesce(*tries, _without_exponent(v.cast("string")))


def _without_exponent(text: Column) -> Column:
    """A number's text such as 1.25E-7 written out as 0.000000125; other texts stay."""
    parts = [F.regexp_extract(text, r"^(-?)(\d)\.(\d+)E(-?\d+)$", i) for i in range(1, 5)]
    sign, lead, digits, power = parts[0], parts[1], F.regexp_replace(parts[2], "0+$", ""), parts[3].try_cast("int")
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -power - 1), lead, digits)
    rest = F.substring(digits, power + 1, F.length(digits))
    large = F.concat(sign, lead, F.rpad(F.substring(digits, F.lit(1), power), power, F.lit("0")), F.lit("."),
                     F.when(rest == "", "0").otherwise(rest))
    return F.when(power < 0, small).when(power >= 0, large).otherwise(text)


def ts_text(c) -> Column:
    """A timestamp as 'YYYY-MM-DD HH:MM:SS'."""
    return F.date_format(col_of(c), "yyyy-MM-dd HH:mm:ss")


def alert_message(detector, label, bucket, value, deviation, chart_url, dashboard_url,
                  mention: str | None = None) -> Column:
    """Chat text of one alert: heading, person mentioned, metric label, bucket, value, deviation and two links.

    Every field is escaped, so the text is valid Markdown V2 whatever it holds.
    """
    parts = [
        F.lit("*Metric alert* \\("), escape_markdown(detector), F.lit(" check\\)\n"),
        *([] if mention is None else [escape_markdown(F.lit(mention)), F.lit("\n")]),
        F.lit("Metric: "), escape_markdown(label), F.lit("\n"),
        F.lit("Bucket: "), escape_markdown(ts_text(bucket)), F.lit("\n"),
        F.lit("Value: "), escape_markdown(shortest_decimal(value)), F.lit("\n"),
        F.lit("Deviation from the band centre: "), escape_markdown(col_of(deviation).cast("string")),
        F.lit("%\n"),
        F.lit("Chart: "), escape_markdown(chart_url), F.lit("\n"),
        F.lit("Dashboard: "), escape_markdown(dashboard_url),
    ]
    return F.concat(*[F.coalesce(p, F.lit("")) for p in parts])
