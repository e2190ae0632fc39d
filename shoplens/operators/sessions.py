"""Session lengths.

The recorded duration is missing for some sessions and impossible for others, so those are
counted apart and only plausible durations enter the mean and the median.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.exact import mean
from shoplens.functions.medians import median_of, with_positions

#: Seconds above which a duration is taken for a session that was never closed.
LONGEST = 20_000


def session_duration_summary(sessions: DataFrame, longest: int = LONGEST) -> DataFrame:
    """Sessions per channel and device: measured, missing, negative and extreme durations, mean and exact median.

    Sessions are folded to one row per channel, device and duration.  All durations that are
    not measured share one value per kind, so a group has at most ``longest`` + 4 rows.
    """
    duration = F.col("duration_sec")
    kind = F.when(duration.isNull(), "missing").when(duration < 0, "negative").when(duration > longest, "extreme").otherwise("measured")
    counts = sessions.groupBy("channel", "device_type", kind.alias("kind"), F.when(kind == "measured", duration).alias("seconds")).agg(F.count("*").alias("n"))
    placed = with_positions(counts, ["channel", "device_type", "kind"], "seconds", "n")
    of = lambda k: F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("n"))), F.lit(0))
    return placed.groupBy("channel", "device_type").agg(
        F.sum("n").alias("sessions"),
        of("measured").alias("measured"),
        of("missing").alias("missing_duration"),
        of("negative").alias("negative_duration"),
        of("extreme").alias("extreme_duration"),
        mean(F.sum(F.col("seconds") * F.col("n")), of("measured"), 1, total_scale=0).alias("avg_duration_sec"),
        F.when(of("measured") > 0, median_of("seconds", "n")).alias("median_duration_sec"),
    )


SESSION_DURATION_SUMMARY_SQL = """
SELECT channel, device_type, sessions, measured, missing_duration, negative_duration, extreme_duration,
       CAST((20 * seconds + measured) // (2 * nullif(measured, 0)) AS DOUBLE) / 10 AS avg_duration_sec, median_duration_sec
FROM (
  SELECT channel, device_type, count(*) AS sessions, count(*) FILTER (duration_sec BETWEEN 0 AND 20000) AS measured,
         count(*) FILTER (duration_sec IS NULL) AS missing_duration, count(*) FILTER (duration_sec < 0) AS negative_duration,
         count(*) FILTER (duration_sec > 20000) AS extreme_duration,
         sum(duration_sec) FILTER (duration_sec BETWEEN 0 AND 20000) AS seconds,
         quantile_cont(duration_sec, 0.5) FILTER (duration_sec BETWEEN 0 AND 20000) AS median_duration_sec
  FROM l_web_sessions GROUP BY channel, device_type
)
"""
