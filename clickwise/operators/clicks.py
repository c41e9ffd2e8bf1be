"""The click log: union of both halves, parsing, validity and week assignment.

Parsing is a narrow projection (no shuffle).  Every later feature reads the
parsed columns, so a job parses once and writes the result as a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.functions.parsing import epoch_seconds, path_category, path_level, wall_clock
from clickwise.sources.tables import SRC_FILE, SRC_ROW, USER, with_row_identity

# Validity reasons, in the order they are checked.
REASONS = ("null_path", "bad_path", "null_time", "bad_time")

# The four weeks of the month as open day-of-month windows: (week, after, before).
WEEKS = ((1, 3, 11), (2, 10, 18), (3, 17, 25), (4, 24, 32))

# The week after the month, as an open interval of epoch seconds:
# 2018-04-01 00:00 and 2018-04-08 00:00 at UTC+8.
HORIZON = (1522512000, 1523116800)

DEFAULT_ZONE = "+08:00"

PARSED_COLUMNS = (
    "source", "usrid", "evt_lbl", "occ_tim", "tch_typ", "is_valid", "reason",
    "category", "level2", "level3", "event_time", "epoch", "hour", "day",
)


def union_logs(train: DataFrame, test: DataFrame) -> DataFrame:
    """Both halves of the click log by column name, tagged with their source."""
    return train.withColumn("source", F.lit("train")).unionByName(
        test.withColumn("source", F.lit("test")), allowMissingColumns=True
    )


def parse_log(log: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Parse every row; invalid rows keep their raw fields and a reason.

    Valid rows get category (integer level 1), level2 and level3 (verbatim),
    event_time (wall clock), epoch (seconds since 1970 UTC reading the wall
    clock in ``zone``), hour and day of month.  Derived columns are NULL on
    invalid rows.  ``tch_typ`` is not checked.
    """
    log = with_row_identity(log)
    if "source" not in log.columns:
        log = log.withColumn("source", F.lit(None).cast("string"))
    staged = log.select(
        "source", USER, "evt_lbl", "occ_tim", "tch_typ", SRC_FILE, SRC_ROW,
        path_category("evt_lbl").alias("_cat"),
        wall_clock("occ_tim").alias("_ts"),
    )
    reason = (
        F.when(F.col("evt_lbl").isNull(), "null_path")
        .when(F.col("_cat").isNull(), "bad_path")
        .when(F.col("occ_tim").isNull(), "null_time")
        .when(F.col("_ts").isNull(), "bad_time")
    )
    staged = staged.withColumn("reason", reason).withColumn("is_valid", F.col("reason").isNull())
    ok = F.col("is_valid")
    return staged.select(
        "source", USER, "evt_lbl", "occ_tim", "tch_typ", "is_valid", "reason",
        F.when(ok, F.col("_cat")).alias("category"),
        F.when(ok, path_level("evt_lbl", 2)).alias("level2"),
        F.when(ok, path_level("evt_lbl", 3)).alias("level3"),
        F.when(ok, F.col("_ts")).alias("event_time"),
        F.when(ok, epoch_seconds("_ts", zone)).alias("epoch"),
        F.when(ok, F.hour("_ts")).alias("hour"),
        F.when(ok, F.dayofmonth("_ts")).alias("day"),
        SRC_FILE, SRC_ROW,
    )


def valid_clicks(parsed: DataFrame) -> DataFrame:
    """Only the valid rows of a parsed log."""
    return parsed.filter(F.col("is_valid"))


def week_of(day: Column | str, weeks=WEEKS) -> Column:
    """Week number of a day of month, or NULL outside every week (days 1-3)."""
    d = F.col(day) if isinstance(day, str) else day
    # A lookup names the day once; comparisons would copy its whole expression into each.
    by_day = [next((week for week, after, before in weeks if after < n < before), None) for n in range(32)]
    return F.get(F.array(*[F.lit(week).cast("int") for week in by_day]), d)


def week_window_events(parsed: DataFrame, weeks=WEEKS) -> DataFrame:
    """Valid clicks that fall in a week, with the week number."""
    return (
        valid_clicks(parsed)
        .select(USER, "epoch", "day", "category", week_of("day", weeks).alias("week"))
        .filter(F.col("week").isNotNull())
    )
