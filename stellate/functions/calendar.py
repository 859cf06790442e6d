"""Generated dimensions: the calendar (one row per day) and the time of day
(one row per minute).  Both are a ``spark.range`` and one ``select`` of
built-in date and string functions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_START = date(2000, 1, 1)
DEFAULT_END = date(2009, 12, 31)

# Fixed-date holidays as MMdd month-days, per country.
AMERICAN_HOLIDAYS = ["0101", "0704", "1225", "1226"]
AUSTRIAN_HOLIDAYS = ["0101", "0106", "0501", "0815", "1101", "1208", "1225", "1226"]
CANADIAN_HOLIDAYS = ["0101", "0701", "1225", "1226"]

# Season periods as inclusive MMdd ranges; the winter break wraps the year end.
SUMMER_BREAK = ("0701", "0831")
CHRISTMAS_SEASON = ("1115", "1225")
WINTER_BREAK_END_OF_YEAR = ("1226", "1231")
WINTER_BREAK_START_OF_YEAR = ("0101", "0106")

DATE_COLUMNS = [
    "id", "year", "month", "monthname", "day", "dayofyear", "weekdayname",
    "calendarweek", "formatteddate", "quartal", "yearquartal", "yearmonth",
    "yearcalendarweek", "weekend", "americanholiday", "austrianholiday",
    "canadianholiday", "period", "cwstart", "cwend", "monthstart", "monthend",
]
TIME_COLUMNS = ["id", "hour", "quarterhour", "minute", "daytimename", "daynight"]


def holiday_flag(md: Column, days: list[str]) -> Column:
    """``Holiday`` on the listed month-days, else ``No holiday``."""
    return F.when(md.isin(days), F.lit("Holiday")).otherwise(F.lit("No holiday"))


def season_period(md: Column) -> Column:
    """Season label of a ``MMdd`` month-day; first matching range wins."""
    return (
        F.when(md.between(*SUMMER_BREAK), "Summer break")
        .when(md.between(*CHRISTMAS_SEASON), "Christmas season")
        .when(md.between(*WINTER_BREAK_END_OF_YEAR) | md.between(*WINTER_BREAK_START_OF_YEAR), "Winter break")
        .otherwise("Normal")
    )


def iso_year_week(d: Column) -> Column:
    """ISO week-year and two-digit ISO week, e.g. 2005-01-01 is ``2004/53``."""
    return F.format_string("%04d/%02d", F.extract(F.lit("YEAROFWEEK"), d), F.weekofyear(d))


def date_attributes(d: Column) -> list[Column]:
    """All calendar columns of a date, in dimension order."""
    md = F.date_format(d, "MMdd")
    wd = F.weekday(d)  # Monday is 0
    return [
        F.date_format(d, "yyyyMMdd").alias("id"),
        F.year(d).cast("int").alias("year"),
        F.month(d).cast("int").alias("month"),
        F.date_format(d, "MMMM").alias("monthname"),
        F.dayofmonth(d).cast("int").alias("day"),
        F.dayofyear(d).cast("int").alias("dayofyear"),
        F.date_format(d, "EEEE").alias("weekdayname"),
        F.weekofyear(d).cast("int").alias("calendarweek"),
        F.date_format(d, "dd. MM. yyyy").alias("formatteddate"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quartal"),
        F.concat(F.year(d).cast("string"), F.lit("/Q"), F.quarter(d).cast("string")).alias("yearquartal"),
        F.date_format(d, "yyyy/MM").alias("yearmonth"),
        iso_year_week(d).alias("yearcalendarweek"),
        F.when(wd >= 5, "Weekend").otherwise("Weekday").alias("weekend"),
        holiday_flag(md, AMERICAN_HOLIDAYS).alias("americanholiday"),
        holiday_flag(md, AUSTRIAN_HOLIDAYS).alias("austrianholiday"),
        holiday_flag(md, CANADIAN_HOLIDAYS).alias("canadianholiday"),
        season_period(md).alias("period"),
        F.date_sub(d, wd).alias("cwstart"),
        F.date_add(d, F.lit(6) - wd).alias("cwend"),
        F.trunc(d, "month").alias("monthstart"),
        F.last_day(d).alias("monthend"),
    ]


def dim_date(spark: SparkSession, start: date = DEFAULT_START, end: date = DEFAULT_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included, ordered by id."""
    days = (end - start).days
    if days < 0:
        return spark.range(0).select(*date_attributes(F.lit(start))).limit(0)
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(0, days + 1).select(*date_attributes(d)).orderBy("id")


def _hhmm(m: Column) -> Column:
    return F.format_string("%02d:%02d", F.floor(m / 60).cast("int"), F.pmod(m, F.lit(60)).cast("int"))


def daytime_name(m: Column) -> Column:
    """Day part of a minute of the day; ranges include both ends."""
    return (
        F.when(m.between(360, 509), "Morning")
        .when(m.between(510, 719), "AM")
        .when(m.between(720, 1079), "PM")
        .when(m.between(1080, 1349), "Evening")
        .otherwise("Night")
    )


def time_attributes(m: Column) -> list[Column]:
    """All time-of-day columns of a minute of the day, in dimension order."""
    b = m - F.pmod(m, F.lit(15))
    return [
        F.format_string("%02d%02d", F.floor(m / 60).cast("int"), F.pmod(m, F.lit(60)).cast("int")).alias("id"),
        F.floor(m / 60).cast("int").alias("hour"),
        F.concat(_hhmm(b), F.lit(" – "), _hhmm(b + 14)).alias("quarterhour"),
        m.cast("int").alias("minute"),
        daytime_name(m).alias("daytimename"),
        F.when(m.between(420, 1199), "Day").otherwise("Night").alias("daynight"),
    ]


def dim_time(spark: SparkSession) -> DataFrame:
    """One row per minute of the day (1,440 rows), ordered by id."""
    return spark.range(0, 1440).select(*time_attributes(F.col("id"))).orderBy("id")
