"""Generated calendar and time-of-day dimensions against hand-derived values."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta, timezone

from stellate.functions import calendar as cal
from stellate.functions.keys import date_key, time_key


def test_dim_date_counts_and_goldens(spark):
    rows = cal.dim_date(spark).collect()
    assert len(rows) == 3653
    assert [r.id for r in rows] == sorted(r.id for r in rows)
    assert list(rows[0].asDict()) == cal.DATE_COLUMNS
    assert sum(r.weekend == "Weekend" for r in rows) == 1044
    assert sum(r.yearcalendarweek[:4] != str(r.year) for r in rows) == 15
    assert sum(r.americanholiday == "Holiday" for r in rows) == 40
    assert sum(r.austrianholiday == "Holiday" for r in rows) == 80
    assert sum(r.canadianholiday == "Holiday" for r in rows) == 40
    assert Counter(r.period for r in rows) == {
        "Summer break": 620, "Christmas season": 410, "Winter break": 120, "Normal": 2503,
    }
    by_id = {r.id: r for r in rows}
    golden = [
        ("20000101", "Saturday", 1, "1999/52", "Winter break", (1, 1, 1), date(1999, 12, 27), date(2000, 1, 2), date(2000, 1, 31)),
        ("20000229", "Tuesday", 60, "2000/09", "Normal", (0, 0, 0), date(2000, 2, 28), date(2000, 3, 5), date(2000, 2, 29)),
        ("20040704", "Sunday", 186, "2004/27", "Summer break", (1, 0, 0), date(2004, 6, 28), date(2004, 7, 4), date(2004, 7, 31)),
        ("20050101", "Saturday", 1, "2004/53", "Winter break", (1, 1, 1), date(2004, 12, 27), date(2005, 1, 2), date(2005, 1, 31)),
        ("20071225", "Tuesday", 359, "2007/52", "Christmas season", (1, 1, 1), date(2007, 12, 24), date(2007, 12, 30), date(2007, 12, 31)),
        ("20081229", "Monday", 364, "2009/01", "Winter break", (0, 0, 0), date(2008, 12, 29), date(2009, 1, 4), date(2008, 12, 31)),
        ("20091231", "Thursday", 365, "2009/53", "Winter break", (0, 0, 0), date(2009, 12, 28), date(2010, 1, 3), date(2009, 12, 31)),
    ]
    for id_, wd, doy, ycw, period, hol, cws, cwe, me in golden:
        r = by_id[id_]
        assert (r.weekdayname, r.dayofyear, r.yearcalendarweek, r.period) == (wd, doy, ycw, period)
        assert tuple(int(x == "Holiday") for x in (r.americanholiday, r.austrianholiday, r.canadianholiday)) == hol
        assert (r.cwstart, r.cwend, r.monthend) == (cws, cwe, me)
    r = by_id["20000229"]
    assert (r.monthname, r.formatteddate, r.quartal, r.yearquartal, r.yearmonth) == (
        "February", "29. 02. 2000", "Q1", "2000/Q1", "2000/02",
    )


def test_dim_time_counts_and_goldens(spark):
    rows = cal.dim_time(spark).collect()
    assert len(rows) == 1440
    assert len({r.quarterhour for r in rows}) == 96
    assert Counter(r.daytimename for r in rows) == {"Morning": 150, "AM": 210, "PM": 360, "Evening": 270, "Night": 450}
    assert Counter(r.daynight for r in rows) == {"Day": 780, "Night": 660}
    by_id = {r.id: r for r in rows}
    for id_, hour, qh, minute, dtn, dn in [
        ("0000", 0, "00:00 – 00:14", 0, "Night", "Night"),
        ("0600", 6, "06:00 – 06:14", 360, "Morning", "Night"),
        ("0829", 8, "08:15 – 08:29", 509, "Morning", "Day"),
        ("0830", 8, "08:30 – 08:44", 510, "AM", "Day"),
        ("2000", 20, "20:00 – 20:14", 1200, "Evening", "Night"),
        ("2230", 22, "22:30 – 22:44", 1350, "Night", "Night"),
    ]:
        r = by_id[id_]
        assert (r.hour, r.quarterhour, r.minute, r.daytimename, r.daynight) == (hour, qh, minute, dtn, dn)


def test_dim_date_custom_range(spark):
    rows = cal.dim_date(spark, date(2004, 2, 27), date(2004, 3, 1)).collect()
    assert [r.id for r in rows] == ["20040227", "20040228", "20040229", "20040301"]


def test_the_last_microsecond_belongs_to_its_day(spark):
    days = [datetime(1969, 12, 31), datetime(1970, 1, 1), datetime(2400, 2, 29)]
    rows = [(d.replace(tzinfo=timezone.utc) + timedelta(days=1, microseconds=-1),) for d in days]
    found = spark.createDataFrame(rows, "t timestamp").select(date_key("t"), time_key("t")).collect()
    assert [tuple(r) for r in found] == [(19691231, 2359), (19700101, 2359), (24000229, 2359)]
