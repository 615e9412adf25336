"""Small input tables covering the edge cases that the schemas allow.

All values are synthetic, including the deliberately corrupted text.
"""

import random
from datetime import datetime, time, timedelta

from tests.support import make_calendar_rows, day, weekdays

HEADER = '"","WORKDAY","MONTHWEEK","WEEKDAY","MONTHDAY","MONTH","YEAR","A","B","C","D","ACTUAL","FORECAST"'
EDGE_CASE_STRINGS = [
    "",
    " ",
    "TOTE ",
    "kühl",
    'a,"b"',
    "two\nlines",
    "cr\r\nlf",
    "a\\b",
    "\\N",
    "null",
    "#x",
    "x" * 600,
]
VALID_DATE_STRINGS = [
    "2019-01-21",
    "2019-01-22",
    "2018-12-31",
    "2099-12-31",
    "0001-01-01",
    "2020-02-29",
]
INVALID_DATE_STRINGS = [
    None,
    "NA",
    "",
    "2018-11-31",
    "2019-1-7",
    "0000-01-01",
    "2019-01-21 ",
    "2019-01-21\n",
    "17918",
]
VALID_NUMBER_STRINGS = ["12", "-3.5", "1.2e+04", "7E2", "0", "NA", None]
INVALID_NUMBER_STRINGS = [
    "",
    "NaN",
    "Inf",
    "1e999",
    "12,480.5",
    "7300d",
    " 9150",
    "+4",
    ".5",
    "5.",
    "12\n",
    "na",
    "٣",
]
_OFF_CALENDAR_DATES = [day("1970-01-01"), day("2099-12-31"), day("2019-01-13")]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    winter_days = weekdays("2018-12-17", "2019-01-25")
    autumn_days = weekdays("2019-09-26", "2019-10-08")
    tier_days = [
        *weekdays("2016-12-29", "2017-01-06"),
        *weekdays("2019-05-24", "2019-06-04"),
        *autumn_days,
    ]
    item_days = [
        *weekdays("2016-10-28", "2016-11-08"),
        *weekdays("2017-12-20", "2018-01-03"),
    ]
    equipment = ["TOTE"] * 40 + ["tote", "Cage", "CAGE"] * 4 + EDGE_CASE_STRINGS
    tiers = [
        "FLOW",
        "flow",
        "BIN",
        "Pall",
        "BULK",
        "ALL",
        "KÜHL",
    ] * 4 + EDGE_CASE_STRINGS
    hours = [6, 10, 16] * 8 + [-1, 0, 5, 17, 23, 24, 99]
    counts = [*range(90, 110), 0, -40, 5000]

    def generate_rows(num_rows, *column_choices, null_rate=0.04):
        rows = [
            tuple(
                None if rng.random() < null_rate else rng.choice(choices)
                for choices in column_choices
            )
            for _ in range(num_rows)
        ]
        return rows + rows[: num_rows // 10]

    def with_loaded_at(row, date_index):
        end_of_day = datetime.combine(
            row[date_index] or winter_days[0], time(23, 59, 59, 999999)
        )
        return (
            *row,
            end_of_day
            + timedelta(days=random.Random(repr(row)).choice([0, 0, 2, 3, 30])),
        )

    daily_rows = [
        (w, d, rng.choice([*counts, None]))
        for w in (1, 2)
        for d in winter_days + _OFF_CALENDAR_DATES
        if rng.random() < 0.8
    ]
    daily_rows += [
        (3, winter_days[3], 7),
        (4, winter_days[-1], 9),
        (5, winter_days[2], None),
        *((6, d, 0) for d in winter_days),
    ]
    forecasts = [*map(float, counts), 99.25, None, float("nan"), float("inf")]
    member_rows = generate_rows(
        500,
        [1, 2],
        autumn_days + _OFF_CALENDAR_DATES,
        [1, 2, 3],
        tiers[:7],
        forecasts,
        null_rate=0,
    )
    member_rows += [
        (3, autumn_days[5], member_id, "ALL", 100.0) for member_id in (1, 2, 3)
    ] + [(3, autumn_days[6], 1, "BIN", 5.0)]
    update_rows = generate_rows(
        300,
        [1, 2, 9, None],
        VALID_DATE_STRINGS * 3 + INVALID_DATE_STRINGS,
        VALID_NUMBER_STRINGS * 3 + INVALID_NUMBER_STRINGS,
        null_rate=0,
    )
    arrival_times = [
        datetime(2019, 1, 20, 23, 59),
        datetime(2019, 1, 21),
        datetime(2019, 1, 27, 23),
        datetime(2019, 1, 28),
    ]
    return {
        "work_calendar": _make_calendar(),
        "daily_lines": [with_loaded_at(row, 1) for row in daily_rows],
        "hourly_lines": [
            with_loaded_at(row, 2)
            for row in generate_rows(
                700,
                [1, 1, 2],
                equipment,
                winter_days + _OFF_CALENDAR_DATES,
                hours,
                counts,
            )
        ],
        "tier_lines": [
            with_loaded_at(row, 2)
            for row in [
                *generate_rows(
                    500, [1, 1, 2], tiers, tier_days + _OFF_CALENDAR_DATES, counts
                ),
                (3, "BULK", autumn_days[5], 100),
            ]
        ],
        "item_lines": [
            with_loaded_at(row, 1)
            for row in generate_rows(
                120,
                [7] * 9 + [8, 9, 10],
                item_days + _OFF_CALENDAR_DATES,
                [1, 2],
                [1, 2, 3],
            )
        ],
        "excluded_days": [
            (autumn_days[4], "stock count"),
            (autumn_days[4], None),
            (None, ""),
            (day("2019-01-13"), "closed"),
        ],
        "excluded_series_days": generate_rows(
            20, [1, 2], winter_days, ["strike"], null_rate=0.15
        ),
        "excluded_slots": generate_rows(
            60, [1, 2], equipment, winter_days, hours, null_rate=0.08
        ),
        "tier_members": [
            (row_id, *with_loaded_at(row, 1)) for row_id, row in enumerate(member_rows)
        ],
        "stored_forecasts": [
            (w, d, rng.choice(forecasts))
            for w in (1, 2, 6)
            for d in winter_days + _OFF_CALENDAR_DATES
        ],
        "forecast_updates": [
            (write_id, *row, rng.choice(arrival_times))
            for write_id, row in enumerate(update_rows)
        ],
        "report_files": _make_reports(),
    }


def _make_calendar() -> list[tuple]:
    closed_days = {day("2018-12-25"), day("2019-01-01"), day("2019-01-21")}
    flags = {
        day("2018-12-24"): (0, 0, 1, 0),
        day("2018-12-26"): (None, 0, 0, 1),
        day("2018-12-31"): (1, 1, 0, 0),
        day("2019-01-03"): (0, None, 0, 0),
        day("2019-01-08"): (1, -1, 0, 0),
        day("2019-01-22"): (0, 1, None, 0),
        day("2019-10-07"): (2, 0, 0, 0),
    }
    rows = make_calendar_rows(
        [
            work_date
            for work_date in weekdays("2016-10-24", "2019-11-05")
            if work_date not in closed_days
        ],
        flags,
    )
    return [(row[0], None, None, *row[3:]) if row[0].day == 10 else row for row in rows]


def _make_reports() -> list[tuple]:
    valid_lines = [
        '"1",1,1,2,1,7,2015,0,0,0,0,100,90.5',
        '"2",2,1,3,2,7,2015,0,0,0,0,0,1e+04',
        '"-3",3,1,4,3,7,2015,0,0,0,0,-5,7',
    ]
    malformed_lines = [
        '"4",1,1,2,1,7,2015,0,0,0,0,NA,90.5',
        '"5",1,1,2,1,7,2015,0,',
        "6,1,1,2,1,7,2015,0,0,0,0,100,90.5",
        '"7",1,1,2,1,7,2015,0,0,0,0,2147483648,90.5',
        '"8",1,1,2,1,7,2015,0,0,0,0,100,1e999',
        '"9",1,1,2,1,7,2015,0,0,0,0,100, 90.5',
        '"10",1,1,2,1,7,2015,0,0,0,0,100,90.5,1',
        f"{valid_lines[0]}\r{valid_lines[0]}",
    ]
    valid_csv = "\n".join([HEADER, *valid_lines, ""])
    return [
        (
            "holdout_01_2018-11-05.csv",
            "\r\n".join(
                [HEADER, *valid_lines, *malformed_lines, "", HEADER, valid_lines[0]]
            ),
        ),
        ("holdout_001_2018-11-05.csv", valid_csv),
        ("holdout_01_2018-11-12.csv", valid_lines[1]),
        ("holdout_01_2018-11-19.csv", valid_csv),
        ("holdout_02_2018-11-05.csv", ""),
        ("holdout_02_2018-11-12.csv", HEADER),
        ("holdout_02_2018-11-31.csv", valid_csv),
        ("holdout_02_2018-11-19 - Copy.csv", valid_csv),
        ("holdout_02_2018-11-26.csv\n", valid_csv),
        ("../holdout_02_2018-11-26.csv", valid_csv),
        ("holdout_0" + "9" * 19 + "_2018-11-05.csv", valid_csv),
    ]
