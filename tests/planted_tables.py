"""Synthetic input tables with a known signal, used to verify that the models learn it."""

import random
from datetime import date

from tests.support import LOADED_AT, make_calendar_rows, weekdays

WEEKDAY_FACTORS = (1.05, 1.16, 1.07, 0.91, 0.81)
PEAK_HOUR = 10
TUESDAY_ITEM, DAILY_ITEM, ONE_OFF_ITEM = 1, 2, 3
NEW_WAREHOUSE = 9


def make_synthetic_tables() -> dict[str, list[tuple]]:
    rng = random.Random(3)
    calendar = make_calendar_rows(weekdays("2016-01-01", "2019-12-31"))
    workday_of_month = {row[0]: row[1] for row in calendar}

    def sample_volume(baseline: float, work_date: date) -> int:
        month_start_factor = 1.15 if workday_of_month[work_date] <= 3 else 1
        return round(
            baseline
            * WEEKDAY_FACTORS[work_date.weekday()]
            * month_start_factor
            * rng.gauss(1, 0.04)
        )

    days = weekdays("2016-01-01", "2019-01-31")
    item_days = weekdays("2016-11-01", "2018-04-20")
    demand = [
        (TUESDAY_ITEM, work_date)
        for work_date in item_days
        if rng.random() < (0.9 if work_date.weekday() == 1 else 0.1)
    ]
    demand += [
        *((DAILY_ITEM, work_date) for work_date in item_days),
        (ONE_OFF_ITEM, item_days[40]),
    ]
    return {
        "work_calendar": calendar,
        "daily_lines": [
            *(
                (
                    warehouse_id,
                    work_date,
                    sample_volume(20_000 + 8_000 * warehouse_id, work_date),
                    LOADED_AT,
                )
                for warehouse_id in (1, 2, 3)
                for work_date in days
            ),
            (NEW_WAREHOUSE, date(2019, 1, 16), 500, LOADED_AT),
        ],
        "hourly_lines": [
            (
                warehouse_id,
                equipment,
                work_date,
                hour,
                sample_volume(
                    warehouse_id * 1000 / (2 + abs(hour - PEAK_HOUR)), work_date
                ),
                LOADED_AT,
            )
            for warehouse_id, equipment in ((1, "TOTE"), (1, "CAGE"), (4, "TOTE"))
            for work_date in days[-70:]
            for hour in range(6, 17)
        ],
        "tier_lines": [
            (1, tier, work_date, sample_volume(baseline, work_date), LOADED_AT)
            for tier, baseline in (("FLOW", 9000), ("BIN", 4000), ("BULK", 500))
            for work_date in weekdays("2018-09-01", "2019-10-31")
        ],
        "item_lines": [
            (item_id, work_date, 1, order_id, LOADED_AT)
            for order_id, (item_id, work_date) in enumerate(demand)
        ],
        "stored_forecasts": [
            (1, date(2018, 6, 1), 1.0),
            (1, date(2019, 1, 18), 2.0),
            (77, date(2019, 1, 18), None),
        ],
    }
