"""Default dates and model settings. Every job takes its dates and settings as arguments.

The dates match the sample tables; ``plans.schedule`` derives its own from a run date.
A model's seed also controls its holdout split. In an ensemble, the member number seeds the split instead.
"""

from datetime import date, time

from pickcast.dates import DateRange, DefaultRunDate
from pickcast.models.pooled import PooledBoostingSettings
from pickcast.models.settings import BoostingSettings
from pickcast.models.tuning import parameter_grid

RUN_DATE = DefaultRunDate(2019, 1, 18)
MISSED_RUNS = (date(2019, 1, 16), date(2019, 1, 17), date(2019, 1, 18))
BACKTEST_RUNS = (
    date(2018, 10, 1),
    date(2018, 11, 1),
    date(2018, 12, 3),
    date(2019, 1, 7),
)
REST_OF_YEAR = DateRange(date(2019, 1, 18), date(2019, 12, 31))
INSPECTED_DAYS = DateRange(date(2018, 5, 1), date(2019, 1, 17))
NIGHTLY_RUN = time(3)
FIRST_LOAD_END = date(2019, 1, 11)
WRITE_BATCH_ENDS = (date(2019, 1, 21), date(2019, 1, 28))

TIER_HISTORY = DateRange(date(2017, 1, 1), date(2019, 5, 31))
TIER_HORIZON = DateRange(date(2019, 6, 1), date(2019, 6, 30))
BAND_HISTORY = DateRange(date(2017, 1, 1), date(2019, 9, 30))
BAND_HORIZON = DateRange(date(2019, 10, 1), date(2019, 10, 31))
MEMBER_REPORT_DATE = date(2019, 11, 1)

ITEM_HISTORY = DateRange(date(2016, 11, 1), date(2017, 12, 31))
ITEM_HORIZON = DateRange(date(2018, 1, 1), date(2018, 4, 20))

MEMBERS = tuple(range(1, 13))

DAILY_MODEL = BoostingSettings(learning_rate=0.1, max_depth=5, seed=22)
EQUIPMENT_MODEL = BoostingSettings(learning_rate=0.1, max_depth=7, seed=221)
HOURLY_MODEL = BoostingSettings(learning_rate=0.1, max_depth=7, seed=222)
TIER_MODEL = BoostingSettings(learning_rate=0.1, max_depth=8, max_rounds=1000)
ITEM_MODEL = BoostingSettings(
    learning_rate=0.001, max_depth=5, loss="logistic", seed=22
)
TRACED_MODEL = BoostingSettings(
    learning_rate=0.1, max_depth=5, max_rounds=50, patience=None, start=0.5
)
TUNED_MODEL = BoostingSettings(max_rounds=1000, patience=None)
TUNED_TIER_MODEL = BoostingSettings(
    max_rounds=1000, patience=None, min_gain=0.0, min_child_weight=1.0
)
TUNING_GRID = parameter_grid(
    learning_rate=(0.01, 0.05, 0.1), max_depth=(2, 3, 4), column_fraction=(0.5, 1)
)

POOLED_HOURLY_MODEL = PooledBoostingSettings(
    learning_rate=0.3, max_depth=5, seed=HOURLY_MODEL.seed
)
POOLED_ITEM_MODEL = PooledBoostingSettings(
    learning_rate=0.5, max_depth=5, seed=ITEM_MODEL.seed
)
ITEM_VOLUME_MODEL = PooledBoostingSettings(
    learning_rate=0.3, max_depth=4, min_leaf_cells=10, seed=ITEM_MODEL.seed
)
