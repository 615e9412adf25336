"""Column groups and codes shared by all jobs."""

WAREHOUSE_KEYS = ("warehouse_id",)
WAREHOUSE_DAY_KEYS = (*WAREHOUSE_KEYS, "work_date")
EQUIPMENT_KEYS = ("warehouse_id", "equipment")
EQUIPMENT_HOUR_KEYS = (*EQUIPMENT_KEYS, "work_hour")
SLOT = (*EQUIPMENT_KEYS, "work_date", "work_hour")
TIER_KEYS = ("warehouse_id", "tier")
TIER_DAY_KEYS = (*TIER_KEYS, "work_date")
MEMBER_KEYS = (*TIER_KEYS, "member_no")
MEMBER_DAY_KEYS = (*TIER_DAY_KEYS, "member_no")
ITEM_KEYS = ("item_id",)
ITEM_DAY_KEYS = (*ITEM_KEYS, "work_date")

DATE_PARTS = (
    "workday_of_month",
    "week_of_month",
    "day_of_week",
    "day_of_month",
    "month_of_year",
)
HOLIDAY_FLAGS = (
    "before_holiday",
    "after_holiday",
    "before_christmas",
    "after_christmas",
)
# The ten calendar features, first in output column order, then in the order models use to break ties between features.
CALENDAR_COLUMNS = (*DATE_PARTS, "calendar_year", *HOLIDAY_FLAGS)
CALENDAR_FEATURES = (*DATE_PARTS, *HOLIDAY_FLAGS, "calendar_year")
HOURLY_FEATURES = (*CALENDAR_FEATURES, "work_hour")

ERROR_COLUMNS = ("delta", "error_rate", "error_rate_abs")

# Operating hours, and the storage tiers that are forecast individually in addition to the total across all tiers.
FIRST_HOUR, LAST_HOUR = 6, 16
FORECAST_TIERS = ("FLOW", "BIN", "PALL")
ALL = "ALL"
TIER_SERIES = (ALL, *FORECAST_TIERS)
