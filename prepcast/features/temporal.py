"""Features derived from the order timestamp."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, day, minute, second, weekday

from prepcast.config import DINNER_HOURS, LUNCH_HOURS, RUSH_HOURS
from prepcast.features.extractor import Extractor
from prepcast.functions.times import is_weekend
from prepcast.functions.values import flag, reused
from prepcast.sources.schemas import PLACED_AT_LOCAL_COL


def time_features(timestamp: Column | str) -> dict[str, Column]:
    """Build temporal feature columns. For a null timestamp, the flags are 0 and all other features are null."""
    hour = F.hour(timestamp)
    day_of_week = weekday(timestamp)
    return {
        "hour": hour,
        "day_of_week": day_of_week,
        "is_weekend": flag(is_weekend(day_of_week)),
        "is_rush_hour": flag(hour.isin(*RUSH_HOURS)),
        "is_lunch_hour": flag(hour.isin(*LUNCH_HOURS)),
        "is_dinner_hour": flag(hour.isin(*DINNER_HOURS)),
        "time_since_midnight": hour * 3600 + minute(timestamp) * 60 + second(timestamp),
        "week_of_month": ceil(day(timestamp) / 7).cast("int"),
    }


@dataclass(frozen=True)
class TimeOfOrder(Extractor):
    """Time-of-day and calendar features, using the kitchen's local time by default."""

    column: str = PLACED_AT_LOCAL_COL

    @reused
    def columns(self) -> dict[str, Column]:
        return {
            f"{self.column}_{name}": feature
            for name, feature in time_features(self.column).items()
        }
