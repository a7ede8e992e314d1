"""Schema and column groups for weather readings."""

from typing import NamedTuple


class Field(NamedTuple):
    """A field in the reading schema: its column name, CSV header and SQL type."""

    name: str
    header: str
    data_type: str


# The 23 fields of a daily reading, in source CSV column order.
FIELDS = (
    Field("obs_date", "Date", "date"),
    Field("station", "Location", "string"),
    Field("min_temp", "MinTemp", "double"),
    Field("max_temp", "MaxTemp", "double"),
    Field("rainfall", "Rainfall", "double"),
    Field("evaporation", "Evaporation", "double"),
    Field("sunshine", "Sunshine", "double"),
    Field("wind_gust_dir", "WindGustDir", "string"),
    Field("wind_gust_speed", "WindGustSpeed", "double"),
    Field("wind_dir_9am", "WindDir9am", "string"),
    Field("wind_dir_3pm", "WindDir3pm", "string"),
    Field("wind_speed_9am", "WindSpeed9am", "double"),
    Field("wind_speed_3pm", "WindSpeed3pm", "double"),
    Field("humidity_9am", "Humidity9am", "double"),
    Field("humidity_3pm", "Humidity3pm", "double"),
    Field("pressure_9am", "Pressure9am", "double"),
    Field("pressure_3pm", "Pressure3pm", "double"),
    Field("cloud_9am", "Cloud9am", "double"),
    Field("cloud_3pm", "Cloud3pm", "double"),
    Field("temp_9am", "Temp9am", "double"),
    Field("temp_3pm", "Temp3pm", "double"),
    Field("rain_today", "RainToday", "string"),
    Field("rain_tomorrow", "RainTomorrow", "string"),
)

READING_COLUMNS = tuple(field.name for field in FIELDS)

# Observed values only, excluding the date and station key columns.
OBSERVED_COLUMNS = tuple(
    name for name in READING_COLUMNS if name not in ("obs_date", "station")
)

MEASUREMENTS = tuple(field.name for field in FIELDS if field.data_type == "double")
DIRECTIONS = ("wind_gust_dir", "wind_dir_9am", "wind_dir_3pm")
CLOUD_COVER_COLUMNS = ("cloud_9am", "cloud_3pm")

# Cloud cover is discrete (whole eighths, or oktas), so it is mode-imputed like the categorical columns.
MODE_IMPUTED_COLUMNS = (*DIRECTIONS, "rain_today", *CLOUD_COVER_COLUMNS)
MEAN_IMPUTED_COLUMNS = tuple(
    name for name in MEASUREMENTS if name not in CLOUD_COVER_COLUMNS
)

# Target class labels, negative class first.
CLASSES = ("No", "Yes")
