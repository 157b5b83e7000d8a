"""Helpers for field names, where ``<quantity>.<n>`` is the n-th variable with that name in its file."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp fields, in the order they are added to a file that is missing them.
DATETIME_FIELD = "datetime.1"
TIME_FIELDS = (DATETIME_FIELD, "time.1", "time_wpm_20.1")

# First-sensor fields for the quantities that some jobs reference by name.
AIR_PRESSURE = "air_pressure.1"
AIR_TEMPERATURE = "air_temperature.1"
LATITUDE = "latitude.1"
LONGITUDE = "longitude.1"
SEA_TEMPERATURE = "sea_surface_temperature.1"
WAVE_HEIGHT = "significant_wave_height.1"
WIND_DIRECTION = "wind_direction.1"
WIND_GUST = "wind_gust.1"
WIND_SPEED = "wind_speed.1"


def leaf_of(var_path: Column) -> Column:
    """Return the substring after the last dot, or the whole path if it has no dot."""
    return F.substring_index(var_path, ".", -1)


def quantity_of(field_name: Column) -> Column:
    """Return the substring before the last dot, or the whole name if it has no dot."""
    prefix = F.left(
        field_name, F.length(field_name) - F.length(leaf_of(field_name)) - 1
    )
    return F.when(field_name.contains("."), prefix).otherwise(field_name)


def sensor_number(field_name: Column) -> Column:
    """Extract ``n`` from ``<quantity>.<n>``, or return null if the name does not match."""
    suffix = leaf_of(field_name)
    return F.when(
        field_name.contains(".") & suffix.rlike(r"^[1-9][0-9]{0,8}\z"),
        suffix.try_cast("int"),
    )


def is_direction(field_name: Column) -> Column:
    """Return whether a field holds compass degrees, which wrap around so that 359 and 1 are close."""
    return field_name.contains("_direction.")


def field_kind(field_name: Column) -> Column:
    """Classify a field by how it is synthesized: as the ``time``, a sampled ``flag`` or a ``normal`` sample."""
    return (
        F.when(field_name.isin(*TIME_FIELDS), "time")
        .when(quantity_of(field_name).endswith("_qc"), "flag")
        .otherwise("normal")
    )


def add_sensor_suffixes(names: Column) -> Column:
    """Convert a file's array of variable names to field names: ``[a, b, a]`` becomes ``[a.1, b.1, a.2]``."""

    def add_suffix(name: Column, index: Column) -> Column:
        n_other_names = F.size(F.array_remove(F.slice(names, 1, index + 1), name))
        return F.concat_ws(".", name, index + 1 - n_other_names)

    return F.transform(names, add_suffix)
