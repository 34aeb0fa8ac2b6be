"""Build and parse archive object keys: ``raw_data/year=YYYY/month=MM/day=DD/NAME.json``."""

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedclean.functions.times import date_partition_columns

ARCHIVE_PREFIX = "raw_data"
OBJECT_SUFFIX = ".json"

_PARTITION_PATH_PATTERN = (
    ARCHIVE_PREFIX + r"/year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})"
)
_OBJECT_KEY_PATTERN = rf"\A{_PARTITION_PATH_PATTERN}/([^/]*)\.json\z"


def folder_of(day: date) -> str:
    """Return the partition path for a date, relative to the archive root."""
    return f"{ARCHIVE_PREFIX}/year={day.year:04}/month={day.month:02}/day={day.day:02}"


def day_of(folder: str) -> date | None:
    """Parse a partition path's date, or return None if invalid. Inverse of ``folder_of``."""
    match = re.fullmatch(_PARTITION_PATH_PATTERN, folder)
    try:
        return date(*map(int, match.groups())) if match else None
    except ValueError:
        return None


def day_folder(day: Column) -> Column:
    """Build the partition path for a date column, in the same format as ``folder_of``."""
    partition_cols = date_partition_columns(day).items()
    return F.concat_ws(
        "/",
        F.lit(ARCHIVE_PREFIX),
        *(F.concat(F.lit(f"{name}="), value) for name, value in partition_cols),
    )


def sanitize_id(unique_id: Column) -> Column:
    """Convert a pin id to its object name. Ids that differ only in ``-`` versus ``_`` collide."""
    return F.replace(unique_id, F.lit("-"), F.lit("_"))


def object_key(day: Column, name: Column) -> Column:
    """Build an object key from a partition date and an object name."""
    return F.concat(day_folder(day), F.lit("/"), name, F.lit(OBJECT_SUFFIX))


def key_day(key: Column) -> Column:
    """Extract the partition date from a key. Returns null for a malformed key or invalid date."""
    date_str = F.regexp_replace(key, _OBJECT_KEY_PATTERN, "$1-$2-$3")
    return F.when(key.rlike(_OBJECT_KEY_PATTERN), date_str.try_cast("date"))


def extract_object_name(key: Column) -> Column:
    """Extract the NAME component from a key that matches the archive layout."""
    return F.regexp_extract(key, _OBJECT_KEY_PATTERN, 4)
