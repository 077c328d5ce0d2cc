"""Resolve time zones read from data without failing the job on invalid names."""

from functools import cache

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

from nightload.functions.text import fully_matches

DEFAULT_ZONE = "US/Eastern"

UTC_OFFSET_PATTERN = "[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00)"
# IANA names that the JVM doesn't list, mapped to equivalent zones.
ZONE_ALIASES = {
    "EST": "-05:00",
    "GMT+0": "UTC",
    "GMT-0": "UTC",
    "HST": "-10:00",
    "MST": "-07:00",
    "ROC": "Asia/Taipei",
}


@cache
def _iana_names() -> str:
    """Return the IANA time zone names supported by the JVM as a comma-separated string."""
    java = SparkContext._jvm.java
    names = java.lang.String.join(",", java.time.ZoneId.getAvailableZoneIds()).split(
        ","
    )
    return ",".join(sorted(name for name in names if not name.startswith("SystemV/")))


def resolve_time_zone(name: Column) -> Column:
    """Resolve an IANA name or ±HH:MM offset to a zone Spark supports, or null if invalid."""
    is_supported = (F.find_in_set(name, F.lit(_iana_names())) > 0) | fully_matches(
        name, UTC_OFFSET_PATTERN
    )
    alias_pairs = ", ".join(
        f"'{alias}', '{zone}'" for alias, zone in ZONE_ALIASES.items()
    )
    return F.when(is_supported, name).otherwise(
        F.try_element_at(F.expr(f"map({alias_pairs})"), name)
    )


def local_time(utc_time: Column | str, time_zone: Column) -> Column:
    """Convert a UTC timestamp to a zone from ``resolve_time_zone``; null if the zone is null."""
    return F.convert_timezone(F.lit("UTC"), time_zone, utc_time)
