"""Parse the service, run and table from the names of loaded files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightload.functions.text import fully_matches, normalize_identifier
from nightload.operators.joins import contains_join

# landing/SERVICE/RUN/TABLE-N.csv
STANDARD_FILE_PATTERN = r"landing/[^/]+/[0-9]{1,18}/[^/]+-[0-9]+\.csv"


def standard_file_name() -> Column:
    """Build the first file's name from a row's ``service_id``, ``sync_id`` and ``table_name``."""
    return F.format_string(
        "landing/%s/%s/%s-1.csv", "service_id", "sync_id", "table_name"
    )


def standard_loads(history: DataFrame) -> DataFrame:
    """Filter to standard file names and parse their ``service_id``, ``sync_id`` and ``table_name``.

    ``history`` may be a streaming DataFrame.
    """
    basename = "substring_index(file_name, '/', -1)"
    table_name = f"left({basename}, length({basename}) - length(substring_index(file_name, '-', -1)) - 1)"
    return history.filter(
        fully_matches("file_name", STANDARD_FILE_PATTERN)
    ).withColumns(
        {
            "service_id": F.expr(_path_part(2)),
            "sync_id": F.expr(f"try_cast({_path_part(3)} AS BIGINT)"),
            "table_name": normalize_identifier(F.expr(table_name)),
        }
    )


def _path_part(position: int) -> str:
    return f"substring_index(substring_index(file_name, '/', {position}), '/', -1)"


def service_files(history: DataFrame, services: DataFrame) -> DataFrame:
    """Return each file's ``loads`` and ``last_loaded_at``, once per service id in its name."""
    files = history.groupBy("file_name").agg(
        F.expr("count(*) AS loads"), F.expr("max(loaded_at) AS last_loaded_at")
    )
    return contains_join(
        files, "file_name", services.select("service_id"), "service_id"
    )


def latest_loads(history: DataFrame, services: DataFrame) -> DataFrame:
    """Return each service's ``last_load_utc`` across all files whose name contains its id."""
    matches = contains_join(
        history, "file_name", services.select("service_id"), "service_id"
    )
    return matches.groupBy("service_id").agg(F.expr("max(loaded_at) AS last_load_utc"))
