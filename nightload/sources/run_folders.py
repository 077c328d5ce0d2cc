"""List each run's CSV files under ``<landing>/files/<table>/service_id=<id>/sync_id=<run>/``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightload.sources.landed_files import LISTING_TASKS_PER_CORE, list_files
from nightload.sources.local_files import find_files
from nightload.sources.store import TableStore

FILES_DIR = "files"
RUN_FILE_PATTERN = rf"{FILES_DIR}/([^/]+)/service_id=([^/]+)/sync_id=(-?[0-9]+)/[^/]+$"


def list_run_files(landing: TableStore) -> DataFrame:
    """Return ``list_files`` output plus each file's run, table and landing-relative ``name``."""
    files_dir = landing.root / FILES_DIR
    files_dir.make_folder()
    return _with_run_columns(list_files(landing.spark, files_dir.path))


def find_mounted_run_files(landing: TableStore) -> DataFrame:
    """Like ``list_run_files``, but uses ``find_files``. The landing area needs a ``local_path``."""
    files_dir = landing.root / FILES_DIR
    parallelism = landing.spark.sparkContext.defaultParallelism
    files_dir.make_folder()
    files_df = find_files(
        landing.spark, files_dir.local_path(), LISTING_TASKS_PER_CORE * parallelism
    )
    return _with_run_columns(files_df)


def _with_run_columns(files_df: DataFrame) -> DataFrame:
    # Spark percent-encodes special characters in partition directory names.
    encoded_parts = (
        F.regexp_extract("path", RUN_FILE_PATTERN, group) for group in range(4)
    )
    relative_path, table_name, service_id, sync_id = (
        F.try_url_decode(F.replace(part, F.lit("+"), F.lit("%2B")))
        for part in encoded_parts
    )
    path_columns = {
        "name": relative_path,
        "table_name": F.lower(table_name),
        "service_id": service_id,
    }
    return files_df.withColumns(path_columns | {"sync_id": sync_id.try_cast("bigint")})
