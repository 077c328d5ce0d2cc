"""Landing area completeness checks. Syncing a partial extract would purge rows and not reload them."""

import json
from collections.abc import Iterator
from contextlib import contextmanager

from nightload.sources.store import TableStore

# Metadata tables that describe the runs in a landing area.
RUN_REGISTRY = "sync_runs"
RUN_TABLE_LIST = "run_tables"
REPORT = "extract_report"
METADATA_TABLES = (RUN_REGISTRY, RUN_TABLE_LIST, REPORT)

STATUS_FILE = "_status.json"
COMPLETE_STATUS = json.dumps({"complete": True})


class IncompleteExtractError(RuntimeError):
    """Raised when a landing area is missing data that its extract should have written."""


@contextmanager
def extracting_to(landing: TableStore) -> Iterator[None]:
    """Mark the landing area as incomplete until the block exits successfully."""
    status_file = landing.root / STATUS_FILE
    status_file.write_text(json.dumps({"complete": False}))
    yield
    status_file.write_text(COMPLETE_STATUS)


def require_complete(landing: TableStore) -> None:
    """Raise if an extract to the landing area has started but not finished."""
    status_file = landing.root / STATUS_FILE
    if status_file.exists() and status_file.read_text() != COMPLETE_STATUS:
        raise IncompleteExtractError(f"the extract to {landing.root} has not finished")
