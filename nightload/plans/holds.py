"""Hold reasons for runs that cannot be applied yet.

A *held* run also blocks its service's later runs: nothing is purged, loaded or quarantined for them,
and other services are unaffected. Each subsequent job revalidates the held runs and applies them in
order once the cause is resolved.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightload.operators.runs import OK

HELD_PREFIX = "held: "
EARLIER_RUN_HELD = f"{HELD_PREFIX}an earlier run is held"
NOT_SEALED = f"{HELD_PREFIX}the files are not sealed"
# The table name is appended to each of these messages.
NO_RANGE = f"{HELD_PREFIX}no date or period columns are set for "
KEY_CONFLICT = f"{HELD_PREFIX}the declared key is not the one set for "
PARENT_MODE_MISMATCH = f"{HELD_PREFIX}the parent is refreshed otherwise than "
NOT_LANDED = f"{HELD_PREFIX}the landing area lacks "
TABLE_NAME_CONFLICT = f"{HELD_PREFIX}the warehouse has a table of its own called "
BATCH_MISSING = f"{HELD_PREFIX}batch missing for "
NO_RECEIPT = f"{HELD_PREFIX}no receipt for "
ROW_COUNT_MISMATCH = f"{HELD_PREFIX}row count differs for "
LINE_COUNT_MISMATCH = f"{HELD_PREFIX}line count differs for "
CONTENT_MISMATCH = f"{HELD_PREFIX}content differs for "

IS_HELD = f"startswith(outcome, '{HELD_PREFIX}')"


def hold_calls(call_outcomes: DataFrame, faults: DataFrame) -> DataFrame:
    """Mark each service's accepted calls as held, starting at its first run with a ``fault``."""
    first_fault = F.expr("min(struct(sync_id, fault)) AS first")
    first_faults = (
        faults.filter("fault IS NOT NULL").groupBy("service_id").agg(first_fault)
    )
    outcome = f"""CASE WHEN outcome = '{OK}' AND sync_id = first.sync_id THEN first.fault
                       WHEN outcome = '{OK}' AND sync_id > first.sync_id THEN '{EARLIER_RUN_HELD}'
                       ELSE outcome END"""
    updated = call_outcomes.join(first_faults, "service_id", "left").withColumn(
        "outcome", F.expr(outcome)
    )
    return updated.drop("first")
