"""Reserve a run id for a single service, even under concurrent claims.

Each claimant writes a marker file and then lists the other markers. If two claims race, at least
one sees the other and withdraws. This needs no lock or atomic rename, only strongly consistent
directory listings.
"""

from hashlib import sha256
from uuid import uuid4

from nightload.sources.locations import Location
from nightload.sources.store import TableStore

CLAIMS_DIR = "_claims"
WITHDRAWN_SUFFIX = ".withdrawn"


class RunIdConflictError(ValueError):
    """Raised when a run id is claimed by another service."""


def claim_run(landing: TableStore, service_id: str, sync_id: int) -> None:
    """Permanently reserve a run id for the service, or raise. The owner may claim it again.

    If two competing services both withdraw, the id becomes available again.
    """
    claim_dir = landing.root / CLAIMS_DIR / f"{sync_id:d}"
    owner = sha256(service_id.encode()).hexdigest()
    if not _get_claim_owners(claim_dir) - {owner}:
        marker = f"{owner}-{uuid4().hex}"
        (claim_dir / marker).write_text(service_id)
        if _get_claim_owners(claim_dir) == {owner}:
            return
        (claim_dir / (marker + WITHDRAWN_SUFFIX)).write_text("")
    raise RunIdConflictError(
        f"run {sync_id} is claimed by another service; see {claim_dir}"
    )


def _get_claim_owners(claim_dir: Location) -> set[str]:
    names = set(claim_dir.children())
    active_markers = (
        n
        for n in names
        if not n.endswith(WITHDRAWN_SUFFIX) and n + WITHDRAWN_SUFFIX not in names
    )
    return {name.partition("-")[0] for name in active_markers}
