"""Output storage. Data is never overwritten in place: new files replace old ones through commits."""

from feedmirror.storage.scratch import (
    checkpointed,
    in_few_files,
    scratch_path,
    stage,
    stage_counting,
    stage_unordered,
)
from feedmirror.storage.snapshots import ConcurrentUpdateError, SnapshotTable
from feedmirror.storage.units import UnitTable
from feedmirror.storage.workspace import Workspace

__all__ = [
    "ConcurrentUpdateError",
    "SnapshotTable",
    "UnitTable",
    "Workspace",
    "checkpointed",
    "in_few_files",
    "scratch_path",
    "stage",
    "stage_counting",
    "stage_unordered",
]
