"""Merge actions and row counts that describe a load's changes to a table."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

MERGE_ACTION_COLUMN = "merge_action"
INSERTED = "inserted"
UPDATED = "updated"
CLOSED = "closed"
DELETED = "deleted"
UNCHANGED = "unchanged"


@dataclass(frozen=True)
class RowCounts:
    """Counts of rows written or rejected by a step, excluding unknown members."""

    inserted: int = 0
    updated: int = 0
    closed: int = 0
    deleted: int = 0
    rejected: int = 0
    note: str = field(default="", compare=False)

    def __add__(self, other: RowCounts) -> RowCounts:
        count_fields = ("inserted", "updated", "closed", "deleted", "rejected")
        return RowCounts(
            **{
                name: getattr(self, name) + getattr(other, name)
                for name in count_fields
            }
        )

    def noting(self, note: str) -> RowCounts:
        """Return a copy of the counts with a note for the event log."""
        return replace(self, note=note)

    @property
    def affected(self) -> int:
        return self.inserted + self.updated + self.closed + self.deleted

    @property
    def status(self) -> str:
        return "SUCCESS" if self.affected else "NO_CHANGE"
