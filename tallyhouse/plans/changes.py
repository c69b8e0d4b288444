"""Change data capture for the order table: rows removed and added since an earlier version.

A merge commits a row-level change log as long as any derived table tracks the orders. If a commit has no change
log, the changes are derived from a file diff: files not shared by the two versions contain all changed rows,
along with rows that were rewritten unchanged and cancel out.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import aggregate
from tallyhouse.schema import DERIVED_TABLE_SOURCE_COLUMNS
from tallyhouse.sources.store import Draft, Snapshot
from tallyhouse.sources.tables import ORDER_CHANGES, SALES

# Keys in ``Snapshot.marks`` for the store versions whose orders the summaries and the product dimension reflect.
SUMMARIZED_VERSION = "summarized_version"
CATALOGUED_VERSION = "catalogued_version"
CONSUMER_VERSION_KEYS = (SUMMARIZED_VERSION, CATALOGUED_VERSION)


def record_change(draft: Draft, removed: DataFrame, added: DataFrame) -> None:
    """Write a draft's change log, which must cover all its changes to the order table."""
    draft.replace(ORDER_CHANGES, _build_signed_deltas(removed, added))


@dataclass(frozen=True)
class Change:
    """The difference between two snapshots of the order table."""

    then: Snapshot
    now: Snapshot

    @classmethod
    def since(cls, current: Snapshot, version_key: str) -> "Change | None":
        """Return the change since the version stored under ``version_key``, or None if nothing changed.

        If the key is missing, the whole table counts as changed.
        """
        previous = current.store.at(current.marks.get(version_key, 0))
        return (
            None
            if version_key in current.marks
            and previous.folders_of(SALES) == current.folders_of(SALES)
            else cls(previous, current)
        )

    @property
    def is_total(self) -> bool:
        """Whether no data is known to be unchanged, making a full scan cheaper than reading the deltas."""
        if self.then.folders_of(SALES) and self._notes is not None:
            return False
        return not set.intersection(*self._paths)

    def rows(self) -> DataFrame:
        """Return removed orders (``sign`` = -1) and added orders (``sign`` = 1)."""
        if self._notes is None:
            old_paths, new_paths = self._paths
            return _build_signed_deltas(
                self.now.scan(SALES, sorted(old_paths - new_paths)),
                self.now.scan(SALES, sorted(new_paths - old_paths)),
            )
        deltas = self.now.scan(ORDER_CHANGES, self._notes)
        return (
            deltas
            if len(self._notes) == 1
            else aggregate(
                deltas, DERIVED_TABLE_SOURCE_COLUMNS, sign="sum(sign)"
            ).filter("sign != 0")
        )

    @cached_property
    def _notes(self) -> list[str] | None:
        """The change log paths of all commits that modified the orders, or None if any of them has no change log."""
        snapshots = [
            self.then,
            *map(self.now.store.at, range(self.then.version + 1, self.now.version)),
            self.now,
        ]
        change_log_paths = []
        for before, after in pairwise(snapshots):
            if after.folders_of(ORDER_CHANGES) != before.folders_of(ORDER_CHANGES):
                change_log_paths += after.folders_of(ORDER_CHANGES)
            elif after.folders_of(SALES) != before.folders_of(SALES):
                return None
        return change_log_paths

    @cached_property
    def _paths(self) -> tuple[set[str], set[str]]:
        new_paths = self.now.folders_of(SALES)
        return set(self.then.paths_beside(SALES, new_paths)), set(new_paths)


def _build_signed_deltas(removed: DataFrame, added: DataFrame) -> DataFrame:
    return removed.selectExpr("-1 AS sign", *DERIVED_TABLE_SOURCE_COLUMNS).union(
        added.selectExpr("1 AS sign", *DERIVED_TABLE_SOURCE_COLUMNS)
    )
