"""Job bookmarks for detecting partitions that changed since the last successful run."""

import hashlib
from collections.abc import Iterable

from feedmill.sources.lake import Lake
from feedmill.sources.tables import Partition, Table


class Bookmark:
    """Detects changes by comparing each partition's file listing with the one last processed by ``job_name``.

    Changes are derived from the listings, so writers need not report them and a crash cannot lose them. If the
    bookmark is missing or corrupt, any partition without a valid entry is treated as changed.
    """

    def __init__(self, lake: Lake, job_name: str, tables: Iterable[Table]):
        self._file = lake.root / f"progress/{job_name}.bookmark"
        self._present = {
            f"{table.spec.name} {' '.join(map(str, partition))} {hashlib.sha1(str(file_names).encode()).hexdigest()}"
            for table in tables
            for partition, file_names in table.files().items()
        }
        saved_entries = (
            self._file.read_text().split("\n")[:-1] if self._file.exists() else None
        )
        self._differences = [
            entry.split()
            for entry in self._present.symmetric_difference(saved_entries or ())
        ]
        self.is_current = saved_entries is not None and not self._differences

    def changed(self, *tables: Table) -> set[Partition]:
        """Return the partitions added, removed or modified in any of the given tables."""
        table_names = {table.spec.name for table in tables}
        return {
            tuple(map(int, values))
            for name, *values, _ in self._differences
            if name in table_names
        }

    def save(self) -> None:
        """Mark the files that existed when the bookmark was opened as processed."""
        self._file.overwrite(
            "".join(f"{entry}\n" for entry in sorted(self._present)).encode()
        )
