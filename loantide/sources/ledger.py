"""An append-only log of immutable results, each with a sequence number and provenance metadata."""

import re
import threading
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import NamedTuple

from loantide.errors import LoantideError
from loantide.sources.filesystem import Location

_SEQUENCE_LOCK = threading.Lock()


class LedgerEntry(NamedTuple):
    """A result's 1-based sequence number, metadata record and data directory."""

    number: int
    record: dict
    folder: Location


@dataclass(frozen=True)
class Ledger:
    """A directory of commit records (``1.json``, ``2.json``, ...), each pointing to a result's data directory.

    A result is written to a new directory and committed by atomically publishing its record. An interrupted write
    therefore creates no partial entry and consumes no sequence number. On a conflict with a concurrent writer,
    the commit is retried with the next number.
    """

    location: Location

    def append(self, write_fn: Callable[[Location], None], record: dict) -> LedgerEntry:
        """Call ``write_fn`` to populate a new directory, then commit it under the next sequence number."""
        self.location.claim()
        name = uuid.uuid4().hex
        folder = self.location / name
        write_fn(folder)
        staged_file = folder.sibling(".draft")
        staged_file.write_json(
            record
            | {
                "folder": name,
                "entered_at": datetime.now(UTC).isoformat(timespec="seconds"),
            }
        )
        with _SEQUENCE_LOCK:
            number = self._last_number() + 1
            while not staged_file.publish_as(self._record(number)):
                number += 1
        return self.entry(number)

    def entry(self, number: int) -> LedgerEntry | None:
        """Return the entry with this sequence number, or ``None`` if it does not exist.

        Raises on a corrupt record, so that an older result is never mistaken for the latest.
        """
        record_file = self._record(number)
        if not record_file.exists():
            return None
        if "folder" not in (record := record_file.read_json()):
            raise LoantideError(
                f"{record_file.path} is damaged: restore it, or remove it to withdraw that entry"
            )
        return LedgerEntry(number, record, self.location / record["folder"])

    def newest_first(self) -> Iterator[LedgerEntry]:
        """Iterate lazily over the entries, newest first."""
        return filter(None, map(self.entry, range(self._last_number(), 0, -1)))

    def _last_number(self) -> int:
        names = self.location.entries() if self.location.exists() else ()
        return max(
            (
                int(match[1])
                for name in names
                if (match := re.fullmatch(r"([0-9]+)\.json", name))
            ),
            default=0,
        )

    def _record(self, number: int) -> Location:
        return self.location / f"{number}.json"
