"""A log of small, sequentially numbered records that track a job's completed work."""

import json
from collections.abc import Mapping
from contextlib import suppress

from marketlens.storage.files import Location


class Journal:
    """An append-only directory of JSON records. Truncated records are ignored on read."""

    def __init__(self, directory: Location) -> None:
        self._folder = directory

    def append(self, record: Mapping) -> None:
        """Write the record with the next sequence ``number``, starting at 1."""
        sequence_number = max(self._folder.numbers(".json"), default=0) + 1
        payload = json.dumps({**record, "number": sequence_number}, indent=2)
        (self._folder / f"{sequence_number}.json").write_text(payload)

    def last(self) -> dict | None:
        """Return the latest valid record, if any."""
        for sequence_number in reversed(self._folder.numbers(".json")):
            with suppress(json.JSONDecodeError):
                return json.loads(
                    (self._folder / f"{sequence_number}.json").read_text()
                )
        return None
