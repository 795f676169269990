"""An append-only log of small numbered records that persists table or job state between runs."""

import json
from bisect import bisect_left
from collections.abc import Iterator
from typing import Any

from listenlake.sources.location import Location


class Journal:
    """A log of immutable, atomically written records that never needs a directory listing."""

    def __init__(self, folder: Location):
        self._folder = folder

    def append(self, record: Any) -> None:
        temp_file = self._folder / "draft"
        temp_file.write_text(json.dumps(record))
        temp_file.move_to(self._entry(self._length()))

    def newest_first(self) -> Iterator[Any]:
        for index in reversed(range(self._length())):
            yield json.loads(self._entry(index).read_text())

    def latest(self) -> Any:
        return next(self.newest_first(), None)

    def _length(self) -> int:
        upper_bound = 1
        while self._entry(upper_bound - 1).exists():
            upper_bound *= 2
        indices = range(upper_bound - 1)
        return bisect_left(
            indices, True, upper_bound // 2, key=lambda i: not self._entry(i).exists()
        )

    def _entry(self, index: int) -> Location:
        return self._folder / str(index)
