"""Results of a function of words, remembered in bounded memory."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

#: Characters that may be remembered at once; each word also counts as ``OVERHEAD`` more.
ROOM = 16_000_000
OVERHEAD = 16
#: Longer words hardly ever come again, so they are worked out each time.
LONGEST = 64


class Remembered(dict):
    """``self[word]`` is ``function(word)``.  Starts afresh when its room is used up, so by default it stays near 200 MB."""

    def __init__(self, function: Callable[[str], Any], room: int = ROOM):
        self.function, self.size, self.room = function, room, room

    def __missing__(self, word: str) -> Any:
        value = self.function(word)
        if len(word) <= LONGEST:
            self.room -= len(word) + OVERHEAD
            if self.room < 0:
                self.clear()
                self.room = self.size
            self[word] = value
        return value
