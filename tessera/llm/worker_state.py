"""What a Python worker keeps between tasks, such as a tokenizer and the words it has met."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

T = TypeVar("T")
_state: dict[str, object] = {}


def worker_state(key: str, make: Callable[[], T]) -> T:
    """The worker's object for ``key``, made on its first task. Only the latest is kept, so a job of
    many steps needs no more memory than its largest."""
    if key not in _state:
        _state.clear()
        _state[key] = make()
    return _state[key]
