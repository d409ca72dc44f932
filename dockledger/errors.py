"""Exceptions for expected job failures."""

from collections.abc import Sequence


class DockledgerError(Exception):
    """Base class for all errors raised by this library."""


class InputError(DockledgerError):
    """The input as a whole is invalid, so nothing was published."""


class MissingColumnsError(InputError):
    """A required column is missing from every source."""

    def __init__(self, source: str, missing: Sequence[str], found: Sequence[str]):
        super().__init__(
            f"{source}: missing {list(missing)}; columns found: {list(found)}"
        )
        self.missing = list(missing)
        self.found = list(found)


class StoreError(DockledgerError):
    """An output location is missing the requested data or was modified by a concurrent run."""
