"""Exceptions for expected job failures, with operator-facing messages."""


class PlacegraphError(Exception):
    """Base class for this package's exceptions."""


class MissingDataError(PlacegraphError, FileNotFoundError):
    """A required table or snapshot has not been written."""


class FeedFailedError(PlacegraphError):
    """A feed batch failed while fallback to stored rows was disabled."""


class UnreadableDataError(PlacegraphError):
    """A required file exists but cannot be read."""
