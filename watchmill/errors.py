"""Exceptions that callers can handle, as opposed to unexpected job failures."""


class UsageError(ValueError):
    """An argument is invalid or refers to a missing resource. Not retryable."""


class ConcurrentRunError(RuntimeError):
    """Another run is writing to the same folder."""
