"""Custom exceptions raised by the library."""


class LoadRefused(ValueError):
    """An argument or the input schema is invalid. Nothing has been written."""


class ConcurrentLoad(RuntimeError):
    """A concurrent load committed first. This load is not visible and can be retried."""
