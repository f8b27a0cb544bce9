"""Exceptions that callers are expected to handle."""


class Refused(Exception):
    """Raised when a request is rejected before any changes are made. The message explains what to fix."""
