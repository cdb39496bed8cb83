"""Exceptions that fail a job."""


class DataQualityError(ValueError):
    """Raised when a table violates a constraint that downstream steps rely on."""


class RefusedFile(ValueError):
    """Raised when an input file is readable but cannot be loaded. The message gives the reason."""
