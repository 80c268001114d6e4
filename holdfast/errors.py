"""Exceptions that callers can handle."""


class HoldfastError(Exception):
    """Base class for errors raised by the jobs."""


class MissingDataError(HoldfastError):
    """A required table, published output or column does not exist."""


class InvalidDataError(HoldfastError):
    """The data exists but is invalid for the job, e.g. it has too few snapshots or duplicate keys."""


class AlreadyPublishedError(HoldfastError):
    """An immutable output has already been published."""


class ConfigurationError(HoldfastError, ValueError):
    """A parameter or a Spark setting is missing or out of range."""
