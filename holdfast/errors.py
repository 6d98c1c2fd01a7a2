"""Exceptions that jobs report as readable error messages instead of Spark stack traces."""


class HoldfastError(Exception):
    """Base class for all errors explicitly raised by this library."""


class ConfigurationError(HoldfastError, ValueError):
    """A configuration value is missing or out of range."""


class MissingInputError(HoldfastError, FileNotFoundError):
    """A required table or model does not exist."""


class ChangedInputError(HoldfastError, ValueError):
    """Input already processed by an incremental job has changed."""


class SchemaError(HoldfastError, ValueError):
    """A table is missing required columns."""


class TooLargeError(HoldfastError, ValueError):
    """An object that every task must load in full, such as a model, exceeds its size limit."""


class TrainingDataError(HoldfastError, ValueError):
    """A model cannot be fitted on the given training data."""
