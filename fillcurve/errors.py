"""Exceptions raised for invalid job input or configuration."""


class InputError(ValueError):
    """Base class for errors that require fixing the input or configuration before rerunning the job."""


class ConfigError(InputError):
    """A setting or run mode is missing or invalid."""


class SchemaError(InputError):
    """A table or file is missing a required column."""


class ModelError(InputError):
    """A saved model is missing or malformed."""


class NoTrainingRowsError(InputError):
    """There are too few usable rows to fit a model."""
