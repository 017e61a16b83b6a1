"""Exceptions that jobs raise instead of publishing incorrect results."""


class LoantideError(Exception):
    """Base class for all loantide exceptions."""


class SchemaError(LoantideError):
    """An input table or required column is missing, or a column has the wrong type."""


class FitError(LoantideError):
    """The requested model cannot be fitted to the data."""


class MissingPredictorsError(LoantideError):
    """A saved model requires predictors that are unavailable in this run."""


class ModelMismatchError(LoantideError):
    """A saved model was trained with settings that define its label or predictors differently."""
