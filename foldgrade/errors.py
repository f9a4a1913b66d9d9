"""Exception types that callers may want to handle separately."""


class DuplicateKeyError(ValueError):
    """Raised when a table that must be unique on candidate id contains duplicates."""


class NoTrainingDataError(ValueError):
    """Raised when there is no training data, so that a saved model is not overwritten."""
