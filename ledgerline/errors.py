"""Errors raised by the jobs when a load must be rejected or a stored layer is missing."""


class LoadCheckError(ValueError):
    """A load failed one of its checks; nothing of it is written."""


class PayloadGateError(ValueError):
    """Some order item lists cannot be expanded safely; silver is not written."""


class MissingLayerError(FileNotFoundError):
    """A stored snapshot, table or mart that a job needs does not exist."""
