"""Exceptions raised by Crivo."""


class CrivoError(Exception):
    """Base class for errors caused by invalid input or configuration."""


class LayoutError(CrivoError):
    """A table's columns or header do not match the expected schema."""


class MissingInputError(CrivoError):
    """No input data was found."""


class DataQualityError(CrivoError):
    """A job in strict mode found values that would otherwise be quarantined."""


class SetupError(CrivoError):
    """A job was given an unknown rule or dataset, or a required session setting is missing."""


class ConvergenceError(CrivoError):
    """An iterative fit did not converge, so its result is unreliable."""
