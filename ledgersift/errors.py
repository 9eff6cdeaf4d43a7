"""Custom exceptions raised by jobs."""


class MissingInputError(FileNotFoundError):
    """A required job input does not exist."""


class DataCheckError(ValueError):
    """The data failed a validation check that the job needs to produce a correct result."""
