"""Errors that callers are expected to handle."""


class MilepostError(Exception):
    """Base class for errors raised explicitly by this library."""


class MissingTableError(MilepostError):
    """A required table has not been written."""


class IncompleteTableError(MilepostError):
    """A table or layer was left partially written by an interrupted job."""


class LayoutError(MilepostError):
    """A table lacks the required columns or partition layout."""


class VerificationError(MilepostError):
    """A job's written output does not match the expected output."""
