"""Custom exceptions raised by tallygrid."""


class TallygridError(Exception):
    """Base class for all tallygrid exceptions."""


class MalformedInputError(TallygridError, ValueError):
    """An input line or row failed validation in strict mode."""


class OutputExistsError(TallygridError, FileExistsError):
    """The output path already exists. Outputs are never overwritten."""


class BlockShapeError(TallygridError, ValueError):
    """Block dimensions are not positive, or block shapes are incompatible."""


class ConvergenceError(TallygridError):
    """An iterative algorithm did not converge within its iteration limit."""


class BatchMismatchError(TallygridError):
    """A previously merged batch was replayed with different rows."""


class TooManyFilesError(TallygridError):
    """A sorted output would have too many files for file name order to match sort order."""


class ConcurrentWriteError(TallygridError):
    """Another writer committed to the same stored table first."""


class SharedFolderError(TallygridError):
    """A cluster session has no shared directory configured that all executors can access."""
