"""Custom exceptions raised by closebook jobs."""


class MissingInputError(FileNotFoundError):
    """Raised when a stage starts before the upstream stage has finished writing its input."""

    def __init__(self, path: str, made_by: str | None = None):
        hint = f" Run the {made_by} stage first." if made_by else ""
        super().__init__(f"No finished table at {path}.{hint}")


class NoDataError(ValueError):
    """Raised when none of the requested tickers has a valid bar."""


class ConvergenceError(ArithmeticError):
    """Raised when an iterative calculation fails to converge within its tolerance."""
