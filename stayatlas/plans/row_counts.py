"""Row count validation for job output."""


class RowCountError(RuntimeError):
    """Raised when a step that must preserve the row count drops or duplicates rows."""


def check_row_count(step: str, expected: int, actual: int) -> None:
    if expected != actual:
        raise RowCountError(f"{step}: expected {expected} rows, found {actual}")
