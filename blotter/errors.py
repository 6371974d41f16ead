"""Exceptions for expected job failures, with user-facing messages."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class BlotterError(Exception):
    """Base class for Blotter exceptions."""


class InputError(BlotterError, ValueError):
    """An input is missing or malformed."""


class VerificationError(BlotterError):
    """Newly written data failed verification and was not committed."""


class StageFailed(BlotterError):
    """A named stage of a job failed; the original error is the cause."""

    def __init__(self, stage: str, cause: BaseException):
        super().__init__(f"{stage} failed: {cause}")
        self.stage = stage


def require_columns(
    df: DataFrame, required_columns: Iterable[str], dataset_name: str
) -> None:
    """Raise an ``InputError`` listing the required columns missing from ``df``, if any."""
    actual_columns = df.columns
    missing_columns = [name for name in required_columns if name not in actual_columns]
    if missing_columns:
        raise InputError(
            f"Required columns are absent from {dataset_name}: {', '.join(missing_columns)}. "
            f"Found: {', '.join(actual_columns)}."
        )
