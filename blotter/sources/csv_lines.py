"""Track quote state line by line in large CSV files, within the task that reads each split."""

import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from blotter.sources.csv_syntax import ends_in_quotes_sql

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NOT_EMPTY = r"line NOT IN ('', '\r')"

_LINE_COLUMNS = ["file", "split", "line_no", "line"]
_STATE_COLUMNS = ["open_before", "open_after", "ends", "ended_before"]
_NUMBERED_LINE_SCHEMA = """
    file STRING, split BIGINT, line_no BIGINT, line STRING, open_before ARRAY<BIGINT>,
    open_after ARRAY<BIGINT>, ends ARRAY<BIGINT>, ended_before ARRAY<BIGINT>"""


def number_lines(text_df: DataFrame) -> DataFrame:
    """Number the lines of a text scan and add their per-split parser state, without a shuffle.

    Each state is a pair: one value assumes the split starts outside quotes, the other inside.
    ``open_before`` and ``open_after`` are 1 inside quotes, ``ends`` is 1 if the line ends a record,
    and ``ended_before`` counts the records ended earlier in the split. Invalid UTF-8 bytes are
    replaced with U+FFFD, consistent with whole-file reads.
    """
    lines = text_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS line_no",
        "make_valid_utf8(value) AS line",
        f"int({ends_in_quotes_sql('value', False)}) AS from_outside",
        f"int({ends_in_quotes_sql('value', True)}) AS from_inside",
    )
    return lines.selectExpr("*", f"int({NOT_EMPTY}) AS has_text").mapInArrow(
        _track_quote_state, _NUMBERED_LINE_SCHEMA
    )


def _track_quote_state(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current_split = None
    for split, lines in _iter_split_batches(batches):
        if split != current_split:
            current_split = split
            in_quotes = np.array([[0], [1]])
            record_count = 0
        open_after = _compute_quote_state(lines, in_quotes)
        open_before = np.hstack([in_quotes, open_after[:, :-1]])
        ends_record = (1 - open_after) * lines["has_text"].to_numpy()
        running_count = record_count + np.cumsum(ends_record, axis=1)
        state = map(
            _to_state_pairs,
            (open_before, open_after, ends_record, running_count - ends_record),
        )
        yield pa.record_batch(
            [*lines.select(_LINE_COLUMNS).columns, *state],
            _LINE_COLUMNS + _STATE_COLUMNS,
        )
        in_quotes = open_after[:, -1:]
        record_count = running_count[:, -1:]


def _iter_split_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Slice batches at input split boundaries, yielding ``((file, split), batch)`` pairs."""
    for batch in filter(len, batches):
        file_ids = batch["file"].dictionary_encode().indices
        splits = batch["split"]
        boundaries = (
            np.flatnonzero(np.diff(file_ids.to_numpy()) | np.diff(splits.to_numpy()))
            + 1
        )
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            yield (batch["file"][start].as_py(), splits[start].as_py()), batch[
                start:end
            ]


def _compute_quote_state(lines: pa.RecordBatch, in_quotes: np.ndarray) -> np.ndarray:
    """Compute the quote state after each line.

    A line preserves, toggles or resets the state to a fixed value. The result is the value at the
    last reset (or ``in_quotes`` if there is none) with all subsequent toggles applied.
    """
    from_outside = lines["from_outside"].to_numpy()
    from_inside = lines["from_inside"].to_numpy()
    toggles = np.cumsum(from_outside > from_inside)
    last_reset = np.maximum.accumulate(
        np.where(from_outside == from_inside, np.arange(len(lines)), -1)
    )
    return (
        np.where(last_reset >= 0, (from_outside + toggles)[last_reset], in_quotes)
        + toggles
    ) % 2


def _to_state_pairs(states: np.ndarray) -> pa.ListArray:
    offsets = np.arange(0, states.size + 1, 2, dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, states.T.ravel())
