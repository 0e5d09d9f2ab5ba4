"""Read CSV files that are too large for one task, preserving line breaks in quoted fields.

Spark splits a text file into blocks, but a task cannot tell whether its block starts inside a
quoted field. Each task therefore tracks the quote state for both cases, and a pass over one summary
row per block resolves the actual state. Only the few lines of multiline records are grouped.

Each line or block is a state transition, defined by two end states: ``_ends_0`` if it starts
outside quotes, and ``_ends_1`` if it starts inside. A value of 1 means it ends inside quotes.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillroll.frames import broadcast_if_small, union_all
from tillroll.sources.csv_text import ends_inside_quotes, split_fields, parse_header
from tillroll.sources.layout import FILE_COLUMNS, IDENTITY_COLUMNS, Status, has_status
from tillroll.sources.selection import FileSelection
from tillroll.storage import checkpoint, stage_as_parquet

# An unclosed quote turns the rest of a file into one record, too large for any task. If the blocks
# that a record fully spans exceed this size, it is quarantined with only its first line.
MAX_RECORD_BYTES = 256 * 2**20

_BLOCK_KEY = ["file_id", "block"]
_QUOTE_STATES = (0, 1)
_TRACKING_COLUMNS = ("_begins_0", "_begins_1", "_records_0", "_records_1")

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class LargeCsvFiles:
    """Large CSV files from one source. The first call to either method triggers Spark jobs.

    Attributes:
        listing: The ``IDENTITY_COLUMNS`` of the files to read.
        lines: A scan that includes those files, with ``file_id``, each ``line`` without its LF,
            and the ``block`` it was read from.
    """

    listing: DataFrame
    lines: DataFrame

    def files(self) -> DataFrame:
        return self._files_and_records[0]

    def records(self) -> DataFrame:
        return self._files_and_records[1]

    @cached_property
    def _files_and_records(self) -> tuple[DataFrame, DataFrame]:
        lines = FileSelection(self.listing).prune(self.lines)
        # Materialize the lines so that block boundaries stay stable across later passes.
        tracked_lines = stage_as_parquet(_track_quote_states(lines))
        blocks = checkpoint(_resolve_block_states(tracked_lines))
        files = checkpoint(_build_file_metadata(self.listing, blocks, tracked_lines))

        # Join headers to lines by block rather than by file, so a huge file is not a hot key.
        # Staging gives Spark accurate size statistics for deciding whether to broadcast them.
        blocks_with_headers = stage_as_parquet(
            blocks.join(files.where(has_status(Status.LOADED)), "file_id")
        )
        data_rows = _assemble_records(
            tracked_lines, blocks_with_headers, FILE_COLUMNS
        ).where("record_no > 0")
        file_rows = files.withColumn("record_no", F.lit(0).cast("long"))
        fields = F.when(~F.col("runs_away"), split_fields("record"))
        return files, union_all(
            [file_rows, data_rows.withColumn("fields", fields).drop("runs_away")]
        )


def _start_quote_state(window: WindowSpec) -> Column:
    """Return the quote state at the start of each row, given that the first starts outside quotes.

    A row either preserves the state, toggles it, or resets it to a fixed value. The current state
    is therefore the last reset value, inverted once for each toggle since.
    """
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    toggle_count = F.count_if(F.expr("_ends_0 > _ends_1")).over(preceding_rows)
    reset_offset = F.when(F.expr("_ends_0 = _ends_1"), F.col("_ends_0") + toggle_count)
    last_reset_offset = F.coalesce(
        F.last(reset_offset, ignorenulls=True).over(preceding_rows), F.lit(0)
    )
    return ((last_reset_offset + toggle_count) % 2).cast("int")


def _track_quote_states(lines: DataFrame) -> DataFrame:
    """Add each line's start state and running record count, for both block start states."""

    def track_states(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        """Process only the line flags, in read order. A window would shuffle and sort the lines."""
        current_block = None
        for batch in batches:
            file_id, block, ends_0, ends_1, has_text = (
                values.to_numpy() for values in batch
            )
            output = {
                name: np.zeros(len(block), np.int64) for name in _TRACKING_COLUMNS
            }
            boundaries = (
                np.flatnonzero(
                    (file_id[1:] != file_id[:-1]) | (block[1:] != block[:-1])
                )
                + 1
            )
            for rows in np.split(np.arange(len(block)), boundaries):
                if current_block != (file_id[rows[0]], block[rows[0]]):
                    current_block = file_id[rows[0]], block[rows[0]]
                    carryover = {state: (state, 0) for state in _QUOTE_STATES}
                for assumed_state, (state, record_count) in carryover.items():
                    states = _compute_line_states(state, ends_0[rows], ends_1[rows])
                    running_counts = record_count + np.cumsum(
                        has_text[rows] * (states[:-1] == 0)
                    )
                    output[f"_begins_{assumed_state}"][rows] = states[:-1]
                    output[f"_records_{assumed_state}"][rows] = running_counts
                    carryover[assumed_state] = states[-1], running_counts[-1]
            yield pa.record_batch(output).to_struct_array()

    line = F.col("line")
    line_cols = {
        "line_id": F.monotonically_increasing_id(),
        "_ends_0": ends_inside_quotes(line).cast("int"),
        "_ends_1": ends_inside_quotes(F.concat(F.lit('"'), line)).cast("int"),
    }
    schema = ", ".join(f"{name} long" for name in _TRACKING_COLUMNS)
    flags = ("_ends_0", "_ends_1", (~line.isin("", "\r")).cast("int"))
    tracking_struct = F.arrow_udf(track_states, schema).asNondeterministic()(
        *_BLOCK_KEY, *flags
    )
    flagged_lines = lines.withColumns(line_cols)
    return flagged_lines.withColumn("_followed", tracking_struct).select(
        *flagged_lines.columns, "_followed.*"
    )


def _compute_line_states(
    initial_state: int, ends_0: np.ndarray, ends_1: np.ndarray
) -> np.ndarray:
    """Return each line's start state, as in ``_start_quote_state``, followed by the final state."""
    ends_0 = np.append(initial_state, ends_0)
    ends_1 = np.append(initial_state, ends_1)
    toggle_counts = np.cumsum(ends_0 > ends_1)
    last_reset_index = np.maximum.accumulate(
        np.where(ends_0 == ends_1, np.arange(len(toggle_counts)), 0)
    )
    return (
        ends_0[last_reset_index] + toggle_counts - toggle_counts[last_reset_index]
    ) % 2


def _resolve_block_states(tracked_lines: DataFrame) -> DataFrame:
    """Return each block's actual start state and the number of records that start before it.

    ``_runaway_in`` and ``_runaway_out`` hold the number of the record that crosses the block's
    start or end, but only if that record is too large to assemble.
    """
    end_states = [
        F.expr(
            f"max_by(if(_begins_{state} = 0, _ends_0, _ends_1), line_id) AS _ends_{state}"
        )
        for state in _QUOTE_STATES
    ]
    blocks = tracked_lines.groupBy(_BLOCK_KEY).agg(
        *end_states,
        *(
            F.max(f"_records_{state}").alias(f"_records_{state}")
            for state in _QUOTE_STATES
        ),
        F.bool_and(F.is_valid_utf8("line")).alias("_is_text"),
        F.sum(F.octet_length("line")).alias("_bytes"),
    )
    file_window = Window.partitionBy("file_id").orderBy("block")
    record_count = F.expr("if(_begins = 0, _records_0, _records_1)")
    is_spanned = record_count == 0
    record_window = Window.partitionBy("file_id", "_records_before")
    is_oversized = (
        F.sum(F.when(is_spanned, F.col("_bytes"))).over(record_window)
        > MAX_RECORD_BYTES
    )
    return (
        blocks.withColumn("_begins", _start_quote_state(file_window))
        .withColumn(
            "_records_before", F.sum(record_count).over(file_window) - record_count
        )
        .withColumn("_runaway_in", F.when(is_oversized, F.col("_records_before") - 1))
        .withColumn("_runaway_out", F.lead("_runaway_in").over(file_window))
        .select(
            *_BLOCK_KEY,
            "_begins",
            "_records_before",
            "_is_text",
            "_runaway_in",
            "_runaway_out",
        )
    )


def _assemble_records(
    tracked_lines: DataFrame, blocks: DataFrame, file_cols: Sequence[str]
) -> DataFrame:
    """Assemble the lines of ``blocks`` into numbered records, retaining ``file_cols``.

    Only multiline records are grouped. An oversized one (``runs_away``) keeps only its first line.
    """
    numbered_lines = tracked_lines.join(blocks, _BLOCK_KEY).selectExpr(
        *file_cols,
        "block",
        "line_id",
        "_records_before + if(_begins = 0, _records_0, _records_1) - 1 AS record_no",
        "if(_begins = 0, _begins_0, _begins_1) = 1 AS continues",
        "if(continues, _ends_1, _ends_0) = 1 AS breaks_off",
        "(continues OR breaks_off) AND (record_no <=> _runaway_in OR record_no <=> _runaway_out)"
        " AS runs_away",
        r"if(breaks_off OR NOT endswith(line, '\r'), line, left(line, length(line) - 1)) AS record",
    )
    single_line_records = numbered_lines.where(
        "NOT continues AND NOT breaks_off AND record != ''"
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "line_id", "record")))
    multiline_records = (
        numbered_lines.where("if(continues, NOT runs_away, breaks_off)")
        .groupBy(*file_cols, "record_no", "runs_away")
        .agg(F.array_join(sorted_lines["record"], "\n").alias("record"))
    )
    return single_line_records.select(multiline_records.columns).union(
        multiline_records
    )


def _build_file_metadata(
    listing: DataFrame, blocks: DataFrame, tracked_lines: DataFrame
) -> DataFrame:
    """Build the files DataFrame.

    A file is unreadable if it is not valid UTF-8, if its header exceeds ``MAX_RECORD_BYTES``, or if
    it changed after being listed and therefore has no blocks.
    """
    readable_flags = blocks.groupBy("file_id").agg(
        F.bool_and("_is_text").alias("_readable")
    )
    files = listing.join(readable_flags, "file_id", "left")
    first_blocks = blocks.where("_records_before <= 1")
    first_blocks = broadcast_if_small(first_blocks, first_blocks.count())
    headers = _assemble_records(tracked_lines, first_blocks, ["file_id"]).where(
        "record_no = 0"
    )
    header_expr = "if(_readable AND runs_away IS NOT TRUE, coalesce(record, ''), NULL)"
    files_with_headers = files.join(headers, "file_id", "left")
    return parse_header(
        files_with_headers.selectExpr(
            *IDENTITY_COLUMNS, f"{header_expr} AS header_record"
        )
    )
