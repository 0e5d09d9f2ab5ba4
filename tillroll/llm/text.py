"""Whitespace tokenization helpers for Spark expressions and for Arrow batches inside tasks."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Bytes of text a task processes at once. Its intermediate arrays are tens of times larger.
SLICE_BYTES = 1 << 19


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


@dataclass(frozen=True)
class Words:
    """The flattened words of several texts. ``owner`` holds the row index of each word's text."""

    values: pa.Array
    owner: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        values = word_lists.flatten()
        is_nonempty = pc.binary_length(values).to_numpy() > 0
        row_indices = pc.list_parent_indices(word_lists).to_numpy()[is_nonempty]
        return cls(
            values.filter(is_nonempty),
            row_indices,
            np.bincount(row_indices, minlength=len(texts)),
        )

    @property
    def offsets(self) -> np.ndarray:
        """The start offset of each text, followed by the end offset of the last one."""
        return lengths_to_offsets(self.counts)

    def joined(self, positions: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Split the words at ``positions`` into groups of ``lengths`` and join each with spaces."""
        word_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), self.values.take(positions)
        )
        return pc.binary_join(word_lists, pa.scalar(" ", self.values.type))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at 0 and ending at their sum."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true inside any half-open interval."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def dense_ids(values: pa.Array | np.ndarray) -> np.ndarray:
    """Dictionary-encode values as consecutive ids from 0, so equal values share an id."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``target_bytes`` of ``text``."""
    for batch in batches:
        for start, end in _slice_bounds(batch["text"], target_bytes):
            yield batch.slice(start, end - start)


def score_texts(score_fn: Callable[[pa.Array], np.ndarray], text: Column) -> Column:
    """Apply a vectorized scoring function to a text column, one slice at a time."""

    @F.arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for start, end in _slice_bounds(texts, SLICE_BYTES):
            scores[start:end] = score_fn(texts[start:end])
        return pa.array(scores)

    return score_udf(text)


def _slice_bounds(texts: pa.Array, target_bytes: int) -> Iterator[tuple[int, int]]:
    byte_lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(byte_lengths)[:-1] // target_bytes, prepend=-1)
    ).tolist()
    return zip(starts, [*starts[1:], len(texts)])
