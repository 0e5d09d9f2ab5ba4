"""Exact per-document text counts, and the model feature vectors derived from them."""

import string
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillroll.llm.text import Words, interval_mask, dense_ids, slice_batches

SYMBOLS = "#*$%&|<>"

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_punctuation",
    "n_capital_words",
    "n_distinct_words",
)
FEATURE_COLUMNS = (
    "length",
    "word_length",
    "symbols",
    "punctuation",
    "capitals",
    "repetition",
    "duplicate_lines",
    "diversity",
)

# Additive smoothing: assume this many extra ordinary words to stabilize ratios for short texts.
_PRIOR_WORDS = 10
_TYPICAL_WORD_LENGTH = 5
# Repetition occurs in whole lines, and one duplicated line can dominate a short text. Repetition
# ratios are therefore smoothed as if each text had an extra page with no repeats.
_PAGE_LINES = 20
_PAGE_WORDS = 200


def compute_document_statistics(
    docs: DataFrame, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``keep_cols``, then the ``COUNT_COLUMNS`` and ``FEATURE_COLUMNS`` of each text.

    ``word_chars`` counts code points in words. Lines are split on line feeds and count only if they
    contain a word; ``n_dup_lines`` counts duplicates of an earlier line. ``n_repeat_words`` counts
    words in a 5-gram that occurs at least twice in the text. All counts are 0 for a null text.
    """

    def compute_batch_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            counts = count(batch["text"])
            features = dict(zip(FEATURE_COLUMNS, counts_to_features(counts).T))
            yield pa.record_batch(
                {name: batch[name] for name in keep_cols} | counts | features
            )

    schema = docs.select(*keep_cols).schema
    for name in COUNT_COLUMNS + FEATURE_COLUMNS:
        schema.add(name, "long" if name in COUNT_COLUMNS else "double")
    return docs.select(*keep_cols, "text").mapInArrow(compute_batch_statistics, schema)


def count(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``COUNT_COLUMNS`` for an array of texts."""
    texts = texts.fill_null("")
    counts = (
        _word_counts(Words.of(texts)) | _character_counts(texts) | _line_counts(texts)
    )
    return {name: counts[name] for name in COUNT_COLUMNS}


def counts_to_features(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    """Return a row of ``FEATURE_COLUMNS`` per text: log sizes, and ratios or their square roots."""
    smoothed_words = counts["n_words"] + _PRIOR_WORDS
    smoothed_chars = counts["word_chars"] + _PRIOR_WORDS * _TYPICAL_WORD_LENGTH
    features = {
        "length": np.log(smoothed_words),
        "word_length": np.log(smoothed_chars / smoothed_words),
        "symbols": np.sqrt(counts["n_symbols"] / smoothed_chars),
        "punctuation": counts["n_punctuation"] / smoothed_chars,
        "capitals": counts["n_capital_words"] / smoothed_words,
        "repetition": counts["n_repeat_words"] / (counts["n_words"] + _PAGE_WORDS),
        "duplicate_lines": counts["n_dup_lines"] / (counts["n_lines"] + _PAGE_LINES),
        "diversity": np.log(counts["n_distinct_words"] + _PRIOR_WORDS)
        / np.log(smoothed_words),
    }
    return np.column_stack([features[name] for name in FEATURE_COLUMNS])


def _word_counts(words: Words) -> dict[str, np.ndarray]:
    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.bincount(words.owner[mask], minlength=len(words.counts))

    # Word ids are scoped to one text, so an n-gram never matches one that overlaps another text.
    word_ids = _pair_ids(words.owner, dense_ids(words.values))
    is_first = np.diff(np.maximum.accumulate(word_ids), prepend=-1) > 0
    bigram_ids = _pair_ids(word_ids[:-1], word_ids[1:])
    fourgram_ids = _pair_ids(bigram_ids[:-2], bigram_ids[2:])
    fivegram_ids = _pair_ids(fourgram_ids[:-1], word_ids[4:])
    repeat_starts = np.flatnonzero(np.bincount(fivegram_ids)[fivegram_ids] > 1)
    return {
        "n_words": words.counts,
        "n_distinct_words": count_per_text(is_first),
        "n_repeat_words": count_per_text(
            interval_mask(repeat_starts, repeat_starts + 5, len(word_ids))
        ),
        "n_capital_words": count_per_text(
            pc.utf8_is_upper(words.values).to_numpy(zero_copy_only=False)
        ),
    }


def _character_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    text_bytes = np.frombuffer(
        b"".join(texts.cast(pa.large_binary()).to_pylist()), np.uint8
    )
    row_starts = np.repeat(
        np.arange(len(texts)) * 256, pc.binary_length(texts).to_numpy()
    )
    byte_counts = np.bincount(
        row_starts + text_bytes, minlength=len(texts) * 256
    ).reshape(-1, 256)
    # Each code point has exactly one byte outside the UTF-8 continuation range.
    excluded_bytes = [*string.whitespace.encode(), *range(0x80, 0xC0)]
    return {
        "word_chars": byte_counts.sum(axis=1)
        - byte_counts[:, excluded_bytes].sum(axis=1),
        "n_symbols": byte_counts[:, list(SYMBOLS.encode())].sum(axis=1),
        "n_punctuation": byte_counts[:, list(string.punctuation.encode())].sum(axis=1),
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    row_indices = pc.list_parent_indices(line_lists).to_numpy()[has_word]
    line_ids = _pair_ids(row_indices, dense_ids(lines)[has_word])
    is_duplicate = np.diff(np.maximum.accumulate(line_ids), prepend=-1) == 0
    return {
        "n_lines": np.bincount(row_indices, minlength=len(texts)),
        "n_dup_lines": np.bincount(row_indices[is_duplicate], minlength=len(texts)),
    }


def _pair_ids(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Assign dense ids to distinct pairs in order of first occurrence."""
    return dense_ids(left << 32 | right)
