"""Exact substring deduplication, with a compressed FM-index for each shard of the corpus.

Querying every shard with every document would be quadratic, so the corpus is sharded by content.
The anchor (minimizer) of a window is the smallest hash among its word n-grams, and a passage is a
run of windows with the same anchor. Identical windows have the same anchor, so they land in the
same shard, and a passage whose anchor occurs once in the corpus cannot repeat. Hashes are only
used for partitioning: the index compares the actual words.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.bloom import split_by_bloom_filter
from tillroll.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    with_doc_key,
    doc_join_condition,
    shuffles_released,
)
from tillroll.llm.fm_index import FMIndex
from tillroll.llm.skew import join_salted, join_skewed
from tillroll.llm.text import (
    Words,
    interval_mask,
    dense_ids,
    lengths_to_offsets,
    slice_batches,
)
from tillroll.storage import stage_as_parquet, staged

WINDOW_WORDS = 35

# Average number of distinct passages per shard. Each passage is shorter than two windows.
PASSAGES_PER_SHARD = 8192

# An odd multiplier, 2**64 over the golden ratio, for hashing sequences of words.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def remove_repeats(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    shard_passages: int = PASSAGES_PER_SHARD,
) -> DataFrame:
    """Return each ``doc_id`` with ``n_words``, ``n_removed`` and the deduplicated ``text``.

    All occurrences of a repeated window are removed, including repeats within one document or
    across duplicate rows. The remaining words are joined by single spaces. No words are removed
    from a text shorter than a window, and a null text becomes empty.

    Every row is processed in full and yields one output row, even if its id is null or duplicated.
    Other columns are ignored, and empty input gives empty output.
    """
    intervals = find_repeated_intervals(docs, window, shard_passages)
    with shuffles_released(docs.sparkSession):
        doc_intervals = _group_intervals_by_document(intervals)
    candidate_docs, unmatched_docs = split_by_bloom_filter(
        with_doc_key(docs), doc_intervals, DOC_KEY
    )
    docs_with_intervals = _join_intervals(candidate_docs, doc_intervals, "left")
    return docs_with_intervals.unionByName(
        unmatched_docs, allowMissingColumns=True
    ).mapInArrow(
        _remove_intervals, "doc_id long, n_words long, n_removed long, text string"
    )


def find_repeated_intervals(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    shard_passages: int = PASSAGES_PER_SHARD,
) -> DataFrame:
    """Return the intervals covered by repeated windows, as ``DOC_KEY``, ``start`` and ``end``.

    Word offsets are zero-based, ``end`` is exclusive, and a document's intervals may overlap.
    """
    if window < 1:
        raise ValueError(f"A window needs at least one word: {window}")
    with (
        shuffles_released(docs.sparkSession),
        staged(_find_candidate_passages(with_doc_key(docs), window)) as passages,
    ):
        with staged(_deduplicate_passages(passages)) as distinct_passages:
            matches = stage_as_parquet(
                _find_passage_repeats(distinct_passages, window, shard_passages)
            )
        return stage_as_parquet(_remap_match_offsets(passages, matches, *DOC_KEY))


def _find_candidate_passages(docs: DataFrame, window: int) -> DataFrame:
    """Return passages whose anchor occurs more than once, with their ``text`` and ``digest``."""

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _extract_anchored_passages(batch, window)
            for batch in slice_batches(batches)
        )

    schema = f"{DOC_KEY_SCHEMA}, start long, end long, anchor long, seen long"
    with staged(docs.mapInArrow(find_anchors, schema)) as intervals:
        anchor_counts = intervals.groupBy("anchor").agg(F.sum("seen").alias("seen"))
        repeated_anchors = stage_as_parquet(
            anchor_counts.where("seen > 1").select("anchor")
        )
        candidate_intervals, _ = split_by_bloom_filter(
            intervals.drop("seen"), repeated_anchors, ["anchor"]
        )
        doc_intervals = _group_intervals_by_document(
            join_salted(
                candidate_intervals,
                repeated_anchors,
                ["anchor"],
                [*DOC_KEY, "start"],
                "left_semi",
            )
        )
    candidate_docs, _ = split_by_bloom_filter(docs, doc_intervals, DOC_KEY)
    passages = _join_intervals(candidate_docs, doc_intervals, "inner").mapInArrow(
        _extract_interval_text,
        f"{DOC_KEY_SCHEMA}, offset long, anchor long, text string",
    )
    return passages.withColumns({"digest": _text_digest(), "copies": F.lit(1)})


def _find_passage_repeats(
    distinct_passages: DataFrame, window: int, shard_passages: int
) -> DataFrame:
    """Return the ``start`` and ``end`` of each repeated interval, keyed by passage ``digest``.

    Duplicate passages are indexed once. If an anchor still has more passages than fit in a shard,
    such as a common line in many different contexts, they are split into individual windows and
    sharded by window hash.
    """
    passage_counts = distinct_passages.groupBy("anchor").count()
    hot_anchors = stage_as_parquet(
        passage_counts.where(F.col("count") > shard_passages).select("anchor")
    )
    if not hot_anchors.count():
        return _search_passages(distinct_passages, window, shard_passages)

    unskewed_passages = join_skewed(
        distinct_passages, hot_anchors, ["anchor"], ["text"], "left_anti"
    )
    matches = _search_passages(unskewed_passages, window, shard_passages)
    windows = stage_as_parquet(
        join_skewed(distinct_passages, hot_anchors, ["anchor"], ["text"], "left_semi")
        .select(
            _text_digest().alias("whole"), "copies", F.split("text", " ").alias("words")
        )
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.size("words") - window)))
        .withColumn(
            "text", F.array_join(F.slice("words", F.col("offset") + 1, window), " ")
        )
        .withColumns({"anchor": F.xxhash64("text"), "digest": _text_digest()})
        .drop("words")
    )
    window_matches = stage_as_parquet(
        _search_passages(
            stage_as_parquet(_deduplicate_passages(windows)), window, shard_passages
        )
    )
    return matches.union(_remap_match_offsets(windows, window_matches, "whole"))


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    return passages.groupBy("anchor", "text").agg(F.sum("copies").alias("copies"))


def _search_passages(
    distinct_passages: DataFrame, window: int, shard_passages: int
) -> DataFrame:
    def search_shard(shard: pa.Table) -> pa.Table:
        return _search_shard(shard, window)

    n_shards = max(1, math.ceil(distinct_passages.count() / shard_passages))
    shard_id = F.pmod(F.xxhash64("anchor"), F.lit(n_shards)).alias("shard")
    shards = distinct_passages.select(
        shard_id, _text_digest().alias("digest"), "text", "copies"
    ).groupBy("shard")
    return shards.applyInArrow(search_shard, "digest binary, start long, end long")


def _remap_match_offsets(
    passages: DataFrame, matches: DataFrame, *parent_keys: str
) -> DataFrame:
    """Convert passage-relative match offsets to offsets in each text that contains the passage."""
    return join_salted(
        passages, matches, ["digest"], [*parent_keys, "offset"]
    ).selectExpr(*parent_keys, "offset + start AS start", "offset + end AS end")


def _group_intervals_by_document(intervals: DataFrame) -> DataFrame:
    """Stage one array of ``intervals`` per document. The document's length bounds its size."""
    fields = [name for name in intervals.columns if name not in DOC_KEY]
    return stage_as_parquet(
        intervals.groupBy(*DOC_KEY).agg(
            F.collect_set(F.struct(*fields)).alias("intervals")
        )
    )


def _join_intervals(docs: DataFrame, doc_intervals: DataFrame, how: str) -> DataFrame:
    return docs.join(
        doc_intervals, doc_join_condition(docs, doc_intervals), how
    ).select(docs["*"], "intervals")


def _text_digest() -> Column:
    return F.substring(F.unhex(F.sha2("text", 256)), 1, 16)


def _extract_anchored_passages(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Split a batch of texts into passages; ``seen`` counts the anchor's occurrences in each."""
    words = Words.of(batch["text"])
    ngram_size = window // 3 + 1
    ngrams_per_window = window - ngram_size + 1
    ngram_hashes = _ngram_hashes(words, ngram_size)
    anchors = _sliding_minimum(ngram_hashes, ngrams_per_window)

    window_starts = np.flatnonzero(
        words.owner[: len(anchors)] == words.owner[window - 1 :]
    )
    anchors = anchors[window_starts]
    is_start = np.diff(words.owner[window_starts], prepend=-1) != 0
    is_start[1:] |= anchors[1:] != anchors[:-1]
    # A periodic text has the same anchor throughout, so long runs are also split.
    is_start = (
        window_starts - window_starts[is_start][np.cumsum(is_start) - 1]
    ) % ngrams_per_window == 0
    is_end = np.roll(is_start, -1)
    # If the anchor slides out of the window and the run continues, it must have occurred again.
    anchor_recurs = (ngram_hashes[window_starts] == anchors) & ~is_end

    row_indices = words.owner[window_starts[is_start]]
    return pa.record_batch(
        {name: batch[name].take(row_indices) for name in DOC_KEY}
        | {
            "start": window_starts[is_start] - words.offsets[row_indices],
            "end": window_starts[is_end] + window - words.offsets[row_indices],
            "anchor": anchors[is_start],
            "seen": 1
            + np.bincount(
                np.cumsum(is_start)[anchor_recurs] - 1, minlength=len(row_indices)
            ),
        }
    )


def _ngram_hashes(words: Words, ngram_size: int) -> np.ndarray:
    encoded = words.values.cast(pa.large_binary()).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )
    word_hashes = ngram_hashes = vocab_hashes[encoded.indices.to_numpy()]
    for offset in range(1, ngram_size):
        ngram_hashes = ngram_hashes[:-1] * _HASH_MULTIPLIER + word_hashes[offset:]
    return ngram_hashes.view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _extract_interval_text(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = Words.of(batch["text"])
        row_indices, starts, ends = _word_ranges(batch, words)
        lengths = ends - starts
        positions = np.arange(lengths.sum()) + np.repeat(
            starts - lengths_to_offsets(lengths)[:-1], lengths
        )
        intervals = batch["intervals"].flatten()
        yield pa.record_batch(
            {name: batch[name].take(row_indices) for name in DOC_KEY}
            | {"offset": intervals.field("start"), "anchor": intervals.field("anchor")}
            | {"text": words.joined(positions, lengths)}
        )


def _search_shard(shard: pa.Table, window: int) -> pa.Table:
    """Index a shard, query it with its own passages, and return matches at least a window long."""
    words = Words.of(shard["text"].combine_chunks())
    passage_offsets = lengths_to_offsets(words.counts + 1)
    word_ids = np.zeros(passage_offsets[-1], np.int32)
    word_ids[np.arange(len(words.owner)) + words.owner] = dense_ids(words.values) + 1

    index = FMIndex(word_ids, doubled=shard["copies"].to_numpy() > 1)
    is_boundary = np.diff(index.matching_statistics(word_ids) >= window, prepend=False)
    starts, stops = np.flatnonzero(is_boundary).reshape(-1, 2).T
    row_indices = np.searchsorted(passage_offsets, starts, side="right") - 1
    return pa.table(
        {
            "digest": shard["digest"].take(row_indices),
            "start": starts - passage_offsets[row_indices],
            "end": stops - 1 + window - passage_offsets[row_indices],
        }
    )


def _remove_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = Words.of(batch["text"])
        _, starts, ends = _word_ranges(batch, words)
        retained_positions = np.flatnonzero(
            ~interval_mask(starts, ends, len(words.owner))
        )
        n_retained = np.bincount(words.owner[retained_positions], minlength=len(batch))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": words.counts - n_retained,
                "text": words.joined(retained_positions, n_retained),
            }
        )


def _word_ranges(batch: pa.RecordBatch, words: Words) -> tuple[np.ndarray, ...]:
    """Return the row index of each interval in a batch, and its start and end in ``words``."""
    row_indices = pc.list_parent_indices(batch["intervals"]).to_numpy()
    intervals = batch["intervals"].flatten()
    row_offsets = words.offsets[row_indices]
    return row_indices, *(
        row_offsets + intervals.field(name).to_numpy() for name in ("start", "end")
    )
