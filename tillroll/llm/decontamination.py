"""Detect benchmark passages in training documents, allowing for word substitutions.

A spaced seed hashes the words at a mask's 1 positions and ignores those at its 0 positions (Ma,
Tromp and Li, 2002). Document seeds are joined to benchmark seeds, and each hit is verified by
comparing the surrounding words. Before the join, a fixed-size Bloom filter drops nearly all corpus
seeds map-side, which avoids shuffling the texts and most non-matching seeds.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.corpus import DOC_KEY, with_doc_key, exclude_documents
from tillroll.llm.skew import join_skewed
from tillroll.storage import stage_as_parquet

TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Number of 64-bit cells in the Bloom filter, which also bounds the broadcast row count. Sized for
# benchmarks of up to a few million words; larger ones only raise the false positive rate.
BLOOM_FILTER_CELLS = 1 << 19

# Approximate size of a seed row with its context window, measured in narrow rows.
_SEED_ROW_WEIGHT = 6


@dataclass(frozen=True)
class OverlapRule:
    """Two texts overlap if ``window`` aligned words have at most ``max_substitutions`` mismatches.

    Positions past the end of either text count as mismatches, so by default 13 consecutive matching
    words are enough. Raises ``ValueError`` if the masks could miss such an overlap.
    """

    window: int = 16
    max_substitutions: int = 3
    masks: tuple[str, ...] = ("11010111", "11100010011")

    def __post_init__(self):
        if not 0 <= self.max_substitutions < self.window <= 31:
            raise ValueError(
                "A window has at most 31 words, of which not all may be substituted"
            )
        placements = [
            {shift + offset for offset in offsets}
            for offsets in self.offsets
            for shift in range(self.window - offsets[-1])
        ]
        for mismatches in combinations(range(self.window), self.max_substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"The masks miss an overlap with substitutions at {mismatches}"
                )

    @property
    def offsets(self) -> list[list[int]]:
        """The positions of the 1s in each mask."""
        return [
            [pos for pos, bit in enumerate(mask) if bit == "1"] for mask in self.masks
        ]

    @property
    def reach(self) -> int:
        """The maximum number of words by which a window can start before a seed it contains."""
        return self.window - min(map(len, self.masks))


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    filter_cells: int = BLOOM_FILTER_CELLS,
) -> DataFrame:
    """Return one row per alignment of a document with a benchmark item (``item_id``, ``text``).

    Each row has the document's ``DOC_KEY``, the ``item_id``, the zero-based position of the first
    matching word in each text (``doc_start``, ``item_start``) and the number of words from the
    first match to the last (``n_words``).

    Words are runs of letters and digits, compared case-insensitively. An item shorter than the
    minimum overlap must match in full. Items that are null or shorter than every mask are not
    specific enough and never match. Duplicate rows in either input are reported once, and null ids
    are preserved. Texts are not truncated, other columns are ignored, and the result is empty if
    either input is empty.
    """
    items = benchmark.select("item_id", _padded_word_hashes(rule, 1).alias("words"))
    item_seeds = stage_as_parquet(
        _generate_seeds(items, rule).select(
            "seed",
            "item_id",
            F.col("at").alias("item_at"),
            _context_window(rule).alias("item_words"),
            (F.size("words") - rule.reach - rule.window).alias("item_length"),
        )
    )
    cell, bits = _bloom_filter_entry(filter_cells)
    bloom_filter = item_seeds.groupBy(cell.alias("cell")).agg(
        F.bit_or(bits).alias("bits")
    )

    hashed_docs = with_doc_key(docs).select(
        *DOC_KEY, _padded_word_hashes(rule, 0).alias("words")
    )
    might_contain = (cell == F.col("cell")) & (F.col("bits").bitwiseAND(bits) == bits)
    doc_seeds = _generate_seeds(hashed_docs, rule).join(
        F.broadcast(bloom_filter), might_contain, "left_semi"
    )
    probes = doc_seeds.select(
        *DOC_KEY, "seed", "at", _context_window(rule).alias("doc_words")
    )
    hits = join_skewed(
        probes, item_seeds, ["seed"], [*DOC_KEY, "at"], row_weight=_SEED_ROW_WEIGHT
    )
    alignments = _verify_hits(hits, rule).groupBy(
        *DOC_KEY, "item_id", (F.col("at") - F.col("item_at")).alias("shift")
    )
    spans = alignments.agg(
        F.min("first").alias("doc_start"), F.max("last").alias("last")
    )
    return spans.selectExpr(
        *DOC_KEY,
        "item_id",
        "doc_start",
        "doc_start - shift AS item_start",
        "last - doc_start + 1 AS n_words",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop documents that overlap a benchmark item. Null and empty texts are retained."""
    return exclude_documents(docs, find_overlaps(docs, benchmark, rule))


def _padded_word_hashes(rule: OverlapRule, pad_value: int) -> Column:
    """Hash each word and pad both ends. ``pad_value`` must differ between the two tables."""
    words = F.regexp_extract_all(
        F.lower(F.coalesce("text", F.lit(""))), F.lit(TOKEN_PATTERN), F.lit(0)
    )
    padding = F.lit(pad_value).cast("long")
    return F.concat(
        F.array_repeat(padding, rule.reach),
        F.transform(words, lambda word: F.xxhash64(word)),
        F.array_repeat(padding, rule.window),
    )


def _generate_seeds(df: DataFrame, rule: OverlapRule) -> DataFrame:
    """Explode to one row per mask and word position (``at``), with the ``seed`` starting there."""

    def seed_sql(mask_index: int, offsets: list[int]) -> str:
        seed_words = (f"words[at + {rule.reach + offset}]" for offset in offsets)
        return f"xxhash64({mask_index}, {', '.join(seed_words)})"

    last_position = f"greatest(size(words) - {rule.reach + rule.window + 1}, 0)"
    seeds = ", ".join(
        seed_sql(mask_index, offsets) for mask_index, offsets in enumerate(rule.offsets)
    )
    with_positions = df.selectExpr("*", f"explode(sequence(0, {last_position})) AS at")
    return with_positions.selectExpr("*", f"explode(array({seeds})) AS seed")


def _context_window(rule: OverlapRule) -> Column:
    return F.slice("words", F.col("at") + 1, rule.reach + rule.window)


def _bloom_filter_entry(filter_cells: int) -> tuple[Column, Column]:
    """Return a seed's Bloom filter cell and a mask of four bits selected by its top 24 bits."""
    bits = (
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in (40, 46, 52, 58)
    )
    return F.pmod("seed", F.lit(filter_cells)), F.expr(" | ".join(bits))


def _verify_hits(hits: DataFrame, rule: OverlapRule) -> DataFrame:
    """Keep hits in a matching window and add the ``first`` and ``last`` matched word positions."""
    equal_bits = " | ".join(
        f"IF(doc_words[{index}] = item_words[{index}], {1 << index}L, 0L)"
        for index in range(rule.reach + rule.window)
    )
    min_matches = f"least({rule.window - rule.max_substitutions}, item_length)"
    window_masks = [
        ((1 << rule.window) - 1) << shift for shift in range(rule.reach + 1)
    ]
    matched_bits = " | ".join(
        f"IF(bit_count(equal & {mask}L) >= {min_matches}, equal & {mask}L, 0L)"
        for mask in window_masks
    )
    # explode() stops the optimizer from inlining the comparison into every window of the filter.
    compared = hits.selectExpr("*", f"explode(array({equal_bits})) AS equal")
    return (
        compared.selectExpr("*", f"{matched_bits} AS matched")
        .where("matched != 0")
        .selectExpr(
            "*",
            f"at - {rule.reach} + bit_count((matched & -matched) - 1) AS first",
            f"at - {rule.reach} + length(bin(matched)) - 1 AS last",
        )
    )
