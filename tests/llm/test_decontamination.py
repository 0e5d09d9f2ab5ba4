import random
import re
from itertools import combinations

import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpora import documents, edge_case_rows, generate_text, table
from tillroll.llm.decontamination import OverlapRule, drop_contaminated, find_overlaps

BENCHMARK_WORDS = [f"w{n}" for n in range(40)]


def build_benchmark_df(spark, items):
    return table(spark, items, item_id="int64", text="string")


def has_overlap(text, item):
    """Return whether any alignment has at least 13 matching words in a 16-word window."""
    doc_words, item_words = (re.findall(r"[^\W_]+", s.lower()) for s in (text, item))
    for offset in range(-len(item_words), len(doc_words)):
        aligned = enumerate(item_words, offset)
        matches = [
            0 <= i < len(doc_words) and doc_words[i] == word for i, word in aligned
        ]
        if any(sum(matches[i : i + 16]) >= 13 for i in range(len(matches))):
            return True
    return False


def test_finds_offsets_of_exact_edited_and_short_passages(spark):
    edited_words = [
        word if n % 6 != 3 else "other" for n, word in enumerate(BENCHMARK_WORDS)
    ]
    short_item = "one two three four five six seven eight nine"
    rows = [
        (1, f"{generate_text(1, 25)} {' '.join(BENCHMARK_WORDS)} {generate_text(2)}"),
        (2, ",\n".join(edited_words).upper()),
        (3, f"{generate_text(3, 20_000)} {' '.join(BENCHMARK_WORDS[10:23])}"),
        (4, " ".join(BENCHMARK_WORDS[10:22])),
        (5, f"say {short_item}"),
        (6, short_item.replace("nine", "ten")),
        (None, " ".join(BENCHMARK_WORDS)),
        (None, " ".join(BENCHMARK_WORDS)),
        *edge_case_rows(),
    ]
    items = [
        (0, " ".join(BENCHMARK_WORDS)),
        (0, " ".join(BENCHMARK_WORDS)),
        (None, short_item),
        (2, None),
        (3, ""),
        (4, "an"),
    ]
    docs = documents(spark, rows)
    benchmark = build_benchmark_df(spark, items)
    assert_rows_equal(
        find_overlaps(docs, benchmark).drop("text_hash"),
        [
            (1, 0, 25, 0, 40),
            (2, 0, 0, 0, 39),
            (3, 0, 20_000, 10, 13),
            (5, None, 1, 0, 9),
            (None, 0, 0, 0, 40),
        ],
    )
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert_rows_equal(
        clean_df.select("doc_id"), [(4,), (6,), *(row[:1] for row in edge_case_rows())]
    )


def test_detects_overlap_with_any_three_substitutions(spark):
    texts = [
        " ".join(
            "other" if i in substituted else word
            for i, word in enumerate(BENCHMARK_WORDS[:16])
        )
        for substituted in combinations(range(16), 3)
    ]
    docs = documents(spark, enumerate(texts))
    benchmark = build_benchmark_df(spark, [(0, " ".join(BENCHMARK_WORDS))])
    assert find_overlaps(docs, benchmark).count() == len(texts)


def test_saturated_filter_matches_brute_force(spark):
    rng = random.Random(0)
    texts, items = (
        [" ".join(rng.choices("ab", k=20)) for _ in range(n)] for n in (60, 5)
    )
    expected = [
        (n, m) for n in range(60) for m in range(5) if has_overlap(texts[n], items[m])
    ]
    assert 10 < len(expected) < 200
    docs = documents(spark, enumerate(texts))
    benchmark = build_benchmark_df(spark, enumerate(items))
    overlaps_df = find_overlaps(docs, benchmark, filter_cells=1)
    assert_rows_equal(overlaps_df.select("doc_id", "item_id").distinct(), expected)


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        OverlapRule(masks=("111111",))


def test_empty_benchmark_keeps_all_rows(spark):
    docs = documents(spark, edge_case_rows())
    assert drop_contaminated(docs, build_benchmark_df(spark, [])).count() == len(
        edge_case_rows()
    )
