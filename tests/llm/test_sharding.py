from collections import Counter, defaultdict

import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpora import documents, edge_case_rows, generate_text
from tillroll.llm.sharding import (
    _SlotBucketer,
    load_slot_map,
    rebalance,
    shard_documents,
    write_shards,
)


def assert_contiguous_positions(rows):
    positions_by_shard = defaultdict(list)
    for row in rows:
        positions_by_shard[row.shard].append(row.position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def assert_balanced(rows, n_shards):
    shard_bytes = Counter()
    for row in rows:
        shard_bytes[row.shard] += len((row.text or "").encode()) + 1
    assert set(shard_bytes) == set(range(n_shards))
    assert max(shard_bytes.values()) < 1.03 * min(shard_bytes.values())


def test_duplicates_are_colocated_unless_they_exceed_shard_size(spark, tmp_path):
    rows = [(n, generate_text(n // 2, 20 + n // 2 % 90)) for n in range(600)]
    rows += [(1000 + n, generate_text(-1000, 70)) for n in range(300)]
    rows += [(2000 + n, None) for n in range(400)]
    actual = shard_documents(documents(spark, rows), 8, str(tmp_path)).collect()
    assert_rows_equal([row[:2] for row in actual], rows)
    assert_contiguous_positions(actual)
    assert_balanced(actual, 8)
    assert len({(row.text, row.shard) for row in actual if row.doc_id < 1000}) == 300


def test_adding_a_shard_updates_slot_map_and_moves_few_rows(spark, tmp_path):
    docs = documents(spark, [(n, generate_text(n, 30)) for n in range(1000)])
    map_dir = str(tmp_path)
    before = shard_documents(docs, 4, map_dir).collect()
    assert_rows_equal(shard_documents(docs.repartition(2), 4, map_dir), before)
    assert load_slot_map(spark, map_dir).version == 1

    after = shard_documents(docs, 5, map_dir).collect()
    assert_balanced(after, 5)
    original_shards = {row.doc_id: row.shard for row in before}
    assert sum(original_shards[row.doc_id] != row.shard for row in after) < 230
    assert [load_slot_map(spark, map_dir, version).n_shards for version in (1, 2)] == [
        4,
        5,
    ]


def test_removing_a_shard_moves_only_its_slots():
    before = rebalance([-1] * 600, [7] * 600, 4, 0.01)
    after = rebalance(before, [7] * 600, 3, 0.01)
    assert Counter(after) == {0: 200, 1: 200, 2: 200}
    assert all(old in (3, new) for old, new in zip(before, after))


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_every_row_is_written_once(spark, tmp_path, rows):
    docs = documents(spark, rows)
    sharded_df = shard_documents(docs, 3, str(tmp_path / "map"))
    assert sharded_df.columns == docs.columns
    write_shards(sharded_df, str(tmp_path / "shards"))
    actual = (
        spark.read.schema(sharded_df.schema).parquet(str(tmp_path / "shards")).collect()
    )
    assert_rows_equal([row[:4] for row in actual], rows)
    assert_contiguous_positions(actual)


def test_positions_stay_contiguous_when_slots_are_split_by_size(spark, tmp_path):
    docs = documents(
        spark, [(n, f"text {n} " * 20) for n in range(400)] + edge_case_rows()
    )
    actual = shard_documents(docs, 3, str(tmp_path), n_slots=8, lane_bytes=1).collect()
    assert len(actual) == docs.count()
    assert_contiguous_positions(actual)


def test_bucket_size_and_count_are_bounded_at_100_tb():
    slot_bytes = [33 * 10**12] + [67 * 10**12 // 4095] * 4095
    bucketer = _SlotBucketer(
        [size // 2000 for size in slot_bytes], slot_bytes, 256 << 20
    )
    assert max(size / count for size, count in zip(slot_bytes, bucketer.counts)) < 400e6
    assert sum(bucketer.counts) < 275_000
