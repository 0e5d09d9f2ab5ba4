"""Integration tests for the built-in queries and the corpus pipeline on the sample tables."""

import hashlib
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import documents, edge_case_rows, split_words
from tests.llm.test_pii import reference_spans
from tests.llm.test_simhash import reference_fingerprint
from tests.llm.test_substrings import reference_substring_removal
from tillroll.llm import queries, queries_sql
from tillroll.storage import stage_as_parquet


@pytest.fixture(scope="module")
def rows(sf_dir):
    table = pq.read_table(f"{sf_dir}/documents.parquet")
    return list(
        zip(*table.select(["doc_id", "text", "lang", "source"]).to_pydict().values())
    )


@pytest.fixture(scope="module")
def leaked(sf_dir, rows):
    def normalize(text):
        return f" {' '.join(re.findall(r'\w+', text.lower()))} "

    items = list(
        map(normalize, pq.read_table(f"{sf_dir}/benchmark.parquet")["text"].to_pylist())
    )
    return {row[0] for row in rows if any(map(normalize(row[1]).__contains__, items))}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_pii_spans_match_reference(spark, sf_dir, rows):
    def summarize_spans(text):
        spans = reference_spans(text)
        counts = Counter(pii_type for pii_type, _, _ in spans)
        serialized = ",".join(
            f"{pii_type}:{start}:{end}" for pii_type, start, end in spans
        )
        return *(
            counts[pii_type] for pii_type in ("email", "ip", "card", "phone")
        ), sha256(serialized)

    result_df = queries.personal_data(spark, sf_dir).drop("spans")
    assert_rows_equal(result_df, [(row[0], *summarize_spans(row[1])) for row in rows])


def test_simhash_fingerprints_match_reference(spark, sf_dir, rows):
    result_df = (
        queries.near_duplicates(spark, sf_dir)
        .where("doc_id < 100")
        .drop("component_id")
    )
    expected = [
        (n, f"{reference_fingerprint(text) % 2**64:016x}")
        for n, text, *_ in rows
        if n < 100
    ]
    assert_rows_equal(result_df, expected)


def test_substring_dedup_matches_reference_and_sql(spark, sf_dir, rows):
    expected = [
        (*counts, sha256(deduped))
        for *counts, deduped in reference_substring_removal(rows, 35)
    ]
    result_df = queries.repeated_substrings(spark, sf_dir)
    assert_rows_equal(result_df, expected)
    assert_matches_sql(result_df, queries_sql.SUBSTRING_DEDUP_SQL, sf_dir)


def test_source_mix_meets_weighted_targets(spark, sf_dir, rows):
    source_by_id = {row[0]: row[3] for row in rows}
    sizes = Counter()
    sampled_sizes = Counter()
    targets = {}
    results = queries.source_mix(spark, sf_dir).collect()
    assert_rows_equal(
        [row[:2] for row in results],
        [(row[0], len(split_words(row[1]))) for row in rows],
    )
    for row in results:
        sizes[source_by_id[row.doc_id]] += row.size
        sampled_sizes[source_by_id[row.doc_id]] += row.taken
        targets[source_by_id[row.doc_id]] = row.target
        assert row.taken <= 3 * row.size

    weights = {source: i % 3 + 1 for i, source in enumerate(sorted(sizes))}
    words_per_weight = max(
        targets[source] / weight for source, weight in weights.items()
    )
    assert targets == pytest.approx(
        {s: min(3 * sizes[s], words_per_weight * weights[s]) for s in sizes}
    )
    assert sum(targets.values()) == pytest.approx(sizes.total())
    for source, target in targets.items():
        max_doc_size = max(
            row.size for row in results if source_by_id[row.doc_id] == source
        )
        assert abs(sampled_sizes[source] - target) <= max_doc_size / 2


def test_benchmark_overlaps_match_contaminated_ids(spark, sf_dir, leaked):
    assert {
        row.doc_id for row in queries.benchmark_overlaps(spark, sf_dir).collect()
    } == leaked


@pytest.mark.parametrize(
    "query, label, folds, fold, accuracy",
    [
        (queries.quality_scores, "quality", 4, 2, 0.98),
        (queries.toxicity_scores, "toxic", 5, 0, 0.94),
    ],
)
def test_held_out_accuracy(spark, sf_dir, rows, query, label, folds, fold, accuracy):
    predictions = {row.doc_id: row for row in query(spark, sf_dir).collect()}
    assert len(predictions) == len(rows)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % n) % folds == fold)
        for n, row in predictions.items()
    )
    label_rows = pq.read_table(f"{sf_dir}/labels.parquet").to_pylist()
    held_out_rows = [row for row in label_rows if predictions[row["doc_id"]].held_out]
    n_correct = sum(
        predictions[row["doc_id"]].predicted == row[label] for row in held_out_rows
    )
    assert n_correct >= accuracy * len(held_out_rows)


def test_each_pipeline_stage_produces_expected_output(spark, sf_dir, rows, leaked):
    docs = documents(spark, rows + edge_case_rows())
    stage_outputs = []
    for _, stage_fn in corpus_pipeline.STAGES:
        result_df = stage_as_parquet(stage_fn(spark, docs, sf_dir))
        assert result_df.columns == docs.columns
        docs = result_df
        stage_outputs.append(docs.collect())
    filtered, deduped, decontaminated, mixed, sharded = (
        Counter(row[:2] for row in output) for output in stage_outputs
    )

    label_rows = pq.read_table(f"{sf_dir}/labels.parquet").to_pylist()
    accepted_ids = {doc_id for doc_id, _ in filtered}
    assert (
        sum((row["doc_id"] in accepted_ids) != row["quality"] for row in label_rows)
        < len(label_rows) / 100
    )
    assert deduped < filtered and len({text for _, text in deduped}) == deduped.total()
    assert (
        set(decontaminated)
        == {row for row in deduped if row[0] not in leaked}
        != set(deduped)
    )
    assert set(mixed) < set(decontaminated) and set(mixed.values()) == {1, 2, 3}
    assert sharded == mixed
    assert (
        len({(row.shard, row.position) for row in stage_outputs[-1]}) == mixed.total()
    )


def test_pipeline_handles_empty_tables(spark, sf_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet", "benchmark.parquet"):
        pq.write_table(pq.read_table(f"{sf_dir}/{name}")[:0], tmp_path / name)
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns[-2:] == ["shard", "position"] and result_df.isEmpty()
