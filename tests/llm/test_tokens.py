import os
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import assert_rows_equal
from tests.llm.corpora import documents, edge_case_rows, generate_text
from tillroll.llm.encoder import Encoder
from tillroll.llm.tokens import ids_checksum, read_tokens, write_tokens

TEXT_FRAGMENTS = [
    *" \n\t\x1c\x85  '.,<×éß中😀́",
    "  ",
    "'s",
    "don",
    "42",
    "<|endoftext|>",
]


def tokenizer_path(name="byte_bpe_50k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_splitting_preserves_token_ids(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoder = Encoder(tokenizer.to_str(), end_id=2)
    fragments = (
        st.sampled_from(TEXT_FRAGMENTS)
        | st.sampled_from([" a", "\n"])
        | st.text(max_size=2)
    )

    @settings(deadline=None, max_examples=500, suppress_health_check=list(HealthCheck))
    @given(st.lists(st.lists(fragments).map("".join), min_size=1, max_size=3))
    def assert_matches_tokenizer(texts):
        ids, lengths = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids + [2] for text in texts
        ]
        assert ids.tolist() == sum(expected, [])
        assert lengths.tolist() == list(map(len, expected))

    assert_matches_tokenizer()


@pytest.mark.parametrize(
    "encoding, stored_as",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_round_trip_and_parquet_layout(spark, tmp_path, encoding, stored_as):
    rows = [(n * 37 % 600, generate_text(n)) for n in range(600)] + edge_case_rows()
    size_options = {
        "text_bytes_per_file": 16 * 2**18,
        "row_group_bytes": 20_000,
        "page_bytes": 4_000,
    }
    write_tokens(
        documents(spark, rows),
        str(tmp_path),
        tokenizer_path(),
        2,
        encoding,
        **size_options,
    )

    tokens_df = read_tokens(spark, str(tmp_path))
    actual = tokens_df.withColumn("crc", ids_checksum(tokens_df["ids"])).collect()
    actual.sort(key=lambda row: row.start)
    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = [(row[0], tokenizer.encode(row[1] or "").ids + [2]) for row in rows]
    assert_rows_equal([(row.doc_id, row.ids) for row in actual], expected)
    assert [row.doc_id for row in actual[:602]] == [None, None, *range(600)]
    assert [row.start + row.n_tokens for row in actual] == [
        *accumulate(len(r.ids) for r in actual)
    ]
    assert all(
        row.crc == zlib.crc32(struct.pack(f"<{row.n_tokens}I", *row.ids))
        for row in actual
    )

    footers = [
        pq.read_metadata(path) for path in sorted(tmp_path.glob("tokens/*.parquet"))
    ]
    assert len(footers) > 1 and all(footer.num_row_groups > 1 for footer in footers)
    ids_chunk = footers[0].row_group(0).column(4)
    assert (
        stored_as in ids_chunk.encodings
        and ids_chunk.has_offset_index
        and ids_chunk.has_column_index
    )
    lookup_df = tokens_df.where("doc_id = 7").select("start")
    plan = lookup_df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(doc_id,7)" in plan and "ids:array" not in plan


def test_empty_input_round_trip(spark, tmp_path):
    write_tokens(documents(spark, []), str(tmp_path), tokenizer_path(), 2)
    assert read_tokens(spark, str(tmp_path)).collect() == []
