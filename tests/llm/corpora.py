"""Small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

_SYLLABLES = "an be co da el fu gi ho in ja ko lu me no pé qua ri so tu ver".split()
_COLUMN_TYPES = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "text_hash label score count size seed words at shard position spans intervals fingerprint "
    "copies target cutoff part n_words length a.b"
).split()


def generate_text(seed, n_words=120):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [". ", ".\n"]) for word in words
    ).strip()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edge_case_rows():
    """Return rows covering nulls, empty and very long texts, duplicates, and null or reused IDs."""
    return [
        (9001, None, None, None),
        (9002, "", "en", None),
        (9003, " \t\r\n\x0b\x0c ", None, "web"),
        (9004, "ÉCOLE fermée\x1c 😀", "fr", "web"),
        (9005, generate_text(9005, 30_000), "en", "web"),
        (9006, generate_text(9006), "en", "web"),
        (9006, generate_text(9006), "en", "web"),
        (9006, generate_text(9007), "en", "web"),
        (None, generate_text(9008), "en", "web"),
        (None, generate_text(9009), "en", "web"),
    ]


def documents(spark, rows):
    """Build a DataFrame from (doc_id, text[, lang, source]), plus ``CONFLICTING_COLUMN_NAMES``."""
    defaults = {"lang": "en", "source": "web"}
    records = [defaults | dict(zip(_COLUMN_TYPES, row)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(_COLUMN_TYPES)))
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def table(spark, rows, **types):
    records = [dict(zip(types, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(types.items()))
    )
