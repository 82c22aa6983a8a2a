"""Small synthetic test corpora, including intentionally malformed text."""

import random
import re

import pyarrow as pa
from hypothesis import strategies
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = ["ta", "ri", "mo", "ne", "ka", "su", "le", "vo", "ré", "ßo", "th", "ing"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "  two   Words \n",
    "no break em space \x1c \x85 nul\x00byte",
    "漢字かな交じり文 🙂🙂 é ́ İSTANBUL ΟΔΟΣ ﬁ \U0010ffff �",
    "▁marks▁▁ ▁ <s> </s> <unk> <0x41> <|endoftext|>",
    "line\r\nline\r\nline\n\n\nline",
    "it's 1234567 #*$%&|<> ...",
    "a" + " " * 57 + "b" + " " * 15,
    "ab" * 700,
    "echo " * 80,
]

ANY_TEXT = strategies.lists(
    strategies.sampled_from(
        [*SYLLABLES, " ", " ", "   ", "\n", "▁", "A", ".", "7", "--"]
    )
    | strategies.characters(codec="utf-8"),
    max_size=60,
).map("".join)


def split_words(text):
    return WORD.findall(text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def shingles_of(text, width=5):
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - width, 0) + 1) if words else []
    return {tuple(words[start : start + width]) for start in starts}


def generate_text(seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 5))) for _ in range(n_words)
    )


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def create_docs_df(spark, rows):
    """Create a DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def edge_case_rows():
    """Return edge-case texts, a very long text, duplicate rows, null IDs and conflicting IDs."""
    rows = [*enumerate(EDGE_CASE_TEXTS), (-(2**40), generate_text("long", 30_000))]
    duplicate = (2**62, generate_text("twice", 70))
    conflicting = (2**62, generate_text("again", 70))
    return [
        *rows,
        duplicate,
        duplicate,
        conflicting,
        (None, duplicate[1]),
        (None, None),
        rows[0],
        rows[1],
    ]


def with_clashing_columns(docs_df):
    """Add columns whose names collide with the operators' internal columns or need escaping."""
    column_names = "ids SCORE kept n_words version size digest line count group walk host_key a.b c`d"
    extra_columns = {name: F.lit(f"extra {name}") for name in column_names.split()}
    return docs_df.withColumns(
        {**extra_columns, "tags": F.create_map(F.lit("k"), F.lit(1))}
    )


def sorted_rows(rows):
    return sorted(map(tuple, rows), key=repr)
