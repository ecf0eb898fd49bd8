"""Small synthetic corpora for tests."""

import random
from pathlib import Path

import duckdb
from tokenizers import Tokenizer

from spokelake.llm.tokens import get_tokenizer_path

SYLLABLES = "th er an re on at en ing ou ble tion ly és ün ña".split()
# Column names that collide with the operators' internal or output columns.
CONFLICTING_COLUMNS = """
    score string, class_id string, text_key string, document string, kept string, size string,
    shard string, spans string, row string, `a.b` string, contaminated string, start string"""


def generate_text(seed, num_words):
    """Generate synthetic text. Different seeds share no phrases of significant length."""
    rng = random.Random(seed)

    def generate_word():
        stem = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        return stem + rng.choice([""] * 12 + [",", "."])

    return " ".join(generate_word() for _ in range(num_words))


def make_edge_case_documents():
    """Return (id, text) rows with nulls, blanks, duplicates, special characters and long text."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t "),
        (None, generate_text("no id", 30)),
        (None, None),
        (5, generate_text("repeated row", 40)),
        (5, generate_text("repeated row", 40)),
        (6, generate_text("one id", 25)),
        (6, generate_text("two texts", 25)),
        (-7, "😀 \x00 \ufeffmark\u00a0  it's\n\nnot <|endoftext|>.\n  日本語 の  "),
        (2**62, generate_text("long", 60_000)),
        (9, "x" * 30_000),
    ]


def documents(spark, rows, partitions=3):
    """Build a DataFrame from (id, text) rows, adding standard and conflicting corpus columns."""
    df = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(
        partitions
    )
    extra_cols = [
        f"'extra' AS {column.split()[0]}" for column in CONFLICTING_COLUMNS.split(",")
    ]
    standard_cols = [
        "string(NULL) AS lang",
        "'web' AS source",
        "bigint(length(text)) AS n_chars",
    ]
    return df.selectExpr("*", *standard_cols, *extra_cols)


def encode_texts(texts, name="byte_bpe_50k.json"):
    """Tokenize each text in full and return its token IDs."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def query(source, sql):
    """Run DuckDB SQL against the corpus tables in ``source`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(source).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()
