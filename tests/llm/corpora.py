"""Small test corpora. All texts, URLs and labels are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.frames import column

# Names that the operators use for their internal temporary columns.
COLLIDING_COLUMNS = (
    "row",
    "key",
    "id",
    "salt",
    "salts",
    "node",
    "bucket",
    "value",
    "cut",
    "tie",
    "a.b",
)

_SYLLABLES = "ka lo mi ne su ra ti vo be du fa ge é ñu ße 語".split()


def generate_prose(seed: object, num_words: int) -> str:
    """Generate deterministic pseudo-words arranged in sentences and lines."""
    rng = random.Random(str(seed))
    return "".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0]
        for _ in range(num_words)
    ).strip()


def generate_low_quality_text(seed: int) -> str:
    """Generate text with one of four quality defects, selected by ``seed``."""
    words = generate_prose(("junk", seed), 80 + seed).split()
    variants = (
        "### ".join(words),
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(word for word in words[:8] for _ in range(20)),
    )
    return variants[seed % 4]


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame with three partitions from the given rows."""
    return spark.createDataFrame(list(rows), schema).repartition(3)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame of document IDs and texts, plus ``COLLIDING_COLUMNS``."""
    return with_colliding_columns(make_df(spark, "doc_id long, text string", rows))


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``COLLIDING_COLUMNS``, with its own name as its value."""
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in COLLIDING_COLUMNS))


def assert_colliding_columns_preserved(result_df: DataFrame) -> None:
    """Assert that the columns in ``COLLIDING_COLUMNS`` are unchanged."""
    assert {
        tuple(row)
        for row in result_df.select(*map(column, COLLIDING_COLUMNS)).collect()
    } == {COLLIDING_COLUMNS}


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find(src), find(dst)))
        parent[high] = low
    return {node: find(node) for node in parent}


def write_datasets(data_dir: Path, empty: bool = False) -> str:
    """Write the four corpus datasets with nulls, duplicates, and empty and long values, or no rows if ``empty``."""
    shared_text = generate_prose("shared", 70)
    texts = [generate_prose(i, 60 + 7 * i) for i in range(40)] + [
        generate_low_quality_text(i) for i in range(24)
    ]
    texts += [
        None,
        "",
        " \t\n",
        "one",
        "a b a b a b",
        "x\n\nx\n \n \nx\r\ny",
        "😀 a\u00a0b\u2003c\x1cd <&>",
        generate_prose("long", 30_000),
    ]
    texts += [
        texts[3],
        texts[3],
        texts[30] + " end",
        f"{texts[5]}é{shared_text}",
        f"{generate_prose('other', 90)}è{shared_text}",
        "z" * 3000,
    ]
    sources = ["web", "Web", None, "", "books", "é", "😀", "\uffff", "web", "web"]
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "http://com",
        "http://com/",
        "HTTP://WWW.Example.COM/en/a?x=/es/",
        "https://a.example.com/en/",
        "https://example.com/EN/",
        "https://notexample.com/en/x",
        "https://example.com/en",
        "http://x.net/es/#y",
        "http://x.net?/fr/",
        "http://x.net:80/fr/",
        "http://É.net/fr/\n",
        "x://.net/es/://com/",
        "http://www.example.com.evil.org/en/",
        "http://a.www.example.com/en/",
    ]
    bodies = [
        None,
        "",
        "é" * 500,
        "é" * 500,
        "x" * 999,
        "x" * 999,
        "\r\n\r\nWARC/1.1\r\n" * 100,
        "é" * 500,
        generate_prose("page", 9000),
    ]
    vectors = [
        [1.0, 0.0],
        [1.0, 0.0],
        [1.0, 0.3],
        [1.0, 0.7],
        [0.0, 0.0],
        None,
        [1.0, None],
        [float("nan"), 1.0],
        [],
        [1.0, 0.0],
    ]
    tables = {
        "documents": {
            "doc_id": pa.array([3 * i - 5 for i in range(len(texts))], pa.int64()),
            "text": pa.array(texts, pa.string()),
            "lang": pa.array(["en", None] * (len(texts) // 2), pa.string()),
            "source": pa.array(
                [sources[i % len(sources)] for i in range(len(texts))], pa.string()
            ),
            "n_chars": pa.array(
                [text and len(text) or None for text in texts], pa.int64()
            ),
        },
        "labels": {
            "doc_id": pa.array(
                [3 * i - 5 for i in range(64)] + [1000, 1001], pa.int64()
            ),
            "quality": pa.array([1] * 40 + [0] * 24 + [None, 1], pa.int32()),
        },
        "pages": {
            "page_id": pa.array(range(-2, len(urls) - 2), pa.int64()),
            "url": pa.array(urls, pa.string()),
            "html": pa.array(bodies * 2, pa.string()),
        },
        "embeddings": {
            "vec_id": pa.array(range(len(vectors)), pa.int64()),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
            "label": pa.array([0] * (len(vectors) - 1) + [None], pa.int32()),
        },
    }
    for name, columns in tables.items():
        pq.write_table(
            pa.table(columns).slice(0, 0 if empty else None),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
