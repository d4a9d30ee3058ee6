"""Small test corpora. All text is synthetic, and some is intentionally malformed."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = "row count words lines line place start term anchor runs kept x hash ids stream".split()
VOCABULARY = [
    a + b + c for a in "bdfgklmnprst" for b in "aeiouéñ" for c in ["", *"lmnrsx", "ta"]
]


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(rng.choices(VOCABULARY, k=num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(VOCABULARY)
    return " ".join(words)


def build_rows_with_edge_cases(
    texts: list[str | None],
) -> list[tuple[int | None, str | None]]:
    """Assign IDs from 0, then append nulls, blanks, a long text, boundary IDs and duplicates."""
    rng = random.Random(99)
    duplicate_text = generate_text(rng, 50)
    unicode_text = "Ünï ☃ 😀 nbsp\u00a0joined\x00nul"
    edge_cases = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        unicode_text,
        generate_text(rng, 40_000),
    ]
    return [
        *enumerate([*texts, *edge_cases]),
        (-(2**63), generate_text(rng, 45)),
        (2**63 - 1, texts[0]),
        (None, generate_text(rng, 45)),
        *[(9_000, duplicate_text)] * 2,
        *[(9_001, text) for text in ("a lesser text", "the greater text", None)],
    ]


def deduplicate_by_id(rows) -> dict[int, str]:
    """Map each non-null doc_id to its lexicographically greatest text, treating null as empty."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text, *_ in rows if doc_id is not None)
    )


def documents(spark, rows) -> DataFrame:
    """Build a DataFrame of (doc_id, text[, lang, source]) rows plus conflicting extra columns."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    return spark.createDataFrame(table)


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def find_connected_components(nodes, edges) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted([find_root(src), find_root(dst)])
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}
