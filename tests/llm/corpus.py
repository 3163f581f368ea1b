"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

SYLLABLES = {
    "en": "the ing er an th ed ly sh wh of".split(),
    "de": "sch ung keit ü ß ein ge tz ich ö".split(),
    "fr": "eau é oi ç aux elle è tre ê ou".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "  Two   Words \n\n",
    "12 345, 6.7!",
    "ÀB c d\x1fe\x85f\x00g",
    "it's 日本語のテキスト 🙂🙂 é İstanbul ΟΔΟΣ, <|endoftext|> <s>",
    "x" * 3000,
]

# Column names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = """
    score spans ids row word count kept component_id n_shingles pivot band piece start length offset
    sequence_id position _range lang_pred label prediction rank copies cell query_id n_links
""".split()

edge_case_text_strategy = st.one_of(
    st.text(),
    st.lists(
        st.sampled_from([*"  \n\n\t.,'aesAZ09éÜñσ \u0085　́日🙂", "the", "'ll", "ing"])
    ).map("".join),
)


def generate_text(rng: random.Random, n_words: int, language: str = "en") -> str:
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_rows(*extra_texts: str) -> list[tuple[int | None, str | None]]:
    """Return edge-case and extra texts as (id, text) rows, plus a duplicate and a null-ID row."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, *extra_texts]))
    return [*rows, rows[3], (None, "a row without an id")]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_columns: str = ""
) -> DataFrame:
    return add_conflicting_columns(
        table(spark, rows, f"doc_id long, text string{extra_columns}")
    )


def embeddings(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return add_conflicting_columns(
        table(spark, rows, "vec_id long, embedding array<float>")
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("clash"))).coalesce(2)


def load_sample_texts(data_dir: Path) -> dict[int, str]:
    rows = pq.read_table(data_dir / "documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using set unions."""
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}
