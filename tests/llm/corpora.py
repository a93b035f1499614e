"""Small test corpora. All words, languages and pages are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from functools import cache

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "north": "sk or th ing ar ve ul fj nd ey hv ald".split(),
    "south": "ci ón do mi la que ez ita ño ba ue lo".split(),
    "east": "зд ра во ми ръ ще ки ту лю на".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One two",
    "one  TWO\n",
    "a\xa0b c\u2003d\x1ce\x85f",
    "ÉCOLE İstanbul ΣΊΣΥΦΟΣ ẞ e\u0301 \u0301x",
    "🙂 👩‍👩‍👧 \U0010ffff \x00 漢字かな",
    "it's they'll I'M 12345 3.14 <|endoftext|> a#b*c$d%e&f|g<h>",
    "same line\nsame line\n \n \nsame line\r\nsame line",
    "x" * 70_000,
]


@cache
def _build_vocabulary(language: str) -> tuple[list[str], list[float]]:
    rng, ranks = random.Random(language), range(1500)
    words = [
        rng.choices(SYLLABLES[language], k=1 + rank.bit_length() // 3) for rank in ranks
    ]
    return list(map("".join, words)), [1 / (rank + 8) for rank in ranks]


def generate_prose(seed: int, n_words: int, language: str = "north") -> str:
    """Generate synthetic sentences with a Zipf-like word frequency distribution."""
    rng = random.Random(seed)
    words = rng.choices(*_build_vocabulary(language), k=n_words)
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(40)}"
    return " ".join(words)


def table(spark, rows: Iterable[tuple], schema: str = "doc_id BIGINT, text STRING"):
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def documents(spark, texts: Iterable[str | None]):
    return table(spark, enumerate(texts)).repartition(3)


def add_conflicting_columns(df, *names: str):
    """Add string columns that collide with an operator's columns, plus one that needs quoting."""
    return df.selectExpr("*", *(f"'other' AS `{name}`" for name in (*names, "a.b c")))


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
