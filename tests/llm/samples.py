"""Sample data and helpers for the corpus tests. All texts, languages and addresses in these tests are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

SYLLABLES = {
    "aa": "ka ki ko ta ti to na ni no ma mi".split(),
    "bb": "sch ber ung ein lich zu ver ach ü".split(),
    "cc": "при вет мир да не ко ла сто".split(),
}

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Names that collide with the operators' output or intermediate columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row size draw node unit head row_key fingerprint kept score spans found n_words n_tokens stratum leniency signals "
    "copies weight target start length ids slot key host path rule verdict outcome count component_id a.b"
).split()


def prose(seed: int, num_words: int = 80, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def edited(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(50)}"
    return " ".join(words)


def table(
    spark: SparkSession, schema: pa.Schema, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from ``rows`` and add ``CONFLICTING_COLUMNS``. Omitted trailing values become null."""
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return df.coalesce(2).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS if name not in schema.names}
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, DOCUMENTS_SCHEMA, rows)


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in each column, blank and very long texts, a duplicate row and a reused ID."""
    return [
        (-1, None, "aa", "web"),
        (-2, "", None, None),
        (-3, " \t\n\x0b\x0c\r", "bb", "web"),
        (-4, "12 ?! \U0001f600", "aa", None),
        (-5, prose(-5, 30_000), "aa", "books"),
        (-6, prose(1006), "aa", "web"),
        (-6, prose(1006), "aa", "web"),
        (-7, prose(1007), None, ""),
        (-7, prose(1008, lang="bb"), "bb", "Web"),
        (None, prose(1009), "aa", "web"),
        (None, None, None, None),
    ]


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def expected_component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum ID in each row's connected component. ``edges`` contains pairs of row indices."""
    components = [{node} for node in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in components[b]:
                components[node] = components[a]
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
