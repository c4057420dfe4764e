"""Small test corpora and helpers. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS\n",
    "12345 !!! 6.7",
    "ÉCOLE İstanbul ΟΔΟΣ straße",
    "no\u00a0break\u2028line \u0085 next\x1c sep\u2028  end",
    "😀👍🏿 日本語のテキスト、句読点。 e\u0301",
    "\ufeffmark \x00nul \ufeff",
    "it's  we're   they'll've.\n\n\n'Quoted', ... a.b,c!?  ",
    "before<|endoftext|>after <|endoftext|> <s> ▁piece",
]

# Names that collide with the operators' output or intermediate columns, plus some that are hard to quote.
CLASHING_NAMES = (
    "key row count node root parent part shard width block bucket tokens words fingerprint component_id score "
    "rejected lang_pred rate copy size weight spans hits gaps encoded inner n i anchors length rank cell piece "
    "offset draw word links copies kept n_tokens _salt document a.b `c`"
).split()


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(
        spark,
        DOCUMENT_SCHEMA,
        [(n, text, "en", "web", len(text or "")) for n, text in enumerate(texts)],
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in CLASHING_NAMES if name not in df.columns}
    )


def random_text(
    seed: int,
    num_words: int,
    syllables: str = "th er on an re he in ed nd ha at en es of",
) -> str:
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, computed by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
