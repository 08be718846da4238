"""Synthetic text data and shared test helpers."""

import hashlib
import random
import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

SYLLABLES = "ba ke lo mi nu ra se ti vo zu é ñ".split()


def prose(seed: object, num_words: int) -> str:
    """Generate random text that shares no long word sequence with text from other seeds."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def add_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add string columns whose names collide with those used by the transformation under test."""
    return df.withColumns({name: lit("mine") for name in column_names})


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f "),
    (4, "one"),
    (5, "Tab\tand  SPACES kept  ÉÀ 🏏 \x00 nul\x1c"),
    (6, prose("repeated row", 50)),
    (6, prose("repeated row", 50)),
    (6, prose("repeated id", 40)),
    (None, prose("no id", 40)),
    (None, None),
    (-7, prose("very long", 200_000)),
    (2**62, "x" * 100_000),
    (9, "la " * 3000),
]
