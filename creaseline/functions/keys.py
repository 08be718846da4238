"""Surrogate keys."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

HASH_SQL_TEMPLATE = "xxhash64({})"


def surrogate_key(key_col: str, *extra_key_cols: str, known: str = "true") -> Column:
    """Hash a natural key to 64 bits. Returns null if ``key_col`` is null or ``known`` is not true.

    Hashing needs no sequence or global sort and is stable across loads, so fact tables can derive
    their foreign keys without a join. Dates and ids never collide, but names can.
    """
    hash_expr = HASH_SQL_TEMPLATE.format(", ".join([key_col, *extra_key_cols]))
    return expr(f"CASE WHEN {key_col} IS NOT NULL AND {known} THEN {hash_expr} END")
