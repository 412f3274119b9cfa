"""Small, fixed dimension tables turned into literal expressions.

A vocabulary such as the studio lists, the genre map or the sentiment lexicon
is bounded by construction (tens to a few thousand rows) and does not grow with
the catalogue.  Turning it into a literal array or map lets every executor
evaluate lookups inside its own task with no join and no shuffle.  The size is
checked before collecting, so an unexpectedly large table fails loudly instead
of flooding the driver.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LOOKUP_ROWS = 100_000


def bounded_rows(df: DataFrame, limit: int = MAX_LOOKUP_ROWS) -> list:
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"lookup table has more than {limit} rows; join it instead")
    return rows


def literal_array(values, element_type: str = "string") -> Column:
    values = list(values)
    if not values:
        return F.array().cast(f"array<{element_type}>")
    return F.array(*[F.lit(v) for v in values]).cast(f"array<{element_type}>")


def literal_map(pairs: dict, key_type: str = "string", value_type: str = "string") -> Column:
    if not pairs:
        return F.create_map().cast(f"map<{key_type},{value_type}>")
    kv = []
    for k, v in pairs.items():
        kv += [F.lit(k), F.lit(v)]
    return F.create_map(*kv).cast(f"map<{key_type},{value_type}>")


def hashed_lookup(pairs: dict[str, float]) -> Callable[[Column], Column]:
    """A function from a token column to its number in ``pairs``, or null.

    Spark searches a map from end to end, so the entries are spread by
    checksum over an array of small maps and a lookup reads only one of them.
    The array is parsed from one JSON text when the query is planned; a
    vocabulary of thousands of words costs no more planning than a small one.
    """
    size = max(1, len(pairs))
    cells: list[dict[str, float]] = [{} for _ in range(size)]
    for token, value in pairs.items():
        cells[zlib.crc32(token.encode()) % size][token] = value
    table = F.from_json(F.lit(json.dumps(cells)), "array<map<string,double>>")
    return lambda token: F.element_at(F.get(table, (F.crc32(token) % size).cast("int")), token)
