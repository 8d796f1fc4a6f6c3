"""String ids for series.

Ids are only used for display and in id lists. Key values may contain the separator, so ids can collide;
jobs always group and join on the underlying key columns.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from spendcast.functions.sql import literal
from spendcast.schema import SERIES_KEYS

SEPARATOR = "__"
MISSING_NAME = "nan"


def series_name(name: str) -> str:
    """Return one component of a series key, replacing null with ``nan``."""
    return f"coalesce({name}, {literal(MISSING_NAME)})"


def series_key(keys: Sequence[str] = SERIES_KEYS, separator: str = SEPARATOR) -> str:
    """Concatenate the key columns of a series into its id."""
    return f"concat_ws({literal(separator)}, {', '.join(map(series_name, keys))})"


def split_series_key(unique_id: str, separator: str = SEPARATOR) -> str:
    """Split an id on every separator, from left to right, keeping empty components."""
    return f"split({unique_id}, {literal(re.escape(separator))}, -1)"


UNIQUE_ID = f"{series_key()} AS unique_id"
