"""Composite keys, display names and row hashes."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "|"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def build_composite_key(*columns: Column | str) -> Column:
    """Concatenate columns into a pipe-delimited key, skipping nulls."""
    return F.concat_ws(KEY_SEPARATOR, *columns)


def display_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Concatenate a first and last name with a space, skipping nulls."""
    return F.concat_ws(" ", first_name, last_name)


def hash_row(columns: Iterable[str], null_safe: bool = False) -> Column:
    """Return the hex-encoded SHA-256 hash of a row's values.

    By default nulls are skipped, so (3, null) and (null, 3) collide; existing history tables depend
    on this. With `null_safe`, values are hashed as named JSON fields, so distinct rows hash differently.
    """
    serialized = (
        F.to_json(F.struct(*columns)) if null_safe else build_composite_key(*columns)
    )
    return F.sha2(serialized, 256)


def digest(hash_column: str = "hashed") -> Column:
    """Decode a hex hash to a 32-byte `digest`, which compares and sorts the same at half the shuffle size."""
    return F.unhex(hash_column).alias("digest")
