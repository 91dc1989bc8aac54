"""Column name helpers. Input column names may contain dots, spaces or backticks."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from keystow.errors import LoadRefused

Names = str | Sequence[str] | None


def parse_names(names: Names) -> list[str]:
    """Parse a sequence or comma-separated string of names. None or blank gives an empty list."""
    if not isinstance(names, str):
        return list(names or ())
    return [name.strip() for name in names.split(",")] if names.strip() else []


def quoted(name: str) -> str:
    """Return the name as a backtick-quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with this literal name."""
    return expr(quoted(name))


def columns(names: Iterable[str]) -> list[Column]:
    """Return the top-level columns with these literal names."""
    return [column(name) for name in names]


def require_columns(df: DataFrame, names: Iterable[str], role: str) -> None:
    """Raise ``LoadRefused`` listing any ``names`` missing from the DataFrame (case-sensitive)."""
    present = set(df.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise LoadRefused(f"{role} columns missing from the input: {missing}")
