"""Shared fragments of the reference SQL (DuckDB dialect) kept beside each job.

Each plan module carries, for the queries whose result SQL can state exactly,
a ``*_SQL`` constant computing the same table over views named after the
archives (``txn_log``, ``line_log``, ...). The test-suite runs those in DuckDB
and compares them with the Spark jobs.
"""

from __future__ import annotations


def utf8(col: str) -> str:
    """Decode a BLOB as UTF-8; a lone 0xFF byte becomes U+FFFD."""
    repaired = (
        f"decode(unhex(replace(replace(regexp_replace(hex({col}), '(..)', '\\1 ', 'g'), "
        f"'FF ', 'EFBFBD '), ' ', '')))"
    )
    return f"coalesce(try(decode({col})), {repaired})"


def distinct(table: str, cols: str = '*') -> str:
    """One row per (partition, offset) of an archive."""
    return f'(SELECT DISTINCT ON (partition, "offset") {cols} FROM {table})'


def utc(col: str) -> str:
    """A timestamp-with-zone column as a naive UTC timestamp."""
    return f"timezone('UTC', {col})"


def tokens(text: str) -> str:
    """Space tokens of a lower-cased text, trailing empty pieces dropped."""
    return (
        f"CASE WHEN {text} = '' THEN [''] WHEN rtrim({text}, ' ') = '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({text}, ' '), ' ') END"
    )


def lower(text: str) -> str:
    """Unicode default lower-casing: capital I with dot above becomes i + U+0307."""
    return f"lower(replace({text}, chr(304), 'i' || chr(775)))"
