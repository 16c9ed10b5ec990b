"""Text column functions: word tokens and ``person,colour`` vote lines.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Colours a vote may name, after lower-casing.
ACCEPTED_COLOURS = ("yellow", "white", "black")


def space_tokens(text: Column) -> Column:
    """Split on the space character only, dropping trailing empty pieces.

    ``"a b "`` -> ``[a, b]``; ``" a"`` -> ``["", a]``; ``"a  b"`` -> ``[a, "", b]``;
    ``""`` -> ``[""]``; ``"  "`` -> ``[]``. Tabs and newlines stay inside tokens.
    """
    trimmed = F.rtrim(text)  # Spark's rtrim removes only U+0020
    return (
        F.when(text == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def word_tokens(text: Column) -> Column:
    """Lower-case (Unicode default mapping) then split into space tokens."""
    return space_tokens(F.lower(text))


def vote_person(text: Column) -> Column:
    return F.lower(F.split_part(text, F.lit(","), F.lit(1)))


def vote_colour(text: Column) -> Column:
    return F.lower(F.split_part(text, F.lit(","), F.lit(2)))


def vote_reject_reason(text: Column, colours=ACCEPTED_COLOURS) -> Column:
    """Why a vote line is not accepted, or null when it is.

    Accepted: the line has a comma, splits on commas into at least two pieces once
    trailing empty pieces are dropped, and its second piece lower-cased is one of
    ``colours``. Pieces are never trimmed.
    """
    has_two_pieces = F.regexp_replace(text, ",+\\z", "").contains(",")
    return (
        F.when(text.isNull(), F.lit("null_value"))
        .when(~text.contains(","), F.lit("no_comma"))
        .when(~has_two_pieces, F.lit("missing_field"))
        .when(~vote_colour(text).isin(*colours), F.lit("bad_colour"))
    )


def profile_email(profile: Column) -> Column:
    """Value of the first comma-separated field named exactly ``Email``, or null.

    A field splits at its first ``=`` into name and value; a field ``Email`` with
    no ``=`` has no value.
    """
    fields = F.split(profile, ",", -1)
    named = F.filter(fields, lambda f: (f == F.lit("Email")) | f.startswith("Email="))
    first = F.get(named, 0)
    return F.when(first.startswith("Email="), F.substring(first, 7, 1 << 30))


def email_domain(email: Column) -> Column:
    """Lower-cased text after the last ``@``; null when there is no ``@``."""
    return F.when(email.contains("@"), F.lower(F.substring_index(email, "@", -1)))
