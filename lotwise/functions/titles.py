"""Splitting of listing and build-sheet titles into year, make, model and detail."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotwise.functions.text import ColumnOrName, col, let


def listing_title_parts(title: ColumnOrName) -> dict[str, Column]:
    """year, make, model and trim: the first three words of a title, and what follows them.

    The first word must be a year of up to four digits. Otherwise, or without a title, the year is NULL and the rest
    is ''. Missing parts are ''.
    """
    text = F.coalesce(col(title), F.lit(""))
    year = F.regexp_extract(text, r"^\s*(\S*)", 1)
    dated = year.rlike("^[0-9]{1,4}$")

    def after(words: int) -> Column:
        return F.regexp_replace(text, r"^\s*+(?:\S++\s*+){1,%d}+" % words, "")

    def word(number: int) -> Column:
        return F.regexp_extract(after(number), r"^\S*", 0)

    def part(value: Column) -> Column:
        return F.when(dated, value).otherwise(F.lit(""))

    return {"year": F.when(dated, year.cast("int")), "make": part(word(1)), "model": part(word(2)), "trim": part(after(3))}


def sheet_title_parts(title: ColumnOrName) -> dict[str, Column]:
    """model_year and model_detail: four digits, and all that follows them and one whitespace.

    Only a year with a word and another whitespace after it counts; the first such place is taken. Without one they
    are 0 and ''.
    """
    text = F.coalesce(col(title), F.lit(""))
    found = F.regexp_extract(text, r"[0-9]{4}\s\S+\s", 0)
    detail = let(found, lambda f: F.substring(text, F.instr(text, f) + 5, F.length(text)))
    return {
        "model_year": F.when(found != "", F.substring(found, 1, 4).cast("int")).otherwise(F.lit(0)),
        "model_detail": F.when(found != "", detail).otherwise(F.lit("")),
    }
