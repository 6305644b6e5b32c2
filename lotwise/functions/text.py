"""Text cleaning and HTML helpers built from Spark expressions."""

from __future__ import annotations

import json
import re
from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# The named characters of HTML, as a JSON map from name to character; Spark folds the parsed map into one literal.
NAMED_CHARACTERS = json.dumps({name: chr(code) for name, code in name2codepoint.items() if name != "amp"} | {"apos": "'"})

# Values that stand for "no value" in free-text fields, compared lower-cased after cleaning.
PLACEHOLDERS = ["unavailable", "not specified", "0"]


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value: ColumnOrName, body) -> Column:
    """``body(v)`` with ``v`` bound to ``value`` computed once.

    A helper that uses its input several times (a test and a result, say) would otherwise copy the whole input
    expression into each use, so nested helpers over a page body would scan the body many times per row.
    Binding the value as the single element of a one-element array keeps it to one evaluation.
    """
    return F.element_at(F.transform(F.array(col(value)), body), 1)


# Every character with Unicode's White_Space property.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def strip_ws(c: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace, including tabs, line breaks and Unicode spaces."""
    return F.btrim(col(c).cast("string"), F.lit(WHITE_SPACE))


def delete_breaks(c: ColumnOrName) -> Column:
    """Delete every CR, LF and tab (not replaced by a space)."""
    return F.translate(col(c), "\r\n\t", "")


def clean_text(c: ColumnOrName) -> Column:
    """Delete CR/LF/tab, trim, and blank the placeholder values; NULL stays NULL."""
    return let(strip_ws(delete_breaks(c)),
               lambda cleaned: F.when(F.lower(cleaned).isin(PLACEHOLDERS), F.lit("")).otherwise(cleaned))


def blank(c: ColumnOrName) -> Column:
    """True when the value is NULL or only whitespace."""
    return F.coalesce(strip_ws(c) == "", F.lit(True))


def not_blank(c: ColumnOrName) -> Column:
    return ~blank(c)


def norm_vin(c: ColumnOrName) -> Column:
    """VIN compare key: trimmed and upper-cased; NULL becomes ''."""
    return F.coalesce(F.upper(strip_ws(c)), F.lit(""))


def contains_any(c: ColumnOrName, words: list[str]) -> Column:
    """NULL-safe substring test for any of ``words``, which works ``c`` out once."""
    return F.coalesce(col(c).rlike("|".join(map(re.escape, words))), F.lit(False)) if words else F.lit(False)


def first_match(c: ColumnOrName, words: list[str]) -> Column:
    """The first of ``words`` (in list order) that ``c`` contains, else NULL."""
    cc = col(c)
    out = None
    for w in words:
        out = F.when(cc.contains(w), F.lit(w)) if out is None else out.when(cc.contains(w), F.lit(w))
    return out


def _numeric_entity_char(entity: Column) -> Column:
    """The character of one numeric entity such as '&#233;' or '&#x1F3C1;'."""
    hex_digits = F.regexp_extract(entity, r"^&#[xX]([0-9a-fA-F]+);$", 1)
    dec_digits = F.regexp_extract(entity, r"^&#([0-9]+);$", 1)
    code_point = F.when(hex_digits != "", F.conv(hex_digits, 16, 10)).otherwise(dec_digits).try_cast("bigint")
    valid = code_point.between(1, 0x10FFFF)
    char = F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32")
    return F.when(valid, char).otherwise(entity)


def html_unescape(c: ColumnOrName) -> Column:
    """Decode HTML entities: named characters, and decimal and hexadecimal character references.

    Unknown names stay as they are. An escaped ampersand is decoded last, so ``&amp;lt;`` becomes the text ``&lt;``.
    """
    names = F.from_json(F.lit(NAMED_CHARACTERS), "map<string,string>")

    def character(entity: Column) -> Column:
        name = F.regexp_extract(entity, "^&([A-Za-z0-9]+);$", 1)
        return F.when(entity.startswith("&#"), _numeric_entity_char(entity)).otherwise(F.coalesce(F.try_element_at(names, name), entity))

    def decoded(text: Column) -> Column:
        found = F.array_distinct(F.regexp_extract_all(text, F.lit("&(?:#[xX]?[0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]*);"), 0))
        return F.when(text.contains("&"), F.aggregate(found, text, lambda acc, e: F.replace(acc, e, character(e)))).otherwise(text)

    return F.replace(let(c, decoded), F.lit("&amp;"), F.lit("&"))


def strip_tags(c: ColumnOrName) -> Column:
    """Remove HTML tags, keeping their text."""
    return F.regexp_replace(col(c), r"(?s)<[^>]*>", "")


def element_text(c: ColumnOrName) -> Column:
    """Text of an HTML fragment: tags removed, entities decoded."""
    return html_unescape(strip_tags(c))


def digits_only(c: ColumnOrName) -> Column:
    return F.regexp_replace(col(c), r"[^0-9]", "")


def int_or_zero(c: ColumnOrName) -> Column:
    """Integer value of an all-digit string, else 0."""
    cc = col(c)
    return F.when(cc.rlike(r"^[0-9]+$"), F.coalesce(cc.try_cast("int"), F.lit(0))).otherwise(F.lit(0))


def host_of(url: ColumnOrName) -> Column:
    """Host part of an absolute URL ('' when the text is not one)."""
    return F.regexp_extract(col(url), r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^@/?#]*@)?([^:/?#]+)", 1)


def split_last_comma(c: ColumnOrName) -> tuple[Column, Column]:
    """(city, state) split at the last comma, both trimmed; with no comma the whole text is the city."""
    cc = col(c)
    has_comma = cc.contains(",")
    city = F.when(has_comma, strip_ws(F.regexp_extract(cc, r"(?s)^(.*),", 1))).otherwise(strip_ws(cc))
    state = F.when(has_comma, strip_ws(F.substring_index(cc, ",", -1))).otherwise(F.lit(""))
    return city, state


def split_first_comma(c: ColumnOrName) -> tuple[Column, Column]:
    """(city, state) split at the first comma, both trimmed; with no comma the whole text is the city."""
    cc = col(c)
    parts = F.split(cc, ",")
    city = strip_ws(F.get(parts, 0))
    state = F.coalesce(strip_ws(F.get(parts, 1)), F.lit(""))
    return city, state
