"""Field extraction from captured HTML with bounded regular expressions.

Captured pages are often truncated, so there is no DOM: a page is cut into element blocks first, and each field is
matched inside its block. A block or field whose closing tag is missing is treated as absent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotwise.functions.text import ColumnOrName, col


def class_attr(name: str) -> str:
    """Regex fragment: a tag's class attribute that contains the class ``name``."""
    return rf'class="(?:[^"]*\s)?{name}(?:\s[^"]*)?"'


def after(body: ColumnOrName, marker_regex: str) -> Column:
    """The text after the first match of ``marker_regex`` ('' when it does not occur)."""
    return F.regexp_extract(col(body), rf"(?s){marker_regex}(.*)$", 1)


def blocks_after(text: ColumnOrName, start_regex: str) -> Column:
    """The pieces of ``text`` that follow each match of ``start_regex``, each ending where the next one starts."""
    parts = F.split(col(text), f"(?s){start_regex}")
    return F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0)))


def cut_at(text: ColumnOrName, end_regex: str) -> Column:
    """``text`` up to (not including) the first match of ``end_regex``; unchanged if it does not occur."""
    return F.regexp_replace(col(text), f"(?s){end_regex}.*$", "")


def field(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Group ``group`` of the first match of ``pattern`` (DOTALL), or NULL when there is no match."""
    p = f"(?s){pattern}"
    return F.when(col(text).rlike(p), F.regexp_extract(col(text), p, group))


def has(text: ColumnOrName, pattern: str) -> Column:
    return F.coalesce(col(text).rlike(f"(?s){pattern}"), F.lit(False))


def element_inner(tag: str, class_name: str | None = None, id_name: str | None = None) -> str:
    """Regex whose group 1 is the inner HTML of a complete ``tag`` element with the given class or id."""
    attrs = ""
    if class_name:
        attrs += rf'(?=[^>]*\b{class_attr(class_name)})'
    if id_name:
        attrs += rf'(?=[^>]*\bid="{id_name}")'
    return rf"<{tag}\b{attrs}[^>]*>(.*?)</{tag}>"


def link_pattern(class_name: str | None = None) -> str:
    """Regex of a complete link: group 1 is its href, group 2 its inner HTML."""
    attrs = rf"(?=[^>]*\b{class_attr(class_name)})" if class_name else ""
    return rf'<a\b{attrs}[^>]*\bhref="([^"]*)"[^>]*>(.*?)</a>'


def labelled_pairs(block: ColumnOrName, label_tag: str, label_class: str, value_tag: str, value_class: str) -> Column:
    """Array of (label, value) structs pairing the n-th label element with the n-th value element.

    Labels beyond the last value are dropped. Inner HTML is returned unchanged.
    """
    b = col(block)
    labels = F.regexp_extract_all(b, F.lit("(?s)" + element_inner(label_tag, label_class)), 1)
    values = F.regexp_extract_all(b, F.lit("(?s)" + element_inner(value_tag, value_class)), 1)
    n = F.least(F.size(labels), F.size(values))
    return F.slice(F.arrays_zip(labels.alias("label"), values.alias("value")), 1, n)


def last_value_of(pairs: ColumnOrName, label: str) -> Column:
    """The value of the last pair whose label is exactly ``label``, else NULL."""
    hits = F.filter(col(pairs), lambda p: p["label"] == label)
    return F.try_element_at(hits, F.lit(-1))["value"]


def first_value_of(pairs: ColumnOrName, label: str) -> Column:
    """The value of the first pair whose label is exactly ``label``, else NULL."""
    hits = F.filter(col(pairs), lambda p: p["label"] == label)
    return F.try_element_at(hits, F.lit(1))["value"]
