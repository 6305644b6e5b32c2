"""Extraction for a new source from a specification: a row pattern, field patterns and converters.

A marketplace that is not built in can be read without writing an extractor: the caller says which pages belong
to it, which stretch of the page text is one row (a regular expression), and, per output column, a regular
expression whose first group is the raw value and an optional converter (any function from ``Column`` to
``Column``, such as the price and mileage helpers of this package). Everything compiles to Spark expressions
(``regexp_extract_all``, ``posexplode``, ``regexp_extract``), so extraction stays inside whole-stage code
generation and runs on every partition of pages with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.text import element_text
from lotwise.sources.pages import usable


@dataclass(frozen=True)
class FieldSpec:
    """One output column: ``pattern``'s first group within the row text, then ``convert``.

    A row where the pattern does not match gives ``missing`` (before conversion).
    """

    pattern: str
    convert: Callable[[Column], Column] | None = None
    missing: str | None = ""


@dataclass(frozen=True)
class SourceSpec:
    """Which pages form the source and how one row and its fields are found in a page body.

    ``row_pattern`` is matched repeatedly over the body; group ``row_group`` of each match is one row's text.
    Patterns are Java regular expressions; ``(?s)`` is added so that ``.`` crosses line breaks.
    """

    source: str
    kind: str
    row_pattern: str
    fields: dict[str, FieldSpec] = field(default_factory=dict)
    row_group: int = 1
    keep_empty_rows: bool = False


def _dotall(pattern: str) -> str:
    return pattern if pattern.startswith("(?") else "(?s)" + pattern


def extract_field(text: Column, spec: FieldSpec) -> Column:
    pattern = _dotall(spec.pattern)
    raw = F.when(text.rlike(pattern), F.regexp_extract(text, pattern, 1))
    if spec.missing is not None:
        raw = F.coalesce(raw, F.lit(spec.missing))
    return spec.convert(raw) if spec.convert else raw


def custom_source_extract(pages: DataFrame, spec: SourceSpec) -> DataFrame:
    """One row per row-pattern match on the usable pages of ``spec.source`` and ``spec.kind``.

    Returns the page keys (page_id, run_id, search_term, page_no, url as ``page_url``), ``pos`` (one-based
    position of the row on its page) and one column per field of the specification, in the order given.
    """
    chosen = pages.where((F.col("source") == spec.source) & (F.col("kind") == spec.kind) & usable())
    rows = chosen.select(
        "page_id", "run_id", "search_term", "page_no", F.col("url").alias("page_url"),
        F.posexplode(F.regexp_extract_all("body", F.lit(_dotall(spec.row_pattern)), spec.row_group))
        .alias("_p", "_row"))
    if not spec.keep_empty_rows:
        rows = rows.where(F.col("_row") != "")
    return rows.select(
        "page_id", "run_id", "search_term", "page_no", "page_url",
        (F.col("_p") + 1).cast("int").alias("pos"),
        *[extract_field(F.col("_row"), f).alias(name) for name, f in spec.fields.items()],
    )


def absolute_url(host_column: str) -> Callable[[Column], Column]:
    """Converter: a link starting with '/' made absolute on the host held in column ``host_column``."""
    return lambda href: F.when(href.startswith("/"), F.concat(F.lit("https://"), F.col(host_column), href)
                               ).otherwise(href)


# The dealer inventory search pages described as a specification: each inventory block's link is one row.
DEALER_INVENTORY_SPEC = SourceSpec(
    source="dealer",
    kind="search",
    row_pattern=r'<div\b[^>]*\bclass="(?:[^"]*\s)?vehicle-listing-ymm(?:\s[^"]*)?"[^>]*>(.*?)</div>',
    fields={
        "url": FieldSpec(r'<a\b[^>]*\bhref="([^"]*)"', absolute_url("search_term")),
        "title": FieldSpec(r"<a\b[^>]*>(.*?)</a>", element_text),
        "year": FieldSpec(r"<a\b[^>]*>\s*([0-9]{4})\b", lambda c: c.try_cast("int"), missing=None),
    },
)
