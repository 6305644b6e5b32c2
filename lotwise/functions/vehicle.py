"""Vehicle identity rules: generation from year and model text, and generation and model year from a VIN.

The rule tables are data. A caller can pass other rows; the defaults reproduce the marketplace rules this library
was built to match, including their quirks (years tested as exact values, the 2017 model-year pivot).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotwise.functions.text import ColumnOrName, col, norm_vin

# Generation rules, in the order they are applied; the LAST matching rule wins.
# Each row: (generation code, first year, last year or None for open-ended, keyword groups).
# The text matches when it contains every keyword of at least one group.
GENERATION_RULES = [
    ("911", 1964, 1989, [["911"]]),
    ("924", 1976, 1988, [["924"]]),
    ("928", 1977, 1995, [["928"]]),
    ("930", 1975, 1989, [["930"], ["911", "turbo"]]),
    ("931", 1979, 1983, [["924", "turbo"]]),
    ("944", 1982, 1991, [["944"]]),
    ("951", 1985, 1991, [["951"], ["944", "turbo"]]),
    ("95B", 2014, None, [["macan"]]),
    ("964", 1989, 1994, [["911"], ["964"]]),
    ("968", 1992, 1995, [["968"]]),
    ("970.1", 2009, 2013, [["panamera"]]),
    ("970.2", 2014, 2016, [["panamera"]]),
    ("971", 2017, 2023, [["panamera"]]),
    ("980", 2003, 2007, [["carrera gt"]]),
    ("981", 2013, 2016, [["cayman"], ["boxster"]]),
    ("982", 2017, 2019, [["cayman"], ["boxster"]]),
    ("986", 1997, 2004, [["boxster"]]),
    ("987.1", 2005, 2008, [["cayman"], ["boxster"]]),
    ("987.2", 2009, 2012, [["cayman"], ["boxster"]]),
    ("991.1", 2014, 2016, [["911"], ["carrera"]]),
    ("991.2", 2017, 2018, [["911"], ["carrera"]]),
    ("993", 1993, 1996, [["911"], ["993"]]),
    ("996", 1998, 2003, [["911"], ["996"]]),
    ("997.1", 2005, 2008, [["911"], ["997"]]),
    ("997.2", 2009, 2012, [["911"], ["997"]]),
    ("955", 2003, 2007, [["cayenne"]]),
    ("958.1", 2010, 2013, [["cayenne"]]),
    ("958.2", 2015, 2017, [["cayenne"]]),
]

# The generation codes a decoded VIN may yield; anything else decodes to ''.
GENERATION_CODES = [rule[0] for rule in GENERATION_RULES]

# Refinement of a VIN base code by the model-year character at position 10: (base, characters, result).
# The third 997 row applies to US VINs only.
VIN_REFINEMENTS = [
    ("970", "9ABCD", "970.1"),
    ("970", "EFG", "970.2"),
    ("987", "5678", "987.1"),
    ("987", "9ABC", "987.2"),
    ("991", "CDEFG", "991.1"),
    ("991", "HJ", "991.2"),
    ("997", "45678", "997.1"),
    ("997", "9ABCD", "997.2"),
    ("92A", "ABCDE", "958.1"),
    ("92A", "FGH", "958.2"),
]
US_ONLY_REFINEMENTS = [("997", "EFG", "997.2"), ("9PA", "", "955")]

# Model-year characters at VIN position 10, in year order from 2001 (I, O, Q, U and Z are never used).
MODEL_YEAR_CHARS = "123456789ABCDEFGHJKLMNPRSTVWX"
MODEL_YEAR_FIRST = 2001
# Years above the pivot are read as 30 years earlier, as are VINs of the 964 generation.
MODEL_YEAR_PIVOT = 2017


def _rule_condition(year: Column, text: Column, first: int, last: int | None, groups: list[list[str]]) -> Column:
    in_range = year >= first if last is None else year.between(first, last)
    words = None
    for group in groups:
        g = None
        for w in group:
            g = text.contains(w) if g is None else g & text.contains(w)
        words = g if words is None else words | g
    return in_range & words


def generation_from_text(year: ColumnOrName, text: ColumnOrName, rules=GENERATION_RULES) -> Column:
    """Generation code from model year and model text; the last matching rule wins, no match gives ''.

    Text is lower-cased here (NULL as ''); a NULL year matches nothing. Compiled to one CASE expression that
    tests the rules from last to first, so the first hit is the winner.
    """
    y = col(year)
    t = F.lower(F.coalesce(col(text), F.lit("")))
    expr = None
    for code, first, last, groups in reversed(rules):
        cond = _rule_condition(y, t, first, last, groups)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return F.coalesce(expr.otherwise(F.lit("")), F.lit(""))


def vin_base_code(vin: Column) -> Column:
    """Base generation code of a full-length VIN, before refinement by position 10."""
    rest_of_world = F.substring(vin, 4, 3) == "ZZZ"
    return F.when(
        rest_of_world,
        F.concat(F.substring(vin, 7, 1), F.substring(vin, 8, 1), F.substring(vin, 12, 1)),
    ).otherwise(F.concat(F.lit("9"), F.substring(vin, 8, 1), F.substring(vin, 12, 1)))


def _refinement_map() -> Column:
    """Literal map from region ('W' rest of world, 'U' US) + base code + position-10 character to the refined code,
    plus region + base alone for refinements that ignore position 10."""
    pairs: list[Column] = []
    for region in "WU":
        for b, chars, result in VIN_REFINEMENTS:
            for ch in chars:
                pairs += [F.lit(region + b + ch), F.lit(result)]
    for b, chars, result in US_ONLY_REFINEMENTS:
        for key in ([b + ch for ch in chars] if chars else [b]):
            pairs += [F.lit("U" + key), F.lit(result)]
    return F.create_map(*pairs)


def vin_refined_code(vin: Column) -> Column:
    """Generation code of a full-length VIN after refinement, before the check against the known codes.

    One lookup in a literal map keeps the generated code small however many refinements there are.
    """
    base = vin_base_code(vin)
    region = F.when(F.substring(vin, 4, 3) == "ZZZ", F.lit("W")).otherwise(F.lit("U"))
    refinements = _refinement_map()
    return F.coalesce(
        F.try_element_at(refinements, F.concat(region, base, F.substring(vin, 10, 1))),
        F.try_element_at(refinements, F.concat(region, base)),
        base,
    )


def vin_generation(vin: ColumnOrName, year: ColumnOrName, text: ColumnOrName, rules=GENERATION_RULES) -> Column:
    """Generation from the VIN; a blank VIN falls back to the text rules, a VIN of 1 to 16 characters gives ''."""
    v = norm_vin(vin)
    code = vin_refined_code(v)
    known = F.when(code.isin(GENERATION_CODES), code).otherwise(F.lit(""))
    return (
        F.when(F.length(v) == 0, generation_from_text(year, text, rules))
        .when(F.length(v) < 17, F.lit(""))
        .otherwise(known)
    )


def vin_model_year(vin: ColumnOrName) -> Column:
    """Model year from VIN position 10; NULL for blank or short VINs, 0 for an unknown character."""
    v = norm_vin(vin)
    p10 = F.substring(v, 10, 1)
    idx = F.when(p10 == "", F.lit(0)).otherwise(F.instr(F.lit(MODEL_YEAR_CHARS), p10))
    year = F.when(idx > 0, idx + (MODEL_YEAR_FIRST - 1)).otherwise(F.lit(0))
    shifted = F.when((vin_refined_code(v) == "964") | (year > MODEL_YEAR_PIVOT), year - 30).otherwise(year)
    return F.when(F.length(v) >= 17, shifted.cast("int"))
