"""Vehicle-profile rules: collector flags, automatic-gearbox class and body type.

Inputs are columns of an enriched listing (listing fields plus its build sheet and option text). "Year" tests pass
when either the sheet year or the listing year passes; "detail" tests pass when either the sheet's or the listing's
model detail passes. All text is compared lower-cased.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotwise.functions.text import ColumnOrName, col, norm_vin

# Body-type keywords in the order they are tested; the LAST keyword the detail contains decides.
BODY_TYPE_RULES = [
    ("cayenne", "SUV"),
    ("boxster", "Convertible"),
    ("cayman", "Coupe"),
    ("panamera", "Sedan"),
    ("macan", "Crossover"),
    ("cabrio", "Convertible"),
    ("coupe", "Coupe"),
    ("roadster", "Roadster"),
    ("spyder", "Spyder"),
    ("speedster", "Convertible"),
    ("targa", "Targa"),
    ("gt1", "Coupe"),
    ("gt2", "Coupe"),
    ("gt3", "Coupe"),
    ("gt4", "Coupe"),
    (" gt ", "Coupe"),
    ("america", "Coupe"),
    ("cup", "Coupe"),
    ("914", "Targa"),
    ("924", "Coupe"),
    ("928", "Coupe"),
    ("942", "Coupe"),
    ("gtr", "Coupe"),
    ("944", "Coupe"),
    ("911", "Coupe"),
    ("959", "Coupe"),
    ("968", "Coupe"),
    ("912", "Coupe"),
    ("356", "Coupe"),
]

# Exact model years tested by the year-based rules.
LONGHOOD_YEARS = [1963, 1973]
SUPER_SPORT_YEARS = [1984, 1989]
AIR_COOLED_YEARS = [1948, 1997]
AIR_COOLED_LATE_YEAR = 1998
SPORTOMATIC_YEARS = [1967, 1981]
TIPTRONIC_YEARS = [1989, 2008]
PDK_FROM_YEAR = 2009

# Text tests of the option, title and description flags.
PTS_OPTION_WORDS = ["exterior paint to sample", "exterior color to sample"]
PTS_TEXT_WORDS = [" pts", "paint to sample", "color to sample"]
PCCB_OPTION_WORDS = ["ceramic", "pccb"]
PCCB_TEXT_WORDS = ["pccb"]
BUCKET_OPTION_WORDS = ["bucket"]
WIDE_BODY_WORDS = ["widebody", "wide body"]
TURBO_WIDE_GENERATIONS = ["964", "991.1", "991.2", "993", "996", "997.1", "997.2"]


@dataclass
class ProfileInputs:
    """Columns the rules read. Missing text is treated as ''; missing years as 0."""

    generation: ColumnOrName
    sheet_year: ColumnOrName
    listing_year: ColumnOrName
    sheet_detail: ColumnOrName
    listing_detail: ColumnOrName
    title: ColumnOrName
    description: ColumnOrName
    options: ColumnOrName
    vin: ColumnOrName
    transmission: ColumnOrName

    def text(self, name: str) -> Column:
        return F.lower(F.coalesce(col(getattr(self, name)), F.lit("")))

    def year(self, name: str) -> Column:
        return F.coalesce(col(getattr(self, name)), F.lit(0))


def _has(c: Column, words: list[str]) -> Column:
    test = None
    for w in words:
        test = c.contains(w) if test is None else test | c.contains(w)
    return test


def _either_year(p: ProfileInputs, test) -> Column:
    return test(p.year("sheet_year")) | test(p.year("listing_year"))


def profile_flag_columns(p: ProfileInputs) -> dict[str, Column]:
    """longhood, widebody, pts, pccb, air_cooled, lwb_seats (0/1) and auto_trans, as columns."""
    gen = F.coalesce(col(p.generation), F.lit(""))
    sheet_d = p.text("sheet_detail")
    list_d = p.text("listing_detail")
    title = p.text("title")
    desc = p.text("description")
    opts = p.text("options")
    vin = norm_vin(p.vin)
    is_auto = F.coalesce(col(p.transmission) == "Auto", F.lit(False))

    longhood = _either_year(p, lambda y: y.isin(LONGHOOD_YEARS)) & (
        _has(sheet_d, ["911", "912"]) | _has(list_d, ["911", "912"])
    )

    # 'porsche' is removed from both details after the longhood test so that it cannot match 'rs'.
    sd = F.replace(sheet_d, F.lit("porsche"), F.lit(""))
    ld = F.replace(list_d, F.lit("porsche"), F.lit(""))

    def either(words: list[str]) -> Column:
        return _has(sd, words) | _has(ld, words)

    is_991 = gen.isin("991.1", "991.2")
    is_997 = gen.isin("997.1", "997.2")
    widebody = (
        (gen == "930")
        | (gen.isin(TURBO_WIDE_GENERATIONS) & either(["turbo"]))
        | (
            (either(["super sport equipment"]) | desc.contains("super sport equipment"))
            & _either_year(p, lambda y: y.isin(SUPER_SPORT_YEARS))
        )
        | either(WIDE_BODY_WORDS)
        | _has(title, WIDE_BODY_WORDS)
        | ((gen == "964") & either(["anniversary"]))
        | ((gen == "993") & (sd.contains("2s") | ld.contains("4s")))
        | ((is_997 | is_991) & either([" 4"]))
        | (is_991 & either(["rs"]))
        | (either(["gts"]) & either(["911", "carrera"]))
    )

    pts = _has(opts, PTS_OPTION_WORDS) | _has(title, PTS_TEXT_WORDS) | _has(desc, PTS_TEXT_WORDS)
    pccb = _has(opts, PCCB_OPTION_WORDS) | _has(title, PCCB_TEXT_WORDS) | _has(desc, PCCB_TEXT_WORDS)
    air_cooled = (
        (vin != "")
        & ~ld.contains("boxster")
        & (
            _either_year(p, lambda y: y.isin(AIR_COOLED_YEARS))
            | (_either_year(p, lambda y: y == AIR_COOLED_LATE_YEAR) & (F.substring(vin, 12, 1) == "3"))
        )
    )
    lwb = _has(opts, BUCKET_OPTION_WORDS)

    auto_trans = (
        F.when(opts.contains("doppelkupplung") | (is_auto & _either_year(p, lambda y: y >= PDK_FROM_YEAR)),
               F.lit("PDK"))
        .when(opts.contains("tiptronic") | (is_auto & _either_year(p, lambda y: y.isin(TIPTRONIC_YEARS))),
              F.lit("Tiptronic"))
        .when(is_auto & _either_year(p, lambda y: y.isin(SPORTOMATIC_YEARS)), F.lit("Sportomatic"))
        .otherwise(F.lit(""))
    )


    def as_flag(c: Column) -> Column:
        return F.when(c, F.lit(1)).otherwise(F.lit(0))

    return {
        "longhood": as_flag(longhood),
        "widebody": as_flag(widebody),
        "pts": as_flag(pts),
        "pccb": as_flag(pccb),
        "air_cooled": as_flag(air_cooled),
        "lwb_seats": as_flag(lwb),
        "auto_trans": auto_trans,
    }


def body_type(sheet_detail: ColumnOrName, listing_detail: ColumnOrName, rules=BODY_TYPE_RULES) -> Column:
    """Body type: the last keyword in rule order that either detail contains; none gives ''."""
    sd = F.lower(F.coalesce(col(sheet_detail), F.lit("")))
    ld = F.lower(F.coalesce(col(listing_detail), F.lit("")))
    expr = None
    for word, result in reversed(rules):
        cond = sd.contains(word) | ld.contains(word)
        expr = F.when(cond, F.lit(result)) if expr is None else expr.when(cond, F.lit(result))
    return expr.otherwise(F.lit(""))


def price_to_msrp(price: ColumnOrName, msrp: ColumnOrName) -> Column:
    """Price as a whole percent of MSRP: (price / msrp) * 100 in doubles, divided first, truncated; else 0."""
    p = col(price).cast("double")
    m = col(msrp).cast("double")
    ratio = F.try_divide(p, m) * 100.0
    return F.when(m > 0, F.coalesce(ratio.try_cast("int"), F.lit(0))).otherwise(F.lit(0))
