"""Hand-derived cases for the vehicle rules: year boundaries, precedence and the quirks kept on purpose."""

from __future__ import annotations

import datetime as dt

from lotwise.operators import profiles
from lotwise.sources.tables import SCHEMAS

LISTING_COLUMNS = [f.split(" ")[0] for f in SCHEMAS["listing_snapshot"].split(", ")]


def listings_df(spark, rows: list[dict]):
    base = {c: None for c in LISTING_COLUMNS}
    base.update(site_id=3, created=dt.datetime(2023, 12, 1), listing_url="https://example.test/x")
    data = []
    for i, r in enumerate(rows):
        row = dict(base, listing_id=i + 1, **r)
        data.append(tuple(row[c] for c in LISTING_COLUMNS))
    return spark.createDataFrame(data, SCHEMAS["listing_snapshot"])


def empty(spark, name: str):
    return spark.createDataFrame([], SCHEMAS[name])


def by_id(df, column: str) -> dict:
    return {r["listing_id"]: r[column] for r in df.collect()}


def test_generation_from_text_examples(spark):
    rows = [dict(listing_year=y, listing_model_detail=t) for y, t in
            [(1973, "911"), (1989, "911"), (1993, "911"), (1997, "911"), (1986, "911 Turbo"), (2016, "Macan S"),
             (None, "911"), (2008, "Cayenne")]]
    got = by_id(profiles.generation_from_text_job(listings_df(spark, rows)), "generation")
    assert [got[i] for i in range(1, 9)] == ["911", "964", "993", "", "930", "95B", "", ""]


def test_vin_decode_examples(spark):
    rows = [dict(vin_code=v, listing_year=2000, listing_model_detail="911") for v in
            ["WP0AB29906S700001", " wp0aa2a90js100001 ", "WP0AB2990", "", "WP0ZZZ99ZXS700001"]]
    got = profiles.vin_decode(listings_df(spark, rows)).collect()
    out = {r["listing_id"]: (r["generation"], r["model_year"]) for r in got}
    assert out[1] == ("997.1", 2006)
    assert out[2] == ("991.2", 1988)
    assert out[3] == ("", None)
    assert out[4] == ("996", None)  # blank VIN: the text rules give 996 for a 2000 '911'
    assert out[5][0] == ""  # a rest-of-world code outside the known generations


def test_flags_and_gearbox(spark):
    rows = [
        dict(listing_year=1973, listing_model_detail="911 T"),                     # long hood
        dict(listing_year=1970, listing_model_detail="911 T"),                     # 1970 is not tested
        dict(listing_year=1998, vin_code="WP0AA2993WS320001", listing_model_detail="911 Carrera"),  # pos 12 is 3
        dict(listing_year=1998, vin_code="WP0AA2993WS120001", listing_model_detail="911 Carrera"),
        dict(listing_year=1997, vin_code="WP0CA2986VS620001", listing_model_detail="Boxster"),
        dict(listing_year=2010, listing_transmission="Auto", listing_model_detail="Cayenne"),
        dict(listing_year=2008, listing_transmission="Auto", listing_model_detail="911"),
        dict(listing_year=1981, listing_transmission="Auto", listing_model_detail="911 SC"),
        dict(listing_year=1995, listing_transmission="Auto", listing_model_detail="968"),
        dict(listing_year=2005, listing_model_detail="911 GTS"),                  # gts and 911: wide body
        dict(site_id=1, listing_year=2005, listing_title="Wide Body conversion", listing_model_detail="Boxster"),
        dict(listing_year=2012, listing_description="Has PCCB and paint to sample", listing_model_detail="911"),
    ]
    out = profiles.profile_flags(listings_df(spark, rows), empty(spark, "sheet_snapshot"),
                                 empty(spark, "sheet_option_snapshot"))
    flags = {r["listing_id"]: r for r in out.collect()}
    assert flags[1]["longhood"] == 1 and flags[2]["longhood"] == 0
    assert [flags[i]["air_cooled"] for i in (3, 4, 5)] == [1, 0, 0]
    assert [flags[i]["auto_trans"] for i in (6, 7, 8, 9)] == ["PDK", "Tiptronic", "Sportomatic", ""]
    assert flags[10]["widebody"] == 1 and flags[11]["widebody"] == 1
    assert flags[12]["pccb"] == 1 and flags[12]["pts"] == 1 and flags[11]["pccb"] == 0


def test_body_type_last_keyword_wins(spark):
    rows = [dict(listing_model_detail=t) for t in ["911 Cabriolet", "Boxster Spyder", "Cayman GT4", "Targa 4S",
                                                  "Macan", ""]]
    got = by_id(profiles.body_type_class(listings_df(spark, rows), empty(spark, "sheet_snapshot")), "body_type")
    assert [got[i] for i in range(1, 7)] == ["Coupe", "Spyder", "Coupe", "Targa", "Crossover", ""]
