"""Loaders of raw files against files that the tests write themselves, with made-up broken lines."""

from __future__ import annotations

import os
from lotwise.sources.seeds import seed_export_load


def write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)
    return path


def test_seed_export(spark, scratch_dir):
    vins = write(scratch_dir, "vins.csv", 'old_id,vin,title,msrp\n'
                 '7,wp0ab, 2004 911 ,"$98,350"\n8,,"says ""hi""\r\nthen é",\nx9,WP1,bad id,\n10,WP2,short\n'
                 '11,WP3,one,two,three\n12,"",no options,0\n')
    options = write(scratch_dir, "options.csv", 'row_id,old_id,code,value,overflow\n'
                    '3,7,Exterior:,"Guards, Red"\n1,7,P77,Seats, heated\n2,7,,\n4,8,"a""b","line\nbreak",\n'
                    '5,99,X,orphan\n6,7,short\n7,none,X,y\n8,7,X,y,z,more\n9,7,P77,Seats\n')
    loaded, aside = seed_export_load(spark, vins, options)
    found = {r.old_id: (r.vin, r.title, r.msrp, [tuple(o) for o in r.options]) for r in loaded.collect()}
    assert found == {
        7: ("wp0ab", " 2004 911 ", "$98,350", [("P77", "Seats, heated"), ("", ""), ("Exterior:", "Guards, Red"), ("P77", "Seats")]),
        8: ("", 'says "hi"\r\nthen é', "", [('a"b', "line\nbreak,")]),
        12: ("", "no options", "0", []),
    }
    assert sorted((r.file, r.old_id, r.reason) for r in aside.collect()) == [
        ("options", "7", "too_few_fields"), ("options", "7", "too_many_fields"), ("options", "99", "no_vin_line"),
        ("options", "none", "id_not_a_number"), ("vins", "10", "too_few_fields"), ("vins", "11", "too_many_fields"), ("vins", "x9", "id_not_a_number")]
