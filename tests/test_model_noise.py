"""Marketing-phrase removal from model text, against the same rule written with Python's re module."""

from __future__ import annotations

import re

import pytest

from lotwise.functions.text import PLACEHOLDERS
from lotwise.jobs import pages
from lotwise.sources.listings import MODEL_NOISE_PHRASES, model_noise_strip


def clean(text: str) -> str:
    text = re.sub(r"^\s+|\s+$", "", text.translate({13: None, 10: None, 9: None}))
    return "" if text.lower() in PLACEHOLDERS else text


def strip_noise(text):
    if text is None:
        return None
    for phrase in MODEL_NOISE_PHRASES:
        pattern = re.escape(phrase[:-1]) + re.escape(phrase[-1]) + r"?(\s|$)"
        text = clean(re.sub(pattern, "", text, flags=re.IGNORECASE))
    return text


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_python_rule(spark, folder, request):
    rows = pages.model_noise_strip(spark, request.getfixturevalue(folder)).collect()
    assert rows
    assert [r["model_detail"] for r in rows] == [strip_noise(r["model_text"]) for r in rows]


def test_hand_cases(spark):
    texts = ["911 Carrera Coupe", "356 Speedster Convertible", "Boxster S 5 Speed Manual Transmission",
             "928 S4 Sunroo", "Cayenne SUV 4 Door", "912 Classic Car Barn Find!", "911 Targa\t", None]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = [r[0] for r in df.select(model_noise_strip(df.t)).collect()]
    # Phrases apply in list order, so "Manual" is gone before the longer transmission phrase could match.
    assert got == ["911 Carrera", "356 Speedster", "Boxster S 5 Speed Transmission", "928 S4", "Cayenne", "912", "911 Targa", None]
