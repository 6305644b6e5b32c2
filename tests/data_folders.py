"""Where the test tables are."""

from __future__ import annotations

import os


def data_root() -> str:
    """The folder holding the sf0.001, sf0.01, sf0.1 and odd table folders."""
    return os.environ["TEST_DATA_DIR"]
