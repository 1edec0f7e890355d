"""Export parsing and merging against a plain-Python reading of the same rules."""

from __future__ import annotations

import datetime as dt

import pytest
from shopstar.sources.tables import read_table

from .export_rules import parse, split_csv


def _lines(spark, folder):
    return read_table(spark, folder, "pageview_export_lines")


def test_split_csv_helper_itself():
    assert split_csv('1,"a,""b""",,x') == ["1", 'a,"b"', "", "x"]
    assert split_csv('1,"open') is None
    assert split_csv("") == [""]
