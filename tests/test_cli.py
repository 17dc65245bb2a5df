"""Command-line argument handling and the rows its jobs write."""

from __future__ import annotations

import datetime as dt

import pytest

from clickscrub.__main__ import _parser


def test_daily_needs_exactly_one_source():
    args = _parser().parse_args(["daily", "--csv-root", "/in", "--out", "/out", "--date", "2025-09-15"])
    assert args.csv_root == "/in" and args.landing is None and args.date == dt.date(2025, 9, 15)
    with pytest.raises(SystemExit):
        _parser().parse_args(["daily", "--csv-root", "/in", "--landing", "/l", "--out", "/out"])


def test_backfill_parses_the_range():
    args = _parser().parse_args(
        ["backfill", "--landing", "/l", "--out", "/o", "--first", "2025-09-01", "--last", "2025-09-30"]
    )
    assert (args.first, args.last) == (dt.date(2025, 9, 1), dt.date(2025, 9, 30))
