import pytest

from meterlake.days import DayRange, parse_day, get_processing_date
from tests.rows import day, collect_sorted_tuples, values

MALFORMED_DATES = [
    None,
    "",
    "2024-3-7",
    "20240307",
    "2024-02-30",
    "0000-01-01",
    " 2024-03-07",
    "2024-03-07\n",
    "2024-03-07T00",
]


@pytest.mark.parametrize("text", MALFORMED_DATES)
def test_parse_day_rejects_missing_or_malformed_date(text):
    with pytest.raises(ValueError):
        parse_day(text)


def test_day_range_rejects_start_after_end():
    with pytest.raises(ValueError, match="after the end"):
        DayRange.of("2024-01-02", "2024-01-01")


def test_shift_ends_adds_leap_day_and_shift_in_step_preserves_length():
    date_range = DayRange.of("2026-02-28", "2026-03-01")
    assert list(date_range.shift_ends(2)) == [
        day("2024-02-28"),
        day("2024-02-29"),
        day("2024-03-01"),
    ]
    assert list(date_range.shift_in_step(2)) == [day("2024-02-28"), day("2024-02-29")]
    assert date_range.shift_ends(0) == date_range.shift_in_step(0) == date_range


def test_processing_date_skips_leap_day():
    assert [get_processing_date("2026-03-01"), get_processing_date("2026-03-02")] == [
        day("2024-02-28"),
        day("2024-03-01"),
    ]
