"""Test quality checks, plans and reports on small datasets against hand-calculated results."""

import hashlib
from datetime import timedelta
from math import inf, nan

import pytest

from meterlake.columns import DROPOFF, PICKUP
from meterlake.plans import queries as plans
from meterlake.quality import queries as quality
from meterlake.reports import queries as reports
from meterlake.sources.datasets import SCHEMAS
from tests.rows import at, day, make_trip, collect_sorted_tuples, write_parquet

ZONES = [
    (1, "North", "Quay", "Core"),
    (2, "South", "Field", None),
    (3, None, "Moor", None),
]
MONDAY, TUESDAY, WEDNESDAY = (
    day(f"2024-01-{day_num}") for day_num in ("08", "09", "10")
)


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that writes the given datasets to Parquet and runs a query on them.

    The zone lookup defaults to ZONES.
    """

    def run_query(query, **datasets):
        for name, rows in ({"zone_lookup": ZONES} | datasets).items():
            write_parquet(tmp_path / f"{name}.parquet", rows, SCHEMAS[name])
        return query(spark, str(tmp_path))

    return run_query


def picked_up(time: str | None, **others) -> dict:
    return make_trip(**{PICKUP: time and at(time)}, **others)


def run(run_id: int, job_name: str = "facts", days: str = "/", **overrides) -> dict:
    start, end = days.split("/")
    defaults = {"run_date": day("2026-01-11"), "run_state": "success"}
    fields = {
        "run_id": run_id,
        "job_name": job_name,
        "start_date": start,
        "end_date": end,
    }
    return defaults | fields | overrides


def test_load_history_audit_compares_loaded_and_source_rows_per_day(answer):
    runs = [
        run(1, days="2026-01-08/2026-01-10"),
        run(2, days="2024-01-09/2024-01-10", year_offset="0", write_mode="overwrite"),
        run(3),
        run(4, run_state="failed"),
        run(5, write_mode="Overwrite"),
        run(6, days="2026-01-10/2026-01-08"),
        run(7, "facts "),
    ]
    trips = [
        make_trip(source_date=date) for date in (MONDAY, TUESDAY, WEDNESDAY, WEDNESDAY)
    ]
    assert collect_sorted_tuples(
        answer(quality.fact_load_history_audit, load_runs=runs, trips=trips)
    ) == [
        (MONDAY, 0, 1, 0, None, "missing"),
        (TUESDAY, 1, 1, 1, 2, "ok"),
        (WEDNESDAY, 2, 2, 4, 3, "duplicated"),
    ]


def test_orphan_keys_include_nulls_and_out_of_range_time_keys(answer):
    trips = [
        make_trip(ratecodeid=6.9, **{DROPOFF: at("2024-03-31 23:59:59")}),
        make_trip(
            ratecodeid=nan,
            pulocationid=9,
            source_date=MONDAY,
            **{DROPOFF: at("2024-04-01")},
        ),
        picked_up(None, ratecodeid=1e20, payment_type=0, dolocationid=None),
    ]
    assert collect_sorted_tuples(answer(quality.fact_orphan_keys, trips=trips)) == [
        ("dropoff_time", 202404010000, 1, MONDAY, MONDAY),
        ("dropoff_zone", None, 1, WEDNESDAY, WEDNESDAY),
        ("payment", 0, 1, WEDNESDAY, WEDNESDAY),
        ("pickup_time", None, 1, WEDNESDAY, WEDNESDAY),
        ("pickup_zone", 9, 1, MONDAY, MONDAY),
        ("rate", None, 2, MONDAY, WEDNESDAY),
    ]


def test_classifies_rows_as_on_time_late_early_or_undated(answer):
    times = [
        "2024-01-10 23:59",
        "2024-01-09 23:59",
        "2024-01-09",
        "2023-01-10",
        "2024-01-11",
        None,
    ]
    trips = [*map(picked_up, times), make_trip(source_date=MONDAY)]
    assert collect_sorted_tuples(answer(quality.late_rows_by_day, trips=trips)) == [
        (MONDAY, 1, 0, 0, 1, 0, None, 0),
        (WEDNESDAY, 6, 1, 3, 1, 1, 365, 2),
    ]


def test_resend_differences_use_latest_version_and_count_duplicates(answer):
    nan_trip = make_trip(total_amount=nan, vendorid=None)
    old_ts = at("2024-02-01")
    new_ts = at("2024-02-02")
    resends = [
        make_trip(published_at=old_ts),
        nan_trip | {"published_at": new_ts},
        make_trip(published_at=new_ts, total_amount=-0.005),
        make_trip(published_at=old_ts, source_file="A.parquet"),
    ]
    result_df = answer(
        quality.resend_differences,
        trips=[nan_trip] * 3 + [make_trip()],
        trip_resends=resends,
    )
    assert collect_sorted_tuples(result_df) == [
        (WEDNESDAY, "A.parquet", 0, 1, 0, 1, 0, 0.0, 10.0),
        (WEDNESDAY, "a.parquet", 4, 2, 1, 1, 3, 10.0, -0.01),
    ]


def test_daily_volume_is_compared_with_trailing_two_week_median(answer):
    volumes = {1: 4, 2: 8, 4: 2, 5: 9, 6: 3, 21: 1}
    trips = [
        make_trip(source_date=day(f"2024-01-{day_num:02}"), source_file="aA"[i % 2])
        for day_num, count in volumes.items()
        for i in range(count)
    ]
    rows = [
        row[1:]
        for row in collect_sorted_tuples(
            answer(quality.daily_volume_check, trips=trips)
        )
    ]
    assert rows[:6] + rows[19:] == [
        (4, 2, None, "unknown"),
        (8, 2, 4.0, "normal"),
        (0, 0, 6.0, "absent"),
        (2, 2, 6.0, "low"),
        (9, 2, 4.0, "high"),
        (3, 2, 6.0, "normal"),
        (0, 0, 3.0, "absent"),
        (1, 1, None, "unknown"),
    ]


def test_column_profile_computes_statistics_over_finite_values(answer):
    trips = [make_trip(extra=value) for value in (None, nan, -inf, 0.0, -0.0, -3.0)]
    profile_df = answer(quality.trip_column_profile, trips=trips)
    stats_by_column = {
        name: stats for _, name, *stats in collect_sorted_tuples(profile_df)
    }
    assert len(stats_by_column) == 16
    assert stats_by_column["extra"] == [6, 1, 2, 2, -3.0, 0.0, -1.0]
    assert stats_by_column["mta_tax"] == [6, 6, 0, 0, None, None, None]


def test_fare_totals_are_reconciled_with_charges_in_rounded_cents(answer):
    trips = [
        make_trip(),
        make_trip(extra=0.005, mta_tax=0.005, total_amount=10.02),
        make_trip(total_amount=10.5),
        make_trip(tip_amount=2.0),
        make_trip(vendorid=None, total_amount=None),
        make_trip(vendorid=None, extra=nan),
        make_trip(vendorid=None, tolls_amount=-1e9),
    ]
    assert collect_sorted_tuples(answer(quality.fare_total_check, trips=trips)) == [
        (WEDNESDAY, None, 3, 3, 0, 0, 0, 0),
        (WEDNESDAY, 1, 4, 0, 2, 1, 1, -150),
    ]


def test_each_charge_matches_at_most_one_refund(answer):
    refund = make_trip(vendorid=None, total_amount=-10.0, source_date=MONDAY)
    trips = [
        refund,
        refund,
        make_trip(vendorid=None),
        make_trip(total_amount=-5.0),
        make_trip(total_amount=-inf),
    ]
    result_df = answer(quality.refund_matching, trips=[*trips, make_trip()])
    assert collect_sorted_tuples(result_df, "vendorid", *result_df.columns[5:]) == [
        (None, 10.0, 2, 1, 1, -2),
        (1, 5.0, 1, 0, 1, None),
    ]


def test_duplicate_objects_select_original_by_earliest_timestamp_then_key(answer):
    early, late = at("2024-01-01"), at("2024-01-02")
    objects = [
        ("A", late, b"xy"),
        ("b", early, b"xy"),
        ("C", early, b"xy"),
        ("d", early, b"x"),
    ]
    objects += [("e", early, b""), ("f", early, b"")]
    assert collect_sorted_tuples(
        answer(quality.duplicate_bronze_objects, bronze_objects=objects)
    ) == [(key, 2, hashlib.sha256(b"xy").hexdigest(), 3, "C") for key in "ACb"]


def test_resolve_run_parameters_applies_defaults_and_reports_first_error(answer):
    runs = [
        run(1, "ingest", days="never/", year_offset="x"),
        run(2, "ingest", run_mode="Batch"),
        run(3, "ingest", run_mode="batch"),
        run(4, "ingest", days="2026-02-28/2026-03-01", run_mode="batch"),
        run(5, days="2026-02-28/2026-03-01"),
        run(6, days="2028-02-29/2028-02-29", year_offset="01"),
        run(7, days="2026-02-29/", write_mode=" append"),
        run(8, days="2026-02-29/", year_offset="100"),
        run(9, days="2026-02-01/", year_offset="100"),
        run(10, days="2026-02-01/"),
        run(11, "dimensions"),
    ]
    assert [
        row[2:]
        for row in collect_sorted_tuples(
            answer(plans.resolve_run_parameters, load_runs=runs)
        )
    ] == [
        ("ok", day("2024-01-11"), day("2024-01-11")),
        ("bad_mode", None, None),
        ("bad_date", None, None),
        ("ok", day("2024-02-28"), day("2024-02-29")),
        ("ok", day("2024-02-28"), day("2024-03-01")),
        ("ok", day("2027-02-28"), day("2027-02-28")),
        *(
            (status, None, None)
            for status in ("bad_mode", "bad_date", "bad_offset", "reversed")
        ),
        ("ok", WEDNESDAY, WEDNESDAY),
    ]


def test_day_spine_increments_backfill_and_source_dates_together(answer):
    runs = [
        run(1, "ingest", "2026-02-28/2026-03-01", run_mode="batch", run_state="failed"),
        run(2, "ingest", "2024-02-29/2024-02-29", run_mode="batch", year_offset="0"),
        run(3, "ingest", "2026-03-01/2026-02-28", run_mode="batch"),
        run(4, "ingest", "2026-02-28/2026-03-01"),
    ]
    leap_day = day("2024-02-29")
    trips = [make_trip(source_date=leap_day)] * 2
    assert collect_sorted_tuples(
        answer(plans.day_spine, load_runs=runs, trips=trips)
    ) == [
        (1, day("2026-02-28"), day("2024-02-28"), 0),
        (1, day("2026-03-01"), leap_day, 2),
        (2, leap_day, leap_day, 2),
    ]


def test_location_history_adds_version_only_when_attributes_change(answer):
    first_ts = at("2024-01-01")
    second_ts = at("2024-02-01")
    revisions = [
        (1, 2, second_ts, "overruled", "Field", None),
        (2, 2, second_ts, "south", "Field", None),
        (3, 2, first_ts, "South", "Field", None),
        (4, 9, first_ts, None, None, None),
    ]
    result_df = answer(
        plans.dim_location_history, zone_lookup=ZONES[1:2], zone_revisions=revisions
    )
    assert collect_sorted_tuples(result_df) == [
        (2, 1, "South", "Field", None, None, second_ts, False),
        (2, 2, "south", "Field", None, second_ts, None, True),
        (9, 1, None, None, None, first_ts, None, True),
    ]


def test_deduplication_keeps_first_record_by_source_date_then_file_name(answer):
    sources = [(WEDNESDAY, "A"), (MONDAY, "a"), (MONDAY, "Z"), (MONDAY, "Z")]
    trips = [
        make_trip(source_date=date, source_file=name, extra=nan)
        for date, name in sources
    ]
    result_df = answer(
        plans.fact_remove_repeats,
        trips=[*trips, make_trip(total_amount=-10.0, extra=nan)],
    )
    assert collect_sorted_tuples(
        result_df, "source_date", "source_file", "total_amount", "copies"
    ) == [
        (MONDAY, "Z", 10.0, 4),
        (WEDNESDAY, "a.parquet", -10.0, 1),
    ]


def test_rollup_groups_null_pickup_times_separately_at_each_grain(answer):
    trips = [picked_up("2024-03-10 02:30"), picked_up("2024-03-11", total_amount=inf)]
    trips.append(picked_up(None, total_amount=0.005))
    assert collect_sorted_tuples(
        answer(reports.revenue_calendar_rollup, trips=trips)
    ) == [
        ("day", None, None, None, 1, 0.01),
        ("day", 2024, 3, 10, 1, 10.0),
        ("day", 2024, 3, 11, 1, 0.0),
        ("month", None, None, None, 1, 0.01),
        ("month", 2024, 3, None, 2, 10.0),
        ("total", None, None, None, 3, 10.01),
        ("year", None, None, None, 1, 0.01),
        ("year", 2024, None, None, 2, 10.0),
    ]


def test_cube_distinguishes_subtotals_from_nulls_and_counts_distinct_routes(answer):
    trips = [
        make_trip(),
        make_trip(ratecodeid=1.9, payment_type=2),
        make_trip(pulocationid=None, ratecodeid=nan),
    ]
    rows = collect_sorted_tuples(answer(reports.payment_rate_cube, trips=trips))
    assert len(rows) == 18
    assert [row for row in rows if row[0] in (3, 6, 7)] == [
        (3, None, None, None, 1, 0, 10.0),
        (3, "North", None, None, 2, 1, 20.0),
        (6, None, None, None, 1, 0, 10.0),
        (6, None, None, 1, 2, 1, 20.0),
        (7, None, None, None, 3, 1, 30.0),
    ]


def test_unknown_and_null_payments_are_unlisted(answer):
    trips = [make_trip(payment_type=code) for code in (1, 6, 0, None)] + [
        make_trip(pulocationid=None)
    ]
    assert collect_sorted_tuples(answer(reports.payment_mix_by_zone, trips=trips)) == [
        (None, None, 1, 0, 0, 0, 0, 0, 0, 1, 1.0),
        (1, "Quay", 1, 0, 0, 0, 0, 1, 2, 4, 0.25),
    ]


def test_tip_rate_groups_valid_card_trips_into_one_mile_bands(answer):
    trips = [
        make_trip(tip_amount=0.0, trip_distance=0.0),
        make_trip(tip_amount=4.0, trip_distance=0.99, fare_amount=30.0),
        make_trip(tip_amount=1.0, trip_distance=1e20, pulocationid=9),
        *(make_trip(tip_amount=tip) for tip in (None, -1.0, nan)),
        make_trip(tip_amount=1.0, fare_amount=0.0),
        make_trip(tip_amount=1.0, payment_type=2),
    ]
    assert collect_sorted_tuples(answer(reports.tip_rate_by_distance, trips=trips)) == [
        (None, 20, 1, 1, 1.0, 0.1),
        ("North", 0, 2, 1, 2.0, 0.1),
    ]


def test_rolling_seven_day_revenue_spans_months_and_month_to_date_resets(answer):
    times = ["2023-12-31 23:59", "2024-01-31", "2024-02-02", None]
    result_df = answer(reports.zone_rolling_revenue, trips=map(picked_up, times))
    by_zone_day = {
        (zone, str(date)): metrics
        for zone, date, *metrics in collect_sorted_tuples(result_df)
    }
    assert len(by_zone_day) == 3 * 91
    days = ("01-01", "01-31", "02-01", "02-06", "02-07")
    assert [by_zone_day[1, f"2024-{month_day}"] for month_day in days] == [
        [0, 0.0, 0.0, 0.0],
        [1, 10.0, 10.0, 10.0],
        [0, 0.0, 10.0, 0.0],
        [0, 0.0, 20.0, 10.0],
        [0, 0.0, 10.0, 10.0],
    ]


def test_weekly_growth_uses_previous_calendar_week_and_ties_share_rank(answer):
    trips = [
        *map(
            picked_up,
            ["2008-12-29", "2009-01-05", "2009-01-11 23:59", "2009-01-19", None],
        )
    ]
    trips += [picked_up(time, pulocationid=9) for time in ("2009-01-04", "2009-01-05")]
    assert collect_sorted_tuples(answer(reports.weekly_zone_growth, trips=trips)) == [
        (1, day("2008-12-29"), 2009, 1, 1, 0, None, 1),
        (1, day("2009-01-05"), 2009, 2, 2, 1, 1.0, 1),
        (1, day("2009-01-19"), 2009, 4, 1, 0, None, 1),
        (9, day("2008-12-29"), 2009, 1, 1, 0, None, 1),
        (9, day("2009-01-05"), 2009, 2, 1, 1, 0.0, 2),
    ]


def test_heatmap_zero_fills_hours_without_trips(answer):
    sundays = [day("2024-01-07") + timedelta(weeks=offset) for offset in range(14)]
    trips = [picked_up(f"{date} 02:30") for date in (*sundays, sundays[0])] + [
        make_trip(pulocationid=9)
    ]
    rows = collect_sorted_tuples(answer(reports.demand_heatmap, trips=trips))
    assert len(rows) == 2 * 168
    assert [row for row in rows if row[3]] == [
        (None, 3, 8, 1, 1 / 13, 1, 0),
        ("North", 7, 2, 14, 14 / 13, 2, 1),
    ]


def test_cumulative_net_flow_resets_daily(answer):
    trips = [
        picked_up("2024-01-09 22:10", dolocationid=None),
        picked_up(
            "2024-01-09 23:59", dolocationid=1, **{DROPOFF: at("2024-01-10 00:00")}
        ),
        picked_up(None, dolocationid=9),
    ]
    assert collect_sorted_tuples(answer(reports.zone_hourly_net_flow, trips=trips)) == [
        (1, at("2024-01-09 22:00"), 1, 0, -1, -1),
        (1, at("2024-01-09 23:00"), 1, 0, -1, -2),
        (1, at("2024-01-10 00:00"), 0, 1, 1, 1),
        (9, at("2024-01-10 08:00"), 0, 1, 1, 1),
    ]


def test_top_routes_returns_ten_and_computes_share_over_all_routes(answer):
    zones = [(zone_id, None, f"Zone {zone_id}", None) for zone_id in range(1, 13)]
    trips = [
        make_trip(dolocationid=zone_id)
        for zone_id in (*range(1, 13), 12, 12, 12, 12, 99, None)
    ]
    rows = collect_sorted_tuples(
        answer(reports.top_routes_per_borough, trips=trips, zone_lookup=zones)
    )
    assert rows[0] == (None, 1, 1, 12, "Zone 1", "Zone 12", 5, 5 / 16, 50.0)
    assert [row[3] for row in rows[1:]] == list(range(1, 10))


def test_frequent_routes_require_at_least_two_trips_per_thousand(answer):
    route_counts = {(1, 2): 1995, (2, 1): 4, (2, 2): 1, (None, 2): 500}
    trips = [
        make_trip(pulocationid=pu, dolocationid=do)
        for (pu, do), n in route_counts.items()
        for _ in range(n)
    ]
    assert collect_sorted_tuples(
        answer(reports.approx_frequent_routes, trips=trips)
    ) == [
        (1, 2, 1995, 2000),
        (2, 1, 4, 2000),
    ]
