"""Physical plan checks: pruned and filtered scans, no Python in the relational jobs,
hash joins only, and no shuffle in the per-row transforms."""

import pytest

from lakebatch.plans import bikes, fleet, mortality, rides, transit, weather, words
from lakebatch.sources import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def t(spark, sf001):
    return lambda name: read_table(spark, sf001, name)


def relational_jobs(t):
    return {
        "enrich_rides": rides.enrich_rides(t("ride_requests")),
        "enrich_weather": weather.enrich_weather(t("weather_days")),
        "enrich_bike_trips": bikes.enrich_bike_trips(t("bike_trips")),
        "rides_by_humidity": rides.rides_by_humidity(t("ride_requests"), t("weather_days")),
        "rides_with_weather": rides.rides_with_weather(t("ride_requests"), t("weather_days")),
        "yearly_totals_by_sex": mortality.yearly_totals_by_sex(t("mortality_stats")),
        "word_count": words.word_count(t("text_lines")),
        "bigram_counts": words.bigram_counts(t("text_lines")),
        "station_directory": bikes.station_directory(t("bike_trips")),
        "bike_relocations": bikes.bike_relocations(t("bike_trips")),
        "duration_percentiles": bikes.duration_percentiles_by_usertype(t("bike_trips")),
        "trips_per_route": transit.trips_per_route(t("transit_trips")),
        "peak_bikes_in_use": fleet.peak_bikes_in_use(t("bike_trips")),
        "station_capacity_needs": fleet.station_capacity_needs(t("bike_trips")),
        "route_headways": transit.route_headways(t("transit_trips")),
    }


def test_no_python_in_relational_jobs(t):
    for name, df in relational_jobs(t).items():
        p = plan(df)
        assert not any(node in p for node in PYTHON_NODES), name


def test_transforms_do_not_shuffle(t):
    for df in (rides.enrich_rides(t("ride_requests")), weather.enrich_weather(t("weather_days")),
               bikes.enrich_bike_trips(t("bike_trips"))):
        assert "Exchange" not in plan(df)


def test_flagship_reads_one_ride_column_and_broadcasts_weather(t):
    df = rides.rides_by_humidity(t("ride_requests"), t("weather_days"))
    p = plan(df)
    assert "BroadcastHashJoin" in p
    assert "NestedLoop" not in p and "Cartesian" not in p
    assert "ReadSchema: struct<DATE:string>" in df._jdf.queryExecution().executedPlan().toString() or \
        "struct<DATE:string>" in p


def test_rows_with_weather_streams_rides_through_a_broadcast(t):
    p = plan(rides.rides_with_weather(t("ride_requests"), t("weather_days")))
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p


def test_number_columns_are_not_read_through_text(t):
    assert "RLIKE" not in plan(bikes.enrich_bike_trips(t("bike_trips")))
    assert "RLIKE" in plan(weather.enrich_weather(t("weather_days")))


def test_year_filter_reaches_the_scan(t):
    p = plan(mortality.yearly_totals_by_sex(t("mortality_stats")))
    assert "PushedFilters: [IsNotNull(year), EqualTo(year,1991)]" in p


def test_snapshot_read_filter_reaches_the_scan(t):
    p = plan(rides.snapshot_read(t("ride_requests"), "2025-07-05"))
    assert "EqualTo(processing_date,20250705)" in p


def test_ride_reports_aggregate_before_joining(t):
    p = plan(rides.rides_by_precipitation(t("ride_requests"), t("weather_days")))
    join_at = p.index("BroadcastHashJoin")
    assert "partial_count" in p[join_at:]


def test_top_k_reports_keep_only_k_rows_per_task(t):
    assert "TakeOrderedAndProject" in plan(words.top_words(t("text_lines")))
    assert "TakeOrderedAndProject" in plan(rides.top_pickup_addresses(t("ride_requests")))
    assert "WindowGroupLimit" in plan(mortality.top_countries_by_rate(t("mortality_stats")))
