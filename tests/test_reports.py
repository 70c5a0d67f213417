"""Every report against its reference SQL, run by DuckDB over the same tables."""

import math
from collections import Counter
from datetime import datetime

import duckdb
import pytest

from lakebatch.plans import audit, bikes, city, fleet, mortality, rides, stations, transit, trip_mart, weather, words
from lakebatch.streaming import jobs as streams

TABLES = ["ride_requests", "weather_days", "bike_trips", "transit_trips", "mortality_stats", "text_lines"]

CASES = [
    (rides.enrich_rides_job, rides.ENRICH_RIDES_SQL),
    (rides.rides_by_humidity_job, rides.RIDES_BY_HUMIDITY_SQL),
    (rides.rides_by_humidity_for_day_job, rides.RIDES_BY_HUMIDITY_FOR_DAY_SQL),
    (rides.rides_by_humidity_current_weather_job, rides.RIDES_BY_HUMIDITY_CURRENT_WEATHER_SQL),
    (rides.rides_with_weather_job, rides.RIDES_WITH_WEATHER_SQL),
    (rides.rides_per_day_job, rides.RIDES_PER_DAY_SQL),
    (rides.rides_by_weekday_job, rides.RIDES_BY_WEEKDAY_SQL),
    (rides.rides_by_hour_job, rides.RIDES_BY_HOUR_SQL),
    (rides.rides_by_humidity_and_weekday_job, rides.RIDES_BY_HUMIDITY_AND_WEEKDAY_SQL),
    (rides.rides_by_precipitation_job, rides.RIDES_BY_PRECIPITATION_SQL),
    (rides.rides_by_temperature_band_job, rides.RIDES_BY_TEMPERATURE_BAND_SQL),
    (rides.top_pickup_addresses_job, rides.TOP_PICKUP_ADDRESSES_SQL),
    (rides.ride_dates_without_weather_job, rides.RIDE_DATES_WITHOUT_WEATHER_SQL),
    (rides.dedupe_landed_rides_job, rides.DEDUPE_LANDED_RIDES_SQL),
    (rides.quarantine_rides_job, rides.QUARANTINE_BAD_RIDE_ROWS_SQL),
    (rides.snapshot_read_job, rides.SNAPSHOT_READ_SQL),
    (rides.landing_lag_profile_job, rides.LANDING_LAG_PROFILE_SQL),
    (bikes.station_hourly_departures_job, streams.STATION_HOURLY_DEPARTURES_SQL),
    (weather.enrich_weather_job, weather.ENRICH_WEATHER_SQL),
    (weather.quarantine_weather_job, weather.QUARANTINE_BAD_WEATHER_ROWS_SQL),
    (weather.upsert_weather_current_job, weather.UPSERT_WEATHER_CURRENT_SQL),
    (weather.humidity_bucket_days_job, weather.HUMIDITY_BUCKET_DAYS_SQL),
    (weather.weather_revisions_job, weather.WEATHER_REVISIONS_SQL),
    (weather.weather_monthly_summary_job, weather.WEATHER_MONTHLY_SUMMARY_SQL),
    (bikes.enrich_bike_trips_job, bikes.ENRICH_BIKE_TRIPS_SQL),
    (bikes.station_directory_job, bikes.STATION_DIRECTORY_SQL),
    (bikes.station_name_changes_job, bikes.STATION_NAME_CHANGES_SQL),
    (bikes.station_daily_flow_job, bikes.STATION_DAILY_FLOW_SQL),
    (bikes.top_station_pairs_job, bikes.TOP_STATION_PAIRS_SQL),
    (bikes.trip_stats_by_usertype_job, bikes.TRIP_STATS_BY_USERTYPE_SQL),
    (bikes.trips_by_hour_and_weekday_job, bikes.TRIPS_BY_HOUR_AND_WEEKDAY_SQL),
    (bikes.bike_usage_job, bikes.BIKE_USAGE_SQL),
    (bikes.bike_relocations_job, bikes.BIKE_RELOCATIONS_SQL),
    (stations.station_components_job, stations.STATION_COMPONENTS_SQL),
    (bikes.rider_age_bands_job, bikes.RIDER_AGE_BANDS_SQL),
    (bikes.round_trip_share_job, bikes.ROUND_TRIP_SHARE_SQL),
    (bikes.bike_trips_by_humidity_job, bikes.BIKE_TRIPS_BY_HUMIDITY_SQL),
    (bikes.implausible_trips_job, bikes.IMPLAUSIBLE_TRIPS_SQL),
    (bikes.duration_percentiles_by_usertype_job, bikes.DURATION_PERCENTILES_BY_USERTYPE_SQL),
    (transit.promote_transit_trips_job, transit.PROMOTE_TRANSIT_TRIPS_SQL),
    (transit.schedule_snapshot_diff_job, transit.SCHEDULE_SNAPSHOT_DIFF_SQL),
    (transit.trips_per_route_job, transit.TRIPS_PER_ROUTE_SQL),
    (transit.trips_by_day_type_job, transit.TRIPS_BY_DAY_TYPE_SQL),
    (transit.transit_data_gaps_job, transit.TRANSIT_DATA_GAPS_SQL),
    (transit.headsign_variants_job, transit.HEADSIGN_VARIANTS_SQL),
    (mortality.yearly_totals_by_sex_job, mortality.YEARLY_TOTALS_BY_SEX_SQL),
    (mortality.yearly_totals_all_years_job, mortality.YEARLY_TOTALS_ALL_YEARS_SQL),
    (mortality.rate_per_100k_by_country_year_job, mortality.RATE_PER_100K_SQL),
    (mortality.rate_change_by_country_job, mortality.RATE_CHANGE_BY_COUNTRY_SQL),
    (mortality.top_countries_by_rate_job, mortality.TOP_COUNTRIES_BY_RATE_SQL),
    (mortality.totals_by_age_and_sex_job, mortality.TOTALS_BY_AGE_AND_SEX_SQL),
    (mortality.sex_value_audit_job, mortality.SEX_VALUE_AUDIT_SQL),
    (words.word_count_job, words.WORD_COUNT_SQL),
    (words.split_words_job, words.SPLIT_WORDS_SQL),
    (words.top_words_job, words.TOP_WORDS_SQL),
    (words.bigram_counts_job, words.BIGRAM_COUNTS_SQL),
    (words.vocabulary_summary_job, words.VOCABULARY_SUMMARY_SQL),
    (words.word_length_histogram_job, words.WORD_LENGTH_HISTOGRAM_SQL),
    (words.repeated_lines_job, words.REPEATED_LINES_SQL),
    (streams.stream_ingest_rides_job, streams.INGEST_RIDES_SQL),
    (streams.stream_rides_by_humidity_job, rides.RIDES_BY_HUMIDITY_SQL),
    (streams.stream_word_count_job, words.WORD_COUNT_SQL),
    (streams.stream_station_hourly_departures_job, streams.STATION_HOURLY_DEPARTURES_SQL),
    (streams.stream_dedupe_transit_trips_job, transit.STREAM_DEDUPE_TRANSIT_TRIPS_SQL),
    (streams.stream_late_ride_monitor_job, streams.LATE_RIDE_MONITOR_SQL),
    (streams.stream_bike_positions_job, streams.BIKE_POSITIONS_SQL),
    (fleet.peak_bikes_in_use_job, fleet.PEAK_BIKES_IN_USE_SQL),
    (fleet.station_capacity_needs_job, fleet.STATION_CAPACITY_NEEDS_SQL),
    (city.daily_city_mart_job, city.DAILY_CITY_MART_SQL),
    (city.ride_report_history_job, city.RIDE_REPORT_HISTORY_SQL),
    (weather.weather_gap_fill_job, weather.WEATHER_GAP_FILL_SQL),
    (mortality.age_standardised_rates_job, mortality.AGE_STANDARDISED_RATES_SQL),
    (audit.lake_day_audit_job, audit.LAKE_DAY_AUDIT_SQL),
    (transit.route_headways_job, transit.ROUTE_HEADWAYS_SQL),
    (transit.scheduled_trips_per_day_job, transit.SCHEDULED_TRIPS_PER_DAY_SQL),
    (audit.lake_column_profile_job, audit.LAKE_COLUMN_PROFILE_SQL),
    (trip_mart.bike_trip_mart_job, trip_mart.BIKE_TRIP_MART_SQL),
    (trip_mart.publish_trip_counts_job, trip_mart.PUBLISH_TRIP_COUNTS_SQL),
]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    return v


def multiset(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    path = f"{data_root}/{request.param}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return path, con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, tables, job, sql):
    path, con = tables
    df = job(spark, path)
    cur = con.execute(sql)
    want = multiset(cur.fetchall())
    assert df.columns == [d[0] for d in cur.description]
    assert multiset(tuple(r) for r in df.collect()) == want
