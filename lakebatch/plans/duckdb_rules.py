"""The parsing rules of :mod:`lakebatch.functions`, restated in DuckDB SQL.

The reference SQL constants of the plan modules are built from these
fragments, so each rule is spelled once.  Each function returns an SQL
expression over the column expression it is given.
"""


def us_date(c: str) -> str:
    return (f"(CASE WHEN regexp_matches({c}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') "
            f"THEN try_strptime({c}, '%m/%d/%Y')::DATE END)")


def compact_date(c: str) -> str:
    return (f"(CASE WHEN regexp_matches({c}, '^[0-9]{{8}}$') "
            f"THEN try_strptime({c}, '%Y%m%d')::DATE END)")


def local_ts(c: str) -> str:
    return (f"(CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') "
            f"THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END)")


def num(c: str) -> str:
    return (f"(CASE WHEN isfinite(TRY_CAST(CAST({c} AS VARCHAR) AS DOUBLE)) "
            f"THEN TRY_CAST(CAST({c} AS VARCHAR) AS DOUBLE) END)")


def hum_bucket(c: str) -> str:
    return f"TRY_CAST(((TRY_CAST(trunc({num(c)}) AS BIGINT) + 5) // 10) * 10 AS INTEGER)"


def hour12(c: str) -> str:
    shape = "'^(0?[1-9]|1[0-2]):([0-5][0-9]):([0-5][0-9]) (AM|PM)$'"
    return (f"(CASE WHEN regexp_matches({c}, {shape}) THEN "
            f"(CAST(regexp_extract({c}, {shape}, 1) AS INTEGER) % 12) + "
            f"(CASE WHEN regexp_extract({c}, {shape}, 4) = 'PM' THEN 12 ELSE 0 END) END)")


def words(c: str) -> str:
    return (f"list_filter(regexp_split_to_array(lower({c}), '[^\\p{{L}}\\p{{M}}\\p{{Nd}}'']+'), "
            f"lambda x: x <> '')")


def miles(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    p1, l1, p2, l2 = (f"radians({num(c)})" for c in (lat1, lon1, lat2, lon2))
    a = (f"(pow(sin(({p2} - {p1}) / 2), 2) + cos({p1}) * cos({p2}) * "
         f"pow(sin(({l2} - {l1}) / 2), 2))")
    capped = f"(CASE WHEN {a} > 1 THEN 1.0 ELSE {a} END)"
    return f"round(2 * 6371000.0 * asin(sqrt({capped})) / 1609.344, 2)"


def trip_miles() -> str:
    return miles("start_station_latitude", "start_station_longitude",
                 "end_station_latitude", "end_station_longitude")
