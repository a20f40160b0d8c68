"""DuckDB SQL reference implementations of the queries in ``plans.trips``."""

from tallygrid.functions.geo import COORDINATES
from tallygrid.plans.common_sql import components, finite_or_null, parse_integer, number
from tallygrid.plans.trips import MONITORED_FIELDS
from tallygrid.sources.trip_files import TRIP_FIELDS


def _round_half_ceiling_sql(value: str) -> str:
    return f"try_cast(if({value} - floor({value}) < 0.5, floor({value}), ceil({value})) AS INT)"


def _to_cents_sql(amount: str) -> str:
    return f"if(abs({finite_or_null(amount)}) <= 1e9, try_cast(round({amount} * 100) AS BIGINT), 0)"


def _number_or_nan_sql(text: str) -> str:
    return f"if(trim({text}, ' ') = 'NaN', 'NaN'::DOUBLE, {number(text)})"


def _has_valid_coordinates_sql(prefix: str) -> str:
    lon = finite_or_null(f"{prefix}_longitude")
    lat = finite_or_null(f"{prefix}_latitude")
    return f"coalesce(abs({lon}) <= 180 AND abs({lat}) <= 90 AND {lon} <> 0 AND {lat} <> 0, false)"


def _priced_trips_sql(table: str) -> str:
    return f"""(
        SELECT *, {_round_half_ceiling_sql("trip_distance")} AS bucket FROM {table}
        WHERE isfinite(total_amount) AND bucket BETWEEN 0 AND 199)"""


def _cast_field_sql(text: str, data_type: str) -> str:
    timestamp = f"try_strptime({text}, '%Y-%m-%d %H:%M:%S')"
    is_valid_timestamp = (
        f"strftime({timestamp}, '%Y-%m-%d %H:%M:%S') = {text} AND year({timestamp}) > 0"
    )
    return {
        "string": f"nullif({text}, '')",
        "int": f"try_cast({parse_integer(text)} AS INT)",
        "bigint": parse_integer(text),
        "double": number(text),
        "timestamp_ntz": f"if({is_valid_timestamp}, {timestamp}, NULL)",
    }[data_type]


_PRICED_TRIPS = _priced_trips_sql("trips")

FILTER_DATA_LINES = """
SELECT file_name, line_no, line FROM trip_lines WHERE regexp_matches(line, '^[0-9]')
"""

_SPLIT_LINES = f"""(
    SELECT *, string_split(rtrim(line, ','), ',') AS f, regexp_matches(line, '^[0-9]') AS is_data,
        {_number_or_nan_sql("f[5]")} AS distance, {_number_or_nan_sql("f[-1]")} AS amount
    FROM trip_lines)"""

PROJECT_FIELDS = f"""
SELECT file_name, line_no, distance, amount
FROM {_SPLIT_LINES}
WHERE is_data AND distance IS NOT NULL AND amount IS NOT NULL
"""

SCAN_TRIPS = f"SELECT distance, amount FROM ({PROJECT_FIELDS})"

STREAM_TRIP_AMOUNT_BY_DISTANCE = f"""
SELECT {_round_half_ceiling_sql("distance")} AS bucket, count(*) AS n_trips, avg(amount) AS mean
FROM ({SCAN_TRIPS})
WHERE bucket BETWEEN 0 AND 199
GROUP BY bucket
HAVING mean > 0 AND NOT isnan(mean)
"""

TRIP_AMOUNT_BY_DISTANCE = f"SELECT bucket, mean FROM ({STREAM_TRIP_AMOUNT_BY_DISTANCE})"

_FIELD_TEXTS = {
    field: f"trim(f[{n}], ' ')" for n, field in enumerate(TRIP_FIELDS, start=1)
}
_TYPED_FIELDS = ", ".join(
    f"{_cast_field_sql(t, f.data_type)} AS {f.name}" for f, t in _FIELD_TEXTS.items()
)
_ALL_FIELDS_VALID = " AND ".join(
    f"({f.name} IS NOT NULL OR {t} = '')" for f, t in _FIELD_TEXTS.items()
)

SCAN_TRIPS_FULL = f"""
SELECT * EXCLUDE (f)
FROM (SELECT file_name, line_no, f, {_TYPED_FIELDS} FROM {_SPLIT_LINES} WHERE is_data)
WHERE len(f) = 19 AND trip_distance IS NOT NULL AND total_amount IS NOT NULL AND {_ALL_FIELDS_VALID}
"""

TRIP_FILE_AUDIT = f"""
SELECT file_name, count(*) AS n_lines,
    count(*) FILTER (is_header) AS n_headers,
    count(*) FILTER (NOT is_header AND NOT is_data) AS n_skipped,
    count(*) FILTER (is_data AND NOT is_parsed) AS n_malformed,
    count(*) FILTER (is_parsed AND NOT is_used) AS n_out_of_range,
    count(*) FILTER (is_used) AS n_used,
    count(*) FILTER (is_used AND len(f) <> 19) AS n_odd_width
FROM (
    SELECT *, starts_with(line, 'VendorID') AS is_header,
        is_data AND distance IS NOT NULL AND amount IS NOT NULL AS is_parsed,
        is_parsed AND distance >= -0.5 AND distance < 199.5 AS is_used
    FROM {_SPLIT_LINES})
GROUP BY file_name
"""

ROUND_HALF_CEILING = f"""
SELECT trip_id, trip_distance, {_round_half_ceiling_sql("trip_distance")} AS rounded FROM trips
"""

FILTER_BUCKET_RANGE = f"""
SELECT trip_id, trip_distance, rounded AS bucket
FROM ({ROUND_HALF_CEILING})
WHERE rounded BETWEEN 0 AND 199
"""

HAVING_POSITIVE_MEAN = f"""
SELECT bucket, avg(total_amount) AS mean FROM {_PRICED_TRIPS} GROUP BY bucket HAVING mean > 0
"""

TRIP_DISTANCE_PROFILE = f"""
SELECT bucket, count(*) AS n_trips, avg(total_amount) AS mean, stddev_samp(total_amount) AS stddev,
    min(total_amount) AS min_amount,
    min(total_amount) FILTER (100 * n_up_to >= 50 * n) AS p50,
    min(total_amount) FILTER (100 * n_up_to >= 95 * n) AS p95,
    max(total_amount) AS max_amount,
    sum(count(*)) OVER (ORDER BY bucket) / sum(count(*)) OVER () AS cumulative_share
FROM (
    SELECT bucket, total_amount, count(*) OVER (PARTITION BY bucket) AS n,
        count(*) OVER (PARTITION BY bucket ORDER BY total_amount) AS n_up_to
    FROM {_PRICED_TRIPS})
GROUP BY bucket
"""

TRIP_AMOUNT_CUBE = f"""
SELECT grouping(vendor_id, payment_type, bucket)::INT AS level, vendor_id, payment_type, bucket,
    count(*) AS n_trips, sum({_to_cents_sql("total_amount")})::BIGINT AS total_cents,
    total_cents / 100 / n_trips AS mean
FROM {_PRICED_TRIPS}
GROUP BY CUBE (vendor_id, payment_type, bucket)
HAVING count(*) > 0
"""

TRIP_CHARGE_BREAKDOWN = f"""
SELECT bucket, count(*) AS n_trips, sum(fare)::BIGINT AS fare_cents, sum(tip)::BIGINT AS tip_cents,
    sum(tolls)::BIGINT AS tolls_cents, sum(surcharge)::BIGINT AS surcharge_cents,
    sum(gap)::BIGINT AS gap_cents, sum(total)::BIGINT AS total_cents,
    count(*) FILTER (gap <> 0) AS n_mismatched
FROM (
    SELECT bucket, {_to_cents_sql("fare_amount")} AS fare, {_to_cents_sql("tip_amount")} AS tip,
        {_to_cents_sql("tolls_amount")} AS tolls, {_to_cents_sql("total_amount")} AS total,
        {_to_cents_sql("extra")} + {_to_cents_sql("mta_tax")} + {_to_cents_sql("improvement_surcharge")} AS surcharge,
        total - fare - tip - tolls - surcharge AS gap
    FROM {_PRICED_TRIPS})
GROUP BY bucket
"""

TRIP_AMOUNT_OUTLIERS = f"""
SELECT trip_id, bucket, total_amount, avg(total_amount) OVER peers AS bucket_mean,
    (total_amount - bucket_mean) / stddev_samp(total_amount) OVER peers AS z_score
FROM {_PRICED_TRIPS}
WINDOW peers AS (PARTITION BY bucket)
QUALIFY abs(z_score) > 3 AND min(total_amount) OVER peers < max(total_amount) OVER peers
"""

TRIP_VENDOR_PRICE_INDEX = f"""
SELECT vendor_id, count(*) AS n_trips, avg(total_amount) AS mean_amount,
    avg(norm) AS expected_amount, mean_amount / expected_amount AS price_index
FROM (SELECT *, avg(total_amount) OVER (PARTITION BY bucket) AS norm FROM {_PRICED_TRIPS})
WHERE norm > 0 AND vendor_id IS NOT NULL
GROUP BY vendor_id
"""

TRIP_AMOUNT_REGRESSION = f"""
SELECT vendor_id, count(*) AS n_trips, regr_intercept(total_amount, trip_distance) AS intercept,
    regr_slope(total_amount, trip_distance) AS slope,
    if(count(DISTINCT total_amount) > 1, regr_r2(total_amount, trip_distance), NULL) AS r_squared
FROM {_PRICED_TRIPS}
WHERE vendor_id IS NOT NULL
GROUP BY vendor_id
HAVING count(*) >= 10 AND count(DISTINCT trip_distance) > 1
"""

TRIP_VENDOR_QUALITY = f"""
SELECT vendor_id, count(*) AS n_rows, n_rows - count(DISTINCT trip_id) AS n_repeats,
    n_rows - count(*) FILTER (trip_distance >= -0.5 AND trip_distance < 199.5) AS n_bad_distance,
    n_rows - count(*) FILTER (isfinite(total_amount) AND total_amount > 0) AS n_bad_amount,
    n_rows - count(*) FILTER (dropoff_at > pickup_at) AS n_bad_time,
    n_rows - count(*) FILTER ({_has_valid_coordinates_sql("pickup")} AND {_has_valid_coordinates_sql("dropoff")}) AS n_bad_position,
    count(*) FILTER (received_at > dropoff_at + INTERVAL 24 HOUR) AS n_late
FROM trips
GROUP BY vendor_id
"""

TRIP_DAILY_REVENUE = f"""
SELECT *,
    (sum(revenue_cents) OVER (
        PARTITION BY vendor_id ORDER BY pickup_date RANGE INTERVAL 6 DAY PRECEDING
    ))::BIGINT AS week_cents,
    (rank() OVER (PARTITION BY pickup_date ORDER BY revenue_cents DESC))::INT AS day_rank
FROM (
    SELECT vendor_id, pickup_at::DATE AS pickup_date, count(*) AS n_trips,
        sum({_to_cents_sql("total_amount")})::BIGINT AS revenue_cents
    FROM trips
    WHERE vendor_id IS NOT NULL AND pickup_at IS NOT NULL
    GROUP BY ALL)
"""

TRIP_WEEKLY_PATTERN = """
SELECT isodow(pickup_at)::INT AS weekday, hour(pickup_at)::INT AS pickup_hour, count(*) AS n_trips,
    avg(trip_distance) AS mean_distance, avg(total_amount) AS mean_amount,
    avg(duration) AS mean_minutes, 60 * sum(trip_distance) / sum(duration) AS speed_mph
FROM (SELECT *, (epoch_us(dropoff_at) - epoch_us(pickup_at)) / 6e7 AS duration FROM trips)
WHERE trip_distance > 0 AND trip_distance < 199.5 AND isfinite(total_amount)
    AND duration > 0 AND duration <= 360
GROUP BY 1, 2
"""

TRIP_FLOW_MATRIX = f"""
WITH routes AS (
    SELECT floor(pickup_longitude * 100)::INT AS from_x, floor(pickup_latitude * 100)::INT AS from_y,
        floor(dropoff_longitude * 100)::INT AS to_x, floor(dropoff_latitude * 100)::INT AS to_y,
        count(*) AS n_trips
    FROM trips
    WHERE {_has_valid_coordinates_sql("pickup")} AND {_has_valid_coordinates_sql("dropoff")}
    GROUP BY ALL
), zones AS (
    SELECT x, y, row_number() OVER (ORDER BY x, y) - 1 AS n
    FROM (SELECT from_x AS x, from_y AS y FROM routes UNION SELECT to_x, to_y FROM routes)
)
SELECT a.n AS i, b.n AS j, routes.*
FROM routes
JOIN zones a ON a.x = from_x AND a.y = from_y
JOIN zones b ON b.x = to_x AND b.y = to_y
"""

TRIP_PICKUP_REGIONS = f"""
WITH RECURSIVE busy AS (
    SELECT floor(pickup_longitude * 100)::INT AS x, floor(pickup_latitude * 100)::INT AS y,
        count(*) AS n_pickups, row_number() OVER (ORDER BY x, y) AS id
    FROM trips
    WHERE {_has_valid_coordinates_sql("pickup")}
    GROUP BY x, y
    HAVING count(*) >= 5
), touching AS (
    SELECT a.id AS src, b.id AS dst
    FROM busy a JOIN busy b ON abs(a.x - b.x) <= 1 AND abs(a.y - b.y) <= 1
), {components("regions", "busy", "touching")}
SELECT member.x, member.y, member.n_pickups, corner.x AS region_x, corner.y AS region_y,
    count(*) OVER (PARTITION BY component) AS region_zones,
    (sum(member.n_pickups) OVER (PARTITION BY component))::BIGINT AS region_pickups
FROM regions JOIN busy member USING (id) JOIN busy corner ON corner.id = component
"""

TRIP_AMOUNT_INCREMENTAL = f"""
SELECT delivery_month, bucket, if(row_number() OVER so_far = 1, 'insert', 'update') AS action,
    n_added, (sum(n_added) OVER so_far)::BIGINT AS n_trips, sum(total) OVER so_far / n_trips AS mean
FROM (
    SELECT date_trunc('month', received_at)::DATE AS delivery_month, bucket, count(*) AS n_added,
        sum(total_amount) AS total
    FROM {_PRICED_TRIPS}
    GROUP BY ALL)
WINDOW so_far AS (PARTITION BY bucket ORDER BY delivery_month)
"""

TRIP_UPSERT = f"""
SELECT *, min(received_at) OVER (PARTITION BY trip_id) AS first_received_at
FROM (
    SELECT trip_id, received_at, {finite_or_null("total_amount")} AS total_amount,
        {finite_or_null("trip_distance")} AS trip_distance, pickup_at, vendor_id
    FROM trips)
QUALIFY row_number() OVER (
    PARTITION BY trip_id
    ORDER BY received_at DESC, total_amount DESC NULLS LAST, trip_distance DESC NULLS LAST,
        pickup_at DESC NULLS LAST, vendor_id DESC NULLS LAST
) = 1
"""

STREAM_TRIP_AMOUNT_CORRECTED = f"""
SELECT bucket, count(*) AS n_trips, avg(total_amount) AS mean
FROM {_priced_trips_sql(f"({TRIP_UPSERT})")}
GROUP BY bucket
HAVING mean > 0
"""

STREAM_TRIP_HOURLY_WINDOWS = f"""
SELECT date_trunc('hour', pickup_at) AS window_start, count(*) FILTER (NOT late) AS n_trips,
    count(*) FILTER (late) AS n_late,
    sum(if(late, 0, {_to_cents_sql("total_amount")}))::BIGINT AS revenue_cents
FROM (SELECT *, received_at > pickup_at + INTERVAL 24 HOUR AS late FROM trips)
WHERE pickup_at <= received_at
GROUP BY 1
"""

STREAM_TRIP_DEDUPLICATE = f"""
SELECT trip_id, vendor_id, pickup_at, {finite_or_null("trip_distance")} AS trip_distance,
    {finite_or_null("total_amount")} AS total_amount
FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM trips)
"""

_TRIPS_WITH_LOCATION = f"(SELECT * FROM trips WHERE pickup_at IS NOT NULL AND {_has_valid_coordinates_sql('pickup')} AND {_has_valid_coordinates_sql('dropoff')})"
_DEDUPLICATED_TRIPS = f"""(
    SELECT * FROM {_TRIPS_WITH_LOCATION}
    QUALIFY row_number() OVER (
        PARTITION BY trip_id ORDER BY received_at DESC, pickup_at DESC, {" DESC, ".join(COORDINATES)} DESC) = 1)"""
_ROUTE_COLUMNS = ("from_x", "from_y", "to_x", "to_y")


def _route_columns_sql(level: int = 0) -> str:
    return ", ".join(
        f"floor({coord} * 100 / {2**level})::INT AS {name}"
        for coord, name in zip(COORDINATES, _ROUTE_COLUMNS)
    )


def _release_level_sql(level: int) -> str:
    return f"""level_{level} AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY period_start, {", ".join(_ROUTE_COLUMNS)}) AS n_trips
        FROM (
            SELECT pickup_at, {", ".join(COORDINATES)}, {level} AS level, {_route_columns_sql(level)},
                time_bucket(INTERVAL {2**level} HOUR, pickup_at, TIMESTAMP '1970-01-01') AS period_start
            FROM {f"level_{level - 1} WHERE n_trips < 5" if level else _DEDUPLICATED_TRIPS}))"""


TRIP_SHARED_RIDES = f"""
WITH journeys AS MATERIALIZED (SELECT *, epoch_us(pickup_at) AS moment FROM {_DEDUPLICATED_TRIPS}),
partners AS (
    SELECT own.trip_id, other.trip_id AS partner_id, other.moment - own.moment AS gap
    FROM journeys own JOIN journeys other ON other.moment BETWEEN own.moment - 300000000 AND own.moment + 300000000
    WHERE own.trip_id <> other.trip_id
        AND greatest({", ".join(f"abs(own.{name} - other.{name})" for name in COORDINATES)}) <= 0.01::DOUBLE
    QUALIFY row_number() OVER (PARTITION BY own.trip_id ORDER BY abs(gap), partner_id) = 1)
SELECT trip_id, partner_id, gap / 1e6 AS gap_seconds FROM journeys LEFT JOIN partners USING (trip_id)
"""

TRIP_PEAK_FLEET = """
WITH parts AS MATERIALIZED (
    SELECT vendor_id, service_date, greatest(pickup_at, service_date::TIMESTAMP) AS begins,
        least(dropoff_at, (service_date + 1)::TIMESTAMP) AS ends
    FROM (
        SELECT *, unnest([pickup_at::DATE, pickup_at::DATE + 1]) AS service_date
        FROM (SELECT DISTINCT trip_id, vendor_id, pickup_at, dropoff_at FROM trips)
        WHERE dropoff_at > pickup_at AND dropoff_at <= pickup_at + INTERVAL 6 HOUR)
    WHERE begins < ends),
levels AS (
    SELECT moments.*, count(*) AS peak
    FROM (SELECT DISTINCT vendor_id AS vendor, service_date AS day, begins AS peak_at FROM parts) moments
    JOIN parts ON vendor IS NOT DISTINCT FROM vendor_id AND day = service_date AND begins <= peak_at AND peak_at < ends
    GROUP BY vendor, day, peak_at
    QUALIFY row_number() OVER (PARTITION BY vendor, day ORDER BY count(*) DESC, peak_at) = 1)
SELECT vendor_id, service_date, count(*) AS n_trips, peak, peak_at,
    sum(epoch_us(ends) - epoch_us(begins)) / 60e6 AS busy_minutes
FROM parts JOIN levels ON vendor IS NOT DISTINCT FROM vendor_id AND day = service_date
GROUP BY ALL
"""

TRIP_ANONYMOUS_RELEASE = f"""
WITH {", ".join(map(_release_level_sql, range(8)))}
SELECT DISTINCT level, period_start, {", ".join(_ROUTE_COLUMNS)}, n_trips
FROM ({" UNION ALL ".join(f"SELECT * FROM level_{level}" for level in range(8))})
WHERE n_trips >= 5
"""

_MEASURES = " UNION ALL ".join(
    f"SELECT received_at, '{name}' AS field, {finite_or_null(f'{name}::DOUBLE')} + 0 AS value FROM trips"
    for name in MONITORED_FIELDS
)

TRIP_DELIVERY_DRIFT = f"""
WITH measures AS MATERIALIZED (SELECT date_trunc('week', received_at)::DATE AS week, field, value FROM ({_MEASURES})),
compared AS MATERIALIZED (
    SELECT week_start, field, value, week = week_start AS is_own
    FROM measures JOIN (SELECT DISTINCT week AS week_start FROM measures) ON week <= week_start
    WHERE week_start > (SELECT min(week) FROM measures)),
totals AS (
    SELECT week_start, field, count(value) FILTER (is_own) AS n_values,
        count(*) FILTER (is_own AND value IS NULL) AS n_missing, count(value) FILTER (NOT is_own) AS n_earlier
    FROM compared GROUP BY ALL),
differences AS (
    SELECT week_start, field,
        abs(sum(is_own::INT) OVER below / n_values - sum(1 - is_own::INT) OVER below / n_earlier) AS difference
    FROM compared JOIN totals USING (week_start, field)
    WHERE value IS NOT NULL AND n_values > 0 AND n_earlier > 0
    WINDOW below AS (PARTITION BY week_start, field ORDER BY value))
SELECT *, drift > 1.63::DOUBLE * sqrt(1 / nullif(n_values, 0) + 1 / nullif(n_earlier, 0)) AS drifted
FROM totals
LEFT JOIN (SELECT week_start, field, max(difference) AS drift FROM differences GROUP BY ALL) USING (week_start, field)
"""

STREAM_TRIP_TOP_ROUTES = f"""
SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY n_trips DESC, {", ".join(_ROUTE_COLUMNS)})::INT AS rank,
    {", ".join(_ROUTE_COLUMNS)}, n_trips
FROM (
    SELECT date_trunc('hour', pickup_at) - to_hours(earlier) AS window_start, {_route_columns_sql()},
        count(DISTINCT trip_id) AS n_trips
    FROM {_TRIPS_WITH_LOCATION}, range(24) AS hours(earlier)
    GROUP BY ALL)
QUALIFY rank <= 10
"""
