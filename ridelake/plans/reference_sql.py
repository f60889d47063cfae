"""Reference SQL (DuckDB dialect) stating what the trip queries return.

Each constant is a standalone query over views named ``trip_history``, ``riders``
and ``product_catalog``.  It is written independently of the Spark code (the
dictionaries are spelt out as ``CASE`` branches) so that comparing the two can
catch mistakes in either.  Tests run it with DuckDB over the same Parquet files.

DuckDB differences handled here: ``dayofweek`` numbers Sunday as 0; floats are
widened to double before the mile factor; minutes use ``format('{:,.2f}')``.
"""

from __future__ import annotations


def _parsed(col: str) -> str:
    """First 19 characters read as yyyy-MM-dd HH:mm:ss (T allowed), else NULL."""
    head = f"substr({col}, 1, 19)"
    return (
        f"CASE WHEN regexp_full_match({head}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime(replace({head}, 'T', ' '), '%Y-%m-%d %H:%M:%S') END"
    )


PRODUCT_LABEL_SQL = """CASE
    WHEN product_type IN ('uberX', 'UberX', 'uberx') THEN 'Uber X'
    WHEN product_type IN ('Comfort Planet', 'Comfort') THEN 'Uber Comfort'
    WHEN product_type IN ('SELECT', 'Select', 'UberSELECT') THEN 'Uber Select'
    WHEN product_type = 'Moto' THEN 'Uber Moto'
    WHEN product_type = 'Flash Moto' THEN 'Flash Moto'
    WHEN product_type IN ('VIP', 'UberVIP') THEN 'Uber Vip'
    WHEN product_type = 'Flash' THEN 'Uber Flash'
    WHEN product_type IN ('Black', 'UberBlack', 'UberBLACK') THEN 'Uber Black'
    WHEN product_type = 'Prioridade' THEN 'Uber Prioridade'
    WHEN product_type = 'Uber Promo' THEN 'Uber Promo'
    WHEN product_type = 'null' THEN 'Não informado'
    WHEN source_id = 4 AND product_type IN ('Uber Acordo', 'UberAcordo', 'UBER Acordo') THEN 'Uber Acordo'
    WHEN source_id = 5 AND product_type = 'UberFlash' THEN 'Uber Flash'
    WHEN source_id = 5 AND product_type = 'BlackBAG' THEN 'Uber Black BAG'
END"""

STATUS_LABEL_SQL = """CASE status
    WHEN 'completed' THEN 'Concluida'
    WHEN 'unfulfilled' THEN 'Descartada'
    WHEN 'rider_canceled' THEN 'Cancelada'
    WHEN 'driver_canceled' THEN 'Motorista Cancelou'
    WHEN 'fare_split' THEN 'Corrida Dividida'
END"""

WEEKDAY_PT_SQL = """CASE dayofweek(request_ts)
    WHEN 0 THEN 'Domingo' WHEN 1 THEN 'Segunda' WHEN 2 THEN 'Terça' WHEN 3 THEN 'Quarta'
    WHEN 4 THEN 'Quinta' WHEN 5 THEN 'Sexta' WHEN 6 THEN 'Sabado'
END"""

# Every trip row with its parsed times and labels.
TRIPS_PARSED_SQL = f"""SELECT *,
    {_parsed('request_time')} AS request_ts,
    {_parsed('begin_trip_time')} AS begin_ts,
    {_parsed('dropoff_time')} AS dropoff_ts,
    {PRODUCT_LABEL_SQL} AS product_label,
    {STATUS_LABEL_SQL} AS status_label
FROM trip_history"""

PARSE_TRIP_TIMES_SQL = f"""SELECT request_time, begin_trip_time, dropoff_time, request_ts, begin_ts, dropoff_ts
FROM ({TRIPS_PARSED_SQL})"""

TRIP_CALENDAR_FIELDS_SQL = f"""SELECT request_time, year(request_ts)::INT AS year, month(request_ts)::INT AS month,
    dayofyear(request_ts)::INT AS day_of_year
FROM ({TRIPS_PARSED_SQL})"""

WEEKDAY_PT_NAMES_SQL = f"""SELECT request_time, {WEEKDAY_PT_SQL} AS weekday FROM ({TRIPS_PARSED_SQL})"""

_WAIT_SECONDS = "(epoch(begin_ts) - epoch(request_ts))::BIGINT"

WAIT_MINUTES_SQL = f"""SELECT request_time, begin_trip_time, {_WAIT_SECONDS} AS wait_seconds,
    format('{{:,.2f}}', {_WAIT_SECONDS} / 60.0) AS wait_text
FROM ({TRIPS_PARSED_SQL})"""

DISTANCE_KM_SQL = """SELECT distance, distance::FLOAT::DOUBLE * 1.60934::DOUBLE AS distance_km FROM trip_history"""

FARE_TEXT_SQL = """SELECT fare_amount, fare_amount::FLOAT::VARCHAR AS fare_text FROM trip_history"""

RECODE_PRODUCT_SQL = f"""SELECT source_id, product_type, {PRODUCT_LABEL_SQL} AS product_label FROM trip_history"""

RECODE_STATUS_SQL = f"""SELECT status, {STATUS_LABEL_SQL} AS status_label FROM trip_history"""

# Silver rows: the eleven cleaned columns, led by the source id.
SILVER_TRIPS_SQL = f"""SELECT
    source_id,
    city AS Cidade,
    product_label AS TipoProduto,
    status_label AS StatusCorrida,
    coalesce(strftime(request_ts, '%Y-%m-%d %H:%M:%S'), '9999-12-31 00:00:00') AS DataSolicitacao,
    coalesce(format('{{:,.2f}}', {_WAIT_SECONDS} / 60.0), '-1') AS TempoDeEsperaViagem,
    coalesce(fare_amount::FLOAT::VARCHAR, '-1') AS ValorPago,
    dayofyear(request_ts)::INT AS DiaViagem,
    month(request_ts)::INT AS MesVaigem,
    year(request_ts)::INT AS AnoViagem,
    {WEEKDAY_PT_SQL} AS DiaDaSemana,
    distance::FLOAT::DOUBLE * 1.60934::DOUBLE AS DistanciaPercorridaEmKM
FROM ({TRIPS_PARSED_SQL})"""

# The twenty-column stage: all fills applied, before silver keeps eleven columns.
SILVER_TRIPS_WIDE_SQL = f"""SELECT
    source_id,
    city AS Cidade,
    product_label AS TipoProduto,
    status_label AS StatusCorrida,
    coalesce(strftime(request_ts, '%Y-%m-%d %H:%M:%S'), '9999-12-31 00:00:00') AS DataSolicitacao,
    coalesce(strftime(begin_ts, '%Y-%m-%d %H:%M:%S'), '9999-12-31 00:00:00') AS DataInicioViagem,
    coalesce(begintrip_lat::VARCHAR, '-1') AS LatitudeInicioViagem,
    coalesce(begintrip_lng::VARCHAR, '-1') AS LongitudeInicioViagem,
    coalesce(begintrip_address, 'Endereço não Informado') AS EnderecoInicioViagem,
    coalesce(strftime(dropoff_ts, '%Y-%m-%d %H:%M:%S'), '9999-12-31 00:00:00') AS DataFimViagem,
    coalesce(dropoff_lat::VARCHAR, '-1') AS LatitudeDestinoViagem,
    coalesce(dropoff_lng::VARCHAR, '-1') AS LongitudeDestinoViagem,
    coalesce(dropoff_address, 'Endereço não Informado') AS EnderecoDestinoViagem,
    coalesce(fare_amount::FLOAT::VARCHAR, '-1') AS ValorPago,
    coalesce(fare_currency, 'Brazilian Real') AS "Tipo Produto",
    year(request_ts)::INT AS AnoViagem,
    month(request_ts)::INT AS MesVaigem,
    dayofyear(request_ts)::INT AS DiaViagem,
    coalesce(format('{{:,.2f}}', {_WAIT_SECONDS} / 60.0), '-1') AS TempoDeEsperaViagem,
    {WEEKDAY_PT_SQL} AS DiaDaSemana,
    distance::FLOAT::DOUBLE * 1.60934::DOUBLE AS DistanciaPercorridaEmKM
FROM ({TRIPS_PARSED_SQL})"""

SILVER_TRIPS_TYPED_SQL = f"""SELECT
    source_id,
    city AS Cidade,
    product_label AS TipoProduto,
    status_label AS StatusCorrida,
    request_ts,
    {_WAIT_SECONDS} / 60.0 AS wait_minutes,
    fare_amount::FLOAT AS fare,
    dayofyear(request_ts)::INT AS DiaViagem,
    month(request_ts)::INT AS MesVaigem,
    year(request_ts)::INT AS AnoViagem,
    {WEEKDAY_PT_SQL} AS DiaDaSemana,
    distance::FLOAT::DOUBLE * 1.60934::DOUBLE AS DistanciaPercorridaEmKM
FROM ({TRIPS_PARSED_SQL})"""

_GOLD_COLUMNS = (
    "Cidade, TipoProduto, StatusCorrida, DataSolicitacao, TempoDeEsperaViagem, ValorPago, "
    "DiaViagem, MesVaigem, AnoViagem, DiaDaSemana, DistanciaPercorridaEmKM"
)

GOLD_TRIPS_SQL = f"""SELECT {_GOLD_COLUMNS} FROM ({SILVER_TRIPS_SQL})"""

BRONZE_TRIPS_SQL = "SELECT * FROM trip_history"

PREVIEW_ROWS_SQL = f"""SELECT * FROM ({GOLD_TRIPS_SQL})
ORDER BY {', '.join(c.strip() + ' ASC NULLS FIRST' for c in _GOLD_COLUMNS.split(','))}
LIMIT 20"""

EXCLUDE_TIMESTAMP_SQL = """SELECT * FROM product_catalog
WHERE modified_date <> TIMESTAMP '2005-07-01 00:00:00'"""

LAYER_ROW_COUNTS_SQL = """SELECT source_id, count(*) AS bronze_rows, count(*) AS silver_rows
FROM trip_history GROUP BY source_id"""

REQUIRED_COLUMNS_CHECK_SQL = """SELECT c AS column_name,
    c IN (SELECT column_name FROM (DESCRIBE trip_history)) AS present
FROM (VALUES ('city'), ('product_type'), ('status'), ('request_time'), ('begin_trip_time'),
    ('begintrip_lat'), ('begintrip_lng'), ('begintrip_address'), ('dropoff_time'), ('dropoff_lat'),
    ('dropoff_lng'), ('dropoff_address'), ('distance'), ('fare_amount'), ('fare_currency')) AS t(c)"""

UNMAPPED_PRODUCT_VALUES_SQL = f"""SELECT source_id, product_type, count(*) AS rows
FROM ({TRIPS_PARSED_SQL}) WHERE product_label IS NULL GROUP BY ALL"""

UNMAPPED_STATUS_VALUES_SQL = f"""SELECT status, count(*) AS rows
FROM ({TRIPS_PARSED_SQL}) WHERE status_label IS NULL GROUP BY ALL"""

CURRENCY_SPELLINGS_SQL = """SELECT source_id, fare_currency, coalesce(fare_currency, 'Brazilian Real') AS stored_as,
    count(*) AS rows
FROM trip_history GROUP BY source_id, fare_currency"""

SENTINEL_COUNTS_BY_SOURCE_SQL = f"""SELECT source_id, count(*) AS rows,
    count(*) FILTER (WHERE DataSolicitacao = '9999-12-31 00:00:00') AS request_missing,
    count(*) FILTER (WHERE TempoDeEsperaViagem = '-1') AS wait_missing,
    count(*) FILTER (WHERE ValorPago = '-1') AS fare_missing,
    count(*) FILTER (WHERE DistanciaPercorridaEmKM IS NULL) AS distance_missing,
    count(*) FILTER (WHERE TipoProduto IS NULL) AS product_missing,
    count(*) FILTER (WHERE StatusCorrida IS NULL) AS status_missing,
    count(*) FILTER (WHERE AnoViagem IS NULL) AS calendar_missing
FROM ({SILVER_TRIPS_SQL}) GROUP BY source_id"""

DUPLICATE_TRIP_ROWS_SQL = """WITH copies AS (
    SELECT *, count(*) AS n FROM trip_history GROUP BY ALL
)
SELECT source_id, sum(n)::BIGINT AS rows, count(*) AS distinct_rows, (sum(n) - count(*))::BIGINT AS repeated_rows
FROM copies GROUP BY source_id"""

DEDUP_TRIP_EXPORTS_SQL = """SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY rider_id, source_id, city, product_type, status, request_time, begin_trip_time,
            begintrip_lat, begintrip_lng, begintrip_address, dropoff_time, dropoff_lat, dropoff_lng,
            dropoff_address, distance, fare_currency
        ORDER BY exported_at DESC, fare_amount DESC NULLS LAST) AS rn
    FROM trip_history)
WHERE rn = 1"""

QUARANTINE_BAD_TRIPS_SQL = f"""SELECT * EXCLUDE (request_ts, begin_ts, dropoff_ts, product_label, status_label)
FROM (SELECT *, CASE
        WHEN request_ts IS NULL THEN 'bad_request_time'
        WHEN product_label IS NULL THEN 'unknown_product'
        WHEN status_label IS NULL THEN 'unknown_status'
    END AS reason
    FROM ({TRIPS_PARSED_SQL}))
WHERE reason IS NOT NULL"""

ORPHAN_TRIP_RIDERS_SQL = """SELECT rider_id, count(*) AS rows FROM trip_history
WHERE rider_id NOT IN (SELECT rider_id FROM riders) GROUP BY rider_id"""

LATE_TRIP_ROWS_SQL = f"""SELECT rider_id, source_id, request_time, request_ts, exported_at,
    floor((epoch(exported_at) - epoch(request_ts)) / 86400)::BIGINT AS lag_days
FROM ({TRIPS_PARSED_SQL})
WHERE request_ts IS NOT NULL AND epoch(exported_at) - epoch(request_ts) > 7776000"""

_D = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_T = "[0-9]{2}:[0-9]{2}:[0-9]{2}"

TIME_TEXT_SHAPES_SQL = f"""WITH cells AS (
    SELECT 'request_time' AS column_name, request_time AS text FROM trip_history
    UNION ALL SELECT 'begin_trip_time', begin_trip_time FROM trip_history
    UNION ALL SELECT 'dropoff_time', dropoff_time FROM trip_history
)
SELECT column_name,
    CASE
        WHEN text IS NULL THEN 'null'
        WHEN text = '' THEN 'empty'
        WHEN text = '1970-01-01 00:00:00 +0000 UTC' THEN 'placeholder'
        WHEN regexp_full_match(text, '{_D} {_T} \\+0000 UTC') THEN 'utc'
        WHEN regexp_full_match(text, '{_D} {_T}\\.[0-9]{{1,6}} \\+0000 UTC') THEN 'utc_fraction'
        WHEN regexp_full_match(text, '{_D} {_T} [+-][0-9]{{4}} [^ ]+') THEN 'offset'
        WHEN regexp_full_match(text, '{_D}T{_T}Z') THEN 'iso_z'
        ELSE 'other'
    END AS shape,
    count(*) AS rows,
    count({_parsed('text')}) AS parsed_rows
FROM cells GROUP BY ALL"""

TRIPS_BY_RIDER_TYPE_SQL = """SELECT r.rider_type, count(*) AS trips, count(DISTINCT t.rider_id) AS riders
FROM trip_history t LEFT JOIN riders r USING (rider_id) GROUP BY r.rider_type"""

RIDER_TRIP_COUNTS_SQL = f"""SELECT r.rider_id, count(t.rider_id) AS trips,
    min(t.request_ts) AS first_request, max(t.request_ts) AS last_request
FROM riders r LEFT JOIN ({TRIPS_PARSED_SQL}) t USING (rider_id) GROUP BY r.rider_id"""

_FARE = "CASE WHEN ValorPago <> '-1' THEN TRY_CAST(ValorPago AS DOUBLE) END"
_WAIT = "CASE WHEN TempoDeEsperaViagem <> '-1' THEN TRY_CAST(replace(TempoDeEsperaViagem, ',', '') AS DOUBLE) END"

MONTHLY_TRIPS_BY_PRODUCT_SQL = f"""SELECT AnoViagem AS year, MesVaigem AS month, TipoProduto AS product, count(*) AS trips
FROM ({GOLD_TRIPS_SQL}) GROUP BY ALL"""

MONTHLY_SPEND_SQL = f"""SELECT AnoViagem AS year, MesVaigem AS month, count(*) AS trips,
    count({_FARE}) AS paid_trips, sum({_FARE}) AS total_fare
FROM ({GOLD_TRIPS_SQL}) GROUP BY ALL"""

WAIT_BY_CITY_SQL = f"""SELECT Cidade AS city, count(*) AS trips, count({_WAIT}) AS waits_known,
    avg({_WAIT}) AS avg_wait, min({_WAIT}) AS min_wait, max({_WAIT}) AS max_wait
FROM ({GOLD_TRIPS_SQL}) GROUP BY ALL"""

WEEKDAY_TRIP_COUNTS_SQL = f"""SELECT DiaDaSemana AS weekday, count(*) AS trips FROM ({GOLD_TRIPS_SQL}) GROUP BY ALL"""

STATUS_SHARE_BY_PRODUCT_SQL = f"""SELECT TipoProduto AS product, StatusCorrida AS status, count(*) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY TipoProduto) AS share
FROM ({GOLD_TRIPS_SQL}) GROUP BY TipoProduto, StatusCorrida"""

DISTANCE_BY_YEAR_SQL = f"""SELECT AnoViagem AS year, count(*) AS trips, count(DistanciaPercorridaEmKM) AS trips_with_distance,
    sum(DistanciaPercorridaEmKM) AS total_km, avg(DistanciaPercorridaEmKM) AS avg_km
FROM ({GOLD_TRIPS_SQL}) GROUP BY ALL"""

REQUEST_HOUR_PROFILE_SQL = f"""SELECT substr(DataSolicitacao, 12, 2)::INT AS hour, count(*) AS trips
FROM ({GOLD_TRIPS_SQL}) WHERE DataSolicitacao <> '9999-12-31 00:00:00' GROUP BY ALL"""

BUSIEST_DAYS_TOP10_SQL = f"""SELECT row_number() OVER (ORDER BY trips DESC, year, day_of_year)::INT AS rank,
    year, day_of_year, trips
FROM (SELECT AnoViagem AS year, DiaViagem AS day_of_year, count(*) AS trips
      FROM ({GOLD_TRIPS_SQL}) WHERE AnoViagem IS NOT NULL GROUP BY ALL)
ORDER BY trips DESC, year, day_of_year LIMIT 10"""

TOP_PRODUCTS_BY_SPEND_SQL = f"""SELECT row_number() OVER (ORDER BY total_fare DESC NULLS LAST, product)::INT AS rank,
    product, total_fare, trips
FROM (SELECT TipoProduto AS product, sum({_FARE}) AS total_fare, count(*) AS trips
      FROM ({GOLD_TRIPS_SQL}) WHERE TipoProduto IS NOT NULL GROUP BY ALL)
ORDER BY total_fare DESC NULLS LAST, product LIMIT 5"""

FARE_PER_KM_BY_PRODUCT_SQL = f"""SELECT TipoProduto AS product, count(*) AS trips, sum({_FARE}) AS total_fare,
    sum(DistanciaPercorridaEmKM) AS total_km, sum({_FARE}) / sum(DistanciaPercorridaEmKM) AS fare_per_km
FROM ({GOLD_TRIPS_SQL}) WHERE {_FARE} IS NOT NULL AND DistanciaPercorridaEmKM > 0 GROUP BY ALL"""

STREAM_MONTHLY_TRIP_COUNTS_SQL = f"""SELECT year(request_ts)::INT AS year, month(request_ts)::INT AS month, count(*) AS trips
FROM ({TRIPS_PARSED_SQL}) GROUP BY ALL"""

RIDERS_SQL = "SELECT * FROM riders"
PRODUCT_CATALOG_SQL = "SELECT * FROM product_catalog"

CITY_SPELLINGS_SQL = """SELECT city, regexp_replace(trim(lower(strip_accents(city))), ' +', ' ', 'g') AS city_key,
    count(*) AS rows
FROM trip_history WHERE city IS NOT NULL GROUP BY city"""

# Gold after source 4 was loaded again from an export with one row per trip.
RELOADED_GOLD_SQL = f"""WITH reloaded AS (
    SELECT * FROM trip_history WHERE source_id <> 4
    UNION ALL SELECT * FROM ({DEDUP_TRIP_EXPORTS_SQL}) WHERE source_id = 4
)
{GOLD_TRIPS_SQL.replace('FROM trip_history', 'FROM reloaded')}"""

# Rows of every layer and source once source 4 holds one row per trip and old files are gone.
STORAGE_CLEANUP_SQL = f"""WITH held AS (
    SELECT source_id, count(*) AS n FROM trip_history WHERE source_id <> 4 GROUP BY ALL
    UNION ALL SELECT source_id, count(*) FROM ({DEDUP_TRIP_EXPORTS_SQL}) WHERE source_id = 4 GROUP BY ALL
)
SELECT layer, source_id, n AS table_rows, n AS stored_rows FROM held, (VALUES ('bronze'), ('silver')) AS l(layer)
UNION ALL SELECT 'gold', NULL, sum(n)::BIGINT, sum(n)::BIGINT FROM held"""

_TRIP_IDENTITY = """rider_id, source_id, city, product_type, status, request_time, begin_trip_time,
    begintrip_lat, begintrip_lng, begintrip_address, dropoff_time, dropoff_lat, dropoff_lng,
    dropoff_address, distance, fare_currency"""

FARE_CORRECTIONS_SQL = f"""SELECT rider_id, source_id, request_time, previous_exported_at, exported_at,
    previous_fare, fare, fare - previous_fare AS fare_change
FROM (SELECT *, lag(exported_at) OVER w AS previous_exported_at, lag(fare) OVER w AS previous_fare
    FROM (SELECT {_TRIP_IDENTITY}, exported_at, max(fare_amount) AS fare FROM trip_history GROUP BY ALL)
    WINDOW w AS (PARTITION BY {_TRIP_IDENTITY} ORDER BY exported_at))
WHERE previous_exported_at IS NOT NULL AND fare IS DISTINCT FROM previous_fare"""


def _utc(column: str) -> str:
    offset = f"regexp_extract(substr({column}, 20), '[+-][0-9]{{4}}')"
    minutes = f"try_cast({offset}[2:3] AS INT) * 60 + try_cast({offset}[4:5] AS INT)"
    sign = f"CASE WHEN {offset}[1:1] = '-' THEN -1 ELSE 1 END"
    return f"{_parsed(column)} - to_minutes(coalesce(({sign}) * ({minutes}), 0))"


# Trips under way are counted at every begin, where alone a peak can start.
PEAK_CONCURRENT_TRIPS_SQL = f"""WITH t AS (
    SELECT row_number() OVER () AS n, * FROM (
        SELECT rider_id, {_utc('begin_trip_time')} AS b, {_utc('dropoff_time')} AS e
        FROM ({DEDUP_TRIP_EXPORTS_SQL}) WHERE status = 'completed') WHERE e > b),
c AS (SELECT x.rider_id, x.n, x.b, count(*) AS running
    FROM t x JOIN t y ON x.rider_id = y.rider_id AND y.b <= x.b AND y.e > x.b GROUP BY ALL)
SELECT rider_id, count(*) AS trips, max(running) AS peak_trips,
    min(b) FILTER (running = most) AS peak_at
FROM (SELECT *, max(running) OVER (PARTITION BY rider_id) AS most FROM c) GROUP BY rider_id"""

CLEAN_RIDERS_SQL = """SELECT rider_id,
    nullif(trim(regexp_replace(full_name, '[ \\t\\n\\r]+', ' ', 'g')), '') AS full_name,
    nullif(lower(trim(email, ' ' || chr(9) || chr(10) || chr(13))), '') AS email,
    CASE WHEN length(digits) IN (10, 11) THEN '+55' || digits
        WHEN length(digits) IN (12, 13) AND digits LIKE '55%' THEN '+' || digits END AS phone,
    home_city, regexp_replace(trim(lower(strip_accents(home_city))), ' +', ' ', 'g') AS home_city_key,
    rider_type, signup_at, updated_at
FROM (SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM riders)"""

_CURRENCY = "coalesce(upper(trim(fare_currency)), 'BRL')"
_CITY_KEY = "regexp_replace(trim(lower(strip_accents(city))), ' +', ' ', 'g')"

TRIPS_AGAINST_PRICE_CARDS_SQL = f"""WITH cards AS (
    SELECT *, {_CITY_KEY} AS city_key FROM product_catalog WHERE active
    QUALIFY row_number() OVER (PARTITION BY product_code, city_key ORDER BY modified_date DESC NULLS LAST, product_id DESC) = 1
)
SELECT rider_id, source_id, exported_at, t.city, product_type, request_time, product_id, fare_amount, expected_fare,
    CASE WHEN {_CURRENCY} = 'BRL' THEN fare_amount - expected_fare END AS fare_difference
FROM (SELECT t.*, c.product_id, base_fare + per_km * (distance::FLOAT::DOUBLE * 1.60934::DOUBLE)
        + per_minute * ((epoch(dropoff_ts) - epoch(begin_ts)) / 60) AS expected_fare
    FROM (SELECT *, {_CITY_KEY} AS city_key FROM ({TRIPS_PARSED_SQL}) WHERE status = 'completed') t
    LEFT JOIN cards c ON c.product_code = t.product_type AND c.city_key = t.city_key) t"""

RIDER_TOP_PLACES_SQL = f"""WITH trips AS (SELECT * FROM ({DEDUP_TRIP_EXPORTS_SQL}) WHERE status = 'completed'),
visits AS (
    SELECT rider_id, begintrip_lat AS lat, begintrip_lng AS lng, 1 AS pickup FROM trips
    UNION ALL SELECT rider_id, dropoff_lat, dropoff_lng, 0 FROM trips
)
SELECT rider_id, row_number() OVER (PARTITION BY rider_id ORDER BY visits DESC, lat_cell, lng_cell)::INT AS rank,
    lat_cell, lng_cell, pickups, dropoffs, visits
FROM (SELECT rider_id, floor(lat * 100::DOUBLE)::BIGINT AS lat_cell, floor(lng * 100::DOUBLE)::BIGINT AS lng_cell,
        sum(pickup)::BIGINT AS pickups, sum(1 - pickup)::BIGINT AS dropoffs, count(*) AS visits
    FROM visits WHERE lat IS NOT NULL AND lng IS NOT NULL AND NOT (lat = 0 AND lng = 0) GROUP BY ALL)
QUALIFY rank <= 5"""

RIDER_STATEMENTS_SQL = f"""WITH exports AS (
    SELECT *, lag(fare) OVER (PARTITION BY {_TRIP_IDENTITY} ORDER BY exported_at) AS before
    FROM (SELECT {_TRIP_IDENTITY}, exported_at, coalesce(max(fare_amount), 0) AS fare FROM trip_history GROUP BY ALL)
), months AS (
    SELECT rider_id, {_CURRENCY} AS currency, year(exported_at)::INT AS year, month(exported_at)::INT AS month,
        count(*) FILTER (before IS NULL) AS new_trips, coalesce(sum(fare) FILTER (before IS NULL), 0) AS charged,
        coalesce(sum(fare - before), 0) AS corrected
    FROM exports GROUP BY ALL
)
SELECT rider_id, currency, year, month, new_trips, round(charged, 2) AS charged, round(corrected, 2) AS corrected,
    round(sum(charged + corrected) OVER (PARTITION BY rider_id, currency ORDER BY year, month), 2) AS balance
FROM months"""


def _squares(n: int, source: str) -> str:
    """Trips and riders of ``source`` per year and square, where five riders or more meet."""
    return f"""SELECT year, {n} AS cells_per_degree, floor(begintrip_lat * {n}::DOUBLE)::BIGINT AS lat_cell,
        floor(begintrip_lng * {n}::DOUBLE)::BIGINT AS lng_cell, count(*) AS trips, count(DISTINCT rider_id) AS riders
    FROM {source} GROUP BY ALL HAVING count(DISTINCT rider_id) >= 5"""


def _unpublished(n: int, source: str) -> str:
    return f"""SELECT t.* FROM {source} t ANTI JOIN map_{n} m ON t.year = m.year
        AND floor(begintrip_lat * {n}::DOUBLE) = lat_cell AND floor(begintrip_lng * {n}::DOUBLE) = lng_cell"""


SHAREABLE_PICKUP_MAP_SQL = f"""WITH parsed AS ({TRIPS_PARSED_SQL.replace('FROM trip_history', f'FROM ({DEDUP_TRIP_EXPORTS_SQL})')}),
left_100 AS (
    SELECT *, year(request_ts)::INT AS year FROM parsed WHERE request_ts IS NOT NULL AND begintrip_lat IS NOT NULL
        AND begintrip_lng IS NOT NULL AND NOT (begintrip_lat = 0 AND begintrip_lng = 0)
),
map_100 AS ({_squares(100, 'left_100')}),
left_10 AS ({_unpublished(100, 'left_100')}),
map_10 AS ({_squares(10, 'left_10')}),
left_1 AS ({_unpublished(10, 'left_10')})
FROM map_100 UNION ALL FROM map_10 UNION ALL ({_squares(1, 'left_1')})"""

# Every column but the trip id, which may be any text.
TRIP_STAR_SCHEMA_SQL = f"""WITH cities AS (
    SELECT {_CITY_KEY} AS city_key, city AS name FROM trip_history WHERE city IS NOT NULL GROUP BY city
    QUALIFY row_number() OVER (PARTITION BY {_CITY_KEY} ORDER BY count(*) DESC, encode(city)) = 1
), parsed AS ({TRIPS_PARSED_SQL.replace('FROM trip_history', f'FROM ({DEDUP_TRIP_EXPORTS_SQL})')})
SELECT t.rider_id, r.rider_type, exported_at, c.name AS city, product_label AS product, status_label AS status,
    request_ts::DATE AS request_date, {_WAIT_SECONDS} / 60 AS wait_minutes,
    distance::FLOAT::DOUBLE * 1.60934::DOUBLE AS distance_km, fare_amount
FROM (SELECT *, {_CITY_KEY} AS city_key FROM parsed) t LEFT JOIN riders r USING (rider_id) LEFT JOIN cities c USING (city_key)"""
