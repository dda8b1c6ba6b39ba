"""Reference SQL (DuckDB) for the shared inputs of the batch jobs.

Tests state what each job returns as plain SQL over the landed topic
tables (views ``visit_log``, ``order_log``, ``watchlist_log``) and compare
the Spark result with it.  Log times are turned into plain UTC timestamps
at the source, the form in which Spark returns them.  These common table
expressions restate the decoding rules independently of the Spark
decoders: DuckDB's JSON types
``BIGINT``/``UBIGINT`` are integers, ``DOUBLE`` covers every number written
with a fraction or exponent.
"""

#: Valid visits, one row per record, with the reject reason of the others.
VISITS_CTES = """
visit_rec AS (
  SELECT DISTINCT kafka_partition, kafka_offset, timezone('UTC', log_time) AS log_time,
         record_key, record_value FROM visit_log),
visit_j AS (
  SELECT *, CASE WHEN json_valid(record_value) THEN record_value END AS j FROM visit_rec),
visit_parsed AS (
  SELECT kafka_partition, kafka_offset, log_time, record_key, record_value,
         json_extract_string(j, '$.personId') AS person_id,
         json_extract_string(j, '$.locationId') AS location_id,
         try_cast(json_extract_string(j, '$.timestamp') AS BIGINT) AS ts_ms,
         CASE WHEN record_key IS NULL THEN 'null_key'
              WHEN record_value IS NULL THEN 'null_value'
              WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'not_object'
              WHEN coalesce(json_type(j, '$.personId'), '') <> 'VARCHAR' THEN 'bad_person'
              WHEN coalesce(json_type(j, '$.locationId'), '') <> 'VARCHAR' THEN 'bad_location'
              WHEN coalesce(json_type(j, '$.timestamp'), '') NOT IN ('BIGINT', 'UBIGINT')
                   OR coalesce(try_cast(json_extract_string(j, '$.timestamp') AS BIGINT), -1) < 0
                THEN 'bad_timestamp'
         END AS reason
  FROM visit_j),
visits AS (
  SELECT kafka_partition, kafka_offset, log_time, record_key, person_id, location_id, ts_ms,
         make_timestamp(ts_ms * 1000) AS event_time
  FROM visit_parsed WHERE reason IS NULL)"""

#: Valid orders, one row per record, with the reject reason of the others.
ORDERS_CTES = """
order_rec AS (
  SELECT DISTINCT kafka_partition, kafka_offset, timezone('UTC', log_time) AS log_time,
         record_key, record_value FROM order_log),
order_j AS (
  SELECT *, CASE WHEN json_valid(record_value) THEN record_value END AS j FROM order_rec),
order_num AS (
  SELECT *,
         CASE WHEN json_type(j, '$.orderSum') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN try_cast(json_extract_string(j, '$.orderSum') AS DECIMAL(38, 10)) END AS amount
  FROM order_j),
order_parsed AS (
  SELECT kafka_partition, kafka_offset, log_time, record_key, record_value,
         CASE WHEN json_type(j, '$.orderId') IN ('BIGINT', 'UBIGINT')
              THEN try_cast(json_extract_string(j, '$.orderId') AS BIGINT) END AS order_id,
         try_cast(json_extract_string(j, '$.customerId') AS BIGINT) AS customer_id,
         CAST(amount AS DECIMAL(18, 4)) AS order_sum,
         CASE WHEN record_value IS NULL THEN 'null_value'
              WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'not_object'
              WHEN coalesce(json_type(j, '$.customerId'), '') NOT IN ('BIGINT', 'UBIGINT')
                   OR try_cast(json_extract_string(j, '$.customerId') AS BIGINT) IS NULL
                THEN 'bad_customer'
              WHEN amount IS NULL OR abs(amount) >= 100000000000000 OR amount <> round(amount, 4)
                THEN 'bad_amount'
         END AS reason
  FROM order_num),
orders AS (
  SELECT kafka_partition, kafka_offset, log_time, record_key, order_id, customer_id, order_sum,
         CAST(order_sum * 0.1 AS DECIMAL(20, 5)) AS rewards
  FROM order_parsed WHERE reason IS NULL)"""

#: Valid watchlist changes and the current watchlist (latest change per key,
#: deletes applied).
WATCHLIST_CTES = """
wl_rec AS (
  SELECT DISTINCT kafka_partition, kafka_offset, timezone('UTC', log_time) AS log_time,
         record_key, record_value FROM watchlist_log),
wl_j AS (
  SELECT *, CASE WHEN json_valid(record_value) THEN record_value END AS j FROM wl_rec),
wl_parsed AS (
  SELECT kafka_partition, kafka_offset, log_time, record_key, record_value,
         record_key AS location_key,
         record_value IS NULL AS deleted,
         CASE WHEN record_value IS NOT NULL
              THEN try_cast(json_extract_string(j, '$.longitude') AS DOUBLE) END AS longitude,
         CASE WHEN record_value IS NOT NULL
              THEN try_cast(json_extract_string(j, '$.latitude') AS DOUBLE) END AS latitude,
         CASE WHEN record_value IS NOT NULL AND json_type(j, '$.name') = 'VARCHAR'
              THEN json_extract_string(j, '$.name') END AS name,
         CASE WHEN record_key IS NULL THEN 'null_key'
              WHEN record_value IS NOT NULL AND (j IS NULL OR json_type(j) <> 'OBJECT')
                THEN 'not_object'
              WHEN record_value IS NOT NULL AND (
                   coalesce(json_type(j, '$.longitude'), '') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   OR coalesce(json_type(j, '$.latitude'), '') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
                THEN 'bad_coordinates'
         END AS reason
  FROM wl_j),
changes AS (
  SELECT kafka_partition, kafka_offset, log_time, location_key, deleted,
         CASE WHEN NOT deleted
              THEN CAST(longitude AS VARCHAR) || ':' || CAST(latitude AS VARCHAR) END AS location_id,
         name, longitude, latitude
  FROM wl_parsed WHERE reason IS NULL),
watchlist AS (
  SELECT location_key, location_id, name, longitude, latitude, log_time AS updated_at
  FROM changes
  QUALIFY row_number() OVER (PARTITION BY location_key
                             ORDER BY log_time DESC, kafka_partition DESC, kafka_offset DESC) = 1
      AND NOT deleted)"""

#: Valid visits joined to the current watchlist on locationId = key.
MATCHED_CTES = VISITS_CTES + "," + WATCHLIST_CTES + """,
matched AS (
  SELECT v.*, w.location_key, w.location_id AS entry_id, w.name, w.longitude, w.latitude
  FROM visits v JOIN watchlist w ON v.location_id = w.location_key)"""

#: A matched visit as an alert list element.
VISIT_ELEMENT = ("{'person_id': person_id, 'location': {'location_id': entry_id, "
                 "'name': name, 'longitude': longitude, 'latitude': latitude}, 'ts_ms': ts_ms}")

#: Arrival order.
ARRIVAL_ORDER = "log_time, kafka_partition, kafka_offset"
