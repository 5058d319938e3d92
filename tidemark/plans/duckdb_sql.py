"""SQL (DuckDB dialect) that states what several jobs return.

Each query runs over views named after the tables (``order_changes``,
``order_snapshots``, ...).  The change records are decoded here with DuckDB's
own JSON functions, independently of the Spark plans, so a decoding mistake in
one engine shows up as a difference.  Tests compare the jobs with these.
"""

# Orders-topic records, once per position, decoded: readability, operation,
# log position, commit time and both row images with their declared types.
DECODED_ORDERS = r"""
pos AS (
  SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp"
  FROM order_changes WHERE topic = 'shopcdc.public.orders'
),
txt AS (
  SELECT *, try(decode(value)) AS t FROM pos
),
js AS (
  SELECT *, CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t::JSON) = 'OBJECT' THEN t::JSON END AS j
  FROM txt
),
rec AS (
  SELECT *,
    coalesce(json_type(j, '$.payload') = 'OBJECT', false) AS has_payload,
    json_extract_string(j, '$.payload.op') AS op,
    CASE WHEN json_type(j, '$.payload.source.lsn') IN ('UBIGINT', 'BIGINT') THEN json_extract(j, '$.payload.source.lsn')::BIGINT END AS lsn,
    CASE WHEN json_type(j, '$.payload.source.ts_ms') IN ('UBIGINT', 'BIGINT') THEN json_extract(j, '$.payload.source.ts_ms')::BIGINT END AS ts_ms,
    json_type(j, '$.payload.after') = 'OBJECT' AS a_obj,
    json_type(j, '$.payload.before') = 'OBJECT' AS b_obj,
    CASE WHEN json_type(j, '$.payload.after.id') IN ('UBIGINT', 'BIGINT') THEN try_cast(json_extract(j, '$.payload.after.id') AS INTEGER) END AS a_id,
    CASE WHEN json_type(j, '$.payload.before.id') IN ('UBIGINT', 'BIGINT') THEN try_cast(json_extract(j, '$.payload.before.id') AS INTEGER) END AS b_id,
    CASE WHEN json_type(j, '$.payload.after.order_date') IN ('UBIGINT', 'BIGINT') THEN json_extract(j, '$.payload.after.order_date')::BIGINT END AS a_order_date,
    CASE WHEN json_type(j, '$.payload.before.order_date') IN ('UBIGINT', 'BIGINT') THEN json_extract(j, '$.payload.before.order_date')::BIGINT END AS b_order_date,
    json_extract_string(j, '$.payload.after.customer_name') AS a_customer_name,
    json_extract_string(j, '$.payload.before.customer_name') AS b_customer_name,
    json_extract_string(j, '$.payload.after.product_name') AS a_product_name,
    json_extract_string(j, '$.payload.before.product_name') AS b_product_name,
    json_extract_string(j, '$.payload.after.price') AS a_price,
    json_extract_string(j, '$.payload.before.price') AS b_price,
    CASE WHEN json_type(j, '$.payload.after.quantity') IN ('UBIGINT', 'BIGINT') THEN try_cast(json_extract(j, '$.payload.after.quantity') AS INTEGER) END AS a_quantity,
    CASE WHEN json_type(j, '$.payload.before.quantity') IN ('UBIGINT', 'BIGINT') THEN try_cast(json_extract(j, '$.payload.before.quantity') AS INTEGER) END AS b_quantity,
    json_extract_string(j, '$.payload.after.status') AS a_status,
    json_extract_string(j, '$.payload.before.status') AS b_status
  FROM js
)"""


def _price(col: str) -> str:
    """Price text cleaned to a double: commas removed, outer white space ignored."""
    s = f"regexp_replace(regexp_replace({col}, ',', '', 'g'), '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast({s} AS DOUBLE) END"


def _ts(micros: str) -> str:
    return f"(make_timestamp(({micros})) AT TIME ZONE 'UTC')"


def _ms(millis: str) -> str:
    return f"(make_timestamp(({millis}) * 1000) AT TIME ZONE 'UTC')"


def _cents_value(price: str, qty: str) -> str:
    return f"try_cast({price} AS DECIMAL(10,2)) * {qty}"


LAKE_ROWS = DECODED_ORDERS + f""",
lake AS (
  SELECT a_id AS id, {_ts('a_order_date')} AS order_date, a_customer_name AS customer_name,
         a_product_name AS product_name, {_price('a_price')} AS price, a_quantity AS quantity,
         a_status AS status, a_price AS price_text
  FROM rec WHERE has_payload AND a_obj AND a_id IS NOT NULL
)"""

# Keyed changes (c, r, u, d with a key), one per (id, lsn), and the last per key.
CHANGES = DECODED_ORDERS + """,
ch AS (
  SELECT DISTINCT ON (coalesce(a_id, b_id), lsn) coalesce(a_id, b_id) AS id, lsn, op, ts_ms, a_obj, b_obj,
    a_order_date, a_customer_name, a_product_name, a_price, a_quantity, a_status,
    b_order_date, b_customer_name, b_product_name, b_price, b_quantity, b_status
  FROM rec WHERE has_payload AND op IN ('c', 'r', 'u', 'd') AND coalesce(a_id, b_id) IS NOT NULL
),
lastc AS (
  SELECT * FROM ch WHERE lsn IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn DESC) = 1
)"""

CURRENT = CHANGES + f""",
cur AS (
  SELECT id, {_ts('a_order_date')} AS order_date, a_customer_name AS customer_name, a_product_name AS product_name,
         {_price('a_price')} AS price, a_quantity AS quantity, a_status AS status, lsn AS last_lsn
  FROM lastc WHERE op <> 'd'
)"""

LAKE_STATUS_SUMMARY_SQL = f"""WITH {LAKE_ROWS}
SELECT status, count(*) AS versions, CAST(sum({_cents_value('price', 'quantity')}) AS DECIMAL(38,2)) AS order_value
FROM lake GROUP BY status"""

LAKE_NULL_PROFILE_SQL = f"""WITH {LAKE_ROWS}
SELECT column_name, rows, nulls FROM (
  SELECT count(*) AS rows, count(*) - count(id) AS id, count(*) - count(order_date) AS order_date,
         count(*) - count(customer_name) AS customer_name, count(*) - count(product_name) AS product_name,
         count(*) - count(price) AS price, count(*) - count(quantity) AS quantity, count(*) - count(status) AS status
  FROM lake
) UNPIVOT (nulls FOR column_name IN (id, order_date, customer_name, product_name, price, quantity, status))"""

LAKE_DUPLICATE_VERSIONS_SQL = f"""WITH {LAKE_ROWS}
SELECT id, order_date, customer_name, product_name, price, quantity, status, count(*) AS copies
FROM lake GROUP BY ALL HAVING count(*) >= 2"""

UNPARSABLE_PRICES_SQL = f"""WITH {LAKE_ROWS}
SELECT price_text, count(*) AS records FROM lake WHERE price_text IS NOT NULL AND price IS NULL GROUP BY price_text"""

INGEST_CHANGES_TO_LAKE_SQL = f"""WITH {LAKE_ROWS}
SELECT id, order_date, customer_name, product_name, price, quantity, status FROM lake"""

CURRENT_ORDERS_SQL = f"""WITH {CURRENT}
SELECT * FROM cur"""

CURRENT_STATUS_SUMMARY_SQL = f"""WITH {CURRENT}
SELECT status, count(*) AS orders, CAST(sum({_cents_value('price', 'quantity')}) AS DECIMAL(38,2)) AS order_value
FROM cur GROUP BY status"""

PRODUCT_TOTALS_SQL = f"""WITH {CURRENT}
SELECT product_name, count(*) AS orders, CAST(sum({_cents_value('price', 'quantity')}) AS DECIMAL(38,2)) AS order_value
FROM cur WHERE product_name IS NOT NULL GROUP BY product_name"""

DAILY_ORDER_VALUE_SQL = f"""WITH {CURRENT}
SELECT CAST(order_date AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS orders,
       CAST(sum({_cents_value('price', 'quantity')}) AS DECIMAL(38,2)) AS order_value
FROM cur GROUP BY 1"""

TOP_PRODUCTS_SQL = f"""WITH {CHANGES}
SELECT CAST(row_number() OVER (ORDER BY orders DESC, product_name) AS INTEGER) AS rank, product_name, orders FROM (
  SELECT a_product_name AS product_name, count(DISTINCT id) AS orders FROM ch
  WHERE op IN ('c', 'r') AND a_product_name IS NOT NULL GROUP BY 1
) ORDER BY orders DESC, product_name LIMIT 10"""

DELETED_ORDERS_SQL = f"""WITH {CHANGES}
SELECT id, lsn, {_ms('ts_ms')} AS deleted_at, b_status AS last_status FROM ch WHERE op = 'd'"""

STATUS_TRANSITIONS_SQL = f"""WITH {CHANGES}
SELECT b_status AS from_status, a_status AS to_status, count(*) AS changes FROM ch
WHERE op = 'u' AND b_status IS DISTINCT FROM a_status GROUP BY 1, 2"""

PRICE_CHANGE_AUDIT_SQL = f"""WITH {CHANGES}
SELECT id, lsn, {_ms('ts_ms')} AS changed_at, {_price('b_price')} AS old_price, {_price('a_price')} AS new_price
FROM ch WHERE op = 'u' AND {_price('b_price')} IS DISTINCT FROM {_price('a_price')}"""

ORDERS_AS_OF_SQL = f"""WITH {CHANGES},
moments AS (SELECT unnest([TIMESTAMPTZ '2026-03-12 00:00:00+00', TIMESTAMPTZ '2026-03-22 00:00:00+00',
                      TIMESTAMPTZ '2026-04-01 00:00:00+00']) AS as_of),
past AS (SELECT DISTINCT ON (as_of, id) as_of, ch.* FROM ch JOIN moments ON {_ms('ts_ms')} < as_of
         WHERE lsn IS NOT NULL ORDER BY as_of, id, lsn DESC)
SELECT as_of, id, {_ts('a_order_date')} AS order_date, a_customer_name AS customer_name, a_product_name AS product_name,
       {_price('a_price')} AS price, a_quantity AS quantity, a_status AS status, lsn AS last_lsn
FROM past WHERE op <> 'd'"""

STATUS_DURATIONS_SQL = f"""WITH {CHANGES},
nx AS (SELECT *, lead(ts_ms) OVER (PARTITION BY id ORDER BY lsn) AS next_ms FROM ch WHERE lsn IS NOT NULL)
SELECT a_status AS status, count(*) AS intervals, sum(next_ms - ts_ms) AS total_ms, max(next_ms - ts_ms) AS max_ms
FROM nx WHERE op <> 'd' AND next_ms IS NOT NULL GROUP BY 1"""

ORDER_LIFECYCLE_FUNNEL_SQL = f"""WITH {CHANGES},
k AS (
  SELECT id, min_by(ts_ms, lsn) FILTER (WHERE op = 'c') AS created_ms,
    max(CASE WHEN upper(trim(a_status)) = 'PAID' THEN 1 ELSE 0 END) AS paid,
    max(CASE WHEN upper(trim(a_status)) = 'SHIPPED' THEN 1 ELSE 0 END) AS shipped,
    max(CASE WHEN upper(trim(a_status)) = 'DELIVERED' THEN 1 ELSE 0 END) AS delivered,
    max(CASE WHEN upper(trim(a_status)) = 'CANCELLED' THEN 1 ELSE 0 END) AS cancelled
  FROM ch GROUP BY id HAVING count(*) FILTER (WHERE op = 'c') > 0
)
SELECT CAST({_ms('created_ms')} AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS created,
  sum(paid) AS paid, sum(shipped) AS shipped, sum(delivered) AS delivered, sum(cancelled) AS cancelled
FROM k GROUP BY 1"""

HOT_KEYS_SQL = """WITH pos AS (
  SELECT DISTINCT topic, "partition", "offset", key FROM order_changes WHERE topic = 'shopcdc.public.orders'
), k AS (
  SELECT CASE WHEN json_valid(try(decode(key))) AND json_type(try(decode(key))::JSON, '$.id') IN ('UBIGINT', 'BIGINT')
         THEN json_extract(try(decode(key))::JSON, '$.id')::BIGINT END AS id FROM pos
)
SELECT CAST(row_number() OVER (ORDER BY records DESC, id) AS INTEGER) AS rank, id, records,
       records / (SELECT count(*) FROM pos) AS share
FROM (SELECT id, count(*) AS records FROM k WHERE id IS NOT NULL GROUP BY id)
ORDER BY records DESC, id LIMIT 20"""

PARTITION_SKEW_SQL = """WITH pos AS (
  SELECT DISTINCT topic, "partition", "offset", key, value FROM order_changes
)
SELECT topic, "partition", count(*) AS records, count(DISTINCT key) AS keys,
       coalesce(sum(octet_length(value)), 0) AS value_bytes,
       count(*) / sum(count(*)) OVER (PARTITION BY topic) AS share
FROM pos GROUP BY topic, "partition\""""

CHANGE_COUNTS_BY_OP_SQL = f"""WITH {DECODED_ORDERS}
SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day,
  CASE WHEN value IS NULL THEN 'tombstone' WHEN NOT has_payload THEN 'unreadable' ELSE coalesce(op, 'none') END AS kind,
  count(*) AS records
FROM rec GROUP BY 1, 2"""

TOMBSTONE_PAIRS_SQL = f"""WITH {DECODED_ORDERS}
SELECT decode(key) AS key, deletes, tombstones FROM (
  SELECT key, count(*) FILTER (WHERE has_payload AND op = 'd') AS deletes, count(*) FILTER (WHERE value IS NULL) AS tombstones
  FROM rec WHERE key IS NOT NULL GROUP BY key
) WHERE deletes <> tombstones"""

COMPACTED_TOPIC_VIEW_SQL = """WITH pos AS (
  SELECT DISTINCT topic, "partition", "offset", key, value FROM order_changes
  WHERE topic = 'shopcdc.public.orders' AND key IS NOT NULL
)
SELECT key, "partition", "offset", value FROM pos
QUALIFY row_number() OVER (PARTITION BY key ORDER BY "partition" DESC, "offset" DESC) = 1 AND value IS NOT NULL"""

DEDUPE_REDELIVERIES_SQL = f"""WITH {DECODED_ORDERS}
SELECT coalesce(a_id, b_id) AS id, lsn, op, arg_min("partition", ("partition", "offset")) AS "partition",
       arg_min("offset", ("partition", "offset")) AS "offset", count(*) AS copies
FROM rec WHERE has_payload AND coalesce(a_id, b_id) IS NOT NULL GROUP BY 1, 2, 3"""

REPLAY_START_OFFSETS_SQL = """SELECT "partition", min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2026-03-15 00:00:00+00') AS "offset"
FROM order_changes WHERE topic = 'shopcdc.public.orders' GROUP BY 1"""

LATE_RECORDS_SQL = """WITH pos AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM order_changes),
m AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest FROM pos)
SELECT topic, "partition", "offset", "timestamp",
       CAST(floor((epoch_us(newest) - epoch_us("timestamp")) / 1000) AS BIGINT) AS lateness_ms
FROM m WHERE epoch_us(newest) - epoch_us("timestamp") > 600000 * 1000"""

CONSUMER_LAG_SQL = """WITH c AS (
  SELECT group_id, topic, "partition", arg_max("offset", (committed_at, "offset")) AS committed_offset
  FROM consumer_offsets GROUP BY ALL
), pos AS (SELECT DISTINCT topic, "partition", "offset" FROM order_changes)
SELECT c.group_id, c.topic, c."partition", c.committed_offset,
  (SELECT max("offset") + 1 FROM pos p WHERE p.topic = c.topic AND p."partition" = c."partition") AS end_offset,
  (SELECT count(*) FROM pos p WHERE p.topic = c.topic AND p."partition" = c."partition" AND p."offset" >= c.committed_offset) AS lag
FROM c"""

CONSUMER_GROUP_RESETS_SQL = """WITH c AS (SELECT DISTINCT group_id, topic, "partition", committed_at, "offset" FROM consumer_offsets),
p AS (SELECT *, lag("offset") OVER (PARTITION BY group_id, topic, "partition" ORDER BY committed_at, "offset") AS previous_offset FROM c)
SELECT * FROM p WHERE "offset" < previous_offset"""

CHECK_CONTRACT_SQL = """WITH r AS (
  SELECT import_id, 'duplicate_key' AS rule FROM order_imports
  WHERE id IN (SELECT id FROM order_imports WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT import_id, 'key_range' FROM order_imports WHERE id < 1 OR id > 2147483647
  UNION ALL SELECT import_id, 'customer_name_length' FROM order_imports WHERE length(customer_name) > 100
  UNION ALL SELECT import_id, 'product_name_length' FROM order_imports WHERE length(product_name) > 100
  UNION ALL SELECT import_id, 'status_length' FROM order_imports WHERE length(status) > 20
  UNION ALL SELECT import_id, 'price_overflow' FROM order_imports WHERE abs(price) >= 100000000
)
SELECT DISTINCT import_id, rule FROM r"""

APPLY_DEFAULTS_SQL = """SELECT import_id, id,
  CASE WHEN list_contains(omitted, 'order_date') THEN TIMESTAMP '2026-04-01 00:00:00' ELSE order_date END AS order_date,
  customer_name, product_name, price, quantity,
  CASE WHEN list_contains(omitted, 'status') THEN 'PENDING' ELSE status END AS status
FROM order_imports"""

IMPORT_CONFLICTS_SQL = """WITH s AS (
  SELECT DISTINCT ON (id) id, status FROM order_snapshots
  WHERE snapshot_at = (SELECT max(snapshot_at) FROM order_snapshots)
)
SELECT DISTINCT i.import_id, i.id, s.status AS existing_status FROM order_imports i JOIN s ON i.id = s.id"""

SNAPSHOT_STATUS_COUNTS_SQL = """WITH s AS (SELECT DISTINCT ON (id, snapshot_at) * FROM order_snapshots)
SELECT snapshot_at, status, count(*) AS orders, CAST(sum(price * quantity) AS DECIMAL(38,2)) AS order_value
FROM s GROUP BY 1, 2"""

SNAPSHOT_CHANGES_SQL = """SELECT DISTINCT ON (id) 'r' AS op, id, order_date, customer_name, product_name, price, quantity, status
FROM order_snapshots WHERE snapshot_at = TIMESTAMPTZ '2026-03-12 00:00:00+00'"""

SELECT_TABLES_SQL = """SELECT * FROM order_changes WHERE topic = 'shopcdc.public.orders'"""

ALERT_RECONCILIATION_SQL = f"""WITH {DECODED_ORDERS},
a AS (SELECT topic, "partition", "offset" FROM rec WHERE has_payload AND op = 'c' AND a_obj),
d AS (
  SELECT topic, "partition", "offset", count(*) FILTER (WHERE status = 'sent') AS sent,
         count(*) FILTER (WHERE status = 'failed') AS failed,
         min(delivered_at) FILTER (WHERE status = 'sent') AS first_sent_at
  FROM alert_deliveries GROUP BY ALL
)
SELECT coalesce(a.topic, d.topic) AS topic, coalesce(a."partition", d."partition") AS "partition",
  coalesce(a."offset", d."offset") AS "offset", coalesce(sent, 0) AS sent, coalesce(failed, 0) AS failed, first_sent_at,
  CASE WHEN a.topic IS NULL THEN 'orphan' WHEN coalesce(sent, 0) = 0 THEN 'missing'
       WHEN sent > 1 THEN 'duplicate' ELSE 'ok' END AS issue
FROM a FULL JOIN d ON a.topic = d.topic AND a."partition" = d."partition" AND a."offset" = d."offset\""""

ALERT_GAPS_SQL = f"""WITH {DECODED_ORDERS},
a AS (SELECT topic, "partition", "offset", "timestamp" FROM rec WHERE has_payload AND op = 'c' AND a_obj),
s AS (SELECT DISTINCT topic, "partition", "offset" FROM alert_deliveries WHERE status = 'sent')
SELECT date_trunc('hour', a."timestamp" AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour, count(*) AS inserts
FROM a LEFT JOIN s USING (topic, "partition", "offset")
GROUP BY 1 HAVING count(s.topic) = 0"""

ALERT_LATENCY_SQL = f"""WITH {DECODED_ORDERS},
a AS (SELECT topic, "partition", "offset", "timestamp" FROM rec WHERE has_payload AND op = 'c' AND a_obj),
s AS (SELECT topic, "partition", "offset", min(delivered_at) AS first_sent FROM alert_deliveries WHERE status = 'sent' GROUP BY ALL),
l AS (SELECT a."timestamp", CAST(floor((epoch_us(first_sent) - epoch_us(a."timestamp")) / 1000) AS BIGINT) AS ms
      FROM a JOIN s USING (topic, "partition", "offset"))
SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS alerts,
  quantile_disc(ms, 0.5) AS p50_ms, quantile_disc(ms, 0.95) AS p95_ms, max(ms) AS max_ms
FROM l GROUP BY 1"""

INGEST_FRESHNESS_SQL = f"""WITH {DECODED_ORDERS},
d AS (SELECT "timestamp", epoch_ms("timestamp") - ts_ms AS delay FROM rec WHERE has_payload AND ts_ms IS NOT NULL)
SELECT date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour, count(*) AS records,
  quantile_disc(delay, 0.5) AS p50_ms, max(delay) AS max_ms
FROM d GROUP BY 1"""


# SQL by the name of the job it states.
BY_JOB: dict[str, str] = {
    "lake_status_summary": LAKE_STATUS_SUMMARY_SQL,
    "lake_null_profile": LAKE_NULL_PROFILE_SQL,
    "lake_duplicate_versions": LAKE_DUPLICATE_VERSIONS_SQL,
    "unparsable_prices": UNPARSABLE_PRICES_SQL,
    "ingest_changes_to_lake": INGEST_CHANGES_TO_LAKE_SQL,
    "current_orders": CURRENT_ORDERS_SQL,
    "current_status_summary": CURRENT_STATUS_SUMMARY_SQL,
    "product_totals": PRODUCT_TOTALS_SQL,
    "daily_order_value": DAILY_ORDER_VALUE_SQL,
    "top_products": TOP_PRODUCTS_SQL,
    "deleted_orders": DELETED_ORDERS_SQL,
    "status_transitions": STATUS_TRANSITIONS_SQL,
    "price_change_audit": PRICE_CHANGE_AUDIT_SQL,
    "orders_as_of": ORDERS_AS_OF_SQL,
    "status_durations": STATUS_DURATIONS_SQL,
    "order_lifecycle_funnel": ORDER_LIFECYCLE_FUNNEL_SQL,
    "hot_keys": HOT_KEYS_SQL,
    "partition_skew": PARTITION_SKEW_SQL,
    "change_counts_by_op": CHANGE_COUNTS_BY_OP_SQL,
    "tombstone_pairs": TOMBSTONE_PAIRS_SQL,
    "compacted_topic_view": COMPACTED_TOPIC_VIEW_SQL,
    "dedupe_redeliveries": DEDUPE_REDELIVERIES_SQL,
    "replay_start_offsets": REPLAY_START_OFFSETS_SQL,
    "late_records": LATE_RECORDS_SQL,
    "consumer_lag": CONSUMER_LAG_SQL,
    "consumer_group_resets": CONSUMER_GROUP_RESETS_SQL,
    "check_contract": CHECK_CONTRACT_SQL,
    "apply_defaults": APPLY_DEFAULTS_SQL,
    "import_conflicts": IMPORT_CONFLICTS_SQL,
    "snapshot_status_counts": SNAPSHOT_STATUS_COUNTS_SQL,
    "snapshot_changes": SNAPSHOT_CHANGES_SQL,
    "select_tables": SELECT_TABLES_SQL,
    "alert_reconciliation": ALERT_RECONCILIATION_SQL,
    "alert_gaps": ALERT_GAPS_SQL,
    "alert_latency": ALERT_LATENCY_SQL,
    "ingest_freshness": INGEST_FRESHNESS_SQL,
}


def _name_key(col: str) -> str:
    """Name key: NFC, trimmed, inner white space collapsed, lower case."""
    return f"lower(regexp_replace(regexp_replace(nfc_normalize({col}), '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'))"


def _image_struct(p: str) -> str:
    return (f"{{'order_date': {_ts(p + '_order_date')}, 'customer_name': {p}_customer_name, "
            f"'product_name': {p}_product_name, 'price': {_price(p + '_price')}, 'quantity': {p}_quantity, "
            f"'status': {p}_status}}")


_COMPARED = ["customer_name", "order_date", "price", "product_name", "quantity", "status"]


def _differing(a: str, b: str) -> str:
    items = ", ".join(f"CASE WHEN {a}.{c} IS DISTINCT FROM {b}.{c} THEN '{c}' END" for c in _COMPARED)
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


BEFORE_IMAGE_BREAKS_SQL = f"""WITH {CHANGES},
lk AS (
  SELECT id, lsn, op, {_image_struct('b')} AS b, lag({_image_struct('a')}) OVER w AS prev_img,
         lag(lsn) OVER w AS prev_lsn
  FROM ch WHERE lsn IS NOT NULL WINDOW w AS (PARTITION BY id ORDER BY lsn)
)
SELECT id, lsn, prev_lsn, {_differing('b', 'prev_img')} AS columns FROM lk
WHERE op IN ('u', 'd') AND prev_lsn IS NOT NULL AND len({_differing('b', 'prev_img')}) > 0"""

ORDER_HISTORY_SCD2_SQL = f"""WITH {CHANGES},
nx AS (SELECT *, lead(ts_ms) OVER (PARTITION BY id ORDER BY lsn) AS next_ms FROM ch WHERE lsn IS NOT NULL)
SELECT id, lsn, {_ms('ts_ms')} AS valid_from, {_ms('next_ms')} AS valid_to, next_ms IS NULL AS is_current,
       {_ts('a_order_date')} AS order_date, a_customer_name AS customer_name, a_product_name AS product_name,
       {_price('a_price')} AS price, a_quantity AS quantity, a_status AS status
FROM nx WHERE op <> 'd'"""

INCREMENTAL_EXTRACT_SQL = f"""WITH {CHANGES},
touched AS (SELECT DISTINCT id FROM ch WHERE lsn IS NOT NULL AND ts_ms >= 1774396800000)
SELECT l.id, l.op = 'd' AS deleted,
  CASE WHEN l.op <> 'd' THEN {_ts('a_order_date')} END AS order_date,
  CASE WHEN l.op <> 'd' THEN a_customer_name END AS customer_name,
  CASE WHEN l.op <> 'd' THEN a_product_name END AS product_name,
  CASE WHEN l.op <> 'd' THEN {_price('a_price')} END AS price,
  CASE WHEN l.op <> 'd' THEN a_quantity END AS quantity,
  CASE WHEN l.op <> 'd' THEN a_status END AS status,
  l.lsn AS last_lsn
FROM lastc l JOIN touched USING (id)"""

RECONCILE_STREAM_WITH_SNAPSHOTS_SQL = f"""WITH {CHANGES},
times AS (SELECT DISTINCT snapshot_at FROM order_snapshots),
st AS (
  SELECT t.snapshot_at, c.* FROM times t JOIN ch c ON c.lsn IS NOT NULL AND {_ms('c.ts_ms')} < t.snapshot_at
  QUALIFY row_number() OVER (PARTITION BY t.snapshot_at, c.id ORDER BY c.lsn DESC) = 1
),
s AS (
  SELECT snapshot_at, CAST(id AS BIGINT) AS id, {{'order_date': {_ts('a_order_date')}, 'customer_name': a_customer_name,
    'product_name': a_product_name, 'price': try_cast({_price('a_price')} AS DECIMAL(10,2)), 'quantity': a_quantity,
    'status': a_status}} AS v
  FROM st WHERE op <> 'd'
),
o AS (
  SELECT DISTINCT ON (id, snapshot_at) snapshot_at, id, {{'order_date': order_date AT TIME ZONE 'UTC',
    'customer_name': customer_name, 'product_name': product_name, 'price': price, 'quantity': quantity,
    'status': status}} AS v
  FROM order_snapshots
),
j AS (
  SELECT coalesce(o.snapshot_at, s.snapshot_at) AS snapshot_at, coalesce(o.id, s.id) AS id, o.v AS ov, s.v AS sv
  FROM o FULL JOIN s ON o.snapshot_at = s.snapshot_at AND o.id = s.id
)
SELECT snapshot_at, id,
  CASE WHEN sv IS NULL THEN 'missing' WHEN ov IS NULL THEN 'extra' ELSE 'different' END AS issue,
  CASE WHEN sv IS NULL OR ov IS NULL THEN []::VARCHAR[] ELSE {_differing('ov', 'sv')} END AS columns
FROM j WHERE sv IS NULL OR ov IS NULL OR len({_differing('ov', 'sv')}) > 0"""

CUSTOMER_TOTALS_SQL = f"""WITH {CURRENT}
SELECT {_name_key('customer_name')} AS customer, count(*) AS orders,
       CAST(sum({_cents_value('price', 'quantity')}) AS DECIMAL(38,2)) AS order_value
FROM cur WHERE customer_name IS NOT NULL GROUP BY 1"""

CUSTOMER_NAME_VARIANTS_SQL = f"""WITH n AS (SELECT DISTINCT customer_name FROM order_snapshots WHERE customer_name IS NOT NULL)
SELECT {_name_key('customer_name')} AS customer, count(*) AS variants, list_sort(list(customer_name)) AS spellings
FROM n GROUP BY 1 HAVING count(*) >= 2"""

SCHEMA_DRIFT_FIELDS_SQL = f"""WITH {DECODED_ORDERS},
f AS (SELECT "timestamp", unnest(json_keys(j, '$.payload.after')) AS field FROM rec
      WHERE has_payload AND json_type(j, '$.payload.after') = 'OBJECT')
SELECT field, count(*) AS records, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
  field IN ('id', 'order_date', 'customer_name', 'product_name', 'price', 'quantity', 'status') AS declared
FROM f GROUP BY field"""

CHANGE_RATE_ANOMALIES_SQL = """WITH pos AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM order_changes WHERE topic = 'shopcdc.public.orders'
), h AS (
  SELECT date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS hour, count(*) AS records FROM pos GROUP BY 1
), span AS (
  SELECT unnest(range(min(hour), max(hour) + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS hour FROM h
), s AS (
  SELECT span.hour, coalesce(h.records, 0) AS records FROM span LEFT JOIN h USING (hour)
), w AS (
  SELECT hour, records, count(*) OVER p AS n, avg(records) OVER p AS mean, stddev_pop(records) OVER p AS std
  FROM s WINDOW p AS (ORDER BY hour ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
)
SELECT hour AT TIME ZONE 'UTC' AS hour, records, mean, std, (records - mean) / std AS z FROM w
WHERE n = 24 AND std > 0 AND abs((records - mean) / std) > 3"""

_ALERT_ID = (
    "lpad(lower(hex(epoch_ms(\"timestamp\"))), 12, '0')[1:8] || '-' || "
    "lpad(lower(hex(epoch_ms(\"timestamp\"))), 12, '0')[9:12] || '-7' || h[1:3] || '-' || "
    "substr('89ab', CAST(('0x' || h[4:4])::INTEGER % 4 AS INTEGER) + 1, 1) || h[5:7] || '-' || h[8:19]"
)


def _alert_message() -> str:
    t = ("CASE WHEN a_order_date IS NULL THEN 'None' WHEN a_order_date = 0 THEN '0' "
         "ELSE strftime(make_timestamp(a_order_date), '%Y-%m-%d %H:%M:%S') END")
    parts = ", ".join([
        "coalesce(a_customer_name, 'None')", "coalesce(a_product_name, 'None')", "coalesce(a_price, 'None')", t,
    ])
    return f"format('Khách hàng {{}} đã mua sản phẩm {{}} với giá {{}} vào lúc {{}}', {parts})"


ALERTS = DECODED_ORDERS + f""",
al AS (
  SELECT topic, "partition", "offset", "timestamp", a_customer_name, a_product_name, a_price, a_order_date,
         md5(topic || chr(0) || CAST("partition" AS VARCHAR) || chr(0) || CAST("offset" AS VARCHAR)) AS h
  FROM rec WHERE has_payload AND op = 'c' AND a_obj
),
alerts AS (
  SELECT {_ALERT_ID} AS alert_id, topic, "partition", "offset", {_alert_message()} AS message FROM al
)"""

ORDER_ALERTS_STREAM_SQL = f"""WITH {ALERTS}
SELECT * FROM alerts"""

BACKFILL_MISSING_ALERTS_SQL = f"""WITH {ALERTS}
SELECT * FROM alerts a WHERE NOT EXISTS (
  SELECT 1 FROM alert_deliveries d WHERE d.status = 'sent' AND d.topic = a.topic
    AND d."partition" = a."partition" AND d."offset" = a."offset")"""

RESUME_ALERTS_AFTER_COMMIT_SQL = f"""WITH {ALERTS},
st AS (
  SELECT topic, "partition", arg_max("offset", (committed_at, "offset")) AS start_offset
  FROM consumer_offsets WHERE group_id = 'order-alerts' AND topic = 'shopcdc.public.orders' GROUP BY ALL
)
SELECT a.* FROM alerts a LEFT JOIN st USING (topic, "partition")
WHERE st.start_offset IS NULL OR a."offset" >= st.start_offset"""

ALERT_SLA_STREAM_SQL = f"""WITH {DECODED_ORDERS},
a AS (SELECT topic, "partition", "offset", "timestamp" FROM rec WHERE has_payload AND op = 'c' AND a_obj)
SELECT topic, "partition", "offset", EXISTS (
  SELECT 1 FROM alert_deliveries d WHERE d.status = 'sent' AND d.topic = a.topic AND d."partition" = a."partition"
    AND d."offset" = a."offset" AND d.delivered_at >= a."timestamp" AND d.delivered_at <= a."timestamp" + INTERVAL 1 HOUR
) AS in_time FROM a"""

CHANGES_PER_MINUTE_STREAM_SQL = f"""WITH {DECODED_ORDERS}
SELECT date_trunc('minute', "timestamp" AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start, op, count(*) AS records
FROM rec WHERE has_payload AND op IS NOT NULL GROUP BY 1, 2"""

INSERTS = DECODED_ORDERS + """,
ins AS (
  SELECT DISTINCT ON (a_id, lsn) a_id AS id, lsn, ts_ms, a_customer_name AS customer_name, a_price, a_quantity
  FROM rec WHERE has_payload AND op = 'c' AND a_obj AND a_id IS NOT NULL
)"""

HOURLY_INSERT_VALUE_STREAM_SQL = f"""WITH {INSERTS}
SELECT date_trunc('hour', {_ms('ts_ms')} AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour, count(*) AS inserts,
       CAST(sum({_cents_value(_price('a_price'), 'a_quantity')}) AS DECIMAL(38,2)) AS order_value
FROM ins GROUP BY 1"""

CUSTOMER_SESSIONS_SQL = f"""WITH {INSERTS},
c AS (SELECT {_name_key('customer_name')} AS customer, id, lsn, ts_ms FROM ins
      WHERE customer_name IS NOT NULL AND ts_ms IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(ts_ms) OVER w IS NULL OR ts_ms - lag(ts_ms) OVER w >= 1800000 THEN 1 ELSE 0 END AS start
      FROM c WINDOW w AS (PARTITION BY customer ORDER BY ts_ms, id, lsn)),
s AS (SELECT *, sum(start) OVER (PARTITION BY customer ORDER BY ts_ms, id, lsn ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT customer, {_ms('min(ts_ms)')} AS session_start, {_ms('max(ts_ms) + 1800000')} AS session_end, count(*) AS orders
FROM s GROUP BY customer, sid"""

DIFF_SNAPSHOTS_SQL = """WITH o AS (
  SELECT DISTINCT ON (id) id, {'order_date': order_date, 'customer_name': customer_name, 'product_name': product_name,
    'price': price, 'quantity': quantity, 'status': status} AS v
  FROM order_snapshots WHERE snapshot_at = TIMESTAMPTZ '2026-03-12 00:00:00+00'
), n AS (
  SELECT DISTINCT ON (id) id, {'order_date': order_date, 'customer_name': customer_name, 'product_name': product_name,
    'price': price, 'quantity': quantity, 'status': status} AS v
  FROM order_snapshots WHERE snapshot_at = TIMESTAMPTZ '2026-03-22 00:00:00+00'
)
SELECT CASE WHEN o.v IS NULL THEN 'c' WHEN n.v IS NULL THEN 'd' ELSE 'u' END AS op, coalesce(o.id, n.id) AS id,
       o.v AS before, n.v AS after
FROM o FULL JOIN n ON o.id = n.id
WHERE o.v IS DISTINCT FROM n.v"""

BOOTSTRAP_LAKE_FROM_SNAPSHOT_SQL = """SELECT DISTINCT ON (id) CAST(id AS INTEGER) AS id, order_date AT TIME ZONE 'UTC' AS order_date,
  customer_name, product_name, CAST(price AS DOUBLE) AS price, quantity, status
FROM order_snapshots WHERE snapshot_at = TIMESTAMPTZ '2026-03-12 00:00:00+00'"""

ORDER_NOTES_COUNTS_SQL = f"""WITH {CURRENT},
np AS (SELECT DISTINCT topic, "partition", "offset", value FROM order_changes WHERE topic = 'shopcdc.public.order_notes'),
nj AS (SELECT CASE WHEN try(decode(value)) IS NOT NULL AND json_valid(try(decode(value)))
                   AND json_type(try(decode(value))::JSON) = 'OBJECT' THEN try(decode(value))::JSON END AS j FROM np),
notes AS (
  SELECT CAST(json_extract(j, '$.payload.after.id') AS BIGINT) AS note_id,
         CAST(json_extract(j, '$.payload.after.order_id') AS BIGINT) AS order_id,
         json_extract_string(j, '$.payload.after.body') AS body,
         CAST(json_extract(j, '$.payload.source.lsn') AS BIGINT) AS lsn
  FROM nj WHERE json_type(j, '$.payload') = 'OBJECT'
    AND json_type(j, '$.payload.after.id') IN ('UBIGINT', 'BIGINT')
    AND json_type(j, '$.payload.after.order_id') IN ('UBIGINT', 'BIGINT')
),
latest AS (SELECT * FROM notes QUALIFY row_number() OVER (PARTITION BY note_id ORDER BY lsn DESC NULLS LAST) = 1)
SELECT order_id, count(*) AS notes, sum(coalesce(length(body), 0)) AS body_chars,
       order_id IN (SELECT id FROM cur) AS live
FROM latest GROUP BY order_id"""

UPSERT_ORDER_MIRROR_SQL = CURRENT_ORDERS_SQL
COMPACT_LAKE_SQL = INGEST_CHANGES_TO_LAKE_SQL
SERVE_ORDERS_TABLE_SQL = f"""WITH {LAKE_ROWS}
SELECT id, coalesce(date_trunc('second', order_date AT TIME ZONE 'UTC') AT TIME ZONE 'UTC', TIMESTAMPTZ '1970-01-01 00:00:00+00') AS order_date,
  coalesce(customer_name, '') AS customer_name, coalesce(product_name, '') AS product_name,
  coalesce(price, 0.0) AS price, coalesce(quantity, 0) AS quantity, coalesce(status, '') AS status
FROM lake"""

BY_JOB.update({
    "before_image_breaks": BEFORE_IMAGE_BREAKS_SQL,
    "order_history_scd2": ORDER_HISTORY_SCD2_SQL,
    "incremental_extract": INCREMENTAL_EXTRACT_SQL,
    "reconcile_stream_with_snapshots": RECONCILE_STREAM_WITH_SNAPSHOTS_SQL,
    "customer_totals": CUSTOMER_TOTALS_SQL,
    "customer_name_variants": CUSTOMER_NAME_VARIANTS_SQL,
    "schema_drift_fields": SCHEMA_DRIFT_FIELDS_SQL,
    "change_rate_anomalies": CHANGE_RATE_ANOMALIES_SQL,
    "order_alerts_stream": ORDER_ALERTS_STREAM_SQL,
    "backfill_missing_alerts": BACKFILL_MISSING_ALERTS_SQL,
    "resume_alerts_after_commit": RESUME_ALERTS_AFTER_COMMIT_SQL,
    "alert_sla_stream": ALERT_SLA_STREAM_SQL,
    "changes_per_minute_stream": CHANGES_PER_MINUTE_STREAM_SQL,
    "hourly_insert_value_stream": HOURLY_INSERT_VALUE_STREAM_SQL,
    "customer_sessions": CUSTOMER_SESSIONS_SQL,
    "diff_snapshots": DIFF_SNAPSHOTS_SQL,
    "bootstrap_lake_from_snapshot": BOOTSTRAP_LAKE_FROM_SNAPSHOT_SQL,
    "order_notes_counts": ORDER_NOTES_COUNTS_SQL,
    "upsert_order_mirror": UPSERT_ORDER_MIRROR_SQL,
    "compact_lake": COMPACT_LAKE_SQL,
    "serve_orders_table": SERVE_ORDERS_TABLE_SQL,
})

_INT_FIELDS = ["id", "order_date", "quantity"]
_TEXT_FIELDS = ["customer_name", "product_name", "price", "status"]


def _mistyped() -> str:
    checks = [f"coalesce(json_type(j, '$.payload.after.{f}') NOT IN ('UBIGINT', 'BIGINT', 'NULL'), false)" for f in _INT_FIELDS]
    checks += [f"coalesce(json_type(j, '$.payload.after.{f}') NOT IN ('VARCHAR', 'NULL'), false)" for f in _TEXT_FIELDS]
    return "(" + " OR ".join(checks) + ")"


REJECTED_RECORDS_SQL = f"""WITH {DECODED_ORDERS},
r AS (
  SELECT topic, "partition", "offset", value,
    CASE WHEN t IS NULL THEN 'value is not valid UTF-8'
         WHEN j IS NULL THEN 'value is not one complete JSON object'
         WHEN NOT has_payload THEN 'no payload object'
         WHEN op = 'c' AND coalesce(json_type(j, '$.payload.after'), 'NULL') <> 'OBJECT' THEN 'insert without an after-image'
         WHEN {_mistyped()} THEN 'after-image field of the wrong type'
    END AS reason
  FROM rec WHERE value IS NOT NULL
)
SELECT * FROM r WHERE reason IS NOT NULL"""

PREPARE_IMPORT_LOAD_SQL = """WITH rows AS (
  SELECT DISTINCT ON (import_id) import_id, id,
    CASE WHEN list_contains(omitted, 'order_date') THEN TIMESTAMP '2026-04-01 00:00:00' ELSE order_date END AS order_date,
    customer_name, product_name, price, quantity,
    CASE WHEN list_contains(omitted, 'status') THEN 'PENDING' ELSE status END AS status
  FROM order_imports
), dup AS (SELECT id FROM order_imports WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1),
latest AS (SELECT id FROM order_snapshots WHERE snapshot_at = (SELECT max(snapshot_at) FROM order_snapshots)),
bad AS (
  SELECT import_id FROM order_imports
  WHERE id IN (SELECT id FROM dup) OR id < 1 OR id > 2147483647 OR length(customer_name) > 100
     OR length(product_name) > 100 OR length(status) > 20 OR abs(price) >= 100000000
     OR id IN (SELECT id FROM latest)
)
SELECT * FROM rows WHERE import_id NOT IN (SELECT import_id FROM bad)"""

BY_JOB.update({"rejected_records": REJECTED_RECORDS_SQL, "prepare_import_load": PREPARE_IMPORT_LOAD_SQL})

STATUS_DAILY_TREND_SQL = f"""WITH {CHANGES},
cd AS (SELECT CAST({_ms('ts_ms')} AT TIME ZONE 'UTC' AS DATE) AS day FROM ch WHERE lsn IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(CAST(min(day) AS TIMESTAMP), CAST(max(day) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day FROM cd),
st AS (
  SELECT d.day, c.* FROM days d JOIN ch c
    ON c.lsn IS NOT NULL AND {_ms('c.ts_ms')} < (CAST(d.day AS TIMESTAMP) + INTERVAL 1 DAY) AT TIME ZONE 'UTC'
  QUALIFY row_number() OVER (PARTITION BY d.day, c.id ORDER BY c.lsn DESC) = 1
)
SELECT day, a_status AS status, count(*) AS orders,
       CAST(sum({_cents_value(_price('a_price'), 'a_quantity')}) AS DECIMAL(38,2)) AS order_value
FROM st WHERE op <> 'd' GROUP BY 1, 2"""

LAKE_VERSIONS_PER_ORDER_SQL = f"""WITH {LAKE_ROWS}
SELECT versions, count(*) AS orders FROM (SELECT id, count(*) AS versions FROM lake GROUP BY id) GROUP BY versions"""

BY_JOB.update({"status_daily_trend": STATUS_DAILY_TREND_SQL, "lake_versions_per_order": LAKE_VERSIONS_PER_ORDER_SQL})

AFTER_IMAGE_SQL = f"""WITH {DECODED_ORDERS}
SELECT topic, "partition", "offset", op, a_id AS id, {_ts('a_order_date')} AS order_date,
  a_customer_name AS customer_name, a_product_name AS product_name, {_price('a_price')} AS price,
  a_quantity AS quantity, a_status AS status
FROM rec WHERE has_payload AND a_obj"""

CLEAN_PRICE_SQL = f"""WITH {DECODED_ORDERS}
SELECT a_price AS price_text, {_price('a_price')} AS price, count(*) AS records
FROM rec WHERE has_payload AND a_price IS NOT NULL GROUP BY a_price"""

BY_JOB.update({"after_image": AFTER_IMAGE_SQL, "clean_price": CLEAN_PRICE_SQL})

ALERT_BACKLOG_BY_PARTITION_SQL = f"""WITH {DECODED_ORDERS},
a AS (SELECT topic, "partition", "offset", "timestamp" FROM rec WHERE has_payload AND op = 'c' AND a_obj),
st AS (
  SELECT topic, "partition", arg_max("offset", (committed_at, "offset")) AS start_offset
  FROM consumer_offsets WHERE group_id = 'order-alerts' AND topic = 'shopcdc.public.orders' GROUP BY ALL
)
SELECT a.topic, a."partition", count(*) AS pending, min("timestamp") AS oldest, max("timestamp") AS newest
FROM a LEFT JOIN st USING (topic, "partition")
WHERE st.start_offset IS NULL OR a."offset" >= st.start_offset
GROUP BY 1, 2"""

BY_JOB["alert_backlog_by_partition"] = ALERT_BACKLOG_BY_PARTITION_SQL

ORDER_VALUE_CHANGES_DAILY_SQL = f"""WITH {CHANGES},
v AS (
  SELECT id, lsn, op, ts_ms, {_cents_value(_price('a_price'), 'a_quantity')} AS value
  FROM ch WHERE lsn IS NOT NULL
),
l AS (
  SELECT *, lag(op) OVER w AS prev_op, lag(value) OVER w AS prev_value, lag(lsn) OVER w AS prev_lsn
  FROM v WINDOW w AS (PARTITION BY id ORDER BY lsn)
)
SELECT CAST({_ms('ts_ms')} AT TIME ZONE 'UTC' AS DATE) AS day, op, count(*) AS changes,
  CAST(sum(CASE WHEN op <> 'd' THEN coalesce(value, 0) ELSE 0 END
         - CASE WHEN prev_lsn IS NOT NULL AND prev_op <> 'd' THEN coalesce(prev_value, 0) ELSE 0 END) AS DECIMAL(38,2)) AS value_change
FROM l GROUP BY 1, 2"""

BY_JOB["order_value_changes_daily"] = ORDER_VALUE_CHANGES_DAILY_SQL

# Lake rows with their positions, and whether some ingested range holds one.
PLACED_LAKE_ROWS = LAKE_ROWS.replace("SELECT a_id AS id,", 'SELECT "partition", "offset", a_id AS id,')


def _taken(row: str, more: str = "") -> str:
    return f"""EXISTS (SELECT 1 FROM lake_commits c WHERE c.topic = 'shopcdc.public.orders' AND c."partition" = {row}."partition"
  AND c.start_offset <= {row}."offset" AND {row}."offset" < c.end_offset {more})"""


LAKE_TIME_TRAVEL_SQL = f"""WITH {PLACED_LAKE_ROWS}
SELECT id, order_date, customer_name, product_name, price, quantity, status FROM lake
WHERE {_taken('lake', "AND c.committed_at <= TIMESTAMPTZ '2026-03-26 00:00:00+00'")}"""

BACKFILL_SKIPPED_CHANGES_SQL = f"""WITH {PLACED_LAKE_ROWS}
SELECT "partition", "offset", id, order_date, customer_name, product_name, price, quantity, status FROM lake
WHERE NOT {_taken('lake')} AND "offset" < (
  SELECT max(end_offset) FROM lake_commits c WHERE c.topic = 'shopcdc.public.orders' AND c."partition" = lake."partition")"""

LAKE_FRESHNESS_LAG_SQL = f"""WITH pos AS (
  SELECT DISTINCT "partition", "offset", "timestamp" FROM order_changes WHERE topic = 'shopcdc.public.orders'),
newest AS (
  SELECT "partition", max("timestamp") AS topic_newest_at, max(CASE WHEN {_taken('pos')} THEN "timestamp" END) AS lake_newest_at
  FROM pos GROUP BY 1)
SELECT *, CAST(floor((epoch_us(topic_newest_at) - epoch_us(lake_newest_at)) / 1000) AS BIGINT) AS lag_ms FROM newest"""

PURGE_DELETED_ORDERS_SQL = f"""WITH {LAKE_ROWS}, {CHANGES[len(DECODED_ORDERS) + 2:]}
SELECT id, order_date, customer_name, product_name, price, quantity, status FROM lake
WHERE id NOT IN (SELECT id FROM lastc WHERE op = 'd')"""

UNPAID_ORDERS_STREAM_SQL = f"""WITH {CHANGES},
placed AS (SELECT id, lsn, ts_ms, a_customer_name FROM ch
           WHERE op = 'c' AND lsn IS NOT NULL AND ts_ms + 86400000 <= (SELECT max(ts_ms) FROM ch)),
due AS (SELECT DISTINCT ON (p.id, p.lsn) p.*, c.op, c.a_status FROM placed p
        JOIN ch c ON c.id = p.id AND c.lsn IS NOT NULL AND c.ts_ms <= p.ts_ms + 86400000 ORDER BY p.id, p.lsn, c.lsn DESC)
SELECT id, lsn, {_ms('ts_ms')} AS placed_at, a_customer_name AS customer_name
FROM due WHERE op <> 'd' AND upper(trim(a_status)) = 'PENDING'"""

RESTORE_SOURCE_ORDERS_SQL = f"""WITH {CHANGES},
base AS (SELECT DISTINCT ON (id) * FROM order_snapshots WHERE snapshot_at = (
  SELECT max(snapshot_at) FROM order_snapshots WHERE snapshot_at <= TIMESTAMPTZ '2026-03-31 12:00:00+00')),
since AS (SELECT DISTINCT ON (id) * FROM ch WHERE lsn IS NOT NULL AND {_ms('ts_ms')} < TIMESTAMPTZ '2026-03-31 12:00:00+00'
  AND {_ms('ts_ms')} >= coalesce((SELECT max(snapshot_at) FROM base), TIMESTAMPTZ '1970-01-01 00:00:00+00') ORDER BY id, lsn DESC)
SELECT id, order_date, customer_name, product_name, price, quantity, status FROM base WHERE id NOT IN (SELECT id FROM since)
UNION ALL
SELECT id, make_timestamp(a_order_date), a_customer_name, a_product_name, try_cast({_price('a_price')} AS DECIMAL(10,2)), a_quantity, a_status
FROM since WHERE op <> 'd'"""

RECOMMEND_COMPANION_PRODUCTS_SQL = (
    CUSTOMER_SESSIONS_SQL[:CUSTOMER_SESSIONS_SQL.index("\nSELECT customer,")]
    .replace("a_customer_name AS customer_name,", "a_customer_name AS customer_name, a_product_name AS product_name,")
    .replace("AS customer, id,", "AS customer, product_name, id,") + """,
m AS (SELECT DISTINCT customer, sid, product_name FROM s WHERE product_name IS NOT NULL),
p AS (SELECT a.product_name, b.product_name AS companion, count(*) AS sessions
      FROM m a JOIN m b ON a.customer = b.customer AND a.sid = b.sid AND a.product_name <> b.product_name GROUP BY 1, 2)
SELECT product_name, CAST(row_number() OVER (PARTITION BY product_name ORDER BY sessions DESC, companion) AS INTEGER) AS rank,
       companion, sessions
FROM p QUALIFY rank <= 5""")

BY_JOB.update({
    "lake_time_travel": LAKE_TIME_TRAVEL_SQL,
    "backfill_skipped_changes": BACKFILL_SKIPPED_CHANGES_SQL,
    "lake_freshness_lag": LAKE_FRESHNESS_LAG_SQL,
    "purge_deleted_orders": PURGE_DELETED_ORDERS_SQL,
    "unpaid_orders_stream": UNPAID_ORDERS_STREAM_SQL,
    "restore_source_orders": RESTORE_SOURCE_ORDERS_SQL,
    "recommend_companion_products": RECOMMEND_COMPANION_PRODUCTS_SQL,
})
