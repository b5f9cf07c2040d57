"""DuckDB statements of what the queries return.

They are written from the query definitions, independently of the Spark
plans, over the raw feeds registered as views under their own names. The
tests run both and compare. Each statement is the shared model chain
(``MODEL_CHAIN``) followed by the query's own final SELECT.
"""

from __future__ import annotations

# The warehouse model in plain SQL: current documents, dimensions, the fact
# and order totals. Document validity: the text is a JSON object.
MODEL_CHAIN = r"""
WITH
order_docs_valid AS (
  SELECT DISTINCT object_id, object_value, update_ts FROM order_docs
  WHERE json_valid(object_value) AND json_type(object_value) = 'OBJECT'),
order_docs_current AS (
  SELECT * FROM order_docs_valid
  QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC, object_value DESC) = 1),
user_docs_current AS (
  SELECT * FROM (SELECT DISTINCT object_id, object_value, update_ts FROM user_docs
                 WHERE json_valid(object_value) AND json_type(object_value) = 'OBJECT')
  QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC, object_value DESC) = 1),
restaurant_docs_valid AS (
  SELECT DISTINCT object_id, object_value, update_ts FROM restaurant_docs
  WHERE json_valid(object_value) AND json_type(object_value) = 'OBJECT'),
restaurant_docs_current AS (
  SELECT * FROM restaurant_docs_valid
  QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC, object_value DESC) = 1),
cur_orders AS (
  SELECT object_id,
         json_extract_string(object_value, '$._id') AS order_key,
         json_extract_string(object_value, '$.restaurant.id') AS restaurant_id,
         json_extract_string(object_value, '$.user.id') AS user_id,
         json_extract_string(object_value, '$.final_status') AS status,
         json_extract_string(object_value, '$.date') AS date_text,
         TRY_CAST(substr(json_extract_string(object_value, '$.date'), 1, 19) AS TIMESTAMP) AS order_ts,
         json_extract(object_value, '$.order_items') AS items
  FROM (SELECT * FROM order_docs_current
        QUALIFY row_number() OVER (PARTITION BY coalesce(json_extract_string(object_value, '$._id'), object_id)
                                   ORDER BY update_ts DESC, object_value DESC) = 1)),
m_users AS (
  SELECT json_extract_string(object_value, '$._id') AS user_id,
         json_extract_string(object_value, '$.name') AS user_name,
         json_extract_string(object_value, '$.login') AS user_login
  FROM user_docs_current),
m_restaurants AS (
  SELECT json_extract_string(object_value, '$._id') AS restaurant_id,
         json_extract_string(object_value, '$.name') AS restaurant_name,
         TRY_CAST(substr(json_extract_string(object_value, '$.update_ts'), 1, 19) AS TIMESTAMP) AS active_from,
         TIMESTAMP '2099-12-31 00:00:00' AS active_to
  FROM (SELECT * FROM restaurant_docs_current
        QUALIFY row_number() OVER (PARTITION BY json_extract_string(object_value, '$._id')
                                   ORDER BY update_ts DESC, object_value DESC) = 1)
  WHERE json_extract_string(object_value, '$.name') IS NOT NULL),
m_timestamps AS (
  SELECT DISTINCT order_ts AS ts FROM cur_orders WHERE status = 'CLOSED' AND order_ts IS NOT NULL),
m_orders AS (
  SELECT order_key, status AS order_status, restaurant_id, user_id, order_ts FROM cur_orders
  WHERE restaurant_id IN (SELECT restaurant_id FROM m_restaurants)
    AND user_id IN (SELECT user_id FROM m_users)
    AND order_ts IN (SELECT ts FROM m_timestamps)),
restaurant_versions AS (
  SELECT object_id, update_ts, object_value FROM restaurant_docs_valid),
menu_elements AS (
  SELECT json_extract_string(v.object_value, '$._id') AS restaurant_id, v.update_ts, v.object_value, e.key::INT AS pos,
         json_extract_string(e.value, '$._id') AS product_id,
         json_extract_string(e.value, '$.name') AS product_name,
         CAST(TRY_CAST(json_extract_string(e.value, '$.price') AS DECIMAL(38,18)) AS DECIMAL(14,2)) AS product_price
  FROM restaurant_versions v, json_each(json_extract(v.object_value, '$.menu')) e
  WHERE json_extract_string(v.object_value, '$._id') IN (SELECT restaurant_id FROM m_restaurants)),
m_products AS (
  SELECT product_id, update_ts AS active_from, product_name, product_price, restaurant_id,
         coalesce(lead(update_ts) OVER (PARTITION BY product_id ORDER BY update_ts),
                  TIMESTAMP '2099-12-31 00:00:00') AS active_to
  FROM (SELECT * FROM menu_elements
        WHERE product_id IS NOT NULL AND product_price IS NOT NULL AND product_price >= 0
        QUALIFY row_number() OVER (PARTITION BY product_id, update_ts ORDER BY object_value DESC, pos DESC) = 1)),
all_lines AS (
  SELECT o.order_key, o.order_ts, e.key::INT + 1 AS line_no,
         json_extract_string(e.value, '$.id') AS product_id,
         json_extract_string(e.value, '$.name') AS product_name,
         CAST(TRY_CAST(json_extract_string(e.value, '$.price') AS DECIMAL(38,18)) AS DECIMAL(14,2)) AS price,
         CAST(TRY_CAST(json_extract_string(e.value, '$.quantity') AS DECIMAL(38,18)) AS DECIMAL(19,5)) AS quantity
  FROM cur_orders o, json_each(o.items) e),
m_bonus_lines AS (
  SELECT b.id AS event_id, e.key::INT + 1 AS line_no,
         json_extract_string(b.event_value, '$.order_id') AS order_id,
         TRY_CAST(json_extract_string(b.event_value, '$.user_id') AS BIGINT) AS user_id,
         json_extract_string(e.value, '$.product_id') AS product_id,
         CAST(TRY_CAST(json_extract_string(e.value, '$.bonus_payment') AS DECIMAL(38,18)) AS DECIMAL(19,5))
           AS bonus_payment,
         CAST(TRY_CAST(json_extract_string(e.value, '$.bonus_grant') AS DECIMAL(38,18)) AS DECIMAL(19,5))
           AS bonus_grant
  FROM bonus_outbox b, json_each(json_extract(b.event_value, '$.product_payments')) e
  WHERE json_valid(b.event_value) AND json_type(b.event_value) = 'OBJECT'
    AND json_type(json_extract(b.event_value, '$.product_payments')) = 'ARRAY'),
m_fact AS (
  SELECT l.order_key, l.product_id, CAST(l.quantity AS INTEGER) AS count, l.price,
         CAST(l.price * CAST(l.quantity AS INTEGER) AS DECIMAL(14,2)) AS total_sum,
         coalesce(CAST(b.bonus_payment AS DECIMAL(14,2)), 0::DECIMAL(14,2)) AS bonus_payment,
         coalesce(CAST(b.bonus_grant AS DECIMAL(14,2)), 0::DECIMAL(14,2)) AS bonus_grant
  FROM all_lines l
  JOIN m_bonus_lines b ON b.order_id = l.order_key AND b.product_id = l.product_id
  WHERE l.order_key IN (SELECT order_key FROM m_orders)
    AND l.product_id IN (SELECT product_id FROM m_products)
    AND l.quantity IS NOT NULL AND l.quantity = floor(l.quantity)),
m_totals AS (
  SELECT order_key, sum(count)::BIGINT AS units, sum(total_sum) AS total_sum FROM m_fact GROUP BY order_key),
courier_current AS (
  SELECT _id AS courier_id, name, fetched_at FROM courier_feed
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY fetched_at DESC, name DESC NULLS LAST) = 1),
m_couriers AS (
  SELECT courier_id, name AS courier_name FROM courier_current
  WHERE name IS NOT NULL AND length(name) <= 100),
delivery_current AS (
  SELECT * FROM delivery_feed
  QUALIFY row_number() OVER (PARTITION BY delivery_id
                             ORDER BY fetched_at DESC, delivery_ts DESC NULLS LAST, rate DESC NULLS LAST,
                                      order_id DESC NULLS LAST, order_ts DESC NULLS LAST,
                                      courier_id DESC NULLS LAST, address DESC NULLS LAST, "sum" DESC NULLS LAST,
                                      tip_sum DESC NULLS LAST) = 1),
m_deliveries AS (
  SELECT order_id, order_ts, delivery_id, courier_id, delivery_ts, rate, "sum", tip_sum FROM delivery_current
  WHERE delivery_ts IS NOT NULL AND courier_id IN (SELECT courier_id FROM m_couriers)
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY fetched_at DESC, delivery_id DESC) = 1),
ledger_lines AS (
  SELECT d.order_id, d.courier_id, c.courier_name, year(o.order_ts)::INT AS settlement_year,
         month(o.order_ts)::INT AS settlement_month, d.rate, d.tip_sum, t.units, t.total_sum AS order_total,
         CASE WHEN d.rate < 4 THEN 0.05 WHEN d.rate < 4.5 THEN 0.07 WHEN d.rate < 4.9 THEN 0.08 ELSE 0.10 END
           AS share,
         CASE WHEN d.rate < 4 THEN 100 WHEN d.rate < 4.5 THEN 150 WHEN d.rate < 4.9 THEN 175 ELSE 200 END AS floor
  FROM m_deliveries d
  JOIN m_couriers c ON c.courier_id = d.courier_id
  JOIN m_orders o ON o.order_key = d.order_id
  JOIN m_totals t ON t.order_key = d.order_id)
"""


def _with_model(final_select: str) -> str:
    return MODEL_CHAIN + final_select


STAGE_ORDER_DOCS_SQL = _with_model("SELECT object_id, object_value, update_ts FROM order_docs_current")

STAGE_USER_DOCS_SQL = _with_model("SELECT object_id, object_value, update_ts FROM user_docs_current")

STAGE_RESTAURANT_DOCS_SQL = _with_model("SELECT object_id, object_value, update_ts FROM restaurant_docs_current")

STAGE_COURIERS_SQL = _with_model("SELECT courier_id, name FROM courier_current")

STAGE_DELIVERIES_SQL = _with_model("""
SELECT delivery_id, order_id, order_ts, courier_id, address, delivery_ts, rate, "sum", tip_sum
FROM delivery_current""")

DDS_USERS_SQL = _with_model("SELECT user_id, user_name, user_login FROM m_users")

DDS_TIMESTAMPS_SQL = _with_model("""
SELECT ts, year(ts)::SMALLINT AS year, month(ts)::SMALLINT AS month, day(ts)::SMALLINT AS day,
       strftime(ts, '%H:%M:%S') AS time, ts::DATE AS date
FROM m_timestamps""")

DDS_RESTAURANTS_SQL = _with_model("SELECT restaurant_id, restaurant_name, active_from, active_to FROM m_restaurants")

DDS_PRODUCTS_SQL = _with_model("""
SELECT product_id, active_from, product_name, product_price, restaurant_id, active_to FROM m_products""")

PRODUCT_PRICE_HISTORY_SQL = _with_model("""
, priced AS (
  SELECT *, lag(product_price) OVER (PARTITION BY product_id ORDER BY active_from) AS before FROM m_products)
SELECT product_id, active_from AS valid_from,
       coalesce(lead(active_from) OVER (PARTITION BY product_id ORDER BY active_from),
                TIMESTAMP '2099-12-31 00:00:00') AS valid_to,
       restaurant_id, product_name, before AS previous_price, product_price AS price
FROM priced WHERE before IS DISTINCT FROM product_price""")

DDS_ORDERS_SQL = _with_model("SELECT order_key, order_status, restaurant_id, user_id, order_ts FROM m_orders")

DDS_PRODUCT_SALES_SQL = _with_model("""
SELECT order_key, product_id, count, price, total_sum, bonus_payment, bonus_grant FROM m_fact""")

DDS_COURIERS_SQL = _with_model("SELECT courier_id, courier_name FROM m_couriers")

DDS_DELIVERIES_SQL = _with_model("""
SELECT order_id, order_ts, delivery_id, courier_id, delivery_ts, rate, "sum", tip_sum FROM m_deliveries""")

ORDER_TOTALS_SQL = _with_model("""
SELECT order_key, units, CAST(total_sum AS DECIMAL(20,2)) AS total_sum,
       CAST(total_sum * 0.25 AS DECIMAL(22,4)) AS order_processing_fee
FROM m_totals""")

ORDER_LINES_SQL = _with_model("""
SELECT order_key, line_no, product_id, product_name, price, quantity FROM all_lines""")

BONUS_PAYMENT_LINES_SQL = _with_model("""
SELECT event_id, line_no, order_id, user_id, product_id, bonus_payment, bonus_grant FROM m_bonus_lines""")

SETTLEMENT_REPORT_SQL = _with_model("""
SELECT o.restaurant_id, o.order_ts::DATE AS settlement_date, r.restaurant_name,
       count(DISTINCT f.order_key)::INT AS orders_count,
       CAST(sum(f.total_sum) AS DECIMAL(14,2)) AS orders_total_sum,
       CAST(sum(f.bonus_payment) AS DECIMAL(14,2)) AS orders_bonus_payment_sum,
       CAST(sum(f.bonus_grant) AS DECIMAL(14,2)) AS orders_bonus_granted_sum,
       CAST(sum(f.total_sum) * 0.25 AS DECIMAL(14,2)) AS order_processing_fee,
       CAST(sum(f.total_sum) - sum(f.total_sum) * 0.25 - sum(f.bonus_payment) AS DECIMAL(14,2))
         AS restaurant_reward_sum
FROM m_fact f
JOIN m_orders o ON o.order_key = f.order_key AND o.order_status = 'CLOSED'
JOIN m_restaurants r ON r.restaurant_id = o.restaurant_id
WHERE length(r.restaurant_name) <= 50
GROUP BY o.restaurant_id, r.restaurant_name, o.order_ts::DATE""")

SETTLEMENT_RECONCILIATION_SQL = _with_model("""
, report AS (
  SELECT o.restaurant_id, o.order_ts::DATE AS settlement_date,
         CAST(sum(f.total_sum) AS DECIMAL(14,2)) AS total,
         CAST(sum(f.bonus_payment) AS DECIMAL(14,2)) AS paid,
         CAST(sum(f.total_sum) * 0.25 AS DECIMAL(14,2)) AS fee,
         CAST(sum(f.total_sum) - sum(f.total_sum) * 0.25 - sum(f.bonus_payment) AS DECIMAL(14,2)) AS reward
  FROM m_fact f
  JOIN m_orders o ON o.order_key = f.order_key AND o.order_status = 'CLOSED'
  JOIN m_restaurants r ON r.restaurant_id = o.restaurant_id
  WHERE length(r.restaurant_name) <= 50
  GROUP BY o.restaurant_id, r.restaurant_name, o.order_ts::DATE)
SELECT restaurant_id, settlement_date, total AS orders_total_sum, CAST(fee + reward + paid AS DECIMAL(16,2)) AS parts_sum,
       CAST(total - (fee + reward + paid) AS DECIMAL(16,2)) AS difference
FROM report WHERE total <> fee + reward + paid""")

COURIER_LEDGER_SQL = _with_model("""
SELECT courier_id, settlement_year, settlement_month, courier_name,
       sum(units)::INT AS orders_count,
       CAST(sum(order_total) AS DECIMAL(15,2)) AS orders_total_sum,
       CAST(floor((sum(rate) * 200 + count(*)) / (2 * count(*))) / 100 AS DECIMAL(3,2)) AS rate_avg,
       CAST(sum(order_total) * 0.25 AS DECIMAL(15,2)) AS order_processing_fee,
       CAST(sum(greatest(share * order_total, floor)) AS DECIMAL(15,2)) AS courier_order_sum,
       CAST(sum(tip_sum) AS DECIMAL(15,2)) AS courier_tips_sum,
       CAST(sum(greatest(share * order_total, floor)) + 0.95 * sum(tip_sum) AS DECIMAL(15,2))
         AS courier_reward_sum
FROM ledger_lines
GROUP BY courier_id, courier_name, settlement_year, settlement_month""")

RESTAURANT_MONTHLY_REVENUE_SQL = _with_model("""
SELECT o.restaurant_id, year(o.order_ts)::INT AS year, month(o.order_ts)::INT AS month,
       count(DISTINCT f.order_key)::BIGINT AS orders_count, sum(f.count)::BIGINT AS units,
       CAST(sum(f.total_sum) AS DECIMAL(20,2)) AS orders_total_sum,
       CAST(sum(f.bonus_payment) AS DECIMAL(20,2)) AS bonus_payment_sum,
       CAST(sum(f.bonus_grant) AS DECIMAL(20,2)) AS bonus_granted_sum,
       CAST(sum(f.total_sum) * 0.25 AS DECIMAL(20,2)) AS order_processing_fee,
       CAST(sum(f.total_sum) - sum(f.total_sum) * 0.25 - sum(f.bonus_payment) AS DECIMAL(20,2))
         AS restaurant_reward_sum
FROM m_fact f JOIN m_orders o ON o.order_key = f.order_key AND o.order_status = 'CLOSED'
GROUP BY 1, 2, 3""")

SETTLEMENT_ROLLUP_SQL = _with_model("""
SELECT CASE WHEN grouping(o.restaurant_id) = 0 THEN 2 WHEN grouping(year(o.order_ts)) = 0 THEN 1 ELSE 0 END::INT
         AS level,
       o.restaurant_id, year(o.order_ts)::INT AS year, month(o.order_ts)::INT AS month,
       count(DISTINCT f.order_key)::BIGINT AS orders_count,
       CAST(sum(f.total_sum) AS DECIMAL(20,2)) AS orders_total_sum,
       CAST(sum(f.bonus_payment) AS DECIMAL(20,2)) AS bonus_payment_sum,
       CAST(sum(f.total_sum) - sum(f.total_sum) * 0.25 - sum(f.bonus_payment) AS DECIMAL(20,2))
         AS restaurant_reward_sum
FROM m_fact f JOIN m_orders o ON o.order_key = f.order_key AND o.order_status = 'CLOSED'
GROUP BY GROUPING SETS ((o.restaurant_id, year(o.order_ts), month(o.order_ts)),
                        (year(o.order_ts), month(o.order_ts)), ())""")

TOP_PRODUCTS_PER_RESTAURANT_SQL = _with_model("""
SELECT restaurant_id, year, month, rank::INT AS rank, product_id, units, total_sum FROM (
  SELECT o.restaurant_id, year(o.order_ts)::INT AS year, month(o.order_ts)::INT AS month, f.product_id,
         sum(f.count)::BIGINT AS units, CAST(sum(f.total_sum) AS DECIMAL(20,2)) AS total_sum,
         row_number() OVER (PARTITION BY o.restaurant_id, year(o.order_ts), month(o.order_ts)
                            ORDER BY sum(f.total_sum) DESC, sum(f.count) DESC, f.product_id) AS rank
  FROM m_fact f JOIN m_orders o ON o.order_key = f.order_key AND o.order_status = 'CLOSED'
  GROUP BY o.restaurant_id, year(o.order_ts), month(o.order_ts), f.product_id)
WHERE rank <= 3""")

CANCELLATION_RATE_SQL = _with_model("""
SELECT restaurant_id, year(order_ts)::INT AS year, month(order_ts)::INT AS month,
       count(*) FILTER (WHERE status = 'CLOSED')::BIGINT AS closed,
       count(*) FILTER (WHERE status = 'CANCELLED')::BIGINT AS cancelled,
       (count(*) FILTER (WHERE status = 'CANCELLED'))::DOUBLE
         / count(*) FILTER (WHERE status IN ('CLOSED', 'CANCELLED')) AS cancel_rate
FROM cur_orders
GROUP BY 1, 2, 3
HAVING count(*) FILTER (WHERE status IN ('CLOSED', 'CANCELLED')) > 0""")

DELIVERY_TIME_PERCENTILES_SQL = _with_model("""
SELECT courier_id, year(order_ts)::INT AS year, month(order_ts)::INT AS month, count(*)::BIGINT AS deliveries,
       quantile_cont(epoch_us(delivery_ts - order_ts) / 1e6 / 60, 0.5)::DOUBLE AS p50_minutes,
       quantile_cont(epoch_us(delivery_ts - order_ts) / 1e6 / 60, 0.9)::DOUBLE AS p90_minutes
FROM m_deliveries GROUP BY 1, 2, 3""")

COURIER_RATING_DISTRIBUTION_SQL = _with_model("""
SELECT courier_id, year(order_ts)::INT AS year, month(order_ts)::INT AS month, rate, count(*)::BIGINT AS deliveries
FROM m_deliveries GROUP BY 1, 2, 3, 4""")

CUSTOMER_RETENTION_COHORTS_SQL = _with_model("""
, um AS (SELECT DISTINCT user_id, date_trunc('month', order_ts)::DATE AS m FROM m_orders
            WHERE order_status = 'CLOSED'),
     c AS (SELECT user_id, min(m) AS cohort_month FROM um GROUP BY user_id)
SELECT c.cohort_month,
       ((year(um.m) - year(c.cohort_month)) * 12 + month(um.m) - month(c.cohort_month))::INT AS month_offset,
       count(*)::BIGINT AS users
FROM um JOIN c USING (user_id) GROUP BY 1, 2""")

USER_BONUS_BALANCE_SQL = _with_model("""
SELECT l.user_id, u.order_user_id, count(DISTINCT l.event_id)::BIGINT AS events,
       CAST(sum(l.bonus_grant) AS DECIMAL(30,5)) AS granted,
       CAST(sum(coalesce(l.bonus_payment, 0)) AS DECIMAL(30,5)) AS spent,
       CAST(sum(l.bonus_grant) - sum(coalesce(l.bonus_payment, 0)) AS DECIMAL(30,5)) AS net
FROM m_bonus_lines l LEFT JOIN bonus_users u ON u.id = l.user_id
WHERE l.user_id IS NOT NULL
GROUP BY l.user_id, u.order_user_id""")

UNMATCHED_ORDER_LINES_SQL = _with_model("""
SELECT l.order_key, l.line_no, l.product_id, o.order_status
FROM all_lines l JOIN m_orders o ON o.order_key = l.order_key
WHERE NOT EXISTS (SELECT 1 FROM m_bonus_lines b WHERE b.order_id = l.order_key AND b.product_id = l.product_id)""")

ORDERS_WAITING_FOR_DIMENSIONS_SQL = _with_model("""
SELECT order_key, status AS final_status,
       restaurant_id IS NULL OR restaurant_id NOT IN (SELECT restaurant_id FROM m_restaurants) AS no_restaurant,
       user_id IS NULL OR user_id NOT IN (SELECT user_id FROM m_users WHERE user_id IS NOT NULL) AS no_user,
       order_ts IS NULL OR order_ts NOT IN (SELECT ts FROM m_timestamps) AS no_timestamp
FROM cur_orders WHERE order_key NOT IN (SELECT order_key FROM m_orders)""")

COURIER_LEDGER_DETAIL_SQL = _with_model("""
SELECT order_id, courier_id, settlement_year, settlement_month, rate, CAST(order_total AS DECIMAL(20,2)) AS order_total,
       CAST(share AS DECIMAL(3,2)) AS share, CAST(floor AS DECIMAL(5,0)) AS floor,
       CAST(greatest(share * order_total, floor) AS DECIMAL(24,4)) AS order_pay
FROM ledger_lines""")

KEYSET_EVENT_BATCH_SQL = "SELECT id, event_ts, event_type, event_value FROM bonus_outbox WHERE id > -1"

DOCUMENT_BATCH_SQL = """
SELECT DISTINCT object_id, object_value, update_ts FROM order_docs WHERE update_ts > TIMESTAMP '2022-01-01 00:00:00'"""

STAGE_BONUS_RANKS_SQL = "SELECT id, name, bonus_percent, min_payment_threshold FROM bonus_ranks"

STAGE_BONUS_USERS_SQL = "SELECT id, order_user_id FROM bonus_users"

STAGE_BONUS_EVENTS_SQL = "SELECT id, event_ts, event_type, event_value FROM bonus_outbox"

LATE_EVENTS_REPORT_SQL = """
SELECT id, event_type, event_ts, high_water,
       floor(epoch_us(high_water - event_ts) / 1e6)::BIGINT AS lag_seconds
FROM (SELECT id, event_type, event_ts,
             max(event_ts) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water
      FROM bonus_outbox)
WHERE event_ts <= high_water"""


CURRENT_MENUS_SQL = _with_model("""
SELECT restaurant_id, product_id, product_name, price, category FROM (
  SELECT r.object_id AS restaurant_id, json_extract_string(e.value, '$._id') AS product_id,
         json_extract_string(e.value, '$.name') AS product_name,
         CAST(TRY_CAST(json_extract_string(e.value, '$.price') AS DECIMAL(38,18)) AS DECIMAL(14,2)) AS price,
         json_extract_string(e.value, '$.category') AS category,
         row_number() OVER (PARTITION BY r.object_id, json_extract_string(e.value, '$._id')
                            ORDER BY e.key::INT DESC) AS pick
  FROM restaurant_docs_current r, json_each(json_extract(r.object_value, '$.menu')) e)
WHERE pick = 1""")

PAGED_COURIER_READ_SQL = _with_model("""
SELECT courier_id, ((row_number() OVER (ORDER BY courier_id) - 1) // 50)::INT AS page_no, name
FROM courier_current""")

DUPLICATE_FACT_LINES_SQL = _with_model("""
, f AS (SELECT order_key, product_id, count(*) AS fact_rows FROM m_fact GROUP BY 1, 2 HAVING count(*) > 1)
SELECT f.order_key, f.product_id, f.fact_rows::BIGINT AS fact_rows,
       (SELECT count(*) FROM all_lines l WHERE l.order_key = f.order_key AND l.product_id = f.product_id)::BIGINT
         AS order_lines,
       (SELECT count(*) FROM m_bonus_lines b WHERE b.order_id = f.order_key AND b.product_id = f.product_id)::BIGINT
         AS bonus_lines
FROM f""")

DELIVERIES_MISSING_FROM_LEDGER_SQL = _with_model("""
SELECT d.delivery_id, d.order_id, d.courier_id,
       CASE WHEN d.delivery_ts IS NULL THEN 'no_delivery_ts'
            WHEN NOT EXISTS (SELECT 1 FROM m_couriers c WHERE c.courier_id = d.courier_id) THEN 'unknown_courier'
            WHEN NOT EXISTS (SELECT 1 FROM m_deliveries w WHERE w.delivery_id = d.delivery_id) THEN 'superseded'
            WHEN NOT EXISTS (SELECT 1 FROM m_orders o WHERE o.order_key = d.order_id) THEN 'unknown_order'
            WHEN NOT EXISTS (SELECT 1 FROM m_totals t WHERE t.order_key = d.order_id) THEN 'no_sales' END AS reason
FROM delivery_current d
WHERE NOT EXISTS (SELECT 1 FROM ledger_lines l JOIN m_deliveries w ON w.order_id = l.order_id
                  WHERE w.delivery_id = d.delivery_id)""")

LATE_DELIVERIES_REPORT_SQL = """
WITH rows AS (SELECT DISTINCT delivery_id, fetched_at, delivery_ts FROM delivery_feed WHERE delivery_ts IS NOT NULL),
per_pull AS (SELECT fetched_at, max(delivery_ts) AS m FROM rows GROUP BY fetched_at),
marks AS (SELECT fetched_at, max(m) OVER (ORDER BY fetched_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 AS high_water FROM per_pull)
SELECT r.delivery_id, r.fetched_at, r.delivery_ts, k.high_water,
       floor(epoch_us(k.high_water - r.delivery_ts) / 1e6)::BIGINT AS lag_seconds
FROM rows r JOIN marks k USING (fetched_at)
WHERE r.delivery_ts <= k.high_water"""

RESTAURANT_DAILY_SALES_STREAM_SQL = _with_model("""
SELECT restaurant_id, order_ts::DATE AS order_date,
       count(*) FILTER (WHERE status = 'CLOSED')::BIGINT AS closed_orders,
       count(*) FILTER (WHERE status = 'CANCELLED')::BIGINT AS cancelled_orders,
       CAST(coalesce(sum(TRY_CAST(json_extract_string(o.object_value, '$.cost') AS DECIMAL(38,18)))
                     FILTER (WHERE status = 'CLOSED'), 0) AS DECIMAL(20,2)) AS closed_cost
FROM cur_orders c JOIN order_docs_current o USING (object_id)
WHERE order_ts IS NOT NULL
GROUP BY 1, 2
HAVING count(*) FILTER (WHERE status IN ('CLOSED', 'CANCELLED')) > 0""")

COURIER_HOURLY_DELIVERIES_STREAM_SQL = _with_model("""
SELECT courier_id, date_trunc('hour', delivery_ts) AS window_start, count(*)::BIGINT AS deliveries,
       sum(tip_sum)::BIGINT AS tips, sum(rate)::BIGINT AS rate_sum
FROM delivery_current WHERE delivery_ts IS NOT NULL GROUP BY 1, 2""")

SALES_JOURNAL_STREAM_SQL = r"""
WITH versions AS (
  SELECT json_extract_string(object_value, '$._id') AS order_key, update_ts AS posted_at, object_value,
         coalesce(json_extract_string(object_value, '$.final_status') = 'CLOSED', false) AS closed,
         json_extract_string(object_value, '$.restaurant.id') AS restaurant_id,
         TRY_CAST(substr(json_extract_string(object_value, '$.date'), 1, 19) AS TIMESTAMP)::DATE AS order_date,
         coalesce(TRY_CAST(json_extract_string(object_value, '$.cost') AS DECIMAL(38,18)), 0)::DECIMAL(20,2) AS amount
  FROM order_docs
  WHERE json_valid(object_value) AND json_type(object_value) = 'OBJECT'
    AND json_extract_string(object_value, '$._id') IS NOT NULL AND update_ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_key, update_ts ORDER BY object_value DESC) = 1),
sales AS (
  SELECT order_key, posted_at,
         CASE WHEN closed THEN {'restaurant_id': restaurant_id, 'order_date': order_date, 'amount': amount} END AS sale
  FROM versions),
steps AS (
  SELECT *, lag(sale) OVER (PARTITION BY order_key ORDER BY posted_at) AS previous FROM sales)
SELECT order_key, posted_at, 'reversal' AS entry, previous.restaurant_id AS restaurant_id,
       previous.order_date AS order_date, (-previous.amount)::DECIMAL(20,2) AS amount
FROM steps WHERE sale IS DISTINCT FROM previous AND previous IS NOT NULL
UNION ALL
SELECT order_key, posted_at, 'sale', sale.restaurant_id, sale.order_date, sale.amount
FROM steps WHERE sale IS DISTINCT FROM previous AND sale IS NOT NULL
"""

DOCUMENT_FIELD_PROFILE_SQL = r"""
WITH texts AS (
  SELECT DISTINCT 'restaurant_docs' AS source, object_id AS id, object_value AS text, update_ts AS seen FROM restaurant_docs
  UNION ALL SELECT DISTINCT 'user_docs', object_id, object_value, update_ts FROM user_docs
  UNION ALL SELECT DISTINCT 'order_docs', object_id, object_value, update_ts FROM order_docs
  UNION ALL SELECT DISTINCT 'bonus_outbox/' || event_type, id::VARCHAR, event_value, event_ts FROM bonus_outbox),
numbered AS (
  SELECT source, seen, text, row_number() OVER () AS row_no FROM texts
  WHERE json_valid(text) AND json_type(text) = 'OBJECT'),
found AS (
  SELECT DISTINCT source, row_no, seen, replace(regexp_replace(substr(tree.fullkey, 3), '\[[0-9]+\]', '[]', 'g'), '"', '') AS field,
         CASE tree.type WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
                        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type
  FROM numbered, json_tree(text) AS tree WHERE tree.fullkey <> '$')
SELECT source, field, json_type, count(*)::BIGINT AS documents, min(seen) AS first_seen, max(seen) AS last_seen
FROM found GROUP BY ALL"""

BONUS_FLOW_STREAM_SQL = _with_model("""
, per_event AS (
  SELECT b.id, b.event_ts::DATE AS event_date,
         sum(coalesce(l.bonus_payment, 0)) AS p, sum(coalesce(l.bonus_grant, 0)) AS g
  FROM bonus_outbox b LEFT JOIN m_bonus_lines l ON l.event_id = b.id
  WHERE json_valid(b.event_value) AND json_type(b.event_value) = 'OBJECT'
    AND json_type(json_extract(b.event_value, '$.product_payments')) = 'ARRAY'
  GROUP BY 1, 2)
SELECT event_date, count(*)::BIGINT AS events, CAST(coalesce(sum(p), 0) AS DECIMAL(30,5)) AS bonus_payment,
       CAST(coalesce(sum(g), 0) AS DECIMAL(30,5)) AS bonus_grant
FROM per_event GROUP BY 1""")

CURSOR_POSITIONS_SQL = _with_model("""
SELECT 'stage_bonus_ranks' AS workflow, coalesce(max(id), -1)::VARCHAR AS last_loaded FROM bonus_ranks
UNION ALL SELECT 'stage_bonus_users', coalesce(max(id), -1)::VARCHAR FROM bonus_users
UNION ALL SELECT 'stage_bonus_events', coalesce(max(id), -1)::VARCHAR FROM bonus_outbox
UNION ALL SELECT 'stage_restaurant_docs', strftime(coalesce(max(update_ts), TIMESTAMP '2022-01-01'),
                                                   '%Y-%m-%d %H:%M:%S.%f') FROM restaurant_docs_valid
UNION ALL SELECT 'stage_user_docs', strftime(coalesce(max(update_ts), TIMESTAMP '2022-01-01'),
                                             '%Y-%m-%d %H:%M:%S.%f') FROM user_docs_current
UNION ALL SELECT 'stage_order_docs', strftime(coalesce(max(update_ts), TIMESTAMP '2022-01-01'),
                                              '%Y-%m-%d %H:%M:%S.%f') FROM order_docs_valid
UNION ALL SELECT 'stage_couriers', strftime(coalesce(max(fetched_at), TIMESTAMP '2022-01-01'),
                                            '%Y-%m-%d %H:%M:%S.%f') FROM courier_feed
UNION ALL SELECT 'stage_deliveries', strftime(coalesce(max(fetched_at), TIMESTAMP '2022-01-01'),
                                              '%Y-%m-%d %H:%M:%S.%f') FROM delivery_feed""")

RESTART_AFTER_STOP_SQL = _with_model("""
SELECT 'stage_bonus_ranks' AS table_name, (SELECT count(DISTINCT id) FROM bonus_ranks)::BIGINT AS rows
UNION ALL SELECT 'stage_bonus_users', (SELECT count(DISTINCT id) FROM bonus_users)::BIGINT
UNION ALL SELECT 'stage_bonus_events', (SELECT count(DISTINCT id) FROM bonus_outbox)::BIGINT
UNION ALL SELECT 'stage_restaurant_docs', (SELECT count(*) FROM restaurant_docs_current)::BIGINT
UNION ALL SELECT 'stage_user_docs', (SELECT count(*) FROM user_docs_current)::BIGINT
UNION ALL SELECT 'stage_order_docs', (SELECT count(*) FROM order_docs_current)::BIGINT
UNION ALL SELECT 'stage_couriers', (SELECT count(*) FROM courier_current)::BIGINT
UNION ALL SELECT 'stage_deliveries', (SELECT count(*) FROM delivery_current)::BIGINT
UNION ALL SELECT 'dds_users', (SELECT count(*) FROM m_users)::BIGINT
UNION ALL SELECT 'dds_timestamps', (SELECT count(*) FROM m_timestamps)::BIGINT
UNION ALL SELECT 'dds_restaurants', (SELECT count(*) FROM m_restaurants)::BIGINT
UNION ALL SELECT 'dds_products', (SELECT count(*) FROM m_products)::BIGINT
UNION ALL SELECT 'dds_orders', (SELECT count(*) FROM m_orders)::BIGINT
UNION ALL SELECT 'dds_product_sales', (SELECT count(*) FROM m_fact)::BIGINT
UNION ALL SELECT 'dds_couriers', (SELECT count(*) FROM m_couriers)::BIGINT
UNION ALL SELECT 'dds_deliveries', (SELECT count(*) FROM m_deliveries)::BIGINT
UNION ALL SELECT 'settlement_report', (SELECT count(*) FROM (
    SELECT o.restaurant_id, r.restaurant_name, o.order_ts::DATE FROM m_fact f
    JOIN m_orders o ON o.order_key = f.order_key AND o.order_status = 'CLOSED'
    JOIN m_restaurants r ON r.restaurant_id = o.restaurant_id
    WHERE length(r.restaurant_name) <= 50 GROUP BY 1, 2, 3))::BIGINT
UNION ALL SELECT 'courier_ledger', (SELECT count(*) FROM (
    SELECT DISTINCT courier_id, settlement_year, settlement_month FROM ledger_lines))::BIGINT""")

CHECK_WIDTH_SQL = _with_model("""
SELECT 'restaurant_name' AS rule, coalesce(json_extract_string(object_value, '$._id'), object_id) AS record_key,
       length(json_extract_string(object_value, '$.name'))::INT AS length
FROM restaurant_docs_current WHERE length(json_extract_string(object_value, '$.name')) > 50
UNION ALL SELECT 'courier_id', courier_id, length(courier_id)::INT FROM courier_current WHERE length(courier_id) > 50
UNION ALL SELECT 'courier_name', courier_id, length(name)::INT FROM courier_current WHERE length(name) > 100""")

CHECK_UNIQUE_SQL = """
SELECT 'delivery_order' AS rule, order_id AS key_value, count(DISTINCT delivery_id)::BIGINT AS copies
FROM delivery_feed GROUP BY order_id HAVING count(DISTINCT delivery_id) > 1
UNION ALL
SELECT 'courier_pull', _id || '@' || strftime(fetched_at, '%Y-%m-%d %H:%M:%S.%f'),
       (count(DISTINCT name) + max(CASE WHEN name IS NULL THEN 1 ELSE 0 END))::BIGINT
FROM courier_feed GROUP BY _id, fetched_at
HAVING count(DISTINCT name) + max(CASE WHEN name IS NULL THEN 1 ELSE 0 END) > 1
UNION ALL
SELECT 'document_version', object_id || '@' || strftime(update_ts, '%Y-%m-%d %H:%M:%S.%f'),
       count(DISTINCT object_value)::BIGINT
FROM order_docs GROUP BY object_id, update_ts HAVING count(DISTINCT object_value) > 1"""

CHECK_FOREIGN_KEY_SQL = _with_model("""
SELECT DISTINCT 'order_restaurant' AS link, order_key AS child_key, restaurant_id AS missing_key FROM cur_orders
WHERE restaurant_id IS NULL OR restaurant_id NOT IN (SELECT object_id FROM restaurant_docs_current)
UNION SELECT DISTINCT 'order_user', order_key, user_id FROM cur_orders
WHERE user_id IS NULL OR user_id NOT IN (SELECT object_id FROM user_docs_current)
UNION SELECT DISTINCT 'delivery_courier', delivery_id, courier_id FROM delivery_current
WHERE courier_id IS NULL OR courier_id NOT IN (SELECT courier_id FROM courier_current)
UNION SELECT DISTINCT 'delivery_order', delivery_id, order_id FROM delivery_current
WHERE order_id IS NULL OR order_id NOT IN (SELECT object_id FROM order_docs_current)
UNION SELECT DISTINCT 'bonus_order', event_id::VARCHAR, order_id FROM m_bonus_lines
WHERE order_id IS NULL OR order_id NOT IN (SELECT object_id FROM order_docs_current)""")

ORDER_PRICE_AUDIT_SQL = _with_model("""
, lines AS (SELECT * FROM all_lines WHERE order_key IN (SELECT order_key FROM m_orders) AND product_id IS NOT NULL),
first_version AS (SELECT product_id, min(active_from) AS first_from FROM m_products GROUP BY product_id)
SELECT DISTINCT l.order_key, l.line_no, l.product_id, l.price AS order_price, p.product_price AS menu_price,
       p.active_from AS menu_from
FROM lines l
JOIN m_products p ON p.product_id = l.product_id
JOIN first_version f ON f.product_id = l.product_id
WHERE ((p.active_from <= l.order_ts AND l.order_ts < p.active_to)
       OR (l.order_ts < f.first_from AND p.active_from = f.first_from))
  AND l.price <> p.product_price""")

WINDOWED_DELIVERY_READ_SQL = """
WITH bound AS (SELECT max(fetched_at) AS as_of FROM delivery_feed),
pulled AS (
  SELECT d.* FROM delivery_feed d, bound WHERE d.fetched_at <= bound.as_of
  QUALIFY row_number() OVER (PARTITION BY delivery_id
                             ORDER BY fetched_at DESC, delivery_ts DESC NULLS LAST, rate DESC NULLS LAST,
                                      order_id DESC NULLS LAST, order_ts DESC NULLS LAST,
                                      courier_id DESC NULLS LAST, address DESC NULLS LAST, "sum" DESC NULLS LAST,
                                      tip_sum DESC NULLS LAST) = 1)
SELECT delivery_id, order_id, order_ts, courier_id, address, delivery_ts, rate, "sum", tip_sum
FROM pulled, bound
WHERE order_ts >= bound.as_of - INTERVAL 7 DAY AND order_ts < bound.as_of"""

QUARANTINE_REPORT_SQL = _with_model("""
, malformed AS (
  SELECT 'stage_restaurant_docs' AS load FROM (SELECT DISTINCT * FROM restaurant_docs
    WHERE NOT CASE WHEN json_valid(object_value) THEN json_type(object_value) = 'OBJECT' ELSE false END)
  UNION ALL SELECT 'stage_user_docs' FROM (SELECT DISTINCT * FROM user_docs
    WHERE NOT CASE WHEN json_valid(object_value) THEN json_type(object_value) = 'OBJECT' ELSE false END)
  UNION ALL SELECT 'stage_order_docs' FROM (SELECT DISTINCT * FROM order_docs
    WHERE NOT CASE WHEN json_valid(object_value) THEN json_type(object_value) = 'OBJECT' ELSE false END)),
settlement_groups AS (
  SELECT o.restaurant_id, r.restaurant_name, o.order_ts::DATE FROM m_fact f
  JOIN m_orders o ON o.order_key = f.order_key AND o.order_status = 'CLOSED'
  JOIN m_restaurants r ON r.restaurant_id = o.restaurant_id
  GROUP BY 1, 2, 3),
flagged AS (
  SELECT load, 'malformed_json' AS reason FROM malformed
  UNION ALL SELECT 'dds_restaurants', 'null_name' FROM restaurant_docs_current
    WHERE json_extract_string(object_value, '$.name') IS NULL
  UNION ALL SELECT 'dds_products', 'bad_menu_item' FROM menu_elements
    WHERE product_id IS NULL OR product_price IS NULL OR product_price < 0
  UNION ALL SELECT 'dds_product_sales', 'non_whole_quantity' FROM all_lines
    WHERE order_key IN (SELECT order_key FROM m_orders) AND (quantity IS NULL OR quantity <> floor(quantity))
  UNION ALL SELECT 'dds_couriers', 'null_or_long_name' FROM courier_current
    WHERE name IS NULL OR length(name) > 100
  UNION ALL SELECT 'dds_deliveries', 'unknown_courier' FROM delivery_current
    WHERE delivery_ts IS NOT NULL AND NOT EXISTS (SELECT 1 FROM m_couriers c WHERE c.courier_id = delivery_current.courier_id)
  UNION ALL SELECT 'settlement_report', 'long_restaurant_name' FROM settlement_groups
    WHERE length(restaurant_name) > 50)
SELECT load, reason, count(*)::BIGINT AS rows FROM flagged GROUP BY 1, 2""")

CHECK_NOT_NULL_SQL = _with_model("""
, versions AS (SELECT DISTINCT object_id, object_value, update_ts FROM restaurant_docs_valid),
items AS (
  SELECT coalesce(json_extract_string(v.object_value, '$._id'), v.object_id) || '/' || (e.key::INT + 1)::VARCHAR
           || '@' || strftime(v.update_ts, '%Y-%m-%d %H:%M:%S.%f') AS record_key,
         json_extract_string(e.value, '$._id') AS item_id, json_extract_string(e.value, '$.price') AS price
  FROM versions v, json_each(json_extract(v.object_value, '$.menu')) e)
SELECT 'restaurant_name' AS rule, coalesce(json_extract_string(object_value, '$._id'), object_id) AS record_key
FROM restaurant_docs_current WHERE json_extract_string(object_value, '$.name') IS NULL
UNION SELECT 'courier_name', courier_id FROM courier_current WHERE name IS NULL
UNION SELECT 'menu_item_id', record_key FROM items WHERE item_id IS NULL
UNION SELECT 'menu_item_price', record_key FROM items WHERE price IS NULL
UNION SELECT 'closed_order_date', order_key FROM cur_orders WHERE status = 'CLOSED' AND date_text IS NULL""")

CHECK_RANGE_SQL = _with_model("""
, fact_values AS (
  SELECT order_key || '/' || product_id AS record_key, unnest([CAST(count AS DECIMAL(20,2)),
         CAST(price AS DECIMAL(20,2)), CAST(total_sum AS DECIMAL(20,2)), CAST(bonus_payment AS DECIMAL(20,2)),
         CAST(bonus_grant AS DECIMAL(20,2))]) AS v FROM m_fact)
SELECT 'rank_percent' AS rule, id::VARCHAR AS record_key, bonus_percent::VARCHAR AS value FROM bonus_ranks
WHERE bonus_percent < 0
UNION SELECT 'rank_threshold', id::VARCHAR, min_payment_threshold::VARCHAR FROM bonus_ranks
WHERE min_payment_threshold < 0
UNION SELECT 'product_price', product_id || '@' || strftime(active_from, '%Y-%m-%d %H:%M:%S.%f'),
             product_price::VARCHAR FROM m_products WHERE product_price < 0
UNION SELECT 'fact_measure', record_key, v::VARCHAR FROM fact_values WHERE v < 0
UNION SELECT 'ts_year', strftime(ts, '%Y-%m-%d %H:%M:%S'), year(ts)::VARCHAR FROM m_timestamps
WHERE year(ts) NOT BETWEEN 2022 AND 2499""")

CHECK_ROW_TYPES_SQL = r"""
WITH docs AS (
  SELECT 'restaurant_docs' AS table_name, * FROM (SELECT DISTINCT * FROM restaurant_docs)
  UNION ALL SELECT 'user_docs', * FROM (SELECT DISTINCT * FROM user_docs)
  UNION ALL SELECT 'order_docs', * FROM (SELECT DISTINCT * FROM order_docs)),
checked AS (
  SELECT table_name, object_id || '@' || strftime(update_ts, '%Y-%m-%d %H:%M:%S.%f') AS row_key, object_value,
         CASE WHEN json_valid(object_value) THEN json_type(object_value) = 'OBJECT' ELSE false END AS ok
  FROM docs),
bad_numbers AS (
  SELECT c.table_name, c.row_key
  FROM (SELECT * FROM checked WHERE ok) c, json_each(json_extract(c.object_value, '$.menu')) e
  WHERE c.table_name = 'restaurant_docs'
    AND json_extract_string(e.value, '$.price') IS NOT NULL
    AND TRY_CAST(json_extract_string(e.value, '$.price') AS DECIMAL(38,18)) IS NULL
  UNION SELECT c.table_name, c.row_key
  FROM (SELECT * FROM checked WHERE ok) c, json_each(json_extract(c.object_value, '$.order_items')) e
  WHERE c.table_name = 'order_docs'
    AND ((json_extract_string(e.value, '$.price') IS NOT NULL
          AND TRY_CAST(json_extract_string(e.value, '$.price') AS DECIMAL(38,18)) IS NULL)
      OR (json_extract_string(e.value, '$.quantity') IS NOT NULL
          AND TRY_CAST(json_extract_string(e.value, '$.quantity') AS DECIMAL(38,18)) IS NULL))),
events AS (
  SELECT id::VARCHAR AS row_key, event_value,
         CASE WHEN json_valid(event_value) THEN json_type(event_value) = 'OBJECT' ELSE false END AS ok
  FROM bonus_outbox),
event_numbers AS (
  SELECT DISTINCT v.row_key
  FROM (SELECT * FROM events WHERE ok) v, json_each(json_extract(v.event_value, '$.product_payments')) e
  WHERE ((json_extract_string(e.value, '$.bonus_payment') IS NOT NULL
          AND TRY_CAST(json_extract_string(e.value, '$.bonus_payment') AS DECIMAL(38,18)) IS NULL)
      OR (json_extract_string(e.value, '$.bonus_grant') IS NOT NULL
          AND TRY_CAST(json_extract_string(e.value, '$.bonus_grant') AS DECIMAL(38,18)) IS NULL)))
SELECT table_name, row_key, 'malformed' AS error FROM checked WHERE NOT ok
UNION SELECT table_name, row_key, 'bad_number' FROM bad_numbers
UNION SELECT 'bonus_outbox', row_key, 'malformed' FROM events WHERE NOT ok
UNION SELECT 'bonus_outbox', row_key, 'bad_number' FROM event_numbers
UNION SELECT 'bonus_outbox', row_key, 'bad_user_id' FROM events
WHERE CASE WHEN ok THEN json_type(json_extract(event_value, '$.user_id')) NOT IN ('NULL', 'BIGINT', 'UBIGINT')
           ELSE false END"""

DELIVERY_CORRECTIONS_SQL = """
WITH states AS (
  SELECT delivery_id, fetched_at, order_id, courier_id, strftime(delivery_ts, '%Y-%m-%d %H:%M:%S.%f') AS delivery_ts,
         rate::VARCHAR AS rate, tip_sum::VARCHAR AS tip_sum
  FROM delivery_feed d
  QUALIFY row_number() OVER (PARTITION BY delivery_id, fetched_at ORDER BY d.delivery_ts DESC NULLS LAST, d.rate DESC,
                             d.tip_sum DESC, courier_id DESC, order_id DESC) = 1),
fields AS (
  SELECT delivery_id, fetched_at, 'order_id' AS field, order_id AS value FROM states
  UNION ALL SELECT delivery_id, fetched_at, 'courier_id', courier_id FROM states
  UNION ALL SELECT delivery_id, fetched_at, 'delivery_ts', delivery_ts FROM states
  UNION ALL SELECT delivery_id, fetched_at, 'rate', rate FROM states
  UNION ALL SELECT delivery_id, fetched_at, 'tip_sum', tip_sum FROM states)
SELECT delivery_id, fetched_at, field, previous_fetched_at, old_value, new_value
FROM (SELECT delivery_id, fetched_at, field, value AS new_value, lag(value) OVER pull AS old_value,
             lag(fetched_at) OVER pull AS previous_fetched_at
      FROM fields WINDOW pull AS (PARTITION BY delivery_id, field ORDER BY fetched_at))
WHERE previous_fetched_at IS NOT NULL AND old_value IS DISTINCT FROM new_value"""

ORDER_STATUS_TIMES_SQL = _with_model("""
, latest AS (
  SELECT * FROM order_docs_current
  QUALIFY row_number() OVER (PARTITION BY coalesce(json_extract_string(object_value, '$._id'), object_id)
                             ORDER BY update_ts DESC, object_value DESC) = 1),
entries AS (
  SELECT o.object_id, json_extract_string(o.object_value, '$.restaurant.id') AS restaurant_id, e.key::INT AS pos,
         json_extract_string(e.value, '$.status') AS status,
         TRY_CAST(substr(json_extract_string(e.value, '$.dttm'), 1, 19) AS TIMESTAMP) AS t
  FROM latest o, json_each(json_extract(o.object_value, '$.statuses')) e),
changes AS (
  SELECT * FROM entries WHERE status IS NOT NULL AND t IS NOT NULL
  QUALIFY lag(status) OVER (PARTITION BY object_id ORDER BY t, pos) IS DISTINCT FROM status),
stays AS (
  SELECT *, lead(t) OVER (PARTITION BY object_id ORDER BY t, pos) AS until FROM changes)
SELECT restaurant_id, status, year(t)::INT AS year, month(t)::INT AS month, count(*) AS stays,
       quantile_cont(date_diff('second', t, until) / 60.0::DOUBLE, 0.5) AS p50_minutes,
       quantile_cont(date_diff('second', t, until) / 60.0::DOUBLE, 0.9) AS p90_minutes,
       max(date_diff('second', t, until) / 60.0::DOUBLE) AS max_minutes
FROM stays WHERE until IS NOT NULL GROUP BY ALL""")

PRODUCTS_BOUGHT_TOGETHER_SQL = _with_model("""
, held AS (
  SELECT DISTINCT order_key, restaurant_id, json_extract_string(e.value, '$.id') AS product
  FROM cur_orders o, json_each(o.items) e
  WHERE status = 'CLOSED' AND restaurant_id IS NOT NULL AND json_extract_string(e.value, '$.id') IS NOT NULL),
single AS (SELECT restaurant_id, product, count(*) AS n FROM held GROUP BY ALL),
total AS (SELECT restaurant_id, count(DISTINCT order_key) AS n FROM held GROUP BY ALL),
pairs AS (
  SELECT a.restaurant_id, a.product AS product_a, b.product AS product_b, count(*) AS orders_both
  FROM held a JOIN held b ON a.order_key = b.order_key AND a.product < b.product GROUP BY ALL)
SELECT p.restaurant_id, product_a, product_b, orders_both, a.n AS orders_a, b.n AS orders_b, t.n AS restaurant_orders,
       orders_both::DOUBLE * t.n / (a.n::DOUBLE * b.n) AS lift
FROM pairs p JOIN single a ON a.restaurant_id = p.restaurant_id AND a.product = p.product_a
JOIN single b ON b.restaurant_id = p.restaurant_id AND b.product = p.product_b
JOIN total t ON t.restaurant_id = p.restaurant_id""")


SETTLEMENT_COVERAGE_SQL = _with_model("""
, closed AS (SELECT order_key, restaurant_id, order_ts FROM cur_orders WHERE status = 'CLOSED'),
lines AS (
  SELECT c.restaurant_id, c.order_ts, coalesce(l.price * l.quantity, 0) AS value,
         l.order_key IN (SELECT order_key FROM m_orders) AS modelled,
         CASE WHEN l.quantity = floor(l.quantity) AND l.product_id IN (SELECT product_id FROM m_products)
              THEN (SELECT count(*) FROM m_bonus_lines b WHERE b.order_id = l.order_key AND b.product_id = l.product_id)
              ELSE 0 END AS fact_rows
  FROM all_lines l JOIN closed c ON c.order_key = l.order_key),
parts AS (
  SELECT restaurant_id, order_ts, 1 AS orders, 0 AS sales, 0 AS waiting, 0 AS unmatched, 0 AS repeated, 0 AS settled
  FROM closed
  UNION ALL
  SELECT restaurant_id, order_ts, 0, value, CASE WHEN modelled THEN 0 ELSE value END,
         CASE WHEN modelled AND fact_rows = 0 THEN value ELSE 0 END,
         CASE WHEN modelled AND fact_rows > 1 THEN value * (fact_rows - 1) ELSE 0 END, 0 FROM lines
  UNION ALL
  SELECT c.restaurant_id, c.order_ts, 0, 0, 0, 0, 0, coalesce(f.total_sum, 0)
  FROM m_fact f JOIN closed c ON c.order_key = f.order_key)
SELECT restaurant_id, year(order_ts)::INT AS year, month(order_ts)::INT AS month, sum(orders)::BIGINT AS closed_orders,
       sum(sales)::DECIMAL(20,2) AS closed_sales, sum(waiting)::DECIMAL(20,2) AS waiting_sales,
       sum(unmatched)::DECIMAL(20,2) AS unmatched_sales, sum(repeated)::DECIMAL(20,2) AS repeated_sales,
       sum(settled)::DECIMAL(20,2) AS settled_sales
FROM parts GROUP BY ALL""")

ORDER_SYSTEM_RECONCILIATION_SQL = _with_model("""
, documents AS (
  SELECT coalesce(json_extract_string(object_value, '$._id'), object_id) AS order_id,
         json_extract_string(object_value, '$.final_status') AS final_status,
         TRY_CAST(json_extract_string(object_value, '$.cost') AS DECIMAL(38,18))::DECIMAL(20,2) AS order_cost
  FROM order_docs_current
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_ts DESC, object_value DESC) = 1),
events AS (
  SELECT id, json_extract_string(event_value, '$.order_id') AS order_id,
         json_extract(event_value, '$.product_payments') AS payments
  FROM bonus_outbox WHERE json_valid(event_value) AND json_type(event_value) = 'OBJECT'
    AND json_type(json_extract(event_value, '$.product_payments')) = 'ARRAY'
  QUALIFY row_number() OVER (PARTITION BY json_extract_string(event_value, '$.order_id') ORDER BY id DESC) = 1),
loyalty AS (
  SELECT v.order_id, coalesce(sum(TRY_CAST(json_extract_string(e.value, '$.product_cost') AS DECIMAL(38,18))::DECIMAL(20,2)),
                              0)::DECIMAL(20,2) AS loyalty_cost
  FROM events v LEFT JOIN LATERAL (SELECT value FROM json_each(v.payments)) e ON true GROUP BY v.order_id),
delivered AS (
  SELECT order_id, sum(amount)::BIGINT AS delivery_sum FROM (
    SELECT order_id, "sum" AS amount FROM delivery_feed
    QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY fetched_at DESC, delivery_ts DESC NULLS LAST, rate DESC,
                               tip_sum DESC, courier_id DESC, order_id DESC, "sum" DESC) = 1)
  GROUP BY order_id)
SELECT order_id, final_status, order_cost, loyalty_cost, delivery_sum
FROM documents FULL JOIN loyalty USING (order_id) FULL JOIN delivered USING (order_id)
WHERE order_id IS NOT NULL AND NOT CASE WHEN final_status = 'CLOSED'
  THEN coalesce(loyalty_cost = order_cost AND delivery_sum = floor(order_cost), false)
  ELSE loyalty_cost IS NULL AND delivery_sum IS NULL END""")

REFERENCE_SQL: dict[str, str] = {
    "stage_bonus_ranks": STAGE_BONUS_RANKS_SQL,
    "stage_bonus_users": STAGE_BONUS_USERS_SQL,
    "stage_bonus_events": STAGE_BONUS_EVENTS_SQL,
    "stage_order_docs": STAGE_ORDER_DOCS_SQL,
    "stage_user_docs": STAGE_USER_DOCS_SQL,
    "stage_restaurant_docs": STAGE_RESTAURANT_DOCS_SQL,
    "stage_couriers": STAGE_COURIERS_SQL,
    "stage_deliveries": STAGE_DELIVERIES_SQL,
    "dds_users": DDS_USERS_SQL,
    "dds_timestamps": DDS_TIMESTAMPS_SQL,
    "dds_restaurants": DDS_RESTAURANTS_SQL,
    "dds_products": DDS_PRODUCTS_SQL,
    "product_price_history": PRODUCT_PRICE_HISTORY_SQL,
    "dds_orders": DDS_ORDERS_SQL,
    "dds_product_sales": DDS_PRODUCT_SALES_SQL,
    "dds_couriers": DDS_COURIERS_SQL,
    "dds_deliveries": DDS_DELIVERIES_SQL,
    "order_totals": ORDER_TOTALS_SQL,
    "order_lines": ORDER_LINES_SQL,
    "bonus_payment_lines": BONUS_PAYMENT_LINES_SQL,
    "settlement_report": SETTLEMENT_REPORT_SQL,
    "settlement_coverage": SETTLEMENT_COVERAGE_SQL,
    "order_system_reconciliation": ORDER_SYSTEM_RECONCILIATION_SQL,
    "settlement_reconciliation": SETTLEMENT_RECONCILIATION_SQL,
    "courier_ledger": COURIER_LEDGER_SQL,
    "courier_ledger_detail": COURIER_LEDGER_DETAIL_SQL,
    "restaurant_monthly_revenue": RESTAURANT_MONTHLY_REVENUE_SQL,
    "settlement_rollup": SETTLEMENT_ROLLUP_SQL,
    "top_products_per_restaurant": TOP_PRODUCTS_PER_RESTAURANT_SQL,
    "cancellation_rate": CANCELLATION_RATE_SQL,
    "delivery_time_percentiles": DELIVERY_TIME_PERCENTILES_SQL,
    "courier_rating_distribution": COURIER_RATING_DISTRIBUTION_SQL,
    "customer_retention_cohorts": CUSTOMER_RETENTION_COHORTS_SQL,
    "user_bonus_balance": USER_BONUS_BALANCE_SQL,
    "unmatched_order_lines": UNMATCHED_ORDER_LINES_SQL,
    "orders_waiting_for_dimensions": ORDERS_WAITING_FOR_DIMENSIONS_SQL,
    "keyset_event_batch": KEYSET_EVENT_BATCH_SQL,
    "document_batch": DOCUMENT_BATCH_SQL,
    "late_events_report": LATE_EVENTS_REPORT_SQL,
    "current_menus": CURRENT_MENUS_SQL,
    "paged_courier_read": PAGED_COURIER_READ_SQL,
    "duplicate_fact_lines": DUPLICATE_FACT_LINES_SQL,
    "delivery_corrections": DELIVERY_CORRECTIONS_SQL,
    "order_status_times": ORDER_STATUS_TIMES_SQL,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
    "deliveries_missing_from_ledger": DELIVERIES_MISSING_FROM_LEDGER_SQL,
    "late_deliveries_report": LATE_DELIVERIES_REPORT_SQL,
    "check_width": CHECK_WIDTH_SQL,
    "check_unique": CHECK_UNIQUE_SQL,
    "check_foreign_key": CHECK_FOREIGN_KEY_SQL,
    "cursor_positions": CURSOR_POSITIONS_SQL,
    "restart_after_stop": RESTART_AFTER_STOP_SQL,
    "settlement_refresh_from_raw": SETTLEMENT_REPORT_SQL,
    "ledger_refresh_from_raw": COURIER_LEDGER_SQL,
    "incremental_ledger_refresh": COURIER_LEDGER_SQL,
    "micro_batch_refresh": SETTLEMENT_REPORT_SQL,
    "stream_order_docs_ingest": STAGE_ORDER_DOCS_SQL,
    "stream_bonus_events_ingest": STAGE_BONUS_EVENTS_SQL,
    "stream_delivery_ingest": STAGE_DELIVERIES_SQL,
    "restaurant_daily_sales_stream": RESTAURANT_DAILY_SALES_STREAM_SQL,
    "courier_hourly_deliveries_stream": COURIER_HOURLY_DELIVERIES_STREAM_SQL,
    "bonus_flow_stream": BONUS_FLOW_STREAM_SQL,
    "sales_journal_stream": SALES_JOURNAL_STREAM_SQL,
    "document_field_profile": DOCUMENT_FIELD_PROFILE_SQL,
    "order_price_audit": ORDER_PRICE_AUDIT_SQL,
    "windowed_delivery_read": WINDOWED_DELIVERY_READ_SQL,
    "quarantine_report": QUARANTINE_REPORT_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "check_range": CHECK_RANGE_SQL,
    "check_row_types": CHECK_ROW_TYPES_SQL,
}
