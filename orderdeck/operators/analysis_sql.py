"""Plain SQL statements of the planning analyses, used as cross-checks."""

from orderdeck.operators.change_sql import APPLY_STATUS_COMMANDS_SQL, VALIDATE_MENU_FEED_SQL

ACCOUNT_RETENTION_SQL = """
WITH o AS (
    SELECT id, user_id, date_trunc('month', created_at)::DATE AS month FROM dine_orders
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL AND status IS DISTINCT FROM 'cancelled'
),
cohort AS (SELECT user_id, min(month) AS cohort FROM o GROUP BY 1),
size AS (SELECT cohort, count(*) AS cohort_accounts FROM cohort GROUP BY 1),
value AS (SELECT order_id, sum(quantity * price_at_order) AS v FROM order_items GROUP BY 1)
SELECT cohort, datediff('month', cohort, month)::INT AS month_no, cohort_accounts, count(DISTINCT user_id) AS accounts,
       coalesce(sum(v), 0)::DECIMAL(38,2) AS sales
FROM o JOIN cohort USING (user_id) JOIN size USING (cohort) LEFT JOIN value ON order_id = id GROUP BY ALL
"""

TABLE_OCCUPANCY_SQL = """
WITH used AS (
    SELECT table_id, o.created_at AS b, max(paid_at) AS e FROM dine_orders o JOIN payments p ON p.order_id = o.id
    WHERE payment_status = 'completed' GROUP BY o.id, table_id, o.created_at HAVING max(paid_at) > o.created_at
),
hours AS (
    SELECT table_id, h AS hour, greatest(b, h) AS b, least(e, h + INTERVAL 1 HOUR) AS e
    FROM used, unnest(generate_series(date_trunc('hour', b), date_trunc('hour', e), INTERVAL 1 HOUR)) AS t(h) WHERE e > h
),
edges AS (SELECT hour, b AS t FROM hours UNION SELECT hour, e FROM hours),
parts AS (SELECT hour, t, lead(t) OVER (PARTITION BY hour ORDER BY t) AS until FROM edges),
busy AS (
    SELECT p.hour, t, until, count(DISTINCT table_id) AS n FROM parts p JOIN hours u ON u.hour = p.hour AND u.b <= t AND u.e > t
    WHERE until IS NOT NULL GROUP BY ALL
)
SELECT hour, max(n) AS peak_tables, sum(n * (epoch_us(until) - epoch_us(t))) / 6e7 AS table_minutes FROM busy GROUP BY 1
"""

CART_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT * FROM cart_events),
marked AS (
    SELECT *, sum((action = 'scan')::INT) OVER w AS scans,
           coalesce(sum((action IN ('checkout', 'logout'))::INT) OVER (PARTITION BY session_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ends
    FROM e WINDOW w AS (PARTITION BY session_id ORDER BY seq)
),
visit AS (
    SELECT arg_min(ts, seq) AS begun, arg_min(channel, seq) AS channel,
           arg_min(ts, seq) FILTER (action = 'add') AS add_ts, arg_min(ts, seq) FILTER (action = 'checkout') AS out_ts
    FROM marked GROUP BY session_id, scans, ends HAVING bool_or(action IN ('scan', 'add'))
)
SELECT begun::DATE AS day, channel, count(*) AS visits, count(add_ts) AS added, count(out_ts) FILTER (add_ts IS NOT NULL) AS checked_out,
       avg(epoch_us(add_ts) - epoch_us(begun)) FILTER (add_ts >= begun) / 6e7 AS minutes_to_add,
       avg(epoch_us(out_ts) - epoch_us(add_ts)) FILTER (out_ts >= add_ts) / 6e7 AS minutes_to_checkout
FROM visit GROUP BY 1, 2
"""

SERVICE_TIMES_SQL = f"""
WITH done AS (
    SELECT a.order_id, a.target, any_value(c.ts) AS ts FROM ({APPLY_STATUS_COMMANDS_SQL}) a JOIN status_commands c USING (seq)
    WHERE outcome = 'applied' GROUP BY ALL
),
waits AS (
    SELECT d.target AS step, CASE d.target WHEN 'preparing' THEN o.created_at ELSE e.ts END AS begun, d.ts
    FROM done d JOIN dine_orders o ON o.id = d.order_id
    LEFT JOIN done e ON e.order_id = d.order_id AND e.target = CASE d.target WHEN 'ready' THEN 'preparing' WHEN 'served' THEN 'ready' END
    WHERE d.target IN ('preparing', 'ready', 'served')
)
SELECT step, hour(begun)::INT AS hour, count(*) AS orders, avg(epoch_us(ts) - epoch_us(begun)) / 6e7 AS avg_minutes,
       quantile_disc(epoch_us(ts) - epoch_us(begun), 0.9) / 6e7 AS p90_minutes
FROM waits WHERE ts >= begun GROUP BY ALL
"""

AUDIT_LINE_PRICES_SQL = f"""
WITH change AS (
    SELECT DISTINCT v.id, v.seq, v.price, f.ts FROM ({VALIDATE_MENU_FEED_SQL}) v JOIN menu_feed f USING (seq)
    WHERE reason IS NULL AND v.id IN (SELECT id FROM menu_items) AND v.category_id IN (SELECT id FROM menu_categories)
),
priced AS (
    SELECT l.id, coalesce(max_by(c.price, c.seq), any_value(i.price)) AS menu_price
    FROM order_items l JOIN menu_items i ON i.id = l.item_id LEFT JOIN change c ON c.id = l.item_id AND c.ts <= l.created_at
    WHERE l.created_at IS NOT NULL GROUP BY l.id
)
SELECT l.id AS line_id, order_id, item_id, quantity, price_at_order, menu_price,
       (quantity * (price_at_order - menu_price))::DECIMAL(38,2) AS difference
FROM order_items l JOIN priced USING (id) WHERE price_at_order <> menu_price
"""
