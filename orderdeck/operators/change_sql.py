"""Plain SQL statements of what some change and lookup jobs return, for cross-checking.

Written for DuckDB over views named after the tables and logs.  ``_strip``
removes leading and trailing Unicode white space and ``_fold`` gives the
case- and accent-insensitive comparison key.  Status commands, line edits and
cart events are stated as recursive replays, one change at a time per key;
the uniqueness rules of the feeds as "the first holder of a key" windows.
"""

_WS = r"[\s\pZ\x{0b}\x{85}\x{1c}-\x{1f}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _fold(x: str) -> str:
    return f"lower(strip_accents({_strip(x)}))"


OVERWRITE_ORDER_STATUS_SQL = """
WITH c AS (SELECT DISTINCT seq, order_id, target FROM status_commands)
SELECT c.order_id, arg_max(c.target, c.seq) AS status, CAST(COUNT(*) AS BIGINT) AS commands
FROM c WHERE c.order_id IN (SELECT id FROM dine_orders)
GROUP BY c.order_id
"""

APPLY_STATUS_COMMANDS_LISTED_SQL = """
WITH c AS (SELECT DISTINCT seq, order_id, target FROM status_commands),
j AS (SELECT c.seq, c.order_id, c.target, o.status AS start, o.id IS NOT NULL AS known,
             c.target IN ('pending', 'preparing', 'ready', 'served') AS ok
      FROM c LEFT JOIN dine_orders o ON o.id = c.order_id)
SELECT seq, order_id, target,
       CASE WHEN NOT known THEN 'not_found' WHEN ok THEN 'applied' ELSE 'refused' END AS outcome,
       CASE WHEN known THEN COALESCE(
         last_value(CASE WHEN ok THEN target END IGNORE NULLS)
           OVER (PARTITION BY order_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         start) END AS status_after
FROM j
"""

CLEAR_TABLES_SQL = """
WITH l AS (SELECT table_id, MAX(id) AS id FROM dine_orders GROUP BY table_id)
SELECT d.id AS table_id, l.id AS order_id,
       CASE WHEN l.id IS NULL OR o.status = 'cleared' THEN 'already_clear'
            WHEN o.status IN ('pending', 'preparing', 'ready') THEN 'still_active'
            WHEN o.status IN ('served', 'cancelled') THEN 'cleared'
            ELSE 'unknown_status' END AS outcome
FROM dining_tables d LEFT JOIN l ON l.table_id = d.id LEFT JOIN dine_orders o ON o.id = l.id
"""

PRICE_NEW_LINES_SQL = """
WITH a AS (SELECT DISTINCT seq, order_id, item_id, quantity, price_at_order FROM line_ops WHERE op = 'add')
SELECT a.seq, a.order_id, a.item_id, CAST(COALESCE(a.quantity, 1) AS INTEGER) AS quantity,
       COALESCE(a.price_at_order, m.price) AS price_at_order,
       CASE WHEN COALESCE(a.price_at_order, m.price) IS NULL THEN 'no_price' END AS reason
FROM a LEFT JOIN menu_items m ON m.id = a.item_id
"""

FIND_KEY_CONFLICTS_SQL = f"""
WITH f AS (SELECT DISTINCT seq, id, email FROM user_feed),
c AS (SELECT seq, id AS candidate_id, {_strip('email')} AS email FROM f WHERE {_strip('email')} <> '')
SELECT c.seq, c.candidate_id, c.email, u.id AS conflict_id
FROM c JOIN users u ON {_fold('u.email')} = {_fold('c.email')}
WHERE c.candidate_id IS NULL OR u.id <> c.candidate_id
"""

LOOKUP_USERS_BY_EMAIL_SQL = f"""
WITH k AS (SELECT DISTINCT {_strip('email')} AS requested_email FROM user_feed WHERE {_strip('email')} <> ''),
m AS (SELECT k.requested_email, u.id, u.name, u.email,
             ROW_NUMBER() OVER (PARTITION BY k.requested_email ORDER BY u.id) AS r
      FROM k JOIN users u ON {_fold('u.email')} = {_fold('k.requested_email')})
SELECT requested_email, id, name, email FROM m WHERE r = 1
"""

ADD_MISSING_COLUMN_SQL = """
SELECT id, name, price, half_plate_price, category_id, description, image, available, created_at FROM menu_items
"""

LOAD_SNAPSHOT_SQL = """
SELECT 'users' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows FROM users
UNION ALL SELECT 'menu_categories', COUNT(*) FROM menu_categories
UNION ALL SELECT 'menu_items', COUNT(*) FROM menu_items
UNION ALL SELECT 'dining_tables', COUNT(*) FROM dining_tables
UNION ALL SELECT 'dine_orders', COUNT(*) FROM dine_orders
UNION ALL SELECT 'order_items', COUNT(*) FROM order_items
UNION ALL SELECT 'payments', COUNT(*) FROM payments
"""

DELETE_CANCELLED_ORDERS_SQL = """
SELECT 'dine_orders' AS table_name, id, 'deleted' AS effect FROM dine_orders WHERE status = 'cancelled'
UNION ALL SELECT 'order_items', i.id, 'deleted' FROM order_items i JOIN dine_orders o ON o.id = i.order_id
  WHERE o.status = 'cancelled'
UNION ALL SELECT 'payments', p.id, 'deleted' FROM payments p JOIN dine_orders o ON o.id = p.order_id
  WHERE o.status = 'cancelled'
"""


def _dup_ids(t: str) -> str:
    return f"SELECT '{t}', 'duplicate_id', id FROM {t} GROUP BY id HAVING COUNT(*) > 1"


def _dup_key(t: str, k: str) -> str:
    return (
        f"SELECT '{t}', 'duplicate_key', x.id FROM {t} x JOIN (SELECT {_fold(k)} AS fk, MIN(id) AS mid FROM {t} "
        f"WHERE {k} IS NOT NULL GROUP BY 1) g ON {_fold('x.' + k)} = g.fk WHERE x.id > g.mid"
    )


def _orphan(t: str, c: str, p: str) -> str:
    return f"SELECT '{t}', 'orphan', id FROM {t} x WHERE {c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.id = x.{c})"


AUDIT_CONSTRAINTS_SQL = "\nUNION\n".join([
    "SELECT 'users' AS table_name, 'duplicate_id' AS rule, id FROM users GROUP BY id HAVING COUNT(*) > 1",
    *[_dup_ids(t) for t in ("menu_categories", "menu_items", "dining_tables", "dine_orders", "order_items", "payments")],
    _dup_key("users", "email"), _dup_key("menu_categories", "name"), _dup_key("dining_tables", "name"),
    "SELECT 'users', 'not_null', id FROM users WHERE name IS NULL OR email IS NULL OR role IS NULL",
    "SELECT 'menu_categories', 'not_null', id FROM menu_categories WHERE name IS NULL",
    "SELECT 'menu_items', 'not_null', id FROM menu_items WHERE name IS NULL OR price IS NULL OR category_id IS NULL",
    "SELECT 'dining_tables', 'not_null', id FROM dining_tables WHERE name IS NULL OR status IS NULL",
    "SELECT 'dine_orders', 'not_null', id FROM dine_orders WHERE table_id IS NULL OR status IS NULL",
    "SELECT 'order_items', 'not_null', id FROM order_items WHERE order_id IS NULL OR item_id IS NULL "
    "OR quantity IS NULL OR price_at_order IS NULL",
    "SELECT 'payments', 'not_null', id FROM payments WHERE order_id IS NULL OR amount IS NULL",
    "SELECT 'users', 'too_long', id FROM users WHERE length(name) > 100 OR length(email) > 100 OR length(role) > 20",
    "SELECT 'menu_categories', 'too_long', id FROM menu_categories WHERE length(name) > 100",
    "SELECT 'menu_items', 'too_long', id FROM menu_items WHERE length(name) > 150 OR length(image) > 255",
    "SELECT 'dining_tables', 'too_long', id FROM dining_tables WHERE length(name) > 50 OR length(status) > 30",
    "SELECT 'dine_orders', 'too_long', id FROM dine_orders WHERE length(status) > 30",
    "SELECT 'payments', 'too_long', id FROM payments WHERE length(payment_method) > 30 OR length(payment_status) > 30",
    _orphan("menu_items", "category_id", "menu_categories"), _orphan("dine_orders", "user_id", "users"),
    _orphan("dine_orders", "table_id", "dining_tables"), _orphan("order_items", "order_id", "dine_orders"),
    _orphan("order_items", "item_id", "menu_items"), _orphan("payments", "order_id", "dine_orders"),
])

_GUARD = """(
  (k.target = 'preparing' AND r.status = 'pending') OR (k.target = 'ready' AND r.status = 'preparing')
  OR (k.target = 'served' AND r.status = 'ready')
  OR (k.target = 'cancelled' AND r.status NOT IN ('served', 'cleared', 'cancelled')))"""

# Replays every known order's commands one at a time (a recursive walk over
# each order's commands in seq order), the literal statement of the guarded rules.
_GUARDED_REPLAY = f"""
c AS (SELECT DISTINCT seq, order_id, target FROM status_commands),
k AS (SELECT c.*, ROW_NUMBER() OVER (PARTITION BY c.order_id ORDER BY c.seq) AS rn
      FROM c JOIN dine_orders o ON o.id = c.order_id),
r(order_id, rn, seq, target, outcome, status) AS (
  SELECT o.id, 0, CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), o.status
  FROM dine_orders o WHERE o.id IN (SELECT order_id FROM k)
  UNION ALL
  SELECT k.order_id, k.rn, k.seq, k.target,
         CASE WHEN {_GUARD} THEN 'applied' ELSE 'refused' END,
         CASE WHEN {_GUARD} THEN k.target ELSE r.status END
  FROM r JOIN k ON k.order_id = r.order_id AND k.rn = r.rn + 1)
"""

APPLY_STATUS_COMMANDS_SQL = f"""
WITH RECURSIVE {_GUARDED_REPLAY}
SELECT seq, order_id, target, outcome, status AS status_after FROM r WHERE rn > 0
UNION ALL
SELECT seq, order_id, target, 'not_found', NULL FROM c WHERE order_id NOT IN (SELECT id FROM dine_orders)
"""

STREAM_ORDER_STATUS_SQL = f"""
WITH RECURSIVE {_GUARDED_REPLAY}
SELECT order_id, status, seq AS last_seq FROM r
WHERE rn > 0 AND rn = (SELECT MAX(k2.rn) FROM k k2 WHERE k2.order_id = r.order_id)
"""

STREAM_DAILY_SUMMARY_SQL = f"""
WITH RECURSIVE {_GUARDED_REPLAY},
f AS (SELECT order_id, status FROM r
      WHERE rn = (SELECT COALESCE(MAX(k2.rn), 0) FROM k k2 WHERE k2.order_id = r.order_id)),
s AS (SELECT o.id, CAST(o.created_at AS DATE) AS day, COALESCE(f.status, o.status) AS status
      FROM dine_orders o LEFT JOIN f ON f.order_id = o.id),
t AS (SELECT order_id, SUM(quantity * price_at_order) AS total, SUM(quantity) AS units FROM order_items GROUP BY order_id)
SELECT s.day, CAST(COALESCE(SUM(t.total), 0) AS DECIMAL(38,2)) AS total_sales, CAST(COUNT(*) AS BIGINT) AS total_orders,
       CAST(COALESCE(SUM(t.units), 0) AS BIGINT) AS total_items
FROM s LEFT JOIN t ON t.order_id = s.id
WHERE s.day IS NOT NULL AND s.status IS DISTINCT FROM 'cancelled'
GROUP BY s.day
"""

ADJUST_LINE_QUANTITIES_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT seq, line_id, op, quantity FROM line_ops WHERE op IN ('set', 'increase', 'decrease')),
k AS (SELECT e.*, ROW_NUMBER() OVER (PARTITION BY e.line_id ORDER BY e.seq) AS rn
      FROM e JOIN order_items i ON i.id = e.line_id),
r(line_id, rn, seq, op, outcome, q) AS (
  SELECT i.id, 0, CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(i.quantity AS BIGINT)
  FROM order_items i WHERE i.id IN (SELECT line_id FROM k)
  UNION ALL
  SELECT k.line_id, k.rn, k.seq, k.op,
         CASE WHEN k.quantity IS NULL OR k.quantity < 1 THEN 'invalid'
              WHEN k.op IN ('set', 'increase') OR r.q > k.quantity THEN 'applied' ELSE 'too_low' END,
         CASE WHEN k.quantity IS NULL OR k.quantity < 1 THEN r.q
              WHEN k.op = 'set' THEN k.quantity WHEN k.op = 'increase' THEN r.q + k.quantity
              WHEN r.q > k.quantity THEN r.q - k.quantity ELSE r.q END
  FROM r JOIN k ON k.line_id = r.line_id AND k.rn = r.rn + 1)
SELECT seq, line_id, op, outcome, CAST(q AS INTEGER) AS quantity_after FROM r WHERE rn > 0
UNION ALL
SELECT seq, line_id, op, 'not_found', CAST(NULL AS INTEGER) FROM e
WHERE line_id IS NULL OR line_id NOT IN (SELECT id FROM order_items)
"""

_PLAIN = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'"


def _money(x: str) -> str:
    """Rounded money value of stripped text ``x``, NULL unless it is valid."""
    exact = f"CASE WHEN regexp_matches({x}, {_PLAIN}) THEN TRY_CAST({x} AS DECIMAL(38,10)) END"
    return (f"CASE WHEN ({exact}) >= 0 AND abs(round({exact}, 2)) < 100000000 "
            f"THEN CAST(round({exact}, 2) AS DECIMAL(10,2)) END")


VALIDATE_MENU_FEED_SQL = f"""
WITH f AS (SELECT DISTINCT seq, id, name, category_id, category, price, half_plate_price, description, image, available
           FROM menu_feed),
s AS (SELECT seq, id, available,
             NULLIF({_strip('name')}, '') AS name, NULLIF({_strip('category_id')}, '') AS cid,
             NULLIF({_strip('category')}, '') AS label, NULLIF({_strip('price')}, '') AS price_raw,
             NULLIF({_strip('half_plate_price')}, '') AS half_raw,
             NULLIF({_strip('description')}, '') AS description, NULLIF({_strip('image')}, '') AS image
      FROM f),
p AS (SELECT s.*,
             CASE WHEN cid IS NOT NULL THEN (CASE WHEN regexp_matches(cid, '^[0-9]+$') THEN TRY_CAST(cid AS BIGINT) END)
                  ELSE CASE label WHEN 'Main-Course' THEN 1 WHEN 'Main Course' THEN 1 WHEN 'Appetizers' THEN 2
                                  WHEN 'Beverages' THEN 3 WHEN 'Desserts' THEN 4 END END AS category_id,
             {_money('price_raw')} AS price, {_money('half_raw')} AS half
      FROM s),
v AS (SELECT p.*,
             CASE WHEN name IS NULL THEN 'name_required'
                  WHEN cid IS NULL AND label IS NULL THEN 'category_required'
                  WHEN price_raw IS NULL THEN 'price_required'
                  WHEN category_id IS NULL THEN 'invalid_category'
                  WHEN price IS NULL OR (half_raw IS NOT NULL AND half IS NULL) THEN 'invalid_price' END AS reason
      FROM p)
SELECT seq, id,
       CASE WHEN reason IS NULL THEN name END AS name,
       CASE WHEN reason IS NULL THEN CAST(category_id AS BIGINT) END AS category_id,
       CASE WHEN reason IS NULL THEN price END AS price,
       CASE WHEN reason IS NULL THEN half END AS half_plate_price,
       CASE WHEN reason IS NULL THEN description END AS description,
       CASE WHEN reason IS NULL THEN image END AS image,
       CASE WHEN reason IS NULL THEN (available IS NOT NULL AND available <> '') END AS available,
       reason
FROM v
"""

SEED_DEFAULTS_SQL = f"""
WITH s(table_name, natural_key) AS (VALUES
  ('dining_tables', 'Table 1'), ('dining_tables', 'Table 2'), ('dining_tables', 'Table 3'),
  ('dining_tables', 'Table 4'), ('dining_tables', 'Table 5'),
  ('menu_categories', 'Main Course'), ('menu_categories', 'Momo'), ('menu_categories', 'Drinks'),
  ('menu_categories', 'Dessert'),
  ('users', 'manager@restaurant.com'), ('users', 'receptionist@restaurant.com'))
SELECT table_name, natural_key,
       CASE table_name
         WHEN 'dining_tables' THEN NOT EXISTS (SELECT 1 FROM dining_tables d WHERE {_fold('d.name')} = {_fold('s.natural_key')})
         WHEN 'menu_categories' THEN NOT EXISTS (SELECT 1 FROM menu_categories c WHERE {_fold('c.name')} = {_fold('s.natural_key')})
         ELSE NOT EXISTS (SELECT 1 FROM users u WHERE {_fold('u.email')} = {_fold('s.natural_key')}) END AS inserted
FROM s
"""

# Within one email (or name) key, the first change passing the other checks
# holds the key; later changes pass only when they edit the same account.
_USER_CHECKS = f"""
uf AS (SELECT DISTINCT seq, ts, id, name, email, role FROM user_feed),
us AS (SELECT seq, ts, id, NULLIF({_strip('name')}, '') AS name, NULLIF({_strip('email')}, '') AS email,
              CASE WHEN role IS NULL THEN 'customer' ELSE lower({_strip('role')}) END AS role FROM uf),
ua AS (SELECT us.*, {_fold('us.email')} AS k,
              CASE WHEN name IS NULL OR email IS NULL THEN 'missing_field'
                   WHEN role NOT IN ('customer', 'receptionist', 'manager') THEN 'invalid_role'
                   WHEN EXISTS (SELECT 1 FROM users u WHERE {_fold('u.email')} = {_fold('us.email')}
                                AND (us.id IS NULL OR u.id <> us.id)) THEN 'duplicate_email' END AS r0
       FROM us),
uh AS (SELECT k, seq AS first_seq, id AS first_id FROM (
         SELECT k, seq, id, ROW_NUMBER() OVER (PARTITION BY k ORDER BY seq) AS n FROM ua WHERE r0 IS NULL) WHERE n = 1),
uv AS (SELECT ua.*, COALESCE(r0, CASE WHEN ua.seq <> uh.first_seq
                                       AND NOT (ua.id IS NOT NULL AND uh.first_id IS NOT NULL AND ua.id = uh.first_id)
                                      THEN 'duplicate_email' END) AS reason
       FROM ua LEFT JOIN uh ON uh.k = ua.k)
"""

VALIDATE_USER_FEED_SQL = f"""
WITH {_USER_CHECKS}
SELECT seq, id, CASE WHEN reason IS NULL THEN name END AS name, CASE WHEN reason IS NULL THEN email END AS email,
       CASE WHEN reason IS NULL THEN role END AS role, reason
FROM uv
"""

APPLY_USER_FEED_SQL = f"""
WITH {_USER_CHECKS},
ok AS (SELECT * FROM uv WHERE reason IS NULL AND (id IS NULL OR id IN (SELECT id FROM users))),
last AS (SELECT id, arg_max(name, seq) AS name, arg_max(email, seq) AS email, arg_max(role, seq) AS role
         FROM ok WHERE id IS NOT NULL GROUP BY id)
SELECT u.id, COALESCE(l.name, u.name) AS name, COALESCE(l.email, u.email) AS email, COALESCE(l.role, u.role) AS role
FROM users u LEFT JOIN last l ON l.id = u.id
UNION ALL
SELECT (SELECT COALESCE(MAX(id), 0) FROM users) + 1 + seq, name, email, role FROM ok WHERE id IS NULL
"""

APPLY_TABLE_FEED_SQL = f"""
WITH tf AS (SELECT DISTINCT seq, id, name FROM table_feed),
ts0 AS (SELECT seq, id, NULLIF({_strip('name')}, '') AS name FROM tf),
ta AS (SELECT ts0.*, {_fold('ts0.name')} AS k,
              CASE WHEN name IS NULL THEN 'name_required'
                   WHEN id IS NOT NULL AND id NOT IN (SELECT id FROM dining_tables) THEN 'not_found' END AS r0
       FROM ts0),
claims AS (SELECT k, seq, id FROM ta WHERE r0 IS NULL
           UNION ALL SELECT {_fold('name')}, -1, id FROM dining_tables),
th AS (SELECT k, seq AS first_seq, id AS first_id FROM (
         SELECT k, seq, id, ROW_NUMBER() OVER (PARTITION BY k ORDER BY seq, id) AS n FROM claims) WHERE n = 1),
tv AS (SELECT ta.*, COALESCE(r0, CASE WHEN ta.seq <> th.first_seq
                                       AND NOT (ta.id IS NOT NULL AND th.first_id IS NOT NULL AND ta.id = th.first_id)
                                      THEN 'duplicate_name' END) AS reason
       FROM ta LEFT JOIN th ON th.k = ta.k),
last AS (SELECT id, arg_max(name, seq) AS name FROM tv WHERE reason IS NULL AND id IS NOT NULL GROUP BY id)
SELECT d.id, COALESCE(l.name, d.name) AS name, d.status FROM dining_tables d LEFT JOIN last l ON l.id = d.id
UNION ALL
SELECT (SELECT COALESCE(MAX(id), 0) FROM dining_tables) + 1 + seq, name, 'available' FROM tv
WHERE reason IS NULL AND id IS NULL
"""

APPLY_MENU_FEED_SQL = VALIDATE_MENU_FEED_SQL.replace(
    "SELECT seq, id,\n       CASE WHEN reason IS NULL THEN name END AS name,",
    "SELECT seq, id, reason AS r0,\n       CASE WHEN reason IS NULL THEN name END AS name,",
).replace("WITH f AS", "WITH mv AS (WITH f AS", 1) + """),
checked AS (SELECT mv.*, COALESCE(r0, CASE WHEN id IS NOT NULL AND id NOT IN (SELECT id FROM menu_items) THEN 'not_found'
                                          WHEN category_id NOT IN (SELECT id FROM menu_categories) THEN 'unknown_category'
                                     END) AS final_reason
            FROM mv),
ok AS (SELECT * FROM checked WHERE final_reason IS NULL),
last AS (SELECT id, max_by(struct_pack(name, price, half_plate_price, category_id, description, available), seq) AS v,
                max_by(image, CASE WHEN image IS NOT NULL THEN seq END) AS image
         FROM ok WHERE id IS NOT NULL GROUP BY id)
SELECT m.id,
       CASE WHEN l.id IS NULL THEN m.name ELSE l.v.name END AS name,
       CASE WHEN l.id IS NULL THEN m.price ELSE l.v.price END AS price,
       CASE WHEN l.id IS NULL THEN m.half_plate_price ELSE l.v.half_plate_price END AS half_plate_price,
       CASE WHEN l.id IS NULL THEN m.category_id ELSE l.v.category_id END AS category_id,
       CASE WHEN l.id IS NULL THEN m.description ELSE l.v.description END AS description,
       COALESCE(l.image, m.image) AS image,
       CASE WHEN l.id IS NULL THEN m.available ELSE l.v.available END AS available
FROM menu_items m LEFT JOIN last l ON l.id = m.id
UNION ALL
SELECT (SELECT COALESCE(MAX(id), 0) FROM menu_items) + 1 + seq, name, price, half_plate_price, category_id,
       description, image, available
FROM ok WHERE id IS NULL
"""

# Cart rules, replayed one event at a time for every (session, item) that was
# ever added: the walk visits the session's resets and scans and the events of
# that item, in seq order.
_CART_REPLAY = f"""
ev AS (SELECT DISTINCT seq, session_id, channel, action, table_id, item_id, quantity FROM cart_events),
busy AS (SELECT DISTINCT table_id FROM dine_orders WHERE status IN ('pending', 'preparing', 'ready')),
pairs AS (SELECT DISTINCT session_id, item_id FROM ev WHERE action = 'add' AND item_id IS NOT NULL),
steps AS (
  SELECT p.session_id, p.item_id, e.seq, e.channel, e.action, e.table_id,
         e.table_id IN (SELECT id FROM dining_tables) AS table_exists,
         e.table_id IN (SELECT id FROM dining_tables) AND e.table_id NOT IN (SELECT table_id FROM busy) AS table_free,
         CASE WHEN regexp_matches({_strip('e.quantity')}, '^[+-]?[0-9]+$')
              THEN TRY_CAST({_strip('e.quantity')} AS INTEGER) END AS q,
         ROW_NUMBER() OVER (PARTITION BY p.session_id, p.item_id ORDER BY e.seq) AS rn
  FROM pairs p JOIN ev e ON e.session_id = p.session_id
  WHERE e.action IN ('scan', 'clear', 'checkout', 'logout') OR e.item_id = p.item_id),
walk(session_id, item_id, rn, scanned, scan_free, present, qty, created) AS (
  SELECT session_id, item_id, 0, false, false, false, 0, CAST(NULL AS BIGINT) FROM pairs
  UNION ALL
  SELECT w.session_id, w.item_id, s.rn,
    CASE WHEN s.action = 'scan' THEN true ELSE w.scanned END,
    CASE WHEN s.action = 'scan' THEN COALESCE(s.table_free, false) ELSE w.scan_free END,
    CASE WHEN s.action = 'scan' AND s.channel = 'guest' AND s.table_exists THEN false
         WHEN s.action = 'clear' AND s.channel = 'guest' THEN false
         WHEN s.action = 'checkout' THEN false
         WHEN s.action = 'logout' AND s.channel <> 'guest' THEN false
         WHEN s.action = 'remove' THEN false
         WHEN s.action = 'set' AND w.present AND COALESCE(s.q, 1) <= 0 THEN false
         WHEN s.action = 'add' AND m.id IS NOT NULL
              AND (s.channel <> 'guest' OR (w.scanned AND w.scan_free AND m.available)) THEN true
         ELSE w.present END,
    CASE WHEN s.action = 'add' AND m.id IS NOT NULL
              AND (s.channel <> 'guest' OR (w.scanned AND w.scan_free AND m.available))
         THEN (CASE WHEN w.present THEN w.qty ELSE 0 END)
              + CASE WHEN s.channel = 'guest' THEN 1 WHEN s.q >= 1 THEN s.q ELSE 1 END
         WHEN s.action = 'set' AND w.present THEN COALESCE(s.q, 1)
         ELSE w.qty END,
    CASE WHEN s.action = 'add' AND m.id IS NOT NULL AND NOT w.present
              AND (s.channel <> 'guest' OR (w.scanned AND w.scan_free AND m.available)) THEN s.seq
         ELSE w.created END
  FROM walk w JOIN steps s ON s.session_id = w.session_id AND s.item_id = w.item_id AND s.rn = w.rn + 1
  LEFT JOIN menu_items m ON m.id = s.item_id AND s.action = 'add'),
last AS (SELECT session_id, item_id, MAX(rn) AS rn FROM walk GROUP BY 1, 2),
carts AS (SELECT w.session_id, w.item_id, m.name, m.price, CAST(w.qty AS INTEGER) AS quantity, w.created AS seq
          FROM walk w JOIN last l USING (session_id, item_id, rn) JOIN menu_items m ON m.id = w.item_id
          WHERE w.present)
"""

REPLAY_CARTS_SQL = f"""
WITH RECURSIVE {_CART_REPLAY}
SELECT session_id, item_id, name, price, quantity, seq FROM carts
"""

CART_TOTALS_SQL = f"""
WITH RECURSIVE {_CART_REPLAY}
SELECT session_id, CAST(SUM(price * quantity) AS DECIMAL(38,2)) AS total, CAST(SUM(quantity) AS BIGINT) AS units
FROM carts GROUP BY session_id
"""

STREAM_CARTS_SQL = f"""
WITH RECURSIVE {_CART_REPLAY}
SELECT session_id, CAST(COUNT(*) AS BIGINT) AS lines, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(SUM(price * quantity) AS DECIMAL(38,2)) AS total
FROM carts GROUP BY session_id
"""

PLACE_ORDERS_SQL = f"""
WITH RECURSIVE {_CART_REPLAY},
before AS (SELECT s.seq, w.item_id, w.qty, m.price
           FROM walk w JOIN steps s ON s.session_id = w.session_id AND s.item_id = w.item_id AND s.rn = w.rn + 1
           JOIN menu_items m ON m.id = w.item_id
           WHERE s.action = 'checkout' AND w.present AND w.qty > 0),
cart AS (SELECT seq, COUNT(*) AS n, SUM(price * qty) AS total FROM before GROUP BY seq),
co AS (SELECT e.seq, e.session_id, e.channel, c.user_id, e.table_id, COALESCE(k.n, 0) AS n,
              CAST(COALESCE(k.total, 0) AS DECIMAL(38,2)) AS total
       FROM ev e JOIN (SELECT DISTINCT seq, user_id FROM cart_events) c ON c.seq = e.seq
       LEFT JOIN cart k ON k.seq = e.seq
       WHERE e.action = 'checkout'),
pre AS (SELECT co.*,
          CASE WHEN channel = 'guest' THEN
                 CASE WHEN table_id IS NULL THEN 'no_table' WHEN n = 0 THEN 'empty_cart'
                      WHEN table_id NOT IN (SELECT id FROM dining_tables) THEN 'unknown_table'
                      WHEN table_id IN (SELECT table_id FROM busy) THEN 'table_busy' END
               ELSE
                 CASE WHEN user_id IS NULL THEN 'no_user' WHEN n = 0 THEN 'empty_cart'
                      WHEN table_id IS NULL THEN 'no_table'
                      WHEN user_id NOT IN (SELECT id FROM users) OR table_id NOT IN (SELECT id FROM dining_tables)
                      THEN 'unknown_key' END END AS r0
        FROM co),
firsts AS (SELECT table_id, MIN(seq) AS placed FROM pre
           WHERE channel = 'guest' AND r0 IS NULL AND total > 0 GROUP BY table_id),
d AS (SELECT pre.*,
        COALESCE(r0, CASE WHEN channel <> 'guest' THEN 'placed'
                          WHEN f.placed IS NOT NULL AND pre.seq > f.placed THEN 'table_busy'
                          WHEN f.placed = pre.seq THEN 'placed' ELSE 'zero_total' END) AS outcome
      FROM pre LEFT JOIN firsts f ON f.table_id = pre.table_id)
SELECT seq, session_id, channel, outcome,
       CASE WHEN outcome = 'placed' THEN (SELECT COALESCE(MAX(id), 0) FROM dine_orders) + 1 + seq END AS order_id,
       total
FROM d
"""

#: Purge of what has been out of use since July 2024.
PURGE_RETIRED_RECORDS_SQL = """
WITH recent AS (
    SELECT user_id, table_id FROM dine_orders WHERE created_at IS NULL OR created_at >= TIMESTAMP '2024-07-01'
),
gone_users AS (
    SELECT id FROM users WHERE role = 'customer' AND created_at < TIMESTAMP '2024-07-01'
    AND NOT EXISTS (SELECT 1 FROM recent WHERE user_id = users.id)
),
old_tables AS (
    SELECT id FROM dining_tables WHERE created_at < TIMESTAMP '2024-07-01'
    AND NOT EXISTS (SELECT 1 FROM recent WHERE table_id = dining_tables.id)
),
old_items AS (SELECT id FROM menu_items WHERE NOT available AND created_at < TIMESTAMP '2024-07-01'),
old_categories AS (
    SELECT id FROM menu_categories c WHERE created_at < TIMESTAMP '2024-07-01' AND NOT EXISTS (
        SELECT 1 FROM menu_items i WHERE i.category_id = c.id AND i.id NOT IN (SELECT id FROM old_items))
),
ordered AS (SELECT id, category_id FROM menu_items i WHERE EXISTS (SELECT 1 FROM order_items WHERE item_id = i.id))
SELECT 'users' AS table_name, id, 'deleted' AS effect FROM gone_users
UNION ALL SELECT 'dine_orders', id, 'cleared' FROM dine_orders WHERE user_id IN (SELECT id FROM gone_users)
UNION ALL SELECT 'dining_tables', id,
    CASE WHEN EXISTS (SELECT 1 FROM dine_orders WHERE table_id = t.id) THEN 'refused' ELSE 'deleted' END FROM old_tables t
UNION ALL SELECT 'menu_items', id,
    CASE WHEN id IN (SELECT id FROM ordered) THEN 'refused' ELSE 'deleted' END FROM old_items
UNION ALL SELECT 'menu_categories', id,
    CASE WHEN id IN (SELECT category_id FROM ordered) THEN 'refused' ELSE 'deleted' END FROM old_categories
"""
