"""Plain SQL statements of what the report jobs return, for cross-checking.

Each constant is a standalone query over views named after the tables
(``dine_orders``, ``order_items``, ...), written in the portable SQL subset
that DuckDB runs, with the standard report range 2024-03-01 to 2024-05-31.
The test suite runs them in DuckDB and compares the rows with the Spark jobs.
"""

_RANGE = "o.created_at >= TIMESTAMP '2024-03-01' AND o.created_at < TIMESTAMP '2024-06-01'"
_COUNTS = "o.status IS DISTINCT FROM 'cancelled'"

SALES_SUMMARY_SQL = f"""
WITH o AS (SELECT id FROM dine_orders o WHERE {_COUNTS} AND {_RANGE}),
l AS (SELECT i.quantity, i.price_at_order FROM order_items i JOIN o ON i.order_id = o.id)
SELECT CAST(COALESCE((SELECT SUM(quantity * price_at_order) FROM l), 0) AS DECIMAL(38,2)) AS total_sales,
       CAST((SELECT COUNT(*) FROM o) AS BIGINT) AS total_orders,
       CAST(COALESCE((SELECT SUM(quantity) FROM l), 0) AS BIGINT) AS total_items
"""

POPULAR_ITEMS_SQL = f"""
SELECT i.item_id, m.name, CAST(SUM(i.quantity) AS BIGINT) AS quantity_sold,
       CAST(SUM(i.quantity * i.price_at_order) AS DECIMAL(38,2)) AS revenue
FROM order_items i JOIN dine_orders o ON i.order_id = o.id JOIN menu_items m ON m.id = i.item_id
WHERE {_COUNTS} AND {_RANGE}
GROUP BY i.item_id, m.name
ORDER BY quantity_sold DESC, i.item_id
"""

CATEGORY_SALES_SQL = f"""
SELECT c.id AS category_id, c.name AS category, CAST(SUM(i.quantity) AS BIGINT) AS quantity,
       CAST(SUM(i.quantity * i.price_at_order) AS DECIMAL(38,2)) AS sales
FROM order_items i JOIN dine_orders o ON i.order_id = o.id
JOIN menu_items m ON m.id = i.item_id JOIN menu_categories c ON c.id = m.category_id
WHERE {_COUNTS} AND {_RANGE}
GROUP BY c.id, c.name
ORDER BY sales DESC, category_id
"""

PERIOD_SALES_SQL = f"""
SELECT CAST(o.created_at AS DATE) AS period, CAST(SUM(i.quantity * i.price_at_order) AS DECIMAL(38,2)) AS sales
FROM order_items i JOIN dine_orders o ON i.order_id = o.id
WHERE {_COUNTS} AND {_RANGE}
GROUP BY 1 ORDER BY 1
"""

BEST_SELLERS_SQL = f"""
WITH p AS (
  SELECT i.item_id, m.name, m.category_id, CAST(SUM(i.quantity) AS BIGINT) AS quantity,
         CAST(SUM(i.quantity * i.price_at_order) AS DECIMAL(38,2)) AS sales
  FROM order_items i JOIN dine_orders o ON i.order_id = o.id JOIN menu_items m ON m.id = i.item_id
  WHERE {_COUNTS} AND {_RANGE}
  GROUP BY i.item_id, m.name, m.category_id),
r AS (SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY quantity DESC, item_id) AS INTEGER) AS rank FROM p)
SELECT r.rank, r.item_id, r.name, c.name AS category, r.quantity, r.sales
FROM r LEFT JOIN menu_categories c ON c.id = r.category_id
WHERE r.rank <= 10 ORDER BY r.rank
"""

DAILY_SALES_SQL = f"""
SELECT CAST(o.created_at AS DATE) AS sale_date, CAST(SUM(i.quantity * i.price_at_order) AS DECIMAL(38,2)) AS total_sales
FROM order_items i JOIN dine_orders o ON i.order_id = o.id
WHERE {_COUNTS} AND o.created_at IS NOT NULL
GROUP BY 1 ORDER BY 1 DESC LIMIT 30
"""

SERVED_DAILY_SALES_SQL = """
SELECT CAST(o.created_at AS DATE) AS sale_date, CAST(SUM(i.quantity * i.price_at_order) AS DECIMAL(38,2)) AS total_sales
FROM order_items i JOIN dine_orders o ON i.order_id = o.id
WHERE o.status = 'served' AND o.created_at IS NOT NULL
GROUP BY 1 ORDER BY 1 DESC
"""

MONTHLY_SALES_SQL = f"""
SELECT CAST(year(o.created_at) AS INTEGER) AS sale_year, CAST(month(o.created_at) AS INTEGER) AS sale_month,
       CAST(SUM(i.quantity * i.price_at_order) AS DECIMAL(38,2)) AS total_sales
FROM order_items i JOIN dine_orders o ON i.order_id = o.id
WHERE {_COUNTS} AND o.created_at IS NOT NULL
GROUP BY 1, 2 ORDER BY 1 DESC, 2 DESC
"""

MENU_PERFORMANCE_SQL = """
SELECT m.id, m.name, m.price, CAST(COALESCE(SUM(i.quantity), 0) AS BIGINT) AS quantity_sold,
       CAST(COALESCE(SUM(i.quantity * i.price_at_order), 0) AS DECIMAL(38,2)) AS revenue
FROM menu_items m LEFT JOIN order_items i ON i.item_id = m.id
GROUP BY m.id, m.name, m.price
ORDER BY quantity_sold DESC, m.id
"""

SERVED_STATISTICS_SQL = """
SELECT CAST(COALESCE(SUM(i.quantity * i.price_at_order), 0) AS DECIMAL(38,2)) AS total_sales,
       CAST(COALESCE(SUM(i.quantity), 0) AS BIGINT) AS total_items,
       CAST(COUNT(DISTINCT o.id) AS BIGINT) AS total_orders
FROM dine_orders o JOIN order_items i ON i.order_id = o.id
WHERE o.status = 'served'
"""

SETTLED_SALES_TOTAL_SQL = """
SELECT CAST(COALESCE(SUM(i.quantity * i.price_at_order), 0) AS DECIMAL(38,2)) AS total_sales
FROM dine_orders o JOIN order_items i ON i.order_id = o.id
WHERE o.status IN ('completed', 'delivered', 'paid', 'served')
"""

_TOTALS = """
t AS (SELECT o.id, CAST(COALESCE(SUM(i.quantity * i.price_at_order), 0) AS DECIMAL(38,2)) AS total,
             CAST(COALESCE(SUM(i.quantity), 0) AS BIGINT) AS units
      FROM dine_orders o LEFT JOIN order_items i ON i.order_id = o.id GROUP BY o.id)
"""

ORDER_TOTALS_SQL = f"""
WITH {_TOTALS}
SELECT id AS order_id, total, units FROM t
"""

ORDER_HEADERS_SQL = """
SELECT o.id, o.table_id, d.name AS table_name, o.status, o.created_at
FROM dine_orders o LEFT JOIN dining_tables d ON d.id = o.table_id
ORDER BY o.id DESC
"""

ORDER_LINES_SQL = """
SELECT i.id, i.order_id, i.item_id, m.name AS item_name, m.category_id, i.quantity, i.price_at_order,
       CAST(i.quantity * i.price_at_order AS DECIMAL(38,2)) AS subtotal
FROM order_items i JOIN menu_items m ON m.id = i.item_id
ORDER BY i.order_id, i.id
"""

ORDER_HISTORY_SQL = f"""
WITH {_TOTALS}
SELECT o.id, d.name AS table_name, o.status, o.created_at, t.total
FROM dine_orders o JOIN t ON t.id = o.id LEFT JOIN dining_tables d ON d.id = o.table_id
ORDER BY o.created_at DESC NULLS LAST, o.id DESC
"""

CLOSED_ORDER_HISTORY_SQL = f"""
WITH {_TOTALS}
SELECT o.id, o.table_id, d.name AS table_name, o.status, o.created_at, t.total
FROM dine_orders o JOIN t ON t.id = o.id LEFT JOIN dining_tables d ON d.id = o.table_id
WHERE o.status IN ('served', 'cancelled')
ORDER BY o.created_at DESC NULLS LAST, o.id DESC
"""

TABLE_ORDER_HISTORY_SQL = f"""
WITH {_TOTALS}
SELECT o.table_id, o.id, o.status, o.created_at, t.total
FROM dine_orders o JOIN t ON t.id = o.id
ORDER BY o.table_id, o.id DESC
"""

USER_ORDER_HISTORY_SQL = f"""
WITH {_TOTALS}
SELECT o.user_id, o.id, o.created_at, o.status, d.name AS table_name, t.total
FROM dine_orders o JOIN t ON t.id = o.id LEFT JOIN dining_tables d ON d.id = o.table_id
WHERE o.user_id IS NOT NULL
ORDER BY o.user_id, o.id DESC
"""

ACCOUNT_ORDER_HISTORY_SQL = f"""
WITH {_TOTALS}
SELECT o.id, o.created_at, o.status, u.name AS customer_name, d.name AS table_name, t.total
FROM dine_orders o JOIN users u ON u.id = o.user_id JOIN t ON t.id = o.id
LEFT JOIN dining_tables d ON d.id = o.table_id
ORDER BY o.id DESC
"""

SALES_LEDGER_SQL = f"""
WITH {_TOTALS}
SELECT o.id, d.name AS table_name, o.status, o.created_at, t.total,
       COALESCE(o.status IN ('completed', 'delivered', 'paid', 'served'), false) AS settled
FROM dine_orders o JOIN t ON t.id = o.id LEFT JOIN dining_tables d ON d.id = o.table_id
WHERE {_RANGE}
ORDER BY o.created_at DESC, o.id DESC
"""

FILTER_ORDERS_SQL = f"""
SELECT o.id, o.table_id, d.name AS table_name, o.status, o.created_at
FROM dine_orders o LEFT JOIN dining_tables d ON d.id = o.table_id
WHERE {_RANGE} AND o.status = 'cancelled'
ORDER BY o.created_at DESC, o.id DESC
"""

STATUS_COUNTS_SQL = """
SELECT CAST(COUNT(*) FILTER (WHERE status = 'pending') AS BIGINT) AS pending,
       CAST(COUNT(*) FILTER (WHERE status = 'preparing') AS BIGINT) AS preparing,
       CAST(COUNT(*) FILTER (WHERE status = 'ready') AS BIGINT) AS ready,
       CAST(COUNT(*) FILTER (WHERE status = 'served') AS BIGINT) AS served
FROM dine_orders
"""

STATUS_QUEUE_SQL = """
SELECT o.status, o.id, d.name AS table_name, o.created_at,
       CAST(CASE WHEN o.status = 'served'
            THEN ROW_NUMBER() OVER (PARTITION BY o.status ORDER BY o.created_at DESC NULLS LAST, o.id DESC)
            ELSE ROW_NUMBER() OVER (PARTITION BY o.status ORDER BY o.created_at ASC NULLS FIRST, o.id ASC) END
            AS BIGINT) AS position
FROM dine_orders o LEFT JOIN dining_tables d ON d.id = o.table_id
WHERE o.status IN ('pending', 'preparing', 'ready', 'served')
"""

PENDING_NOTIFICATIONS_SQL = """
SELECT o.id, o.table_id, d.name AS table_name, o.created_at
FROM dine_orders o LEFT JOIN dining_tables d ON d.id = o.table_id
WHERE o.status = 'pending' ORDER BY o.id DESC
"""

KITCHEN_QUEUE_SQL = """
SELECT o.id, i.id AS line_id, o.created_at, o.status, u.name AS customer_name, d.name AS table_name,
       m.name AS item_name, i.quantity, i.price_at_order
FROM dine_orders o JOIN users u ON u.id = o.user_id JOIN order_items i ON i.order_id = o.id
JOIN menu_items m ON m.id = i.item_id LEFT JOIN dining_tables d ON d.id = o.table_id
WHERE o.status IN ('pending', 'preparing', 'ready')
ORDER BY o.created_at NULLS FIRST, o.id, i.id
"""

RECENT_ORDERS_SQL = """
SELECT o.id, d.name AS table_name, o.status, o.created_at
FROM dine_orders o LEFT JOIN dining_tables d ON d.id = o.table_id
ORDER BY o.created_at DESC NULLS LAST, o.id DESC LIMIT 10
"""

RECENT_ORDER_TOTALS_SQL = f"""
WITH {_TOTALS}
SELECT o.id, d.name AS table_name, o.status, o.created_at, t.total
FROM dine_orders o JOIN t ON t.id = o.id LEFT JOIN dining_tables d ON d.id = o.table_id
ORDER BY o.id DESC LIMIT 10
"""

RECENT_ACCOUNT_ORDERS_SQL = """
SELECT o.id, o.created_at, o.status, u.name AS customer_name, d.name AS table_name
FROM dine_orders o JOIN users u ON u.id = o.user_id LEFT JOIN dining_tables d ON d.id = o.table_id
ORDER BY o.created_at DESC NULLS LAST, o.id DESC LIMIT 10
"""

RECONCILE_STORED_TOTALS_SQL = f"""
WITH {_TOTALS}
SELECT o.id, o.total_amount, t.total AS line_total, CAST(o.total_amount - t.total AS DECIMAL(38,2)) AS difference
FROM dine_orders o JOIN t ON t.id = o.id
WHERE o.user_id IS NULL AND o.total_amount <> t.total
"""

ORDER_DOCUMENTS_SQL = """
WITH l AS (
  SELECT i.order_id,
         list({'line_id': i.id, 'item_id': i.item_id, 'name': m.name, 'quantity': i.quantity,
               'price_at_order': i.price_at_order,
               'subtotal': CAST(i.quantity * i.price_at_order AS DECIMAL(38,2))} ORDER BY i.id) AS items,
         SUM(i.quantity * i.price_at_order) AS total
  FROM order_items i LEFT JOIN menu_items m ON m.id = i.item_id GROUP BY i.order_id)
SELECT o.id, o.table_id, d.name AS table_name, o.status, o.created_at, COALESCE(l.items, []) AS items,
       CAST(COALESCE(l.total, 0) AS DECIMAL(38,2)) AS total
FROM dine_orders o LEFT JOIN l ON l.order_id = o.id LEFT JOIN dining_tables d ON d.id = o.table_id
"""

FREE_TABLES_SQL = """
SELECT d.id, d.name FROM dining_tables d
WHERE NOT EXISTS (SELECT 1 FROM dine_orders o WHERE o.table_id = d.id AND o.status IN ('pending', 'preparing', 'ready'))
ORDER BY d.id
"""

BUSY_TABLES_SQL = """
SELECT d.id, d.name FROM dining_tables d
WHERE EXISTS (SELECT 1 FROM dine_orders o WHERE o.table_id = d.id AND o.status IN ('pending', 'preparing', 'ready'))
ORDER BY d.id
"""

TABLE_ACTIVE_ORDERS_SQL = """
SELECT d.id, d.name, o.id AS order_id, o.status AS order_status
FROM dining_tables d LEFT JOIN dine_orders o
  ON o.table_id = d.id AND o.status IN ('pending', 'preparing', 'ready')
ORDER BY d.id, o.id
"""

TABLE_BOARD_SQL = """
WITH c AS (SELECT table_id, MAX(id) AS id FROM dine_orders
           WHERE status IN ('pending', 'preparing', 'ready', 'served') GROUP BY table_id)
SELECT d.id, d.name, c.id AS current_order_id, o.status AS current_order_status
FROM dining_tables d LEFT JOIN c ON c.table_id = d.id LEFT JOIN dine_orders o ON o.id = c.id
ORDER BY d.id
"""

LATEST_TABLE_ORDER_SQL = """
WITH c AS (SELECT table_id, MAX(id) AS id FROM dine_orders
           WHERE status IN ('pending', 'preparing', 'ready') GROUP BY table_id)
SELECT c.table_id, c.id, o.status, o.created_at FROM c JOIN dine_orders o ON o.id = c.id
"""

TABLE_RECENT_ORDERS_SQL = f"""
WITH {_TOTALS},
r AS (SELECT table_id, CAST(ROW_NUMBER() OVER (PARTITION BY table_id ORDER BY id DESC) AS INTEGER) AS position,
             id, status, created_at FROM dine_orders)
SELECT r.table_id, r.position, r.id, r.status, r.created_at, t.total
FROM r JOIN t ON t.id = r.id WHERE r.position <= 20
ORDER BY r.table_id, r.position
"""

FRONT_DESK_BOARD_SQL = f"""
WITH {_TOTALS},
c AS (SELECT table_id, MAX(id) AS id FROM dine_orders
      WHERE status IN ('pending', 'preparing', 'ready', 'served') GROUP BY table_id),
a AS (SELECT table_id, COUNT(*) AS n FROM dine_orders WHERE status IN ('pending', 'preparing', 'ready') GROUP BY table_id)
SELECT d.id, d.name, c.id AS current_order_id, o.status AS current_order_status, t.total AS current_total,
       CAST(COALESCE(a.n, 0) AS BIGINT) AS active_orders
FROM dining_tables d LEFT JOIN c ON c.table_id = d.id LEFT JOIN dine_orders o ON o.id = c.id
LEFT JOIN t ON t.id = c.id LEFT JOIN a ON a.table_id = d.id
ORDER BY d.id
"""

AVAILABLE_ITEMS_SQL = """
SELECT id, name, price, half_plate_price, category_id, description, image, available
FROM menu_items WHERE available ORDER BY id DESC
"""

MENU_CATALOG_SQL = """
SELECT m.id, m.name, m.category_id, c.name AS category, m.price, m.half_plate_price, m.available
FROM menu_items m LEFT JOIN menu_categories c ON c.id = m.category_id
"""

ROW_COUNTS_SQL = """
SELECT 'users' AS table_name, CAST(COUNT(*) AS BIGINT) AS total FROM users
UNION ALL SELECT 'menu_categories', COUNT(*) FROM menu_categories
UNION ALL SELECT 'menu_items', COUNT(*) FROM menu_items
UNION ALL SELECT 'dining_tables', COUNT(*) FROM dining_tables
UNION ALL SELECT 'dine_orders', COUNT(*) FROM dine_orders
UNION ALL SELECT 'order_items', COUNT(*) FROM order_items
UNION ALL SELECT 'payments', COUNT(*) FROM payments
"""

ITEM_DAILY_SALES_SQL = f"""
SELECT CAST(o.created_at AS DATE) AS sale_date, i.item_id, CAST(SUM(i.quantity) AS BIGINT) AS quantity,
       CAST(SUM(i.quantity * i.price_at_order) AS DECIMAL(38,2)) AS revenue
FROM order_items i JOIN dine_orders o ON i.order_id = o.id
WHERE {_COUNTS} AND o.created_at IS NOT NULL
GROUP BY 1, 2
"""

SALES_REPORT_SQL = SALES_SUMMARY_SQL

LEDGER_SETTLED_SALES_SQL = f"""
SELECT CAST(COALESCE(SUM(i.quantity * i.price_at_order), 0) AS DECIMAL(38,2)) AS total_sales
FROM dine_orders o JOIN order_items i ON i.order_id = o.id
WHERE o.status IN ('completed', 'delivered', 'paid', 'served') AND {_RANGE}
"""

PENDING_COUNT_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS pending FROM dine_orders WHERE status = 'pending'
"""

ORDER_HISTORY_RANGE_SQL = f"""
WITH {_TOTALS}
SELECT o.id, d.name AS table_name, o.status, o.created_at, t.total
FROM dine_orders o JOIN t ON t.id = o.id LEFT JOIN dining_tables d ON d.id = o.table_id
WHERE {_RANGE}
ORDER BY o.created_at DESC, o.id DESC
"""

TABLE_ORDER_DOCUMENTS_SQL = f"SELECT * FROM ({ORDER_DOCUMENTS_SQL}) WHERE table_id = 1 ORDER BY id DESC"

MONTHLY_PERIOD_SALES_SQL = f"""
SELECT CAST(date_trunc('month', o.created_at) AS DATE) AS period,
       CAST(SUM(i.quantity * i.price_at_order) AS DECIMAL(38,2)) AS sales
FROM order_items i JOIN dine_orders o ON i.order_id = o.id
WHERE {_COUNTS} AND {_RANGE}
GROUP BY 1 ORDER BY 1
"""

SERVED_STATISTICS_RANGE_SQL = f"{SERVED_STATISTICS_SQL} AND {_RANGE}"

RECONCILE_PAYMENTS_SQL = """
WITH ids AS (SELECT id AS order_id FROM dine_orders UNION SELECT order_id FROM payments),
value AS (SELECT order_id, sum(quantity * price_at_order) AS v FROM order_items GROUP BY 1),
settled AS (SELECT order_id, sum(amount) AS p FROM payments WHERE payment_status = 'completed' GROUP BY 1),
both_sides AS (
    SELECT i.order_id, o.status,
           CASE WHEN o.id IS NULL OR o.status = 'cancelled' THEN 0 ELSE coalesce(v, 0) END::DECIMAL(38,2) AS due,
           coalesce(p, 0)::DECIMAL(38,2) AS paid
    FROM ids i LEFT JOIN dine_orders o ON o.id = i.order_id
    LEFT JOIN value USING (order_id) LEFT JOIN settled USING (order_id)
)
SELECT order_id, status, due, paid, (due - paid)::DECIMAL(38,2) AS balance FROM both_sides WHERE due <> paid
"""

ITEMS_ORDERED_TOGETHER_SQL = """
WITH basket AS (
    SELECT DISTINCT l.order_id, l.item_id, i.name
    FROM order_items l JOIN menu_items i ON i.id = l.item_id JOIN dine_orders o ON o.id = l.order_id
    WHERE o.status IS DISTINCT FROM 'cancelled'
),
single AS (SELECT item_id, count(*) AS n FROM basket GROUP BY 1),
pair AS (
    SELECT a.item_id AS item_a, b.item_id AS item_b, a.name AS name_a, b.name AS name_b, count(*) AS orders
    FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.item_id < b.item_id
    GROUP BY ALL
)
SELECT item_a, item_b, name_a, name_b, orders,
       orders::DOUBLE * (SELECT count(DISTINCT order_id) FROM basket) / (x.n::DOUBLE * y.n) AS lift
FROM pair JOIN single x ON x.item_id = item_a JOIN single y ON y.item_id = item_b
"""
