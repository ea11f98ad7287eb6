"""Reference SQL (DuckDB dialect) stating what the table-driven jobs return.

Each constant is a complete query over views named after the stored tables;
the test suite runs it in DuckDB and compares it with the Spark job. Money
division truncates on whole cents with integer division, as the jobs do.
"""

# Current version per id: latest updated_at, then kafka_timestamp, then the
# table's tie-break columns (NULL lowest).
LATEST_ITEMS = """
SELECT id, order_id, product_id, quantity, price, cost_price, created_at, updated_at, kafka_timestamp
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, kafka_timestamp DESC,
        quantity DESC, price DESC, cost_price DESC, order_id DESC, product_id DESC, created_at DESC) AS rn
      FROM item_versions) WHERE rn = 1
"""

LATEST_ORDERS = """
SELECT id, customer_name, status, total_amount, created_at, updated_at, kafka_timestamp
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, kafka_timestamp DESC,
        status DESC, total_amount DESC, customer_name DESC NULLS LAST, created_at DESC) AS rn
      FROM order_versions) WHERE rn = 1
"""

LATEST_PRODUCTS = """
SELECT id, name, description, price, cost_price, created_at, updated_at, kafka_timestamp
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, kafka_timestamp DESC,
        price DESC, cost_price DESC, name DESC, description DESC NULLS LAST, created_at DESC) AS rn
      FROM product_versions) WHERE rn = 1
"""

ITEMS_AS_OF_NOW = LATEST_ITEMS

_SALES_SELECT = """
    CAST(timezone('UTC', o.created_at) AS DATE) AS date,
    CAST(count(DISTINCT o.id) AS BIGINT) AS total_orders,
    CAST(sum(i.quantity) AS BIGINT) AS total_items_sold,
    CAST(sum(i.price * i.quantity) AS DECIMAL(15,2)) AS total_revenue,
    CAST(sum(i.cost_price * i.quantity) AS DECIMAL(15,2)) AS total_cost,
    CAST(sum(i.price * i.quantity) - sum(i.cost_price * i.quantity) AS DECIMAL(15,2)) AS total_profit,
    CAST(CAST(CAST(sum(i.price * i.quantity) * 100 AS BIGINT) // count(DISTINCT o.id) AS DECIMAL(20,0))
         * 0.01 AS DECIMAL(15,2)) AS average_order_value
"""

# as_of defaults to the newest order creation day; lookback 1 day.
DAILY_SALES = f"""
WITH o AS ({LATEST_ORDERS}), i AS ({LATEST_ITEMS}),
p AS (SELECT CAST(max(timezone('UTC', created_at)) AS DATE) AS as_of FROM order_versions)
SELECT {_SALES_SELECT}
FROM o JOIN i ON o.id = i.order_id CROSS JOIN p
WHERE o.status = 'completed' AND timezone('UTC', o.created_at) >= CAST(p.as_of - 1 AS TIMESTAMP)
GROUP BY 1
"""

DAILY_SALES_ALL_HISTORY = f"""
WITH o AS ({LATEST_ORDERS}), i AS ({LATEST_ITEMS})
SELECT {_SALES_SELECT}
FROM o JOIN i ON o.id = i.order_id
WHERE o.status = 'completed'
GROUP BY 1
"""

DAILY_SALES_RAW_LOG = f"""
SELECT {_SALES_SELECT}
FROM order_versions o JOIN item_versions i ON o.id = i.order_id
WHERE o.status = 'completed'
GROUP BY 1
"""

SALES_BY_PRODUCT_DAY = f"""
WITH o AS ({LATEST_ORDERS}), i AS ({LATEST_ITEMS})
SELECT CAST(timezone('UTC', o.created_at) AS DATE) AS date, i.product_id,
    CAST(count(DISTINCT o.id) AS BIGINT) AS total_orders,
    CAST(sum(i.quantity) AS BIGINT) AS total_items_sold,
    CAST(sum(i.price * i.quantity) AS DECIMAL(15,2)) AS total_revenue,
    CAST(sum(i.cost_price * i.quantity) AS DECIMAL(15,2)) AS total_cost,
    CAST(sum(i.price * i.quantity) - sum(i.cost_price * i.quantity) AS DECIMAL(15,2)) AS total_profit
FROM o JOIN i ON o.id = i.order_id
WHERE o.status = 'completed'
GROUP BY 1, 2
"""

ORDER_TOTAL_RECONCILIATION = f"""
WITH o AS ({LATEST_ORDERS}), i AS ({LATEST_ITEMS}),
s AS (SELECT order_id, sum(price * quantity) AS t, count(*) AS n FROM i GROUP BY order_id)
SELECT o.id, o.status, o.total_amount,
    CAST(coalesce(s.t, 0) AS DECIMAL(15,2)) AS items_total,
    CAST(coalesce(s.n, 0) AS BIGINT) AS item_count,
    CAST(o.total_amount - coalesce(s.t, 0) AS DECIMAL(15,2)) AS difference
FROM o LEFT JOIN s ON s.order_id = o.id
"""

REVERSED_COMPLETIONS = f"""
WITH o AS ({LATEST_ORDERS}),
f AS (SELECT id, min(updated_at) AS first_completed_at FROM order_versions
      WHERE status = 'completed' GROUP BY id)
SELECT o.id, o.status AS current_status, f.first_completed_at, o.updated_at AS current_updated_at
FROM o JOIN f ON f.id = o.id
WHERE o.status <> 'completed'
"""

_AMBIGUOUS = """
SELECT id FROM (
  SELECT v.id, count(DISTINCT ({cols})) AS n
  FROM {table} v JOIN (SELECT id, max_by(updated_at, (updated_at, kafka_timestamp)) AS u,
                              max_by(kafka_timestamp, (updated_at, kafka_timestamp)) AS k
                       FROM {table} GROUP BY id) t
    ON t.id = v.id AND v.updated_at = t.u AND v.kafka_timestamp = t.k
  GROUP BY v.id) WHERE n >= 2
"""

CHECK_ORDER_CONSTRAINTS = f"""
WITH o AS ({LATEST_ORDERS}),
a AS ({_AMBIGUOUS.format(table="order_versions",
                         cols="v.customer_name, v.status, v.total_amount, v.created_at")}),
r AS (SELECT o.id, o.customer_name, o.status, o.total_amount,
        list_sort(list_filter([
          CASE WHEN o.customer_name IS NULL THEN 'null_customer_name' END,
          CASE WHEN length(o.customer_name) > 255 THEN 'long_customer_name' END,
          CASE WHEN o.status NOT IN ('pending', 'completed', 'canceled') THEN 'bad_status' END,
          CASE WHEN abs(o.total_amount) >= 100000000 THEN 'amount_out_of_range' END,
          CASE WHEN a.id IS NOT NULL THEN 'ambiguous_version' END], lambda x: x IS NOT NULL)) AS violations
      FROM o LEFT JOIN a ON a.id = o.id)
SELECT * FROM r WHERE len(violations) > 0
"""

CHECK_ITEM_CONSTRAINTS = f"""
WITH i AS ({LATEST_ITEMS}),
a AS ({_AMBIGUOUS.format(table="item_versions",
                         cols="v.order_id, v.product_id, v.quantity, v.price, v.cost_price, v.created_at")}),
r AS (SELECT i.id, i.quantity, i.price, i.cost_price,
        list_sort(list_filter([
          CASE WHEN i.quantity < 0 OR i.quantity > 2147483647 THEN 'bad_quantity' END,
          CASE WHEN abs(i.price) >= 100000000 THEN 'price_out_of_range' END,
          CASE WHEN abs(i.cost_price) >= 100000000 THEN 'cost_out_of_range' END,
          CASE WHEN a.id IS NOT NULL THEN 'ambiguous_version' END], lambda x: x IS NOT NULL)) AS violations
      FROM i LEFT JOIN a ON a.id = i.id)
SELECT * FROM r WHERE len(violations) > 0
"""

CHECK_PRODUCT_CONSTRAINTS = f"""
WITH p AS ({LATEST_PRODUCTS}),
a AS ({_AMBIGUOUS.format(table="product_versions",
                         cols="v.name, v.description, v.price, v.cost_price, v.created_at")}),
r AS (SELECT p.id, p.name, p.price, p.cost_price,
        list_sort(list_filter([
          CASE WHEN p.name IS NULL THEN 'null_name' END,
          CASE WHEN length(p.name) > 255 THEN 'long_name' END,
          CASE WHEN abs(p.price) >= 100000000 THEN 'price_out_of_range' END,
          CASE WHEN abs(p.cost_price) >= 100000000 THEN 'cost_out_of_range' END,
          CASE WHEN a.id IS NOT NULL THEN 'ambiguous_version' END], lambda x: x IS NOT NULL)) AS violations
      FROM p LEFT JOIN a ON a.id = p.id)
SELECT * FROM r WHERE len(violations) > 0
"""

FIND_ORPHAN_ITEMS = f"""
WITH i AS ({LATEST_ITEMS})
SELECT * FROM (
  SELECT i.id, i.order_id, i.product_id,
    NOT EXISTS (SELECT 1 FROM order_versions o WHERE o.id = i.order_id) AS missing_order,
    NOT EXISTS (SELECT 1 FROM product_versions p WHERE p.id = i.product_id) AS missing_product
  FROM i) WHERE missing_order OR missing_product
"""

CASCADE_DELETE_ORDERS = f"""
WITH i AS ({LATEST_ITEMS}),
d AS (SELECT DISTINCT order_id FROM delete_requests
      WHERE order_id IS NOT NULL AND order_id IN (SELECT id FROM order_versions))
SELECT i.id, i.order_id FROM i WHERE i.order_id IN (SELECT order_id FROM d)
"""

RESTRICT_DELETE_PRODUCTS = f"""
WITH i AS ({LATEST_ITEMS}),
r AS (SELECT DISTINCT product_id FROM delete_requests WHERE product_id IS NOT NULL),
u AS (SELECT product_id, count(*) AS n FROM i GROUP BY product_id)
SELECT r.product_id,
  r.product_id IN (SELECT id FROM product_versions) AS "exists",
  CAST(coalesce(u.n, 0) AS BIGINT) AS referencing_items,
  coalesce(u.n, 0) > 0 AS blocked,
  (r.product_id IN (SELECT id FROM product_versions)) AND coalesce(u.n, 0) = 0 AS allowed
FROM r LEFT JOIN u ON u.product_id = r.product_id
"""

CDC_SNAPSHOT = f"""
WITH p AS ({LATEST_PRODUCTS})
SELECT 'products' AS table_name, id, 'r' AS op,
  {{'name': name, 'description': coalesce(description, ''), 'price': price,
    'cost_price': cost_price, 'created_at': created_at, 'updated_at': updated_at}} AS after
FROM p
"""

CDC_SCHEMA_HISTORY = """
WITH h AS (SELECT DISTINCT ON (kafka_offset) kafka_offset, payload FROM schema_history),
r AS (SELECT kafka_offset,
        json_extract_string(payload, '$.source.table') AS table_name,
        json_extract_string(payload, '$.ddl') AS ddl,
        json_extract_string(payload, '$.source.file') AS log_file,
        CAST(json_extract(payload, '$.source.pos') AS BIGINT) AS log_pos,
        make_timestamptz(CAST(json_extract(payload, '$.ts_ms') AS BIGINT) * 1000) AS event_ts
      FROM h)
SELECT *, CASE WHEN table_name IS NOT NULL THEN CAST(rank() OVER (PARTITION BY table_name
          ORDER BY log_file, log_pos) AS INTEGER) END AS version
FROM r
"""

RECORD_MIGRATIONS_DEFAULT = """
SELECT id, migration_name, applied_at FROM migration_history
UNION ALL
SELECT (SELECT max(id) FROM migration_history) + 1, 'initial_setup', now()
WHERE NOT EXISTS (SELECT 1 FROM migration_history WHERE migration_name = 'initial_setup')
"""

# The item table's net changes over the week before its newest change.
CDC_CHANGE_FEED = f"""
WITH b AS (SELECT max(updated_at) AS t2, max(updated_at) - INTERVAL 7 DAY AS t1 FROM item_versions),
snap AS (
  SELECT s, id, {{'order_id': order_id, 'product_id': product_id, 'quantity': quantity,
                 'price': price, 'cost_price': cost_price, 'created_at': created_at,
                 'updated_at': updated_at}} AS img
  FROM (SELECT s, v.*, row_number() OVER (PARTITION BY s, id ORDER BY updated_at DESC,
          kafka_timestamp DESC, quantity DESC, price DESC, cost_price DESC, order_id DESC,
          product_id DESC, created_at DESC) AS rn
        FROM (SELECT 'old' AS s, t1 AS t FROM b UNION ALL SELECT 'new', t2 FROM b) w
        JOIN item_versions v ON v.updated_at <= w.t) WHERE rn = 1)
SELECT coalesce(o.id, n.id) AS id,
  CASE WHEN o.id IS NULL THEN 'c' WHEN n.id IS NULL THEN 'd' ELSE 'u' END AS op,
  o.img AS before, n.img AS after
FROM (SELECT * FROM snap WHERE s = 'old') o
FULL OUTER JOIN (SELECT * FROM snap WHERE s = 'new') n ON o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL OR o.img IS DISTINCT FROM n.img
"""

# With as_of = the current date and data older than yesterday nothing is
# recomputed and the stored summary comes back unchanged.
DAILY_SALES_REFRESH = f"""
WITH o AS ({LATEST_ORDERS}), i AS ({LATEST_ITEMS}),
c AS (SELECT {_SALES_SELECT}
      FROM o JOIN i ON o.id = i.order_id
      WHERE o.status = 'completed'
        AND timezone('UTC', o.created_at) >= CAST(CAST(timezone('UTC', now()) AS DATE) - 1 AS TIMESTAMP)
      GROUP BY 1)
SELECT * FROM daily_sales_stats WHERE NOT EXISTS (SELECT 1 FROM c)
UNION ALL
SELECT * FROM daily_sales_stats
WHERE EXISTS (SELECT 1 FROM c) AND date < CAST(timezone('UTC', now()) AS DATE) - 1
UNION ALL
SELECT * FROM c
"""

ORDER_STATUS_TRANSITIONS = """
WITH v AS (SELECT DISTINCT * FROM order_versions),
s AS (SELECT *, lag(status) OVER (PARTITION BY id ORDER BY updated_at, kafka_timestamp, status,
        total_amount, customer_name NULLS FIRST, created_at) AS from_status FROM v)
SELECT CAST(timezone('UTC', updated_at) AS DATE) AS date, from_status, status AS to_status,
  CAST(count(*) AS BIGINT) AS transitions
FROM s WHERE from_status IS NOT NULL AND from_status <> status
GROUP BY 1, 2, 3
"""

BOUGHT_TOGETHER = f"""
WITH b AS (SELECT DISTINCT i.order_id, i.product_id FROM ({LATEST_ITEMS}) i
           JOIN ({LATEST_ORDERS}) o ON o.id = i.order_id WHERE o.status = 'completed'),
pairs AS (SELECT x.product_id, y.product_id AS companion_id, count(*) AS baskets_together
          FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY 1, 2),
sold AS (SELECT product_id, count(*) AS baskets FROM b GROUP BY 1)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id
           ORDER BY baskets_together DESC, companion_id) AS INT) AS rank,
       companion_id, baskets_together, baskets, baskets_together / baskets AS share
FROM pairs JOIN sold USING (product_id) QUALIFY rank <= 5
"""

DAILY_SUMMARY_AUDIT = f"""
WITH e AS ({DAILY_SALES_ALL_HISTORY}),
days AS (SELECT date FROM e UNION SELECT date FROM daily_sales_stats),
counted AS (
    SELECT d.date, (SELECT count(*) FROM daily_sales_stats s WHERE s.date = d.date) AS stored_rows,
        (SELECT count(*) FROM daily_sales_stats s JOIN e ON e.date = s.date
            AND e.total_orders = s.total_orders AND e.total_items_sold = s.total_items_sold
            AND e.total_revenue = s.total_revenue AND e.total_cost = s.total_cost
            AND e.total_profit = s.total_profit AND e.average_order_value = s.average_order_value
         WHERE s.date = d.date) AS matching_rows
    FROM days d)
SELECT c.date, stored_rows, matching_rows, e.total_revenue AS expected_revenue,
    CASE WHEN stored_rows = 0 THEN 'missing' WHEN e.date IS NULL THEN 'extra'
         WHEN stored_rows > 1 THEN 'repeated' WHEN matching_rows = 0 THEN 'stale' ELSE 'ok' END AS finding
FROM counted c LEFT JOIN e ON e.date = c.date
"""

# Product versions with one row per id and updated_at.
_PRODUCT_INSTANTS = """
SELECT * FROM product_versions QUALIFY row_number() OVER (PARTITION BY id, updated_at
    ORDER BY kafka_timestamp DESC, price DESC, cost_price DESC, name DESC, description DESC NULLS LAST,
             created_at DESC) = 1
"""

PRODUCT_HISTORY = f"""
WITH starts AS (
    SELECT * FROM ({_PRODUCT_INSTANTS}) v WINDOW w AS (PARTITION BY id ORDER BY updated_at)
    QUALIFY lag(id) OVER w IS NULL
        OR name IS DISTINCT FROM lag(name) OVER w OR description IS DISTINCT FROM lag(description) OVER w
        OR price IS DISTINCT FROM lag(price) OVER w OR cost_price IS DISTINCT FROM lag(cost_price) OVER w)
SELECT id, name, description, price, cost_price, updated_at AS valid_from,
    lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to,
    lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) IS NULL AS is_current
FROM starts
"""

SALES_FACT_TABLE = f"""
SELECT i.id, i.order_id, i.product_id, i.quantity, i.price, i.cost_price, o.customer_name, o.status,
    CAST(timezone('UTC', o.created_at) AS DATE) AS order_date, p.name AS product_name, p.price AS list_price,
    CAST(i.price * i.quantity AS DECIMAL(15,2)) AS revenue,
    CAST((i.price - i.cost_price) * i.quantity AS DECIMAL(15,2)) AS profit,
    CAST((p.price - i.price) * i.quantity AS DECIMAL(15,2)) AS discount
FROM ({LATEST_ITEMS}) i JOIN ({LATEST_ORDERS}) o ON o.id = i.order_id
ASOF LEFT JOIN ({_PRODUCT_INSTANTS}) p ON p.id = i.product_id AND i.created_at >= p.updated_at
"""

CUSTOMER_RETENTION = f"""
WITH bought AS (SELECT DISTINCT lower(trim(customer_name)) AS customer,
                       CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month
                FROM ({LATEST_ORDERS}) WHERE status = 'completed' AND trim(customer_name) <> ''),
     won AS (SELECT customer, min(month) AS cohort_month FROM bought GROUP BY customer),
     months AS (SELECT CAST(unnest(generate_series((SELECT min(month) FROM bought), (SELECT max(month) FROM bought),
                                                   INTERVAL 1 MONTH)) AS DATE) AS month)
SELECT w.cohort_month, m.month, count(DISTINCT w.customer) AS customers, count(DISTINCT b.customer) AS active,
       count(DISTINCT b.customer) / count(DISTINCT w.customer) AS retention
FROM won w JOIN months m ON m.month >= w.cohort_month LEFT JOIN bought b ON b.customer = w.customer AND b.month = m.month
GROUP BY ALL
"""

PRICE_CHANGE_EFFECT = f"""
WITH changes AS (SELECT id AS product_id, valid_from AS changed_at, lag(price) OVER (PARTITION BY id ORDER BY valid_from) AS old_price,
                        price AS new_price FROM ({PRODUCT_HISTORY})),
     sales AS (SELECT i.product_id, o.created_at, i.quantity, i.price * i.quantity AS revenue
               FROM ({LATEST_ITEMS}) i JOIN ({LATEST_ORDERS}) o ON o.id = i.order_id WHERE o.status = 'completed')
SELECT c.product_id, c.changed_at, c.old_price, c.new_price,
       CAST(coalesce(sum(s.quantity) FILTER (s.created_at < c.changed_at), 0) AS BIGINT) AS units_before,
       CAST(coalesce(sum(s.quantity) FILTER (s.created_at >= c.changed_at), 0) AS BIGINT) AS units_after,
       CAST(coalesce(sum(s.revenue) FILTER (s.created_at < c.changed_at), 0) AS DECIMAL(15,2)) AS revenue_before,
       CAST(coalesce(sum(s.revenue) FILTER (s.created_at >= c.changed_at), 0) AS DECIMAL(15,2)) AS revenue_after
FROM changes c LEFT JOIN sales s ON s.product_id = c.product_id
    AND s.created_at >= c.changed_at - INTERVAL 14 DAY AND s.created_at < c.changed_at + INTERVAL 14 DAY
WHERE c.old_price <> c.new_price
    AND c.changed_at - INTERVAL 14 DAY >= (SELECT min(created_at) FROM order_versions)
    AND c.changed_at + INTERVAL 14 DAY <= (SELECT max(created_at) FROM order_versions)
GROUP BY ALL
"""
