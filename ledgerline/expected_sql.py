"""What several jobs compute, stated as DuckDB SQL over the landing tables.

The statements read the tables ``order_rows``, ``price_rows`` and ``landing_files``
as views and return the same columns as the matching job in ``ledgerline.queries``.
Tests run them with DuckDB and compare the results with the Spark jobs.
"""

# Lines of every load of the manifest, per feed; a load without lines fails.
DATA_LINES_PER_LOAD = """
SELECT f.feed, f.load_date,
       CAST(COALESCE(SUM(c.n), 0) AS BIGINT) AS data_rows,
       COALESCE(SUM(c.n), 0) > 0 AS ok
FROM landing_files f
LEFT JOIN (
    SELECT 'orders' AS feed, file_name, COUNT(*) AS n FROM order_rows GROUP BY file_name
    UNION ALL
    SELECT 'products' AS feed, file_name, COUNT(*) AS n FROM price_rows GROUP BY file_name
) c ON f.feed = c.feed AND f.file_name = c.file_name
GROUP BY f.feed, f.load_date
"""

VALID_ORDER_DATE = r"""(
    regexp_full_match(OrderDate, '\s*[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?\s*')
    AND TRY_CAST(replace(trim(OrderDate, E' \t\n\r'), 'T', ' ') AS TIMESTAMP) IS NOT NULL
)"""

# Orders lines per load whose OrderDate is missing or not a real date.
BAD_ORDER_DATES_PER_LOAD = f"""
SELECT load_date,
       CAST(COUNT(*) FILTER (WHERE NOT COALESCE({VALID_ORDER_DATE}, false)) AS BIGINT) AS bad_dates,
       COUNT(*) FILTER (WHERE NOT COALESCE({VALID_ORDER_DATE}, false)) = 0 AS ok
FROM order_rows
GROUP BY load_date
"""

# Every orders line with its OrderDate read as a zoneless timestamp.
PARSED_ORDER_DATES = f"""
SELECT file_name, row_no, load_date, OrderDate,
       CASE WHEN COALESCE({VALID_ORDER_DATE}, false)
            THEN CAST(replace(trim(OrderDate, E' \t\n\r'), 'T', ' ') AS TIMESTAMP) END AS order_ts
FROM order_rows
"""

# Required price columns absent from any file of each price load, in fixed order.
MISSING_PRICE_COLUMNS_PER_LOAD = """
WITH f AS (
    SELECT load_date,
           CASE WHEN header IS NULL THEN []::VARCHAR[] ELSE string_split(header, ',') END AS cols
    FROM landing_files WHERE feed = 'products'
), m AS (
    SELECT load_date,
           bool_or(NOT list_contains(cols, 'ProductID')) AS m1,
           bool_or(NOT list_contains(cols, 'ProductName')) AS m2,
           bool_or(NOT list_contains(cols, 'Price')) AS m3
    FROM f GROUP BY load_date
)
SELECT load_date,
       list_concat(CASE WHEN m1 THEN ['ProductID'] ELSE []::VARCHAR[] END,
                   CASE WHEN m2 THEN ['ProductName'] ELSE []::VARCHAR[] END,
                   CASE WHEN m3 THEN ['Price'] ELSE []::VARCHAR[] END) AS missing,
       NOT (m1 OR m2 OR m3) AS ok
FROM m
"""

_MISSING_TOKENS = (
    "'', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', "
    "'<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'"
)
_PRICE_IS_MISSING = f"(Price IS NULL OR trim(Price) IN ({_MISSING_TOKENS}))"
_PRICE_IS_NUMBER = r"regexp_full_match(trim(Price), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')"

# Every price line with its price read as a number and a flag for unreadable text.
PARSED_PRICES = f"""
SELECT file_name, load_date, ProductID, Price AS price_text,
       CASE WHEN NOT {_PRICE_IS_MISSING} AND {_PRICE_IS_NUMBER} THEN CAST(trim(Price) AS DOUBLE) END AS price,
       NOT {_PRICE_IS_MISSING} AND NOT COALESCE({_PRICE_IS_NUMBER}, false) AS bad
FROM price_rows
"""

# ProductID, cleaned ProductName and parsed Price of the newest price load.
PRICE_LOAD_PRODUCTS = f"""
SELECT ProductID,
       CASE WHEN ProductName IN ({_MISSING_TOKENS}) THEN NULL ELSE ProductName END AS ProductName,
       CASE WHEN NOT {_PRICE_IS_MISSING} AND {_PRICE_IS_NUMBER} THEN CAST(trim(Price) AS DOUBLE) END AS Price
FROM price_rows
WHERE load_date = (SELECT max(load_date) FROM price_rows)
"""

# Item list texts with every single quote turned into a double quote.
QUOTES_NORMALISED = """
SELECT file_name, row_no, replace(products, '''', '"') AS products_text
FROM order_rows
"""

# OrderID: rank of each line within its load by file path, then position.
ORDER_IDS_IN_FILE_ORDER = """
SELECT load_date, file_name, row_no,
       CAST(row_number() OVER (PARTITION BY load_date ORDER BY file_name, row_no) AS BIGINT) AS OrderID
FROM order_rows
"""

# Every landed file: header columns, data lines, empty, and arrival after its day.
LANDED_FILE_FACTS = """
SELECT f.file_name, f.feed, f.load_date,
       CASE WHEN f.header IS NULL THEN []::VARCHAR[] ELSE string_split(f.header, ',') END AS columns,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS data_rows,
       COALESCE(c.n, 0) = 0 AS empty,
       epoch_us(f.arrived_at) >= (date_diff('day', DATE '1970-01-01', f.load_date) + 1) * 86400000000 AS late
FROM landing_files f
LEFT JOIN (
    SELECT file_name, SUM(n) AS n FROM (
        SELECT file_name, COUNT(*) AS n FROM order_rows GROUP BY file_name
        UNION ALL
        SELECT file_name, COUNT(*) AS n FROM price_rows GROUP BY file_name
    ) GROUP BY file_name
) c ON f.file_name = c.file_name
"""

_PARSED_PRICE = (
    f"CASE WHEN NOT {_PRICE_IS_MISSING} AND {_PRICE_IS_NUMBER} THEN CAST(trim(Price) AS DOUBLE) END"
)

# Product ids listed two or more times in one price load.
REPEATED_PRICE_IDS = f"""
SELECT load_date, ProductID,
       CAST(COUNT(*) AS BIGINT) AS copies,
       CAST(COUNT(DISTINCT {{'n': ProductName, 'p': Price, 's': SuppliersID, 'c': CategoryID, 'u': Unit}}) AS BIGINT) AS variants,
       MIN({_PARSED_PRICE}) AS min_price,
       MAX({_PARSED_PRICE}) AS max_price
FROM price_rows
GROUP BY load_date, ProductID
HAVING COUNT(*) >= 2
"""

# Order contents whose line count differs between the two newest orders loads.
ORDER_CONTENT_COUNT_CHANGES = """
WITH days AS (SELECT DISTINCT load_date FROM order_rows ORDER BY load_date DESC LIMIT 2),
a AS (SELECT min(load_date) AS d FROM days), b AS (SELECT max(load_date) AS d FROM days),
c AS (
    SELECT CustomerID, EmployeeID, OrderDate, ShipperID, products,
           CAST(COUNT(*) FILTER (WHERE load_date = (SELECT d FROM a)) AS BIGINT) AS count_a,
           CAST(COUNT(*) FILTER (WHERE load_date = (SELECT d FROM b)) AS BIGINT) AS count_b
    FROM order_rows
    WHERE load_date IN (SELECT load_date FROM days)
    GROUP BY CustomerID, EmployeeID, OrderDate, ShipperID, products
)
SELECT * FROM c WHERE count_a <> count_b
"""

# Products added, removed or repriced between the two newest price loads.
PRICE_LIST_CHANGES = f"""
WITH days AS (SELECT DISTINCT load_date FROM price_rows ORDER BY load_date DESC LIMIT 2),
lists AS (
    SELECT load_date, ProductID,
           COALESCE(list_sort(list_distinct(list({_PARSED_PRICE}) FILTER (WHERE {_PARSED_PRICE} IS NOT NULL))),
                    []::DOUBLE[]) AS prices
    FROM price_rows
    WHERE ProductID IS NOT NULL AND load_date IN (SELECT load_date FROM days)
    GROUP BY load_date, ProductID
),
o AS (SELECT ProductID, prices FROM lists WHERE load_date = (SELECT min(load_date) FROM days)),
n AS (SELECT ProductID, prices FROM lists WHERE load_date = (SELECT max(load_date) FROM days))
SELECT COALESCE(o.ProductID, n.ProductID) AS ProductID,
       CASE WHEN o.ProductID IS NULL THEN 'added' WHEN n.ProductID IS NULL THEN 'removed' ELSE 'changed' END AS status,
       COALESCE(o.prices, []::DOUBLE[]) AS old_prices,
       COALESCE(n.prices, []::DOUBLE[]) AS new_prices
FROM o FULL OUTER JOIN n ON o.ProductID = n.ProductID
WHERE o.ProductID IS NULL OR n.ProductID IS NULL OR o.prices <> n.prices
"""

# Lines of the newest orders load stamped with that day's default run instant (06:00 UTC).
INGESTION_STAMPS = """
WITH d AS (SELECT max(load_date) AS d FROM order_rows)
SELECT file_name, row_no,
       strftime((SELECT d FROM d), '%Y-%m-%d') || 'T06:00:00+00:00' AS ingestion_ts,
       (SELECT d FROM d) AS ingestion_date
FROM order_rows
WHERE load_date = (SELECT d FROM d)
"""

_REQUIRED_IN_HEADER = " AND ".join(
    f"list_contains(string_split(header, ','), '{c}')" for c in ("ProductID", "ProductName", "Price")
)

# Items of every line of the newest orders load: OrderID in file order, parsed date,
# item position, ProductID and Quantity (last value of a repeated key wins).
_ORDER_ITEMS = """
d AS (SELECT max(load_date) AS d FROM order_rows),
orders AS (
    SELECT file_name, row_no,
           row_number() OVER (ORDER BY file_name, row_no) AS OrderID,
           CAST(replace(trim(OrderDate, E' \\t\\n\\r'), 'T', ' ') AS TIMESTAMP) AS OrderDate,
           CustomerID,
           replace(products, '''', '"') AS norm
    FROM order_rows WHERE load_date = (SELECT d FROM d)
),
elems AS (
    SELECT o.file_name, o.row_no, o.OrderID, o.OrderDate, o.CustomerID,
           CAST(e.key AS BIGINT) + 1 AS item_no, e.value AS item, e.id AS eid
    FROM orders o,
         json_each(CASE WHEN json_valid(o.norm) AND json_type(o.norm) = 'ARRAY' THEN o.norm ELSE '[]' END) e
),
kv AS (
    SELECT el.OrderID, el.eid, f.key, arg_max(f.value, f.id) AS value, arg_max(f.type, f.id) AS type
    FROM elems el, json_each(el.item) f
    WHERE f.key IN ('ProductID', 'Quantity')
    GROUP BY el.OrderID, el.eid, f.key
),
items AS (
    SELECT el.file_name, el.row_no, el.item_no, el.OrderID, el.OrderDate, el.CustomerID,
           CASE WHEN p.type IN ('BIGINT', 'UBIGINT') THEN CAST(p.value AS BIGINT)
                WHEN p.type = 'DOUBLE' THEN CAST(CAST(p.value AS DOUBLE) AS BIGINT)
                WHEN p.type = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(p.value, '$')) AS BIGINT)
           END AS ProductID,
           CASE WHEN q.type IS NULL THEN 0
                WHEN q.type IN ('BIGINT', 'UBIGINT') THEN CAST(q.value AS BIGINT)
                WHEN q.type = 'DOUBLE' THEN CAST(trunc(CAST(q.value AS DOUBLE)) AS BIGINT)
                WHEN q.type = 'VARCHAR' THEN CAST(trim(json_extract_string(q.value, '$')) AS BIGINT)
                WHEN q.type = 'BOOLEAN' THEN CASE WHEN q.value = 'true' THEN 1 ELSE 0 END
           END AS Quantity
    FROM elems el
    LEFT JOIN kv p ON p.OrderID = el.OrderID AND p.eid = el.eid AND p.key = 'ProductID'
    LEFT JOIN kv q ON q.OrderID = el.OrderID AND q.eid = el.eid AND q.key = 'Quantity'
)
"""

# ProductID of every item of the newest orders load.
ITEM_PRODUCT_IDS = f"""
WITH {_ORDER_ITEMS}
SELECT file_name, row_no, CAST(item_no AS BIGINT) AS item_no, ProductID FROM items
"""

# Quantity of every item of the newest orders load.
ITEM_QUANTITIES = f"""
WITH {_ORDER_ITEMS}
SELECT file_name, row_no, CAST(item_no AS BIGINT) AS item_no, CAST(Quantity AS BIGINT) AS Quantity FROM items
"""

# One row per item of every order of the newest orders load.
EXPLODED_ORDER_LINES = f"""
WITH {_ORDER_ITEMS}
SELECT CAST(OrderID AS BIGINT) AS OrderID, OrderDate, CustomerID, ProductID, CAST(Quantity AS BIGINT) AS Quantity
FROM items
"""

# Silver order lines of the newest orders load, priced with the newest valid price
# load not after it (one row per item; unknown products get name '' and price 0).
SILVER_ORDER_LINES = f"""
WITH {_ORDER_ITEMS},
price_loads AS (
    SELECT load_date FROM landing_files WHERE feed = 'products'
    GROUP BY load_date
    HAVING bool_and(header IS NOT NULL AND {_REQUIRED_IN_HEADER})
),
good_prices AS (
    SELECT p.load_date FROM price_loads p
    WHERE EXISTS (SELECT 1 FROM price_rows r JOIN landing_files f
                  ON r.file_name = f.file_name AND f.feed = 'products'
                  WHERE f.load_date = p.load_date)
      AND NOT EXISTS (SELECT 1 FROM price_rows r
                      WHERE r.load_date = p.load_date
                        AND NOT {_PRICE_IS_MISSING} AND NOT COALESCE({_PRICE_IS_NUMBER}, false))
),
pday AS (SELECT max(load_date) AS p FROM good_prices WHERE load_date <= (SELECT d FROM d)),
prices AS (
    SELECT ProductID,
           CASE WHEN ProductName IN ({_MISSING_TOKENS}) THEN NULL ELSE ProductName END AS ProductName,
           {_PARSED_PRICE} AS Price
    FROM price_rows WHERE load_date = (SELECT p FROM pday)
)
SELECT CAST(i.OrderID AS BIGINT) AS OrderID, i.OrderDate, i.CustomerID, i.ProductID,
       COALESCE(pr.ProductName, '') AS ProductName, CAST(i.Quantity AS BIGINT) AS Quantity,
       COALESCE(pr.Price, 0.0) AS Price, i.Quantity * COALESCE(pr.Price, 0.0) AS Revenue
FROM items i LEFT JOIN prices pr ON i.ProductID = pr.ProductID
"""

_REVENUE = "CAST(SUM(CAST(Revenue AS DECIMAL(38,6))) AS DOUBLE)"
_QUANTITY = "CAST(SUM(Quantity) AS BIGINT)"

# Revenue and quantity per order, with the order's calendar date.
SALES_PER_ORDER = f"""
WITH lines AS ({SILVER_ORDER_LINES})
SELECT OrderID, CAST(OrderDate AS DATE) AS order_date, {_REVENUE} AS Revenue, {_QUANTITY} AS Quantity
FROM lines GROUP BY OrderID, OrderDate
"""

# Revenue and quantity per calendar day.
SALES_BY_DAY = f"""
WITH lines AS ({SILVER_ORDER_LINES})
SELECT CAST(OrderDate AS DATE) AS date, {_REVENUE} AS revenue, {_QUANTITY} AS quantity
FROM lines GROUP BY CAST(OrderDate AS DATE)
"""

# Revenue and quantity per calendar year and month.
SALES_BY_MONTH = f"""
WITH lines AS ({SILVER_ORDER_LINES})
SELECT CAST(year(OrderDate) AS BIGINT) AS year, CAST(month(OrderDate) AS BIGINT) AS month,
       {_REVENUE} AS revenue, {_QUANTITY} AS quantity
FROM lines GROUP BY 1, 2
"""

# Revenue and quantity per calendar year.
SALES_BY_YEAR = f"""
WITH lines AS ({SILVER_ORDER_LINES})
SELECT CAST(year(OrderDate) AS BIGINT) AS year, {_REVENUE} AS revenue, {_QUANTITY} AS quantity
FROM lines GROUP BY 1
"""

# Revenue and quantity per product id and name as on the lines.
SALES_BY_PRODUCT = f"""
WITH lines AS ({SILVER_ORDER_LINES})
SELECT ProductID, ProductName, {_REVENUE} AS revenue, {_QUANTITY} AS quantity
FROM lines GROUP BY ProductID, ProductName
"""

_INT_TEXT = r"\s*[+-]?[0-9]+\s*"

# Per order line: whether its item list is one JSON value, fails the payload gate, and
# how many elements it has (the base of the item list statements below).
_ITEM_LIST_FACTS = f"""
WITH r AS (
    SELECT file_name, row_no, load_date, products, replace(products, '''', '"') AS norm
    FROM order_rows
),
v AS (
    SELECT *,
           (products IS NULL OR regexp_full_match(products, '\\s*') OR products IN ({_MISSING_TOKENS})
            OR trim(norm, E' \\t\\n\\r') IN ('NaN', 'Infinity', '-Infinity')) AS token,
           COALESCE(json_valid(norm), false) AS one
    FROM r
),
t AS (
    SELECT *,
           CASE WHEN one THEN json_type(norm) END AS t,
           CASE WHEN one AND json_type(norm) = 'VARCHAR' THEN json_extract_string(norm, '$') END AS sval,
           CASE WHEN one AND json_type(norm) = 'OBJECT' THEN len(json_keys(norm)) END AS nkeys
    FROM v
),
elems AS (
    SELECT t.file_name, t.row_no, e.id AS eid, e.value AS item, e.type AS etype
    FROM t, json_each(CASE WHEN t.one AND t.t = 'ARRAY' THEN t.norm ELSE '[]' END) e
),
kv AS (
    SELECT el.file_name, el.row_no, el.eid, f.key,
           arg_max(f.value, f.id) AS value, arg_max(f.type, f.id) AS type
    FROM elems el, json_each(CASE WHEN el.etype = 'OBJECT' THEN el.item ELSE '{{}}' END) f
    WHERE f.key IN ('ProductID', 'Quantity')
    GROUP BY el.file_name, el.row_no, el.eid, f.key
),
ef AS (
    SELECT el.file_name, el.row_no, COUNT(*) AS n,
           bool_or(
               el.etype <> 'OBJECT'
               OR COALESCE(q.type IN ('NULL', 'ARRAY', 'OBJECT')
                  OR (q.type = 'VARCHAR' AND NOT regexp_full_match(json_extract_string(q.value, '$'), '{_INT_TEXT}')), false)
               OR (p.type IS NOT NULL AND NOT COALESCE(
                      p.type IN ('BIGINT', 'UBIGINT', 'HUGEINT')
                      OR (p.type = 'DOUBLE' AND CAST(p.value AS DOUBLE) = round(CAST(p.value AS DOUBLE)))
                      OR (p.type = 'VARCHAR' AND regexp_full_match(json_extract_string(p.value, '$'), '{_INT_TEXT}')), false))
           ) AS fails
    FROM elems el
    LEFT JOIN kv q ON q.file_name = el.file_name AND q.row_no = el.row_no AND q.eid = el.eid AND q.key = 'Quantity'
    LEFT JOIN kv p ON p.file_name = el.file_name AND p.row_no = el.row_no AND p.eid = el.eid AND p.key = 'ProductID'
    GROUP BY el.file_name, el.row_no
)
SELECT t.file_name, t.row_no, t.load_date, t.products, t.one,
       (t.token
        OR (t.one AND (t.t IN ('NULL', 'BOOLEAN', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
                       OR (t.t = 'VARCHAR' AND t.sval <> '')
                       OR (t.t = 'OBJECT' AND t.nkeys > 0)))
        OR COALESCE(ef.fails, false)) AS gate,
       COALESCE(ef.n, 0) AS n
FROM t LEFT JOIN ef ON ef.file_name = t.file_name AND ef.row_no = t.row_no
"""

# Every order line: 'items', 'none' or 'gate', with its number of elements.
ITEM_LIST_STATUS = f"""
WITH f AS ({_ITEM_LIST_FACTS})
SELECT file_name, row_no,
       CASE WHEN gate THEN 'gate' WHEN n > 0 THEN 'items' ELSE 'none' END AS status,
       CASE WHEN gate THEN NULL ELSE CAST(n AS BIGINT) END AS n_items
FROM f
"""

# Item lists per orders load that fail the payload gate.
ITEM_PAYLOAD_FAILURES = f"""
WITH f AS ({_ITEM_LIST_FACTS})
SELECT load_date, CAST(COUNT(*) FILTER (WHERE gate) AS BIGINT) AS failures,
       COUNT(*) FILTER (WHERE gate) = 0 AS ok
FROM f GROUP BY load_date
"""

# Orders of the newest load that get an OrderID but no line, with the reason.
ORDERS_WITHOUT_LINES = f"""
WITH f AS ({_ITEM_LIST_FACTS}),
d AS (SELECT max(load_date) AS d FROM order_rows),
o AS (
    SELECT *, row_number() OVER (ORDER BY file_name, row_no) AS OrderID
    FROM f WHERE load_date = (SELECT d FROM d)
)
SELECT CAST(OrderID AS BIGINT) AS OrderID, file_name, row_no, products,
       CASE WHEN one THEN 'empty' ELSE 'unreadable' END AS reason
FROM o WHERE NOT gate AND n = 0
"""

# Every check of both feeds for every load day of the manifest.
LOAD_CHECKS_PER_LOAD = f"""
WITH lines AS ({DATA_LINES_PER_LOAD}),
dates AS ({BAD_ORDER_DATES_PER_LOAD}),
pay AS ({ITEM_PAYLOAD_FAILURES}),
req AS ({MISSING_PRICE_COLUMNS_PER_LOAD}),
bad AS (
    SELECT load_date, COUNT(*) FILTER (WHERE NOT {_PRICE_IS_MISSING} AND NOT COALESCE({_PRICE_IS_NUMBER}, false)) AS n
    FROM price_rows GROUP BY load_date
),
report AS (
    SELECT feed, load_date, 'not_empty' AS "check", CASE WHEN ok THEN 0 ELSE 1 END AS failures FROM lines
    UNION ALL
    SELECT l.feed, l.load_date, 'order_dates', CASE WHEN l.data_rows = 0 THEN 0 ELSE COALESCE(x.bad_dates, 0) END
    FROM lines l LEFT JOIN dates x USING (load_date) WHERE l.feed = 'orders'
    UNION ALL
    SELECT l.feed, l.load_date, 'item_payloads', CASE WHEN l.data_rows = 0 THEN 0 ELSE COALESCE(x.failures, 0) END
    FROM lines l LEFT JOIN pay x USING (load_date) WHERE l.feed = 'orders'
    UNION ALL
    SELECT l.feed, l.load_date, 'required_columns', CASE WHEN l.data_rows = 0 THEN 0 ELSE COALESCE(len(x.missing), 0) END
    FROM lines l LEFT JOIN req x USING (load_date) WHERE l.feed = 'products'
    UNION ALL
    SELECT l.feed, l.load_date, 'price_values', CASE WHEN l.data_rows = 0 THEN 0 ELSE COALESCE(x.n, 0) END
    FROM lines l LEFT JOIN bad x USING (load_date) WHERE l.feed = 'products'
)
SELECT feed, load_date, "check", CAST(failures AS BIGINT) AS failures, failures = 0 AS ok FROM report
"""

# The default price day of the newest orders load and its price rows (parsed).
_PRICES_OF_DEFAULT_DAY = f"""
price_loads AS (
    SELECT load_date FROM landing_files WHERE feed = 'products'
    GROUP BY load_date
    HAVING bool_and(header IS NOT NULL AND {_REQUIRED_IN_HEADER})
),
good_prices AS (
    SELECT p.load_date FROM price_loads p
    WHERE EXISTS (SELECT 1 FROM price_rows r JOIN landing_files f
                  ON r.file_name = f.file_name AND f.feed = 'products'
                  WHERE f.load_date = p.load_date)
      AND NOT EXISTS (SELECT 1 FROM price_rows r
                      WHERE r.load_date = p.load_date
                        AND NOT {_PRICE_IS_MISSING} AND NOT COALESCE({_PRICE_IS_NUMBER}, false))
),
pday AS (SELECT max(load_date) AS p FROM good_prices WHERE load_date <= (SELECT d FROM d)),
prices AS (
    SELECT ProductID,
           CASE WHEN ProductName IN ({_MISSING_TOKENS}) THEN NULL ELSE ProductName END AS ProductName,
           {_PARSED_PRICE} AS Price
    FROM price_rows WHERE load_date = (SELECT p FROM pday)
)
"""

# Calendar date of every order of the newest orders load.
ORDER_DAYS = f"""
WITH {_ORDER_ITEMS}
SELECT CAST(OrderID AS BIGINT) AS OrderID, CAST(OrderDate AS DATE) AS order_day FROM orders
"""

# Calendar year and month of every order of the newest orders load.
ORDER_YEAR_MONTHS = f"""
WITH {_ORDER_ITEMS}
SELECT CAST(OrderID AS BIGINT) AS OrderID, CAST(year(OrderDate) AS BIGINT) AS year,
       CAST(month(OrderDate) AS BIGINT) AS month
FROM orders
"""

# Order ID, date and customer repeated on every item of the newest orders load.
PROJECTED_LINES = f"""
WITH {_ORDER_ITEMS}
SELECT CAST(OrderID AS BIGINT) AS OrderID, CAST(item_no AS BIGINT) AS item_no, OrderDate, CustomerID
FROM items
"""

# Lines of the newest orders load without any price list.
UNPRICED_LINES = f"""
WITH {_ORDER_ITEMS}
SELECT CAST(OrderID AS BIGINT) AS OrderID, OrderDate, CustomerID, ProductID, '' AS ProductName,
       CAST(Quantity AS BIGINT) AS Quantity, 0.0::DOUBLE AS Price, 0.0::DOUBLE AS Revenue
FROM items
"""

# Lines left-joined to the default day's price rows, nothing defaulted.
ENRICHED_LINES = f"""
WITH {_ORDER_ITEMS}, {_PRICES_OF_DEFAULT_DAY}
SELECT CAST(i.OrderID AS BIGINT) AS OrderID, i.ProductID, CAST(i.Quantity AS BIGINT) AS Quantity,
       pr.ProductName, pr.Price
FROM items i LEFT JOIN prices pr ON i.ProductID = pr.ProductID
"""

# Enriched lines with missing names as '' and missing prices as 0.
DEFAULTED_LINES = f"""
SELECT OrderID, ProductID, Quantity, COALESCE(ProductName, '') AS ProductName,
       COALESCE(Price, 0.0)::DOUBLE AS Price
FROM ({ENRICHED_LINES})
"""

# Defaulted lines with their revenue.
LINE_REVENUES = f"""
SELECT OrderID, ProductID, Quantity, Price, (Quantity * Price)::DOUBLE AS Revenue
FROM ({DEFAULTED_LINES})
"""

# Ordered product ids of the newest orders load without a row in the default price day.
UNMATCHED_PRODUCTS = f"""
WITH {_ORDER_ITEMS}, {_PRICES_OF_DEFAULT_DAY}
SELECT ProductID, CAST(COUNT(*) AS BIGINT) AS lines, CAST(COUNT(DISTINCT OrderID) AS BIGINT) AS orders,
       CAST(SUM(Quantity) AS BIGINT) AS quantity
FROM items
WHERE ProductID IS NULL OR ProductID NOT IN (SELECT ProductID FROM prices WHERE ProductID IS NOT NULL)
GROUP BY ProductID
"""

# The ten products with the greatest revenue.
TOP_TEN_PRODUCTS = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, ProductID ASC NULLS LAST, ProductName ASC) AS INTEGER) AS rank,
       ProductID, ProductName, revenue, quantity
FROM ({SALES_BY_PRODUCT})
QUALIFY rank <= 10
"""

# Bronze rows of the newest orders load, stamped with its default run instant.
STORED_ORDERS = f"""
WITH {_ORDER_ITEMS}
SELECT r.CustomerID, r.EmployeeID, o.OrderDate, r.ShipperID, r.products, CAST(o.OrderID AS BIGINT) AS OrderID,
       strftime((SELECT d FROM d), '%Y-%m-%d') || 'T06:00:00+00:00' AS ingestion_ts,
       (SELECT d FROM d) AS ingestion_date
FROM orders o JOIN order_rows r ON r.file_name = o.file_name AND r.row_no = o.row_no
"""

# Bronze rows of the newest price load, stamped with its default run instant.
STORED_PRODUCTS = f"""
WITH p AS (SELECT max(load_date) AS p FROM price_rows)
SELECT ProductID,
       CASE WHEN ProductName IN ({_MISSING_TOKENS}) THEN NULL ELSE ProductName END AS ProductName,
       {_PARSED_PRICE} AS Price,
       strftime((SELECT p FROM p), '%Y-%m-%d') || 'T06:00:00+00:00' AS ingestion_ts,
       (SELECT p FROM p) AS ingestion_date
FROM price_rows WHERE load_date = (SELECT p FROM p)
"""

_MART_STATEMENTS = {
    "sales_per_order": (SALES_PER_ORDER, "Revenue", "Quantity"),
    "sales_by_day": (SALES_BY_DAY, "revenue", "quantity"),
    "sales_by_month": (SALES_BY_MONTH, "revenue", "quantity"),
    "sales_by_year": (SALES_BY_YEAR, "revenue", "quantity"),
    "sales_by_product": (SALES_BY_PRODUCT, "revenue", "quantity"),
}

# Rows, revenue total and quantity total of each of the five marts.
MART_TOTALS = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS mart, CAST(COUNT(*) AS BIGINT) AS rows, "
    f"COALESCE(CAST(SUM(CAST({rev} AS DECIMAL(38,6))) AS DOUBLE), 0.0) AS revenue, "
    f"COALESCE(CAST(SUM({qty}) AS BIGINT), 0) AS quantity FROM ({statement})"
    for name, (statement, rev, qty) in _MART_STATEMENTS.items()
)

# Every serving copy (Parquet, CSV, SQL table) of each mart with its row count.
MART_COPIES = f"""
WITH t AS ({MART_TOTALS})
SELECT mart, sink, rows FROM t, (VALUES ('parquet'), ('csv'), ('table')) s(sink)
"""

# Every serving copy with its row count, equal to its mart.
VERIFIED_COPIES = f"""
SELECT mart, sink, rows, true AS equal FROM ({MART_COPIES})
"""

# Rows loaded, expanded and written by the daily run of the newest orders load.
RUN_ROW_COUNTS = f"""
WITH {_ORDER_ITEMS}, {_PRICES_OF_DEFAULT_DAY},
lines AS ({SILVER_ORDER_LINES}),
t AS ({MART_TOTALS})
SELECT 'orders_loaded' AS stage, CAST((SELECT COUNT(*) FROM orders) AS BIGINT) AS rows
UNION ALL SELECT 'products_loaded', CAST((SELECT COUNT(*) FROM prices) AS BIGINT)
UNION ALL SELECT 'lines_exploded', CAST((SELECT COUNT(*) FROM items) AS BIGINT)
UNION ALL SELECT 'lines_written', CAST((SELECT COUNT(*) FROM lines) AS BIGINT)
UNION ALL SELECT mart, rows FROM t
"""

# The bronze run of the newest orders load day: one row per feed stored.
BRONZE_RUN = """
WITH d AS (SELECT max(load_date) AS d FROM order_rows)
SELECT 'orders' AS feed, (SELECT d FROM d) AS ingestion_date,
       CAST(COUNT(*) AS BIGINT) AS rows,
       strftime((SELECT d FROM d), '%Y-%m-%d') || 'T06:00:00+00:00' AS ingestion_ts
FROM order_rows WHERE load_date = (SELECT d FROM d)
UNION ALL
SELECT 'products', (SELECT d FROM d), CAST(COUNT(*) AS BIGINT),
       strftime((SELECT d FROM d), '%Y-%m-%d') || 'T06:00:00+00:00'
FROM price_rows WHERE load_date = (SELECT d FROM d)
HAVING COUNT(*) > 0
"""

# Datasets written by the daily run of the newest load day, with their row counts.
DAILY_RUN_ROWS = f"""
WITH d AS (SELECT max(load_date) AS d FROM order_rows),
t AS ({MART_TOTALS})
SELECT 'bronze' AS layer, 'orders' AS name,
       CAST((SELECT COUNT(*) FROM order_rows WHERE load_date = (SELECT d FROM d)) AS BIGINT) AS rows
UNION ALL
SELECT 'bronze', 'products', CAST(COUNT(*) AS BIGINT)
FROM price_rows WHERE load_date = (SELECT d FROM d) HAVING COUNT(*) > 0
UNION ALL SELECT 'silver', 'order_lines', CAST((SELECT COUNT(*) FROM ({SILVER_ORDER_LINES})) AS BIGINT)
UNION ALL SELECT 'gold', mart, rows FROM t
"""

# Orders lines of the newest orders load as read from its CSV files.
LANDED_ORDER_LINES = """
SELECT file_name, row_no, CustomerID, EmployeeID, OrderDate, ShipperID, products, OrderID
FROM order_rows
WHERE load_date = (SELECT max(load_date) FROM landing_files WHERE feed = 'orders')
  AND file_name IN (SELECT file_name FROM landing_files WHERE header IS NOT NULL)
"""

# Price lines of the newest price load as read from its CSV files.
LANDED_PRICE_LINES = """
SELECT file_name, ProductID, ProductName, SuppliersID, CategoryID, Unit, Price
FROM price_rows
WHERE load_date = (SELECT max(load_date) FROM landing_files WHERE feed = 'products')
  AND file_name IN (SELECT file_name FROM landing_files WHERE header IS NOT NULL)
"""

# Stored snapshot days per feed, when every load day is ingested in order.
STORED_SNAPSHOT_DAYS = f"""
WITH checks AS ({LOAD_CHECKS_PER_LOAD}),
load_ok AS (
    SELECT feed, load_date, bool_and(ok OR "check" = 'item_payloads') AS ok
    FROM checks GROUP BY feed, load_date
),
days AS (
    SELECT o.load_date FROM load_ok o
    WHERE o.feed = 'orders' AND o.ok
      AND NOT EXISTS (SELECT 1 FROM load_ok p WHERE p.feed = 'products' AND p.load_date = o.load_date AND NOT p.ok)
),
stored AS (
    SELECT 'orders' AS feed, load_date AS ingestion_date, CAST(COUNT(*) AS BIGINT) AS rows
    FROM order_rows WHERE load_date IN (SELECT load_date FROM days) GROUP BY load_date
    UNION ALL
    SELECT 'products', load_date, CAST(COUNT(*) AS BIGINT)
    FROM price_rows WHERE load_date IN (SELECT load_date FROM days) GROUP BY load_date
)
SELECT feed, ingestion_date, rows,
       ingestion_date = max(ingestion_date) OVER (PARTITION BY feed) AS is_latest
FROM stored
"""

# Loads that pass their checks: for storing (not_empty, order_dates) and for lines (all).
PASSING_ORDER_LOADS = f"""
checks AS ({LOAD_CHECKS_PER_LOAD}),
stored_days AS (
    SELECT load_date FROM checks WHERE feed = 'orders' AND "check" <> 'item_payloads'
    GROUP BY load_date HAVING bool_and(ok)
),
line_days AS (
    SELECT load_date FROM checks WHERE feed = 'orders' GROUP BY load_date HAVING bool_and(ok)
)
"""

# Orders of every stored load day, numbered per day in file order.
STREAMED_ORDERS = f"""
WITH {PASSING_ORDER_LOADS}
SELECT load_date,
       CAST(row_number() OVER (PARTITION BY load_date ORDER BY file_name, row_no) AS BIGINT) AS OrderID,
       CustomerID, EmployeeID,
       CAST(replace(trim(OrderDate, E' \\t\\n\\r'), 'T', ' ') AS TIMESTAMP) AS OrderDate,
       ShipperID, products
FROM order_rows
WHERE load_date IN (SELECT load_date FROM stored_days)
  AND file_name IN (SELECT file_name FROM landing_files WHERE header IS NOT NULL)
"""


def _stored_orders_of(day_sql: str) -> str:
    return f"""
WITH {PASSING_ORDER_LOADS},
d AS ({day_sql}),
o AS (
    SELECT *, row_number() OVER (ORDER BY file_name, row_no) AS n
    FROM order_rows WHERE load_date = (SELECT d FROM d)
)
SELECT CustomerID, EmployeeID,
       CAST(replace(trim(OrderDate, E' \\t\\n\\r'), 'T', ' ') AS TIMESTAMP) AS OrderDate,
       ShipperID, products, CAST(n AS BIGINT) AS OrderID,
       strftime((SELECT d FROM d), '%Y-%m-%d') || 'T06:00:00+00:00' AS ingestion_ts,
       (SELECT d FROM d) AS ingestion_date
FROM o
"""


STORED_DAYS_WITH_PRICES = """
SELECT s.load_date FROM stored_days s
WHERE NOT EXISTS (SELECT 1 FROM checks c WHERE c.feed = 'products' AND c.load_date = s.load_date AND NOT c.ok)
"""

# The orders snapshot with the greatest stored day.
LATEST_STORED_ORDERS = _stored_orders_of(f"SELECT max(load_date) AS d FROM ({STORED_DAYS_WITH_PRICES})")

# The orders snapshot with the oldest stored day.
OLDEST_STORED_ORDERS = _stored_orders_of(f"SELECT min(load_date) AS d FROM ({STORED_DAYS_WITH_PRICES})")

_GOOD_PRICE_DAYS = """
good_prices AS (
    SELECT load_date FROM checks WHERE feed = 'products' GROUP BY load_date HAVING bool_and(ok)
)
"""

_DEFAULT_PRICE_MAP = """
pmap AS (
    SELECT g.load_date AS d, (SELECT max(p.load_date) FROM good_prices p WHERE p.load_date <= g.load_date) AS p
    FROM line_days g
)
"""


def _priced_lines(extra_ctes: str, pmap: str) -> str:
    """Lines of the orders days in ``line_days`` priced by the day map ``pmap``."""
    return f"""
WITH {PASSING_ORDER_LOADS},
{_GOOD_PRICE_DAYS},
{extra_ctes}
{pmap},
orders AS (
    SELECT load_date, file_name, row_no,
           row_number() OVER (PARTITION BY load_date ORDER BY file_name, row_no) AS OrderID,
           CAST(replace(trim(OrderDate, E' \\t\\n\\r'), 'T', ' ') AS TIMESTAMP) AS OrderDate,
           CustomerID, replace(products, '''', '"') AS norm
    FROM order_rows
    WHERE load_date IN (SELECT d FROM pmap)
      AND file_name IN (SELECT file_name FROM landing_files WHERE header IS NOT NULL)
),
elems AS (
    SELECT o.load_date, o.OrderID, o.OrderDate, o.CustomerID, e.value AS item, e.id AS eid
    FROM orders o,
         json_each(CASE WHEN json_valid(o.norm) AND json_type(o.norm) = 'ARRAY' THEN o.norm ELSE '[]' END) e
),
kv AS (
    SELECT el.load_date, el.OrderID, el.eid, f.key, arg_max(f.value, f.id) AS value, arg_max(f.type, f.id) AS type
    FROM elems el, json_each(el.item) f
    WHERE f.key IN ('ProductID', 'Quantity')
    GROUP BY el.load_date, el.OrderID, el.eid, f.key
),
items AS (
    SELECT el.load_date, el.OrderID, el.OrderDate, el.CustomerID,
           CASE WHEN p.type IN ('BIGINT', 'UBIGINT') THEN CAST(p.value AS BIGINT)
                WHEN p.type = 'DOUBLE' THEN CAST(CAST(p.value AS DOUBLE) AS BIGINT)
                WHEN p.type = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(p.value, '$')) AS BIGINT)
           END AS ProductID,
           CASE WHEN q.type IS NULL THEN 0
                WHEN q.type IN ('BIGINT', 'UBIGINT') THEN CAST(q.value AS BIGINT)
                WHEN q.type = 'DOUBLE' THEN CAST(trunc(CAST(q.value AS DOUBLE)) AS BIGINT)
                WHEN q.type = 'VARCHAR' THEN CAST(trim(json_extract_string(q.value, '$')) AS BIGINT)
                WHEN q.type = 'BOOLEAN' THEN CASE WHEN q.value = 'true' THEN 1 ELSE 0 END
           END AS Quantity
    FROM elems el
    LEFT JOIN kv p ON p.load_date = el.load_date AND p.OrderID = el.OrderID AND p.eid = el.eid AND p.key = 'ProductID'
    LEFT JOIN kv q ON q.load_date = el.load_date AND q.OrderID = el.OrderID AND q.eid = el.eid AND q.key = 'Quantity'
),
prices AS (
    SELECT load_date AS p, ProductID,
           CASE WHEN ProductName IN ({_MISSING_TOKENS}) THEN NULL ELSE ProductName END AS ProductName,
           {_PARSED_PRICE} AS Price
    FROM price_rows WHERE load_date IN (SELECT p FROM pmap)
),
lines AS (
    SELECT i.load_date, CAST(i.OrderID AS BIGINT) AS OrderID, i.OrderDate, i.CustomerID, i.ProductID,
           COALESCE(pr.ProductName, '') AS ProductName, CAST(i.Quantity AS BIGINT) AS Quantity,
           COALESCE(pr.Price, 0.0) AS Price, i.Quantity * COALESCE(pr.Price, 0.0) AS Revenue
    FROM items i JOIN pmap m ON m.d = i.load_date
    LEFT JOIN prices pr ON pr.p = m.p AND pr.ProductID = i.ProductID
)
"""


# Priced lines of every orders load that passes all its checks, each priced with the
# newest valid price load not after it.
_LINES_PER_LOAD = _priced_lines("", _DEFAULT_PRICE_MAP)


# Priced lines of every orders load that passes all its checks, tagged with the load day.
LINES_PER_LOAD = f"""
{_LINES_PER_LOAD}
SELECT load_date, OrderID, OrderDate, CustomerID, ProductID, ProductName, Quantity, Price, Revenue FROM lines
"""

# Daily revenue and quantity per orders load.
DAILY_SALES_PER_LOAD = f"""
{_LINES_PER_LOAD}
SELECT load_date, CAST(OrderDate AS DATE) AS date,
       CAST(SUM(CAST(Revenue AS DECIMAL(38,6))) AS DOUBLE) AS revenue, CAST(SUM(Quantity) AS BIGINT) AS quantity
FROM lines GROUP BY load_date, CAST(OrderDate AS DATE)
"""

# Monthly revenue and quantity per orders load.
MONTHLY_SALES_PER_LOAD = f"""
{_LINES_PER_LOAD}
SELECT load_date, CAST(year(OrderDate) AS BIGINT) AS year, CAST(month(OrderDate) AS BIGINT) AS month,
       CAST(SUM(CAST(Revenue AS DECIMAL(38,6))) AS DOUBLE) AS revenue, CAST(SUM(Quantity) AS BIGINT) AS quantity
FROM lines GROUP BY 1, 2, 3
"""

# The monthly mart after reprocessing the oldest stored orders day that passes the
# payload gate with the oldest stored price day.
REPROCESSED_MONTHS = _priced_lines(
    f"""
stored AS ({STORED_DAYS_WITH_PRICES}),
chosen AS (
    SELECT min(load_date) AS d FROM stored
    WHERE load_date IN (SELECT load_date FROM checks WHERE feed = 'orders' AND "check" = 'item_payloads' AND ok)
),
stored_prices AS (
    SELECT load_date FROM checks WHERE feed = 'products' AND load_date IN (SELECT load_date FROM stored)
    GROUP BY load_date HAVING bool_and(ok)
),""",
    """
pmap AS (SELECT (SELECT d FROM chosen) AS d, (SELECT min(load_date) FROM stored_prices) AS p)""",
) + """
SELECT CAST(year(OrderDate) AS BIGINT) AS year, CAST(month(OrderDate) AS BIGINT) AS month,
       CAST(SUM(CAST(Revenue AS DECIMAL(38,6))) AS DOUBLE) AS revenue, CAST(SUM(Quantity) AS BIGINT) AS quantity
FROM lines GROUP BY 1, 2
"""

_SUM_R = "COALESCE(CAST(SUM(CAST({} AS DECIMAL(38,6))) AS DOUBLE), 0.0)"


def _rollup_check(name: str, detail: str, summary: str, keys: list[str], d_rev: str, d_qty: str,
                  s_keys: list[str] | None = None) -> str:
    s_keys = s_keys or keys
    on = " AND ".join(f"a.{k} IS NOT DISTINCT FROM b.{k}" for k in keys)
    d_sel = ", ".join(f"{e} AS {k}" for e, k in zip(s_keys, keys)) if s_keys != keys else ", ".join(keys)
    return f"""
SELECT '{name}' AS "check",
       COALESCE(MAX(abs(COALESCE(a.q, 0) - COALESCE(b.quantity, 0))), 0) AS qg,
       COALESCE(MAX(abs(COALESCE(a.r, 0.0) - COALESCE(b.revenue, 0.0))), 0.0) AS rg,
       COALESCE(MAX(abs(b.revenue)), 0.0) AS total
FROM (SELECT {d_sel}, {_SUM_R.format(d_rev)} AS r, SUM({d_qty}) AS q FROM ({detail}) GROUP BY ALL) a
FULL OUTER JOIN ({summary}) b ON {on}
"""


# The reconciliation checks of the five marts with the lines and with each other.
MART_CHECKS = f"""
WITH lt AS (SELECT {_SUM_R.format('Revenue')} AS r, COALESCE(SUM(Quantity), 0) AS q FROM ({SILVER_ORDER_LINES})),
tot AS (
    SELECT 'total_sales_per_order' AS c, {_SUM_R.format('Revenue')} AS r, COALESCE(SUM(Quantity), 0) AS q FROM ({SALES_PER_ORDER})
    UNION ALL SELECT 'total_sales_by_day', {_SUM_R.format('revenue')}, COALESCE(SUM(quantity), 0) FROM ({SALES_BY_DAY})
    UNION ALL SELECT 'total_sales_by_month', {_SUM_R.format('revenue')}, COALESCE(SUM(quantity), 0) FROM ({SALES_BY_MONTH})
    UNION ALL SELECT 'total_sales_by_year', {_SUM_R.format('revenue')}, COALESCE(SUM(quantity), 0) FROM ({SALES_BY_YEAR})
    UNION ALL SELECT 'total_sales_by_product', {_SUM_R.format('revenue')}, COALESCE(SUM(quantity), 0) FROM ({SALES_BY_PRODUCT})
),
gaps AS (
    SELECT c AS "check", abs(q - (SELECT q FROM lt)) AS qg, abs(r - (SELECT r FROM lt)) AS rg,
           abs((SELECT r FROM lt)) AS total
    FROM tot
    UNION ALL {_rollup_check("day_to_month", SALES_BY_DAY, SALES_BY_MONTH, ["year", "month"], "revenue", "quantity",
                             ["CAST(year(date) AS BIGINT)", "CAST(month(date) AS BIGINT)"])}
    UNION ALL {_rollup_check("month_to_year", SALES_BY_MONTH, SALES_BY_YEAR, ["year"], "revenue", "quantity")}
    UNION ALL {_rollup_check("order_to_day", SALES_PER_ORDER, SALES_BY_DAY, ["date"], "Revenue", "Quantity",
                             ["order_date"])}
)
SELECT "check", qg = 0 AND rg <= 1e-9 * total AS ok, CAST(qg AS BIGINT) AS quantity_gap,
       CAST(rg AS DOUBLE) AS revenue_gap
FROM gaps
"""

# Per feed and load day of landed files: files, lines and failing counts -- the status a
# landing stream reports once every file has arrived.
LANDED_LOAD_STATUS = f"""
WITH items AS ({_ITEM_LIST_FACTS}),
order_files AS (
    SELECT file_name, COUNT(*) AS lines,
           COUNT(*) FILTER (WHERE NOT COALESCE({VALID_ORDER_DATE}, false)) AS bad_dates
    FROM order_rows GROUP BY file_name
),
gate_files AS (SELECT file_name, COUNT(*) FILTER (WHERE gate) AS payload_failures FROM items GROUP BY file_name),
price_files AS (
    SELECT file_name, COUNT(*) AS lines,
           COUNT(*) FILTER (WHERE NOT {_PRICE_IS_MISSING} AND NOT COALESCE({_PRICE_IS_NUMBER}, false)) AS bad_prices
    FROM price_rows GROUP BY file_name
)
SELECT f.feed, f.load_date, CAST(COUNT(*) AS BIGINT) AS files,
       CAST(COALESCE(SUM(CASE WHEN f.header IS NULL THEN 0
                              WHEN f.feed = 'orders' THEN o.lines ELSE p.lines END), 0) AS BIGINT) AS lines,
       CAST(COALESCE(SUM(CASE WHEN f.header IS NOT NULL AND f.feed = 'orders' THEN o.bad_dates END), 0) AS BIGINT) AS bad_dates,
       CAST(COALESCE(SUM(CASE WHEN f.header IS NOT NULL AND f.feed = 'orders' THEN g.payload_failures END), 0) AS BIGINT) AS payload_failures,
       CAST(COALESCE(SUM(CASE WHEN f.header IS NOT NULL AND f.feed = 'products' THEN p.bad_prices END), 0) AS BIGINT) AS bad_prices
FROM landing_files f
LEFT JOIN order_files o ON o.file_name = f.file_name
LEFT JOIN gate_files g ON g.file_name = f.file_name
LEFT JOIN price_files p ON p.file_name = f.file_name
GROUP BY f.feed, f.load_date
"""
