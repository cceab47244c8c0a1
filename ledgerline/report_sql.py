"""What the reports on customers, products and data quality compute, as DuckDB SQL.

Tests compare the statements with the Spark jobs of the same purpose.
"""

from ledgerline.expected_sql import EXPLODED_ORDER_LINES, PARSED_PRICES, SILVER_ORDER_LINES

_MONTH = "year(OrderDate) * 12 + month(OrderDate) - 1"

# Customers and revenue per month of first order and months since.
COHORT_MONTHS = f"""
WITH lines AS (SELECT *, {_MONTH} AS m FROM ({SILVER_ORDER_LINES}) WHERE CustomerID IS NOT NULL),
cohorts AS (SELECT CustomerID, min(m) AS c FROM lines GROUP BY CustomerID)
SELECT CAST(c // 12 AS BIGINT) AS cohort_year, CAST(c % 12 + 1 AS BIGINT) AS cohort_month,
       CAST(m - c AS BIGINT) AS months_later, COUNT(DISTINCT CustomerID) AS customers,
       CAST(SUM(CAST(Revenue AS DECIMAL(38,6))) AS DOUBLE) AS revenue
FROM lines JOIN cohorts USING (CustomerID) GROUP BY c, m
"""

# Runs of loads in which an order's content has the same number of lines.
ORDER_CONTENT_RUNS = """
WITH days AS (SELECT load_date, row_number() OVER (ORDER BY load_date) AS i FROM (SELECT DISTINCT load_date FROM order_rows)),
c AS (
    SELECT CustomerID, EmployeeID, OrderDate, ShipperID, products, load_date, COUNT(*) AS copies
    FROM order_rows GROUP BY ALL
),
marked AS (
    SELECT c.*, i, lag(i) OVER w IS DISTINCT FROM i - 1 OR lag(copies) OVER w IS DISTINCT FROM copies AS begins
    FROM c JOIN days USING (load_date)
    WINDOW w AS (PARTITION BY CustomerID, EmployeeID, OrderDate, ShipperID, products ORDER BY i)
),
runs AS (
    SELECT *, SUM(CAST(begins AS INT)) OVER (
        PARTITION BY CustomerID, EmployeeID, OrderDate, ShipperID, products ORDER BY i) AS run
    FROM marked
)
SELECT CustomerID, EmployeeID, OrderDate, ShipperID, products, copies, min(load_date) AS valid_from,
       nullif(max(load_date), (SELECT max(load_date) FROM order_rows)) AS valid_to
FROM runs GROUP BY CustomerID, EmployeeID, OrderDate, ShipperID, products, copies, run
"""

# Pairs of products in the same orders.
PRODUCT_PAIRS = f"""
WITH held AS (SELECT DISTINCT OrderID, ProductID FROM ({EXPLODED_ORDER_LINES}) WHERE ProductID IS NOT NULL),
per_product AS (SELECT ProductID, COUNT(*) AS n FROM held GROUP BY ProductID),
pairs AS (
    SELECT a.ProductID AS a, b.ProductID AS b, COUNT(*) AS n
    FROM held a JOIN held b ON a.OrderID = b.OrderID AND a.ProductID < b.ProductID GROUP BY 1, 2
)
SELECT a AS product_a, b AS product_b, pairs.n AS orders_both, x.n AS orders_a, y.n AS orders_b,
       pairs.n::DOUBLE * (SELECT COUNT(DISTINCT OrderID) FROM held) / x.n / y.n AS lift
FROM pairs JOIN per_product x ON x.ProductID = a JOIN per_product y ON y.ProductID = b
"""

# Monthly revenue of the newest orders under the two newest price loads.
MONTHS_UNDER_TWO_PRICE_LISTS = f"""
WITH days AS (SELECT DISTINCT load_date FROM price_rows ORDER BY load_date DESC LIMIT 2),
prices AS (
    SELECT ProductID, SUM(price) FILTER (WHERE load_date = (SELECT min(load_date) FROM days)) AS old,
           SUM(price) FILTER (WHERE load_date = (SELECT max(load_date) FROM days)) AS new
    FROM ({PARSED_PRICES}) GROUP BY ProductID
)
SELECT CAST(year(OrderDate) AS BIGINT) AS year, CAST(month(OrderDate) AS BIGINT) AS month,
       SUM(Quantity * COALESCE(old, 0)) AS old_revenue, SUM(Quantity * COALESCE(new, 0)) AS new_revenue
FROM ({EXPLODED_ORDER_LINES}) l LEFT JOIN prices p ON l.ProductID = p.ProductID GROUP BY 1, 2
"""
