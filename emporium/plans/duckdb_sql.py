"""What each query returns, stated as DuckDB SQL over the raw export tables.

The tables are registered as views under their export names (`mp_orders`, ...).
These statements are written from the definitions of the results, not from the
Spark plans, so tests can compare the two. They cover every query whose result
is fully determined; tables with surrogate keys (whose numbering is free) and
approximate answers have no statement here.
"""

from __future__ import annotations

# ---------------------------------------------------------------- typing rules

TS_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?"


def _id(c: str, cr: bool = False) -> str:
    inner = f"replace({c}, '\"', '')"
    if cr:
        inner = f"replace({inner}, chr(13), '')"
    return f"trim({inner}, ' ')"


def _int(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match(trim({c}, ' '), '[+-]?[0-9]+') "
            f"THEN TRY_CAST(trim({c}, ' ') AS INTEGER) END)")


def _zip(c: str) -> str:
    return _int(f"replace({c}, '\"', '')")


def _money(c: str) -> str:
    return f"TRY_CAST(nullif(trim(replace({c}, chr(13), ''), ' '), '') AS DECIMAL(10,2))"


def _ts(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match(trim({c}, ' '), '{TS_PATTERN}') "
            f"THEN TRY_CAST(trim({c}, ' ') AS TIMESTAMP) END)")


def _std(c: str) -> str:
    return f"nullif(lower(trim({c}, ' ')), '')"


def _category(c: str) -> str:
    junk = "chr(9) || chr(13) || chr(10) || chr(160)"
    return (f"lower(rtrim(translate({c}, {junk}, ''), ' '))")


BRONZE_ORDERS = f"""
SELECT {_id('order_id')} AS order_id, {_id('customer_id')} AS customer_id, order_status,
       {_ts('order_purchase_timestamp')} AS order_purchase_timestamp,
       {_ts('order_approved_at')} AS order_approved_at,
       {_ts('order_delivered_carrier_date')} AS order_delivered_carrier_date,
       {_ts('order_delivered_customer_date')} AS order_delivered_customer_date,
       {_ts('order_estimated_delivery_date')} AS order_estimated_delivery_date
FROM mp_orders"""

BRONZE_ORDER_ITEMS = f"""
SELECT {_id('order_id')} AS order_id, {_int('order_item_id')} AS order_item_id,
       {_id('product_id')} AS product_id, {_id('seller_id')} AS seller_id,
       {_ts('shipping_limit_date')} AS shipping_limit_date,
       {_money('price')} AS price, {_money('freight_value')} AS freight_value
FROM mp_order_items"""

BRONZE_ORDER_PAYMENTS = f"""
SELECT {_id('order_id', cr=True)} AS order_id, {_int('payment_sequential')} AS payment_sequential,
       payment_type, {_int('payment_installments')} AS payment_installments,
       {_money('payment_value')} AS payment_value
FROM mp_order_payments"""

BRONZE_ORDER_REVIEWS = f"""
SELECT {_id('review_id')} AS review_id, {_id('order_id')} AS order_id,
       {_int('review_score')} AS review_score, review_comment_title, review_comment_message,
       {_ts('review_creation_date')} AS review_creation_date,
       {_ts('review_answer_timestamp')} AS review_answer_timestamp
FROM mp_order_reviews"""

BRONZE_CUSTOMERS = f"""
SELECT {_id('customer_id')} AS customer_id, {_id('customer_unique_id')} AS customer_unique_id,
       {_zip('customer_zip_code_prefix')} AS customer_zip_code_prefix, customer_city, customer_state
FROM mp_customers"""

BRONZE_GEOLOCATION = f"""
SELECT {_zip('geolocation_zip_code_prefix')} AS geolocation_zip_code_prefix,
       CAST(TRY_CAST(nullif(trim(replace(geolocation_lat, chr(13), ''), ' '), '') AS DECIMAL(10,8))
            AS DOUBLE) AS geolocation_lat,
       CAST(TRY_CAST(nullif(trim(replace(geolocation_lng, chr(13), ''), ' '), '') AS DECIMAL(10,8))
            AS DOUBLE) AS geolocation_lng,
       geolocation_city, geolocation_state
FROM mp_geolocation"""

BRONZE_PRODUCTS = f"""
SELECT {_id('product_id')} AS product_id, product_category_name,
       {_int('product_name_length')} AS product_name_length,
       {_int('product_description_length')} AS product_description_length,
       {_int('product_photos_qty')} AS product_photos_qty,
       {_int('product_weight_g')} AS product_weight_g,
       {_int('product_length_cm')} AS product_length_cm,
       {_int('product_height_cm')} AS product_height_cm,
       {_int('product_width_cm')} AS product_width_cm
FROM mp_products"""

BRONZE_SELLERS = f"""
SELECT {_id('seller_id')} AS seller_id, {_zip('seller_zip_code_prefix')} AS seller_zip_code_prefix,
       seller_city, seller_state
FROM mp_sellers"""

BRONZE_CATEGORY_NAMES = f"""
SELECT {_id('product_category_name')} AS product_category_name, product_category_name_english
FROM mp_category_names"""

# ---------------------------------------------------------------- silver

SILVER_ORDERS = f"""
WITH o AS (SELECT DISTINCT * FROM ({BRONZE_ORDERS}))
SELECT order_id, customer_id, {_std('order_status')} AS order_status, order_purchase_timestamp,
       CASE WHEN order_approved_at >= order_purchase_timestamp THEN order_approved_at END
           AS order_approved_at,
       CASE WHEN order_delivered_carrier_date >= order_approved_at
            THEN order_delivered_carrier_date END AS order_delivered_carrier_date,
       CASE WHEN order_delivered_customer_date >= order_delivered_carrier_date
            THEN order_delivered_customer_date END AS order_delivered_customer_date,
       order_estimated_delivery_date
FROM o"""

SILVER_ORDER_ITEMS = f"""
WITH i AS (SELECT DISTINCT * FROM ({BRONZE_ORDER_ITEMS}))
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date,
       CASE WHEN price >= 0 THEN price END AS price,
       CASE WHEN freight_value >= 0 THEN freight_value END AS freight_value
FROM i"""

SILVER_ORDER_PAYMENTS = f"""
WITH p AS (SELECT DISTINCT * FROM ({BRONZE_ORDER_PAYMENTS}))
SELECT order_id, payment_sequential, {_std('payment_type')} AS payment_type, payment_installments,
       CASE WHEN payment_value >= 0 THEN payment_value END AS payment_value
FROM p"""

SILVER_ORDER_REVIEWS = f"""
WITH r AS (
  SELECT trim(review_id, '"') AS review_id, trim(order_id, '"') AS order_id,
         {_int('review_score')} AS review_score,
         trim(review_comment_title, ' ') AS review_comment_title,
         trim(review_comment_message, ' ') AS review_comment_message,
         {_ts('review_creation_date')} AS created, {_ts('review_answer_timestamp')} AS answered
  FROM mp_order_reviews)
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
       CAST(created AS DATE) AS review_creation_date,
       date_trunc('second', answered + INTERVAL 500 MILLISECOND) AS review_answer_timestamp
FROM r"""

TRANSLATION_GROUPS = f"""
SELECT product_category_name, min(product_category_name_english) AS product_category_name_english
FROM ({BRONZE_CATEGORY_NAMES}) GROUP BY product_category_name"""

SILVER_CATEGORY_NAMES = f"""
SELECT product_category_name, lower(trim(product_category_name_english, ' '))
       AS product_category_name_english
FROM ({TRANSLATION_GROUPS})"""

TRANSLATED_PRODUCTS = f"""
SELECT p.*, {_category('coalesce(t.product_category_name_english, p.product_category_name)')}
       AS product_category_name_english
FROM ({BRONZE_PRODUCTS}) p
LEFT JOIN ({TRANSLATION_GROUPS}) t ON p.product_category_name = t.product_category_name"""

CATEGORY_MEDIANS = f"""
SELECT product_category_name_english AS product_category_name,
       CAST(median(product_description_length) AS DOUBLE) AS median_description_length,
       CAST(median(product_weight_g) AS DOUBLE) AS median_weight_g,
       CAST(median(product_length_cm) AS DOUBLE) AS median_length_cm,
       CAST(median(product_height_cm) AS DOUBLE) AS median_height_cm,
       CAST(median(product_width_cm) AS DOUBLE) AS median_width_cm
FROM ({TRANSLATED_PRODUCTS}) GROUP BY product_category_name_english"""

SILVER_PRODUCTS = f"""
WITH p AS ({TRANSLATED_PRODUCTS}), m AS ({CATEGORY_MEDIANS})
SELECT p.product_id, p.product_category_name_english, p.product_name_length,
       coalesce(p.product_description_length, CAST(trunc(m.median_description_length) AS INTEGER))
           AS product_description_length,
       coalesce(p.product_weight_g, CAST(trunc(m.median_weight_g) AS INTEGER)) AS product_weight_g,
       coalesce(p.product_length_cm, CAST(trunc(m.median_length_cm) AS INTEGER)) AS product_length_cm,
       coalesce(p.product_height_cm, CAST(trunc(m.median_height_cm) AS INTEGER)) AS product_height_cm,
       coalesce(p.product_width_cm, CAST(trunc(m.median_width_cm) AS INTEGER)) AS product_width_cm
FROM p LEFT JOIN m ON p.product_category_name_english = m.product_category_name"""

SILVER_SELLERS = f"""
SELECT seller_id, {_std('seller_city')} AS seller_city, {_std('seller_state')} AS seller_state
FROM ({BRONZE_SELLERS})"""

SILVER_CUSTOMERS = f"""
SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
       {_std('customer_city')} AS customer_city, {_std('customer_state')} AS customer_state
FROM ({BRONZE_CUSTOMERS})"""

SILVER_GEOLOCATION = f"""
SELECT geolocation_zip_code_prefix,
       CAST(avg(CAST(geolocation_lat AS DECIMAL(10,8))) AS DOUBLE) AS geolocation_lat,
       CAST(avg(CAST(geolocation_lng AS DECIMAL(10,8))) AS DOUBLE) AS geolocation_lng,
       max({_std('geolocation_city')}) AS geolocation_city,
       max({_std('geolocation_state')}) AS geolocation_state
FROM ({BRONZE_GEOLOCATION}) WHERE geolocation_zip_code_prefix IS NOT NULL
GROUP BY geolocation_zip_code_prefix"""

# ---------------------------------------------------------------- shared pieces of the questions

# Orders a sale may belong to: one row per id with parsable purchase and estimate.
KNOWN_ORDERS = f"""
SELECT order_id, min(order_purchase_timestamp) AS purchased, min(customer_id) AS customer_id,
       min({_std('order_status')}) AS order_status
FROM (SELECT DISTINCT * FROM ({BRONZE_ORDERS}))
WHERE order_purchase_timestamp IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
GROUP BY order_id"""

# One row per sale: distinct raw items with valid number and money, of a known order.
SALES = f"""
SELECT i.*, o.purchased, o.customer_id, o.order_status
FROM (SELECT DISTINCT {_id('order_id', cr=True)} AS order_id, {_int('order_item_id')} AS item,
             {_id('product_id', cr=True)} AS product_id, {_id('seller_id', cr=True)} AS seller_id,
             {_money('price')} AS price, {_money('freight_value')} AS freight,
             mp_order_items.* EXCLUDE (order_id, product_id, seller_id, price, freight_value)
      FROM mp_order_items) i
JOIN ({KNOWN_ORDERS}) o ON i.order_id = o.order_id
WHERE i.item IS NOT NULL AND i.price >= 0 AND i.freight >= 0"""

# Catalogue products with their reporting category.
PRODUCT_CATEGORIES = f"""
SELECT product_id, coalesce(product_category_name_english, 'Uncategorized') AS category
FROM ({TRANSLATED_PRODUCTS})"""

ACCOUNTS = f"""
SELECT customer_id, min(customer_unique_id) AS person, min(customer_city) AS city,
       min(customer_state) AS state
FROM ({SILVER_CUSTOMERS}) GROUP BY customer_id"""

# Sales with the place of their account; accounts lacking city or state drop out.
PLACED_SALES = f"""
SELECT s.*, a.person, a.city, a.state
FROM ({SALES}) s JOIN ({ACCOUNTS}) a ON s.customer_id = a.customer_id
WHERE a.city IS NOT NULL AND a.state IS NOT NULL"""

PAYMENT_OF_ORDER = f"""
SELECT order_id, arg_min(payment_type, struct_pack(s := payment_sequential, t := payment_type))
       AS payment_type
FROM ({SILVER_ORDER_PAYMENTS}) WHERE payment_type IS NOT NULL GROUP BY order_id"""

MONTHLY = f"""
SELECT CAST(year(purchased) AS INTEGER) AS calendar_year,
       CAST(month(purchased) AS INTEGER) AS calendar_month,
       sum(price) AS revenue, count(*) AS items
FROM ({SALES}) GROUP BY 1, 2"""

REVIEW_LINKS = f"""
WITH r AS (
  SELECT trim(review_id, '"') AS review_id, trim(order_id, '"') AS order_id,
         coalesce({_int('review_score')}, 0) AS review_score
  FROM mp_order_reviews
  WHERE trim(order_id, '"') IN (SELECT order_id FROM (SELECT DISTINCT * FROM ({BRONZE_ORDERS})))),
sold AS (SELECT DISTINCT order_id, product_id,
                product_id IN (SELECT product_id FROM ({BRONZE_PRODUCTS})) AS known
         FROM ({SALES}))
SELECT r.review_id, r.order_id,
       CASE WHEN sold.order_id IS NULL THEN 'UNKNOWN' WHEN sold.known THEN sold.product_id END
           AS product_id,
       r.review_score
FROM r LEFT JOIN (SELECT DISTINCT order_id, CASE WHEN known THEN product_id END AS product_id, known
                  FROM sold) sold ON r.order_id = sold.order_id"""

# ---------------------------------------------------------------- questions

MONTHLY_REVENUE = f"""
SELECT calendar_year, calendar_month, CAST(revenue AS DOUBLE) AS monthly_revenue,
       CAST(items AS BIGINT) AS total_orders
FROM ({MONTHLY}) ORDER BY 1, 2"""

CUSTOMERS_BY_STATE = f"""
SELECT customer_state AS geolocation_state, count(*) AS customer_count
FROM ({SILVER_CUSTOMERS})
WHERE customer_city IS NOT NULL AND customer_state IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1"""

TOP_CATEGORIES = f"""
SELECT c.category AS product_category_name, CAST(sum(s.price) AS DOUBLE) AS category_revenue
FROM ({SALES}) s JOIN ({PRODUCT_CATEGORIES}) c ON s.product_id = c.product_id
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5"""

PAYMENT_METHOD_USAGE = f"""
SELECT p.payment_type, count(*) AS usage_count, CAST(sum(s.price) AS DOUBLE) AS total_paid
FROM ({SALES}) s JOIN ({PAYMENT_OF_ORDER}) p ON s.order_id = p.order_id
GROUP BY 1 ORDER BY 2 DESC, 1"""

SHIPPING_COST_BY_STATE = f"""
SELECT state AS geolocation_state, CAST(sum(freight) AS DOUBLE) / count(*) AS average_shipping_cost
FROM ({PLACED_SALES}) GROUP BY 1 ORDER BY 2 DESC, 1"""

LOWEST_RATED_PRODUCTS = f"""
SELECT product_id, CAST(sum(review_score) // count(*) AS BIGINT) AS avg_rating
FROM ({REVIEW_LINKS}) WHERE product_id IS NOT NULL
GROUP BY product_id HAVING count(*) > 5 ORDER BY avg_rating, product_id LIMIT 10"""

CUSTOMER_LOYALTY = f"""
SELECT CASE WHEN n > 1 THEN 'Repeat Customer' ELSE 'One-time Buyer' END AS customer_type,
       count(*) AS total_customers
FROM (SELECT customer_unique_id, count(*) AS n FROM ({BRONZE_CUSTOMERS}) GROUP BY 1)
GROUP BY 1 ORDER BY 1"""

REVENUE_CONCENTRATION = f"""
WITH g AS (SELECT CASE WHEN product_id IN (SELECT product_id FROM ({BRONZE_PRODUCTS}))
                       THEN product_id END AS product, sum(price) AS revenue
           FROM ({SALES}) GROUP BY 1),
r AS (SELECT revenue, percent_rank() OVER (ORDER BY revenue DESC) AS pr FROM g)
SELECT coalesce(CAST(sum(CASE WHEN pr <= 0.1 THEN revenue END) AS DOUBLE), 0.0)
           AS revenue_from_top_10_percent,
       CAST(sum(revenue) AS DOUBLE) AS total_global_revenue,
       CAST(sum(CASE WHEN pr <= 0.1 THEN revenue END) AS DOUBLE) / CAST(sum(revenue) AS DOUBLE) * 100.0
           AS percentage_contribution
FROM r"""

CANCELLATIONS_BY_PAYMENT = f"""
SELECT p.payment_type, count(*) AS canceled_orders
FROM ({SALES}) s JOIN ({PAYMENT_OF_ORDER}) p ON s.order_id = p.order_id
WHERE s.order_status = 'canceled' GROUP BY 1 ORDER BY 2 DESC, 1"""

ORDERS_BY_HOUR = f"""
SELECT CAST(hour(order_purchase_timestamp) AS INTEGER) AS hour_of_day, count(*) AS total_orders
FROM (SELECT DISTINCT * FROM ({BRONZE_ORDERS})) WHERE order_purchase_timestamp IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1"""

MARKET_BASKET = f"""
WITH n AS (SELECT s.order_id, s.product_id, c.category, count(*) AS n
           FROM ({SALES}) s JOIN ({PRODUCT_CATEGORIES}) c ON s.product_id = c.product_id
           GROUP BY 1, 2, 3)
SELECT a.category AS product_a, b.category AS product_b, CAST(sum(a.n * b.n) AS BIGINT)
       AS times_bought_together
FROM n a JOIN n b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2"""

RISKY_SELLERS = f"""
WITH scores AS (SELECT product_id, sum(review_score) AS s, count(*) AS c
                FROM ({REVIEW_LINKS}) WHERE product_id IS NOT NULL AND product_id <> 'UNKNOWN'
                GROUP BY 1),
sellers AS (SELECT DISTINCT seller_id FROM ({BRONZE_SELLERS})),
per AS (SELECT s.seller_id, sum(s.price) AS revenue, sum(sc.s) AS ss, sum(sc.c) AS cc
        FROM ({SALES}) s LEFT JOIN scores sc ON s.product_id = sc.product_id
        WHERE s.seller_id IN (SELECT seller_id FROM sellers)
        GROUP BY 1)
SELECT seller_id, CAST(revenue AS DOUBLE) AS total_revenue, CAST(ss // cc AS BIGINT)
       AS avg_seller_rating
FROM per WHERE cc > 0 AND ss // cc < 3 ORDER BY revenue DESC, seller_id LIMIT 10"""

REVENUE_GROWTH_MOM = f"""
WITH m AS (SELECT calendar_year, calendar_month, CAST(revenue AS DOUBLE) AS cur FROM ({MONTHLY})),
l AS (SELECT *, lag(cur) OVER (ORDER BY calendar_year, calendar_month) AS prev FROM m)
SELECT calendar_year, calendar_month, cur AS current_month_revenue, prev AS previous_month_revenue,
       CASE WHEN prev <> 0 THEN (cur - prev) / prev * 100.0 END AS growth_percentage
FROM l ORDER BY 1, 2"""

TOP_CUSTOMERS = f"""
WITH p AS (SELECT person AS customer_unique_id, sum(price) AS v
           FROM ({SALES}) s JOIN ({ACCOUNTS}) a ON s.customer_id = a.customer_id GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY v DESC, customer_unique_id) AS rn,
             count(*) OVER () AS n FROM p)
SELECT customer_unique_id, CAST(v AS DOUBLE) AS lifetime_value FROM r
WHERE rn <= (n + 99) // 100 ORDER BY v DESC, customer_unique_id"""

DEAD_INVENTORY = f"""
WITH cutoff AS (SELECT CAST(CAST(max(order_purchase_timestamp) AS DATE) - INTERVAL 6 MONTH AS DATE)
                       AS d
                FROM ({BRONZE_ORDERS})),
recent AS (SELECT DISTINCT product_id FROM ({SALES}) WHERE CAST(purchased AS DATE) >= (SELECT d FROM cutoff))
SELECT product_id, category AS product_category_name FROM ({PRODUCT_CATEGORIES})
WHERE product_id NOT IN (SELECT product_id FROM recent)
UNION ALL SELECT 'UNKNOWN', 'Unknown'
ORDER BY 1"""

AVERAGE_TICKET = f"""
SELECT CAST(sum(r) AS DOUBLE) / count(*) AS avg_ticket_size
FROM (SELECT order_id, sum(price) AS r FROM ({SALES}) GROUP BY 1)"""

TOP_CITIES = f"""
SELECT city AS geolocation_city, CAST(sum(price) AS DOUBLE) AS total_sales
FROM ({PLACED_SALES}) GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"""

FREIGHT_RATIO = f"""
WITH c AS (SELECT c.category, CAST(sum(s.freight) AS DOUBLE) / count(*) AS avg_shipping,
                  CAST(sum(s.price) AS DOUBLE) / count(*) AS avg_price
           FROM ({SALES}) s JOIN ({PRODUCT_CATEGORIES}) c ON s.product_id = c.product_id GROUP BY 1)
SELECT category AS product_category_name, avg_shipping, avg_price,
       CASE WHEN avg_price <> 0 THEN avg_shipping / avg_price * 100.0 END AS freight_percentage
FROM c ORDER BY freight_percentage DESC NULLS LAST, 1"""

WEEKEND_VS_WEEKDAY = f"""
SELECT CASE WHEN dayofweek(purchased) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       count(DISTINCT order_id) AS total_orders, CAST(sum(price) AS DOUBLE) AS total_revenue
FROM ({SALES}) GROUP BY 1 ORDER BY 1"""

CITY_PARETO = f"""
WITH c AS (SELECT city, sum(price) AS revenue FROM ({PLACED_SALES}) GROUP BY 1),
r AS (SELECT *, cume_dist() OVER (ORDER BY revenue DESC) AS revenue_rank,
             sum(revenue) OVER () AS total FROM c)
SELECT city AS geolocation_city, CAST(revenue AS DOUBLE) AS revenue,
       CAST(total AS DOUBLE) AS total_global_revenue, revenue_rank
FROM r WHERE revenue_rank <= 0.2 ORDER BY revenue DESC, 1"""

EXECUTIVE_KPIS = f"""
SELECT CAST(sum(price) AS DOUBLE) AS total_revenue, count(DISTINCT order_id) AS total_orders,
       CAST(sum(price) AS DOUBLE) / nullif(count(DISTINCT order_id), 0) AS average_order_value
FROM ({SALES})"""

SALES_BY_STATE = f"""
WITH s AS (SELECT state, sum(price) AS revenue, count(DISTINCT order_id) AS total_orders
           FROM ({PLACED_SALES}) GROUP BY 1)
SELECT state AS geolocation_state, CAST(revenue AS DOUBLE) AS revenue, total_orders,
       CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) * 100.0 AS revenue_share
FROM s ORDER BY revenue DESC, 1"""

REVENUE_GROWTH_YOY = f"""
WITH m AS (SELECT calendar_year, calendar_month, CAST(revenue AS DOUBLE) AS revenue FROM ({MONTHLY}))
SELECT m.calendar_year, m.calendar_month, m.revenue, p.revenue AS previous_year_revenue,
       CASE WHEN p.revenue <> 0 THEN (m.revenue - p.revenue) / p.revenue * 100.0 END
           AS growth_percentage
FROM m LEFT JOIN m p ON p.calendar_year = m.calendar_year - 1 AND p.calendar_month = m.calendar_month
ORDER BY 1, 2"""

CALENDAR = f"""
SELECT CAST(d AS DATE) AS full_date
FROM (SELECT min(year(order_purchase_timestamp)) AS y0, max(year(order_purchase_timestamp)) AS y1
      FROM ({BRONZE_ORDERS})) b,
     generate_series(make_date(CAST(b.y0 AS INTEGER), 1, 1), make_date(CAST(b.y1 AS INTEGER), 12, 31),
                     INTERVAL 1 DAY) g(d)"""

REVENUE_MTD = f"""
WITH daily AS (SELECT CAST(purchased AS DATE) AS d, sum(price) AS r FROM ({SALES}) GROUP BY 1),
days AS (SELECT c.full_date, coalesce(CAST(daily.r AS DOUBLE), 0.0) AS daily_revenue
         FROM ({CALENDAR}) c LEFT JOIN daily ON daily.d = c.full_date),
mtd AS (SELECT *, sum(daily_revenue) OVER (PARTITION BY year(full_date), month(full_date)
                                           ORDER BY full_date) AS mtd_revenue FROM days)
SELECT a.full_date, a.daily_revenue, a.mtd_revenue, b.mtd_revenue AS previous_month_mtd,
       CASE WHEN b.mtd_revenue <> 0 THEN (a.mtd_revenue - b.mtd_revenue) / b.mtd_revenue * 100.0 END
           AS mtd_growth_percentage
FROM mtd a LEFT JOIN mtd b ON b.full_date = CAST(a.full_date - INTERVAL 1 MONTH AS DATE)
ORDER BY 1"""

DIM_TIME = f"""
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS time_key, full_date,
       CAST(year(full_date) AS INTEGER) AS calendar_year,
       CAST(quarter(full_date) AS INTEGER) AS calendar_quarter,
       CAST(month(full_date) AS INTEGER) AS calendar_month,
       CAST(day(full_date) AS INTEGER) AS day_of_month,
       strftime(full_date, '%A') AS day_of_week,
       CAST((dayofyear(full_date) + dayofweek(date_trunc('year', full_date)) - 1) // 7 + 1 AS INTEGER)
           AS week_of_year,
       dayofweek(full_date) IN (0, 6) AS is_weekend
FROM ({CALENDAR})"""

SALES_REJECTS = f"""
WITH o AS (SELECT order_id, min(order_purchase_timestamp) AS p, min(order_estimated_delivery_date) AS e
      FROM (SELECT DISTINCT * FROM ({BRONZE_ORDERS})) GROUP BY 1),
t AS (SELECT i.order_id, i.order_item_id,
             list_filter([CASE WHEN o.e IS NULL THEN 'estimated_time' END,
                          CASE WHEN i.freight_value IS NULL THEN 'freight_value' END,
                          CASE WHEN i.order_item_id IS NULL THEN 'order_item_id' END,
                          CASE WHEN i.price IS NULL THEN 'price' END,
                          CASE WHEN o.p IS NULL THEN 'purchase_time' END], lambda x: x IS NOT NULL) AS reasons
      FROM ({SILVER_ORDER_ITEMS}) i JOIN o ON i.order_id = o.order_id)
SELECT order_id, order_item_id, reasons FROM t WHERE len(reasons) > 0"""

REVIEW_PRODUCT_LINKS = REVIEW_LINKS

DELIVERY_PERFORMANCE = f"""
WITH items AS (SELECT order_id, sum(freight_value) AS freight FROM ({SILVER_ORDER_ITEMS}) GROUP BY 1),
orders AS (SELECT order_id, min(customer_id) AS customer_id, min(order_purchase_timestamp) AS p,
                  min(order_delivered_customer_date) AS delivered
           FROM ({SILVER_ORDERS}) GROUP BY 1),
cust AS (SELECT customer_id, min(customer_zip_code_prefix) AS zip FROM ({BRONZE_CUSTOMERS}) GROUP BY 1),
geo AS (SELECT geolocation_zip_code_prefix AS zip, substr(geolocation_state, 1, 20) AS state
        FROM ({SILVER_GEOLOCATION})),
f AS (SELECT g.state, i.freight, datediff('day', CAST(o.p AS DATE), CAST(o.delivered AS DATE)) AS days
      FROM orders o JOIN items i ON o.order_id = i.order_id JOIN cust c ON o.customer_id = c.customer_id
      JOIN geo g ON c.zip = g.zip
      WHERE i.freight IS NOT NULL AND o.p IS NOT NULL)
SELECT state AS geolocation_state, count(*) AS total_orders, count(days) AS delivered_orders,
       CAST(sum(days) AS DOUBLE) / nullif(count(days), 0) AS avg_delivery_days,
       CAST(sum(freight) AS DOUBLE) / count(*) AS avg_freight
FROM f GROUP BY 1 ORDER BY 2 DESC, 1"""

STREAM_MONTHLY_REVENUE = f"""
WITH o AS (SELECT order_id, min(order_purchase_timestamp) AS p
           FROM ({BRONZE_ORDERS}) WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1),
i AS (SELECT DISTINCT {_id('order_id', cr=True)} AS order_id, {_int('order_item_id')} AS item,
             {_money('price')} AS price, {_money('freight_value')} AS freight,
             mp_order_items.* EXCLUDE (order_id, order_item_id, price, freight_value)
      FROM mp_order_items)
SELECT CAST(year(o.p) AS INTEGER) AS calendar_year, CAST(month(o.p) AS INTEGER) AS calendar_month,
       CAST(sum(i.price) AS DOUBLE) AS monthly_revenue, count(*) AS total_orders
FROM i JOIN o ON i.order_id = o.order_id
WHERE i.item IS NOT NULL AND i.price >= 0 AND i.freight >= 0
GROUP BY 1, 2 ORDER BY 1, 2"""


LOAD_BRONZE = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows FROM {table}" for name, table in [
        ("customers", "mp_customers"), ("geolocation", "mp_geolocation"),
        ("order_items", "mp_order_items"), ("order_payments", "mp_order_payments"),
        ("order_reviews", "mp_order_reviews"), ("orders", "mp_orders"),
        ("products", "mp_products"), ("sellers", "mp_sellers"),
        ("product_category_name_translation", "mp_category_names"),
        ("order_reviews_raw", "mp_order_reviews")])

LOAD_SILVER = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows FROM ({body})" for name, body in [
        ("products", SILVER_PRODUCTS), ("orders", SILVER_ORDERS),
        ("order_items", SILVER_ORDER_ITEMS),
        ("product_category_name_translation", SILVER_CATEGORY_NAMES),
        ("sellers", SILVER_SELLERS), ("order_payments", SILVER_ORDER_PAYMENTS),
        ("customers", SILVER_CUSTOMERS), ("geolocation", SILVER_GEOLOCATION),
        ("order_reviews", SILVER_ORDER_REVIEWS)])


LATE_DELIVERY_REVIEWS = f"""
WITH o AS (SELECT order_id, min(order_delivered_customer_date) AS delivered,
                  min(order_estimated_delivery_date) AS estimated
           FROM ({SILVER_ORDERS}) GROUP BY 1),
sold AS (SELECT DISTINCT order_id FROM ({SALES})),
s AS (SELECT o.order_id,
             CASE WHEN o.delivered IS NULL THEN 'not delivered'
                  WHEN CAST(o.delivered AS DATE) > CAST(o.estimated AS DATE) THEN 'late'
                  ELSE 'on time' END AS delivery_status
      FROM o JOIN sold ON o.order_id = sold.order_id),
r AS (SELECT trim(order_id, '"') AS order_id, {_int('review_score')} AS score
      FROM mp_order_reviews)
SELECT s.delivery_status, count(*) AS reviews, CAST(sum(r.score) AS DOUBLE) / count(*) AS avg_score,
       CAST(count(*) FILTER (WHERE r.score <= 2) AS DOUBLE) / count(*) * 100.0 AS low_score_percentage
FROM r JOIN s ON r.order_id = s.order_id
WHERE r.score BETWEEN 1 AND 5
GROUP BY 1 ORDER BY 1"""


SELLER_PERFORMANCE = f"""
WITH o AS (SELECT order_id, min(order_delivered_customer_date) AS delivered,
                  min(order_estimated_delivery_date) AS estimated
           FROM ({SILVER_ORDERS}) GROUP BY 1),
s AS (SELECT s.seller_id, s.order_id, s.price,
             CASE WHEN o.delivered IS NOT NULL THEN 1 ELSE 0 END AS delivered,
             CASE WHEN CAST(o.delivered AS DATE) > CAST(o.estimated AS DATE) THEN 1 ELSE 0 END AS late
      FROM ({SALES}) s JOIN o ON s.order_id = o.order_id
      WHERE s.seller_id IN (SELECT seller_id FROM ({BRONZE_SELLERS}))),
r AS (SELECT trim(order_id, '"') AS order_id, sum({_int('review_score')}) AS ss, count(*) AS cc
      FROM mp_order_reviews WHERE {_int('review_score')} BETWEEN 1 AND 5
        AND trim(order_id, '"') IN (SELECT order_id FROM o)
      GROUP BY 1),
so AS (SELECT seller_id, order_id, count(*) AS items, sum(price) AS revenue,
              sum(delivered) AS delivered, sum(late) AS late
       FROM s GROUP BY 1, 2)
SELECT so.seller_id, CAST(sum(items) AS BIGINT) AS items_sold,
       CAST(sum(revenue) AS DOUBLE) AS revenue, count(*) AS orders,
       CASE WHEN sum(delivered) > 0 THEN CAST(sum(late) AS DOUBLE) / sum(delivered) * 100.0 END
           AS late_delivery_percentage,
       CASE WHEN sum(r.cc) > 0 THEN CAST(sum(r.ss) AS DOUBLE) / sum(r.cc) END AS avg_review_score
FROM so LEFT JOIN r ON so.order_id = r.order_id
GROUP BY 1 ORDER BY revenue DESC, 1"""

REPEAT_PURCHASE_INTERVAL = f"""
WITH o AS (SELECT o.order_id, o.order_purchase_timestamp AS ts, a.person, a.state
           FROM ({SILVER_ORDERS}) o JOIN ({ACCOUNTS}) a ON o.customer_id = a.customer_id
           WHERE o.order_purchase_timestamp IS NOT NULL AND a.city IS NOT NULL
             AND a.state IS NOT NULL),
l AS (SELECT state, ts, lag(ts) OVER (PARTITION BY person ORDER BY ts, order_id) AS prev FROM o)
SELECT state AS geolocation_state, count(*) AS repeat_intervals,
       CAST(sum(datediff('day', CAST(prev AS DATE), CAST(ts AS DATE))) AS DOUBLE) / count(*) AS avg_days,
       CAST(median(datediff('day', CAST(prev AS DATE), CAST(ts AS DATE))) AS DOUBLE) AS median_days
FROM l WHERE prev IS NOT NULL GROUP BY 1 ORDER BY 1"""

PAYMENT_INSTALLMENTS_PROFILE = f"""
SELECT payment_type, payment_installments, count(*) AS payments, count(DISTINCT order_id) AS orders,
       CAST(sum(payment_value) AS DOUBLE) AS total_value,
       CAST(sum(payment_value) AS DOUBLE) / nullif(count(payment_value), 0) AS avg_value
FROM ({SILVER_ORDER_PAYMENTS}) WHERE payment_type IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2"""


def _profile(table: str, columns: list[str]) -> str:
    parts = [f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
             f"count(*) - count({c}) AS null_count FROM {table}" for c in columns]
    return " UNION ALL ".join(parts)


def profile_tables_sql(raw_columns: dict[str, list[str]], export_names: dict[str, str]) -> str:
    return " UNION ALL ".join(_profile(export_names[t], cols) for t, cols in raw_columns.items())


ONE_ORDER = f"""
SELECT order_id, min(order_status) AS status, min(order_purchase_timestamp) AS bought, min(order_approved_at) AS approved,
       min(order_delivered_carrier_date) AS sent, min(order_delivered_customer_date) AS delivered,
       min(order_estimated_delivery_date) AS estimated
FROM ({SILVER_ORDERS}) GROUP BY order_id"""

ORDER_BACKLOG = f"""
WITH o AS (SELECT CAST(bought AS DATE) AS bought, CAST(approved AS DATE) AS approved, CAST(sent AS DATE) AS sent,
                  CAST(delivered AS DATE) AS delivered
           FROM ({ONE_ORDER})
           WHERE bought IS NOT NULL AND coalesce(status, '') NOT IN ('canceled', 'unavailable')
                 AND NOT (coalesce(status, '') = 'delivered' AND delivered IS NULL)),
     d AS (SELECT CAST(unnest(generate_series(min(bought), max(bought), INTERVAL 1 DAY)) AS DATE) AS day FROM o),
     s AS (SELECT day, CASE WHEN sent <= day THEN 't' WHEN approved <= day THEN 'd' WHEN bought <= day THEN 'a' END AS state
           FROM d LEFT JOIN o ON bought <= day AND (delivered IS NULL OR delivered > day))
SELECT day AS full_date, count(*) FILTER (state = 'a') AS awaiting_approval,
       count(*) FILTER (state = 'd') AS awaiting_dispatch, count(*) FILTER (state = 't') AS in_transit
FROM s GROUP BY day"""

LATE_DELIVERY_CAUSES = f"""
SELECT CAST(year(bought) AS INTEGER) AS calendar_year, CAST(month(bought) AS INTEGER) AS calendar_month,
       CASE WHEN sent > ship_by THEN 'seller' WHEN sent <= ship_by THEN 'carrier' ELSE 'unknown' END AS cause,
       count(*) AS late_orders, avg(date_diff('day', estimated, delivered)) AS avg_days_late
FROM ({ONE_ORDER}) o
LEFT JOIN (SELECT order_id, max(shipping_limit_date) AS ship_by FROM ({SILVER_ORDER_ITEMS}) GROUP BY 1) i
     ON o.order_id = i.order_id
WHERE CAST(delivered AS DATE) > CAST(estimated AS DATE) AND bought IS NOT NULL GROUP BY 1, 2, 3"""

CUSTOMER_RFM_SCORES = f"""
WITH p AS (SELECT person, max(CAST(purchased AS DATE)) AS latest, count(DISTINCT order_id) AS frequency, sum(price) AS monetary
           FROM ({SALES}) s JOIN ({ACCOUNTS}) a ON s.customer_id = a.customer_id GROUP BY person),
     k AS (SELECT *, count(*) OVER () AS n, rank() OVER (ORDER BY latest) - 1 AS older,
                  rank() OVER (ORDER BY frequency) - 1 AS rarer, rank() OVER (ORDER BY monetary) - 1 AS poorer FROM p)
SELECT person AS customer_unique_id, date_diff('day', latest, max(latest) OVER ()) AS recency_days, frequency,
       CAST(monetary AS DECIMAL(20,2)) AS monetary, 1 + 5 * older // n AS recency_score,
       1 + 5 * rarer // n AS frequency_score, 1 + 5 * poorer // n AS monetary_score
FROM k"""

CITY_SPELLINGS = f"""
WITH r AS (SELECT customer_state AS state, customer_city AS city FROM mp_customers
           UNION ALL SELECT seller_state, seller_city FROM mp_sellers
           UNION ALL SELECT geolocation_state, geolocation_city FROM mp_geolocation),
     s AS (SELECT {_std('state')} AS state, {_std('city')} AS city, count(*) AS row_count FROM r
           WHERE {_std('state')} IS NOT NULL AND {_std('city')} IS NOT NULL GROUP BY 1, 2)
SELECT state, city, first_value(city) OVER (PARTITION BY state, strip_accents(city) ORDER BY row_count DESC, city)
       AS unified_city, row_count
FROM s"""

COMPLAINT_WORDS = f"""
WITH r AS (SELECT review_score IN (1, 2) AS poor,
                  list_distinct(regexp_extract_all(lower(review_comment_message), '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+')) AS words
           FROM (SELECT DISTINCT * FROM ({SILVER_ORDER_REVIEWS})) WHERE review_score IS NOT NULL),
     c AS (SELECT * FROM r WHERE len(words) > 0),
     t AS (SELECT count(*) FILTER (poor) AS p, count(*) FILTER (NOT poor) AS o FROM c),
     w AS (SELECT word, count(*) FILTER (poor) AS poor_reviews, count(*) FILTER (NOT poor) AS other_reviews
           FROM (SELECT poor, unnest(words) AS word FROM c) GROUP BY word)
SELECT word, poor_reviews, other_reviews,
       CASE WHEN other_reviews > 0 AND p > 0 THEN (poor_reviews / p) / (other_reviews / o) END AS lift
FROM w, t"""

DEMAND_FORECAST = f"""
WITH s AS (SELECT category, CAST(date_trunc('week', purchased) AS DATE) AS week, CAST(purchased AS DATE) AS day
           FROM ({SALES}) s JOIN ({PRODUCT_CATEGORIES}) p ON s.product_id = p.product_id),
     l AS (SELECT CAST(date_trunc('week', max(day) + 1) AS DATE) - 7 AS last FROM s),
     c AS (SELECT DISTINCT category, last FROM s, l WHERE week <= last),
     w AS (SELECT category, n, CAST(last + CAST(7 * n AS INTEGER) AS DATE) AS start,
                  CAST(last - CASE WHEN n <= 0 THEN 28 ELSE 0 END AS DATE) AS known
           FROM c, range(-3, 5) AS t(n))
SELECT w.category AS product_category_name, start AS week_start,
       CASE WHEN n <= 0 THEN count(*) FILTER (week = start) END AS actual_items,
       count(*) FILTER (week BETWEEN known - 49 AND known) / 8 AS forecast_items
FROM w JOIN s ON s.category = w.category GROUP BY w.category, n, start, known"""


STATEMENTS: dict[str, str] = {
    "bronze_orders": BRONZE_ORDERS,
    "bronze_order_items": BRONZE_ORDER_ITEMS,
    "bronze_order_payments": BRONZE_ORDER_PAYMENTS,
    "bronze_order_reviews": BRONZE_ORDER_REVIEWS,
    "bronze_customers": BRONZE_CUSTOMERS,
    "bronze_geolocation": BRONZE_GEOLOCATION,
    "bronze_products": BRONZE_PRODUCTS,
    "bronze_sellers": BRONZE_SELLERS,
    "bronze_category_names": BRONZE_CATEGORY_NAMES,
    "silver_orders": SILVER_ORDERS,
    "silver_order_items": SILVER_ORDER_ITEMS,
    "silver_order_payments": SILVER_ORDER_PAYMENTS,
    "silver_order_reviews": SILVER_ORDER_REVIEWS,
    "silver_category_names": SILVER_CATEGORY_NAMES,
    "silver_products": SILVER_PRODUCTS,
    "category_medians": CATEGORY_MEDIANS,
    "silver_sellers": SILVER_SELLERS,
    "silver_customers": SILVER_CUSTOMERS,
    "silver_geolocation": SILVER_GEOLOCATION,
    "dim_time": DIM_TIME,
    "sales_rejects": SALES_REJECTS,
    "review_product_links": REVIEW_PRODUCT_LINKS,
    "monthly_revenue": MONTHLY_REVENUE,
    "customers_by_state": CUSTOMERS_BY_STATE,
    "top_categories": TOP_CATEGORIES,
    "payment_method_usage": PAYMENT_METHOD_USAGE,
    "shipping_cost_by_state": SHIPPING_COST_BY_STATE,
    "lowest_rated_products": LOWEST_RATED_PRODUCTS,
    "customer_loyalty": CUSTOMER_LOYALTY,
    "revenue_concentration": REVENUE_CONCENTRATION,
    "cancellations_by_payment": CANCELLATIONS_BY_PAYMENT,
    "orders_by_hour": ORDERS_BY_HOUR,
    "market_basket": MARKET_BASKET,
    "risky_sellers": RISKY_SELLERS,
    "revenue_growth_mom": REVENUE_GROWTH_MOM,
    "top_customers": TOP_CUSTOMERS,
    "dead_inventory": DEAD_INVENTORY,
    "average_ticket": AVERAGE_TICKET,
    "top_cities": TOP_CITIES,
    "freight_ratio": FREIGHT_RATIO,
    "weekend_vs_weekday": WEEKEND_VS_WEEKDAY,
    "city_pareto": CITY_PARETO,
    "executive_kpis": EXECUTIVE_KPIS,
    "sales_by_state": SALES_BY_STATE,
    "revenue_growth_yoy": REVENUE_GROWTH_YOY,
    "revenue_mtd": REVENUE_MTD,
    "delivery_performance": DELIVERY_PERFORMANCE,
    "stream_bronze_order_items": BRONZE_ORDER_ITEMS,
    "stream_monthly_revenue": STREAM_MONTHLY_REVENUE,
    "late_delivery_reviews": LATE_DELIVERY_REVIEWS,
    "seller_performance": SELLER_PERFORMANCE,
    "repeat_purchase_interval": REPEAT_PURCHASE_INTERVAL,
    "payment_installments_profile": PAYMENT_INSTALLMENTS_PROFILE,
    "load_bronze": LOAD_BRONZE,
    "load_silver": LOAD_SILVER,
    "order_backlog": ORDER_BACKLOG,
    "late_delivery_causes": LATE_DELIVERY_CAUSES,
    "customer_rfm_scores": CUSTOMER_RFM_SCORES,
    "city_spellings": CITY_SPELLINGS,
    "complaint_words": COMPLAINT_WORDS,
    "demand_forecast": DEMAND_FORECAST,
}
