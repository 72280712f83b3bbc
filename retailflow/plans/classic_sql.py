"""Independent DuckDB SQL for the classic queries, used by the tests as an oracle.

Each statement runs over the landed tables registered as views under their own names
(``order_feed``, ``holiday_calendar``, ``region_territories``). Money is computed in
integer cents with explicit half-up rounding, so no result depends on binary floating
point. Surrogate keys differ between engines, so the statements return natural keys.
"""

# Raw load and staging, shared by the statements below.
STAGING_CTE = r"""
WITH raw0 AS (
  SELECT
    {fields},
    loaded_at AS _load_timestamp, source_file AS _file_name, line_number - 1 AS _row_number
  FROM order_feed
),
raw AS (
  SELECT * FROM raw0
  WHERE order_id IS NOT NULL
    AND coalesce(length(order_id), 0) <= 20 AND coalesce(length(order_date), 0) <= 20
    AND coalesce(length(customer_id), 0) <= 20 AND coalesce(length(customer_name), 0) <= 100
    AND coalesce(length(product), 0) <= 200 AND coalesce(length(category), 0) <= 100
    AND coalesce(length(region), 0) <= 50 AND coalesce(length(sales), 0) <= 20
    AND coalesce(length(quantity), 0) <= 10 AND coalesce(length(profit), 0) <= 20
),
parts AS (
  SELECT *,
    CASE WHEN regexp_full_match(order_date, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN
      CAST(split_part(order_date, '-', 1) AS INTEGER) END AS y,
    CASE WHEN regexp_full_match(order_date, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN
      CAST(split_part(order_date, '-', 2) AS INTEGER) END AS m,
    CASE WHEN regexp_full_match(order_date, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN
      CAST(split_part(order_date, '-', 3) AS INTEGER) END AS d
  FROM raw
),
dated AS (
  SELECT *,
    CASE WHEN m BETWEEN 1 AND 12 AND d >= 1 AND d <= day(last_day(make_date(y, m, 1)))
         THEN make_date(y, m, d) END AS od
  FROM parts
),
typed AS (
  SELECT
    upper(trim(order_id, ' ')) AS order_id, od AS order_date,
    coalesce(customer_id, 'UNKNOWN') AS customer_id,
    coalesce(customer_name, 'Unknown Customer') AS customer_name,
    coalesce(product, 'Unknown Product') AS product,
    coalesce(category, 'Uncategorized') AS category,
    coalesce(region, 'Unknown') AS region_raw,
    coalesce(CAST(round({dec_sales}, 2) * 100 AS BIGINT), 0) AS sales_c,
    coalesce(CAST(round({dec_qty}, 0) AS BIGINT), 0) AS quantity,
    coalesce(CAST(round({dec_profit}, 2) * 100 AS BIGINT), 0) AS profit_c,
    _load_timestamp
  FROM dated
  WHERE trim(order_id, ' ') <> '' AND od IS NOT NULL
),
stg AS (
  SELECT
    order_id, order_date, year(order_date) AS order_year, month(order_date) AS order_month,
    strftime(order_date, '%b') AS order_month_name,
    'Q' || quarter(order_date) || '-' || year(order_date) AS order_quarter,
    strftime(order_date, '%a') AS order_day_of_week,
    customer_id, customer_name, {title_name} AS customer_name_clean,
    product, category, upper(category) AS category_upper, {title_region} AS region,
    sales_c, quantity, profit_c,
    CASE WHEN quantity > 0 THEN sign(sales_c) * ((2 * abs(sales_c) + quantity) // (2 * quantity)) ELSE 0 END
      AS unit_price_c,
    CASE WHEN sales_c > 0 THEN sign(profit_c) * ((2 * abs(10000 * profit_c) + sales_c) // (2 * sales_c)) ELSE 0 END
      AS profit_ratio_c,
    CASE WHEN sales_c = 0 THEN 'No Revenue'
         WHEN (sales_c > 0 AND 100 * profit_c >= 30 * sales_c) OR (sales_c < 0 AND 100 * profit_c <= 30 * sales_c) THEN 'High'
         WHEN (sales_c > 0 AND 100 * profit_c >= 15 * sales_c) OR (sales_c < 0 AND 100 * profit_c <= 15 * sales_c) THEN 'Medium'
         ELSE 'Low' END AS profit_margin_band,
    profit_c > 0 AS is_profitable
  FROM typed
)
"""

_FIELDS = ["order_id", "order_date", "customer_id", "customer_name", "product", "category", "region", "sales",
           "quantity", "profit"]


def _token_null(f: str) -> str:
    return (f"CASE WHEN trim({f}, ' ') IN ('NULL', 'null', 'N/A', 'NA', '') THEN NULL "
            f"ELSE trim({f}, ' ') END AS {f}")


def _decimal(f: str) -> str:
    plain = f"TRY_CAST({f} AS DECIMAL(38,10))"
    exp = (f"CASE WHEN regexp_full_match({f}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)[eE][+-]?[0-9]+') "
           f"THEN TRY_CAST(TRY_CAST({f} AS DOUBLE) AS DECIMAL(38,10)) END")
    return f"coalesce(CASE WHEN regexp_full_match({f}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN {plain} END, {exp})"


def _title(expr: str) -> str:
    s = f"lower({expr})"
    return (f"array_to_string(list_transform(range(1, length({s}) + 1), lambda i: CASE WHEN i = 1 OR NOT "
            f"regexp_matches(substr({s}, i - 1, 1), '\\p{{L}}') THEN upper(substr({s}, i, 1)) "
            f"ELSE substr({s}, i, 1) END), '')")


STAGING = STAGING_CTE.format(
    fields=",\n    ".join(_token_null(f) for f in _FIELDS),
    dec_sales=_decimal("sales"), dec_qty=_decimal("quantity"), dec_profit=_decimal("profit"),
    title_name=_title("customer_name"), title_region=_title("coalesce(region_raw, 'Unknown')"),
)

# Sums of cents as decimal(28,2): exact, because a cent total converts to a double without loss here.
_MONEY = {"money_sales": "CAST(sum(sales_c) / 100.0 AS DECIMAL(28,2))",
          "money_profit": "CAST(sum(profit_c) / 100.0 AS DECIMAL(28,2))"}

# Staging rows with money back in decimals.
STAGE_SALES_SQL = STAGING + """
SELECT order_id, order_date, order_year, order_month, order_month_name, order_quarter, order_day_of_week,
       customer_id, customer_name, customer_name_clean, product, category, category_upper, region,
       CAST(sales_c AS DECIMAL(18,2)) / 100 AS sales, quantity, CAST(profit_c AS DECIMAL(18,2)) / 100 AS profit,
       CAST(unit_price_c AS DECIMAL(18,2)) / 100 AS unit_price, CAST(profit_ratio_c AS DECIMAL(18,2)) / 100 AS profit_ratio,
       profit_margin_band, is_profitable
FROM stg
"""

MARGIN_BAND_DISTRIBUTION_SQL = STAGING + """
SELECT profit_margin_band, CAST(count(*) AS BIGINT) AS cnt,
       CAST(round(sum(profit_ratio_c) / 100.0 / count(*), 2) AS DOUBLE) AS avg_profit_pct
FROM stg GROUP BY profit_margin_band
"""

DIM_CUSTOMER_SQL = STAGING + """
SELECT customer_id, arg_max(customer_name_clean, (order_date, customer_name_clean)) AS customer_name,
       min(order_date) AS first_purchase_date, max(order_date) AS last_purchase_date, count(*) AS total_orders,
       CASE WHEN count(*) >= 3 THEN 'High Value' WHEN count(*) >= 2 THEN 'Mid Tier' ELSE 'Regular' END
         AS customer_segment
FROM stg GROUP BY customer_id
"""

DIM_PRODUCT_SQL = STAGING + """
SELECT product AS product_name,
       arg_max(category, (order_date, category, category_upper)) AS category,
       arg_max(category_upper, (order_date, category, category_upper)) AS category_upper,
       sum(unit_price_c) / 100.0 / count(*) AS avg_unit_price
FROM stg GROUP BY product
"""

# The fact joined to the product dimension: the dimension is keyed by product text, so
# every staged row matches and takes its product's latest category.
_FACT_WITH_PRODUCT = STAGING.rstrip() + """,
prod AS (
  SELECT product, arg_max(category, (order_date, category, category_upper)) AS p_category FROM stg GROUP BY product
),
fp AS (SELECT s.*, p.p_category FROM stg s JOIN prod p USING (product))
"""

TOP_PRODUCTS_SQL = _FACT_WITH_PRODUCT + """,
g AS (
  SELECT product AS product_name, p_category AS category, {money_sales} AS total_revenue,
         CAST(sum(quantity) AS BIGINT) AS total_units, {money_profit} AS total_profit,
         CAST(round(sum(profit_ratio_c) / 100.0 / count(*), 2) AS DOUBLE) AS avg_profit_pct,
         CAST(count(DISTINCT order_id) AS BIGINT) AS number_of_orders
  FROM fp GROUP BY product, p_category
)
SELECT *, CAST(rank() OVER (ORDER BY total_revenue DESC) AS INTEGER) AS overall_rank
FROM g ORDER BY total_revenue DESC, product_name, category LIMIT 10
"""

CATEGORY_REVENUE_SQL = _FACT_WITH_PRODUCT + """
SELECT p_category AS category, {money_sales} AS revenue FROM fp GROUP BY p_category
"""

REGION_PERFORMANCE_SQL = STAGING + """,
g AS (
  SELECT s.region AS region_name, CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
         {money_sales} AS total_revenue, {money_profit} AS total_profit,
         CAST(round(sum(profit_ratio_c) / 100.0 / count(*), 2) AS DOUBLE) AS avg_profit_margin_pct
  FROM stg s JOIN region_territories r ON s.region = r.region_name GROUP BY s.region
)
SELECT region_name, total_orders, total_revenue, total_profit,
       CAST(round(100.0 * total_revenue / sum(total_revenue) OVER (), 2) AS DOUBLE) AS revenue_pct_of_total,
       avg_profit_margin_pct, CAST(rank() OVER (ORDER BY total_profit DESC) AS INTEGER) AS profit_rank
FROM g
"""

MONTHLY_TREND_SQL = STAGING + """,
g AS (
  SELECT CAST(order_year AS INTEGER) AS year_number, CAST(order_month AS INTEGER) AS month_number,
         strftime(order_date, '%b') AS month_name, strftime(order_date, '%Y-%m') AS year_month,
         CAST(count(DISTINCT order_id) AS BIGINT) AS orders_count,
         {money_sales} AS monthly_revenue, {money_profit} AS monthly_profit,
         CAST(round(sum(profit_ratio_c) / 100.0 / count(*), 2) AS DOUBLE) AS avg_profit_margin
  FROM stg WHERE order_date BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'
  GROUP BY 1, 2, 3, 4
)
SELECT *, lag(monthly_revenue) OVER (ORDER BY year_number, month_number) AS prev_month_revenue,
       CAST(round(100.0 * (monthly_revenue - lag(monthly_revenue) OVER (ORDER BY year_number, month_number))
             / nullif(lag(monthly_revenue) OVER (ORDER BY year_number, month_number), 0), 2) AS DOUBLE) AS mom_growth_pct
FROM g
"""

KPI_SUMMARY_SQL = STAGING + """,
f AS (
  SELECT s.*, c.customer_id IS NOT NULL AS has_customer FROM stg s
  LEFT JOIN (SELECT DISTINCT customer_id FROM stg) c USING (customer_id)
)
SELECT CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers,
       {money_sales} AS total_revenue, {money_profit} AS total_profit,
       CAST(round(sum(profit_ratio_c) / 100.0 / count(*), 2) AS DOUBLE) AS avg_profit_margin_pct,
       CAST(round(sum(sales_c) / 100.0 / count(DISTINCT order_id), 2) AS DOUBLE) AS avg_order_value,
       CAST(sum(quantity) AS BIGINT) AS total_units_sold
FROM f
"""

STAGING_NULL_PROFILE_SQL = STAGING + """
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_order_ids,
       CAST(count(*) FILTER (WHERE order_date IS NULL) AS BIGINT) AS null_order_dates,
       CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_customer_ids,
       CAST(count(*) FILTER (WHERE sales_c IS NULL) AS BIGINT) AS null_sales,
       CAST(count(*) FILTER (WHERE sales_c < 0) AS BIGINT) AS negative_sales,
       CAST((SELECT count(*) FROM raw WHERE order_id IS NULL) AS BIGINT) AS raw_null_order_ids
FROM stg
"""

DUPLICATE_ORDER_REPORT_SQL = STAGING + """
SELECT upper(trim(order_id, ' ')) AS order_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT _file_name) AS BIGINT) AS files,
       CAST(count(DISTINCT (order_date, customer_id, customer_name, product, category, region, sales, quantity, profit))
         AS BIGINT) AS versions,
       min(_load_timestamp) AS first_loaded, max(_load_timestamp) AS last_loaded
FROM raw GROUP BY 1 HAVING count(*) >= 2
"""


def _money(sql: str) -> str:
    return sql.replace("{money_sales}", _MONEY["money_sales"]).replace("{money_profit}", _MONEY["money_profit"])


TOP_PRODUCTS_SQL = _money(TOP_PRODUCTS_SQL)
CATEGORY_REVENUE_SQL = _money(CATEGORY_REVENUE_SQL)
REGION_PERFORMANCE_SQL = _money(REGION_PERFORMANCE_SQL)
MONTHLY_TREND_SQL = _money(MONTHLY_TREND_SQL)
KPI_SUMMARY_SQL = _money(KPI_SUMMARY_SQL)

# Rejected classic lines per file and first broken rule (rules in the raw table's order).
_LIMITS = [("order_id", 20), ("order_date", 20), ("customer_id", 20), ("customer_name", 100), ("product", 200),
           ("category", 100), ("region", 50), ("sales", 20), ("quantity", 10), ("profit", 20)]
LOAD_REJECT_SUMMARY_SQL = STAGING + """,
tagged AS (
  SELECT *, CASE WHEN order_id IS NULL THEN 'order_id is NULL' """ + " ".join(
    f"WHEN length({f}) > {n} THEN '{f} longer than {n} characters'" for f, n in _LIMITS) + """ END AS reason,
    _row_number + 1 AS line_number
  FROM raw0
)
SELECT _file_name AS file_name, reason, CAST(count(*) AS BIGINT) AS rejected_lines,
       min(line_number) AS first_line, max(line_number) AS last_line, max(_load_timestamp) AS loaded_at
FROM tagged WHERE reason IS NOT NULL GROUP BY 1, 2
"""

# The calendar dimension: every day of 2023-01-01 .. 2025-12-31 with its parts and flags.
DIM_DATE_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS full_date FROM range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)
)
SELECT CAST(year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS INTEGER) AS date_sk, full_date,
       CAST(day(full_date) AS INTEGER) AS day_of_month, strftime(full_date, '%a') AS day_name,
       CAST(dayofweek(full_date) AS INTEGER) AS day_of_week, dayofweek(full_date) IN (0, 6) AS is_weekend,
       CAST(weekofyear(full_date) AS INTEGER) AS week_of_year, CAST(month(full_date) AS INTEGER) AS month_number,
       strftime(full_date, '%b') AS month_name, strftime(full_date, '%b') AS month_short,
       CAST(quarter(full_date) AS INTEGER) AS quarter, 'Q' || quarter(full_date) AS quarter_label,
       CAST(year(full_date) AS INTEGER) AS year_number, 'Q' || quarter(full_date) || '-' || year(full_date) AS year_quarter,
       strftime(full_date, '%Y-%m') AS year_month,
       full_date IN (SELECT holiday_date FROM holiday_calendar) AS is_holiday
FROM days
"""

# Staging rows that find a calendar day, with the calendar's attributes.
_FACT_WITH_DATE = STAGING.rstrip() + """,
cal AS (
  SELECT full_date, dayofweek(full_date) AS dow, strftime(full_date, '%a') AS day_name,
         full_date IN (SELECT holiday_date FROM holiday_calendar) AS is_holiday, dayofweek(full_date) IN (0, 6) AS is_weekend
  FROM (SELECT CAST(d AS DATE) AS full_date FROM range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d))
),
fd AS (SELECT s.*, c.dow, c.day_name, c.is_holiday, c.is_weekend FROM stg s JOIN cal c ON s.order_date = c.full_date)
"""

CUSTOMER_RFM_SQL = _FACT_WITH_DATE + """,
dimc AS (
  SELECT customer_id, arg_max(customer_name_clean, (order_date, customer_name_clean)) AS customer_name,
         CASE WHEN count(*) >= 3 THEN 'High Value' WHEN count(*) >= 2 THEN 'Mid Tier' ELSE 'Regular' END
           AS customer_segment
  FROM stg GROUP BY customer_id
),
m AS (
  SELECT f.customer_id, d.customer_name, d.customer_segment, CAST(count(DISTINCT order_id) AS BIGINT) AS frequency,
         {money_sales} AS monetary,
         CAST(DATE '2026-01-01' - max(order_date) AS INTEGER) AS recency_days
  FROM fd f JOIN dimc d USING (customer_id) GROUP BY f.customer_id, d.customer_name, d.customer_segment
)
SELECT customer_id, customer_name, frequency, monetary, recency_days, customer_segment,
       CASE WHEN monetary >= 400 AND frequency >= 2 THEN 'Champions'
            WHEN monetary >= 200 AND recency_days <= 60 THEN 'Loyal Customers'
            WHEN recency_days <= 30 AND frequency = 1 THEN 'New Customers'
            WHEN recency_days >= 90 THEN 'At Risk' ELSE 'Potential Loyalist' END AS rfm_segment,
       CAST(rank() OVER (ORDER BY monetary DESC) AS INTEGER) AS revenue_rank
FROM m
"""

CATEGORY_QUARTER_SHARE_SQL = _FACT_WITH_DATE + """,
prod AS (
  SELECT product, arg_max(category, (order_date, category, category_upper)) AS p_category FROM stg GROUP BY product
),
g AS (
  SELECT order_quarter AS year_quarter, p.p_category AS category, {money_sales} AS revenue,
         {money_profit} AS profit, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
  FROM fd JOIN prod p USING (product) GROUP BY 1, 2
)
SELECT *, CAST(round(100.0 * revenue / nullif(sum(revenue) OVER (PARTITION BY year_quarter), 0), 2) AS DOUBLE)
  AS category_share_pct
FROM g
"""

WEEKDAY_REVENUE_PROFILE_SQL = _FACT_WITH_DATE + """,
g AS (
  SELECT CAST(dow AS INTEGER) AS day_of_week, day_name, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
         {money_sales} AS revenue
  FROM fd GROUP BY 1, 2
),
days AS (SELECT dow, count(*) AS n FROM cal GROUP BY dow)
SELECT day_of_week, day_name, orders, revenue, CAST(n AS BIGINT) AS calendar_days,
       CAST(round(revenue / n, 2) AS DOUBLE) AS avg_revenue_per_day
FROM g JOIN days ON g.day_of_week = days.dow
"""

HOLIDAY_REVENUE_COMPARISON_SQL = _FACT_WITH_DATE + """,
g AS (
  SELECT is_holiday, is_weekend, CAST(count(DISTINCT order_date) AS BIGINT) AS selling_days,
         CAST(count(DISTINCT order_id) AS BIGINT) AS orders, {money_sales} AS revenue
  FROM fd GROUP BY 1, 2
)
SELECT *, CAST(round(revenue / selling_days, 2) AS DOUBLE) AS revenue_per_day FROM g
"""

CUSTOMER_COHORT_REVENUE_SQL = _FACT_WITH_DATE + """,
firsts AS (SELECT customer_id, min(order_date) AS first_purchase FROM stg GROUP BY customer_id)
SELECT CAST(date_trunc('month', first_purchase) AS DATE) AS cohort_month,
       CAST((year(order_date) - year(first_purchase)) * 12 + month(order_date) - month(first_purchase) AS INTEGER)
         AS months_since,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       {money_sales} AS revenue
FROM fd JOIN firsts USING (customer_id) GROUP BY 1, 2
"""

CUSTOMER_NAME_CONFLICTS_SQL = STAGING + """
SELECT customer_id, CAST(count(DISTINCT customer_name_clean) AS BIGINT) AS name_count,
       array_to_string(list_sort(list_distinct(list(customer_name_clean))), ' | ') AS names,
       CAST(count(*) AS BIGINT) AS rows,
       arg_max(customer_name_clean, (order_date, customer_name_clean)) AS kept_name
FROM stg GROUP BY customer_id HAVING count(DISTINCT customer_name_clean) >= 2
"""

PRODUCT_CATEGORY_CONFLICTS_SQL = STAGING + """
SELECT product, CAST(count(DISTINCT category) AS BIGINT) AS category_count,
       array_to_string(list_sort(list_distinct(list(category))), ', ') AS categories,
       CAST(count(*) AS BIGINT) AS rows,
       arg_max(category, (order_date, category, category_upper)) AS latest_category
FROM stg GROUP BY product HAVING count(DISTINCT category) >= 2
"""

CUSTOMER_RFM_SQL = _money(CUSTOMER_RFM_SQL)
CATEGORY_QUARTER_SHARE_SQL = _money(CATEGORY_QUARTER_SHARE_SQL)
WEEKDAY_REVENUE_PROFILE_SQL = _money(WEEKDAY_REVENUE_PROFILE_SQL)
HOLIDAY_REVENUE_COMPARISON_SQL = _money(HOLIDAY_REVENUE_COMPARISON_SQL)
CUSTOMER_COHORT_REVENUE_SQL = _money(CUSTOMER_COHORT_REVENUE_SQL)


# Per landed file: where its lines and its money get lost. Customers and products are never missing in the star.
FEED_TO_STAR_SQL = STAGING + f""",
staged AS (
  SELECT _file_name, sales, {_decimal("sales")} AS amount,
    od NOT BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'
      OR {_title("coalesce(region, 'Unknown')")} NOT IN (SELECT region_name FROM region_territories) AS orphan
  FROM dated WHERE trim(order_id, ' ') <> '' AND od IS NOT NULL
),
reached AS (
  SELECT _file_name, count(*) AS staged_rows, count(*) FILTER (sales IS NOT NULL AND amount IS NULL) AS zeroed_rows,
    coalesce(sum(round(amount, 2)), 0) AS staged_sales, count(*) FILTER (orphan) AS orphan_rows,
    coalesce(sum(round(amount, 2)) FILTER (orphan), 0) AS orphan_sales
  FROM staged GROUP BY _file_name
)
SELECT l._file_name AS file_name, l.landed_rows, l.landed_rows - coalesce(r.kept, 0) AS rejected_rows,
  coalesce(r.kept, 0) - coalesce(staged_rows, 0) AS dropped_rows, coalesce(staged_rows, 0) AS staged_rows,
  coalesce(zeroed_rows, 0) AS zeroed_rows, CAST(coalesce(staged_sales, 0) AS DECIMAL(28,2)) AS staged_sales,
  coalesce(orphan_rows, 0) AS orphan_rows, CAST(coalesce(orphan_sales, 0) AS DECIMAL(28,2)) AS orphan_sales
FROM (SELECT _file_name, count(*) AS landed_rows FROM raw0 GROUP BY _file_name) l
LEFT JOIN (SELECT _file_name, count(*) AS kept FROM raw GROUP BY _file_name) r USING (_file_name)
LEFT JOIN reached USING (_file_name)
"""

PENDING_SUMMARY_SQL = """
SELECT count(*) > 0 AS waiting, count(*) AS change_rows, count(DISTINCT order_id) AS orders,
       min(change_seq) AS first_seq, max(change_seq) AS last_seq, min(changed_at) AS waiting_since
FROM order_changes WHERE change_seq > (SELECT min(change_seq) FROM order_changes)
"""
