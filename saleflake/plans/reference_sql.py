"""Independent DuckDB SQL for the staging, warehouse and report queries.

These statements restate what each job returns in plain SQL over the raw
source tables (``sale_messages``, ``prior_customers``, ``prior_products``,
``script_log``), registered as DuckDB views under those names. Tests run
them next to the Spark jobs and compare the rows. They are written
separately from the Spark code on purpose: a shared mistake would hide.

DuckDB's decimal division returns DOUBLE, so every rounded ratio here is
computed in integer hundredths: ``round_half_away(a / b)`` as
``sign(a) * sign(b) * ((2 * |a| + |b|) // (2 * |b|))``.
"""

from __future__ import annotations

# The fifty sale fields: (name, kind, limit or (precision, scale)).
_FIELDS = [
    ("id", "int", None), ("customer_first_name", "text", 100), ("customer_last_name", "text", 100),
    ("customer_age", "int", None), ("customer_email", "text", 150), ("customer_country", "text", 100),
    ("customer_postal_code", "text", 20), ("customer_pet_type", "text", 50),
    ("customer_pet_name", "text", 100), ("customer_pet_breed", "text", 100),
    ("seller_first_name", "text", 100), ("seller_last_name", "text", 100), ("seller_email", "text", 150),
    ("seller_country", "text", 100), ("seller_postal_code", "text", 20), ("product_name", "text", 200),
    ("product_category", "text", 100), ("product_price", "dec", (10, 2)), ("product_quantity", "int", None),
    ("sale_date", "date", 20), ("sale_customer_id", "int", None), ("sale_seller_id", "int", None),
    ("sale_product_id", "int", None), ("sale_quantity", "int", None), ("sale_total_price", "dec", (10, 2)),
    ("store_name", "text", 200), ("store_location", "text", 100), ("store_city", "text", 100),
    ("store_state", "text", 100), ("store_country", "text", 100), ("store_phone", "text", 50),
    ("store_email", "text", 150), ("pet_category", "text", 50), ("product_weight", "dec", (10, 2)),
    ("product_color", "text", 50), ("product_size", "text", 50), ("product_brand", "text", 100),
    ("product_material", "text", 100), ("product_description", "text", None),
    ("product_rating", "dec", (3, 1)), ("product_reviews", "int", None),
    ("product_release_date", "date", 20), ("product_expiry_date", "date", 20),
    ("supplier_name", "text", 200), ("supplier_contact", "text", 100), ("supplier_email", "text", 150),
    ("supplier_phone", "text", 50), ("supplier_address", "text", None), ("supplier_city", "text", 100),
    ("supplier_country", "text", 100),
]
_NAMES = [f[0] for f in _FIELDS]


def _typed(name: str, kind: str, arg) -> tuple[str, str]:
    t = f"t_{name}"
    if kind == "int":
        wide = f"TRY_CAST({t} AS DECIMAL(38,6))"
        value = f"CASE WHEN {wide} = floor({wide}) THEN TRY_CAST({wide} AS INTEGER) END"
        return value, f"({t} IS NOT NULL AND ({value}) IS NULL)"
    if kind == "dec":
        value = f"TRY_CAST({t} AS DECIMAL({arg[0]},{arg[1]}))"
        return value, f"({t} IS NOT NULL AND {value} IS NULL)"
    if kind == "date":
        ok = (f"({t} = '' OR (regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
              f"AND try_strptime({t}, '%m/%d/%Y') IS NOT NULL))")
        return t, f"({t} IS NOT NULL AND NOT {ok})"
    if arg is None:
        return t, "FALSE"
    return t, f"({t} IS NOT NULL AND length({t}) > {arg})"


def _date(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({col}, '%m/%d/%Y') AS DATE) END")


# One parse per payload: extract every field's text into a list, then name them.
_paths = ", ".join(f"'$.{n}'" for n in _NAMES)
_texts = ",\n    ".join(f"field_texts[{i + 1}] AS t_{n}" for i, n in enumerate(_NAMES))
_values = ",\n    ".join(f"{_typed(*f)[0]} AS {f[0]}" for f in _FIELDS)
_bad = " OR ".join(_typed(*f)[1] for f in _FIELDS)

# Every message, decoded: typed values plus a flag for conforming rows.
DECODED_CTES = f"""
valid_messages AS (
  SELECT msg_offset * 4 + msg_partition AS _seq, msg_partition, msg_offset, msg_timestamp, payload,
         CASE WHEN coalesce(json_valid(payload), FALSE) THEN payload ELSE 'null' END AS valid_payload
  FROM sale_messages),
raw_messages AS (
  SELECT _seq, msg_partition, msg_offset, msg_timestamp, payload,
         json_type(valid_payload) = 'OBJECT' AS is_object
  FROM valid_messages),
object_messages AS (
  SELECT *, CASE WHEN is_object THEN payload ELSE '{{}}' END AS object_payload FROM raw_messages),
message_lists AS (
  SELECT *, json_extract_string(object_payload, [{_paths}]) AS field_texts FROM object_messages),
message_texts AS (
  SELECT _seq, msg_partition, msg_offset, msg_timestamp, payload, is_object,
    {_texts}
  FROM message_lists),
decoded AS (
  SELECT _seq, msg_partition, msg_offset, msg_timestamp, payload,
    is_object AND NOT ({_bad}) AS conforms,
    {_values}
  FROM message_texts),
staged AS (SELECT * FROM decoded WHERE conforms)"""

# Dimension recipes: (table, id, [(column, staged expression)] keys, others).
_DIMS = {
    "dim_customers": ("customer_id",
                      [("first_name", "customer_first_name"), ("last_name", "customer_last_name"),
                       ("age", "customer_age"), ("email", "customer_email"), ("country", "customer_country")],
                      [("postal_code", "customer_postal_code")]),
    "dim_sellers": ("seller_id",
                    [("first_name", "seller_first_name"), ("last_name", "seller_last_name"),
                     ("email", "seller_email"), ("country", "seller_country")],
                    [("postal_code", "seller_postal_code")]),
    "dim_products": ("product_id",
                     [("name", "product_name"), ("category", "product_category"), ("price", "product_price"),
                      ("weight", "product_weight"), ("color", "product_color"), ("size", "product_size"),
                      ("brand", "product_brand"), ("material", "product_material"),
                      ("description", "product_description"), ("rating", "product_rating"),
                      ("reviews", "product_reviews"), ("release_date", _date("product_release_date")),
                      ("expiry_date", _date("product_expiry_date"))],
                     [("pet_category", "pet_category")]),
    "dim_stores": ("store_id",
                   [("name", "store_name"), ("location", "store_location"), ("city", "store_city"),
                    ("country", "store_country")],
                   [("state", "store_state"), ("phone", "store_phone"), ("email", "store_email")]),
    "dim_suppliers": ("supplier_id",
                      [("name", "supplier_name"), ("contact", "supplier_contact"), ("email", "supplier_email")],
                      [("phone", "supplier_phone"), ("address", "supplier_address"), ("city", "supplier_city"),
                       ("country", "supplier_country")]),
    "dim_pets": ("pet_id",
                 [("customer_id", "customer_id"), ("pet_name", "customer_pet_name"),
                  ("pet_breed", "customer_pet_breed")],
                 [("pet_type", "customer_pet_type")]),
}
_PRIOR = {"dim_customers": "prior_customers", "dim_products": "prior_products"}


def _dimension_ctes(table: str, source: str) -> str:
    id_col, keys, others = _DIMS[table]
    short = table[4:]
    key_names = [k for k, _ in keys]
    other_names = [o for o, _ in others]
    cols = ", ".join(f"{expr} AS {name}" for name, expr in keys + others)
    complete = " AND ".join(f"{k} IS NOT NULL" for k in key_names)
    prior = _PRIOR.get(table)
    if prior:
        on_prior = " AND ".join(f"p.{k} = f.{k}" for k in key_names)
        keymap = f"""
{short}_map AS (
  SELECT f.*, coalesce(p.{id_col}, f.first_seq) AS {id_col}, p.{id_col} IS NULL AS is_new
  FROM {short}_first f LEFT JOIN {prior} p ON {on_prior}),"""
        prior_rows = f"SELECT {id_col}, {', '.join(key_names + other_names)} FROM {prior} UNION ALL "
    else:
        keymap = f"""
{short}_map AS (SELECT f.*, f.first_seq AS {id_col}, TRUE AS is_new FROM {short}_first f),"""
        prior_rows = ""
    on_map = " AND ".join(f"r.{k} = m.{k}" for k in key_names)
    firsts_attr = ", ".join(f"r.{o}" for o in other_names)
    return f"""
{short}_rows AS (SELECT _seq, {cols} FROM {source}),
{short}_first AS (
  SELECT {', '.join(key_names)}, min(_seq) AS first_seq FROM {short}_rows
  WHERE {complete} GROUP BY {', '.join(key_names)}),{keymap}
{short}_new AS (
  SELECT m.{id_col}, {', '.join('m.' + k for k in key_names)}, {firsts_attr}
  FROM {short}_map m JOIN {short}_rows r ON r._seq = m.first_seq WHERE m.is_new),
{table} AS (
  {prior_rows}SELECT {id_col}, {', '.join(key_names + other_names)} FROM {short}_new
  UNION ALL SELECT _seq, {', '.join(key_names + other_names)} FROM {short}_rows WHERE NOT ({complete})),
{short}_assign AS (
  SELECT r._seq, coalesce(m.{id_col}, r._seq) AS {id_col}
  FROM {short}_rows r LEFT JOIN {short}_map m ON {on_map})"""


_pet_source = "(SELECT s.*, a.customer_id FROM staged s JOIN customers_assign a ON a._seq = s._seq)"

WAREHOUSE_CTES = DECODED_CTES + "," + ",".join([
    _dimension_ctes("dim_customers", "staged"),
    _dimension_ctes("dim_pets", _pet_source),
    _dimension_ctes("dim_sellers", "staged"),
    _dimension_ctes("dim_products", "staged"),
    _dimension_ctes("dim_stores", "staged"),
    _dimension_ctes("dim_suppliers", "staged"),
]) + f""",
fact_sales AS (
  SELECT s._seq AS sale_id, c.customer_id, se.seller_id, p.product_id, st.store_id, su.supplier_id,
         {_date('s.sale_date')} AS sale_date, s.sale_quantity AS quantity, s.sale_total_price AS total_price,
         CASE WHEN s.sale_quantity <> 0 AND s.sale_total_price IS NOT NULL THEN
           CAST(sign(CAST(s.sale_total_price * 100 AS HUGEINT)) * sign(s.sale_quantity)
                * ((2 * abs(CAST(s.sale_total_price * 100 AS HUGEINT)) + abs(s.sale_quantity))
                   // (2 * abs(s.sale_quantity))) AS DECIMAL(20,0)) * 0.01 END AS unit_price
  FROM staged s
  JOIN customers_assign c ON c._seq = s._seq JOIN sellers_assign se ON se._seq = s._seq
  JOIN products_assign p ON p._seq = s._seq JOIN stores_assign st ON st._seq = s._seq
  JOIN suppliers_assign su ON su._seq = s._seq)"""


def _cents(num_hundredths: str, den: str) -> str:
    """round_half_away(num / den) in hundredths, as DECIMAL(20,2); NULL on a zero or NULL divisor."""
    a, b = f"CAST({num_hundredths} AS HUGEINT)", f"CAST({den} AS HUGEINT)"
    return (f"CAST(CASE WHEN {b} <> 0 THEN CAST(sign({a}) * sign({b}) * ((2 * abs({a}) + abs({b})) "
            f"// (2 * abs({b}))) AS DECIMAL(20,0)) * 0.01 END AS DECIMAL(20,2))")


def _ratio(num: str, den: str) -> str:
    """r(num / den) for a decimal or integer numerator."""
    return _cents(f"({num}) * 100", den)


def _with(body: str) -> str:
    return f"WITH {WAREHOUSE_CTES}\n{body}"


_PER_PRODUCT = """(SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS qty,
          CAST(SUM(total_price) AS DECIMAL(20,2)) AS rev, COUNT(*) AS n FROM fact_sales GROUP BY product_id)"""
_PRODUCT_SALES = f"""(SELECT p.product_id, p.name AS product_name, p.category, p.rating, p.reviews,
          s.qty AS total_quantity_sold, s.rev AS total_revenue
   FROM dim_products p LEFT JOIN {_PER_PRODUCT} s ON s.product_id = p.product_id)"""
_PER_CUSTOMER = """(SELECT customer_id, SUM(total_price) AS rev, COUNT(*) AS n, COUNT(total_price) AS priced,
          MAX(sale_date) AS last_date FROM fact_sales GROUP BY customer_id)"""
_PER_STORE = """(SELECT store_id, SUM(total_price) AS rev, SUM(quantity) AS qty, COUNT(*) AS n,
          COUNT(total_price) AS priced, MIN(total_price) AS min_tp, MAX(total_price) AS max_tp
   FROM fact_sales GROUP BY store_id)"""
_PER_SUPPLIER = """(SELECT f.supplier_id, SUM(f.total_price) AS rev, SUM(f.quantity) AS qty, COUNT(*) AS n,
          COUNT(DISTINCT f.product_id) AS product_count, SUM(p.price) AS price_sum, COUNT(p.price) AS priced,
          MIN(p.price) AS min_price, MAX(p.price) AS max_price
   FROM fact_sales f JOIN dim_products p ON p.product_id = f.product_id GROUP BY f.supplier_id)"""
_NAME = "concat(coalesce(c.first_name, ''), ' ', coalesce(c.last_name, ''))"
_MONTHLY = """(SELECT date_trunc('month', sale_date)::DATE AS month, SUM(total_price) AS rev,
          SUM(quantity) AS qty, COUNT(*) AS n, COUNT(total_price) AS priced, COUNT(quantity) AS counted
   FROM fact_sales GROUP BY 1)"""

MESSAGES_TO_STAGING = f"WITH {DECODED_CTES}\nSELECT _seq, {', '.join(_NAMES)} FROM staged"

STAGING_REJECTS = f"""WITH {DECODED_CTES}
SELECT _seq, msg_partition, msg_offset, payload, 'refused' AS reason FROM decoded WHERE NOT conforms"""

RESEND_AUDIT = """WITH m AS (SELECT msg_offset * 4 + msg_partition AS _seq, payload FROM sale_messages
                   WHERE payload IS NOT NULL),
g AS (SELECT payload, min(_seq) AS first_seq, COUNT(*) AS copies FROM m GROUP BY payload HAVING COUNT(*) > 1)
SELECT m._seq, g.first_seq, g.copies FROM m JOIN g ON g.payload = m.payload WHERE m._seq > g.first_seq"""

PROFILE_ROW_COUNT = f"WITH {DECODED_CTES}\nSELECT COUNT(*) AS row_count FROM staged"
PROFILE_DISTINCT_IDS = f"WITH {DECODED_CTES}\nSELECT COUNT(DISTINCT id) AS distinct_ids FROM staged"
PROFILE_KEY_CARDINALITY = f"""WITH {DECODED_CTES}
SELECT COUNT(DISTINCT sale_customer_id) AS distinct_customer_ids, COUNT(DISTINCT sale_seller_id) AS distinct_seller_ids,
       COUNT(DISTINCT sale_product_id) AS distinct_product_ids FROM staged"""
PROFILE_KEY_LOOKUP = f"WITH {DECODED_CTES}\nSELECT _seq, customer_last_name FROM staged WHERE sale_customer_id = 1"
PROFILE_DISTINCT_VALUES = f"WITH {DECODED_CTES}\nSELECT DISTINCT pet_category FROM staged"
PROFILE_PREVIEW = f"WITH {DECODED_CTES}\nSELECT _seq, sale_date FROM staged ORDER BY _seq LIMIT 10"
DUPLICATE_ROWS = f"""WITH {DECODED_CTES}
SELECT 'mock_data - полные дубликаты' AS check_type, COUNT(*) AS duplicate_count FROM (
  SELECT {', '.join(n for n in _NAMES if n != 'id')} FROM staged
  GROUP BY ALL HAVING COUNT(*) > 1)"""
DUPLICATE_KEYS = f"""WITH {DECODED_CTES}
SELECT 'dim_customers - дубликаты ключам' AS check_type, COUNT(*) AS duplicate_count FROM (
  SELECT customer_first_name, customer_last_name, customer_email, customer_age, customer_country,
         customer_postal_code FROM staged GROUP BY ALL HAVING COUNT(*) > 1)"""

WAREHOUSE_LOAD = _with("SELECT * FROM fact_sales")
DIM_CUSTOMERS = _with("SELECT * FROM dim_customers")
DIM_SELLERS = _with("SELECT * FROM dim_sellers")
DIM_PRODUCTS = _with("SELECT * FROM dim_products")
DIM_STORES = _with("SELECT store_id, name, location, city, state, country, phone, email FROM dim_stores")
DIM_SUPPLIERS = _with("SELECT * FROM dim_suppliers")
DIM_PETS = _with("SELECT pet_id, customer_id, pet_type, pet_name, pet_breed FROM dim_pets")

RUNNING_FACT_COUNT = _with("SELECT sale_id, COUNT(*) OVER (ORDER BY sale_id) AS running_total FROM fact_sales")

THRESHOLD_GATE = _with("""SELECT '10000_rows_script' AS script_name, 10000 AS rows_count, sale_id AS crossing_sale_id
FROM (SELECT sale_id, row_number() OVER (ORDER BY sale_id) AS rn FROM fact_sales) WHERE rn = 10000
  AND NOT EXISTS (SELECT 1 FROM script_log WHERE script_name = '10000_rows_script' AND rows_count = 10000)""")

PRODUCT_TOP_10_SALES = _with(f"""SELECT p.product_id, p.name AS product_name, p.category,
  s.qty AS total_quantity_sold, s.rev AS total_revenue, s.n AS number_of_sales
FROM {_PER_PRODUCT} s JOIN dim_products p ON p.product_id = s.product_id
ORDER BY s.qty DESC NULLS FIRST, p.product_id LIMIT 10""")

PRODUCT_CATEGORY_REVENUE = _with(f"""SELECT p.category, CAST(SUM(f.total_price) AS DECIMAL(20,2)) AS total_revenue,
  CAST(SUM(f.quantity) AS BIGINT) AS total_quantity, COUNT(*) AS number_of_sales,
  {_ratio('SUM(f.total_price)', 'SUM(f.quantity)')} AS avg_price_per_item
FROM fact_sales f JOIN dim_products p ON p.product_id = f.product_id GROUP BY p.category""")

PRODUCT_RATINGS_REVIEWS = _with(f"SELECT * FROM {_PRODUCT_SALES}")

CUSTOMER_TOP_10_SPENDERS = _with(f"""SELECT c.customer_id, {_NAME} AS customer_name, c.country,
  CAST(s.rev AS DECIMAL(20,2)) AS total_spent, s.n AS total_orders, {_ratio('s.rev', 's.priced')} AS avg_order_value
FROM {_PER_CUSTOMER} s JOIN dim_customers c ON c.customer_id = s.customer_id
ORDER BY s.rev DESC NULLS FIRST, c.customer_id LIMIT 10""")

CUSTOMER_DISTRIBUTION_BY_COUNTRY = _with(f"""SELECT c.country, COUNT(*) AS customer_count,
  CAST(SUM(s.rev) AS DECIMAL(20,2)) AS total_revenue, {_ratio('SUM(s.rev)', 'COUNT(s.rev)')} AS avg_customer_value
FROM {_PER_CUSTOMER} s JOIN dim_customers c ON c.customer_id = s.customer_id GROUP BY c.country""")

CUSTOMER_AVG_ORDER_VALUE = _with(f"""SELECT c.customer_id, {_NAME} AS customer_name, c.country, s.n AS total_orders,
  CAST(s.rev AS DECIMAL(20,2)) AS total_spent, {_ratio('s.rev', 's.priced')} AS avg_order_value,
  s.last_date AS last_purchase_date
FROM {_PER_CUSTOMER} s JOIN dim_customers c ON c.customer_id = s.customer_id""")

SALES_TIME_TRENDS = _with(f"""SELECT date_trunc('year', month)::DATE AS sale_year, month AS sale_month,
  strftime(month, '%Y-%m') AS year_month, CAST(rev AS DECIMAL(20,2)) AS monthly_revenue,
  CAST(qty AS BIGINT) AS monthly_quantity, n AS monthly_orders, CAST(prev AS DECIMAL(20,2)) AS prev_month_revenue,
  {_cents('(rev - prev) * 1000000', 'prev * 100')} AS revenue_growth_percent
FROM (SELECT *, lag(rev) OVER (ORDER BY month ASC NULLS LAST) AS prev FROM {_MONTHLY})""")

SALES_MONTHLY_COMPARISON = _with("""SELECT CAST(year(sale_date) AS INTEGER) AS sale_year,
  CAST(month(sale_date) AS INTEGER) AS sale_month, rpad(monthname(min(sale_date)), 9, ' ') AS month_name,
  CAST(SUM(total_price) AS DECIMAL(20,2)) AS revenue, CAST(SUM(quantity) AS BIGINT) AS quantity_sold,
  COUNT(*) AS order_count
FROM fact_sales GROUP BY 1, 2""")

AVG_ORDER_SIZE_MONTHLY = _with(f"""SELECT month AS sale_month, strftime(month, '%Y-%m') AS year_month,
  {_ratio('rev', 'priced')} AS avg_order_value, {_ratio('qty', 'counted')} AS avg_items_per_order, n AS total_orders
FROM {_MONTHLY}""")

STORE_TOP_5_REVENUE = _with(f"""SELECT st.store_id, st.name AS store_name, st.city, st.country,
  CAST(s.rev AS DECIMAL(20,2)) AS total_revenue, s.n AS total_sales, CAST(s.qty AS BIGINT) AS total_quantity_sold,
  {_ratio('s.rev', 's.n')} AS avg_sale_value
FROM {_PER_STORE} s JOIN dim_stores st ON st.store_id = s.store_id
ORDER BY s.rev DESC NULLS FIRST, st.store_id LIMIT 5""")

STORE_SALES_BY_LOCATION = _with(f"""SELECT st.country, st.city, COUNT(*) AS store_count,
  CAST(SUM(s.rev) AS DECIMAL(20,2)) AS total_revenue, CAST(SUM(s.n) AS BIGINT) AS total_sales,
  {_ratio('SUM(s.rev)', 'SUM(s.n)')} AS avg_sale_value
FROM {_PER_STORE} s JOIN dim_stores st ON st.store_id = s.store_id GROUP BY st.country, st.city""")

STORE_AVG_ORDER_VALUE = _with(f"""SELECT st.store_id, st.name AS store_name, st.city, st.country, s.n AS total_orders,
  CAST(s.rev AS DECIMAL(20,2)) AS total_revenue, {_ratio('s.rev', 's.priced')} AS avg_order_value,
  s.min_tp AS min_order_value, s.max_tp AS max_order_value
FROM {_PER_STORE} s JOIN dim_stores st ON st.store_id = s.store_id""")

SUPPLIER_TOP_5_REVENUE = _with(f"""SELECT su.supplier_id, su.name AS supplier_name, su.country,
  CAST(s.rev AS DECIMAL(20,2)) AS total_revenue, CAST(s.qty AS BIGINT) AS total_quantity_sold, s.n AS total_sales,
  {_ratio('s.price_sum', 's.priced')} AS avg_product_price
FROM {_PER_SUPPLIER} s JOIN dim_suppliers su ON su.supplier_id = s.supplier_id
ORDER BY s.rev DESC NULLS FIRST, su.supplier_id LIMIT 5""")

SUPPLIER_AVG_PRICES = _with(f"""SELECT su.supplier_id, su.name AS supplier_name, su.country, s.product_count,
  {_ratio('s.price_sum', 's.priced')} AS avg_product_price, s.min_price AS min_product_price,
  s.max_price AS max_product_price, CAST(s.rev AS DECIMAL(20,2)) AS total_revenue
FROM {_PER_SUPPLIER} s JOIN dim_suppliers su ON su.supplier_id = s.supplier_id""")

SUPPLIER_SALES_BY_COUNTRY = _with(f"""SELECT su.country, COUNT(DISTINCT su.supplier_id) AS supplier_count,
  CAST(SUM(f.total_price) AS DECIMAL(20,2)) AS total_revenue, CAST(SUM(f.quantity) AS BIGINT) AS total_quantity_sold,
  {_ratio('SUM(f.total_price)', 'SUM(f.quantity)')} AS avg_price_per_item
FROM fact_sales f JOIN dim_suppliers su ON su.supplier_id = f.supplier_id GROUP BY su.country""")

PRODUCT_RATING_HIGH = _with(f"""SELECT * FROM {_PRODUCT_SALES} WHERE rating IS NOT NULL
ORDER BY rating DESC, reviews DESC NULLS FIRST, product_id LIMIT 10""")

PRODUCT_RATING_LOW = _with(f"""SELECT * FROM {_PRODUCT_SALES} WHERE rating > 0
ORDER BY rating ASC, reviews DESC NULLS FIRST, product_id LIMIT 10""")

PRODUCT_RATING_SALES_CORRELATION = _with(f"""SELECT *, CASE WHEN rating >= 4.5 THEN 'Excellent'
  WHEN rating >= 4.0 THEN 'Very Good' WHEN rating >= 3.5 THEN 'Good' WHEN rating >= 3.0 THEN 'Average'
  ELSE 'Poor' END AS rating_category
FROM {_PRODUCT_SALES} WHERE rating IS NOT NULL""")

PRODUCT_MOST_REVIEWS = _with(f"""SELECT *, CAST(CAST(trunc(total_quantity_sold / reviews) AS BIGINT) AS DECIMAL(20,2))
  AS sales_per_review
FROM {_PRODUCT_SALES} WHERE reviews > 0 ORDER BY reviews DESC, product_id LIMIT 15""")

INTEGRITY_AUDIT_CLEAN = _with("""SELECT 'fact_sales' AS table_name, 'primary_key' AS constraint_name,
  COUNT(*) - COUNT(DISTINCT sale_id) AS violations FROM fact_sales""")

LATE_SALES_BY_MONTH = _with("""SELECT date_trunc('month', f.sale_date)::DATE AS sale_month,
  COUNT(*) FILTER (WHERE CAST(s.msg_timestamp AS DATE) > last_day(f.sale_date)) AS late_sales,
  CAST(SUM(f.total_price) FILTER (WHERE CAST(s.msg_timestamp AS DATE) > last_day(f.sale_date)) AS DECIMAL(20,2))
    AS late_revenue,
  COUNT(*) AS total_sales,
  CAST(COUNT(*) FILTER (WHERE CAST(s.msg_timestamp AS DATE) > last_day(f.sale_date)) AS DOUBLE) / COUNT(*)
    AS late_share
FROM fact_sales f JOIN staged s ON s._seq = f.sale_id WHERE f.sale_date IS NOT NULL GROUP BY 1""")

CUSTOMER_HISTORY = f"""WITH {DECODED_CTES},
people AS (
  SELECT *, lower(trim(customer_email)) AS email,
    row(customer_first_name, customer_last_name, customer_age, customer_country, customer_postal_code) AS details
  FROM staged WHERE trim(customer_email) <> ''),
marked AS (
  SELECT *, CASE WHEN row_number() OVER w > 1 AND details IS NOT DISTINCT FROM lag(details) OVER w THEN 0 ELSE 1 END AS fresh
  FROM people WINDOW w AS (PARTITION BY email ORDER BY _seq)),
numbered AS (SELECT *, sum(fresh) OVER (PARTITION BY email ORDER BY _seq) AS version FROM marked)
SELECT email, version, min(_seq) AS from_seq, lead(min(_seq)) OVER (PARTITION BY email ORDER BY version) AS until_seq,
  any_value(customer_first_name), any_value(customer_last_name), any_value(customer_age), any_value(customer_country),
  any_value(customer_postal_code), count(*) AS sales
FROM numbered GROUP BY email, version"""


def _conflict_parts() -> str:
    parts = []
    for table, (id_col, keys, others) in _DIMS.items():
        short = table[4:]
        on = " AND ".join(f"r.{k} = m.{k}" for k, _ in keys)
        for attr, _ in others:
            parts.append(f"""SELECT '{table}' AS dimension, m.{id_col} AS member_id, '{attr}' AS attribute,
    COUNT(DISTINCT r.{attr}) + MAX(CASE WHEN r.{attr} IS NULL THEN 1 ELSE 0 END) AS distinct_values,
    CAST(n.{attr} AS VARCHAR) AS kept_value
  FROM {short}_rows r JOIN {short}_map m ON {on} JOIN {short}_new n ON n.{id_col} = m.{id_col}
  WHERE m.is_new GROUP BY m.{id_col}, n.{attr}
  HAVING COUNT(DISTINCT r.{attr}) + MAX(CASE WHEN r.{attr} IS NULL THEN 1 ELSE 0 END) >= 2""")
    return "\nUNION ALL\n".join(parts)


KEY_ATTRIBUTE_CONFLICTS = _with(_conflict_parts())


def _audit_parts() -> str:
    parts = []
    for table, (id_col, keys, _) in list(_DIMS.items()) + [("fact_sales", ("sale_id", [], []))]:
        parts.append(f"""SELECT '{table}' AS table_name, 'primary_key' AS constraint_name,
    CAST(COUNT(*) - COUNT(DISTINCT {id_col}) AS BIGINT) AS violations FROM {table}""")
        if keys:
            names = ", ".join(k for k, _ in keys)
            complete = " AND ".join(f"{k} IS NOT NULL" for k, _ in keys)
            parts.append(f"""SELECT '{table}', 'natural_key', CAST(coalesce(SUM(n - 1), 0) AS BIGINT)
  FROM (SELECT COUNT(*) AS n FROM {table} WHERE {complete} GROUP BY {names})""")
    refs = [("dim_pets", "customer_id", "dim_customers", "customer_fk")] + [
        ("fact_sales", col, table, name) for col, table, name in (
            ("customer_id", "dim_customers", "customer_fk"), ("seller_id", "dim_sellers", "seller_fk"),
            ("product_id", "dim_products", "product_fk"), ("store_id", "dim_stores", "store_fk"),
            ("supplier_id", "dim_suppliers", "supplier_fk"))]
    for child, col, parent, name in refs:
        parts.append(f"""SELECT '{child}', '{name}', CAST(COUNT(*) AS BIGINT) FROM {child} c
  WHERE c.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{col} = c.{col})""")
    return "\nUNION ALL\n".join(parts)


INTEGRITY_AUDIT = _with(_audit_parts())

STAGING_PROFILE_SUMMARY = f"""WITH {DECODED_CTES}
SELECT 'row_count' AS metric, CAST(COUNT(*) AS BIGINT) AS value FROM staged
UNION ALL SELECT 'distinct_ids', COUNT(DISTINCT id) FROM staged
UNION ALL SELECT 'distinct_customer_ids', COUNT(DISTINCT sale_customer_id) FROM staged
UNION ALL SELECT 'distinct_seller_ids', COUNT(DISTINCT sale_seller_id) FROM staged
UNION ALL SELECT 'distinct_product_ids', COUNT(DISTINCT sale_product_id) FROM staged
UNION ALL SELECT 'full_duplicate_groups', COUNT(*) FROM (
  SELECT {', '.join(n for n in _NAMES if n != 'id')} FROM staged GROUP BY ALL HAVING COUNT(*) > 1)
UNION ALL SELECT 'customer_key_duplicate_groups', COUNT(*) FROM (
  SELECT customer_first_name, customer_last_name, customer_email, customer_age, customer_country,
         customer_postal_code FROM staged GROUP BY ALL HAVING COUNT(*) > 1)"""

# Every grouped revenue report adds up to the fact table's revenue; each
# total is taken from its own grouping, as the reports group.
REVENUE_RECONCILIATION = _with(""", totals AS (
  SELECT 'fact_sales' AS source, SUM(total_price) AS total_revenue FROM fact_sales
  UNION ALL SELECT 'product_category_revenue', SUM(r) FROM (
    SELECT SUM(f.total_price) AS r FROM fact_sales f JOIN dim_products p ON p.product_id = f.product_id
    GROUP BY p.category)
  UNION ALL SELECT 'customer_distribution_by_country', SUM(r) FROM (
    SELECT SUM(f.total_price) AS r FROM fact_sales f JOIN dim_customers c ON c.customer_id = f.customer_id
    GROUP BY c.country)
  UNION ALL SELECT 'sales_time_trends', SUM(r) FROM (
    SELECT SUM(total_price) AS r FROM fact_sales GROUP BY date_trunc('month', sale_date))
  UNION ALL SELECT 'sales_monthly_comparison', SUM(r) FROM (
    SELECT SUM(total_price) AS r FROM fact_sales GROUP BY year(sale_date), month(sale_date))
  UNION ALL SELECT 'store_sales_by_location', SUM(r) FROM (
    SELECT SUM(f.total_price) AS r FROM fact_sales f JOIN dim_stores s ON s.store_id = f.store_id
    GROUP BY s.country, s.city)
  UNION ALL SELECT 'supplier_sales_by_country', SUM(r) FROM (
    SELECT SUM(f.total_price) AS r FROM fact_sales f JOIN dim_suppliers s ON s.supplier_id = f.supplier_id
    GROUP BY s.country))
SELECT source, CAST(total_revenue AS DECIMAL(20,2)) AS total_revenue,
       total_revenue IS NOT DISTINCT FROM (SELECT total_revenue FROM totals WHERE source = 'fact_sales')
         AS matches
FROM totals""")

# Query name -> statement, for every query that these statements describe.
QUERIES: dict[str, str] = {
    "messages_to_staging": MESSAGES_TO_STAGING,
    "resend_audit": RESEND_AUDIT,
    "profile_row_count": PROFILE_ROW_COUNT,
    "profile_distinct_ids": PROFILE_DISTINCT_IDS,
    "profile_key_cardinality": PROFILE_KEY_CARDINALITY,
    "profile_key_lookup": PROFILE_KEY_LOOKUP,
    "profile_distinct_values": PROFILE_DISTINCT_VALUES,
    "profile_preview": PROFILE_PREVIEW,
    "duplicate_rows": DUPLICATE_ROWS,
    "duplicate_keys": DUPLICATE_KEYS,
    "warehouse_load": WAREHOUSE_LOAD,
    "dim_customers": DIM_CUSTOMERS,
    "dim_sellers": DIM_SELLERS,
    "dim_products": DIM_PRODUCTS,
    "dim_stores": DIM_STORES,
    "dim_suppliers": DIM_SUPPLIERS,
    "dim_pets": DIM_PETS,
    "running_fact_count": RUNNING_FACT_COUNT,
    "threshold_gate": THRESHOLD_GATE,
    "product_top_10_sales": PRODUCT_TOP_10_SALES,
    "product_category_revenue": PRODUCT_CATEGORY_REVENUE,
    "product_ratings_reviews": PRODUCT_RATINGS_REVIEWS,
    "customer_top_10_spenders": CUSTOMER_TOP_10_SPENDERS,
    "customer_distribution_by_country": CUSTOMER_DISTRIBUTION_BY_COUNTRY,
    "customer_avg_order_value": CUSTOMER_AVG_ORDER_VALUE,
    "sales_time_trends": SALES_TIME_TRENDS,
    "sales_monthly_comparison": SALES_MONTHLY_COMPARISON,
    "avg_order_size_monthly": AVG_ORDER_SIZE_MONTHLY,
    "store_top_5_revenue": STORE_TOP_5_REVENUE,
    "store_sales_by_location": STORE_SALES_BY_LOCATION,
    "store_avg_order_value": STORE_AVG_ORDER_VALUE,
    "supplier_top_5_revenue": SUPPLIER_TOP_5_REVENUE,
    "supplier_avg_prices": SUPPLIER_AVG_PRICES,
    "supplier_sales_by_country": SUPPLIER_SALES_BY_COUNTRY,
    "product_rating_high": PRODUCT_RATING_HIGH,
    "product_rating_low": PRODUCT_RATING_LOW,
    "product_rating_sales_correlation": PRODUCT_RATING_SALES_CORRELATION,
    "product_most_reviews": PRODUCT_MOST_REVIEWS,
    "customer_history": CUSTOMER_HISTORY,
    "late_sales_by_month": LATE_SALES_BY_MONTH,
    "stream_warehouse_load": WAREHOUSE_LOAD,
    "key_attribute_conflicts": KEY_ATTRIBUTE_CONFLICTS,
    "integrity_audit": INTEGRITY_AUDIT,
    "staging_profile_summary": STAGING_PROFILE_SUMMARY,
    "revenue_reconciliation": REVENUE_RECONCILIATION,
    "live_sales_time_trends": SALES_TIME_TRENDS,
}
