"""The nineteen warehouse reports, each defined once in Spark SQL.

A report is SQL text with table placeholders (``{fact}``, ``{products}``,
...). :meth:`Warehouse.sql` binds them to DataFrames for an ad-hoc run, and
:meth:`Warehouse.view_text` binds them to table paths so the same text can
back a catalog view that re-reads the tables on every query.

Conventions shared by every report:

* REV = ``SUM(total_price)``, QTY = ``SUM(quantity)``, N = ``COUNT(*)`` of facts.
* A mean is the exact decimal sum over the count of non-NULL values, then
  rounded half away from zero to cents (Spark's ``avg`` would round to six
  places first and could round twice). A zero or NULL divisor gives NULL.
* Descending sorts put NULL first; ties go to the smaller id, so a top-k is
  deterministic.

Plan shape: facts are aggregated per member id *before* the join with the
dimension, so the join sees one row per member instead of one per sale and
a hot member is combined map-side. Top-k reports compile to
``TakeOrderedAndProject`` (a per-task heap, no global sort).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

# Placeholder name -> warehouse table.
PLACEHOLDERS: dict[str, str] = {
    "fact": "fact_sales",
    "customers": "dim_customers",
    "pets": "dim_pets",
    "sellers": "dim_sellers",
    "products": "dim_products",
    "stores": "dim_stores",
    "suppliers": "dim_suppliers",
    "totals": "report_totals",
}


def _cents(expr: str) -> str:
    return f"CAST(ROUND({expr}, 2) AS DECIMAL(20,2))"


def _ratio(num: str, den: str) -> str:
    """num / den rounded half away from zero to cents; NULL on a zero or NULL divisor."""
    return _cents(f"try_divide(CAST({num} AS DECIMAL(24,2)), {den})")


PER_PRODUCT = """
  SELECT product_id, SUM(quantity) AS qty, SUM(total_price) AS rev, COUNT(*) AS n
  FROM {fact} GROUP BY product_id"""

PER_CUSTOMER = """
  SELECT customer_id, SUM(total_price) AS rev, COUNT(*) AS n,
         COUNT(total_price) AS priced, MAX(sale_date) AS last_date
  FROM {fact} GROUP BY customer_id"""

PER_STORE = """
  SELECT store_id, SUM(total_price) AS rev, SUM(quantity) AS qty, COUNT(*) AS n,
         COUNT(total_price) AS priced, MIN(total_price) AS min_tp, MAX(total_price) AS max_tp
  FROM {fact} GROUP BY store_id"""

# Facts per (supplier, product) first: list prices are then joined once per
# pair, and a supplier's mean price is weighted by the pair's sale count.
PER_SUPPLIER_AND_PRODUCT = """
    SELECT supplier_id, product_id, SUM(total_price) AS rev, SUM(quantity) AS qty, COUNT(*) AS n
    FROM {fact} GROUP BY supplier_id, product_id"""

PER_SUPPLIER = f"""
  WITH pairs AS ({PER_SUPPLIER_AND_PRODUCT})
  SELECT pairs.supplier_id,
         CAST(SUM(pairs.rev) AS DECIMAL(20,2)) AS rev, SUM(pairs.qty) AS qty, SUM(pairs.n) AS n,
         COUNT(*) AS product_count,
         SUM(p.price * pairs.n) AS price_sum,
         SUM(CASE WHEN p.price IS NOT NULL THEN pairs.n ELSE 0 END) AS priced,
         MIN(p.price) AS min_price, MAX(p.price) AS max_price
  FROM pairs JOIN {{products}} p ON p.product_id = pairs.product_id
  GROUP BY pairs.supplier_id"""

SUPPLIER_SALES = """
  SELECT supplier_id, SUM(total_price) AS rev, SUM(quantity) AS qty
  FROM {fact} GROUP BY supplier_id"""

PRODUCT_SALES = f"""
  SELECT p.product_id, p.name AS product_name, p.category, p.rating, p.reviews,
         s.qty AS total_quantity_sold, s.rev AS total_revenue
  FROM {{products}} p LEFT JOIN ({PER_PRODUCT}) s ON s.product_id = p.product_id"""

CUSTOMER_NAME = "concat(coalesce(c.first_name, ''), ' ', coalesce(c.last_name, ''))"

MONTHLY = """
  SELECT trunc(sale_date, 'MM') AS month, SUM(total_price) AS rev, SUM(quantity) AS qty,
         COUNT(*) AS n, COUNT(total_price) AS priced, COUNT(quantity) AS counted
  FROM {fact} GROUP BY trunc(sale_date, 'MM')"""

# Month-over-month trend from per-month totals (the CTE ``monthly``). The
# window runs over one row per month, never over row-level data.
TREND_FROM_MONTHLY = f"""
, ordered AS (
  SELECT month, CAST(rev AS DECIMAL(20,2)) AS rev, qty, n,
         LAG(CAST(rev AS DECIMAL(20,2))) OVER (ORDER BY month ASC NULLS LAST) AS prev
  FROM monthly)
SELECT trunc(month, 'YEAR') AS sale_year, month AS sale_month,
       date_format(month, 'yyyy-MM') AS year_month,
       rev AS monthly_revenue, qty AS monthly_quantity, n AS monthly_orders,
       prev AS prev_month_revenue,
       {_ratio('(rev - prev) * 100', 'prev')} AS revenue_growth_percent
FROM ordered
ORDER BY sale_month ASC NULLS LAST"""

# The same trend from per-batch monthly totals kept by a stream.
LIVE_TREND_SQL = f"""
WITH monthly AS (
  SELECT month, SUM(rev) AS rev, SUM(qty) AS qty, SUM(n) AS n
  FROM {{monthly}} GROUP BY month)
{TREND_FROM_MONTHLY}"""

REPORT_SQL: dict[str, str] = {
    "product_top_10_sales": f"""
SELECT p.product_id, p.name AS product_name, p.category,
       s.qty AS total_quantity_sold, s.rev AS total_revenue, s.n AS number_of_sales
FROM ({PER_PRODUCT}) s JOIN {{products}} p ON p.product_id = s.product_id
ORDER BY total_quantity_sold DESC NULLS FIRST, product_id ASC
LIMIT {{k}}""",
    "product_category_revenue": f"""
SELECT p.category, CAST(SUM(s.rev) AS DECIMAL(20,2)) AS total_revenue, SUM(s.qty) AS total_quantity,
       SUM(s.n) AS number_of_sales, {_ratio('SUM(s.rev)', 'SUM(s.qty)')} AS avg_price_per_item
FROM ({PER_PRODUCT}) s JOIN {{products}} p ON p.product_id = s.product_id
GROUP BY p.category
ORDER BY total_revenue DESC NULLS FIRST, category ASC NULLS LAST""",
    "product_ratings_reviews": f"""
SELECT * FROM ({PRODUCT_SALES})
ORDER BY rating DESC NULLS FIRST, product_id ASC""",
    "customer_top_10_spenders": f"""
SELECT c.customer_id, {CUSTOMER_NAME} AS customer_name, c.country,
       s.rev AS total_spent, s.n AS total_orders, {_ratio('s.rev', 's.priced')} AS avg_order_value
FROM ({PER_CUSTOMER}) s JOIN {{customers}} c ON c.customer_id = s.customer_id
ORDER BY total_spent DESC NULLS FIRST, customer_id ASC
LIMIT {{k}}""",
    "customer_distribution_by_country": f"""
SELECT c.country, COUNT(*) AS customer_count, CAST(SUM(s.rev) AS DECIMAL(20,2)) AS total_revenue,
       {_ratio('SUM(s.rev)', 'COUNT(s.rev)')} AS avg_customer_value
FROM ({PER_CUSTOMER}) s JOIN {{customers}} c ON c.customer_id = s.customer_id
GROUP BY c.country
ORDER BY customer_count DESC, country ASC NULLS LAST""",
    "customer_avg_order_value": f"""
SELECT c.customer_id, {CUSTOMER_NAME} AS customer_name, c.country,
       s.n AS total_orders, s.rev AS total_spent, {_ratio('s.rev', 's.priced')} AS avg_order_value,
       s.last_date AS last_purchase_date
FROM ({PER_CUSTOMER}) s JOIN {{customers}} c ON c.customer_id = s.customer_id
WHERE s.n > 0""",
    "sales_time_trends": f"""
WITH monthly AS ({MONTHLY})
{TREND_FROM_MONTHLY}""",
    "sales_monthly_comparison": f"""
SELECT year(month) AS sale_year, month(month) AS sale_month,
       rpad(date_format(month, 'MMMM'), 9, ' ') AS month_name,
       rev AS revenue, qty AS quantity_sold, n AS order_count
FROM ({MONTHLY})
ORDER BY sale_year ASC NULLS LAST, sale_month ASC NULLS LAST""",
    "avg_order_size_monthly": f"""
SELECT month AS sale_month, date_format(month, 'yyyy-MM') AS year_month,
       {_ratio('rev', 'priced')} AS avg_order_value,
       {_ratio('qty', 'counted')} AS avg_items_per_order,
       n AS total_orders
FROM ({MONTHLY})
ORDER BY sale_month ASC NULLS LAST""",
    "store_top_5_revenue": f"""
SELECT st.store_id, st.name AS store_name, st.city, st.country,
       s.rev AS total_revenue, s.n AS total_sales, s.qty AS total_quantity_sold,
       {_ratio('s.rev', 's.n')} AS avg_sale_value
FROM ({PER_STORE}) s JOIN {{stores}} st ON st.store_id = s.store_id
ORDER BY total_revenue DESC NULLS FIRST, store_id ASC
LIMIT {{k}}""",
    "store_sales_by_location": f"""
SELECT st.country, st.city, COUNT(*) AS store_count, CAST(SUM(s.rev) AS DECIMAL(20,2)) AS total_revenue,
       SUM(s.n) AS total_sales, {_ratio('SUM(s.rev)', 'SUM(s.n)')} AS avg_sale_value
FROM ({PER_STORE}) s JOIN {{stores}} st ON st.store_id = s.store_id
GROUP BY st.country, st.city
ORDER BY total_revenue DESC NULLS FIRST, country ASC NULLS LAST, city ASC NULLS LAST""",
    "store_avg_order_value": f"""
SELECT st.store_id, st.name AS store_name, st.city, st.country,
       s.n AS total_orders, s.rev AS total_revenue, {_ratio('s.rev', 's.priced')} AS avg_order_value,
       s.min_tp AS min_order_value, s.max_tp AS max_order_value
FROM ({PER_STORE}) s JOIN {{stores}} st ON st.store_id = s.store_id""",
    "supplier_top_5_revenue": f"""
SELECT su.supplier_id, su.name AS supplier_name, su.country,
       s.rev AS total_revenue, s.qty AS total_quantity_sold, s.n AS total_sales,
       {_ratio('s.price_sum', 's.priced')} AS avg_product_price
FROM ({PER_SUPPLIER}) s JOIN {{suppliers}} su ON su.supplier_id = s.supplier_id
ORDER BY total_revenue DESC NULLS FIRST, supplier_id ASC
LIMIT {{k}}""",
    "supplier_avg_prices": f"""
SELECT su.supplier_id, su.name AS supplier_name, su.country, s.product_count,
       {_ratio('s.price_sum', 's.priced')} AS avg_product_price,
       s.min_price AS min_product_price, s.max_price AS max_product_price,
       s.rev AS total_revenue
FROM ({PER_SUPPLIER}) s JOIN {{suppliers}} su ON su.supplier_id = s.supplier_id
ORDER BY avg_product_price DESC NULLS FIRST, supplier_id ASC""",
    "supplier_sales_by_country": f"""
SELECT su.country, COUNT(*) AS supplier_count, CAST(SUM(s.rev) AS DECIMAL(20,2)) AS total_revenue,
       SUM(s.qty) AS total_quantity_sold, {_ratio('SUM(s.rev)', 'SUM(s.qty)')} AS avg_price_per_item
FROM ({SUPPLIER_SALES}) s
JOIN {{suppliers}} su ON su.supplier_id = s.supplier_id
GROUP BY su.country
ORDER BY total_revenue DESC NULLS FIRST, country ASC NULLS LAST""",
    "product_rating_high": f"""
SELECT * FROM ({PRODUCT_SALES})
WHERE rating IS NOT NULL
ORDER BY rating DESC NULLS FIRST, reviews DESC NULLS FIRST, product_id ASC
LIMIT {{k}}""",
    "product_rating_low": f"""
SELECT * FROM (
  SELECT * FROM ({PRODUCT_SALES})
  WHERE rating > 0
  ORDER BY rating ASC NULLS LAST, reviews DESC NULLS FIRST, product_id ASC
  LIMIT {{k}})
ORDER BY rating DESC, reviews DESC NULLS FIRST, product_id ASC""",
    "product_rating_sales_correlation": f"""
SELECT *,
       CASE WHEN rating >= 4.5 THEN 'Excellent'
            WHEN rating >= 4.0 THEN 'Very Good'
            WHEN rating >= 3.5 THEN 'Good'
            WHEN rating >= 3.0 THEN 'Average'
            ELSE 'Poor' END AS rating_category
FROM ({PRODUCT_SALES})
WHERE rating IS NOT NULL
ORDER BY total_quantity_sold DESC NULLS FIRST, product_id ASC""",
    "product_most_reviews": f"""
SELECT *, CAST(total_quantity_sold DIV reviews AS DECIMAL(20,2)) AS sales_per_review
FROM ({PRODUCT_SALES})
WHERE reviews > 0
ORDER BY reviews DESC, product_id ASC
LIMIT {{k}}""",
}

# Default k of the top-k reports.
DEFAULT_K: dict[str, int] = {
    "product_top_10_sales": 10,
    "customer_top_10_spenders": 10,
    "store_top_5_revenue": 5,
    "supplier_top_5_revenue": 5,
    "product_rating_high": 10,
    "product_rating_low": 10,
    "product_most_reviews": 15,
}

REPORT_NAMES: tuple[str, ...] = tuple(REPORT_SQL)


@dataclass
class Warehouse:
    """The seven warehouse tables as DataFrames, and optionally their paths."""

    tables: dict[str, DataFrame]
    paths: dict[str, str] | None = None
    # Load log of a batch-partitioned store: views then read only logged
    # batches (and the seed batch), never one that is still being written.
    log_path: str | None = None
    # Batches merged so far, and where the merged rows of each table are.
    merges: list[int] = field(default_factory=list)
    merged_paths: dict[str, str] = field(default_factory=dict)

    def __getitem__(self, table: str) -> DataFrame:
        return self.tables[table]

    @property
    def spark(self):
        return self.tables["fact_sales"].sparkSession

    def sql(self, template: str, **params) -> DataFrame:
        bound = {ph: self.tables[t] for ph, t in PLACEHOLDERS.items() if "{" + ph + "}" in template}
        return self.spark.sql(template, **bound, **params)

    def view_text(self, template: str, **params) -> str:
        """The template with each table as a path reference, for a catalog view."""
        if not self.paths:
            raise ValueError("view text needs the tables' storage paths")
        if self.log_path:
            logged = f"SELECT batch_id FROM parquet.`{self.log_path}`"
            later = f"batch_id > {self.merges[-1]} AND " if self.merges else ""
            refs = {ph: f"(SELECT * FROM parquet.`{self.paths[t]}` WHERE batch_id < 0 OR {later}batch_id IN ({logged}){self._merged(t)})"
                    for ph, t in PLACEHOLDERS.items() if t in self.paths}
        else:
            refs = {ph: f"parquet.`{self.paths[t]}`" for ph, t in PLACEHOLDERS.items() if t in self.paths}
        return template.format(**refs, **params)

    def _merged(self, table: str) -> str:
        if table not in self.merged_paths:
            return ""
        return f" UNION ALL SELECT * FROM parquet.`{self.merged_paths[table]}` WHERE batch_id IN ({', '.join(map(str, self.merges))})"


def monthly_totals(facts: DataFrame) -> DataFrame:
    """Per-month sums of a set of facts, to be added up across batches."""
    return facts.sparkSession.sql(MONTHLY, fact=facts)


def trend_from_monthly(monthly: DataFrame) -> DataFrame:
    """Month-over-month trend from per-batch monthly totals."""
    return monthly.sparkSession.sql(LIVE_TREND_SQL, monthly=monthly)


def report_text(wh: Warehouse, name: str) -> str:
    """The report's text; from kept sums instead of the facts where the warehouse has them."""
    from saleflake.plans.totals import from_totals

    return from_totals(REPORT_SQL[name]) if "report_totals" in wh.tables else REPORT_SQL[name]


def report(wh: Warehouse, name: str, k: int | None = None) -> DataFrame:
    """Run one report by name; ``k`` overrides the default of a top-k report."""
    params = {}
    if name in DEFAULT_K:
        params["k"] = int(DEFAULT_K[name] if k is None else k)
    return wh.sql(report_text(wh, name), **params)


def report_view_text(wh: Warehouse, name: str, k: int | None = None) -> str:
    params = {}
    if name in DEFAULT_K:
        params["k"] = int(DEFAULT_K[name] if k is None else k)
    return wh.view_text(report_text(wh, name), **params)
