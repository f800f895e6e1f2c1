"""Sales analyses over the sparse wide-column table ``product_cells``.

The table is a log of cell writes ``(row_key, family, qualifier, cell_value,
version)``; a sale is a row key and its current ``cf:product``,
``cf:town`` and ``cf:price`` cells (see :mod:`quarry.operators.cells`).
Every statistic reads the typed sales produced by one aggregation over the
log.  A missing price counts as 0; a current price that does not read as a
decimal number fails the job rather than being skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.numbers import plain_decimal_text
from quarry.operators.cells import current_cells, lookup, lookup_as_of, replace_cells_table, rows_to_cells, \
    typed_sales
from quarry.session import new_folder, run_token
from quarry.tables import read_table

# Families of the staff cell table and the columns stored in each.
EMPLOYEE_FAMILIES = {
    "PersonalData": ["nom", "prenom", "ville"],
    "ProfessionalData": ["depno", "salaire"],
}


def row_count(writes: DataFrame) -> DataFrame:
    """Number of distinct row keys, whatever their cells."""
    return writes.agg(F.count_distinct("row_key").alias("n"))


def total(sales: DataFrame) -> DataFrame:
    """Sum of all prices, a missing price counting 0; 0 on an empty table."""
    return sales.agg(F.coalesce(F.sum(F.coalesce("price", F.lit(0.0))), F.lit(0.0)).alias("total"))


def by_product(sales: DataFrame) -> DataFrame:
    return sales.groupBy("product").agg(F.sum(F.coalesce("price", F.lit(0.0))).alias("total"))


def by_town(sales: DataFrame) -> DataFrame:
    return sales.groupBy("town").agg(F.sum(F.coalesce("price", F.lit(0.0))).alias("total"))


def by_town_product(sales: DataFrame) -> DataFrame:
    """Total price per (town, product); missing values form their own groups, missing price is 0."""
    return sales.groupBy("town", "product").agg(
        F.sum(F.coalesce("price", F.lit(0.0))).alias("total"), F.count(F.lit(1)).alias("sales"))


def stats(sales: DataFrame) -> DataFrame:
    """Mean, minimum and maximum price with missing prices as 0, in one aggregation."""
    p = F.coalesce("price", F.lit(0.0))
    return sales.agg(F.coalesce(F.avg(p), F.lit(0.0)).alias("avg_price"),
                     F.min(p).alias("min_price"), F.max(p).alias("max_price"))


def employee_cells(emp: DataFrame, load_version: int) -> DataFrame:
    """Staff rows as cells keyed by id: personal and professional families."""
    text = emp.select(
        "id", "nom", "prenom", "ville",
        F.col("depno").cast("string").alias("depno"),
        plain_decimal_text("salaire").alias("salaire"),
    )
    return rows_to_cells(text, "id", EMPLOYEE_FAMILIES, load_version)


# Jobs over the input tables -------------------------------------------------

def _cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_cells")


def cells_upsert(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Current cells of the write log, written to ``output`` as the table's new contents."""
    merged = current_cells(_cells(spark, tables_dir))
    path = output or new_folder(spark, "product_cells_current")
    merged.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def cells_get(spark: SparkSession, tables_dir: str, family: str = "cf",
              qualifier: str = "price") -> DataFrame:
    return lookup(_cells(spark, tables_dir), family, qualifier)


def cells_scan_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_sales(_cells(spark, tables_dir))


def sales_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return row_count(_cells(spark, tables_dir))


def sales_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return total(typed_sales(_cells(spark, tables_dir)))


def sales_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return by_product(typed_sales(_cells(spark, tables_dir)))


def sales_by_town(spark: SparkSession, tables_dir: str) -> DataFrame:
    return by_town(typed_sales(_cells(spark, tables_dir)))


def sales_by_town_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return by_town_product(typed_sales(_cells(spark, tables_dir)))


def sales_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats(typed_sales(_cells(spark, tables_dir)))


def employee_cells_load(spark: SparkSession, tables_dir: str,
                        load_version: int = 1735689600000) -> DataFrame:
    """Replace a staff cell table with families PersonalData and ProfessionalData."""
    cells = employee_cells(read_table(spark, tables_dir, "employees"), load_version)
    db = f"staff_cells_{run_token()}"
    location = new_folder(spark, db)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{location}'")
    return replace_cells_table(spark, cells, f"{db}.employees", list(EMPLOYEE_FAMILIES),
                               f"{location}/employees")


# SQL statements of the same results, for checking --------------------------

_CURRENT = """(SELECT row_key, family, qualifier, decode(cell_value) AS cell_value, version
FROM (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                                   ORDER BY version DESC, cell_value DESC) AS rn
      FROM product_cells) WHERE rn = 1)"""
CELLS_UPSERT_SQL = f"SELECT * FROM {_CURRENT}"
CELLS_GET_SQL = f"""
SELECT k.row_key, c.cell_value FROM (SELECT DISTINCT row_key FROM product_cells) k
LEFT JOIN {_CURRENT} c ON c.row_key = k.row_key AND c.family = 'cf' AND c.qualifier = 'price'"""
_TYPED = f"""(SELECT k.row_key, p.cell_value AS product, t.cell_value AS town,
       CAST(trim(pr.cell_value) AS DOUBLE) AS price
FROM (SELECT DISTINCT row_key FROM product_cells) k
LEFT JOIN {_CURRENT} p ON p.row_key = k.row_key AND p.family = 'cf' AND p.qualifier = 'product'
LEFT JOIN {_CURRENT} t ON t.row_key = k.row_key AND t.family = 'cf' AND t.qualifier = 'town'
LEFT JOIN {_CURRENT} pr ON pr.row_key = k.row_key AND pr.family = 'cf' AND pr.qualifier = 'price')"""
CELLS_SCAN_TYPED_SQL = f"SELECT * FROM {_TYPED}"
SALES_ROW_COUNT_SQL = "SELECT count(DISTINCT row_key) AS n FROM product_cells"
SALES_TOTAL_SQL = f"SELECT coalesce(sum(coalesce(price, 0)), 0) AS total FROM {_TYPED}"
SALES_BY_PRODUCT_SQL = f"SELECT product, sum(coalesce(price, 0)) AS total FROM {_TYPED} GROUP BY product"
SALES_BY_TOWN_SQL = f"SELECT town, sum(coalesce(price, 0)) AS total FROM {_TYPED} GROUP BY town"
SALES_STATS_SQL = f"""
SELECT coalesce(avg(coalesce(price, 0)), 0) AS avg_price, min(coalesce(price, 0)) AS min_price,
       max(coalesce(price, 0)) AS max_price FROM {_TYPED}"""
EMPLOYEE_CELLS_LOAD_SQL = """
SELECT DISTINCT *, CAST(1735689600000 AS BIGINT) AS version FROM (
  SELECT CAST(id AS VARCHAR) AS row_key, 'PersonalData' AS family, 'nom' AS qualifier,
         nom AS cell_value FROM employees
  UNION ALL SELECT CAST(id AS VARCHAR), 'PersonalData', 'prenom', prenom FROM employees
  UNION ALL SELECT CAST(id AS VARCHAR), 'PersonalData', 'ville', ville FROM employees
  UNION ALL SELECT CAST(id AS VARCHAR), 'ProfessionalData', 'depno', CAST(depno AS VARCHAR)
            FROM employees
  UNION ALL SELECT CAST(id AS VARCHAR), 'ProfessionalData', 'salaire',
            CASE WHEN salaire = trunc(salaire) THEN CAST(CAST(salaire AS BIGINT) AS VARCHAR) || '.0'
                 ELSE CAST(salaire AS VARCHAR) END FROM employees
) WHERE cell_value IS NOT NULL"""
SALES_BY_TOWN_PRODUCT_SQL = f"""
SELECT town, product, sum(coalesce(price, 0)) AS total, count(*) AS sales FROM {_TYPED}
GROUP BY town, product"""


def history(writes: DataFrame) -> DataFrame:
    """Each state a sale has been in: its product, town and price, with the versions between which they held.

    Of several writes to a cell at one version the greatest bytes count; a
    write that changes nothing starts no new state.
    """
    names = ["product", "town", "price"]
    at = writes.where((F.col("family") == "cf") & F.col("qualifier").isin(names)).groupBy("row_key", "version").agg(
        *(F.max(F.when(F.col("qualifier") == n, F.struct("cell_value"))).alias(n) for n in names))
    order = Window.partitionBy("row_key").orderBy("version")
    states = at.select("row_key", "version", *(F.last(n, ignorenulls=True).over(order)["cell_value"].alias(n)
                                               for n in names))
    state = F.struct(*names)
    changed = states.withColumn("before", F.lag(state).over(order)).where(
        F.col("before").isNull() | ~F.col("before").eqNullSafe(state))
    return changed.select("row_key", F.col("version").alias("valid_from"), F.lead("version").over(order).alias("valid_to"),
                          *(F.col(n).cast("string").alias(n) for n in names))


def sales_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history(_cells(spark, tables_dir))


SALES_HISTORY_SQL = """
WITH w AS (SELECT * FROM product_cells WHERE family = 'cf' AND qualifier IN ('product', 'town', 'price')),
moments AS (SELECT DISTINCT row_key, version FROM w),
states AS (
  SELECT m.row_key, m.version,
         arg_max(cell_value, (w.version, cell_value)) FILTER (qualifier = 'product') AS product,
         arg_max(cell_value, (w.version, cell_value)) FILTER (qualifier = 'town') AS town,
         arg_max(cell_value, (w.version, cell_value)) FILTER (qualifier = 'price') AS price
  FROM moments m JOIN w ON w.row_key = m.row_key AND w.version <= m.version GROUP BY ALL),
marked AS (SELECT *, row_number() OVER k AS n, lag((product, town, price)) OVER k AS before FROM states
           WINDOW k AS (PARTITION BY row_key ORDER BY version))
SELECT row_key, version, lead(version) OVER (PARTITION BY row_key ORDER BY version), decode(product), decode(town),
       decode(price)
FROM marked WHERE n = 1 OR before IS DISTINCT FROM (product, town, price)"""



def cells_get_as_of(spark: SparkSession, tables_dir: str, family: str = "cf", qualifier: str = "price") -> DataFrame:
    """What a cell of every sale held when the sale was first written, and 1, 6 and 24 hours later."""
    cells = _cells(spark, tables_dir)
    hours = F.explode(F.array(*map(F.lit, (0, 1, 6, 24))))
    requests = cells.groupBy("row_key").agg(F.min("version").alias("first")).withColumn("hours", hours).select(
        "row_key", (F.col("first") + F.col("hours").cast("long") * 3_600_000).alias("as_of"))
    return lookup_as_of(cells, requests, family, qualifier)


CELLS_GET_AS_OF_SQL = """
WITH requests AS (SELECT row_key, min(version) + unnest([0, 1, 6, 24]) * 3600000 AS as_of FROM product_cells GROUP BY row_key)
SELECT r.row_key, r.as_of, decode(arg_max(w.cell_value, (w.version, w.cell_value)))
FROM requests r LEFT JOIN product_cells w ON w.row_key = r.row_key AND w.family = 'cf' AND w.qualifier = 'price'
                                         AND w.version <= r.as_of
GROUP BY r.row_key, r.as_of"""
