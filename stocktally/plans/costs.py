"""Cost jobs: the policy cost per key, and the two fill rules over count facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocktally.operators import costing
from stocktally.sources.tables import read_stock_counts, read_table


# The strict policy cost per key in DuckDB SQL over a view price_policy.
EFFECTIVE_POLICY_COST_SQL = """
WITH best AS (
  SELECT product_id, variant_id, company_id,
         CAST(managerial_cost AS DECIMAL(31, 7)) AS mc, CAST(last_purchase_cost AS DECIMAL(31, 7)) AS lp,
         CAST(invoice_cost AS DECIMAL(31, 7)) AS ic, CAST(replacement_cost AS DECIMAL(31, 7)) AS rc,
         row_number() OVER (PARTITION BY product_id, variant_id, company_id
                            ORDER BY managerial_cost NULLS FIRST, last_purchase_cost NULLS FIRST,
                                     invoice_cost NULLS FIRST, replacement_cost NULLS FIRST) AS rn
  FROM price_policy)
SELECT product_id, variant_id, company_id,
       coalesce(CAST(regexp_extract(CAST(CASE WHEN mc > 0 THEN mc WHEN lp > 0 THEN lp WHEN ic > 0 THEN ic
                                              WHEN rc > 0 THEN rc END AS VARCHAR),
                                    '^-?[0-9]+(\\.[0-9]{0,6})?') AS DECIMAL(31, 6)), 1) AS cost,
       CASE WHEN mc > 0 THEN 'managerial' WHEN lp > 0 THEN 'last_purchase' WHEN ic > 0 THEN 'invoice'
            WHEN rc > 0 THEN 'replacement' ELSE 'default' END AS source
FROM best WHERE rn = 1
"""


def effective_policy_cost(spark: SparkSession, folder: str) -> DataFrame:
    return costing.effective_policy_cost(read_table(spark, folder, "price_policy"))


def fill_cost_strict(spark: SparkSession, folder: str) -> DataFrame:
    return costing.fill_facts_strict(read_stock_counts(spark, folder), read_table(spark, folder, "price_policy"))


def fill_cost_lenient(spark: SparkSession, folder: str) -> DataFrame:
    return costing.fill_facts_lenient(read_stock_counts(spark, folder), read_table(spark, folder, "price_policy"))
