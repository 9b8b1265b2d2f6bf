"""Revenue that is counted again because silver keeps every message.

Silver tables are append-only: a republished message or a newer version of a record is one
more row, and joins multiply such rows.  Here the KPI's revenue stands beside the revenue
of a snapshot that holds only the last version of every record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.contracts import BY_TOPIC, TopicContract
from orderlake.functions.exact import any_special, exact_sum, sql_decimal, sql_nan_flag
from orderlake.operators.cleaning import clean_messages
from orderlake.operators.enrich import order_lines
from orderlake.operators.payloads import MESSAGE_TABLES_SQL

POSITION = ("timestamp", "partition", "offset")
RECORD_KEYS = {"orders": ("order_id",), "customers": ("customer_id",), "products": ("product_id",),
               "order_items": ("order_id", "order_item_id", "product_id", "seller_id")}


def last_versions(rows: DataFrame, contract: TopicContract, keys: tuple[str, ...]) -> DataFrame:
    """The last row in message order for each key; null keys equal each other."""
    last = F.max_by(F.struct(*contract.columns), F.struct(*POSITION))
    return rows.groupBy(*keys).agg(last.alias("last")).select("last.*")


def revenue_double_counting_by_state(messages: DataFrame) -> DataFrame:
    """Per customer state: gross revenue as reported, once per record, and the excess."""
    rows = {t: clean_messages(messages, BY_TOPIC[t], keep=POSITION) for t in RECORD_KEYS}
    single = {t: last_versions(rows[t], BY_TOPIC[t], keys) for t, keys in RECORD_KEYS.items()}
    gross, none = F.col("price") + F.col("freight_value"), F.lit(None).cast("double")

    def lines(tables: dict) -> DataFrame:
        return order_lines(*[tables[t] for t in ("order_items", "orders", "customers", "products")])

    both = (lines(rows).select("customer_state", gross.alias("reported"), none.alias("single"))
            .unionByName(lines(single).select("customer_state", none.alias("reported"), gross.alias("single"))))
    sums = both.groupBy("customer_state").agg(*[
        column for c in ("reported", "single")
        for column in (F.coalesce(exact_sum(c), F.lit(0)).alias(c), F.coalesce(F.sum(c), F.lit(0.0)).alias(f"{c}_double"),
                       (F.coalesce(any_special(c), F.lit(0)) == 1).alias(f"{c}_special"))])

    def rounded(exact, double, special):
        return F.when(special, double).otherwise(F.round(exact, 2).cast("double"))

    col = F.col
    return sums.select(
        "customer_state", rounded(col("reported"), col("reported_double"), col("reported_special")).alias("reported_gross"),
        rounded(col("single"), col("single_double"), col("single_special")).alias("single_gross"),
        rounded(col("reported") - col("single"), col("reported_double") - col("single_double"),
                col("reported_special") | col("single_special")).alias("excess"))


def _last_sql(topic: str, keys: tuple[str, ...]) -> str:
    return (f"last_{topic} AS (SELECT * FROM clean_{topic} QUALIFY row_number() OVER (PARTITION BY {', '.join(keys)} "
            f'ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1)')


def _lines_sql(prefix: str) -> str:
    return f"""SELECT c.customer_state, i.price + i.freight_value AS gross
FROM {prefix}_order_items i JOIN {prefix}_orders o ON i.order_id = o.order_id AND o.order_status <> 'canceled'
JOIN {prefix}_customers c ON o.customer_id = c.customer_id LEFT JOIN {prefix}_products p ON i.product_id = p.product_id"""


# Reference SQL (DuckDB) over the message log.
REVENUE_DOUBLE_COUNTING_SQL = f"""{MESSAGE_TABLES_SQL},
{', '.join(_last_sql(t, keys) for t, keys in RECORD_KEYS.items())},
x AS (SELECT customer_state, gross AS r, NULL::DOUBLE AS s FROM ({_lines_sql('clean')})
      UNION ALL SELECT customer_state, NULL, gross FROM ({_lines_sql('last')})),
g AS (SELECT customer_state, coalesce(sum({sql_decimal('r')}), 0) AS r, coalesce(sum({sql_decimal('s')}), 0) AS s,
             coalesce({sql_nan_flag('r')}, 0) AS r_nan, coalesce({sql_nan_flag('s')}, 0) AS s_nan FROM x GROUP BY 1)
SELECT customer_state, CASE WHEN r_nan = 1 THEN 'NaN'::DOUBLE ELSE round(r, 2)::DOUBLE END AS reported_gross,
       CASE WHEN s_nan = 1 THEN 'NaN'::DOUBLE ELSE round(s, 2)::DOUBLE END AS single_gross,
       CASE WHEN greatest(r_nan, s_nan) = 1 THEN 'NaN'::DOUBLE ELSE round(r - s, 2)::DOUBLE END AS excess
FROM g"""
