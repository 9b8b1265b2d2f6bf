"""Operators over the message log: payload parsing and log diagnostics.

A message value is one UTF-8 JSON object.  Parsing is strict about what counts
as JSON (one parse per message) and permissive about content: fields are looked
up case-sensitively by name, the last of a repeated name counts, missing ones are
NULL, unknown ones are ignored.  A member sent as a JSON number keeps its literal
as written ('12.50' stays '12.50'), so it casts exactly like the same text would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from orderlake.contracts import ALL_CONTRACTS, BY_TOPIC, ORDERS, TopicContract
from orderlake.functions.casts import lenient_timestamp
from orderlake.sources.storage import stored

# A whole JSON string, or a number that stands outside of strings.
STRING_OR_NUMBER = (r'(?s)("[^"\\]*+(?:\\.[^"\\]*+)*+")|(?<![0-9A-Za-z.+-])'
                    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*+[,\]}])")
# A control character, which JSON texts cannot hold, marks numbers that are kept as strings.
LITERAL = "\u0002"
END = "|end"
ALL_FIELDS = tuple(dict.fromkeys(f for c in ALL_CONTRACTS for f in c.columns))


def payload_text(value: Column) -> Column:
    """Message value decoded as UTF-8 text."""
    return value.cast("string")


def with_literals(payload: Column) -> Column:
    """JSON text with its numbers as marked strings, so that parsing keeps them as written."""
    cut = F.regexp_replace(payload, STRING_OR_NUMBER, "$1\u0001$2\u0001")
    numbers = F.replace(cut, F.lit("\u0001\u0001"), F.lit(""))
    return F.regexp_replace(numbers, "\u0001([^\u0001]*)\u0001", r'"\\u0002$1"')


def parsed_payload(payload: Column, fields: tuple[str, ...]) -> Column:
    """The payload and an end mark as elements of one parsed array.

    Text behind the object, or a second value, moves or hides the end mark.
    """
    schema = StructType([StructField(f, StringType()) for f in (*fields, END)])
    text = F.concat(F.lit("["), with_literals(payload), F.lit(f',{{"{END}":true}}]'))
    return F.from_json(text, ArrayType(schema),
                       {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def member_text(name: str) -> Column:
    """Text of a top-level member: strings decoded, numbers as written,
    objects and arrays as JSON text, NULL when absent or JSON null."""
    text = F.get("_parsed", F.lit(0))[name]
    member = (F.when(text.startswith(LITERAL), F.substring(text, 2, 2 ** 31 - 1))
              .when(text.rlike(r"^[\[{]"), F.regexp_replace(text, r'"\\u0002([^"]*)"', "$1"))
              .otherwise(text))
    return F.when(F.col("_is_object"), member)


def with_parsed(messages: DataFrame, keep: tuple[str, ...] = ("topic", "partition", "offset",
                                                                "timestamp"),
                fields: tuple[str, ...] = ALL_FIELDS) -> DataFrame:
    """Messages with their decoded payload, its parsed fields and an object flag.

    The parse stands in a generator, so filters on its fields do not repeat it.
    """
    parsed = (messages.select(*keep, "value", payload_text(F.col("value")).alias("payload"))
              .select("*", F.explode(F.array(parsed_payload(F.col("payload"), fields)))
                      .alias("_parsed")))
    whole = ((F.size("_parsed") == 2) & F.get("_parsed", F.lit(0)).isNotNull()
             & F.get("_parsed", F.lit(1))[END].isNotNull())
    return parsed.withColumn("_is_object", F.coalesce(whole, F.lit(False)))


def topic_fields(parsed: DataFrame, contract: TopicContract) -> DataFrame:
    """Rows of one topic with its schema fields as text columns."""
    return (parsed.where(F.col("topic") == contract.topic)
            .withColumns({c: member_text(c) for c in contract.columns}))


def parse_topic_payloads(messages: DataFrame) -> DataFrame:
    """One row per message and schema field of its topic: (topic, partition, offset, field, text)."""
    parsed = with_parsed(messages, ("topic", "partition", "offset"))
    branches = []
    for contract in ALL_CONTRACTS:
        pairs = F.array(*[F.struct(F.lit(c).alias("field"), member_text(c).alias("text"))
                          for c in contract.columns])
        branches.append(F.when(F.col("topic") == contract.topic, pairs))
    exploded = F.coalesce(*branches)
    return (parsed.select("topic", "partition", "offset", F.inline(exploded))
            .select("topic", "partition", "offset", "field", "text"))


def topic_rows(messages: DataFrame, contract: TopicContract,
               keep: tuple[str, ...] = ()) -> DataFrame:
    """Text rows of one topic, parsed as :func:`parse_topic_payloads` defines."""
    base = ("topic",) + tuple(k for k in keep if k != "topic")
    parsed = with_parsed(messages.where(F.col("topic") == contract.topic), base,
                         tuple(contract.columns))
    return topic_fields(parsed, contract).select(*keep, *contract.columns)


def rejection_reason(parsed: DataFrame) -> Column:
    """Why cleaning drops a message, or NULL when it survives."""
    value = F.col("value")
    missing = {c.topic: F.lit(False) for c in ALL_CONTRACTS}
    for contract in ALL_CONTRACTS:
        cond = F.lit(False)
        for req in contract.required:
            cond = cond | member_text(req).isNull()
        missing[contract.topic] = cond
    topic = F.col("topic")
    missing_required = F.lit(False)
    for name, cond in missing.items():
        missing_required = F.when(topic == name, cond).otherwise(missing_required)
    return (F.when(~topic.isin(*BY_TOPIC), F.lit("unknown_topic"))
            .when(value.isNull() | (F.length(value) == 0), F.lit("null_value"))
            .when(~F.col("_is_object"), F.lit("unparseable"))
            .when(missing_required, F.lit("missing_required")))


def quarantine(messages: DataFrame) -> DataFrame:
    """Every message cleaning drops, with the first reason that applies."""
    parsed = with_parsed(messages, ("topic", "partition", "offset"))
    return (parsed.withColumn("reason", rejection_reason(parsed))
            .where(F.col("reason").isNotNull())
            .select("topic", "partition", "offset", "reason", "payload"))


def payload_schema_drift(messages: DataFrame) -> DataFrame:
    """Top-level members carried beyond the topic's schema, per topic."""
    parsed = with_parsed(messages, ("topic", "partition", "offset"))
    known = F.coalesce(*[F.when(F.col("topic") == c.topic,
                                F.array(*[F.lit(f) for f in c.columns]))
                         for c in ALL_CONTRACTS], F.array().cast("array<string>"))
    keys = F.array_distinct(F.json_object_keys(F.col("payload")))
    return (parsed.where(F.col("_is_object"))
            .select("topic", "offset", F.explode(F.array_except(keys, known)).alias("field"))
            .groupBy("topic", "field")
            .agg(F.count(F.lit(1)).alias("messages"), F.min("offset").alias("first_offset")))


def republished_message_report(messages: DataFrame) -> DataFrame:
    """Groups of messages with equal topic, key and value bytes, held more than once."""
    return (messages
            .groupBy("topic", "key", "value")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset"))
            .where(F.col("copies") > 1)
            .select("topic", F.col("key").cast("string").alias("key_text"),
                    F.col("value").cast("string").alias("value_text"),
                    "copies", "first_offset", "last_offset"))


def topic_partition_summary(messages: DataFrame) -> DataFrame:
    """Volume, offsets, broker times and empty keys or values per (topic, partition)."""
    value = F.col("value")
    return (messages.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
                 F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"),
                 F.count_if(F.col("key").isNull()).alias("null_keys"),
                 F.count_if(value.isNull() | (F.length(value) == 0)).alias("empty_values"),
                 F.coalesce(F.sum(F.length(value).cast("long")), F.lit(0)).alias("bytes")))


def order_candidates(messages: DataFrame) -> DataFrame:
    """Order messages surviving cleaning, with their position in the log."""
    rows = topic_rows(messages, ORDERS, ("partition", "offset", "timestamp"))
    rows = rows.dropna(how="any", subset=list(ORDERS.required))
    return rows.withColumns({c: lenient_timestamp(c) for c in ORDERS.timestamps})


def orders_behind_watermark(messages: DataFrame, delay_seconds: int = 3600) -> DataFrame:
    """Order messages more than ``delay_seconds`` behind the newest purchase time seen.

    The running maximum is a window over message order (broker time, partition,
    offset).  The log is stored in slices of that order, as many as there are
    shuffle partitions, however its times are spread.  Each slice's maximum is
    carried forward to the next ones, then runs on within the slice.
    """
    cand = (order_candidates(messages)
            .where(F.col("order_purchase_timestamp").isNotNull())
            .select("partition", "offset", "timestamp", "order_id",
                    F.col("order_purchase_timestamp").alias("purchase_time")))
    order = ("timestamp", "partition", "offset")
    cand = stored(cand.repartitionByRange(*order).withColumn("_slice", F.spark_partition_id()),
                  "orders-in-log-order")
    earlier = Window.partitionBy("_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    slice_max = cand.groupBy("_slice").agg(F.max("purchase_time").alias("_slice_max"))
    slices = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slice_max.select("_slice", F.max("_slice_max").over(slices).alias("_carried"))
    with_max = (cand.withColumn("_in_slice", F.max("purchase_time").over(earlier))
                .join(carried, "_slice", "left")
                .withColumn("max_seen_before", F.greatest("_in_slice", "_carried")))
    lateness = (F.unix_timestamp("max_seen_before") - F.unix_timestamp("purchase_time"))
    return (with_max.withColumn("lateness_seconds", lateness.cast("long"))
            .where(F.col("lateness_seconds") > delay_seconds)
            .select("partition", "offset", "order_id", "purchase_time", "max_seen_before",
                    "lateness_seconds"))


# Reference SQL (DuckDB) over the message log.
TOPIC_PARTITION_SUMMARY_SQL = """
SELECT topic, "partition", count(*) AS messages, min("offset") AS min_offset,
       max("offset") AS max_offset, min("timestamp") AS first_time, max("timestamp") AS last_time,
       count(*) FILTER (WHERE "key" IS NULL) AS null_keys,
       count(*) FILTER (WHERE "value" IS NULL OR octet_length("value") = 0) AS empty_values,
       coalesce(sum(octet_length("value")), 0)::BIGINT AS bytes
FROM topic_messages GROUP BY 1, 2"""

REPUBLISHED_MESSAGE_REPORT_SQL = """
SELECT topic, decode("key") AS key_text, decode("value") AS value_text, count(*) AS copies,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM topic_messages GROUP BY topic, "key", "value" HAVING count(*) > 1"""


# Reference SQL (DuckDB) for parsing and cleaning the message log.  msg_<topic>
# holds each message of a topic with its schema fields as text; clean_<topic> the
# cleaned rows (so the cleaned-table SQL of the KPIs applies to the log too).
def sql_member_text(field: str) -> str:
    kind = f"json_type(v, '$.{field}')"
    literal = f"regexp_extract(v, '\"{field}\"\\s*:\\s*(-?[0-9][0-9.eE+-]*)', 1)"
    return (f"CASE WHEN is_obj THEN CASE "
            f"WHEN {kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN {literal} "
            f"WHEN {kind} IN ('OBJECT', 'ARRAY') THEN json_extract(v, '$.{field}')::VARCHAR "
            f"ELSE json_extract_string(v, '$.{field}') END END")


MESSAGES_SQL = ("msg AS (SELECT topic, \"partition\", \"offset\", \"timestamp\", \"key\", \"value\", "
                "decode(\"value\") AS v, coalesce(CASE WHEN json_valid(decode(\"value\")) "
                "THEN json_type(decode(\"value\")) = 'OBJECT' END, false) AS is_obj "
                "FROM topic_messages)")


def _message_ctes(products_from_table: bool = False) -> str:
    from orderlake.functions import sql_rules
    ctes = [MESSAGES_SQL]
    for contract in ALL_CONTRACTS:
        fields = ", ".join(f"{sql_member_text(c)} AS {c}" for c in contract.columns)
        ctes.append(f"msg_{contract.topic} AS (SELECT \"partition\", \"offset\", \"timestamp\", "
                    f"{fields} FROM msg WHERE topic = '{contract.topic}')")
    for contract in ALL_CONTRACTS:
        if products_from_table and contract.topic == "products":
            ctes.append(sql_rules.sql_clean(contract))
            continue
        clean = sql_rules.sql_clean(contract)
        clean = clean.replace(f"FROM {contract.table} WHERE",
                              f"FROM msg_{contract.topic} WHERE", 1)
        clean = clean.replace("AS (SELECT ", "AS (SELECT \"partition\", \"offset\", \"timestamp\", ", 1)
        ctes.append(clean)
    return "WITH " + ",\n".join(ctes)


MESSAGE_TABLES_SQL = _message_ctes()
FEED_TABLES_SQL = _message_ctes(products_from_table=True)


def _message_sql():
    contracts = {c.topic: c for c in ALL_CONTRACTS}

    def cleaned(topic: str) -> str:
        cols = ", ".join(contracts[topic].columns)
        return f"{MESSAGE_TABLES_SQL}\nSELECT {cols} FROM clean_{topic}"

    clean = {t: cleaned(t) for t in contracts}
    parse = "\nUNION ALL\n".join(
        f"SELECT topic, \"partition\", \"offset\", '{f}' AS field, {sql_member_text(f)} AS text "
        f"FROM msg WHERE topic = '{c.topic}'" for c in ALL_CONTRACTS for f in c.columns)
    parse = f"WITH {MESSAGES_SQL}\n{parse}"
    missing = " ".join(
        f"WHEN topic = '{c.topic}' THEN "
        + " OR ".join(f"({sql_member_text(r)}) IS NULL" for r in c.required)
        for c in ALL_CONTRACTS)
    topics = ", ".join(f"'{c.topic}'" for c in ALL_CONTRACTS)
    quarantine = f"""WITH {MESSAGES_SQL},
r AS (SELECT topic, "partition", "offset", v AS payload,
             CASE WHEN topic NOT IN ({topics}) THEN 'unknown_topic'
                  WHEN "value" IS NULL OR octet_length("value") = 0 THEN 'null_value'
                  WHEN NOT is_obj THEN 'unparseable'
                  WHEN (CASE {missing} ELSE false END) THEN 'missing_required' END AS reason
      FROM msg)
SELECT topic, "partition", "offset", reason, payload FROM r WHERE reason IS NOT NULL"""
    known = " ".join(f"WHEN topic = '{c.topic}' THEN [{', '.join(repr(f) for f in c.columns)}]"
                     for c in ALL_CONTRACTS)
    drift = f"""WITH {MESSAGES_SQL},
k AS (SELECT topic, "offset", unnest(list_distinct(json_keys(v))) AS field,
             CASE {known} END AS known
      FROM msg WHERE is_obj)
SELECT topic, field, count(*) AS messages, min("offset") AS first_offset
FROM k WHERE NOT list_contains(coalesce(known, []), field) GROUP BY 1, 2"""
    written = lambda names: f"""{MESSAGE_TABLES_SQL}
""" + "\nUNION ALL\n".join(f"SELECT '{t}' AS topic, count(*) AS rows_written FROM clean_{t}"
                           for t in names)
    order_cols = ", ".join(ORDERS.columns)
    dedup = f"""{MESSAGE_TABLES_SQL},
r AS (SELECT *, row_number() OVER (PARTITION BY order_id
                                   ORDER BY "timestamp", "partition", "offset") AS n
      FROM clean_orders)
SELECT {order_cols} FROM r WHERE n = 1"""

    def latest(topic: str, key: str) -> str:
        return (f"latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
                f"ORDER BY \"timestamp\" DESC, \"partition\" DESC, \"offset\" DESC) AS n "
                f"FROM clean_{topic}) WHERE n = 1)")

    cust_cols = ", ".join(contracts["customers"].columns)
    customers = f"""{MESSAGE_TABLES_SQL},
{latest('customers', 'customer_id')}
SELECT {cust_cols} FROM latest"""
    seller_cols = ", ".join(contracts["sellers"].columns)
    sellers = f"""{FEED_TABLES_SQL.replace('clean_sellers AS (SELECT "partition", "offset", "timestamp", ', 'clean_seller_msgs AS (SELECT "partition", "offset", "timestamp", ')},
base AS ({_raw_clean_sql('sellers')}),
{latest('seller_msgs', 'seller_id')}
SELECT {seller_cols} FROM latest
UNION ALL
SELECT {seller_cols} FROM base WHERE seller_id NOT IN (SELECT seller_id FROM latest)"""
    product_cols = ", ".join(contracts["products"].columns)
    products = f"""{MESSAGE_TABLES_SQL.replace('clean_products AS (SELECT "partition", "offset", "timestamp", ', 'clean_product_msgs AS (SELECT "partition", "offset", "timestamp", ')},
base AS ({_raw_clean_sql('products')}),
{latest('product_msgs', 'product_id')}
SELECT {product_cols} FROM latest
UNION ALL
SELECT DISTINCT {product_cols} FROM base WHERE product_id NOT IN (SELECT product_id FROM latest)"""
    hourly = f"""{MESSAGE_TABLES_SQL}
SELECT date_trunc('hour', order_purchase_timestamp) AS window_start,
       date_trunc('hour', order_purchase_timestamp) + INTERVAL 1 HOUR AS window_end,
       count(*) AS order_messages, count(DISTINCT order_id) AS distinct_orders,
       count(*) FILTER (WHERE order_status = 'canceled') AS canceled_orders
FROM clean_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1"""
    behind = f"""{MESSAGE_TABLES_SQL},
c AS (SELECT "partition", "offset", order_id, order_purchase_timestamp AS purchase_time,
             max(order_purchase_timestamp) OVER (ORDER BY "timestamp", "partition", "offset"
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen_before
      FROM clean_orders WHERE order_purchase_timestamp IS NOT NULL)
SELECT "partition", "offset", order_id, purchase_time, max_seen_before,
       (epoch(max_seen_before) - epoch(purchase_time))::BIGINT AS lateness_seconds
FROM c WHERE epoch(max_seen_before) - epoch(purchase_time) > 3600"""
    return (clean, parse, quarantine, drift,
            written(("orders", "order_items", "order_payments")),
            written(("customers", "products", "sellers")),
            dedup, customers, sellers, products, hourly, behind)


def _raw_clean_sql(topic: str) -> str:
    from orderlake.functions import sql_rules
    sql = sql_rules.sql_clean(BY_TOPIC[topic])
    return sql[sql.index("(") + 1:sql.rindex(")")]


(CLEAN_MESSAGES_SQL, PARSE_TOPIC_PAYLOADS_SQL, QUARANTINE_SQL, PAYLOAD_SCHEMA_DRIFT_SQL,
 INGEST_ORDER_TOPICS_SQL, INGEST_REFERENCE_TOPICS_SQL, DEDUPLICATE_ORDERS_SQL,
 CUSTOMER_DIMENSION_SQL, SELLER_REGISTRY_SQL, PRODUCT_CATALOG_SQL, HOURLY_ORDER_VOLUME_SQL,
 ORDERS_BEHIND_WATERMARK_SQL) = _message_sql()
