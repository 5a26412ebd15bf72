"""Reference SQL (DuckDB dialect) for queries whose answer plain SQL states exactly.

Each statement reads the input tables registered as views under their names
and is compared with the Spark job in the tests.
"""

# One row per message_id with how many rows carried it.
DEDUPE_REDELIVERIES_SQL = """
SELECT message_id, min(publish_time) AS publish_time, min(ordering_key) AS ordering_key,
       count(*) AS copies
FROM messages GROUP BY message_id
"""

# The 20 ordering keys with the most distinct messages, ties by key.
HOT_ORDERING_KEYS_SQL = """
WITH d AS (SELECT DISTINCT message_id, ordering_key FROM messages),
     t AS (SELECT count(*) AS total FROM d),
     c AS (SELECT ordering_key, count(*) AS messages FROM d
           WHERE ordering_key IS NOT NULL AND ordering_key <> '' GROUP BY ordering_key)
SELECT CAST(row_number() OVER (ORDER BY messages DESC, ordering_key) AS INTEGER) AS rank,
       ordering_key, messages, messages / total AS share
FROM c, t ORDER BY messages DESC, ordering_key LIMIT 20
"""

# Distinct messages sharing identical payload bytes.
DUPLICATE_PAYLOADS_SQL = """
WITH d AS (SELECT DISTINCT message_id, publish_time, payload FROM messages
           WHERE payload IS NOT NULL AND octet_length(payload) > 0)
SELECT arg_min(message_id, (publish_time, message_id)) AS first_message_id, count(*) AS messages,
       min(publish_time) AS first_seen, max(publish_time) AS last_seen
FROM d GROUP BY payload HAVING count(*) >= 2
"""

# Registry rows for the columns of existing tables.
SEED_REGISTRY_FROM_CATALOG_SQL = """
SELECT lower(table_name) AS table_name, lower(column_name) AS column_name,
       CASE WHEN column_mode = 'REPEATED' THEN 'array<' ELSE '' END ||
       CASE data_type WHEN 'STRING' THEN 'string' WHEN 'FLOAT64' THEN 'double' WHEN 'INT64' THEN 'bigint'
                      WHEN 'BOOL' THEN 'boolean' WHEN 'TIMESTAMP' THEN 'timestamp' END ||
       CASE WHEN column_mode = 'REPEATED' THEN '>' ELSE '' END AS spark_type,
       column_mode AS mode, CAST(ordinal_position AS INTEGER) AS position
FROM known_columns
"""

ORACLE_SQL = {
    "dedupe_redeliveries": DEDUPE_REDELIVERIES_SQL,
    "hot_ordering_keys": HOT_ORDERING_KEYS_SQL,
    "duplicate_payloads": DUPLICATE_PAYLOADS_SQL,
    "seed_registry_from_catalog": SEED_REGISTRY_FROM_CATALOG_SQL,
}
