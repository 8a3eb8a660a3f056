"""DuckDB SQL equivalents of the queries in ``features``."""

from prepcast.plans.inputs_sql import PARSED_CTE, SPLIT_CTE, VALID_NEW_CTE

TEMPORAL_FEATURES = f"""
WITH {PARSED_CTE}, placed AS (SELECT ingest_seq, activated_at_local AS t FROM parsed)
SELECT ingest_seq, hour(t)::INT AS hour, (isodow(t) - 1)::INT AS day_of_week,
       ((isodow(t) >= 6) IS TRUE)::INT AS is_weekend,
       ((hour(t) BETWEEN 11 AND 13 OR hour(t) BETWEEN 17 AND 20) IS TRUE)::INT AS is_rush_hour,
       ((hour(t) BETWEEN 11 AND 14) IS TRUE)::INT AS is_lunch_hour,
       ((hour(t) BETWEEN 17 AND 21) IS TRUE)::INT AS is_dinner_hour,
       date_sub('second', date_trunc('day', t), t)::INT AS time_since_midnight,
       ((day(t) - 1) // 7 + 1)::INT AS week_of_month
FROM placed
"""

COMPLEXITY_FEATURES = rf"""
WITH {PARSED_CTE},
measured AS (
    SELECT ingest_seq, items, list_transform(items, lambda name: length(name)) AS lengths,
           list_transform(items, lambda name: len(regexp_extract_all(name, '[^\t-\r\x85\pZ]+'))) AS words
    FROM parsed
)
SELECT ingest_seq, len(items)::INT AS num_items,
       coalesce(list_sum(lengths), 0)::BIGINT AS total_item_name_length,
       coalesce(list_avg(lengths), 0) AS avg_item_name_length,
       list_unique(items)::INT AS unique_item_count,
       list_unique(items) / greatest(len(items), 1) AS item_diversity_score,
       coalesce(list_avg(words), 0) AS avg_words_per_item
FROM measured
"""

KEYWORD_FEATURES = f"""
WITH {PARSED_CTE},
counted AS (
    SELECT ingest_seq,
           len(list_filter(items, lambda name: lower(name) LIKE '%wings%'))::INT AS n_wings,
           len(list_filter(items, lambda name: lower(name) LIKE '%chicken%'))::INT AS n_chicken,
           len(list_filter(items, lambda name: lower(name) LIKE '%vegan%'))::INT AS n_vegan
    FROM parsed
)
SELECT ingest_seq, (n_wings > 0)::INT AS has_wings, (n_chicken > 0)::INT AS has_chicken,
       (n_vegan > 0)::INT AS has_vegan, n_wings, n_chicken, n_vegan
FROM counted
"""

_VOCABULARY_CTE = rf"""{SPLIT_CTE},
tokenised AS (
    SELECT order_id, split, regexp_extract_all(lower(array_to_string(items, ' ')), '[\pL\pN_]{{2,}}') AS tokens
    FROM divided
),
terms AS (
    SELECT order_id, split,
           unnest(tokens || list_transform(range(1, len(tokens)), lambda i: tokens[i] || ' ' || tokens[i + 1])) AS term
    FROM tokenised
),
vocabulary AS (
    SELECT term, count(*) AS term_count, count(DISTINCT order_id) AS doc_count,
           ln((1 + (SELECT count(*) FROM train)) / (1 + count(DISTINCT order_id))) + 1 AS idf
    FROM terms WHERE split = 'train' GROUP BY term
    HAVING doc_count BETWEEN 2 AND 0.95::DOUBLE * (SELECT count(*) FROM train)
    ORDER BY term_count DESC, term LIMIT 150
)"""

TFIDF_VOCABULARY = f"""
WITH {_VOCABULARY_CTE}
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS position, 'tfidf_' || term AS feature,
       term_count, doc_count, idf
FROM vocabulary
"""

TFIDF_WEIGHTS = f"""
WITH {_VOCABULARY_CTE},
products AS (
    SELECT order_id, term, count(*) AS n, count(*) * idf AS product
    FROM terms JOIN vocabulary USING (term) GROUP BY order_id, term, idf
)
SELECT order_id, term, n::INT AS term_count, product / sqrt(sum(product ^ 2) OVER (PARTITION BY order_id)) AS weight
FROM products
"""

SUBTOTAL_FEATURES = f"""
WITH {SPLIT_CTE},
priced AS (
    SELECT *, (SELECT quantile_cont(subtotal, 0.25) FROM train) AS q1,
              (SELECT quantile_cont(subtotal, 0.75) FROM train) AS q3
    FROM divided
)
SELECT order_id, subtotal, ln(1 + CASE WHEN subtotal > -1 THEN subtotal END) AS subtotal_log,
       subtotal / greatest(len(items), 1) AS subtotal_per_item,
       ((subtotal <= q1) IS TRUE)::INT AS subtotal_bin_low,
       ((subtotal > q1 AND subtotal <= q3) IS TRUE)::INT AS subtotal_bin_medium,
       ((subtotal > q3) IS TRUE)::INT AS subtotal_bin_high
FROM priced
"""

KITCHEN_ENCODING = f"""
WITH {SPLIT_CTE}, means AS (SELECT kitchen_id, avg(prep_time_seconds) AS mean FROM train GROUP BY kitchen_id)
SELECT order_id, split, kitchen_id,
       coalesce(mean, (SELECT avg(prep_time_seconds) FROM train), 0) AS kitchen_id_encoded, mean IS NULL AS is_unseen
FROM divided LEFT JOIN means USING (kitchen_id)
"""

SOURCE_ONE_HOT = f"""
WITH {SPLIT_CTE},
sources AS (SELECT DISTINCT import_source FROM train),
listed AS (
    SELECT *, (SELECT coalesce(list(import_source ORDER BY import_source NULLS LAST), []) FROM sources) AS categories
    FROM divided
)
SELECT order_id, import_source,
       list_transform(categories, lambda category: (category IS NOT DISTINCT FROM import_source)::INT) AS flags,
       CASE WHEN list_contains(flags, 1) THEN 'import_source_' || coalesce(import_source, 'None') END AS feature
FROM listed
"""

MODAL_ITEM_ONE_HOT = f"""
WITH {SPLIT_CTE},
lines AS (SELECT order_id, split, unnest(items) AS item FROM divided),
top AS (SELECT item, count(*) AS n FROM lines WHERE split = 'train' GROUP BY item ORDER BY n DESC, item LIMIT 50),
modal AS (
    SELECT order_id, item, count(*) AS n FROM lines GROUP BY order_id, item
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY n DESC, item) = 1
),
listed AS (SELECT order_id, (SELECT coalesce(list(item ORDER BY n DESC, item), []) FROM top) AS names FROM divided)
SELECT order_id, item AS modal_item, coalesce(n, 0)::INT AS modal_count,
       list_transform(names, lambda name: (name IS NOT DISTINCT FROM item)::INT) AS flags
FROM listed LEFT JOIN modal USING (order_id)
"""

UNSEEN_VALUES = f"""
WITH {SPLIT_CTE}, {VALID_NEW_CTE},
both_sides AS (SELECT *, true AS is_new FROM valid_new UNION ALL BY NAME SELECT *, false AS is_new FROM train),
named AS (
    SELECT is_new, order_id, activated_at, 'kitchen' AS kind, kitchen_id AS value FROM both_sides
    UNION ALL SELECT is_new, order_id, activated_at, 'source', import_source FROM both_sides
    UNION ALL SELECT is_new, order_id, activated_at, 'item', unnest(items) FROM both_sides
)
SELECT kind, value, count(DISTINCT order_id) AS n_orders, min(activated_at) AS first_seen_at
FROM named ANTI JOIN (SELECT kind, value FROM named WHERE NOT is_new) AS seen USING (kind, value)
WHERE value IS NOT NULL GROUP BY kind, value
"""
