"""DuckDB statements of what the review queries return, used to test them.

Tables are visible under their own names (reviews, prompt_templates, review_lines).
"""

from ..functions.text import UNICODE_WHITESPACE

# The Unicode whitespace set as a DuckDB string expression.
WHITESPACE_SQL = "(" + " || ".join(f"chr({ord(c)})" for c in UNICODE_WHITESPACE) + ")"

CLEANED_REVIEWS_CTE = """
cleaned AS (
  SELECT review_id, category, lower(trim(text, ' ')) AS text, rating, overall
  FROM reviews WHERE text IS NOT NULL
),
labelled AS (
  SELECT *,
         CASE WHEN contains(text, 'price') THEN 'Pricing'
              WHEN contains(text, 'delivery') THEN 'Logistics' ELSE 'Quality' END AS topic,
         CASE WHEN coalesce(rating, overall) >= 4 THEN 'positive'
              WHEN coalesce(rating, overall) <= 2 THEN 'negative' ELSE 'neutral' END AS sentiment,
         CASE WHEN h < 0.8 THEN 'train' WHEN h < 0.9 THEN 'val' ELSE 'test' END AS split
  FROM (SELECT *, ('0x' || substr(md5('42:split:' || review_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 AS h
        FROM cleaned)
)"""

CLEAN_REVIEWS_SQL = f"WITH {CLEANED_REVIEWS_CTE} SELECT review_id, category, text FROM cleaned"

DETECT_TOPIC_SQL = f"WITH {CLEANED_REVIEWS_CTE} SELECT review_id, topic FROM labelled"

RATING_SENTIMENT_SQL = f"WITH {CLEANED_REVIEWS_CTE} SELECT review_id, sentiment FROM labelled"

CONTEXT_SNIPPET_SQL = f"WITH {CLEANED_REVIEWS_CTE} SELECT review_id, substr(text, 1, 400) AS context FROM cleaned"

QUOTE_SNIPPET_SQL = f"""WITH {CLEANED_REVIEWS_CTE},
q AS (SELECT review_id, trim(replace(text, chr(10), ' '), {WHITESPACE_SQL}) AS q FROM cleaned)
SELECT review_id, CASE WHEN length(q) > 40 THEN substr(q, 1, 40) || '...' ELSE q END AS quote FROM q"""

GENERATION_INPUTS_SQL = f"""WITH {CLEANED_REVIEWS_CTE},
q AS (SELECT *, trim(replace(text, chr(10), ' '), {WHITESPACE_SQL}) AS q FROM labelled)
SELECT review_id,
       coalesce(trunc(coalesce(nullif(rating, 0), overall))::INTEGER, 3) AS stars,
       coalesce(category, 'General') AS category, coalesce(topic, 'Unknown') AS topic,
       substr(text, 1, 400) AS context,
       CASE WHEN length(q) > 40 THEN substr(q, 1, 40) || '...' ELSE q END AS quote
FROM q"""

CAP_PER_CATEGORY_SQL = """
SELECT review_id, category, text FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY review_id) AS r FROM reviews)
WHERE r <= 10000 AND text IS NOT NULL"""

ASSIGN_SPLITS_SQL = f"WITH {CLEANED_REVIEWS_CTE} SELECT DISTINCT review_id, split FROM labelled"

SPLIT_COUNTS_SQL = f"""WITH {CLEANED_REVIEWS_CTE}
SELECT s.split, count(l.review_id)::BIGINT AS rows
FROM (VALUES ('train'), ('val'), ('test')) s(split) LEFT JOIN labelled l ON l.split = s.split
GROUP BY s.split"""

CATEGORY_DISTRIBUTION_SQL = f"""WITH {CLEANED_REVIEWS_CTE}
SELECT split, category, count(*)::BIGINT AS rows FROM labelled GROUP BY ALL"""

SENTIMENT_BALANCE_SQL = f"""WITH {CLEANED_REVIEWS_CTE}
SELECT split, sentiment, count(*)::BIGINT AS rows FROM labelled GROUP BY ALL"""

TOPIC_DISTRIBUTION_SQL = f"""WITH {CLEANED_REVIEWS_CTE}
SELECT split, topic, count(*)::BIGINT AS rows FROM labelled GROUP BY ALL"""

LENGTH_STATS_SQL = f"""WITH {CLEANED_REVIEWS_CTE}
SELECT split, avg(length(text)) AS mean_chars, min(length(text))::BIGINT AS min_chars,
       max(length(text))::BIGINT AS max_chars
FROM labelled GROUP BY split"""

EDA_REPORT_SQL = f"""WITH {CLEANED_REVIEWS_CTE},
g AS (SELECT split AS g, * FROM labelled UNION ALL SELECT 'all' AS g, * FROM labelled)
SELECT s.split, 'rows' AS measure, NULL::VARCHAR AS label, count(g.review_id)::DOUBLE AS value
FROM (VALUES ('train'), ('val'), ('test'), ('all')) s(split) LEFT JOIN g ON g.g = s.split GROUP BY s.split
UNION ALL SELECT g, 'category', category, count(*)::DOUBLE FROM g GROUP BY ALL
UNION ALL SELECT g, 'sentiment', sentiment, count(*)::DOUBLE FROM g GROUP BY ALL
UNION ALL SELECT g, 'topic', topic, count(*)::DOUBLE FROM g GROUP BY ALL
UNION ALL SELECT g, 'mean_chars', NULL, avg(length(text)) FROM g GROUP BY g
UNION ALL SELECT g, 'min_chars', NULL, min(length(text))::DOUBLE FROM g GROUP BY g
UNION ALL SELECT g, 'max_chars', NULL, max(length(text))::DOUBLE FROM g GROUP BY g"""

REVIEW_LABELS_SQL = f"""WITH {CLEANED_REVIEWS_CTE}
SELECT DISTINCT review_id, category, text, topic, sentiment FROM labelled"""

REVIEW_STREAM_INGEST_SQL = f"""WITH {CLEANED_REVIEWS_CTE},
t AS (SELECT DISTINCT review_id, loaded_at FROM reviews)
SELECT DISTINCT l.review_id, l.category, l.text, l.topic, l.sentiment, t.loaded_at
FROM labelled l JOIN t USING (review_id)"""

REVIEW_STREAM_PROFILE_SQL = f"""WITH {CLEANED_REVIEWS_CTE}
SELECT category, sentiment, count(DISTINCT review_id)::BIGINT AS reviews FROM labelled GROUP BY ALL"""

REVIEW_LINES_CTE = f"""
nb AS (SELECT * FROM review_lines WHERE length(trim(line, {WHITESPACE_SQL})) > 0),
p AS (SELECT *, CASE WHEN json_valid(trim(line, {WHITESPACE_SQL})) THEN trim(line, {WHITESPACE_SQL})::JSON END AS j
      FROM nb),
f AS (SELECT *,
        CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.text') = 'VARCHAR' THEN j->>'$.text' END AS text,
        CASE WHEN json_type(j, '$.rating') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (j->>'$.rating')::DOUBLE
             WHEN json_type(j, '$.rating') = 'VARCHAR' THEN TRY_CAST(trim(j->>'$.rating') AS DOUBLE) END AS rating,
        CASE WHEN json_type(j, '$.overall') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (j->>'$.overall')::DOUBLE
             WHEN json_type(j, '$.overall') = 'VARCHAR' THEN TRY_CAST(trim(j->>'$.overall') AS DOUBLE) END AS overall,
        json_type(j) = 'OBJECT' AND json_exists(j, '$.rating') AS has_rating,
        json_type(j) = 'OBJECT' AND json_exists(j, '$.overall') AS has_overall
      FROM p),
c AS (SELECT category, count(*) AS lines, bool_or(coalesce(has_rating, false)) AS hr,
             bool_or(coalesce(has_overall, false)) AS ho FROM f GROUP BY category)"""

PARSE_REVIEW_LINES_SQL = f"""WITH {REVIEW_LINES_CTE}
SELECT f.line_id, f.category, f.text, CASE WHEN c.hr THEN f.rating ELSE f.overall END AS stars
FROM f JOIN c USING (category) WHERE c.hr OR c.ho"""

UNION_REVIEW_SOURCES_SQL = f"""WITH {REVIEW_LINES_CTE}
SELECT f.line_id, f.category, f.text, CASE WHEN c.hr THEN f.rating END AS rating,
       CASE WHEN c.ho THEN f.overall END AS overall
FROM f JOIN c USING (category)"""
