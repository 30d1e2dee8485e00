"""DuckDB statements of what the corpus queries return, used to test them (table example_lines)."""

from .reviews_sql import WHITESPACE_SQL

VALID_EXAMPLES_CTE = f"""
p AS (SELECT *, CASE WHEN json_valid(trim(line, {WHITESPACE_SQL})) THEN trim(line, {WHITESPACE_SQL})::JSON END AS j
      FROM example_lines WHERE length(trim(line, {WHITESPACE_SQL})) > 0),
valid AS (SELECT line_id, split, part_file, line_no, j->>'$.text' AS text FROM p
          WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.text') = 'VARCHAR'),
lowered AS (SELECT *, lower(text) AS lt FROM valid),
hits AS (SELECT *,
  ((length(lt) - length(replace(lt, 'strength', ''))) // 8 + (length(lt) - length(replace(lt, 'opportunit', ''))) // 10
   + (length(lt) - length(replace(lt, 'positive', ''))) // 8 + (length(lt) - length(replace(lt, 'excellent', ''))) // 9
   + (length(lt) - length(replace(lt, '5-star', ''))) // 6)::BIGINT AS positive_hits,
  ((length(lt) - length(replace(lt, 'threat', ''))) // 6 + (length(lt) - length(replace(lt, 'weakness', ''))) // 8
   + (length(lt) - length(replace(lt, 'negative', ''))) // 8 + (length(lt) - length(replace(lt, 'poor', ''))) // 4
   + (length(lt) - length(replace(lt, '1-star', ''))) // 6 + (length(lt) - length(replace(lt, '2-star', ''))) // 6)::BIGINT
   AS negative_hits
  FROM lowered),
features AS (SELECT line_id, split, length(text)::BIGINT AS n_chars, positive_hits, negative_hits,
  CASE WHEN positive_hits > negative_hits THEN 'Positive' WHEN negative_hits > positive_hits THEN 'Negative'
       ELSE 'Neutral' END AS polarity,
  coalesce(nullif(regexp_extract(text,
    '(?:^|[^\\pL\\pN_])(Books|Electronics|Home_and_Kitchen|Pet_Supplies|Grocery_and_Gourmet_Food|Sports_and_Outdoors|Toys_and_Games|Beauty_and_Personal_Care|Clothing_Shoes_and_Jewelry)(?:[^\\pL\\pN_]|$)',
    1), ''), 'Other') AS category
  FROM hits)"""

READ_EXAMPLE_LINES_SQL = f"WITH {VALID_EXAMPLES_CTE} SELECT line_id, split, part_file, line_no, text FROM valid"

EXAMPLE_FEATURES_SQL = f"WITH {VALID_EXAMPLES_CTE} SELECT line_id, split, n_chars, polarity, category FROM features"

KEYWORD_POLARITY_SQL = f"""WITH {VALID_EXAMPLES_CTE}
SELECT line_id, positive_hits, negative_hits, polarity FROM features"""

EXTRACT_CATEGORY_SQL = f"WITH {VALID_EXAMPLES_CTE} SELECT line_id, category FROM features"

POLARITY_DISTRIBUTION_SQL = f"""WITH {VALID_EXAMPLES_CTE}
SELECT split, polarity, count(*)::BIGINT AS examples FROM features GROUP BY ALL"""

CORPUS_CATEGORY_COUNTS_SQL = f"""WITH {VALID_EXAMPLES_CTE}
SELECT split, replace(category, '_', ' ') AS category, count(*)::BIGINT AS examples FROM features GROUP BY ALL"""

CORPUS_SUMMARY_SQL = f"""WITH {VALID_EXAMPLES_CTE}
SELECT split, count(*)::BIGINT AS examples, avg(n_chars) AS mean_chars FROM features GROUP BY split"""

LENGTH_HISTOGRAM_SQL = f"""WITH {VALID_EXAMPLES_CTE},
b AS (SELECT split, min(n_chars) AS lo, max(n_chars) AS hi FROM features GROUP BY split),
f AS (SELECT f.split, CASE WHEN b.hi = b.lo THEN 0 ELSE least(49, (50 * (f.n_chars - b.lo)) // (b.hi - b.lo)) END AS bin
      FROM features f JOIN b USING (split)),
grid AS (SELECT split, lo, hi, unnest(range(0, 50)) AS bin FROM b)
SELECT g.split, g.bin::INTEGER AS bin, g.lo + g.bin * (g.hi - g.lo)::DOUBLE / 50 AS lo_edge,
       g.lo + (g.bin + 1) * (g.hi - g.lo)::DOUBLE / 50 AS hi_edge, count(f.bin)::BIGINT AS examples
FROM grid g LEFT JOIN f ON f.split = g.split AND f.bin = g.bin GROUP BY ALL"""

LENGTH_BOXPLOT_SQL = f"""WITH {VALID_EXAMPLES_CTE},
q AS (SELECT split, polarity, quantile_cont(n_chars, 0.25) AS q1, quantile_cont(n_chars, 0.5) AS median,
             quantile_cont(n_chars, 0.75) AS q3 FROM features GROUP BY ALL)
SELECT q.split, q.polarity, q.q1, q.median, q.q3,
       min(f.n_chars) FILTER (WHERE f.n_chars >= q.q1 - 1.5 * (q.q3 - q.q1))::BIGINT AS lower_whisker,
       max(f.n_chars) FILTER (WHERE f.n_chars <= q.q3 + 1.5 * (q.q3 - q.q1))::BIGINT AS upper_whisker,
       count(*) FILTER (WHERE f.n_chars < q.q1 - 1.5 * (q.q3 - q.q1) OR f.n_chars > q.q3 + 1.5 * (q.q3 - q.q1))::BIGINT
         AS outliers
FROM q JOIN features f USING (split, polarity) GROUP BY ALL"""

WRITE_CORPUS_SPLITS_SQL = f"WITH {VALID_EXAMPLES_CTE} SELECT split, text FROM valid"

TOKENIZED_LENGTH_PROFILE_SQL = f"""WITH {VALID_EXAMPLES_CTE},
t AS (SELECT split, len(regexp_extract_all(text, '[^ \\t\\r\\n]+')) AS n FROM valid),
b AS (SELECT split, min(n) AS lo, max(n) AS hi FROM t GROUP BY split),
f AS (SELECT split, CASE WHEN hi = lo THEN 0 ELSE least(49, (50 * (n - lo)) // (hi - lo)) END AS bin
      FROM t JOIN b USING (split)),
grid AS (SELECT split, lo, hi, unnest(range(0, 50)) AS bin FROM b)
SELECT g.split, g.bin::INTEGER AS bin, g.lo + g.bin * (g.hi - g.lo)::DOUBLE / 50 AS lo_edge,
       g.lo + (g.bin + 1) * (g.hi - g.lo)::DOUBLE / 50 AS hi_edge, count(f.bin)::BIGINT AS examples
FROM grid g LEFT JOIN f ON f.split = g.split AND f.bin = g.bin GROUP BY ALL"""
