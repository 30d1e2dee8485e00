"""DuckDB statements of what the data-quality reports return, used to test them."""

from .corpus_sql import VALID_EXAMPLES_CTE
from .retrieval_sql import GATED_CTE, _search
from .reviews_sql import CLEANED_REVIEWS_CTE, REVIEW_LINES_CTE

CORPUS_DUPLICATES_SQL = f"""WITH {VALID_EXAMPLES_CTE},
per_text AS (SELECT split, text, count(*) AS n FROM valid GROUP BY ALL),
spread AS (SELECT text, count(DISTINCT split) AS splits FROM per_text GROUP BY text)
SELECT split, sum(n)::BIGINT AS examples, count(*)::BIGINT AS distinct_texts,
       sum(n - 1)::BIGINT AS repeated_examples, count(*) FILTER (WHERE splits > 1)::BIGINT AS texts_in_other_splits
FROM per_text JOIN spread USING (text) GROUP BY split"""

REVIEW_RESUBMISSIONS_SQL = """
WITH d AS (SELECT DISTINCT ON (review_id) review_id, user_id, parent_asin, review_ts, lower(trim(text, ' ')) AS t
           FROM reviews WHERE text IS NOT NULL ORDER BY review_id)
SELECT user_id, parent_asin, count(*)::BIGINT AS ids,
       arg_min(review_id, (review_ts, review_id)) AS first_review_id,
       arg_max(review_id, (review_ts, review_id)) AS latest_review_id
FROM d GROUP BY user_id, parent_asin, t HAVING count(*) > 1"""

LATE_ARRIVALS_SQL = """
WITH d AS (SELECT DISTINCT ON (review_id) review_id, category, review_ts, loaded_at FROM reviews ORDER BY review_id),
x AS (SELECT category, (epoch_us(loaded_at) - epoch_us(review_ts)) / (86400.0 * 1e6) AS dd FROM d)
SELECT category, count(*)::BIGINT AS reviews, count(*) FILTER (WHERE dd > 30)::BIGINT AS late,
       (count(*) FILTER (WHERE dd > 30)) / count(*) AS late_share, max(dd) AS max_delay_days
FROM x GROUP BY category"""

RATING_FIELD_REPORT_SQL = f"""WITH {REVIEW_LINES_CTE}
SELECT category, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE coalesce(has_rating, false) AND NOT coalesce(has_overall, false))::BIGINT AS rating_only,
       count(*) FILTER (WHERE coalesce(has_overall, false) AND NOT coalesce(has_rating, false))::BIGINT AS overall_only,
       count(*) FILTER (WHERE coalesce(has_rating, false) AND coalesce(has_overall, false))::BIGINT AS both,
       count(*) FILTER (WHERE NOT coalesce(has_rating, false) AND NOT coalesce(has_overall, false))::BIGINT AS neither
FROM f GROUP BY category"""

RETRIEVAL_COVERAGE_SQL = f"""WITH {GATED_CTE}
SELECT c.source, count(h.rank)::BIGINT AS hits, count(DISTINCT h.query_id)::BIGINT AS questions,
       count(*) FILTER (WHERE h.rank = 1)::BIGINT AS top_hits
FROM current c LEFT JOIN {_search('first_vec', 'iv')} h USING (doc_id)
GROUP BY c.source"""

COMPLAINT_TRENDS_SQL = f"""WITH {CLEANED_REVIEWS_CTE},
d AS (SELECT DISTINCT l.review_id, l.category, l.topic, l.sentiment,
             date_trunc('month', r.review_ts AT TIME ZONE 'UTC')::DATE AS month
      FROM labelled l JOIN reviews r USING (review_id)),
m AS (SELECT category, topic, month, count(*)::BIGINT AS reviews,
             count(*) FILTER (WHERE sentiment = 'negative')::BIGINT AS negative FROM d GROUP BY ALL)
SELECT m.*, m.negative / m.reviews AS negative_share, p.negative / p.reviews AS previous_share
FROM m LEFT JOIN m p ON p.category = m.category AND p.topic = m.topic AND p.month = m.month - INTERVAL 1 MONTH"""

SPLIT_STABILITY_SQL = """
WITH runs AS (SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS previous_run
              FROM (SELECT DISTINCT run_id FROM corpus_splits)),
ids AS (SELECT r.run_id, r.previous_run, s.review_id, count(DISTINCT s.run_id) AS seen, count(DISTINCT s.split) AS splits
        FROM runs r JOIN corpus_splits s ON s.run_id IN (r.run_id, r.previous_run)
        WHERE r.previous_run IS NOT NULL GROUP BY ALL)
SELECT run_id, previous_run, count(*) FILTER (WHERE seen = 2)::BIGINT AS shared_ids,
       count(*) FILTER (WHERE seen = 2 AND splits > 1)::BIGINT AS changed_ids,
       (count(*) FILTER (WHERE seen = 2 AND splits > 1)) / nullif(count(*) FILTER (WHERE seen = 2), 0) AS changed_share
FROM ids GROUP BY ALL"""

CATEGORY_THEMES_SQL = f"""WITH {CLEANED_REVIEWS_CTE},
d AS (SELECT DISTINCT review_id, category, text, sentiment = 'positive' AS good FROM labelled WHERE sentiment != 'neutral'),
totals AS (SELECT category, count(*) FILTER (WHERE good) AS p, count(*) FILTER (WHERE NOT good) AS n FROM d GROUP BY category),
words AS (SELECT review_id, category, good, unnest(list_distinct(regexp_extract_all(text, '\\p{{L}}+'))) AS word FROM d),
counts AS (SELECT category, word, count(*) FILTER (WHERE good) AS wp, count(*) FILTER (WHERE NOT good) AS wn
           FROM words GROUP BY ALL),
leads AS (SELECT c.category, word, wp / p AS positive_share, wn / n AS negative_share, wp * n - wn * p AS lead
          FROM counts c JOIN totals t ON c.category IS NOT DISTINCT FROM t.category WHERE p > 0 AND n > 0),
ranked AS (SELECT *, CASE WHEN lead > 0 THEN 'strength' ELSE 'weakness' END AS side,
                  row_number() OVER (PARTITION BY category, lead > 0 ORDER BY abs(lead) DESC, word)::INTEGER AS rank
           FROM leads WHERE lead != 0)
SELECT category, side, rank, word, positive_share, negative_share FROM ranked WHERE rank <= 20"""
