"""DuckDB statements of what the evaluation and training-log queries return, used to test them."""

from .reviews_sql import WHITESPACE_SQL

EXTRACT_RESPONSE_SQL = f"""
SELECT gen_id, prompt_id, model, trim(string_split(output, '### Response:')[-1], {WHITESPACE_SQL}) AS response
FROM generations WHERE output IS NOT NULL"""

FORMAT_EVAL_PROMPT_SQL = """
SELECT prompt_id, min(prompt) AS prompt,
       '### Instruction:' || chr(10) || min(prompt) || chr(10) || chr(10) || '### Response:' || chr(10) AS eval_prompt
FROM generations GROUP BY prompt_id"""

COMPARE_RESPONSES_SQL = f"""
WITH ok AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY prompt_id, model
                                                      ORDER BY created_at DESC, gen_id DESC) AS r
                          FROM generations WHERE error IS NULL AND output IS NOT NULL) WHERE r = 1),
p AS (SELECT prompt_id, min(prompt) AS prompt FROM generations GROUP BY prompt_id)
SELECT dense_rank() OVER (ORDER BY p.prompt_id)::BIGINT AS prompt_no, p.prompt_id, p.prompt,
       trim(string_split(b.output, '### Response:')[-1], {WHITESPACE_SQL}) AS base_response,
       trim(string_split(t.output, '### Response:')[-1], {WHITESPACE_SQL}) AS tuned_response
FROM p LEFT JOIN ok b ON b.prompt_id = p.prompt_id AND b.model = 'base-1b-chat'
       LEFT JOIN ok t ON t.prompt_id = p.prompt_id AND t.model = 'tuned-1b-swot'"""

GENERATION_ERROR_SUMMARY_SQL = """
SELECT model, count(*)::BIGINT AS calls, count(error)::BIGINT AS failed, count(DISTINCT prompt_id)::BIGINT AS prompts,
       count(DISTINCT prompt_id) FILTER (WHERE error IS NULL AND output IS NOT NULL)::BIGINT AS answered,
       (count(DISTINCT prompt_id) - count(DISTINCT prompt_id) FILTER (WHERE error IS NULL AND output IS NOT NULL))::BIGINT
         AS unanswered
FROM generations GROUP BY model"""

LOSS_CURVES_CTE = """
pts AS (SELECT run_id, CASE WHEN eval_loss IS NOT NULL THEN 'eval' WHEN loss IS NOT NULL THEN 'train' END AS series,
               step, logged_at, CASE WHEN eval_loss IS NOT NULL THEN eval_loss ELSE loss END AS value
        FROM train_log),
curves AS (SELECT run_id, series, step, value FROM (
             SELECT *, row_number() OVER (PARTITION BY run_id, series, step ORDER BY logged_at DESC, value DESC) AS r
             FROM pts WHERE series IS NOT NULL) WHERE r = 1)"""

LOSS_CURVES_SQL = f"WITH {LOSS_CURVES_CTE} SELECT run_id, series, step, value FROM curves"

LOSS_SUMMARY_SQL = f"""WITH {LOSS_CURVES_CTE},
s AS (SELECT r.run_id,
             (SELECT value FROM curves c WHERE c.run_id = r.run_id AND series = 'train' ORDER BY step LIMIT 1) AS first_loss,
             (SELECT value FROM curves c WHERE c.run_id = r.run_id AND series = 'train' ORDER BY step DESC LIMIT 1)
               AS last_loss,
             (SELECT value FROM curves c WHERE c.run_id = r.run_id AND series = 'eval' ORDER BY step DESC LIMIT 1)
               AS last_eval_loss
      FROM (SELECT DISTINCT run_id FROM train_log) r)
SELECT run_id, first_loss, last_loss,
       CASE WHEN first_loss IS NULL OR first_loss = 0 THEN NULL ELSE (first_loss - last_loss) / first_loss * 100 END
         AS improvement_pct,
       last_eval_loss
FROM s"""

TUNING_EFFECT_SQL = f"""
WITH a AS (SELECT model, prompt_id, trim(string_split(output, '### Response:')[-1], {WHITESPACE_SQL}) AS answer
           FROM (SELECT *, row_number() OVER (PARTITION BY prompt_id, model ORDER BY created_at DESC, gen_id DESC) AS r
                 FROM generations WHERE error IS NULL AND output IS NOT NULL) WHERE r = 1),
n AS (SELECT *, count(*) OVER (PARTITION BY model, answer) AS copies FROM a)
SELECT m.model, count(answer)::BIGINT AS answers, count(*) FILTER (WHERE answer = '')::BIGINT AS empty,
       count(*) FILTER (WHERE len(list_filter(string_split(answer, chr(10)),
                                              lambda l: regexp_matches(l, '^#{{1,6}} '))) > 0)::BIGINT AS structured,
       count(*) FILTER (WHERE answer <> '' AND copies > 1)::BIGINT AS repeated, avg(length(answer)) AS mean_chars
FROM (SELECT DISTINCT model FROM generations) m LEFT JOIN n USING (model) GROUP BY m.model"""

STOPPING_POINTS_SQL = f"""WITH {LOSS_CURVES_CTE},
best AS (SELECT DISTINCT ON (run_id) run_id, step, value FROM curves WHERE series = 'eval' ORDER BY run_id, value, step),
ends AS (SELECT DISTINCT ON (run_id) run_id, step, value FROM curves WHERE series = 'eval' ORDER BY run_id, step DESC),
tops AS (SELECT run_id, max(step) AS step FROM curves GROUP BY run_id),
fit AS (SELECT DISTINCT ON (run_id) c.run_id, c.value FROM curves c JOIN best b ON c.run_id = b.run_id AND c.step <= b.step
        WHERE c.series = 'train' ORDER BY c.run_id, c.step DESC)
SELECT run_id, b.step AS best_step, b.value AS best_eval_loss, t.step - b.step AS steps_beyond,
       CASE WHEN e.step = b.step THEN 0.0::DOUBLE ELSE e.value - b.value END AS eval_rise,
       f.value AS train_loss, b.value - f.value AS gap
FROM best b JOIN ends e USING (run_id) JOIN tops t USING (run_id) LEFT JOIN fit f USING (run_id)"""
