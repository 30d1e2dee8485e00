"""DuckDB statements of what the retrieval queries return, used to test them.

Tables: knowledge_docs, text_vectors, questions. Search is written as brute force.
"""

from ..functions.text import RETRIEVAL_KEYWORDS
from .reviews_sql import WHITESPACE_SQL

_CRLF = "replace(replace(text, chr(13) || chr(10), chr(10)), chr(13), chr(10))"
_GATE = " OR ".join(f"contains(lower(query), '{k}')" for k in dict.fromkeys(RETRIEVAL_KEYWORDS))

RETRIEVAL_CTE = f"""
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY updated_at DESC, doc_id DESC) AS r
                          FROM knowledge_docs) WHERE r = 1),
current AS (SELECT file_name AS source, doc_id, {_CRLF} AS text FROM latest WHERE text IS NOT NULL),
stored_chunks AS (SELECT doc_id, source, chunk_no::INTEGER AS chunk_no, substr(text, chunk_no * 300 + 1, 300) AS chunk
                  FROM (SELECT doc_id, file_name AS source, text,
                               unnest(range(0, ceil(length(text) / 300.0)::BIGINT)) AS chunk_no
                        FROM knowledge_docs WHERE text IS NOT NULL AND length(text) > 0)),
v AS (SELECT DISTINCT ON (vec_id) * FROM text_vectors WHERE embedding IS NOT NULL ORDER BY vec_id),
qv AS (SELECT vec_id AS query_vec_id, ref_id AS query_id, embedding FROM v WHERE kind = 'question'),
cv AS (SELECT vec_id, ref_id AS doc_id, chunk_no, embedding FROM v WHERE kind = 'chunk'),
iv AS (SELECT cv.*, current.source FROM cv JOIN current USING (doc_id)),
questions_clean AS (SELECT query_id, session_id, asked_at, query FROM (
    SELECT DISTINCT ON (query_id) query_id, session_id, asked_at, trim(query, {WHITESPACE_SQL}) AS query
    FROM questions ORDER BY query_id) WHERE query IS NOT NULL AND length(query) > 0),
gated AS (SELECT query_id, query, coalesce({_GATE}, false) AS needs_retrieval FROM questions_clean)"""


def _search(queries: str, corpus: str) -> str:
    return f"""(SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY query_vec_id ORDER BY distance, vec_id)::INTEGER AS rank FROM (
        SELECT q.query_vec_id, q.query_id, c.vec_id, c.doc_id, c.chunk_no,
               list_sum(list_transform(range(1, len(q.embedding) + 1),
                        lambda i: (q.embedding[i]::DOUBLE - c.embedding[i]::DOUBLE) ^ 2)) AS distance
        FROM {queries} q CROSS JOIN {corpus} c)) WHERE rank <= 3)"""


def _context(hits: str, queries: str) -> str:
    return f"""(SELECT q.query_vec_id, q.query_id, coalesce(x.context, '') AS context FROM {queries} q LEFT JOIN (
        SELECT query_vec_id, string_agg('[Source: ' || source || ']' || chr(10) || chunk, chr(10) || chr(10)
                                        ORDER BY rank) AS context
        FROM (SELECT * FROM (SELECT h.*, s.source, s.chunk,
                             row_number() OVER (PARTITION BY h.query_vec_id, s.chunk ORDER BY h.rank) AS d
                             FROM {hits} h JOIN stored_chunks s USING (doc_id, chunk_no)
                             WHERE length(s.chunk) > 0) WHERE d = 1)
        GROUP BY query_vec_id) x USING (query_vec_id))"""


KNN_JOIN_SQL = f"""WITH {RETRIEVAL_CTE}
SELECT query_vec_id, query_id, rank, vec_id, doc_id, chunk_no, distance FROM {_search('qv', 'cv')}"""

ATTACH_PASSAGES_SQL = f"""WITH {RETRIEVAL_CTE}
SELECT h.query_vec_id, h.rank, s.source, h.doc_id, h.chunk_no, s.chunk
FROM {_search('qv', 'cv')} h JOIN stored_chunks s USING (doc_id, chunk_no) WHERE length(s.chunk) > 0"""

DEDUPE_HITS_SQL = f"""WITH {RETRIEVAL_CTE}
SELECT query_vec_id, rank, source, doc_id, chunk_no, chunk FROM (
  SELECT *, row_number() OVER (PARTITION BY query_vec_id, chunk ORDER BY rank) AS d FROM (
    SELECT h.query_vec_id, h.rank, s.source, h.doc_id, h.chunk_no, s.chunk
    FROM {_search('qv', 'cv')} h JOIN stored_chunks s USING (doc_id, chunk_no) WHERE length(s.chunk) > 0))
WHERE d = 1"""

ASSEMBLE_CONTEXT_SQL = f"""WITH {RETRIEVAL_CTE}
SELECT query_vec_id, query_id, context FROM {_context(_search('qv', 'cv'), 'qv')}"""

GATED_CTE = f"""{RETRIEVAL_CTE},
first_vec AS (SELECT qv.* FROM qv JOIN (SELECT query_id, min(query_vec_id) AS query_vec_id FROM qv
              WHERE query_id IN (SELECT query_id FROM gated WHERE needs_retrieval) GROUP BY query_id) m
              USING (query_id, query_vec_id)),
ctx AS {_context(_search('first_vec', 'iv'), 'first_vec')},
gated_ctx AS (SELECT g.query_id, g.query, g.needs_retrieval,
                     CASE WHEN g.needs_retrieval THEN coalesce(c.context, '') ELSE '' END AS context
              FROM gated g LEFT JOIN ctx c USING (query_id))"""

GATED_RETRIEVAL_SQL = f"WITH {GATED_CTE} SELECT query_id, query, needs_retrieval, context FROM gated_ctx"

BUILD_CHAT_PROMPT_SQL = f"""WITH {GATED_CTE}
SELECT query_id, query, needs_retrieval, context,
  CASE WHEN context = '' THEN '<|system|>You analyse online retail businesses.' || chr(10) || '<|user|>' || query
                              || chr(10) || '<|assistant|>'
       ELSE '<|system|>You analyse online retail businesses.' || chr(10) || '<|user|>' || query || chr(10) || chr(10)
            || '[Context — retrieved from knowledge base]:' || chr(10) || context || chr(10) || chr(10)
            || '<|assistant|>' END AS prompt
FROM gated_ctx"""

CLEAN_QUESTIONS_SQL = f"WITH {RETRIEVAL_CTE} SELECT query_id, session_id, asked_at, query FROM questions_clean"

NEEDS_RETRIEVAL_SQL = f"WITH {RETRIEVAL_CTE} SELECT query_id, needs_retrieval FROM gated"

READ_KNOWLEDGE_DOCS_SQL = f"WITH {RETRIEVAL_CTE} SELECT source, doc_id, text FROM current"

CHUNK_DOCUMENTS_SQL = f"WITH {RETRIEVAL_CTE} SELECT doc_id, source, chunk_no, chunk FROM stored_chunks"

INDEX_STATS_SQL = f"""WITH {RETRIEVAL_CTE}
SELECT source, count(*)::BIGINT AS chunks, max(len(embedding))::INTEGER AS dim FROM iv GROUP BY ROLLUP (source)"""

CURRENT_INDEX_CHUNKS_SQL = f"""WITH {RETRIEVAL_CTE}
SELECT source, doc_id, chunk_no::INTEGER AS chunk_no, substr(text, chunk_no * 300 + 1, 300) AS chunk
FROM (SELECT source, doc_id, text, unnest(range(0, ceil(length(text) / 300.0)::BIGINT)) AS chunk_no
      FROM current WHERE length(text) > 0)"""
