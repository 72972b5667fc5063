"""The recruiting jobs that plain SQL can state (DuckDB dialect), for checking."""

from quarry.operators.documents import DEGREE_TERMS, SKILL_TERMS
from quarry.operators.matching import KEYWORD_TERMS

QUESTION_BANK_EXPLODE_SQL = """
SELECT lower(trim(role)) AS role, CAST(i - 1 AS INTEGER) AS question_index,
       questions[i].question AS question, questions[i].answer AS answer,
       questions[i].keywords AS keywords
FROM (SELECT role, questions, unnest(generate_series(1, len(questions))) AS i
      FROM job_roles WHERE len(questions) > 0)
"""

_LINES = r"""
WITH s AS (SELECT doc_id, string_split(text, chr(10)) AS p FROM resumes),
l AS (SELECT doc_id, CASE WHEN p[len(p)] = '' THEN p[1:len(p) - 1] ELSE p END AS ls FROM s),
x AS (SELECT doc_id, ls, unnest(generate_series(1, len(ls))) AS i FROM l WHERE len(ls) > 0)
"""

RESUME_LINES_SQL = _LINES + r"""
SELECT doc_id, CAST(i AS INTEGER) AS line_no, regexp_replace(ls[i], '\r$', '') AS line,
       CAST(len(ls) AS INTEGER) AS n_lines
FROM x
"""

RESUME_DEDUP_SQL = r"""
WITH d AS (SELECT doc_id, replace(text, chr(13) || chr(10), chr(10)) AS t FROM resumes
           WHERE NOT regexp_matches(text, '^\s*$')),
g AS (SELECT t, MIN(doc_id) AS gid, COUNT(*) AS n FROM d GROUP BY t HAVING COUNT(*) >= 2)
SELECT d.doc_id, g.gid AS group_id, CAST(g.n AS INTEGER) AS n_copies FROM d JOIN g USING (t)
"""

_TOKENS = r"list_filter(regexp_split_to_array(regexp_replace({t}, '[^\p{{L}}\p{{M}}\p{{Nd}}_\s]', '', 'g'), '\s+'), lambda x: x <> '')"

TEXT_TOKENIZE_SQL = f"""
SELECT doc_id, {_TOKENS.format(t='text')} AS tokens,
       CAST(len({_TOKENS.format(t='text')}) AS INTEGER) AS n_tokens
FROM resumes
"""

TEXT_FREQUENCIES_SQL = f"""
WITH t AS (SELECT doc_id, unnest({_TOKENS.format(t='lower(text)')}) AS token FROM resumes)
SELECT token, COUNT(*) AS count, COUNT(DISTINCT doc_id) AS docs FROM t GROUP BY token
"""

DOC_CONTACTS_SQL = r"""
SELECT doc_id,
       NULLIF(regexp_extract(text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'), '') AS email,
       NULLIF(regexp_replace(regexp_extract(text,
         '(?:\+\d{1,3}[\s.\-]?)?(?:\d{10}|\(?\d{3}\)?[\s.\-]?\d{3}[\s.\-]\d{4}|\d{5}[\s.\-]\d{5})'),
         '[^\d+]', '', 'g'), '') AS phone
FROM resumes
"""


def _re2_escape(term: str) -> str:
    return "".join("\\" + c if c in ".+#*?()[]{}|^$\\" else c for c in term)


def _terms_sql(terms, boundary: str, sensitive=()) -> str:
    parts = []
    for t in terms:
        flag = "" if t in sensitive else "(?i)"
        pat = f"{flag}(^|{boundary}){_re2_escape(t)}({boundary}|$)"
        parts.append(f"CASE WHEN regexp_matches(text, '{pat}') THEN '{t}' END")
    return ("list_sort(list_distinct(list_filter([" + ", ".join(parts)
            + "], lambda x: x IS NOT NULL)))")


DOC_SKILLS_SQL = f"""
SELECT doc_id, {_terms_sql(SKILL_TERMS, '[^\\p{L}\\p{Nd}+#]')} AS skills FROM resumes
"""

DOC_QUALIFICATIONS_SQL = f"""
SELECT doc_id, {_terms_sql(DEGREE_TERMS, '[^\\p{L}\\p{Nd}_]', ('BE', 'ME'))} AS degrees
FROM resumes
"""

_TARGETS = """
WITH r AS (SELECT lower(trim(role)) AS k, MIN(description) AS description FROM job_roles
           GROUP BY ALL),
p AS (SELECT d.doc_id, d.text, COALESCE(r.k, 'data scientist') AS role
      FROM resumes d LEFT JOIN r ON lower(trim(d.target_role)) = r.k),
t AS (SELECT p.*, r.description FROM p LEFT JOIN r ON p.role = r.k)
"""

TARGET_LOOKUP_SQL = _TARGETS + "SELECT doc_id, role, description FROM t"

_KW = "[" + ", ".join(f"'{t}'" for t in KEYWORD_TERMS) + "]"

KEYWORD_JACCARD_SQL = _TARGETS + f"""
, k AS (SELECT doc_id, list_filter({_KW}, lambda x: contains(lower(text), x)) AS a,
               list_filter({_KW}, lambda x: contains(lower(description), x)) AS b FROM t)
SELECT doc_id, CASE WHEN len(b) = 0 THEN 0.0
                    ELSE len(list_intersect(a, b)) / len(list_distinct(list_concat(a, b))) END
         AS jaccard
FROM k
"""

CHUNK_PARAGRAPHS_SQL = r"""
WITH s AS (SELECT doc_id, replace(text, chr(13) || chr(10), chr(10)) AS t FROM resumes),
c AS (SELECT doc_id, t,
             list_filter(list_transform(regexp_split_to_array(t, '\n(?:[^\S\n]*\n)+'),
                                        lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
                         lambda x: length(x) > 40) AS cs FROM s),
f AS (SELECT doc_id, CASE WHEN len(cs) > 0 THEN cs
                          WHEN regexp_replace(t, '^\s+|\s+$', '', 'g') <> ''
                          THEN [substr(regexp_replace(t, '^\s+|\s+$', '', 'g'), 1, 1000)]
                          ELSE [] END AS cs FROM c)
SELECT doc_id, CAST(i - 1 AS INTEGER) AS chunk_no, cs[i] AS chunk
FROM (SELECT doc_id, cs, unnest(generate_series(1, len(cs))) AS i FROM f WHERE len(cs) > 0)
"""

_NORMALIZED = """
WITH n AS (SELECT vec_id, embedding AS e, label,
                  sqrt(list_sum(list_transform(embedding, lambda x: CAST(x AS DOUBLE) * x))) AS nn
           FROM embeddings),
v AS (SELECT vec_id, CASE WHEN nn > 0 THEN CAST(list_transform(e, lambda x: x / nn) AS FLOAT[])
                          ELSE e END AS embedding, label FROM n)
"""

VECTOR_INDEX_SQL = _NORMALIZED + "SELECT vec_id, embedding, label FROM v"

VECTOR_TOP_K_SQL = _NORMALIZED + """
, d AS (SELECT q.vec_id AS query_id, x.vec_id,
               sqrt(list_sum(list_transform(list_zip(q.embedding, x.embedding),
                                            lambda p: power(CAST(p[1] AS DOUBLE) - p[2], 2))))
                 AS distance
        FROM v q, v x WHERE q.embedding IS NOT NULL AND x.embedding IS NOT NULL)
SELECT query_id, CAST(r AS INTEGER) AS rank, vec_id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, vec_id) AS r FROM d)
WHERE r <= 3
"""

_ANSWERS = """
WITH bank AS (
  SELECT lower(trim(role)) AS role, CAST(i - 1 AS INTEGER) AS question_index,
         CAST(questions[i].answer_vec AS DOUBLE[]) AS mv,
         CAST(COALESCE(questions[i].keyword_vecs, []) AS DOUBLE[][]) AS kvs
  FROM (SELECT role, questions, unnest(generate_series(1, len(questions))) AS i
        FROM job_roles WHERE len(questions) > 0)),
roles AS (SELECT session_id, MIN(lower(trim(role))) AS role FROM interview_events
          WHERE kind = 'start' GROUP BY session_id),
ans AS (SELECT * FROM interview_events WHERE kind = 'answer'
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1),
j AS (SELECT a.event_id, a.session_id, a.question_index, a.ts,
             CAST(a.answer_vec AS DOUBLE[]) AS av, b.mv, b.kvs
      FROM ans a JOIN roles r ON a.session_id = r.session_id
      JOIN bank b ON b.role = r.role AND b.question_index = a.question_index),
s AS (SELECT event_id, session_id, question_index, ts,
             (list_inner_product(av, mv)
                / (sqrt(list_inner_product(av, av)) * sqrt(list_inner_product(mv, mv)) + 1e-8)
              + CASE WHEN len(kvs) = 0 THEN 1.0 ELSE list_avg(list_transform(kvs,
                  lambda kv: list_inner_product(av, kv)
                        / (sqrt(list_inner_product(av, av)) * sqrt(list_inner_product(kv, kv))
                           + 1e-8))) END) / 2 AS score
      FROM j)
"""

ANSWER_SCORE_SQL = _ANSWERS + """
SELECT event_id, session_id, question_index, score, score >= 0.6 AS passed FROM s
"""

SESSION_OUTCOME_SQL = _ANSWERS + """
, latest AS (SELECT session_id, question_index, score >= 0.6 AS passed FROM s
             QUALIFY row_number() OVER (PARTITION BY session_id, question_index
                                        ORDER BY ts DESC, event_id DESC) = 1),
p AS (SELECT session_id, CAST(COUNT(*) FILTER (WHERE passed) AS INTEGER) AS passed
      FROM latest GROUP BY session_id),
sz AS (SELECT role, COUNT(*) AS n FROM bank GROUP BY role)
SELECT r.session_id, r.role, COALESCE(p.passed, 0) AS passed,
       COALESCE(p.passed, 0) / GREATEST(COALESCE(sz.n, 0), 1) AS ratio,
       CASE WHEN COALESCE(p.passed, 0) / GREATEST(COALESCE(sz.n, 0), 1) >= 0.6
            THEN 'selected' ELSE 'rejected' END AS outcome
FROM roles r LEFT JOIN p ON r.session_id = p.session_id LEFT JOIN sz ON sz.role = r.role
"""

TEXT_STATISTICS_SQL = _LINES.replace("FROM l WHERE len(ls) > 0", "FROM l") + f"""
, n AS (SELECT doc_id, CAST(len(ls) AS INTEGER) AS n_lines FROM l),
t AS (SELECT doc_id, {_TOKENS.format(t='text')} AS toks,
             CAST(length(text) AS INTEGER) AS n_chars,
             CAST((length(text) - length(replace(text, 'python', ''))) / 6 AS INTEGER)
               AS needle_count
      FROM resumes)
SELECT t.doc_id, t.n_chars, n.n_lines, t.needle_count,
       CASE WHEN len(toks) = 0 THEN NULL
            ELSE list_reduce(toks, lambda a, b: CASE WHEN length(b) > length(a) THEN b ELSE a END)
       END AS longest_word
FROM t JOIN n ON t.doc_id = n.doc_id
"""

DOC_NORMALIZE_SQL = r"""
WITH s AS (SELECT doc_id, string_split(text, chr(10)) AS p FROM resumes),
l AS (SELECT doc_id, CASE WHEN p[len(p)] = '' THEN p[1:len(p) - 1] ELSE p END AS ls FROM s)
SELECT doc_id, array_to_string(list_transform(ls, lambda line:
         regexp_replace(array_to_string(list_transform(
           regexp_split_to_array(regexp_replace(line, '\r$', ''), '[ \t]{2,}'),
           lambda part: CASE WHEN regexp_matches(part, '^\S( \S)+$')
                             THEN upper(substr(replace(part, ' ', ''), 1, 1))
                                  || lower(substr(replace(part, ' ', ''), 2))
                             ELSE part END), ' '), '^\s+|\s+$', '', 'g')), chr(10)) AS text
FROM l
"""
