"""The hiring reports written as plain SQL (DuckDB dialect)."""

from quarry.plans.recruiting_sql import SESSION_OUTCOME_SQL, TARGET_LOOKUP_SQL

HIRING_FUNNEL_SQL = rf"""
WITH target AS ({TARGET_LOOKUP_SQL}), outcome AS ({SESSION_OUTCOME_SQL}),
d AS (
  SELECT r.doc_id, target.role,
         regexp_matches(r.text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)*\.[A-Za-z]{{2,}}') AS reachable
  FROM resumes r JOIN target USING (doc_id)),
s AS (
  SELECT e.doc_id, e.session_id IN (SELECT session_id FROM interview_events WHERE kind = 'finish') AS done,
         e.session_id IN (SELECT session_id FROM outcome WHERE outcome = 'selected') AS won
  FROM interview_events e WHERE kind = 'start'),
f AS (
  SELECT d.*, doc_id IN (SELECT doc_id FROM s WHERE doc_id IS NOT NULL) AS interviewed,
         doc_id IN (SELECT doc_id FROM s WHERE done AND doc_id IS NOT NULL) AS finished,
         reachable AND doc_id IN (SELECT doc_id FROM s WHERE done AND won AND doc_id IS NOT NULL) AS selected
  FROM d),
roles AS (SELECT lower(trim(role)) AS role FROM job_roles UNION SELECT role FROM d)
SELECT roles.role, COUNT(f.doc_id) AS resumes, COUNT(*) FILTER (WHERE reachable) AS reachable,
       COUNT(*) FILTER (WHERE interviewed) AS interviewed, COUNT(*) FILTER (WHERE finished) AS finished,
       COUNT(*) FILTER (WHERE selected) AS selected
FROM roles LEFT JOIN f ON f.role = roles.role GROUP BY roles.role
"""

_EVENTS = """
WITH e AS (SELECT * FROM interview_events
           QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1),
s AS (SELECT session_id, lower(trim(role)) AS role, doc_id FROM e WHERE kind = 'start'
      QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY ts, event_id) = 1)
"""

KEYWORD_GAPS_SQL = _EVENTS + r"""
, q AS (SELECT role, i - 1 AS question_index, questions[i].keywords AS ks
        FROM (SELECT role, questions, unnest(generate_series(1, len(questions))) AS i FROM job_roles)),
k AS (SELECT DISTINCT * FROM (SELECT role, question_index, lower(trim(unnest(ks))) AS keyword FROM q)
      WHERE keyword <> ''),
a AS (SELECT s.role, e.question_index, lower(e.transcript) AS said FROM e JOIN s USING (session_id)
      WHERE e.kind = 'answer')
SELECT k.role, CAST(k.question_index AS INTEGER) AS question_index, keyword, COUNT(a.role) AS answers,
       COUNT(*) FILTER (WHERE regexp_matches(said, '(^|[^\p{L}\p{Nd}+#])' || regexp_escape(keyword)
                                                   || '([^\p{L}\p{Nd}+#]|$)')) AS mentions,
       CASE WHEN COUNT(a.role) > 0 THEN mentions / COUNT(a.role) END AS share
FROM k LEFT JOIN a ON a.role = lower(trim(k.role)) AND a.question_index = k.question_index
GROUP BY ALL
"""

ANSWER_SHEETS_SQL = _EVENTS + """
, n AS (SELECT lower(trim(role)) AS role, MAX(len(questions)) AS n FROM job_roles GROUP BY 1),
c AS (SELECT doc_id, s.role, COUNT(*) AS sessions, COALESCE(MAX(n), 0) AS n
      FROM s LEFT JOIN n ON n.role = s.role WHERE doc_id IS NOT NULL AND s.role IS NOT NULL GROUP BY ALL),
a AS (SELECT s.doc_id, s.role, e.question_index, e.transcript
      FROM e JOIN s USING (session_id) WHERE e.kind = 'answer'
      QUALIFY row_number() OVER (PARTITION BY s.doc_id, s.role, e.question_index
                                 ORDER BY e.ts DESC, e.event_id DESC) = 1),
l AS (SELECT c.doc_id, c.role, list({question_index: question_index, transcript: transcript}
                                    ORDER BY question_index) AS answers,
             list(question_index) AS given
      FROM c JOIN a ON a.doc_id = c.doc_id AND a.role = c.role AND question_index BETWEEN 0 AND n - 1
      GROUP BY ALL)
SELECT c.doc_id, c.role, sessions, COALESCE(answers, []) AS answers,
       list_filter(range(0, n), lambda i: NOT list_contains(COALESCE(given, []), CAST(i AS INTEGER)))
         AS open_questions
FROM c LEFT JOIN l ON l.doc_id = c.doc_id AND l.role = c.role
"""
