"""The ledger jobs as plain SQL (DuckDB dialect), for checking.

The replay is a recursive CTE that walks each account's events one by one,
which is the definition of the rule; the stream's result is the same replay
after dropping events more than an hour behind the largest ``ts`` received
before them.
"""

def _step(b: str, amount: str, k: str) -> str:
    """Status and new balance of one event, given the balance ``b`` before it."""
    return f"""
  CASE WHEN {k} = 'deposit' AND {amount} > 0 THEN 'accepted'
       WHEN {k} = 'withdrawal' AND {amount} > 0 THEN
            CASE WHEN {b} = 0 OR {amount} > {b} THEN 'rejected' ELSE 'accepted' END
       WHEN {k} = 'balance' THEN 'accepted' ELSE 'rejected' END AS status,
  CASE WHEN {k} = 'deposit' AND {amount} > 0 THEN {b} + {amount}
       WHEN {k} = 'withdrawal' AND {amount} > 0 AND NOT ({b} = 0 OR {amount} > {b})
            THEN {b} - {amount}
       ELSE {b} END AS balance"""


def _replay(source: str) -> str:
    return f"""
WITH RECURSIVE o AS (
  SELECT event_id, account_id, ts, kind, amount, lower(trim(kind)) AS k,
         row_number() OVER (PARTITION BY account_id ORDER BY ts, event_id) AS rn
  FROM ({source})),
r AS (
  SELECT event_id, account_id, rn, {_step("CAST(0 AS BIGINT)", "amount", "k")}
  FROM o WHERE rn = 1
  UNION ALL
  SELECT o.event_id, o.account_id, o.rn, {_step("r.balance", "o.amount", "o.k")}
  FROM r JOIN o ON o.account_id = r.account_id AND o.rn = r.rn + 1)
"""


_FIRST_ARRIVALS = """
SELECT * FROM ledger_txns
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, account_id, ts, kind,
                           amount) = 1
"""

ACCOUNT_LEDGER_SQL = _replay(_FIRST_ARRIVALS) + """
SELECT o.event_id, o.account_id, o.ts, o.kind, o.amount, r.status, r.balance
FROM r JOIN o ON o.account_id = r.account_id AND o.rn = r.rn
"""

_FINAL = """
SELECT r.account_id, arg_max(r.balance, r.rn) AS balance,
       COUNT(*) FILTER (WHERE r.status = 'accepted') AS accepted,
       COUNT(*) FILTER (WHERE r.status = 'rejected') AS rejected
FROM r GROUP BY r.account_id
"""

LEDGER_SNAPSHOT_RELOAD_SQL = _replay(_FIRST_ARRIVALS) + (
    "SELECT account_id, balance, accepted FROM (" + _FINAL + ")")

_ON_TIME = f"""
SELECT * FROM (
  SELECT *, max(ts) OVER (ORDER BY received_at, event_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM ({_FIRST_ARRIVALS}))
WHERE prev_max IS NULL OR ts >= prev_max - INTERVAL 1 HOUR
"""

STREAM_ACCOUNT_LEDGER_SQL = _replay(_ON_TIME) + _FINAL

ACCOUNT_STATEMENTS_SQL = f"""
WITH l AS ({ACCOUNT_LEDGER_SQL}),
m AS (SELECT account_id, CAST(date_trunc('month', ts) AS DATE) AS month,
             COALESCE(SUM(amount) FILTER (WHERE status = 'accepted' AND lower(trim(kind)) = 'deposit'), 0) AS deposits,
             COALESCE(SUM(amount) FILTER (WHERE status = 'accepted' AND lower(trim(kind)) = 'withdrawal'), 0)
               AS withdrawals,
             COUNT(*) FILTER (WHERE status = 'rejected') AS rejected
      FROM l GROUP BY ALL),
c AS (SELECT account_id, CAST(unnest(generate_series(MIN(month), MAX(month), INTERVAL 1 MONTH)) AS DATE) AS month
      FROM m GROUP BY account_id),
f AS (SELECT c.account_id, c.month, COALESCE(deposits, 0) AS deposits, COALESCE(withdrawals, 0) AS withdrawals,
             COALESCE(rejected, 0) AS rejected
      FROM c LEFT JOIN m USING (account_id, month)),
t AS (SELECT *, SUM(deposits - withdrawals) OVER (PARTITION BY account_id ORDER BY month) AS closing FROM f)
SELECT account_id, month, closing - deposits + withdrawals AS opening, deposits, withdrawals, rejected, closing FROM t
"""

LEDGER_JOURNAL_SQL = f"""
WITH l AS ({ACCOUNT_LEDGER_SQL}),
j AS (SELECT *, CASE WHEN lower(trim(kind)) = 'deposit' THEN amount ELSE -amount END AS change FROM l
      WHERE status = 'accepted' AND lower(trim(kind)) IN ('deposit', 'withdrawal'))
SELECT event_id, row_number() OVER w AS journal_no, account_id, ts, change, SUM(change) OVER w AS cash_total
FROM j WINDOW w AS (ORDER BY ts, event_id)
"""
