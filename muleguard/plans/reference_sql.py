"""Reference SQL (DuckDB dialect) stating what the jobs of
:mod:`muleguard.plans.jobs` return, over views named ``acct_transaction``,
``acct_alert`` and ``acct_predict``.

The statements are written the plain way — one ``GROUP BY`` per side,
``COUNT(DISTINCT ...)``, a window rank for the top-3 — independently of the
Spark plans, so that tests can compare the two. Each constant is named for
what it computes.
"""

from __future__ import annotations

from muleguard.functions.parsing import MISSING_TOKENS
from muleguard.operators.features import BASIC_FEATURE_COLUMNS, FEATURE_COLUMNS, INTEGER_FEATURES

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_NUM = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _null_tok(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def _num(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, {_NUM}) THEN TRY_CAST({c} AS DOUBLE) END)"


def _int0(c: str) -> str:
    return f"COALESCE(TRY_CAST(trunc({_num(c)}) AS BIGINT), 0)"


def _pad(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '[0-9]') THEN '0' || {c} ELSE {c} END)"


_TEXT = ("from_acct", "from_acct_type", "to_acct", "to_acct_type", "is_self_txn",
         "txn_amt", "txn_date", "txn_time", "currency_type", "channel_type")

RAW_LEDGER_SQL = (
    "SELECT " + ", ".join(f"{_null_tok(c)} AS {c}" for c in _TEXT)
    + ", CAST(load_day AS BIGINT) AS load_day FROM acct_transaction")

RAW_ALERTS_SQL = (f"SELECT {_null_tok('acct')} AS acct, {_null_tok('event_date')} AS event_date "
                  "FROM acct_alert")

PREDICT_LIST_SQL = (f"SELECT CAST(row_number() OVER () - 1 AS BIGINT) AS row_id, "
                    f"{_null_tok('acct')} AS acct FROM acct_predict")


def _clean_select(coerce: bool) -> str:
    amount = f"COALESCE({_num('txn_amt')}, 0.0)" if coerce else _num("txn_amt")
    return (
        "SELECT from_acct, " + _pad("from_acct_type") + " AS from_acct_type, to_acct, "
        + _pad("to_acct_type") + " AS to_acct_type, is_self_txn, "
        + f"{amount} AS txn_amt, {_int0('txn_date')} AS txn_date, {_int0('txn_time')} AS txn_time, "
        "currency_type, channel_type, load_day FROM raw")


def _ledger_ctes(coerce: bool = True, small_floor: bool = True) -> str:
    small = "greatest(0.1 * m.m, 1e-9)" if small_floor else "0.1 * m.m"
    mean = "COALESCE(avg(txn_amt), 0.0)" if coerce else "avg(txn_amt)"
    return f"""WITH raw AS ({RAW_LEDGER_SQL}),
clean AS ({_clean_select(coerce)}),
m AS (SELECT {mean} AS m FROM clean),
flagged AS (
  SELECT c.*,
    CAST(floor(txn_time / 10000) AS BIGINT) AS hour,
    CASE WHEN floor(txn_time / 10000) >= 22 OR floor(txn_time / 10000) <= 6 THEN 1 ELSE 0 END AS is_night,
    CASE WHEN ((txn_date % 7) + 7) % 7 >= 5 THEN 1 ELSE 0 END AS is_weekend,
    CASE WHEN is_self_txn = 'Y' THEN 1 ELSE 0 END AS is_self,
    CASE WHEN currency_type IS DISTINCT FROM 'TWD' THEN 1 ELSE 0 END AS is_foreign,
    CASE WHEN txn_amt > 2 * m.m THEN 1 ELSE 0 END AS is_large,
    CASE WHEN txn_amt < {small} THEN 1 ELSE 0 END AS is_small
  FROM clean c CROSS JOIN m),
send AS (
  SELECT from_acct AS acct,
    sum(txn_amt) AS total_send_amt, avg(txn_amt) AS avg_send_amt,
    stddev_samp(txn_amt) AS std_send_amt, max(txn_amt) AS max_send_amt,
    min(txn_amt) AS min_send_amt, count(txn_amt) AS send_count,
    count(DISTINCT to_acct) AS unique_recv_accts,
    CAST(sum(is_night) AS BIGINT) AS night_send_count,
    CAST(sum(is_weekend) AS BIGINT) AS weekend_send_count,
    CAST(sum(is_self) AS BIGINT) AS self_txn_count,
    CAST(sum(CASE WHEN to_acct_type = '02' THEN 1 ELSE 0 END) AS BIGINT) AS cross_bank_send_count,
    CAST(sum(is_foreign) AS BIGINT) AS foreign_send_count,
    count(DISTINCT channel_type) AS channel_diversity_send,
    min(txn_date) AS first_send_date, max(txn_date) AS last_send_date,
    CAST(sum(is_large) AS BIGINT) AS large_send_count,
    CAST(sum(is_small) AS BIGINT) AS small_send_count
  FROM flagged WHERE from_acct IS NOT NULL GROUP BY from_acct),
recv AS (
  SELECT to_acct AS acct,
    sum(txn_amt) AS total_recv_amt, avg(txn_amt) AS avg_recv_amt,
    stddev_samp(txn_amt) AS std_recv_amt, max(txn_amt) AS max_recv_amt,
    min(txn_amt) AS min_recv_amt, count(txn_amt) AS recv_count,
    count(DISTINCT from_acct) AS unique_send_accts,
    CAST(sum(is_night) AS BIGINT) AS night_recv_count,
    CAST(sum(is_weekend) AS BIGINT) AS weekend_recv_count,
    CAST(sum(is_self) AS BIGINT) AS self_txn_recv_count,
    CAST(sum(CASE WHEN from_acct_type = '02' THEN 1 ELSE 0 END) AS BIGINT) AS cross_bank_recv_count,
    CAST(sum(is_foreign) AS BIGINT) AS foreign_recv_count,
    count(DISTINCT channel_type) AS channel_diversity_recv,
    min(txn_date) AS first_recv_date, max(txn_date) AS last_recv_date,
    CAST(sum(is_large) AS BIGINT) AS large_recv_count,
    CAST(sum(is_small) AS BIGINT) AS small_recv_count
  FROM flagged WHERE to_acct IS NOT NULL GROUP BY to_acct),
accts AS (SELECT acct FROM send UNION SELECT acct FROM recv),
pairs AS (
  SELECT from_acct, to_acct, COALESCE(sum(txn_amt), 0.0) AS total_amt, count(*) AS n_txn
  FROM clean WHERE from_acct IS NOT NULL AND to_acct IS NOT NULL GROUP BY from_acct, to_acct),
ranked AS (
  SELECT from_acct AS acct, 'send' AS direction, to_acct AS counterparty, total_amt,
    row_number() OVER (PARTITION BY from_acct ORDER BY total_amt DESC, to_acct) AS rank
  FROM pairs
  UNION ALL
  SELECT to_acct, 'recv', from_acct, total_amt,
    row_number() OVER (PARTITION BY to_acct ORDER BY total_amt DESC, from_acct)
  FROM pairs),
conc AS (
  SELECT acct,
    CASE WHEN count(*) FILTER (WHERE direction = 'send') = 0 THEN NULL
         WHEN sum(total_amt) FILTER (WHERE direction = 'send') > 0
         THEN sum(total_amt) FILTER (WHERE direction = 'send' AND rank <= 3)
              / sum(total_amt) FILTER (WHERE direction = 'send')
         ELSE 0.0 END AS top3_send_concentration,
    CASE WHEN count(*) FILTER (WHERE direction = 'recv') = 0 THEN NULL
         WHEN sum(total_amt) FILTER (WHERE direction = 'recv') > 0
         THEN sum(total_amt) FILTER (WHERE direction = 'recv' AND rank <= 3)
              / sum(total_amt) FILTER (WHERE direction = 'recv')
         ELSE 0.0 END AS top3_recv_concentration
  FROM ranked GROUP BY acct),
ends AS (
  SELECT from_acct AS acct, from_acct_type AS code FROM raw WHERE from_acct IS NOT NULL
  UNION ALL SELECT to_acct, to_acct_type FROM raw WHERE to_acct IS NOT NULL),
alerts AS ({RAW_ALERTS_SQL}),
predict AS ({PREDICT_LIST_SQL}),
universe AS (
  SELECT acct FROM ends UNION SELECT acct FROM alerts WHERE acct IS NOT NULL
  UNION SELECT acct FROM predict WHERE acct IS NOT NULL),
acct_types AS (
  SELECT u.acct, COALESCE(printf('%02d', min(
    CASE WHEN e.code IS NULL THEN NULL
         WHEN {_num('e.code')} IS NOT NULL THEN CAST(trunc({_num('e.code')}) AS BIGINT)
         ELSE 99 END)), '01') AS acct_type
  FROM universe u LEFT JOIN ends e ON u.acct = e.acct GROUP BY u.acct)
"""


def _sides_select(cols: list[str]) -> str:
    return (_ledger_ctes() + "SELECT acct, " + ", ".join(cols)
            + " FROM accts LEFT JOIN send USING (acct) LEFT JOIN recv USING (acct)")


def _div(a: str, b: str) -> str:
    return f"(CASE WHEN ({b}) = 0 THEN NULL ELSE CAST({a} AS DOUBLE) / ({b}) END)"


def _fill(c: str, table: str = "") -> str:
    v = f"{table}.{c}" if table else c
    if c in INTEGER_FEATURES:
        return f"CAST(COALESCE({v}, 0) AS BIGINT) AS {c}"
    return f"(CASE WHEN {v} IS NULL OR isnan({v}) OR isinf({v}) THEN 0.0 ELSE CAST({v} AS DOUBLE) END) AS {c}"


_ALIGNED_BODY = """, joined AS (
  SELECT u.acct, s.*  EXCLUDE (acct), r.* EXCLUDE (acct),
    c.top3_send_concentration, c.top3_recv_concentration, t.acct_type
  FROM universe u LEFT JOIN send s ON u.acct = s.acct LEFT JOIN recv r ON u.acct = r.acct
  LEFT JOIN conc c ON u.acct = c.acct LEFT JOIN acct_types t ON u.acct = t.acct),
derived AS (
  SELECT *,
    {srr} AS send_recv_ratio, {srcr} AS send_recv_count_ratio, {atpa} AS avg_txn_per_acct,
    greatest(last_send_date - first_send_date, 0) AS txn_span,
    {freq} AS txn_frequency,
    {nr} AS night_ratio, {cbr} AS cross_bank_ratio, {ltr} AS large_txn_ratio
  FROM joined)
""".format(
    srr=_div("total_send_amt", "total_recv_amt + 1"),
    srcr=_div("send_count", "recv_count + 1"),
    atpa=_div("total_send_amt", "unique_recv_accts + 1"),
    freq=_div("send_count", "greatest(last_send_date - first_send_date, 0) + 1"),
    nr=_div("night_send_count", "send_count + 1"),
    cbr=_div("cross_bank_send_count", "send_count + 1"),
    ltr=_div("large_send_count", "send_count + 1"),
)

_ALIGNED_CTES = _ledger_ctes() + _ALIGNED_BODY
_FEATURES_SELECT = ", ".join(_fill(c) for c in FEATURE_COLUMNS)

FEATURES_ALIGNED_SQL = _ALIGNED_CTES + f"SELECT acct, {_FEATURES_SELECT}, acct_type FROM derived"

# Aligned features with everything the account-selection jobs need.
_FEATURE_TABLE_CTES = _ALIGNED_CTES + f""", features AS (
  SELECT acct, {_FEATURES_SELECT}, acct_type FROM derived),
training AS (
  SELECT f.* FROM features f
  WHERE f.acct_type = '01' AND f.acct NOT IN (SELECT acct FROM predict WHERE acct IS NOT NULL)),
labelled AS (
  SELECT t.*, CASE WHEN t.acct IN (SELECT acct FROM alerts WHERE acct IS NOT NULL) THEN 1 ELSE 0 END AS label
  FROM training t),
scoring AS (
  SELECT f.* FROM features f WHERE f.acct IN (SELECT acct FROM predict))
"""


def _derived_select(cols: list[str]) -> str:
    return _ALIGNED_CTES + "SELECT acct, " + ", ".join(_fill(c) for c in cols) + " FROM derived"


LOAD_LEDGER_SQL = RAW_LEDGER_SQL
LOAD_ALERTS_SQL = RAW_ALERTS_SQL
LOAD_PREDICT_LIST_SQL = PREDICT_LIST_SQL

CLEAN_TRANSACTIONS_SQL = f"WITH raw AS ({RAW_LEDGER_SQL}) " + _clean_select(True)

TIME_FLAGS_SQL = _ledger_ctes() + (
    "SELECT from_acct, from_acct_type, to_acct, to_acct_type, is_self_txn, txn_amt, txn_date, "
    "txn_time, currency_type, channel_type, load_day, hour, "
    "CAST(is_night AS INTEGER) AS is_night, CAST(is_weekend AS INTEGER) AS is_weekend FROM flagged")

ACCOUNT_UNIVERSE_SQL = _ledger_ctes() + "SELECT acct FROM universe"

ACCOUNT_TYPE_PAIRS_SQL = _ledger_ctes() + f"SELECT DISTINCT acct, {_pad('code')} AS acct_type FROM ends"

RESOLVE_ACCOUNT_TYPE_SQL = _ledger_ctes() + "SELECT acct, acct_type FROM acct_types"

ACCOUNT_TYPE_CONFLICTS_SQL = _ledger_ctes() + f""", padded AS (SELECT acct, {_pad('code')} AS code FROM ends)
SELECT acct, list_sort(list(DISTINCT code) FILTER (WHERE code IS NOT NULL)) AS codes,
  CAST(count(DISTINCT code) AS INTEGER) AS n_codes, count(*) AS n_rows
FROM padded GROUP BY acct HAVING count(DISTINCT code) >= 2"""

AMOUNT_STATS_SQL = _sides_select([
    "total_send_amt", "avg_send_amt", "max_send_amt", "min_send_amt",
    "total_recv_amt", "avg_recv_amt", "max_recv_amt", "min_recv_amt"])
AMOUNT_SPREAD_SQL = _sides_select(["std_send_amt", "send_count", "std_recv_amt", "recv_count"])
DISTINCT_COUNTERPARTIES_SQL = _sides_select(["unique_recv_accts", "unique_send_accts"])
NIGHT_COUNTS_SQL = _sides_select(["night_send_count", "night_recv_count"])
WEEKEND_COUNTS_SQL = _sides_select(["weekend_send_count", "weekend_recv_count"])
SELF_TRANSFER_COUNTS_SQL = _sides_select(["self_txn_count", "self_txn_recv_count"])
CROSS_BANK_COUNTS_SQL = _sides_select(["cross_bank_send_count", "cross_bank_recv_count"])
FOREIGN_CURRENCY_COUNTS_SQL = _sides_select(["foreign_send_count", "foreign_recv_count"])
CHANNEL_DIVERSITY_SQL = _sides_select(["channel_diversity_send", "channel_diversity_recv"])
ACTIVITY_DATES_SQL = _sides_select(["first_send_date", "last_send_date", "first_recv_date", "last_recv_date"])
LARGE_AMOUNT_COUNTS_SQL = _sides_select(["large_send_count", "large_recv_count"])
SMALL_AMOUNT_COUNTS_SQL = _sides_select(["small_send_count", "small_recv_count"])

PAIR_TOTALS_SQL = _ledger_ctes() + "SELECT from_acct, to_acct, total_amt, n_txn FROM pairs"
TOP_COUNTERPARTIES_SQL = _ledger_ctes() + (
    "SELECT acct, direction, CAST(rank AS INTEGER) AS rank, counterparty, total_amt "
    "FROM ranked WHERE rank <= 3")
TOP_K_CONCENTRATION_SQL = _ledger_ctes() + (
    "SELECT acct, top3_send_concentration, top3_recv_concentration FROM conc")

SANITIZE_AMOUNT_STATS_SQL = _ledger_ctes() + "SELECT u.acct, " + ", ".join(
    _fill(c) for c in ["total_send_amt", "avg_send_amt", "max_send_amt", "min_send_amt",
                       "total_recv_amt", "avg_recv_amt", "max_recv_amt", "min_recv_amt"]
) + " FROM universe u LEFT JOIN send USING (acct) LEFT JOIN recv USING (acct)"

FLOW_RATIOS_SQL = _derived_select(["send_recv_ratio", "send_recv_count_ratio", "avg_txn_per_acct"])
ACTIVITY_FREQUENCY_SQL = _derived_select(["txn_span", "txn_frequency"])
BEHAVIOR_RATIOS_SQL = _derived_select(["night_ratio", "cross_bank_ratio", "large_txn_ratio"])

TRAINING_ACCOUNTS_SQL = _FEATURE_TABLE_CTES + "SELECT acct, acct_type FROM training"
LABEL_ACCOUNTS_SQL = _FEATURE_TABLE_CTES + "SELECT acct, CAST(label AS INTEGER) AS label FROM labelled"
LABELLED_TRAINING_TABLE_SQL = _FEATURE_TABLE_CTES + (
    "SELECT acct, " + ", ".join(FEATURE_COLUMNS) + ", CAST(label AS INTEGER) AS label FROM labelled")
SCORING_ACCOUNTS_SQL = _FEATURE_TABLE_CTES + "SELECT acct, acct_type, night_ratio FROM scoring"

ALIGN_PREDICTIONS_SQL = _FEATURE_TABLE_CTES + """, scored AS (
  SELECT acct, max(CASE WHEN night_ratio >= 0.5 THEN 1 ELSE 0 END) AS label FROM scoring GROUP BY acct)
SELECT p.row_id, p.acct, CAST(COALESCE(s.label, 0) AS INTEGER) AS label
FROM predict p LEFT JOIN scored s ON p.acct = s.acct"""

APPLY_THRESHOLD_SQL = _FEATURE_TABLE_CTES + (
    "SELECT acct, night_ratio AS score, CAST(CASE WHEN night_ratio >= 0.2 THEN 1 ELSE 0 END AS INTEGER) "
    "AS label FROM scoring")

_CURVE_CTES = _FEATURE_TABLE_CTES + """, grid AS (SELECT k / 20.0 AS threshold FROM range(1, 20) t(k)),
counts AS (
  SELECT g.threshold,
    count(*) FILTER (WHERE l.night_ratio >= g.threshold AND l.label = 1) AS tp,
    count(*) FILTER (WHERE l.night_ratio >= g.threshold AND l.label = 0) AS fp,
    count(*) FILTER (WHERE NOT (l.night_ratio >= g.threshold) AND l.label = 1) AS fn
  FROM grid g CROSS JOIN labelled l GROUP BY g.threshold),
curve AS (
  SELECT threshold, tp, fp, fn,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
    CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1
  FROM counts)
"""

F1_THRESHOLD_CURVE_SQL = _CURVE_CTES + "SELECT * FROM curve"
TUNE_THRESHOLD_SQL = _CURVE_CTES + "SELECT threshold, f1 FROM curve ORDER BY f1 DESC, threshold LIMIT 1"

F1_SCORE_SQL = _FEATURE_TABLE_CTES + """, c AS (
  SELECT count(*) FILTER (WHERE night_ratio >= 0.5 AND label = 1) AS tp,
         count(*) FILTER (WHERE night_ratio >= 0.5 AND label = 0) AS fp,
         count(*) FILTER (WHERE night_ratio < 0.5 AND label = 1) AS fn FROM labelled)
SELECT tp, fp, fn, CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1 FROM c"""

INPUT_SUMMARY_SQL = _FEATURE_TABLE_CTES + """
SELECT 'transactions' AS measure, CAST(count(*) AS BIGINT) AS value FROM raw
UNION ALL SELECT 'alert_rows', count(*) FROM alerts
UNION ALL SELECT 'predict_rows', count(*) FROM predict
UNION ALL SELECT 'feature_rows', count(*) FROM features
UNION ALL SELECT 'feature_count', 44"""

CLASS_BALANCE_SQL = _FEATURE_TABLE_CTES + """
SELECT count(*) AS train_rows, count(*) FILTER (WHERE label = 1) AS positives,
  count(*) FILTER (WHERE label = 0) AS negatives,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) FILTER (WHERE label = 1)) / count(*) END AS positive_rate,
  (SELECT count(*) FROM scoring) AS scoring_rows, (SELECT count(*) FROM predict) AS listed_rows
FROM labelled"""

PREDICTION_SUMMARY_SQL = _FEATURE_TABLE_CTES + """, scored AS (
  SELECT acct, max(CASE WHEN night_ratio >= 0.5 THEN 1 ELSE 0 END) AS label FROM scoring GROUP BY acct),
out AS (SELECT COALESCE(s.label, 0) AS label FROM predict p LEFT JOIN scored s ON p.acct = s.acct)
SELECT count(*) AS predicted_rows, CAST(COALESCE(sum(label), 0) AS BIGINT) AS predicted_alerts,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE sum(label) / count(*) END AS alert_rate FROM out"""

WRITE_PREDICTIONS_SQL = _ledger_ctes() + """
SELECT p.row_id AS position, p.acct,
  CAST(CASE WHEN p.acct IN (SELECT acct FROM alerts WHERE acct IS NOT NULL) THEN 1 ELSE 0 END AS INTEGER) AS label
FROM predict p"""

CLASS_WEIGHTS_SQL = _FEATURE_TABLE_CTES + """, sizes AS (
  SELECT label, count(*) AS n_c FROM labelled GROUP BY label),
totals AS (SELECT sum(n_c) AS n, count(*) AS k FROM sizes)
SELECT l.acct, CAST(l.label AS INTEGER) AS label, t.n / (t.k * s.n_c) AS weight
FROM labelled l JOIN sizes s ON l.label = s.label CROSS JOIN totals t"""


def _enhanced_sql() -> str:
    ctes = _ledger_ctes(coerce=False, small_floor=False)
    agg_cols = [c for c in FEATURE_COLUMNS if c not in {
        "send_recv_ratio", "send_recv_count_ratio", "avg_txn_per_acct", "txn_span",
        "txn_frequency", "night_ratio", "cross_bank_ratio", "large_txn_ratio"}]
    filled = ", ".join(_fill(c) for c in agg_cols)
    # Materialized steps keep each join apart: run as one pipeline, they stop some DuckDB versions.
    return ctes + f""", joined AS MATERIALIZED (
  SELECT a.acct, s.* EXCLUDE (acct), r.* EXCLUDE (acct), c.top3_send_concentration, c.top3_recv_concentration
  FROM accts a LEFT JOIN send s ON a.acct = s.acct LEFT JOIN recv r ON a.acct = r.acct
  LEFT JOIN conc c ON a.acct = c.acct),
filled AS (SELECT acct, {filled} FROM joined),
derived AS MATERIALIZED (
  SELECT *,
    {_div('total_send_amt', 'total_recv_amt + 1')} AS send_recv_ratio,
    {_div('send_count', 'recv_count + 1')} AS send_recv_count_ratio,
    {_div('total_send_amt', 'unique_recv_accts + 1')} AS avg_txn_per_acct,
    last_send_date - first_send_date + 1 AS txn_span,
    {_div('send_count', 'last_send_date - first_send_date + 2')} AS txn_frequency,
    {_div('night_send_count', 'send_count + 1')} AS night_ratio,
    {_div('cross_bank_send_count', 'send_count + 1')} AS cross_bank_ratio,
    {_div('large_send_count', 'send_count + 1')} AS large_txn_ratio
  FROM filled),
pairs_typed AS MATERIALIZED (SELECT DISTINCT acct, {_pad('code')} AS acct_type FROM ends)
SELECT d.acct, {", ".join(_fill(c, "d") for c in FEATURE_COLUMNS)}, p.acct_type
FROM pairs_typed p JOIN derived d ON p.acct = d.acct"""


def _basic_sql() -> str:
    ctes = _ledger_ctes(coerce=False, small_floor=False)
    cols = ", ".join(_fill(c) for c in BASIC_FEATURE_COLUMNS)
    return ctes + f""", stats AS (
  SELECT acct, {cols} FROM accts LEFT JOIN send USING (acct) LEFT JOIN recv USING (acct)),
pairs_typed AS (SELECT DISTINCT acct, {_pad('code')} AS acct_type FROM ends)
SELECT s.*, p.acct_type FROM pairs_typed p JOIN stats s ON p.acct = s.acct"""


FEATURES_ENHANCED_SQL = _enhanced_sql()
FEATURES_BASIC_SQL = _basic_sql()

LEDGER_VALIDATION_REPORT_SQL = f"WITH raw AS ({RAW_LEDGER_SQL}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    + (f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT regexp_full_match({c}, {_NUM}))"
       if c in ("txn_amt", "txn_date", "txn_time") else "CAST(0 AS BIGINT)")
    + " AS unparsable_count FROM raw"
    for c in _TEXT)

LEDGER_INGEST_SQL = CLEAN_TRANSACTIONS_SQL

STREAMING_ACCOUNT_ACTIVITY_SQL = _ledger_ctes() + """, legs AS (
  SELECT from_acct AS acct, 1 AS s, txn_amt AS sa, 0 AS r, 0.0 AS ra, load_day FROM clean WHERE from_acct IS NOT NULL
  UNION ALL
  SELECT to_acct, 0, 0.0, 1, txn_amt, load_day FROM clean WHERE to_acct IS NOT NULL)
SELECT acct, CAST(sum(s) AS BIGINT) AS send_count, sum(sa) AS total_send_amt,
  CAST(sum(r) AS BIGINT) AS recv_count, sum(ra) AS total_recv_amt, max(load_day) AS last_load_day
FROM legs GROUP BY acct"""

INCREMENTAL_FEATURE_UPSERT_SQL = FEATURES_ALIGNED_SQL

COUNTERPARTY_ALERT_EXPOSURE_SQL = _ledger_ctes() + """, alerted AS (
  SELECT DISTINCT acct FROM alerts WHERE acct IS NOT NULL),
legs AS (
  SELECT from_acct AS acct, 1 AS s, total_amt, n_txn FROM pairs WHERE to_acct IN (SELECT acct FROM alerted)
  UNION ALL
  SELECT to_acct, 0, total_amt, n_txn FROM pairs WHERE from_acct IN (SELECT acct FROM alerted))
SELECT acct,
  count(*) FILTER (WHERE s = 1) AS alert_receivers,
  COALESCE(sum(total_amt) FILTER (WHERE s = 1), 0.0) AS amt_sent_to_alerts,
  CAST(COALESCE(sum(n_txn) FILTER (WHERE s = 1), 0) AS BIGINT) AS txn_to_alerts,
  count(*) FILTER (WHERE s = 0) AS alert_senders,
  COALESCE(sum(total_amt) FILTER (WHERE s = 0), 0.0) AS amt_received_from_alerts,
  CAST(COALESCE(sum(n_txn) FILTER (WHERE s = 0), 0) AS BIGINT) AS txn_from_alerts
FROM legs GROUP BY acct"""

ASSEMBLE_FEATURES_SQL = _FEATURE_TABLE_CTES + (
    "SELECT acct, acct_type, [" + ", ".join(f"CAST({c} AS DOUBLE)" for c in FEATURE_COLUMNS)
    + "] AS features FROM features")


def _standardize_sql() -> str:
    stats = ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in FEATURE_COLUMNS)
    scaled = ", ".join(
        f"CASE WHEN s_{c} IS NULL OR s_{c} = 0 THEN {c} - m_{c} ELSE ({c} - m_{c}) / s_{c} END"
        for c in FEATURE_COLUMNS)
    return _FEATURE_TABLE_CTES + f""", stats AS (SELECT {stats} FROM labelled),
rows AS (
  SELECT acct, 'train' AS role, * EXCLUDE (acct, acct_type, label) FROM labelled
  UNION ALL
  SELECT acct, 'score', * EXCLUDE (acct, acct_type) FROM scoring)
SELECT acct, role, [{scaled}] AS features FROM rows CROSS JOIN stats"""


STANDARDIZE_SQL = _standardize_sql()
