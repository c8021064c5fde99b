"""The queries written as plain SQL (DuckDB dialect) over the source tables.

Each constant states, independently of the DataFrame code, what one job returns with
the default configuration (period 2025); the test suite runs them in DuckDB over the
same tables and compares. They follow the same exact-arithmetic rules as the
operators: sums in decimals, one division in doubles, r2(x) = floor(100 x + 0.5) / 100,
and the composite from integer hundredths.

The isolation forest, the runs that write files and the streaming jobs have no SQL form.
"""

from __future__ import annotations

P0 = "DATE '2025-01-01'"
P1 = "DATE '2025-12-31'"


def r2(x: str) -> str:
    return f"(floor(({x}) * 100.0 + 0.5) / 100.0)"


def r1(x: str) -> str:
    return f"(floor(({x}) * 10.0 + 0.5) / 10.0)"


def band(r: str) -> str:
    return (
        f"(CASE WHEN {r} > 0.05::DOUBLE THEN 100.0 WHEN {r} > 0.0::DOUBLE THEN 75.0 "
        f"WHEN {r} > -0.05::DOUBLE THEN 50.0 WHEN {r} > -0.15::DOUBLE THEN 25.0 ELSE 0.0 END)::DOUBLE"
    )


def slope(n: str, sx: str, sy: str, sxy: str, sxx: str) -> str:
    den = f"({n} * {sxx} - {sx} * {sx})"
    num = f"(CAST({n} AS DECIMAL(20,0)) * {sxy} - CAST({sx} AS DECIMAL(20,0)) * {sy})"
    return f"(CASE WHEN {den} <> 0 THEN CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) END)"


CHAIN = f"""
months AS (
  SELECT CAST(range AS DATE) AS month_start
  FROM range(TIMESTAMP '2025-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH)
),
contract_months AS (
  SELECT c.contract_id, c.account_id, m.month_start, c.annual_commit_dollars,
         c.included_monthly_compute_credits
  FROM contracts c JOIN months m
    ON c.start_date <= last_day(m.month_start) AND c.end_date >= m.month_start
  WHERE c.end_date >= c.start_date
),
active_contracts AS (
  SELECT account_id, month_start,
         CAST(max(included_monthly_compute_credits) AS BIGINT) AS committed_monthly_credits,
         CAST(min(annual_commit_dollars) AS DECIMAL(18,2)) AS original_arr,
         CAST(sum(annual_commit_dollars) AS DECIMAL(18,2)) AS current_arr,
         CAST(count(DISTINCT contract_id) AS BIGINT) AS contract_count,
         count(DISTINCT contract_id) > 1 AS has_expansion
  FROM contract_months WHERE account_id IS NOT NULL
  GROUP BY account_id, month_start
),
clean_usage AS (
  SELECT u.log_id, u.account_id, u.date, u.compute_credits_consumed,
         CAST(date_trunc('month', u.date) AS DATE) AS month_start
  FROM usage_logs u
  WHERE u.date BETWEEN {P0} AND {P1}
    AND u.account_id IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)
),
monthly_consumption AS (
  SELECT account_id, month_start,
         CAST(sum(compute_credits_consumed) AS DECIMAL(18,2)) AS actual_credits_consumed,
         CAST(count(DISTINCT date) AS BIGINT) AS active_days
  FROM clean_usage GROUP BY account_id, month_start
),
account_month_base AS (
  SELECT a.account_id, a.month_start, a.committed_monthly_credits, a.original_arr,
         a.current_arr, a.contract_count, a.has_expansion,
         CAST(coalesce(m.actual_credits_consumed, 0) AS DECIMAL(18,2)) AS actual_credits,
         CAST(coalesce(m.active_days, 0) AS BIGINT) AS active_days
  FROM active_contracts a
  LEFT JOIN monthly_consumption m ON a.account_id = m.account_id AND a.month_start = m.month_start
),
trend_sums AS (
  SELECT account_id, count(*) AS n,
         sum(x) AS sx, sum(x * x) AS sxx,
         CAST(sum(y) AS DECIMAL(30,2)) AS sy, CAST(sum(y * x) AS DECIMAL(30,2)) AS sxy,
         max(CASE WHEN month_start = {P0} THEN y ELSE 0 END) AS first_m
  FROM (SELECT account_id, month_start,
               CAST(date_diff('month', {P0}, month_start) AS BIGINT) AS x,
               CAST(actual_credits_consumed AS DECIMAL(30,2)) AS y
        FROM monthly_consumption)
  GROUP BY account_id
),
monthly_trend AS (
  SELECT account_id, CAST(n AS BIGINT) AS n_months,
         {slope('n', 'sx', 'sy', 'sxy', 'sxx')} AS slope_per_month,
         CAST(sy AS DOUBLE) / CAST(n AS DOUBLE) AS avg_monthly
  FROM trend_sums
),
trend_band AS (
  SELECT account_id, trend_ratio, {band('trend_ratio')} AS raw_trend_score
  FROM (SELECT account_id,
               CASE WHEN slope_per_month IS NOT NULL AND avg_monthly <> 0
                    THEN slope_per_month / avg_monthly END AS trend_ratio
        FROM monthly_trend)
),
spike_drop_flag AS (
  SELECT account_id, m1_share, m1_share > 0.70::DOUBLE AS anomaly_flag
  FROM (SELECT account_id,
               CASE WHEN CAST(sy AS DOUBLE) <> 0 THEN CAST(first_m AS DOUBLE) / CAST(sy AS DOUBLE) END AS m1_share
        FROM trend_sums)
),
engagement_trend AS (
  SELECT t.account_id, t.slope_per_month, t.avg_monthly, s.m1_share, s.anomaly_flag,
         CASE WHEN s.anomaly_flag THEN {r2('b.raw_trend_score * 0.5')} ELSE b.raw_trend_score END AS trend_score
  FROM monthly_trend t JOIN trend_band b USING (account_id) JOIN spike_drop_flag s USING (account_id)
),
stability_score AS (
  SELECT account_id, CAST(date_trunc('month', date) AS DATE) AS month_start,
         {r2("CAST(sum(CASE WHEN health_color = 'Green' THEN 100 WHEN health_color = 'Yellow' THEN 60 ELSE 20 END) AS DOUBLE) / CAST(count(*) AS DOUBLE)")} AS stability_score
  FROM health_snapshots
  WHERE account_id IS NOT NULL AND date BETWEEN {P0} AND {P1}
  GROUP BY 1, 2
),
base_scores AS (
  SELECT account_id, month_start, has_expansion, ratio AS consumption_ratio,
         ratio > 1.20::DOUBLE AS overage_flag,
         CASE WHEN ratio IS NULL THEN 0.0
              WHEN ratio > 1.20::DOUBLE THEN {r2('least(ratio, 1.10::DOUBLE) / 1.10::DOUBLE * 100.0 * 0.85::DOUBLE')}
              ELSE {r2('least(ratio, 1.10::DOUBLE) / 1.10::DOUBLE * 100.0')} END AS consumption_score,
         {r2('least(active_days, dim) / dim * 100.0')} AS deployment_score,
         CASE WHEN xr IS NULL THEN 66.67 ELSE {r2('least(xr, 1.5::DOUBLE) / 1.5::DOUBLE * 100.0')} END AS expansion_score
  FROM (SELECT *,
               CASE WHEN committed_monthly_credits <> 0
                    THEN CAST(actual_credits AS DOUBLE) / CAST(committed_monthly_credits AS DOUBLE) END AS ratio,
               CAST(dayofmonth(last_day(month_start)) AS BIGINT) AS dim,
               CASE WHEN CAST(original_arr AS DOUBLE) <> 0
                    THEN CAST(current_arr AS DOUBLE) / CAST(original_arr AS DOUBLE) END AS xr
        FROM account_month_base)
),
dimension_scores AS (
  SELECT b.account_id, b.month_start, b.consumption_score, b.deployment_score,
         coalesce(s.stability_score, 50.0) AS stability_score, b.expansion_score,
         coalesce(e.trend_score, 50.0) AS trend_score, b.overage_flag,
         coalesce(e.anomaly_flag, false) AS anomaly_flag,
         b.has_expansion AS contract_overlap_flag, b.consumption_ratio
  FROM base_scores b
  LEFT JOIN stability_score s ON b.account_id = s.account_id AND b.month_start = s.month_start
  LEFT JOIN engagement_trend e ON b.account_id = e.account_id
),
weighted AS (
  SELECT *,
         25 * CAST(round(consumption_score * 100) AS BIGINT) + 25 * CAST(round(deployment_score * 100) AS BIGINT)
         + 20 * CAST(round(stability_score * 100) AS BIGINT) + 15 * CAST(round(expansion_score * 100) AS BIGINT)
         + 15 * CAST(round(trend_score * 100) AS BIGINT) AS w
  FROM dimension_scores
),
composite AS (
  SELECT *, CAST(w AS DOUBLE) / 10000.0 AS weighted_sum,
         floor(CAST(w + 50 AS DOUBLE) / 100.0) / 100.0 AS health_score,
         CASE WHEN w >= 800000 THEN 'Healthy' WHEN w >= 650000 THEN 'Monitor'
              WHEN w >= 500000 THEN 'At Risk' WHEN w >= 350000 THEN 'Critical' ELSE 'Churning' END AS health_status
  FROM weighted
),
account_health_monthly AS (
  SELECT c.account_id, c.month_start AS month, c.health_score, c.health_status,
         c.consumption_score, c.deployment_score, c.stability_score, c.expansion_score,
         c.trend_score, c.overage_flag, c.anomaly_flag, c.contract_overlap_flag,
         c.consumption_ratio, a.industry, a.rep_id
  FROM composite c JOIN accounts a ON c.account_id = a.account_id
),
rep_sums AS (
  SELECT h.rep_id AS csm_id, h.month,
         {r2("CASE WHEN CAST(sum(ac.current_arr) AS DOUBLE) <> 0 THEN CAST(sum(CAST(h.health_score AS DECIMAL(18,2)) * ac.current_arr) AS DOUBLE) / CAST(sum(ac.current_arr) AS DOUBLE) END")} AS health_score,
         CAST(count(*) AS BIGINT) AS total_accounts,
         CAST(count_if(h.health_score < 50) AS BIGINT) AS accounts_at_risk,
         CAST(count_if(h.health_status = 'Churning') AS BIGINT) AS accounts_churning,
         CAST(round(sum(ac.current_arr), 0) AS DECIMAL(18,0)) AS total_arr,
         CAST(round(sum(CASE WHEN h.health_score < 50 THEN ac.current_arr ELSE 0 END), 0) AS DECIMAL(18,0)) AS arr_at_risk,
         CAST(count_if(h.overage_flag) AS BIGINT) AS upsell_opportunities,
         CAST(count_if(h.anomaly_flag) AS BIGINT) AS anomaly_accounts
  FROM account_health_monthly h
  LEFT JOIN active_contracts ac ON h.account_id = ac.account_id AND h.month = ac.month_start
  WHERE h.rep_id IS NOT NULL
  GROUP BY h.rep_id, h.month
),
rep_health_monthly AS (
  SELECT s.csm_id, r.name AS csm_name, r.region, r.segment, s.month, s.health_score,
         s.total_accounts, s.accounts_at_risk, s.accounts_churning, s.total_arr, s.arr_at_risk,
         s.upsell_opportunities, s.anomaly_accounts
  FROM rep_sums s JOIN csm_reps r ON s.csm_id = r.csm_id
),
daily AS (
  SELECT account_id, date, CAST(sum(compute_credits_consumed) AS DECIMAL(18,2)) AS credits,
         count(*) AS rows, max(compute_credits_consumed) AS max_credit
  FROM clean_usage GROUP BY account_id, date
),
live_arr AS (
  SELECT account_id, max(annual_commit_dollars) AS arr
  FROM contracts WHERE account_id IS NOT NULL AND end_date >= {P0}
  GROUP BY account_id
),
account_detail AS (
  SELECT h.account_id, a.company_name, a.industry, a.rep_id, h.health_score, h.health_status,
         h.consumption_score, h.deployment_score, h.stability_score, h.expansion_score,
         h.trend_score, h.overage_flag, h.anomaly_flag, h.contract_overlap_flag,
         CAST(coalesce(l.arr, 0) AS DECIMAL(18,2)) AS arr
  FROM account_health_monthly h
  JOIN accounts a ON h.account_id = a.account_id
  LEFT JOIN live_arr l ON h.account_id = l.account_id
  WHERE h.month = DATE '2025-12-01'
  ORDER BY h.account_id
  LIMIT 1200
)
"""


def q(body: str, extra: str = "") -> str:
    """The shared CTEs, any extra CTEs, then the query body."""
    ctes = CHAIN.strip() + (",\n" + extra.strip() if extra else "")
    return f"WITH {ctes}\n{body.strip()}\n"


CONTRACT_MONTHS_SQL = q("SELECT * FROM contract_months")
ACTIVE_CONTRACTS_SQL = q("SELECT * FROM active_contracts")
CLEAN_USAGE_SQL = q("SELECT * FROM clean_usage")
MONTHLY_CONSUMPTION_SQL = q("SELECT * FROM monthly_consumption")
ACCOUNT_MONTH_BASE_SQL = q("SELECT * FROM account_month_base")
MONTHLY_TREND_SQL = q("SELECT * FROM monthly_trend")
TREND_BAND_SQL = q("SELECT * FROM trend_band")
SPIKE_DROP_FLAG_SQL = q("SELECT * FROM spike_drop_flag")
ENGAGEMENT_TREND_SQL = q("SELECT * FROM engagement_trend")
STABILITY_SCORE_SQL = q("SELECT * FROM stability_score")
CONSUMPTION_SCORE_SQL = q(
    "SELECT account_id, month_start, consumption_ratio, overage_flag, consumption_score FROM base_scores"
)
DEPLOYMENT_SCORE_SQL = q("SELECT account_id, month_start, deployment_score FROM base_scores")
EXPANSION_SCORE_SQL = q("SELECT account_id, month_start, expansion_score FROM base_scores")
DIMENSION_SCORES_SQL = q("SELECT * FROM dimension_scores")
COMPOSITE_SCORE_SQL = q("SELECT account_id, month_start, weighted_sum, health_score FROM composite")
HEALTH_STATUS_SQL = q("SELECT account_id, month_start, health_score, health_status FROM composite")
ACCOUNT_HEALTH_MONTHLY_SQL = q("SELECT * FROM account_health_monthly")
REP_WEIGHTED_SCORE_SQL = q("SELECT csm_id, month, health_score FROM rep_sums")
REP_HEALTH_MONTHLY_SQL = q("SELECT * FROM rep_health_monthly")

DAILY_TREND_SQL = q(
    f"""
SELECT account_id, CAST(n AS BIGINT) AS n_rows,
       CASE WHEN n < 7 THEN 0.0 ELSE coalesce({slope('n', 'sx', 'sy', 'sxy', 'sxx')}, 0.0) END AS slope_per_day,
       CAST(sy AS DOUBLE) / CAST(n AS DOUBLE) AS avg_per_row
FROM (SELECT account_id, count(*) AS n, sum(x) AS sx, sum(x * x) AS sxx,
             CAST(sum(y) AS DECIMAL(30,2)) AS sy, CAST(sum(y * x) AS DECIMAL(30,2)) AS sxy
      FROM (SELECT account_id, CAST(date_diff('day', {P0}, date) AS BIGINT) AS x,
                   CAST(compute_credits_consumed AS DECIMAL(30,2)) AS y
            FROM clean_usage)
      GROUP BY account_id)
"""
)

ANOMALY_FEATURES_SQL = q(
    """
SELECT account_id,
       CAST(CAST(n AS DECIMAL(20,0)) * syy - sy * sy AS DOUBLE) / CAST(n * n AS DOUBLE) AS variance,
       CAST(mx AS DOUBLE) / (CAST(sy AS DOUBLE) / CAST(n AS DOUBLE) + 1.0) AS max_mean_ratio,
       CAST(first_total AS DOUBLE) / CAST(sy + 1 AS DOUBLE) AS m1_share,
       CAST(zero_months AS BIGINT) AS zero_months
FROM (SELECT account_id, sum(rows) AS n_rows, count(*) AS n,
             CAST(sum(total) AS DECIMAL(30,2)) AS sy, CAST(sum(total * total) AS DECIMAL(34,4)) AS syy,
             max(total) AS mx, arg_min(total, month_start) AS first_total,
             count_if(total < 1) AS zero_months
      FROM (SELECT account_id, month_start, CAST(sum(compute_credits_consumed) AS DECIMAL(30,2)) AS total,
                   count(*) AS rows
            FROM clean_usage GROUP BY account_id, month_start)
      GROUP BY account_id)
WHERE n_rows >= 7
"""
)

TRAILING_TREND_SQL = q(
    f"""
SELECT account_id, month_start, n_days, slope_per_day, avg_daily, trend_rate, {band('trend_rate')} AS raw_trend_score
FROM (
  SELECT *, CASE WHEN slope_per_day IS NOT NULL AND avg_daily <> 0 THEN (slope_per_day * 30.0) / avg_daily END AS trend_rate
  FROM (
    SELECT account_id, month_start, CAST(n AS BIGINT) AS n_days,
           {slope('n', 'sx', 'sy', 'sxy', 'sxx')} AS slope_per_day,
           CAST(sy AS DOUBLE) / CAST(n AS DOUBLE) AS avg_daily
    FROM (SELECT d.account_id, m.month_start, count(*) AS n, sum(d.x) AS sx, sum(d.x * d.x) AS sxx,
                 CAST(sum(d.credits) AS DECIMAL(30,2)) AS sy, CAST(sum(d.credits * d.x) AS DECIMAL(30,2)) AS sxy
          FROM (SELECT account_id, date, credits, CAST(date_diff('day', {P0}, date) AS BIGINT) AS x FROM daily) d
          JOIN months m ON d.date BETWEEN last_day(m.month_start) - 119 AND last_day(m.month_start)
          GROUP BY d.account_id, m.month_start)))
"""
)

ZERO_USAGE_STREAK_SQL = q(
    f"""
SELECT a.account_id, CAST(coalesce(s.streak, 365) AS BIGINT) AS longest_zero_streak
FROM accounts a
LEFT JOIN (
  SELECT account_id, greatest(max(gap), min(tail)) AS streak
  FROM (SELECT account_id,
               CASE WHEN prev IS NULL THEN date_diff('day', {P0}, date) ELSE date_diff('day', prev, date) - 1 END AS gap,
               date_diff('day', date, {P1}) AS tail
        FROM (SELECT account_id, date, lag(date) OVER (PARTITION BY account_id ORDER BY date) AS prev
              FROM daily WHERE max_credit > 0))
  GROUP BY account_id) s ON a.account_id = s.account_id
"""
)

# -- data quality -------------------------------------------------------------------
DQ_ORPHANED_USAGE_SQL = """
SELECT 'orphaned_usage_check' AS test_name, log_id, account_id, date, compute_credits_consumed,
       starts_with(account_id, 'GHOST_') AS tolerated
FROM usage_logs
WHERE account_id IS NOT NULL
  AND account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)
"""

_ORDERED_CONTRACTS = """
SELECT *,
       row_number() OVER (PARTITION BY account_id ORDER BY start_date, annual_commit_dollars, contract_id) AS rn,
       lag(annual_commit_dollars) OVER (PARTITION BY account_id ORDER BY start_date, annual_commit_dollars, contract_id) AS prev_arr,
       first_value(annual_commit_dollars) OVER (PARTITION BY account_id ORDER BY start_date, annual_commit_dollars, contract_id) AS first_arr
FROM (SELECT *, count(*) OVER (PARTITION BY account_id) AS n
      FROM contracts WHERE account_id IS NOT NULL AND end_date >= DATE '2025-01-01')
WHERE n > 1
"""

DQ_OVERLAPPING_CONTRACTS_SQL = f"""
SELECT 'overlapping_contracts_check' AS test_name, account_id, contract_id, start_date, annual_commit_dollars,
       CAST(prev_arr AS DECIMAL(18,2)) AS prior_contract_arr,
       'later contract starts after the period start but is not larger than the contract before it' AS failure_reason
FROM ({_ORDERED_CONTRACTS})
WHERE rn > 1 AND start_date > DATE '2025-01-01' AND annual_commit_dollars <= prev_arr
"""

DQ_EXPANSION_LEGITIMACY_SQL = f"""
SELECT 'overlapping_contracts_check' AS test_name, contract_id, account_id, start_date, end_date,
       annual_commit_dollars, included_monthly_compute_credits
FROM (SELECT *, bool_or(start_date > DATE '2025-01-01' AND annual_commit_dollars > first_arr)
                  OVER (PARTITION BY account_id) AS legit
      FROM ({_ORDERED_CONTRACTS}))
WHERE NOT legit
"""

DQ_NEGATIVE_CONSUMPTION_SQL = """
SELECT 'negative_consumption_check' AS test_name, log_id, account_id, date, compute_credits_consumed
FROM usage_logs WHERE compute_credits_consumed < 0
"""

DQ_FUTURE_USAGE_SQL = """
SELECT 'future_usage_check' AS test_name, log_id, account_id, date, compute_credits_consumed
FROM usage_logs WHERE date > DATE '2025-12-31'
"""

_BOUNDS = """
SELECT account_id, min(start_date) AS earliest_start, max(end_date) AS latest_end
FROM contracts WHERE account_id IS NOT NULL AND end_date >= DATE '2025-01-01'
GROUP BY account_id
"""

DQ_USAGE_OUTSIDE_CONTRACT_SQL = f"""
SELECT * FROM (
  SELECT 'contract_date_usage_check' AS test_name, u.log_id, u.account_id, u.date, u.compute_credits_consumed,
         b.earliest_start, b.latest_end,
         CASE WHEN b.earliest_start IS NULL THEN 'no contract'
              WHEN u.date < b.earliest_start THEN 'before start'
              WHEN u.date > b.latest_end THEN 'after end' END AS failure_reason
  FROM usage_logs u LEFT JOIN ({_BOUNDS}) b ON u.account_id = b.account_id
  WHERE u.date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31')
WHERE failure_reason IS NOT NULL
"""

DQ_NULL_KEYS_SQL = """
SELECT 'null_account_id_check' AS test_name, 'usage_logs' AS source_table, log_id, CAST(NULL AS VARCHAR) AS contract_id, date
FROM usage_logs WHERE account_id IS NULL
UNION ALL
SELECT 'null_account_id_check', 'accounts', NULL, NULL, CAST(NULL AS DATE) FROM accounts WHERE account_id IS NULL
UNION ALL
SELECT 'null_account_id_check', 'contracts', NULL, contract_id, CAST(NULL AS DATE) FROM contracts WHERE account_id IS NULL
UNION ALL
SELECT 'null_account_id_check', 'health_snapshots', NULL, NULL, date FROM health_snapshots WHERE account_id IS NULL
"""

DQ_QUARANTINE_SQL = f"""
SELECT test_name AS dq_test, CAST(NULL AS VARCHAR) AS source_table, log_id, account_id, date, compute_credits_consumed,
       CAST(NULL AS VARCHAR) AS contract_id, CAST(NULL AS DATE) AS start_date, CAST(NULL AS DATE) AS end_date,
       CAST(NULL AS DECIMAL(18,2)) AS annual_commit_dollars, CAST(NULL AS BIGINT) AS included_monthly_compute_credits
FROM ({DQ_ORPHANED_USAGE_SQL})
UNION ALL
SELECT test_name, NULL, NULL, account_id, NULL, NULL, contract_id, start_date, end_date, annual_commit_dollars,
       included_monthly_compute_credits
FROM ({DQ_EXPANSION_LEGITIMACY_SQL})
UNION ALL
SELECT test_name, NULL, log_id, account_id, date, compute_credits_consumed, NULL, NULL, NULL, NULL, NULL
FROM ({DQ_NEGATIVE_CONSUMPTION_SQL})
UNION ALL
SELECT test_name, NULL, log_id, account_id, date, compute_credits_consumed, NULL, NULL, NULL, NULL, NULL
FROM ({DQ_FUTURE_USAGE_SQL})
UNION ALL
SELECT test_name, NULL, log_id, account_id, date, compute_credits_consumed, NULL, NULL, NULL, NULL, NULL
FROM ({DQ_USAGE_OUTSIDE_CONTRACT_SQL})
UNION ALL
SELECT test_name, source_table, log_id, NULL, date, NULL, contract_id, NULL, NULL, NULL, NULL
FROM ({DQ_NULL_KEYS_SQL})
"""

_DQ_COUNTS = f"""
SELECT
  (SELECT count(*) FROM ({DQ_ORPHANED_USAGE_SQL})) AS orphans,
  (SELECT count_if(NOT tolerated) FROM ({DQ_ORPHANED_USAGE_SQL})) AS unexpected,
  (SELECT count(DISTINCT account_id) FROM ({_ORDERED_CONTRACTS})) AS multi,
  (SELECT count(DISTINCT account_id) FROM ({DQ_EXPANSION_LEGITIMACY_SQL})) AS bad,
  (SELECT count(*) FROM ({DQ_NEGATIVE_CONSUMPTION_SQL})) AS neg,
  (SELECT count(*) FROM ({DQ_FUTURE_USAGE_SQL})) AS future,
  (SELECT count(*) FROM ({DQ_USAGE_OUTSIDE_CONTRACT_SQL})) AS outside,
  (SELECT count(*) FROM ({DQ_NULL_KEYS_SQL})) AS nulls
"""

# Status and count per check; the detail text is free and not part of the comparison.
DQ_REPORT_STATUS_SQL = f"""
WITH c AS ({_DQ_COUNTS})
SELECT 'orphaned_usage_check' AS test,
       CASE WHEN orphans = 0 THEN 'PASS' WHEN unexpected = 0 THEN 'FLAGGED' ELSE 'FAIL' END AS status,
       CAST(CASE WHEN unexpected > 0 THEN unexpected ELSE orphans END AS BIGINT) AS count FROM c
UNION ALL SELECT 'overlapping_contracts_check', CASE WHEN bad = 0 THEN 'PASS' ELSE 'FAIL' END,
       CAST(CASE WHEN bad = 0 THEN multi ELSE bad END AS BIGINT) FROM c
UNION ALL SELECT 'negative_consumption_check', CASE WHEN neg = 0 THEN 'PASS' ELSE 'FAIL' END, CAST(neg AS BIGINT) FROM c
UNION ALL SELECT 'future_usage_check',
       CASE WHEN future = 0 THEN 'PASS' WHEN future <= 200 THEN 'FLAGGED' ELSE 'FAIL' END, CAST(future AS BIGINT) FROM c
UNION ALL SELECT 'contract_date_usage_check', CASE WHEN outside = 0 THEN 'PASS' ELSE 'FLAGGED' END, CAST(outside AS BIGINT) FROM c
UNION ALL SELECT 'null_account_id_check', CASE WHEN nulls = 0 THEN 'PASS' ELSE 'FAIL' END, CAST(nulls AS BIGINT) FROM c
"""

DQ_GATE_SQL = f"""
SELECT CAST(count_if(status = 'PASS') AS BIGINT) AS pass_count,
       CAST(count_if(status = 'FLAGGED') AS BIGINT) AS flagged_count,
       CAST(count_if(status = 'FAIL') AS BIGINT) AS fail_count,
       count_if(status = 'FAIL') = 0 AS safe
FROM ({DQ_REPORT_STATUS_SQL})
"""

# -- reports ----------------------------------------------------------------------
ACCOUNT_DETAIL_SQL = q("SELECT * FROM account_detail")

REP_LEADERBOARD_SQL = q(
    """
SELECT csm_id, csm_name, region, segment, health_score, total_accounts, accounts_at_risk, accounts_churning,
       total_arr, arr_at_risk, upsell_opportunities, anomaly_accounts
FROM rep_health_monthly WHERE month = DATE '2025-12-01'
ORDER BY health_score ASC NULLS FIRST, csm_id
"""
)


def _mean(x: str) -> str:
    return f"(CAST(sum(CAST(round(({x}) * 100) AS BIGINT)) AS DOUBLE) / CAST(count({x}) AS DOUBLE) / 100.0)"


PORTFOLIO_BY_STATUS_SQL = q(
    f"""
SELECT health_status, CAST(count(*) AS BIGINT) AS account_count, {r1(_mean('health_score'))} AS avg_score,
       CAST(count_if(health_score < 50) AS BIGINT) AS accounts_at_risk,
       CAST(count_if(health_status = 'Churning') AS BIGINT) AS churning
FROM account_health_monthly WHERE month = DATE '2025-12-01'
GROUP BY health_status ORDER BY account_count DESC, health_status
"""
)

PORTFOLIO_KPIS_SQL = q(
    f"""
SELECT CAST(count(*) AS BIGINT) AS total_accounts, {r1(_mean('health_score'))} AS portfolio_score,
       CAST(count_if(health_status IN ('At Risk', 'Critical', 'Churning')) AS BIGINT) AS accounts_below_65,
       CAST(count_if(health_status = 'Churning') AS BIGINT) AS churning_accounts
FROM account_health_monthly WHERE month = DATE '2025-12-01'
"""
)

REGIONAL_SUMMARY_SQL = q(
    f"""
SELECT region, {r1(_mean('coalesce(health_score, 0.0)'))} AS avg_score,
       CAST(sum(total_arr) AS DECIMAL(18,0)) AS total_arr, CAST(sum(arr_at_risk) AS DECIMAL(18,0)) AS arr_at_risk,
       CAST(sum(accounts_at_risk) AS BIGINT) AS accounts_at_risk,
       CAST(sum(upsell_opportunities) AS BIGINT) AS upsell_opportunities
FROM rep_health_monthly WHERE month = DATE '2025-12-01'
GROUP BY region ORDER BY avg_score DESC, region
"""
)

ACCOUNT_DRILLDOWN_SQL = q("SELECT * FROM account_detail ORDER BY account_id LIMIT 100")

FILTER_VALUES_SQL = q(
    "SELECT DISTINCT industry AS value FROM account_detail WHERE industry IS NOT NULL AND industry <> '' ORDER BY value"
)

# -- profiling ----------------------------------------------------------------------
STATUS_DISTRIBUTION_SQL = q(
    """
SELECT health_status, CAST(n AS BIGINT) AS account_months,
       CAST(n AS DOUBLE) * 100.0 / CAST(sum(n) OVER () AS DOUBLE) AS pct
FROM (SELECT health_status, count(*) AS n FROM account_health_monthly GROUP BY health_status)
"""
)

SCORE_SUMMARY_SQL = q(
    """
SELECT (SELECT min(health_score) FROM account_health_monthly) AS min_account_score,
       (SELECT max(health_score) FROM account_health_monthly) AS max_account_score,
       (SELECT CAST(count_if(overage_flag) AS BIGINT) FROM account_health_monthly) AS overage_account_months,
       (SELECT CAST(count_if(anomaly_flag) AS BIGINT) FROM account_health_monthly) AS anomaly_account_months,
       (SELECT min(health_score) FROM rep_health_monthly) AS min_rep_score,
       (SELECT max(health_score) FROM rep_health_monthly) AS max_rep_score,
       (SELECT avg(CAST(arr_at_risk AS DOUBLE)) FROM rep_health_monthly) AS avg_arr_at_risk
"""
)

LOW_CONSUMPTION_STATUS_SQL = q(
    """
SELECT health_status, CAST(count(*) AS BIGINT) AS account_months
FROM account_health_monthly WHERE consumption_score < 5 GROUP BY health_status
"""
)

DERIVE_HEALTH_COLOURS_SQL = """
WITH pairs AS (SELECT DISTINCT account_id, date FROM health_snapshots WHERE account_id IS NOT NULL),
day AS (SELECT account_id, date, sum(compute_credits_consumed) AS credits FROM usage_logs
        WHERE account_id IS NOT NULL GROUP BY account_id, date),
cm AS (SELECT account_id, max(included_monthly_compute_credits) AS mx FROM contracts
       WHERE account_id IS NOT NULL GROUP BY account_id)
SELECT p.account_id, p.date, CAST(coalesce(d.credits, 0) AS DECIMAL(18,2)) AS compute_credits_consumed,
       CASE WHEN coalesce(cm.mx, 0) <= 0 THEN 'Red'
            WHEN coalesce(d.credits, 0) * 30 >= cm.mx * 0.80 THEN 'Green'
            WHEN coalesce(d.credits, 0) * 30 >= cm.mx * 0.50 THEN 'Yellow'
            ELSE 'Red' END AS health_color
FROM pairs p LEFT JOIN day d ON p.account_id = d.account_id AND p.date = d.date
LEFT JOIN cm ON p.account_id = cm.account_id
"""

_SHELF_CTE = """
shelf AS (
  SELECT a.account_id, CAST(coalesce(t.total, 0) AS DECIMAL(18,2)) AS total_credits,
         (t.n IS NULL OR coalesce(t.total, 0) = 0) AS is_shelfware,
         CAST(coalesce(l.arr, 0) AS DECIMAL(18,2)) AS arr
  FROM accounts a
  LEFT JOIN (SELECT account_id, sum(compute_credits_consumed) AS total, count(*) AS n
             FROM clean_usage GROUP BY account_id) t ON a.account_id = t.account_id
  LEFT JOIN live_arr l ON a.account_id = l.account_id),
shelf_flags AS (
  SELECT *, arr > (SELECT quantile_cont(arr, 0.5) FROM shelf) AS high_value FROM shelf)
"""

DETECT_SHELFWARE_SQL = q("SELECT account_id, total_credits, is_shelfware, arr, high_value FROM shelf_flags", _SHELF_CTE)

DETECT_USAGE_COLLAPSE_SQL = """
SELECT account_id,
       CAST(sum(CASE WHEN date_trunc('month', date) = DATE '2025-01-01' THEN compute_credits_consumed ELSE 0 END) AS DECIMAL(18,2)) AS month1_credits,
       CAST(sum(CASE WHEN date_trunc('month', date) = DATE '2025-02-01' THEN compute_credits_consumed ELSE 0 END) AS DECIMAL(18,2)) AS month2_credits,
       sum(CASE WHEN date_trunc('month', date) = DATE '2025-01-01' THEN compute_credits_consumed ELSE 0 END)
         > 50 * sum(CASE WHEN date_trunc('month', date) = DATE '2025-02-01' THEN compute_credits_consumed ELSE 0 END) AS collapsed
FROM usage_logs
WHERE account_id IS NOT NULL AND date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
GROUP BY account_id
"""

DETECT_SUSTAINED_OVERAGE_SQL = """
SELECT u.account_id, CAST(u.total AS DOUBLE) / 12.0 AS avg_monthly_credits, CAST(c.mx AS BIGINT) AS max_monthly_commit
FROM (SELECT account_id, sum(compute_credits_consumed) AS total FROM usage_logs
      WHERE account_id IS NOT NULL AND date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' GROUP BY account_id) u
JOIN (SELECT account_id, max(included_monthly_compute_credits) AS mx FROM contracts
      WHERE account_id IS NOT NULL GROUP BY account_id) c ON u.account_id = c.account_id
WHERE u.total > c.mx * 12 * 1.2
"""

DETECT_MULTI_CONTRACT_SQL = """
SELECT account_id, CAST(count(*) AS BIGINT) AS contract_rows
FROM contracts WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(*) > 1
"""

EXCLUDED_USAGE_COUNTS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count_if(k.account_id IS NULL) AS BIGINT) AS unknown_account_rows,
       CAST(count_if(u.date > DATE '2025-12-31') AS BIGINT) AS future_rows,
       CAST(count_if(k.account_id IS NULL OR u.date NOT BETWEEN DATE '2025-01-01' AND DATE '2025-12-31') AS BIGINT) AS dropped_rows
FROM usage_logs u
LEFT JOIN (SELECT DISTINCT account_id FROM accounts WHERE account_id IS NOT NULL) k ON u.account_id = k.account_id
"""

ACCOUNT_PATTERNS_SQL = q(
    f"""
SELECT a.account_id, s.is_shelfware, s.high_value,
       coalesce(c.collapsed, false) AS usage_collapse,
       a.account_id IN (SELECT account_id FROM ({DETECT_SUSTAINED_OVERAGE_SQL})) AS sustained_overage,
       a.account_id IN (SELECT account_id FROM ({DETECT_MULTI_CONTRACT_SQL})) AS multi_contract
FROM accounts a
JOIN shelf_flags s ON a.account_id = s.account_id
LEFT JOIN ({DETECT_USAGE_COLLAPSE_SQL}) c ON a.account_id = c.account_id
""",
    _SHELF_CTE,
)

# -- extensions -----------------------------------------------------------------------
PRODUCT_DEPLOYMENT_SQL = f"""
SELECT e.account_id, CAST(count(*) AS BIGINT) AS products_purchased, CAST(count(u.product_id) AS BIGINT) AS products_used,
       {r2('CAST(count(u.product_id) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE)')} AS product_deployment_score
FROM (SELECT DISTINCT account_id, product_id FROM entitlements) e
LEFT JOIN (SELECT DISTINCT account_id, product_id FROM product_usage
           WHERE date BETWEEN DATE '2025-12-02' AND DATE '2025-12-31') u
  ON e.account_id = u.account_id AND e.product_id = u.product_id
GROUP BY e.account_id
"""

TICKET_STABILITY_SQL = f"""
SELECT account_id, p1_open, p2_open, p3_open, weighted_tickets,
       {r2('greatest(0.0, 100.0 - CAST(weighted_tickets AS DOUBLE) * 100.0 / 10.0)')} AS stability_score
FROM (SELECT account_id, p1_open, p2_open, p3_open, CAST(p1_open * 3 + p2_open * 2 + p3_open AS BIGINT) AS weighted_tickets
      FROM (SELECT account_id,
                   CAST(count_if(coalesce(is_open AND priority = 1, false)) AS BIGINT) AS p1_open,
                   CAST(count_if(coalesce(is_open AND priority = 2, false)) AS BIGINT) AS p2_open,
                   CAST(count_if(coalesce(is_open AND priority = 3, false)) AS BIGINT) AS p3_open
            FROM tickets WHERE account_id IS NOT NULL GROUP BY account_id))
"""

REGIONAL_WEIGHTED_SCORE_SQL = q(
    f"""
SELECT region, month,
       {r2("CASE WHEN CAST(sum(CASE WHEN health_score IS NOT NULL THEN total_arr END) AS DOUBLE) <> 0 THEN CAST(sum(CASE WHEN health_score IS NOT NULL THEN CAST(health_score AS DECIMAL(18,2)) * total_arr END) AS DOUBLE) / CAST(sum(CASE WHEN health_score IS NOT NULL THEN total_arr END) AS DOUBLE) END")} AS health_score,
       CAST(sum(total_arr) AS DECIMAL(18,0)) AS total_arr
FROM rep_health_monthly GROUP BY region, month
"""
)

PAYOUT_TIER_SQL = q(
    """
SELECT csm_id, month, health_score, payout_pct, payout_pct = 50 AS improvement_plan
FROM (SELECT csm_id, month, health_score,
             CAST(CASE WHEN health_score >= 80 THEN 100 WHEN health_score >= 65 THEN 85
                       WHEN health_score >= 50 THEN 70 WHEN health_score IS NOT NULL THEN 50 END AS INTEGER) AS payout_pct
      FROM rep_health_monthly)
"""
)

INHERITED_BOOK_DELTA_SQL = q(
    f"""
SELECT csm_id, handover_date, first_month, last_month, first_score, last_score,
       {r2('last_score - first_score')} AS score_delta
FROM (SELECT h.csm_id, h.handover_date, min(r.month) AS first_month, max(r.month) AS last_month,
             arg_min(r.health_score, r.month) AS first_score, arg_max(r.health_score, r.month) AS last_score
      FROM handovers h JOIN rep_health_monthly r ON h.csm_id = r.csm_id
      WHERE r.health_score IS NOT NULL
        AND r.month >= CAST(date_trunc('month', h.handover_date) AS DATE)
        AND r.month <= h.handover_date + 180
      GROUP BY h.csm_id, h.handover_date)
"""
)

RECONCILE_USAGE_SQL = """
WITH snaps AS (SELECT * FROM health_snapshots
               WHERE account_id IS NOT NULL AND date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'),
s AS (SELECT account_id, CAST(date_trunc('month', date) AS DATE) AS month_start,
             CAST(sum(compute_credits_consumed) AS DECIMAL(18,2)) AS snapshot_credits
      FROM snaps GROUP BY 1, 2),
l AS (SELECT d.account_id, CAST(date_trunc('month', d.date) AS DATE) AS month_start,
             CAST(coalesce(sum(u.credits), 0) AS DECIMAL(18,2)) AS logged_credits
      FROM (SELECT DISTINCT account_id, date FROM snaps) d
      LEFT JOIN (SELECT account_id, date, sum(compute_credits_consumed) AS credits FROM usage_logs
                 WHERE account_id IS NOT NULL GROUP BY account_id, date) u
        ON d.account_id = u.account_id AND d.date = u.date
      GROUP BY 1, 2)
SELECT s.account_id, s.month_start, s.snapshot_credits, l.logged_credits,
       CASE WHEN CAST(l.logged_credits AS DOUBLE) <> 0
            THEN CAST(abs(s.snapshot_credits - l.logged_credits) AS DOUBLE) / CAST(l.logged_credits AS DOUBLE) END AS diff_ratio,
       coalesce(CASE WHEN CAST(l.logged_credits AS DOUBLE) <> 0
            THEN CAST(abs(s.snapshot_credits - l.logged_credits) AS DOUBLE) / CAST(l.logged_credits AS DOUBLE) END < 0.02, false)
         OR (s.snapshot_credits = 0 AND l.logged_credits = 0) AS passed
FROM s JOIN l ON s.account_id = l.account_id AND s.month_start = l.month_start
"""

ACTION_QUEUE_SQL = q(
    """
SELECT account_id, health_score, health_status,
       CASE health_status WHEN 'Healthy' THEN 'Low' WHEN 'Monitor' THEN 'Moderate' WHEN 'At Risk' THEN 'High'
            WHEN 'Critical' THEN 'Very High' WHEN 'Churning' THEN 'Imminent' END AS renewal_risk,
       CASE health_status
            WHEN 'Healthy' THEN 'Maintain cadence. Identify expansion signals.'
            WHEN 'Monitor' THEN 'Diagnose lagging dimension. 30-day check-in.'
            WHEN 'At Risk' THEN 'Escalate to CSM manager. 60-day recovery plan.'
            WHEN 'Critical' THEN 'Executive sponsor engagement. 2-week intervention.'
            WHEN 'Churning' THEN 'Immediate escalation to VP CS. Contract review.' END AS action,
       CASE least(consumption_score, deployment_score, stability_score, expansion_score, trend_score)
            WHEN consumption_score THEN 'consumption' WHEN deployment_score THEN 'deployment'
            WHEN stability_score THEN 'stability' WHEN expansion_score THEN 'expansion' ELSE 'trend' END AS weakest_dimension
FROM account_health_monthly
WHERE month = DATE '2025-12-01' AND health_status <> 'Healthy'
ORDER BY health_score, account_id
"""
)

ACCOUNT_SCORE_DRIVERS_SQL = q(
    """
SELECT account_id, month, health_score, health_status,
       CAST(row_number() OVER (PARTITION BY account_id, month ORDER BY e4 DESC, o) AS INTEGER) AS rank,
       dimension, score, weight_pct, floor((e4 + 50) / 100.0) / 100.0 AS points_short
FROM dims
""",
    """
dims AS (
  SELECT *, CAST(weight_pct AS BIGINT) * (10000 - CAST(round(score * 100) AS BIGINT)) AS e4
  FROM (
  SELECT account_id, month, health_score, health_status, 'consumption' AS dimension, 0 AS o, consumption_score AS score, 25 AS weight_pct FROM account_health_monthly
  UNION ALL SELECT account_id, month, health_score, health_status, 'deployment' AS dimension, 1 AS o, deployment_score AS score, 25 AS weight_pct FROM account_health_monthly
  UNION ALL SELECT account_id, month, health_score, health_status, 'stability' AS dimension, 2 AS o, stability_score AS score, 20 AS weight_pct FROM account_health_monthly
  UNION ALL SELECT account_id, month, health_score, health_status, 'expansion' AS dimension, 3 AS o, expansion_score AS score, 15 AS weight_pct FROM account_health_monthly
  UNION ALL SELECT account_id, month, health_score, health_status, 'trend' AS dimension, 4 AS o, trend_score AS score, 15 AS weight_pct FROM account_health_monthly
  ) d
  WHERE health_status <> 'Healthy'
)
""",
)

STATUS_TRANSITIONS_SQL = q(
    f"""
SELECT a.account_id, a.month, b.health_status AS from_status, a.health_status AS to_status,
       {r2('a.health_score - b.health_score')} AS score_change
FROM account_health_monthly a
JOIN account_health_monthly b ON a.account_id = b.account_id AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
WHERE a.health_status <> b.health_status
"""
)

RENEWAL_PRECISION_SQL = q(
    """
SELECT CAST(count(*) AS BIGINT) AS healthy_renewals, CAST(count_if(r.renewed) AS BIGINT) AS renewed_count,
       CASE WHEN count(*) <> 0 THEN CAST(count_if(r.renewed) AS DOUBLE) / CAST(count(*) AS DOUBLE) END AS renewal_precision,
       CASE WHEN count(*) <> 0 THEN CAST(count_if(r.renewed) AS DOUBLE) / CAST(count(*) AS DOUBLE) >= 0.70 END AS target_met
FROM renewals r
JOIN account_health_monthly h
  ON r.account_id = h.account_id AND h.month = CAST(date_trunc('month', r.renewal_date - 90) AS DATE)
WHERE r.renewed IS NOT NULL AND h.health_score >= 80
"""
)

LOAD_SOURCES_SQL = """
SELECT 'csm_reps' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM csm_reps
UNION ALL SELECT 'accounts', count(*) FROM accounts
UNION ALL SELECT 'contracts', count(*) FROM contracts
UNION ALL SELECT 'usage_logs', count(*) FROM usage_logs
UNION ALL SELECT 'health_snapshots', count(*) FROM health_snapshots
UNION ALL SELECT 'entitlements', count(*) FROM entitlements
UNION ALL SELECT 'product_usage', count(*) FROM product_usage
UNION ALL SELECT 'tickets', count(*) FROM tickets
UNION ALL SELECT 'handovers', count(*) FROM handovers
UNION ALL SELECT 'renewals', count(*) FROM renewals
"""

USAGE_LOG_UPSERT_SQL = """
SELECT log_id, r.account_id, r.date, r.compute_credits_consumed, r.ingested_at
FROM (SELECT log_id,
             arg_max({'account_id': account_id, 'date': date,
                      'compute_credits_consumed': compute_credits_consumed, 'ingested_at': ingested_at},
                     ingested_at) AS r
      FROM usage_logs GROUP BY log_id)
"""

STREAMING_MONTHLY_CONSUMPTION_SQL = MONTHLY_CONSUMPTION_SQL
HEALTH_SCORING_RUN_SQL = ACCOUNT_HEALTH_MONTHLY_SQL


# -- score variants -------------------------------------------------------------------
def _variant(trend_cte: str, join: str) -> str:
    """The shared CTEs with the trend dimension taken from ``trend_cte``."""
    chain = CHAIN.replace("dimension_scores AS (", trend_cte.strip() + ",\ndimension_scores AS (", 1)
    return chain.replace("LEFT JOIN engagement_trend e ON b.account_id = e.account_id", join, 1)


_DAILY_TREND_DIM = f"""
daily_trend_dim AS (
  SELECT t.account_id,
         CASE WHEN s.anomaly_flag THEN {r2('t.raw * 0.5')} ELSE t.raw END AS trend_score,
         coalesce(s.anomaly_flag, false) AS anomaly_flag
  FROM (SELECT account_id,
               CASE WHEN avg_per_row = 0 THEN 50.0 ELSE {band('slope_per_day / avg_per_row')} END AS raw
        FROM (SELECT account_id,
                     CASE WHEN n < 7 THEN 0.0 ELSE coalesce({slope('n', 'sx', 'sy', 'sxy', 'sxx')}, 0.0) END AS slope_per_day,
                     CAST(sy AS DOUBLE) / CAST(n AS DOUBLE) AS avg_per_row
              FROM (SELECT account_id, count(*) AS n, sum(x) AS sx, sum(x * x) AS sxx,
                           CAST(sum(y) AS DECIMAL(30,2)) AS sy, CAST(sum(y * x) AS DECIMAL(30,2)) AS sxy
                    FROM (SELECT account_id, CAST(date_diff('day', {P0}, date) AS BIGINT) AS x,
                                 CAST(compute_credits_consumed AS DECIMAL(30,2)) AS y FROM clean_usage)
                    GROUP BY account_id))) t
  LEFT JOIN spike_drop_flag s ON t.account_id = s.account_id
)
"""

_TRAILING_TREND_DIM = f"""
trailing_points AS (
  SELECT account_id, date, CAST(sum(compute_credits_consumed) AS DECIMAL(30,2)) AS y,
         CAST(date_diff('day', {P0}, date) AS BIGINT) AS x
  FROM clean_usage GROUP BY account_id, date
),
trailing_band AS (
  SELECT account_id, month_start,
         {band("CASE WHEN slope_per_day IS NOT NULL AND avg_daily <> 0 THEN (slope_per_day * 30.0) / avg_daily END")} AS raw
  FROM (SELECT account_id, month_start, {slope('n', 'sx', 'sy', 'sxy', 'sxx')} AS slope_per_day,
               CAST(sy AS DOUBLE) / CAST(n AS DOUBLE) AS avg_daily
        FROM (SELECT p.account_id, m.month_start, count(*) AS n, sum(p.x) AS sx, sum(p.x * p.x) AS sxx,
                     CAST(sum(p.y) AS DECIMAL(30,2)) AS sy, CAST(sum(p.y * p.x) AS DECIMAL(30,2)) AS sxy
              FROM trailing_points p
              JOIN months m ON p.date BETWEEN last_day(m.month_start) - 119 AND last_day(m.month_start)
              GROUP BY p.account_id, m.month_start))
),
trailing_dim AS (
  SELECT a.account_id, a.month_start,
         CASE WHEN coalesce(s.anomaly_flag, false) THEN {r2('coalesce(t.raw, 50.0) * 0.5')} ELSE coalesce(t.raw, 50.0) END AS trend_score,
         coalesce(s.anomaly_flag, false) AS anomaly_flag
  FROM active_contracts a
  LEFT JOIN trailing_band t ON a.account_id = t.account_id AND a.month_start = t.month_start
  LEFT JOIN spike_drop_flag s ON a.account_id = s.account_id
)
"""

ACCOUNT_HEALTH_DAILY_TREND_SQL = (
    "WITH "
    + _variant(_DAILY_TREND_DIM, "LEFT JOIN daily_trend_dim e ON b.account_id = e.account_id").strip()
    + "\nSELECT * FROM account_health_monthly\n"
)

ACCOUNT_HEALTH_POINT_IN_TIME_SQL = (
    "WITH "
    + _variant(
        _TRAILING_TREND_DIM,
        "LEFT JOIN trailing_dim e ON b.account_id = e.account_id AND b.month_start = e.month_start",
    ).strip()
    + "\nSELECT * FROM account_health_monthly\n"
)


MONTH_CLOSE_RESTATEMENT_SQL = q(
    f"""
SELECT account_id, month, closed_credits, current_credits, closed_days, current_days,
       closed_score, current_score, {r2('closed_days / last_day * 100.0')}, {r2('current_days / last_day * 100.0')}
FROM (SELECT *, CASE WHEN committed_monthly_credits = 0 THEN 0.0 WHEN closed_credits / committed_monthly_credits > 1.2
                     THEN {r2('85.0')} ELSE {r2('least(closed_credits::DOUBLE / committed_monthly_credits, 1.1) / 1.1 * 100.0')} END AS closed_score,
             CASE WHEN committed_monthly_credits = 0 THEN 0.0 WHEN current_credits / committed_monthly_credits > 1.2
                     THEN {r2('85.0')} ELSE {r2('least(current_credits::DOUBLE / committed_monthly_credits, 1.1) / 1.1 * 100.0')} END AS current_score
      FROM restated)
WHERE closed_credits <> current_credits OR closed_days <> current_days
""",
    f"""
restated_views AS (
  SELECT m.month_start AS month, v.view, u.account_id, u.date, u.compute_credits_consumed AS credits
  FROM (SELECT DISTINCT month_start FROM active_contracts) m
  CROSS JOIN (VALUES ('closed'), ('current')) v(view)
  JOIN usage_logs u ON v.view = 'current' OR u.ingested_at < CAST(m.month_start + INTERVAL 1 MONTH + INTERVAL 2 DAY AS TIMESTAMP)
  QUALIFY row_number() OVER (PARTITION BY m.month_start, v.view, u.log_id ORDER BY u.ingested_at DESC) = 1
),
restated AS (
  SELECT a.account_id, a.month_start AS month, a.committed_monthly_credits, day(last_day(a.month_start))::DOUBLE AS last_day,
         coalesce(sum(credits) FILTER (view = 'closed'), 0)::DECIMAL(18,2) AS closed_credits,
         coalesce(sum(credits) FILTER (view = 'current'), 0)::DECIMAL(18,2) AS current_credits,
         count(DISTINCT date) FILTER (view = 'closed') AS closed_days,
         count(DISTINCT date) FILTER (view = 'current') AS current_days
  FROM active_contracts a JOIN (SELECT DISTINCT account_id FROM accounts) USING (account_id)
  JOIN restated_views r ON r.account_id = a.account_id AND r.month = a.month_start
       AND r.date BETWEEN a.month_start AND last_day(a.month_start)
  GROUP BY ALL
)
""",
)

REP_BOOK_HISTORY_SQL = q(
    f"""
SELECT csm_id, month, n, n_new, n_lost, score, {r2('score - score_before')}, {r2('kept - kept_before')},
       {r2(f"{r2('score - score_before')} - {r2('kept - kept_before')}")}
FROM (SELECT *, {r2('p1 / nullif(a1, 0)')} AS score, {r2('p0 / nullif(a0, 0)')} AS score_before,
             {r2('k1 / nullif(b1, 0)')} AS kept, {r2('k0 / nullif(b0, 0)')} AS kept_before
      FROM (SELECT csm_id, month, count(*) FILTER (has_now) AS n, count(*) FILTER (has_now AND NOT had) AS n_new,
                   count(*) FILTER (had AND NOT has_now) AS n_lost,
                   sum(s1 * r1) FILTER (has_now)::DOUBLE AS p1, sum(r1) FILTER (has_now)::DOUBLE AS a1,
                   sum(s0 * r0) FILTER (had)::DOUBLE AS p0, sum(r0) FILTER (had)::DOUBLE AS a0,
                   sum(s1 * r1) FILTER (both_scored)::DOUBLE AS k1, sum(r1) FILTER (both_scored)::DOUBLE AS b1,
                   sum(s0 * r0) FILTER (both_scored)::DOUBLE AS k0, sum(r0) FILTER (both_scored)::DOUBLE AS b0
            FROM book_pairs GROUP BY csm_id, month))
""",
    f"""
month_ends AS (
  SELECT CAST(unnest(generate_series(DATE '2024-12-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS month
),
month_end_owners AS (
  SELECT month, account_id, arg_max(coalesce(rep_id, ''), assigned_on) AS rep_id
  FROM month_ends JOIN account_assignments ON assigned_on <= last_day(month) GROUP BY ALL
),
scored_arr AS (
  SELECT h.account_id, h.month, CAST(health_score AS DECIMAL(18,2)) AS s, current_arr AS r
  FROM account_health_monthly h JOIN active_contracts a ON a.account_id = h.account_id AND a.month_start = h.month
),
book_sides AS (
  SELECT rep_id AS csm_id, account_id, month, TRUE AS has_now, FALSE AS had FROM month_end_owners WHERE rep_id <> ''
  UNION ALL
  SELECT rep_id, account_id, CAST(month + INTERVAL 1 MONTH AS DATE), FALSE, TRUE FROM month_end_owners WHERE rep_id <> ''
),
book_pairs AS (
  SELECT b.*, n.s AS s1, n.r AS r1, o.s AS s0, o.r AS r0, has_now AND had AND n.r IS NOT NULL AND o.r IS NOT NULL AS both_scored
  FROM (SELECT csm_id, account_id, month, bool_or(has_now) AS has_now, bool_or(had) AS had FROM book_sides
        WHERE month BETWEEN {P0} AND {P1} GROUP BY ALL) b
  LEFT JOIN scored_arr n ON n.account_id = b.account_id AND n.month = b.month
  LEFT JOIN scored_arr o ON o.account_id = b.account_id AND o.month = b.month - INTERVAL 1 MONTH
)
""",
)

TICKET_BACKLOG_SQL = f"""
WITH t AS (
  SELECT account_id, priority, opened_on, closed_on FROM tickets JOIN ticket_dates USING (ticket_id)
  WHERE account_id IS NOT NULL AND opened_on IS NOT NULL AND (closed_on IS NULL OR closed_on >= opened_on)
),
m AS (SELECT CAST(unnest(generate_series({P0}, {P1}, INTERVAL 1 MONTH)) AS DATE) AS month),
open_at_end AS (
  SELECT account_id, month, count(*) AS n, min(opened_on) AS oldest,
         sum(CASE priority WHEN 1 THEN 3 WHEN 2 THEN 2 WHEN 3 THEN 1 ELSE 0 END) AS weighted
  FROM t JOIN m ON opened_on <= last_day(month) AND (closed_on IS NULL OR closed_on > last_day(month)) GROUP BY ALL
)
SELECT a.account_id, m.month, coalesce(n, 0),
       (SELECT count(*) FROM t WHERE t.account_id = a.account_id AND date_trunc('month', opened_on) = m.month),
       (SELECT count(*) FROM t WHERE t.account_id = a.account_id AND date_trunc('month', closed_on) = m.month),
       CAST(coalesce(weighted, 0) AS BIGINT), {r2('greatest(0.0, 100.0 - coalesce(weighted, 0) * 10.0)')},
       date_diff('day', oldest, last_day(m.month))
FROM (SELECT DISTINCT account_id FROM t) a CROSS JOIN m LEFT JOIN open_at_end o ON o.account_id = a.account_id AND o.month = m.month
"""

PRODUCT_CONSUMPTION_SQL = f"""
WITH e AS (
  SELECT account_id, CAST(date_trunc('month', date) AS DATE) AS month, product_id, count(*) AS n, sum(credits) AS credits
  FROM (SELECT DISTINCT * FROM product_credits)
  WHERE account_id IS NOT NULL AND date BETWEEN {P0} AND {P1} GROUP BY ALL
),
b AS (
  SELECT * FROM (SELECT DISTINCT account_id, product_id FROM entitlements)
  CROSS JOIN (SELECT CAST(unnest(generate_series({P0}, {P1}, INTERVAL 1 MONTH)) AS DATE) AS month)
),
r AS (
  SELECT coalesce(b.account_id, e.account_id) AS account_id, coalesce(b.month, e.month) AS month,
         coalesce(b.product_id, e.product_id) AS product_id, b.account_id IS NOT NULL AS entitled,
         coalesce(n, 0) AS events, coalesce(credits, 0)::DECIMAL(18,2) AS credits
  FROM b FULL JOIN e ON b.account_id = e.account_id AND b.month = e.month AND b.product_id = e.product_id
)
SELECT *, credits::DOUBLE / nullif((sum(credits) OVER (PARTITION BY account_id, month))::DOUBLE, 0) FROM r
"""

EXECUTIVE_VIEW_SQL = q(
    f"""
SELECT month, region, segment, count(*), {r1('avg(health_score)')}, CAST(sum(current_arr) AS DECIMAL(28,2)),
       CAST(coalesce(sum(current_arr) FILTER (health_score < 50), 0) AS DECIMAL(28,2)),
       count(*) FILTER (health_status = 'Healthy'), count(*) FILTER (health_status = 'Monitor'),
       count(*) FILTER (health_status = 'At Risk'), count(*) FILTER (health_status = 'Critical'),
       count(*) FILTER (health_status = 'Churning')
FROM account_health_monthly h JOIN csm_reps ON csm_id = h.rep_id
JOIN active_contracts a ON a.account_id = h.account_id AND a.month_start = h.month
GROUP BY GROUPING SETS ((month, region, segment), (month, region), (month, segment), (month))
"""
)

WEEKLY_HEALTH_SCORE_SQL = q(
    f"""
SELECT account_id, week_start, floor(weighted / 100.0 + 0.5) / 100.0 AS health_score,
       CASE WHEN weighted >= 800000 THEN 'Healthy' WHEN weighted >= 650000 THEN 'Monitor'
            WHEN weighted >= 500000 THEN 'At Risk' WHEN weighted >= 350000 THEN 'Critical' ELSE 'Churning' END,
       consumption, deployment, stability, expansion, trend, ratio > 1.2, ratio
FROM (SELECT *, 25 * round(consumption * 100)::BIGINT + 25 * round(deployment * 100)::BIGINT + 20 * round(stability * 100)::BIGINT
               + 15 * round(expansion * 100)::BIGINT + 15 * round(trend * 100)::BIGINT AS weighted
      FROM (SELECT *, CASE WHEN ratio IS NULL THEN 0.0
                           WHEN ratio > 1.2 THEN {r2('least(ratio, 1.1) / 1.1 * 100.0 * 0.85')}
                           ELSE {r2('least(ratio, 1.1) / 1.1 * 100.0')} END AS consumption
            FROM week_scores))
""",
    f"""
weeks AS (
  SELECT week_start, greatest(week_start, {P0}) AS d0, least(CAST(week_start + INTERVAL 6 DAY AS DATE), {P1}) AS d1
  FROM (SELECT CAST(unnest(generate_series(DATE '2024-12-30', {P1}, INTERVAL 7 DAY)) AS DATE) AS week_start)
),
week_contracts AS (
  SELECT account_id, week_start, d0, d1, date_diff('day', d0, d1) + 1 AS d, max(included_monthly_compute_credits) AS credits,
         min(annual_commit_dollars)::DOUBLE AS least_arr, sum(annual_commit_dollars)::DOUBLE AS arr
  FROM weeks JOIN contracts ON start_date <= d1 AND end_date >= d0 AND start_date <= end_date
  JOIN (SELECT DISTINCT account_id FROM accounts) USING (account_id) GROUP BY ALL
),
used_days AS (
  SELECT account_id, date, sum(compute_credits_consumed) AS y, date_diff('day', {P0}, date) AS x FROM clean_usage GROUP BY account_id, date
),
week_usage AS (
  SELECT w.account_id, week_start, sum(y) FILTER (date >= d0) AS used, count(*) FILTER (date >= d0) AS active, count(*) AS n,
         sum(x) AS sx, sum(x * x) AS sxx, CAST(sum(y) AS DECIMAL(30,2)) AS sy, CAST(sum(y * x) AS DECIMAL(30,2)) AS sxy
  FROM week_contracts w JOIN used_days u ON u.account_id = w.account_id AND date BETWEEN d1 - 119 AND d1 GROUP BY ALL
),
week_colours AS (
  SELECT w.account_id, week_start, avg(CASE health_color WHEN 'Green' THEN 100 WHEN 'Yellow' THEN 60 ELSE 20 END) AS colour
  FROM week_contracts w JOIN health_snapshots h ON h.account_id = w.account_id AND date BETWEEN d0 AND d1 GROUP BY ALL
),
week_scores AS (
  SELECT w.account_id, w.week_start, coalesce(used, 0)::DOUBLE / nullif(credits * d / 30.0::DOUBLE, 0) AS ratio,
         {r2('coalesce(active, 0)::DOUBLE / d * 100.0')} AS deployment, coalesce({r2('colour')}, 50.0) AS stability,
         CASE WHEN least_arr = 0 THEN 66.67 ELSE {r2('least(arr / least_arr, 1.5) / 1.5 * 100.0')} END AS expansion,
         CASE WHEN n IS NULL THEN 50.0
              ELSE {band(f"({slope('n', 'sx', 'sy', 'sxy', 'sxx')} * 30.0 / nullif(sy::DOUBLE / n, 0))")} END AS trend
  FROM week_contracts w LEFT JOIN week_usage u ON u.account_id = w.account_id AND u.week_start = w.week_start
  LEFT JOIN week_colours c ON c.account_id = w.account_id AND c.week_start = w.week_start
)
""",
)

USAGE_IN_CONTRACT_GAPS_SQL = f"""
WITH valid AS (SELECT account_id, start_date, end_date FROM contracts WHERE start_date <= end_date),
free_days AS (
  SELECT a.account_id, CAST(d.range AS DATE) AS day
  FROM accounts a CROSS JOIN range(TIMESTAMP '2025-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 DAY) d
  WHERE NOT EXISTS (SELECT 1 FROM valid v WHERE v.account_id = a.account_id AND d.range BETWEEN v.start_date AND v.end_date)
),
gaps AS (
  SELECT account_id, min(day) AS gap_start, max(day) AS gap_end
  FROM (SELECT *, day - CAST(row_number() OVER (PARTITION BY account_id ORDER BY day) AS INTEGER) AS island FROM free_days)
  GROUP BY account_id, island
)
SELECT g.account_id, gap_start, gap_end,
       EXISTS (SELECT 1 FROM valid v WHERE v.account_id = g.account_id AND v.start_date < gap_start)
       AND EXISTS (SELECT 1 FROM valid v WHERE v.account_id = g.account_id AND v.end_date > gap_end) AS between_contracts,
       count(log_id) AS usage_rows, CAST(coalesce(sum(compute_credits_consumed), 0) AS DECIMAL(18,2)) AS credits
FROM gaps g LEFT JOIN usage_logs u ON u.account_id = g.account_id AND u.date BETWEEN gap_start AND gap_end
GROUP BY ALL
"""

RENEWAL_PREDICTIVE_POWER_SQL = f"""
WITH scored AS ({ACCOUNT_HEALTH_POINT_IN_TIME_SQL}),
names AS (SELECT unnest(['health', 'consumption', 'deployment', 'stability', 'expansion', 'trend']) AS score),
points AS (
  SELECT n.score, r.renewed, CASE n.score WHEN 'health' THEN health_score WHEN 'consumption' THEN consumption_score
         WHEN 'deployment' THEN deployment_score WHEN 'stability' THEN stability_score
         WHEN 'expansion' THEN expansion_score ELSE trend_score END AS x
  FROM renewals r JOIN scored s ON s.account_id = r.account_id AND s.month = date_trunc('month', r.renewal_date - 90)
  CROSS JOIN names n WHERE r.renewed IS NOT NULL
),
ranking AS (
  SELECT w.score, avg(CASE WHEN w.x > l.x THEN 1.0 WHEN w.x = l.x THEN 0.5 ELSE 0.0 END) AS power
  FROM points w JOIN points l ON l.score = w.score AND w.renewed AND NOT l.renewed GROUP BY w.score
),
totals AS (
  SELECT score, count_if(renewed) AS won, count_if(NOT renewed) AS lost,
         CASE WHEN min(x) < max(x) AND bool_or(renewed) AND NOT bool_and(renewed) THEN corr(x, renewed::INTEGER) END AS correlation
  FROM points GROUP BY score
),
cuts AS (
  SELECT b.score, b.x, count_if(p.renewed) * any_value(lost) - count_if(NOT p.renewed) * any_value(won) AS apart
  FROM (SELECT DISTINCT score, x FROM points) b JOIN points p ON p.score = b.score AND p.x >= b.x
  JOIN totals t ON t.score = b.score WHERE won > 0 AND lost > 0 GROUP BY b.score, b.x
  QUALIFY row_number() OVER (PARTITION BY b.score ORDER BY apart DESC, b.x) = 1
)
SELECT n.score, coalesce(won, 0), coalesce(lost, 0), power, correlation, x, apart / (won * lost)
FROM names n LEFT JOIN totals t ON t.score = n.score LEFT JOIN ranking r ON r.score = n.score LEFT JOIN cuts c ON c.score = n.score
"""

TOKEN_USAGE_PAYOUTS_SQL = q(
    f"""
SELECT csm_id, month, active_days, token_days, health_score, adjusted,
       CASE WHEN health_score >= 80 THEN 100 WHEN health_score >= 65 THEN 85 WHEN health_score >= 50 THEN 70 WHEN health_score IS NOT NULL THEN 50 END,
       CASE WHEN adjusted >= 80 THEN 100 WHEN adjusted >= 65 THEN 85 WHEN adjusted >= 50 THEN 70 WHEN adjusted IS NOT NULL THEN 50 END
FROM (SELECT r.csm_id, month, r.health_score, CAST(sum(d.active) AS BIGINT) AS active_days, CAST(sum(d.token) AS BIGINT) AS token_days,
             {r2("CAST(sum(CAST(d.score AS DECIMAL(18,2)) * d.current_arr) AS DOUBLE) / nullif(CAST(sum(d.current_arr) AS DOUBLE), 0)")} AS adjusted
      FROM rep_health_monthly r JOIN real_scores d USING (csm_id, month) GROUP BY ALL)
""",
    f"""
token_counts AS (
  SELECT b.account_id, b.month_start, b.current_arr, count(d.date) AS active,
         count(*) FILTER (d.credits <= 0 OR d.credits < 0.02 * b.committed_monthly_credits / 30) AS token
  FROM account_month_base b LEFT JOIN daily d ON d.account_id = b.account_id AND date_trunc('month', d.date) = b.month_start
  GROUP BY ALL
),
real_scores AS (
  SELECT h.rep_id AS csm_id, h.month, t.active, t.token, t.current_arr,
         floor((25 * round(h.consumption_score * 100)::BIGINT + 20 * round(h.stability_score * 100)::BIGINT
                + 15 * round(h.expansion_score * 100)::BIGINT + 15 * round(h.trend_score * 100)::BIGINT
                + 25 * round({r2('(t.active - t.token)::DOUBLE / dayofmonth(last_day(h.month)) * 100.0')} * 100)::BIGINT + 50) / 100.0) / 100.0 AS score
  FROM account_health_monthly h JOIN token_counts t ON t.account_id = h.account_id AND t.month_start = h.month
)
""",
)

DQ_SCORE_IMPACT_SQL = f"""
WITH suspects AS MATERIALIZED (SELECT DISTINCT account_id FROM ({DQ_EXPANSION_LEGITIMACY_SQL})),
given AS MATERIALIZED (WITH {CHAIN.strip()} SELECT * FROM account_health_monthly),
judged_usage AS MATERIALIZED (
  SELECT u.*, compute_credits_consumed >= 0 AND coalesce(date BETWEEN earliest_start AND latest_end, false) AS good
  FROM usage_logs u LEFT JOIN ({_BOUNDS}) b ON b.account_id = u.account_id WHERE date BETWEEN {P0} AND {P1}
),
repaired_contracts AS MATERIALIZED (
  SELECT * FROM contracts WHERE account_id IS NULL OR account_id NOT IN (FROM suspects)
  UNION ALL BY NAME
  -- One contract a month, as a contract of that month alone.
  SELECT c.* REPLACE (CAST(m.range AS DATE) AS start_date, last_day(m.range) AS end_date)
  FROM contracts c JOIN suspects USING (account_id)
  JOIN range(TIMESTAMP '2025-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH) m
    ON c.start_date <= last_day(m.range) AND c.end_date >= m.range AND c.start_date <= c.end_date
  QUALIFY row_number() OVER (PARTITION BY c.account_id, m.range ORDER BY c.start_date DESC, c.contract_id DESC) = 1
),
repaired AS MATERIALIZED (
  WITH usage_logs AS (SELECT * FROM judged_usage WHERE good), contracts AS (SELECT * FROM repaired_contracts), {CHAIN.strip()}
  SELECT * FROM account_health_monthly
),
removed AS (SELECT account_id, count_if(NOT good) AS n FROM judged_usage GROUP BY account_id)
SELECT g.account_id, g.month, g.health_score, r.health_score, g.health_status, r.health_status, coalesce(n, 0),
       g.account_id IN (FROM suspects)
FROM given g JOIN repaired r USING (account_id, month) LEFT JOIN removed USING (account_id)
WHERE g.health_score <> r.health_score OR g.health_status <> r.health_status
"""

DASHBOARD_REFRESH_SQL = q(
    """
SELECT view, month_start, count(n), CAST(coalesce(sum(n), 0) AS BIGINT), CAST(coalesce(sum(at_risk), 0) AS BIGINT), CAST(coalesce(sum(churning), 0) AS BIGINT)
FROM months CROSS JOIN (VALUES ('accounts'), ('reps'), ('portfolio')) v(view) LEFT JOIN view_rows r ON r.shown = view AND month = month_start
GROUP BY view, month_start
""",
    """
marked AS (SELECT *, (health_score < 50)::INTEGER AS low, (health_status = 'Churning')::INTEGER AS gone FROM account_health_monthly),
view_rows AS (
  SELECT 'accounts' AS shown, month, 1 AS n, low AS at_risk, gone AS churning FROM marked
  UNION ALL SELECT 'reps', month, count(*), sum(low), sum(gone) FROM marked JOIN csm_reps ON csm_id = rep_id GROUP BY month, csm_id
  UNION ALL SELECT 'portfolio', month, count(*), sum(low), sum(gone) FROM marked GROUP BY month, health_status
)
""",
)
