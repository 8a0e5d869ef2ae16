"""The reports restated as plain SQL for DuckDB, used to cross-check the Spark plans.

Each constant computes one report over views named like the input tables.
``{as_of}`` marks the report clock; ``fill(sql, as_of)`` substitutes a
timestamp literal or, by default, the local time now. Exact rates use
integer arithmetic on hugeints: hundredths are ``(2|n| + |d|) // (2|d|)``
with the sign restored, which rounds half away from zero.
"""

from __future__ import annotations

HORIZON = 28

CANDIDATES_CTE = """
candidates AS (
    SELECT p.submission_id, p.payment_id, p.policy_id, s.participant_id, p.check_date,
           count(*)::BIGINT AS weight
    FROM payment_requests p JOIN submissions s ON s.submission_id = p.submission_id
    WHERE p.check_date IS NOT NULL
    GROUP BY p.submission_id, p.payment_id, p.policy_id, s.participant_id, p.check_date
),
sequenced AS (
    SELECT *, row_number() OVER (
        PARTITION BY submission_id
        ORDER BY check_date, payment_id, policy_id NULLS LAST, participant_id NULLS LAST) AS sequence
    FROM candidates
),
first_payment AS (
    SELECT submission_id, payment_id, policy_id, participant_id, check_date, weight
    FROM sequenced WHERE sequence = 1
)"""

EVENTS_CTE = CANDIDATES_CTE + """,
events AS (
    SELECT f.submission_id, f.policy_id, f.participant_id,
           CAST(date_trunc('month', c.incurred_date) AS DATE) AS cohort_month,
           CAST(date_trunc('month', f.check_date) AS DATE) AS paid_month,
           f.weight, c.incurred_date, f.check_date
    FROM first_payment f JOIN claims c ON c.claim_id = f.submission_id
    WHERE c.incurred_date IS NOT NULL
),
cells AS (
    SELECT cohort_month, paid_month, sum(weight)::BIGINT AS claims FROM events GROUP BY 1, 2
),
cumulated AS (
    SELECT *, (sum(claims) OVER (PARTITION BY cohort_month ORDER BY paid_month
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS cumulative,
           (year(paid_month) * 12 + month(paid_month)) - (year(cohort_month) * 12 + month(cohort_month)) + 1 AS lag
    FROM cells
)"""

EXPOSURE_CTE = """
base AS (
    SELECT r.report_id, r.policy_id,
           CAST(date_trunc('month', p.effective_date) AS DATE) AS start_month,
           make_date(r.report_year, r.report_month, 1) AS report_month,
           (r.tier1::BIGINT + r.tier2 + r.tier3 + r.tier4) AS enrollment,
           p.months_in_contract,
           CAST(p.effective_date + to_months(p.months_in_contract) - INTERVAL 1 DAY AS DATE) AS contract_end
    FROM enrollment_reports r JOIN policies p ON p.policy_id = r.policy_id
    WHERE r.report_year <> 0 AND r.report_month <> 0
),
based AS (
    SELECT *, CAST((year(contract_end) * 12 + month(contract_end)) - (year(report_month) * 12 + month(report_month)) AS INTEGER)
              AS months_remaining
    FROM base
),
projected AS (
    SELECT *, CASE WHEN min_months <= 0 OR min_months <> months_remaining THEN 0
                   WHEN min_months > 0 AND min_months = months_remaining THEN enrollment * min_months
                   ELSE 99 END::BIGINT AS extra
    FROM (SELECT *, min(months_remaining) OVER (PARTITION BY policy_id) AS min_months FROM based)
),
exposure AS (
    SELECT start_month, sum(enrollment + extra)::BIGINT AS lives FROM projected GROUP BY start_month
)"""


def _exact_rate(count: str, base: str, per: int = 1000, cast: str = "DECIMAL(10,2)") -> str:
    n = f"(({count})::HUGEINT * {per * 100})"
    d = f"(({base})::HUGEINT)"
    return (
        f"CASE WHEN {d} = 0 THEN NULL ELSE CAST(CAST(sign({n}) * sign({d}) * "
        f"((2 * abs({n}) + abs({d})) // (2 * abs({d}))) AS DECIMAL(38,0)) / 100 AS {cast}) END"
    )


def long_triangle_sql(per: int = 1000, horizon: int = HORIZON, on_missing: str = "count", cast: str = "DECIMAL(10,2)") -> str:
    missing = "CAST(c.cumulative AS " + cast + ")" if on_missing == "count" else "NULL"
    return f"""
WITH {EVENTS_CTE}, {EXPOSURE_CTE},
rated AS (
    SELECT c.cohort_month, c.paid_month, c.lag, c.cumulative, e.lives,
           CASE WHEN e.start_month IS NOT NULL THEN {_exact_rate('c.cumulative', 'e.lives', per, cast)}
                ELSE {missing} END AS rate
    FROM cumulated c LEFT JOIN exposure e ON e.start_month = c.cohort_month AND e.start_month IS NOT NULL
),
aligned AS (SELECT * FROM rated WHERE lag BETWEEN 1 AND {horizon}),
cohorts AS (SELECT cohort_month, max(lives) AS lives FROM aligned GROUP BY cohort_month),
spine AS (SELECT c.cohort_month, c.lives, k.lag FROM cohorts c CROSS JOIN range(1, {horizon + 1}) k(lag))
SELECT s.cohort_month, CAST(s.lag AS INTEGER) AS lag, s.lives,
       CASE WHEN CAST(s.cohort_month + to_months(CAST(s.lag AS INTEGER)) AS TIMESTAMP) < {{as_of}} THEN
            coalesce((SELECT a.rate FROM aligned a
                      WHERE a.cohort_month = s.cohort_month AND a.lag <= s.lag AND a.rate IS NOT NULL
                      ORDER BY a.lag DESC LIMIT 1), CAST(0 AS {cast}))
       END AS value
FROM spine s
"""


def wide_triangle_sql(on_missing: str = "count") -> str:
    devs = ",\n       ".join(f"max(CASE WHEN lag = {k} THEN value END) AS dev_{k}" for k in range(1, HORIZON + 1))
    return f"""
WITH long AS ({long_triangle_sql(on_missing=on_missing)})
SELECT strftime(cohort_month, '%m/%d/%Y') AS incurred_month, lives,
       {devs}
FROM long GROUP BY cohort_month, lives ORDER BY cohort_month
"""


FIRST_PAYMENT_SQL = f"WITH {CANDIDATES_CTE} SELECT * FROM first_payment"

PAYMENT_SEQUENCE_SQL = f"""WITH {CANDIDATES_CTE}
SELECT submission_id, CAST(sequence AS INTEGER) AS sequence, payment_id, policy_id, check_date, weight FROM sequenced"""

CLAIM_EVENTS_SQL = f"""WITH {EVENTS_CTE}
SELECT submission_id, policy_id, participant_id, cohort_month, paid_month, weight FROM events"""

INCREMENTAL_CELLS_SQL = f"WITH {EVENTS_CTE} SELECT * FROM cells"

CUMULATE_CELLS_SQL = f"WITH {EVENTS_CTE} SELECT cohort_month, paid_month, claims, cumulative FROM cumulated"

CLAIM_COUNT_TRIANGLE_SQL = f"""WITH {EVENTS_CTE}
SELECT cohort_month, CAST(lag AS INTEGER) AS lag, cumulative AS claims FROM cumulated WHERE lag BETWEEN 1 AND 28"""

INCREMENTAL_COUNT_TRIANGLE_SQL = f"""WITH {EVENTS_CTE}
SELECT cohort_month, CAST(lag AS INTEGER) AS lag, claims FROM cumulated WHERE lag BETWEEN 1 AND 28"""

LAG_DISTRIBUTION_SQL = f"""WITH {EVENTS_CTE}
SELECT CAST((year(paid_month) * 12 + month(paid_month)) - (year(cohort_month) * 12 + month(cohort_month)) + 1 AS INTEGER) AS lag,
       sum(weight)::BIGINT AS claims, count(DISTINCT cohort_month)::BIGINT AS cohorts
FROM events GROUP BY 1"""

MONTHS_TO_FIRST_PAYMENT_SQL = f"""WITH {EVENTS_CTE}
SELECT submission_id, incurred_date, check_date,
       CAST((year(check_date) * 12 + month(check_date)) - (year(incurred_date) * 12 + month(incurred_date)) AS INTEGER) AS lag_months,
       CAST(check_date - incurred_date AS INTEGER) AS days
FROM events"""

DISTINCT_PARTICIPANTS_BY_COHORT_SQL = f"""WITH {EVENTS_CTE}
SELECT cohort_month, count(DISTINCT participant_id)::BIGINT AS participants, count(*)::BIGINT AS events
FROM events GROUP BY 1"""

TOP_POLICIES_BY_FIRST_PAYMENTS_SQL = f"""WITH {EVENTS_CTE},
totals AS (SELECT policy_id, sum(weight)::BIGINT AS claims FROM events WHERE policy_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY claims DESC, policy_id) AS INTEGER) AS rank, policy_id, claims
FROM totals QUALIFY rank <= 20"""

UNPAID_CLAIMS_BY_INCURRED_MONTH_SQL = f"""WITH {CANDIDATES_CTE}
SELECT CAST(date_trunc('month', c.incurred_date) AS DATE) AS cohort_month, count(*)::BIGINT AS claims,
       count(*) FILTER (WHERE f.submission_id IS NULL)::BIGINT AS unpaid
FROM claims c LEFT JOIN first_payment f ON f.submission_id = c.claim_id
WHERE c.incurred_date IS NOT NULL GROUP BY 1"""

COHORT_ORDINALS_SQL = f"""WITH {EVENTS_CTE}
SELECT cohort_month, CAST(dense_rank() OVER (ORDER BY cohort_month) AS INTEGER) AS ordinal
FROM (SELECT DISTINCT cohort_month FROM events)"""

PAID_MONTH_ORDINALS_SQL = f"""WITH {EVENTS_CTE}
SELECT paid_month, CAST(dense_rank() OVER (ORDER BY paid_month) AS INTEGER) AS ordinal
FROM (SELECT DISTINCT paid_month FROM events)"""

CELL_ROW_NUMBERS_SQL = f"""WITH {EVENTS_CTE}
SELECT cohort_month, paid_month, row_number() OVER (ORDER BY cohort_month, paid_month)::BIGINT AS row_number FROM cells"""

TRIANGLE_DIMENSIONS_SQL = f"""WITH {EVENTS_CTE}
SELECT count(*)::BIGINT AS cells, count(DISTINCT cohort_month)::BIGINT AS cohorts,
       count(DISTINCT paid_month)::BIGINT AS paid_months FROM cells"""

DUPLICATE_PAYMENT_ROWS_SQL = """
SELECT payment_id, sum(n)::BIGINT AS copies, count(*)::BIGINT AS distinct_rows
FROM (SELECT payment_id, submission_id, policy_id, check_date, amount, status, created_at, count(*) AS n
      FROM payment_requests GROUP BY ALL)
GROUP BY payment_id HAVING sum(n) >= 2"""

ENROLLMENT_BASE_SQL = f"""WITH {EXPOSURE_CTE}
SELECT report_id, policy_id, start_month, report_month, enrollment, months_in_contract, contract_end, months_remaining
FROM based"""

PROJECT_EXPOSURE_SQL = f"""WITH {EXPOSURE_CTE}
SELECT report_id, policy_id, start_month, report_month, enrollment, months_remaining,
       CAST(min_months AS INTEGER) AS min_months, extra, enrollment + extra AS total
FROM projected"""

EXPOSURE_BY_POLICY_SQL = f"""WITH {EXPOSURE_CTE}
SELECT policy_id, any_value(start_month) AS start_month, sum(enrollment + extra)::BIGINT AS member_months
FROM projected GROUP BY policy_id"""

EXPOSURE_BY_COHORT_SQL = f"WITH {EXPOSURE_CTE} SELECT * FROM exposure"

ENROLLMENT_BY_REPORT_MONTH_SQL = f"""WITH {EXPOSURE_CTE}
SELECT report_month, sum(enrollment)::BIGINT AS member_months, count(*)::BIGINT AS filings,
       count(DISTINCT policy_id)::BIGINT AS policies
FROM based GROUP BY report_month"""

REPORTS_PAST_CONTRACT_END_SQL = f"""WITH {EXPOSURE_CTE}
SELECT policy_id, report_month, any_value(contract_end) AS contract_end,
       CAST(-any_value(months_remaining) AS INTEGER) AS months_past, count(*)::BIGINT AS filings
FROM based WHERE months_remaining < 0 GROUP BY policy_id, report_month"""

UNKNOWN_TERM_POLICIES_SQL = f"""WITH {EXPOSURE_CTE}
SELECT p.policy_id,
       CASE WHEN p.effective_date IS NULL AND p.months_in_contract IS NULL THEN 'both'
            WHEN p.effective_date IS NULL THEN 'effective_date' ELSE 'months_in_contract' END AS missing,
       count(*)::BIGINT AS report_rows, (99 * count(*))::BIGINT AS added_member_months
FROM policies p JOIN based b ON b.policy_id = p.policy_id
WHERE p.effective_date IS NULL OR p.months_in_contract IS NULL
GROUP BY p.policy_id, p.effective_date, p.months_in_contract"""

ENROLLMENT_GAPS_SQL = f"""WITH {EXPOSURE_CTE},
filed AS (SELECT DISTINCT policy_id, report_month FROM based),
spans AS (SELECT policy_id, min(report_month) AS lo, max(report_month) AS hi FROM filed GROUP BY 1),
months AS (
    SELECT policy_id, CAST(m AS DATE) AS missing_month
    FROM spans, LATERAL (SELECT unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH)) AS m)
)
SELECT m.policy_id, m.missing_month FROM months m JOIN spans s USING (policy_id)
WHERE m.missing_month > s.lo AND m.missing_month < s.hi
  AND NOT EXISTS (SELECT 1 FROM filed f WHERE f.policy_id = m.policy_id AND f.report_month = m.missing_month)"""

CLAIM_FREQUENCY_TRIANGLE_LONG_SQL = long_triangle_sql()

CLAIM_FREQUENCY_TRIANGLE_SQL = wide_triangle_sql()

CLAIM_FREQUENCY_TRIANGLE_NULL_MISSING_SQL = wide_triangle_sql(on_missing="null")

RATE_PER_EXPOSURE_SQL = f"""WITH {EVENTS_CTE}, {EXPOSURE_CTE}
SELECT c.cohort_month, c.paid_month, c.cumulative, e.start_month IS NOT NULL AS matched, e.lives,
       CASE WHEN e.start_month IS NOT NULL THEN {_exact_rate('c.cumulative', 'e.lives')}
            ELSE CAST(c.cumulative AS DECIMAL(10,2)) END AS rate
FROM cumulated c LEFT JOIN exposure e ON e.start_month = c.cohort_month AND e.start_month IS NOT NULL"""

DEVELOPMENT_SPINE_SQL = f"""WITH {EVENTS_CTE},
cohorts AS (SELECT DISTINCT cohort_month FROM cumulated WHERE lag BETWEEN 1 AND 28)
SELECT c.cohort_month, CAST(k.lag AS INTEGER) AS lag,
       CAST(c.cohort_month + to_months(CAST(k.lag AS INTEGER) - 1) AS DATE) AS calendar_month
FROM cohorts c CROSS JOIN range(1, 29) k(lag)"""

LATEST_DIAGONAL_SQL = f"""WITH long AS ({CLAIM_FREQUENCY_TRIANGLE_LONG_SQL})
SELECT cohort_month, lag, lives, value FROM long WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cohort_month ORDER BY lag DESC) = 1"""


def fill(sql: str, as_of=None) -> str:
    """Substitutes the report clock: a timestamp literal, or local time now."""
    clock = "localtimestamp" if as_of is None else f"TIMESTAMP '{as_of}'"
    return sql.replace("{as_of}", clock)


PAID_AMOUNT_TRIANGLE_SQL = """
WITH paid AS (
    SELECT CAST(date_trunc('month', c.incurred_date) AS DATE) AS cohort_month,
           CAST(date_trunc('month', p.check_date) AS DATE) AS paid_month, sum(p.amount) AS amount
    FROM payment_requests p
    JOIN claims c ON c.claim_id = p.submission_id
    WHERE p.check_date IS NOT NULL AND p.amount IS NOT NULL AND c.incurred_date IS NOT NULL
      AND p.submission_id IN (SELECT submission_id FROM submissions)
    GROUP BY 1, 2
),
cum AS (
    SELECT *, sum(amount) OVER (PARTITION BY cohort_month ORDER BY paid_month) AS cum,
           (year(paid_month) * 12 + month(paid_month)) - (year(cohort_month) * 12 + month(cohort_month)) + 1 AS lag
    FROM paid
),
aligned AS (SELECT * FROM cum WHERE lag BETWEEN 1 AND 28),
spine AS (SELECT c.cohort_month, k.lag FROM (SELECT DISTINCT cohort_month FROM aligned) c CROSS JOIN range(1, 29) k(lag))
SELECT s.cohort_month, CAST(s.lag AS INTEGER) AS lag,
       CASE WHEN CAST(s.cohort_month + to_months(CAST(s.lag AS INTEGER)) AS TIMESTAMP) < {as_of} THEN
            CAST(coalesce((SELECT a.cum FROM aligned a WHERE a.cohort_month = s.cohort_month AND a.lag <= s.lag
                           ORDER BY a.lag DESC LIMIT 1), 0) AS DECIMAL(22,2)) END AS value
FROM spine s
"""

DEVELOPMENT_FACTORS_SQL = f"""
WITH {EVENTS_CTE},
aligned AS (SELECT cohort_month, lag, cumulative FROM cumulated WHERE lag BETWEEN 1 AND 28),
spine AS (SELECT c.cohort_month, k.lag FROM (SELECT DISTINCT cohort_month FROM aligned) c CROSS JOIN range(1, 29) k(lag)),
counts AS (
    SELECT s.cohort_month, s.lag,
           coalesce((SELECT a.cumulative FROM aligned a WHERE a.cohort_month = s.cohort_month AND a.lag <= s.lag
                     ORDER BY a.lag DESC LIMIT 1), 0) AS n,
           CAST(s.cohort_month + to_months(CAST(s.lag AS INTEGER)) AS TIMESTAMP) < {{as_of}} AS visible
    FROM spine s
),
pairs AS (
    SELECT a.lag, a.n, b.n AS next_n, b.visible AS next_visible
    FROM counts a JOIN counts b ON b.cohort_month = a.cohort_month AND b.lag = a.lag + 1
)
SELECT CAST(k.lag AS INTEGER) AS lag,
       count(*) FILTER (WHERE p.next_visible)::BIGINT AS cohorts,
       CASE WHEN sum(p.n) FILTER (WHERE p.next_visible) > 0
            THEN CAST(sum(p.next_n) FILTER (WHERE p.next_visible) AS DOUBLE) / sum(p.n) FILTER (WHERE p.next_visible) END AS factor
FROM range(1, 28) k(lag) LEFT JOIN pairs p ON p.lag = k.lag
GROUP BY k.lag
"""

CURRENT_FILINGS_SQL = """
SELECT policy_id, report_year, report_month, report_id, tier1, tier2, tier3, tier4, received_at
FROM enrollment_reports
WHERE report_year IS NOT NULL AND report_month IS NOT NULL AND report_year <> 0 AND report_month <> 0
QUALIFY row_number() OVER (PARTITION BY policy_id, report_year, report_month
                           ORDER BY received_at DESC, report_id DESC) = 1
"""

VALIDATE_PAYMENT_REQUESTS_SQL = """
SELECT p.payment_id, p.submission_id, p.check_date,
       CASE WHEN p.check_date IS NULL THEN 'undated'
            WHEN s.submission_id IS NULL THEN 'unknown_submission'
            WHEN c.claim_id IS NULL THEN 'no_claim'
            WHEN c.incurred_date IS NULL THEN 'no_incurred_date'
            WHEN row_number() OVER (PARTITION BY p.payment_id, p.submission_id, p.policy_id, p.check_date,
                                    p.amount, p.status, p.created_at) > 1 THEN 'repeated_row'
       END AS reason
FROM payment_requests p
LEFT JOIN submissions s ON s.submission_id = p.submission_id
LEFT JOIN claims c ON c.claim_id = p.submission_id
"""

VALIDATE_ENROLLMENT_REPORTS_SQL = """
SELECT r.report_id, r.policy_id, r.report_year, r.report_month,
       CASE WHEN r.report_year IS NULL OR r.report_month IS NULL OR r.report_year = 0 OR r.report_month = 0
                 THEN 'placeholder_period'
            WHEN r.report_month NOT BETWEEN 1 AND 12 THEN 'bad_month'
            WHEN p.policy_id IS NULL THEN 'unknown_policy'
            WHEN r.tier1 IS NULL OR r.tier2 IS NULL OR r.tier3 IS NULL OR r.tier4 IS NULL THEN 'null_tier'
            WHEN row_number() OVER (PARTITION BY r.report_id, r.policy_id, r.report_year, r.report_month,
                                    r.tier1, r.tier2, r.tier3, r.tier4, r.received_at) > 1 THEN 'repeated_row'
       END AS reason
FROM enrollment_reports r LEFT JOIN policies p ON p.policy_id = r.policy_id
"""

COHORTS_WITHOUT_EXPOSURE_SQL = f"""
WITH {EVENTS_CTE}, {EXPOSURE_CTE},
cohorts AS (SELECT DISTINCT cohort_month FROM cumulated WHERE lag BETWEEN 1 AND 28),
totals AS (SELECT cohort_month, sum(claims)::BIGINT AS claims FROM cells GROUP BY 1)
SELECT c.cohort_month,
       CASE WHEN e.start_month IS NULL THEN 'no_policy_start' WHEN e.lives IS NULL THEN 'null_lives'
            WHEN e.lives = 0 THEN 'zero_lives' END AS reason,
       t.claims
FROM cohorts c JOIN totals t USING (cohort_month)
LEFT JOIN exposure e ON e.start_month = c.cohort_month
WHERE e.start_month IS NULL OR e.lives IS NULL OR e.lives = 0
"""

TRIANGLE_RECONCILIATION_SQL = f"""
WITH {EVENTS_CTE},
rows AS (
    SELECT count(*) AS payment_rows, count(*) FILTER (WHERE p.check_date IS NOT NULL) AS dated_rows,
           count(*) FILTER (WHERE p.check_date IS NOT NULL AND s.submission_id IS NOT NULL) AS matched_rows
    FROM payment_requests p LEFT JOIN submissions s ON s.submission_id = p.submission_id
),
firsts AS (SELECT count(*) AS first_payments, coalesce(sum(weight), 0) AS first_payment_weight FROM first_payment),
evs AS (
    SELECT count(*) AS claim_events, coalesce(sum(weight), 0) AS event_weight,
           coalesce(sum(weight) FILTER (WHERE lag < 1), 0) AS before_1,
           coalesce(sum(weight) FILTER (WHERE lag BETWEEN 1 AND 28), 0) AS inside,
           coalesce(sum(weight) FILTER (WHERE lag > 28), 0) AS after_28
    FROM (SELECT weight, (year(paid_month) * 12 + month(paid_month)) - (year(cohort_month) * 12 + month(cohort_month)) + 1 AS lag
          FROM events)
)
SELECT CAST(ordinal AS INTEGER) AS ordinal, stage, CAST(amount AS BIGINT) AS amount FROM (
    SELECT 1 AS ordinal, 'payment_rows' AS stage, payment_rows AS amount FROM rows UNION ALL
    SELECT 2, 'dated_rows', dated_rows FROM rows UNION ALL
    SELECT 3, 'matched_rows', matched_rows FROM rows UNION ALL
    SELECT 4, 'first_payments', first_payments FROM firsts UNION ALL
    SELECT 5, 'first_payment_weight', first_payment_weight FROM firsts UNION ALL
    SELECT 6, 'claim_events', claim_events FROM evs UNION ALL
    SELECT 7, 'event_weight', event_weight FROM evs UNION ALL
    SELECT 8, 'weight_before_lag_1', before_1 FROM evs UNION ALL
    SELECT 9, 'weight_in_lags_1_28', inside FROM evs UNION ALL
    SELECT 10, 'weight_after_lag_28', after_28 FROM evs
)
"""


FIRST_QUERY = "(SELECT min(query_id) FROM saved_queries)"
SCOPE_POLICIES = f"(SELECT policy_id FROM query_scopes WHERE query_id = {FIRST_QUERY} AND policy_id IS NOT NULL)"
PLAIN_CELLS = "SELECT cohort_month, paid_month, sum(weight)::BIGINT AS claims FROM events GROUP BY 1, 2"


def _with_cells(sql: str, cells: str) -> str:
    assert PLAIN_CELLS in sql
    return sql.replace(PLAIN_CELLS, cells)


SCOPED_CELLS = f"""SELECT cohort_month, paid_month, sum(weight)::BIGINT AS claims FROM events
    WHERE policy_id IN {SCOPE_POLICIES} GROUP BY 1, 2"""

FAN_OUT_CELLS = f"""SELECT e.cohort_month, e.paid_month, sum(e.weight * m.n)::BIGINT AS claims
    FROM events e JOIN (SELECT policy_id, count(*) AS n FROM query_scopes
                        WHERE query_id = {FIRST_QUERY} AND policy_id IS NOT NULL GROUP BY policy_id) m
      ON m.policy_id = e.policy_id
    GROUP BY 1, 2"""

APPLY_SCOPE_SQL = f"""WITH {EVENTS_CTE}
SELECT submission_id, policy_id, participant_id, cohort_month, paid_month, weight FROM events
WHERE policy_id IN {SCOPE_POLICIES}"""

SCOPE_FAN_OUT_SQL = f"""WITH {EVENTS_CTE}
SELECT e.submission_id, e.policy_id, e.participant_id, e.cohort_month, e.paid_month, e.weight,
       q.market_segment, q.region, q.broker
FROM events e JOIN query_scopes q ON q.policy_id = e.policy_id AND q.query_id = {FIRST_QUERY}"""

CLAIM_FREQUENCY_TRIANGLE_SCOPED_SQL = _with_cells(CLAIM_FREQUENCY_TRIANGLE_SQL, SCOPED_CELLS)

CLAIM_FREQUENCY_TRIANGLE_FAN_OUT_SQL = _with_cells(CLAIM_FREQUENCY_TRIANGLE_SQL, FAN_OUT_CELLS)
