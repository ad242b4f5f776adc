-- Instalments and payments of each loan paired by their numbers, over the typed tables of the
-- loan book. Nothing here depends on a reporting moment.
--
-- Everything follows from one row per loan and day: rows of a day share their running
-- totals, and rows are paired by their numbers, which are stretches on each day. So no
-- window ever sees more rows of a loan than there are days in its life.
--
-- One row per loan, day and side ('due' or 'paid'): the day's amount, and the stretch of numbers that
-- ends there, with the due day of its instalments, what is at risk after it and its PAR days.
WITH days AS (
    SELECT loan_id, day, sum(due) AS due, sum(amount_due) AS amount_due, sum(paid) AS paid, sum(amount_paid) AS amount_paid
    FROM (
        SELECT loan_id, expected_payment_date AS day, 1 AS due, try_cast(expected_payment_amount AS DECIMAL(18,2)) AS amount_due,
            0 AS paid, CAST(NULL AS DECIMAL(18,2)) AS amount_paid
        FROM {payment_schedules}
        UNION ALL
        SELECT loan_id, date_paid, 0, NULL, 1, try_cast(amount_paid AS DECIMAL(18,2))
        FROM {loan_payments}
    )
    WHERE loan_id IS NOT NULL
    GROUP BY loan_id, day
),
-- Rows without a date come first.
totals AS (
    SELECT *,
        sum(due) OVER so_far AS last_due, sum(amount_due) OVER so_far AS total_due,
        sum(paid) OVER so_far AS last_paid, sum(amount_paid) OVER so_far AS total_paid,
        max(IF(due > 0, day, NULL)) OVER earlier AS due_before,
        max(IF(paid > 0, day, NULL)) OVER earlier AS paid_before
    FROM days
    WINDOW so_far AS (PARTITION BY loan_id ORDER BY day NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
        earlier AS (PARTITION BY loan_id ORDER BY day NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
-- Where the numbers of a day's instalments end, and where those of its payments do.
ends AS (
    SELECT loan_id, IF(side = 'due', last_due, last_paid) AS num, side, day,
        IF(side = 'due', amount_due, amount_paid) AS amount,
        IF(side = 'due', struct(day, total_due AS total, last_due - due AS start, due_before AS before), NULL) AS instalment,
        IF(side = 'paid', struct(day, total_paid AS total, last_paid - paid AS start, paid_before AS before), NULL) AS payment
    FROM totals LATERAL VIEW explode(array('due', 'paid')) AS side
    WHERE IF(side = 'due', due, paid) > 0
),
-- Between two ends, all numbers pair the same two days.
stretches AS (
    SELECT loan_id, num, side, day, amount,
        lead(num, 1, 0L) OVER downwards AS start,
        last_value(instalment) IGNORE NULLS OVER downwards AS i,
        last_value(payment) IGNORE NULLS OVER downwards AS p,
        last_value(IF(side = 'due', day, NULL)) IGNORE NULLS OVER above AS next_due_day
    FROM ends
    WINDOW downwards AS (PARTITION BY loan_id ORDER BY num DESC),
        above AS (PARTITION BY loan_id ORDER BY num DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
-- The first pair of a stretch may follow a payment of another day; the rest follow one of the same day.
paired AS (
    SELECT *, coalesce(p.total >= i.total, false) AS covered,
        CASE WHEN start = i.start AND i.before IS NULL THEN NULL WHEN start = p.start THEN p.before ELSE p.day END AS paid_before
    FROM stretches
)
SELECT loan_id, num, side, day, amount, next_due_day, i.day AS due_day, i.total - p.total AS at_risk,
    CASE
        WHEN num = start OR p IS NULL THEN NULL
        WHEN paid_before IS NULL THEN coalesce(datediff(p.day, i.day), IF(num - start > 1 AND covered AND p.day IS NOT NULL, 0, NULL))
        WHEN covered AND (p.day = i.day OR p.day = paid_before) THEN 0
        WHEN covered AND p.day > i.day THEN datediff(p.day, i.day)
        WHEN covered AND num - start > 1 THEN 0
    END AS par_days
FROM paired
