-- The loan report as of a moment, over the typed tables of the loan book and the pairs of
-- ``paired_days.sql``. The moment comes as :today, its UTC date, and :days, the days from 1970
-- to it with their fraction.
WITH scored AS (
    SELECT *, day < :today AS past, due_day < :today AS due FROM {paired_days}
),
metrics AS (
    SELECT loan_id,
        max(IF(side = 'due', day, NULL)) AS last_due_date,
        max(IF(side = 'paid', day, NULL)) AS last_repayment_date,
        sum(IF(side = 'due' AND past, amount, NULL)) AS total_amount_expected,
        IF(max(side = 'due' AND past), sum(IF(side = 'paid' AND past, amount, NULL)), NULL) AS total_amount_paid,
        max_by(at_risk, num) FILTER (WHERE due) AS amount_at_risk,
        sum(par_days) FILTER (WHERE due) AS par_days
    FROM scored
    GROUP BY loan_id
    HAVING max(side = 'due')
)
SELECT l.loan_id, l.borrower_id, b.borrower_credit_score, l.date_of_release, l.term, l.loan_amount, l.down_payment,
    b.state, b.city, b.zip_code, round(l.payment_frequency, 2) AS payment_frequency, l.maturity_date,
    m.last_due_date, m.last_repayment_date,
    CASE WHEN m.last_repayment_date < m.last_due_date THEN CAST(:days AS DOUBLE) - unix_date(m.last_due_date)
        WHEN m.loan_id IS NOT NULL THEN 0D END AS current_days_past_due,
    CAST(m.total_amount_expected AS DECIMAL(18,2)) AS total_amount_expected,
    CAST(m.total_amount_paid AS DECIMAL(18,2)) AS total_amount_paid,
    CAST(m.amount_at_risk AS DECIMAL(18,2)) AS amount_at_risk,
    m.par_days
FROM {loans} l
LEFT JOIN metrics m ON m.loan_id = l.loan_id
LEFT JOIN {borrowers} b ON b.borrower_id = l.borrower_id
