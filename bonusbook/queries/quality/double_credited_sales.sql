-- uses: calendar clean_sales ledger
WITH RECURSIVE usable AS (
    SELECT emp_id, month, month_no, sales FROM clean_sales JOIN calendar USING (month)
    WHERE sales > 0
), runs AS (
    SELECT a.emp_id, a.month_no AS start, a.sales AS first, b.sales AS second, c.sales AS third
    FROM usable AS a
    JOIN usable AS b ON b.emp_id = a.emp_id AND b.month_no = a.month_no + 1
    JOIN usable AS c ON c.emp_id = a.emp_id AND c.month_no = a.month_no + 2
), pairs AS (
    SELECT mine.emp_id, theirs.emp_id AS other, start
    FROM runs AS mine JOIN runs AS theirs USING (start, first, second, third)
    WHERE mine.emp_id <> theirs.emp_id
), reached(emp_id, other) AS (
    SELECT emp_id, other FROM pairs
    UNION
    SELECT reached.emp_id, pairs.other FROM reached JOIN pairs ON pairs.emp_id = reached.other
), teams AS (
    SELECT emp_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY emp_id
), paid AS (
    SELECT emp_id, month, sum(payout) AS payout FROM ledger GROUP BY ALL
)
SELECT emp_id, group_id, group_size, count(*)::INT AS shared_months,
       sum(sales)::DECIMAL(18, 2) AS shared_sales,
       coalesce(sum(payout), 0)::DECIMAL(18, 2) AS shared_payout
FROM usable JOIN teams USING (emp_id) LEFT JOIN paid USING (emp_id, month)
WHERE EXISTS (
    SELECT 1 FROM pairs WHERE pairs.emp_id = usable.emp_id AND month_no BETWEEN start AND start + 2
)
GROUP BY emp_id, group_id, group_size
