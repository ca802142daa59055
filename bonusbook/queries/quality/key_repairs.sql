-- uses: calendar clean_sales first_targets
WITH names AS (
    SELECT month AS meant_month, unnest([
        lower(month), lower(monthname(make_date(2025, month_no, 1))), if(month = 'Sep', 'sept', NULL),
        month_no::VARCHAR, lpad(month_no::VARCHAR, 2, '0')
    ]) AS name
    FROM calendar
), spellings AS (
    SELECT DISTINCT meant_month, name || dot || year AS spelling
    FROM names, unnest(['', '.']) AS dots(dot),
         unnest(['', '-25', '/25', ' 25', '-2025', '/2025', ' 2025']) AS years(year)
), folded AS (
    SELECT *, [
        translate(lower(trim(text, ' ')), 'àáâäаαçсèéêëеεмμòóôöоοрρùúûüу', 'aaaaaacceeeeeemmooooooppuuuuy')
        FOR text IN [emp_id, month]
    ] AS plain
    FROM clean_sales
), read AS (
    SELECT sale_id, emp_id, month,
           if(regexp_full_match(plain[1], '[0-9]+'), 'E', '') || upper(plain[1]) AS meant_emp_id,
           meant_month, sales
    FROM folded JOIN spellings ON spelling = plain[2]
), unpaid AS (
    SELECT * FROM read
    ANTI JOIN (SELECT * FROM read SEMI JOIN sales_targets USING (emp_id, month))
    USING (meant_emp_id, meant_month)
)
SELECT unpaid.*, target,
       round_even(sales::DECIMAL(30, 2) * if(sales > target, 0.10, 0.05), 2)::DECIMAL(18, 2) AS owed
FROM unpaid
JOIN first_targets AS due ON due.emp_id = meant_emp_id AND due.month = meant_month
ANTI JOIN sales_actuals AS sent ON sent.emp_id = meant_emp_id AND sent.month = meant_month
QUALIFY row_number() OVER (PARTITION BY meant_emp_id, meant_month ORDER BY unpaid.sale_id) = 1
