-- The valid month names and their order.
SELECT month, month_no::INT AS month_no
FROM unnest(['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'])
     WITH ORDINALITY AS months(month, month_no)
