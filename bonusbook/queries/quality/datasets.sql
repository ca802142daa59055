-- The names of the three inputs.
SELECT unnest(['employees', 'sales', 'targets']) AS dataset
