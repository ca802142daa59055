-- uses: null_cells
SELECT * FROM null_cells WHERE column_name <> 'sales'
