-- One cleaned row per raw business row, repeats too.
-- uses: flattened_businesses
SELECT * EXCLUDE (copy_number) FROM flattened_businesses
