-- One cleaned row per distinct raw business row.
-- uses: flattened_businesses
SELECT * EXCLUDE (copy_number) FROM flattened_businesses WHERE copy_number = 1
