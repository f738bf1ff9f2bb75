-- Every raw business row, normalised and without its nested fields.
-- uses: normalized_businesses
SELECT * EXCLUDE (attributes, hours, copy_number) FROM normalized_businesses
