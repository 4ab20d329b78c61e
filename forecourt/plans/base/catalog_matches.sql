-- Every line once for each catalogue row of its product. `tire` is null for a row without a category.
SELECT line.*, contains(lower(listing.part_category_2), 'tires') AS tire
FROM ${dated_lines} AS line
JOIN part_catalog AS listing USING (part_number)
