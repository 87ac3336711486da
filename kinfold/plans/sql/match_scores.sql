WITH records AS $normalize_customers
FROM $scored_pairs
