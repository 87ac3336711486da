WITH ids AS $customer_identity, walk AS $customer_crosswalk, gold AS $master_customers
FROM $layer_issues
