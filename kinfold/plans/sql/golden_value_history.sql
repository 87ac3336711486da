WITH golden_by_run AS $quarterly_golden
FROM $value_versions
