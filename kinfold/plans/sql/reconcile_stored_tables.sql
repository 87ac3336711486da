WITH ids AS (FROM legacy_identity), walk AS (FROM legacy_crosswalk), gold AS (FROM legacy_golden)
FROM $layer_issues
