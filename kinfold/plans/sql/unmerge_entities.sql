WITH merges AS $unrevoked_merges
SELECT source_system, source_record_id, merged.golden_id AS merged_golden_id, remaining.golden_id,
       merged.golden_id <> remaining.golden_id AS is_changed
FROM $merge_entities merged JOIN $merged_keys remaining USING (source_system, source_record_id)
