-- The entity of each node.
SELECT DISTINCT node, golden_id, source_system, source_record_id, entity_key FROM $entity_members
