-- The ranked values of the standard entities.
WITH members AS $entity_members
FROM $ranked_values
