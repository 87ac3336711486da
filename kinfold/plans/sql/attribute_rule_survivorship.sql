WITH members AS $entity_members
FROM $ruled_winners
