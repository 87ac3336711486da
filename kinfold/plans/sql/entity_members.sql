-- Every record that has an id, with its entity.
WITH records AS $keyed_records, links AS $email_links
FROM records JOIN $nearby_entities USING (node)
