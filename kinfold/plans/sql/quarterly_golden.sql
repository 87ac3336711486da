-- The golden values of each of the four quarterly runs.
WITH members AS (
    SELECT * REPLACE ({'id': golden_id, 'run_ts': run_ts} AS golden_id) FROM $quarterly_members)
SELECT * REPLACE (g.golden_id.id AS golden_id), g.golden_id.run_ts AS run_ts FROM $golden_values g
