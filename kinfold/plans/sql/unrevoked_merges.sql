-- The merge requests that no unmerge has revoked in time.
FROM steward_requests made
ANTI JOIN steward_requests undo
  ON undo.request_type = 'UNMERGE' AND undo.revoked_request_id = made.request_id
 AND undo.requested_ts >= made.requested_ts
WHERE made.request_type = 'MERGE'
