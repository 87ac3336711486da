-- The pending files of the three sources whose content hasn't come before.
FROM file_manifest file
ANTI JOIN file_manifest other
  ON other.source_system = file.source_system AND other.checksum = file.checksum
 AND (other.load_status = 'LOADED' OR other.load_status = 'PENDING'
      AND (other.received_ts, other.file_id) < (file.received_ts, file.file_id))
WHERE file.load_status = 'PENDING' AND file.source_system IN ('CRM', 'ERP', 'STRIPE')
