"""Warehouse table names, grouped by layer."""

from kinfold.sources.systems import SourceSystem

MANIFEST = "control.file_manifest"
LOADED_LINES = "control.loaded_lines"
COPIED_LOADS = "control.copied_loads"
HUB_KEYS = "control.hub_keys"
ISSUED_IDS = "control.issued_ids"
MATCH_MODEL = "control.match_model"
MERGE_HISTORY = "control.merge_history"
UNMERGE_HISTORY = "control.unmerge_history"
PROCESSING_AUDIT = "control.processing_audit"

BAD_LINES = "quarantine.bad_lines"
BAD_CONTACTS = "quarantine.bad_contacts"
ROWS_WITHOUT_ID = "quarantine.rows_without_id"
BROKEN_LINKS = "quarantine.broken_links"

RECORDS = "intermediate.records"
RECORD_VERSIONS = "intermediate.record_versions"
CURRENT_RECORDS = "intermediate.current_records"
BLOCK_MEMBERS = "intermediate.block_members"
LINKS_BY_KEY = "intermediate.links_by_key"
LINKS_BY_BLOCK = "intermediate.links_by_block"
ENTITY_KEYS = "intermediate.entity_keys"
CANDIDATES = "intermediate.match_candidates"
BATCH_CANDIDATES = "intermediate.batch_candidates"

IDENTITY = "marts.customer_identity"
CROSSWALK = "marts.customer_crosswalk"
LINEAGE = "marts.attribute_lineage"
GOLDEN = "marts.master_customers"
GOLDEN_CHANGES = "marts.golden_changes"
SUSPECT_QUEUE = "marts.suspect_queue"
REVIEW_QUEUE = "marts.review_queue"
OPEN_SUSPECTS = "marts.open_suspects"
STABLE_IDENTITY = "marts.stable_identity"
ID_REDIRECTS = "marts.id_redirects"
REPAIRED_CROSSWALK = "marts.repaired_crosswalk"

RECONCILIATION = "audit.reconcile_build"
STORED_RECONCILIATION = "audit.reconcile_stored_tables"
RUN_AUDIT = "audit.run_audit"
TEST_REPORT = "audit.data_tests"
TEST_OFFENDERS = "audit.data_test_offenders"
GOLDEN_HISTORY = "audit.golden_history"
GOLDEN_VALUE_HISTORY = "audit.golden_value_history"
HISTORY_CORRECTIONS = "audit.history_corrections"
DECISION_OUTCOMES = "audit.decision_outcomes"
SHARED_IDS = "audit.shared_golden_ids"
IDENTITY_HISTORY = "audit.identity_history"
SKIPPED_BLOCKS = "audit.skipped_blocks"
LOAD_REPORT = "audit.load_report"
FILE_METRICS = "audit.file_metrics"
LOAD_METRICS = "audit.load_metrics"
SILENCES = "audit.silences"


def raw(source: SourceSystem) -> str:
    """Return the table name for a source's ingested raw rows."""
    return f"raw.{source.table}"


def accepted(source: SourceSystem) -> str:
    """Return the table name for a source's raw rows that passed validation for mastering."""
    return f"accepted.{source.table}"


def quarantine_table_name(source: SourceSystem) -> str:
    """Return the table name for a source's raw rows that failed validation."""
    return f"quarantine.{source.table}"
