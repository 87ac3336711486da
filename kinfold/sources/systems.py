"""Source system definitions and their column mappings to the canonical customer schema."""

from collections.abc import Mapping
from dataclasses import dataclass

from kinfold.functions.identifiers import NODE_SEPARATOR
from kinfold.functions.sql import quote_identifier
from kinfold.functions.temporal import ISO_DATE

# Ingestion metadata columns that the loader adds to every raw row.
LOADER_COLUMNS = {
    "file_id": "string",
    "ingestion_ts": "timestamp_ntz",
    "row_hash": "string",
}


@dataclass(frozen=True)
class SourceSystem:
    """An upstream system that provides customer records.

    Attributes:
        name: The ``source_system`` value of its records.
        table: The name of its raw table.
        columns: Mapping of raw string columns to canonical columns, in source file order.
        date_formats: The accepted date of birth formats.
    """

    name: str
    table: str
    columns: Mapping[str, str]
    date_formats: tuple[str, ...] = (ISO_DATE,)

    def __post_init__(self) -> None:
        if not self.name or NODE_SEPARATOR in self.name:
            raise ValueError(f"A source name can't be empty or hold {NODE_SEPARATOR!r}")

    @property
    def delivery_schema(self) -> str:
        """The DDL schema of the source files."""
        return ", ".join(
            f"{quote_identifier(column)} string" for column in self.columns
        )

    @property
    def raw_schema(self) -> str:
        """The DDL schema of the raw table, including ingestion metadata columns."""
        metadata_ddl = ", ".join(
            f"{column} {dtype}" for column, dtype in LOADER_COLUMNS.items()
        )
        return f"{self.delivery_schema}, {metadata_ddl}"

    def raw_text(self, canonical_column: str) -> str:
        """Return a SQL expression for a canonical column's raw value, or NULL if unmapped."""
        for raw_column, mapped_column in self.columns.items():
            if mapped_column == canonical_column:
                return quote_identifier(raw_column)
        if canonical_column == "full_name":
            return f"concat({self.raw_text('first_name')}, ' ', {self.raw_text('last_name')})"
        return "CAST(NULL AS STRING)"


CRM = SourceSystem(
    name="CRM",
    table="crm_customer_raw",
    columns={
        "customer_id": "source_record_id",
        "first_name": "first_name",
        "last_name": "last_name",
        "email": "email",
        "phone": "phone",
        "dob": "date_of_birth",
        "address": "address_line_1",
        "city": "city",
        "state": "state",
        "postal_code": "postal_code",
        "country": "country",
        "status": "customer_status",
        "source_updated_ts": "source_updated_ts",
    },
)

ERP = SourceSystem(
    name="ERP",
    table="erp_customer_raw",
    columns={
        "customer_number": "source_record_id",
        "name_first": "first_name",
        "name_last": "last_name",
        "email_address": "email",
        "telephone": "phone",
        "birth_date": "date_of_birth",
        "billing_address": "address_line_1",
        "city": "city",
        "state": "state",
        "postal_code": "postal_code",
        "country": "country",
        "status": "customer_status",
        "source_updated_ts": "source_updated_ts",
    },
)

STRIPE = SourceSystem(
    name="STRIPE",
    table="stripe_customer_raw",
    columns={
        "customer_id": "source_record_id",
        "name": "full_name",
        "email": "email",
        "phone": "phone",
        "country": "country",
        "status": "customer_status",
        "source_updated_ts": "source_updated_ts",
    },
)

# Support contacts arrive as nested JSON; these are their columns once flattened.
SUPPORT = SourceSystem(
    name="SUPPORT",
    table="support_contact_raw",
    columns={
        "contact_id": "source_record_id",
        "name": "full_name",
        "verified_email": "email",
        "phone": "phone",
        "country": "country",
        "updated_at": "source_updated_ts",
    },
)
