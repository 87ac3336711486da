"""SQL expressions for hashes and deterministic ids."""

from collections.abc import Iterable

# These define the format of persisted hashes and ids. Changing one changes every derived id.
NULL_MARKER = "~NULL~"
PART_SEPARATOR = "|"
NODE_SEPARATOR = ":"
GOLDEN_PREFIX = "G"


def value_hash(value: str) -> str:
    """Compute the MD5 of a value cast to string. All nulls hash to the same value."""
    return f"md5(ifnull(string({value}), '{NULL_MARKER}'))"


def null_safe_hash(parts: Iterable[str]) -> str:
    """Compute the MD5 of multiple values, treating nulls as empty strings."""
    return null_propagating_hash(f"ifnull(string({part}), '')" for part in parts)


def null_propagating_hash(parts: Iterable[str]) -> str:
    """Compute the MD5 of multiple values, or null if any of them is null."""
    concat_args = f", '{PART_SEPARATOR}', ".join(f"string({part})" for part in parts)
    return f"md5(concat({concat_args}))"


def node_id(system: str = "source_system", record_id: str = "source_record_id") -> str:
    """Build the ``system:id`` string that identifies a source key in the match graph."""
    return f"concat({system}, '{NODE_SEPARATOR}', {record_id})"


def node_system(node: str) -> str:
    """Extract the source system from a node id."""
    return f"substring_index({node}, '{NODE_SEPARATOR}', 1)"


def golden_id(entity_key: str, width: int) -> str:
    """Derive an entity's public id from its anchor node."""
    return f"concat('{GOLDEN_PREFIX}', upper(left(md5({entity_key}), {width})))"
