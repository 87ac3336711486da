"""Column groups and labels shared by all layers."""

# A source record is identified by its source system and its id within that system.
RECORD_KEY = ["source_system", "source_record_id"]

# In a pair of records, the left system sorts before the right one.
LEFT_KEY = ["left_source_system", "left_source_record_id"]
RIGHT_KEY = ["right_source_system", "right_source_record_id"]
PAIR_KEY = LEFT_KEY + RIGHT_KEY
SYSTEM_PAIR = ["left_source_system", "right_source_system"]

# A block is the set of records with the same key under a blocking rule.
BLOCK_KEY = ["candidate_rule", "candidate_key"]

# Identifies the run in tables that store multiple runs.
RUN = ["run_ts"]

# Lists the runs a row belongs to in tables that deduplicate rows across runs.
RUNS = ["run_times"]

# Golden record attributes. Survivorship is applied to each independently.
ATTRIBUTES = [
    "first_name",
    "last_name",
    "full_name",
    "email",
    "phone",
    "date_of_birth",
    "address_line_1",
    "city",
    "state",
    "postal_code",
    "country",
]
NAME_ATTRIBUTES = ["first_name", "last_name", "full_name"]
ADDRESS_ATTRIBUTES = ["address_line_1", "city", "state", "postal_code", "country"]

# The attributes covered by each attribute rule.
ATTRIBUTE_GROUPS = {
    "NAME": NAME_ATTRIBUTES,
    "EMAIL": ["email"],
    "PHONE": ["phone"],
    "ADDRESS": ADDRESS_ATTRIBUTES,
    "DATE_OF_BIRTH": ["date_of_birth"],
}

# Survivorship rules. The first is the default and the tiebreaker for the others.
PRIORITY_THEN_RECENCY = "SOURCE_PRIORITY_THEN_RECENCY"
MOST_RECENT = "MOST_RECENT"
MOST_FREQUENT = "MOST_FREQUENT"

# Match rules, strongest first. A pair is assigned the first rule it satisfies.
EMAIL_EXACT = "EMAIL_EXACT"
PHONE_EXACT = "PHONE_EXACT"
NAME_DOB = "NAME_DOB"
MATCH_RULES = [EMAIL_EXACT, PHONE_EXACT, NAME_DOB]
NO_RULE = "NO_RULE"

# Match grades, best first.
AUTO_MATCH = "AUTO_MATCH"
SUSPECT = "SUSPECT"
NO_MATCH = "NO_MATCH"
