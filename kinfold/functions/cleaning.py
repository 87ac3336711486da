"""SQL expressions for normalizing contact details."""

from string import ascii_letters, ascii_lowercase, digits

PHONE_DIGITS = 10

# The JVM matches enumerated regex character classes several times faster than ranges.
DIGIT = f"[{digits}]"
NOT_DIGIT = f"[^{digits}]"
NOT_ALPHANUMERIC = f"[^{ascii_lowercase}{digits}]"
NOT_ALPHANUMERIC_OR_SPACE = f"[^{ascii_lowercase}{digits} ]"


def folded(text: str) -> str:
    """Lowercase and trim text. Dots and plus tags in email addresses are preserved."""
    return f"trim(lower({text}))"


def phone_digits(phone: str) -> str:
    """Extract the last ten digits of a phone number, or all digits if there are fewer."""
    return f"right(regexp_replace({phone}, '{NOT_DIGIT}', ''), {PHONE_DIGITS})"


def plain_name(name: str) -> str:
    """Normalize a name to lowercase ASCII letters, digits and inner spaces. Null becomes empty."""
    return f"coalesce(trim(regexp_replace(lower({name}), '{NOT_ALPHANUMERIC_OR_SPACE}', '')), '')"


def normalize_alphanumeric(text: str) -> str:
    """Lowercase text and remove everything except ASCII letters and digits."""
    return f"regexp_replace(lower({text}), '{NOT_ALPHANUMERIC}', '')"


def is_full_phone(phone: str) -> str:
    """Check whether a normalized phone number has enough digits to use as an identifier."""
    return f"length({phone}) = {PHONE_DIGITS}"


def character_pattern(text: str) -> str:
    """Build a format mask: ASCII digits become 9, ASCII letters become A, the rest is unchanged."""
    replacements = "9" * len(digits) + "A" * len(ascii_letters)
    return f"translate({text}, '{digits}{ascii_letters}', '{replacements}')"
