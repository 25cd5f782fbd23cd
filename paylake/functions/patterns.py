"""Whole-value patterns for personal data, in the order detection tries them,
and the tier, category and masking strategy of each type."""

# Personal-data types and their whole-value patterns (ASCII), in detection order.
PII_PATTERNS = (
    ("pan_number", r"[A-Z]{5}[0-9]{4}[A-Z]"),
    ("aadhaar_number", r"[0-9]{4}\s?[0-9]{4}\s?[0-9]{4}"),
    ("phone_number", r"(\+91)?[7-9][0-9]{9}"),
    ("email_address", r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"),
    ("account_number", r"[0-9]{9,18}"),
    ("credit_card", r"[0-9]{4}([\s-]?[0-9]{4}){3}"),
    ("full_name", r"[A-Z][a-z]+ [A-Z][a-z]+"),
    ("ip_address", r"[0-9]{1,3}(\.[0-9]{1,3}){3}"),
)

# Per type: (category, tier, masking strategy).
PII_CLASSES = {
    "pan_number": ("Financial ID", "Restricted", "format_token"),
    "account_number": ("Financial ID", "Restricted", "token"),
    "credit_card": ("Financial ID", "Restricted", "token"),
    "aadhaar_number": ("Government ID", "Restricted", "last_four"),
    "phone_number": ("Contact", "Confidential", "last_four"),
    "email_address": ("Contact", "Confidential", "hash_local_part"),
    "full_name": ("Identity", "Confidential", "pseudonym"),
    "ip_address": ("Technical", "Internal", "access_control"),
}

# Tiers from least to most sensitive.
TIERS = ("Public", "Internal", "Confidential", "Restricted")

# Free-text redaction patterns and their tags, applied in this order.
EMAIL_IN_TEXT = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
CARD_IN_TEXT = r"(?<![0-9])[0-9]{4}(?:[ -]?[0-9]{4}){3}(?![0-9])"
PHONE_IN_TEXT = r"(?<![0-9])(?:\+91 ?)?[6-9][0-9]{9}(?![0-9])"
