"""Reference values, aliases and keyword lists used by the business rules."""

from datetime import datetime

# Fixed reference timestamp that the named queries use as "now", so their results are reproducible.
AS_OF = datetime(2025, 7, 1, 12)

# Allowed values for categorical fields.
AGE_GROUPS = ("18-25", "26-35", "36-45", "46-55", "56-65", "65+")
REGIONS = ("North", "South", "East", "West", "Central")
CUSTOMER_TYPES = ("Premium", "Standard", "Basic")
GENDERS = ("Male", "Female", "Other", "Prefer not to say")
STATUSES = ("Open", "In Progress", "Resolved", "Closed")
CHANNELS = ("Email", "Phone", "Web", "Chat", "Social Media")
UNKNOWN = "Unknown"

# Ordered from most to least severe; the 1-based position is the severity level.
SEVERITIES = ("Critical", "High", "Medium", "Low")
HIGH_PRIORITY = ("Critical", "High")

# Maps each complaint type to its reporting category.
TYPE_CATEGORIES = {
    "Product Quality": "Product",
    "Service Issues": "Service",
    "Billing Problems": "Financial",
    "Delivery Issues": "Logistics",
    "Technical Support": "Technical",
    "Account Management": "Account",
    "Refund Requests": "Financial",
}

# Descriptions used to seed the severity and complaint type lookup tables in a new warehouse.
DESCRIPTIONS = {
    "Critical": "Someone is at risk or cannot work at all",
    "High": "The customer is losing money or time",
    "Medium": "A nuisance that can be worked around",
    "Low": "Nothing is broken",
    "Product Quality": "The goods are faulty",
    "Service Issues": "The customer was treated badly",
    "Billing Problems": "The amount asked is wrong",
    "Delivery Issues": "The goods came late, damaged or never",
    "Technical Support": "A device or program misbehaves",
    "Account Management": "The customer cannot use or change their account",
    "Refund Requests": "The customer wants their money back",
}

# Lowercase aliases used by the support desks, mapped to canonical values.
AGE_GROUP_ALIASES = {
    "young adult": "18-25",
    "middle aged": "36-45",
    "65 and above": "65+",
    "senior": "65+",
}
REGION_ALIASES = {
    "northeast": "North",
    "northwest": "North",
    "southeast": "South",
    "southwest": "South",
}
CUSTOMER_TYPE_ALIASES = {"vip": "Premium", "regular": "Standard", "free": "Basic"}
GENDER_ALIASES = {
    "m": "Male",
    "f": "Female",
    "non-binary": "Other",
    "unknown": "Prefer not to say",
}

# Keywords for classifying complaint severity; the most severe match takes precedence.
SEVERITY_KEYWORDS = {
    "Critical": ("outage", "breach", "safety", "emergency", "urgent", "critical"),
    "High": ("billing error", "major", "disruption", "serious", "important"),
    "Medium": ("feature", "minor", "improvement", "moderate"),
    "Low": ("inquiry", "question", "cosmetic", "suggestion"),
}

# Keywords for classifying complaint sentiment.
NEGATIVE_WORDS = (
    "bad",
    "terrible",
    "awful",
    "horrible",
    "worst",
    "hate",
    "angry",
    "frustrated",
)
POSITIVE_WORDS = ("good", "great", "excellent", "amazing", "love", "happy", "satisfied")
