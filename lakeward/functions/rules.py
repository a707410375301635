"""Personal-data rules as Spark column expressions.

Rules are plain Python data so callers can pass their own; the builders turn
them into one projection (no join), which stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Name-rule keywords per PII type: a type fires when a keyword is a substring
# of the lower-cased column name.
PII_KEYWORDS = {
    "email": ["email", "mail", "e-mail", "e_mail"],
    "phone": ["phone", "tel", "mobile", "cell", "contact"],
    "name": ["name", "first", "last", "full", "customer_name", "client_name"],
    "address": ["address", "street", "city", "zip", "postal", "location"],
    "id": ["id", "ssn", "social", "passport", "license", "identification"],
    "financial": ["account", "card", "credit", "bank", "routing", "payment"],
    "health": ["health", "medical", "insurance", "diagnosis", "treatment"],
    "biometric": ["biometric", "fingerprint", "facial", "retina", "dna"],
}

# CIA rating per PII type: (confidentiality, integrity, availability).
CIA_BY_TYPE = {
    "email": ("Medium", "Medium", "Low"),
    "phone": ("Medium", "Medium", "Low"),
    "name": ("Medium", "Medium", "Low"),
    "address": ("Medium", "Medium", "Low"),
    "id": ("High", "High", "Medium"),
    "financial": ("High", "High", "Medium"),
    "health": ("Restricted", "High", "High"),
    "biometric": ("Restricted", "High", "Medium"),
}

# Ordered levels, lowest first.
LEVELS = ["Low", "Medium", "High", "Restricted"]
AVAILABILITY_LEVELS = ["Low", "Medium", "High", "Critical"]

# Regulatory tag rules over rule types, in tag order.
TAG_RANKS = {"singapore_pdpa": 1, "indonesia_pp71": 2, "gdpr_equivalent": 3,
             "financial_sensitive": 4, "customer_data": 5}

# Stored tag ids mapped to display tags, the allowed display tags, and the
# ids that imply the PII tag.
TAG_DISPLAY = {
    "singapore_pdpa": "PDPA",
    "indonesia_pp71": "Sensitive",
    "hr_restricted": "Sensitive",
    "gdpr_equivalent": "GDPR",
    "financial_sensitive": "Financial",
    "transaction_audit": "Financial",
    "customer_data": "Customer Data",
}
ALLOWED_TAGS = ["PDPA", "Sensitive", "GDPR", "Financial", "Customer Data", "PII",
                "Personal Information"]
PII_TRIGGER_TAGS = ["singapore_pdpa", "indonesia_pp71", "gdpr_equivalent"]

# Indicator words in column names that tag an asset directly.
INDICATOR_WORDS = {
    "singapore_pdpa": ["email", "phone", "name", "address", "contact"],
    "financial_sensitive": ["account", "payment", "credit", "bank", "financial"],
    "gdpr_equivalent": ["customer", "client", "user"],
    "indonesia_pp71": ["id"],
}

# The eight rule types, in report order.
RULE_TYPES = list(PII_KEYWORDS)


def _lit_array(values) -> Column:
    return F.array(*[F.lit(v) for v in values])


def types_for_name(name: Column, keywords: dict | None = None, whole_tokens: bool = False) -> Column:
    """array<string> of the PII types whose keyword occurs in ``lower(name)``, in rule order.

    By default a keyword matches anywhere in the name, so 'paid' counts as an
    id and 'hotel' as a phone. With ``whole_tokens`` a keyword must equal a
    whole token of the name, split at non-alphanumerics and lower-to-upper
    case changes ('customerName' -> customer, name).
    """
    keywords = keywords or PII_KEYWORDS
    if whole_tokens:
        split = F.regexp_replace(name, "([a-z0-9])([A-Z])", "$1_$2")
        tokens = F.filter(F.split(F.lower(split), "[^\\p{L}\\p{N}]+"), lambda x: x != "")
        hits = [F.when(F.arrays_overlap(tokens, _lit_array(words)), F.lit(t)) for t, words in keywords.items()]
    else:
        low = F.lower(name)
        hits = [F.when(_any_contains(low, words), F.lit(t)) for t, words in keywords.items()]
    return F.filter(F.array(*hits), lambda x: x.isNotNull())


def _any_contains(text: Column, words) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | text.contains(w)
    return cond


def rank_of(level: Column, levels=LEVELS) -> Column:
    """1-based rank of a level label; 1 (the lowest) for unknown or null labels."""
    pos = F.array_position(_lit_array(levels), level)
    return F.when(pos > 0, pos).otherwise(F.lit(1)).cast("int")


def label_of(rank: Column, levels=LEVELS) -> Column:
    return F.element_at(_lit_array(levels), rank.cast("int"))


def _type_rank_map(component: int, levels) -> Column:
    pairs = []
    for t, cia in CIA_BY_TYPE.items():
        pairs += [F.lit(t), F.lit(levels.index(cia[component]) + 1)]
    return F.create_map(*pairs)


def cia_component(types: Column, component: int) -> Column:
    """Highest rating of one CIA component over a types array (Low when empty)."""
    levels = AVAILABILITY_LEVELS if component == 2 else LEVELS
    m = _type_rank_map(component, levels)
    ranks = F.transform(types, lambda t: F.coalesce(F.try_element_at(m, t), F.lit(1)))
    best = F.coalesce(F.array_max(ranks), F.lit(1))
    return label_of(F.greatest(best, F.lit(1)), levels)


def sensitivity_for_types(types: Column) -> Column:
    def has(t):
        return F.array_contains(types, t)
    return (F.when(has("health") | has("biometric"), "Restricted")
            .when(has("financial") | has("id"), "High")
            .when(F.size(types) > 0, "Medium")
            .otherwise("Low"))


def rating_columns(types: Column) -> list[Column]:
    """has_pii, sensitivity_level, confidentiality, integrity, availability, confidence."""
    return [
        (F.size(types) > 0).alias("has_pii"),
        sensitivity_for_types(types).alias("sensitivity_level"),
        cia_component(types, 0).alias("confidentiality"),
        cia_component(types, 1).alias("integrity"),
        cia_component(types, 2).alias("availability"),
        F.when(F.size(types) > 0, F.lit(0.85)).otherwise(F.lit(0.7)).alias("confidence"),
    ]


def compliance_tag_array(has_pii: Column, types: Column, sensitive_columns: Column) -> Column:
    """Regulatory tag ids in rank order for one classification."""
    def has(t):
        return F.array_contains(types, t)
    customer_col = F.lower(F.array_join(sensitive_columns, " ")).contains("customer")
    tags = F.array(
        F.when(has("email") | has("phone") | has("name") | has("address") | has("id"),
               F.lit("singapore_pdpa")),
        F.when(has("email") | has("id") | has("financial"), F.lit("indonesia_pp71")),
        F.when(has("name") & (F.size(F.filter(types, lambda t: t != F.lit("name"))) > 0),
               F.lit("gdpr_equivalent")),
        F.when(has("financial"), F.lit("financial_sensitive")),
        F.when(has("name") | customer_col, F.lit("customer_data")),
    )
    return F.when(has_pii, F.filter(tags, lambda x: x.isNotNull())).otherwise(
        F.array().cast("array<string>"))


def normalize_tag_array(tags: Column) -> Column:
    """Map stored tag ids to display tags, keep allowed ones, add PII; distinct, sorted."""
    m = F.create_map(*[x for k, v in TAG_DISPLAY.items() for x in (F.lit(k), F.lit(v))])
    allowed = _lit_array(ALLOWED_TAGS)
    t = F.coalesce(tags, F.array().cast("array<string>"))
    mapped = F.transform(t, lambda x: F.coalesce(
        F.try_element_at(m, x), F.when(F.array_contains(allowed, x), x)))
    triggered = F.size(F.filter(t, lambda x: F.coalesce(x.isin(PII_TRIGGER_TAGS), F.lit(False)))) > 0
    pii = F.when(triggered, F.array(F.lit("PII"))).otherwise(F.array().cast("array<string>"))
    out = F.concat(F.filter(mapped, lambda x: x.isNotNull()), pii)
    return F.array_sort(F.array_distinct(out))
