"""SQL expressions that normalize free-text categories to canonical values."""

from riskloom.functions.parsing import trim

# Canonical employment types mapped to keywords, matched anywhere in the value. The first match wins.
EMPLOYMENT_TYPES = {
    "Full-time": ("fulltime", "full time", "ft"),
    "Self-employed": ("self emp",),
    "Part-time": ("parttime", "part time", "pt"),
    "Contractor": ("contract",),
}

# Canonical loan types mapped to lowercase aliases, which must match the whole value.
LOAN_TYPES = {
    "Personal": ("personal", "personnel"),
    "Home Loan": ("home loan", "homeloan", "mortgage"),
    "Credit Card": ("credit card", "creditcard", "credit"),
}

# Placeholder for a null category in feature crosses and encoders.
MISSING_LEVEL = "nan"


def employment_type(value: str) -> str:
    """Normalize an employment type, falling back to the trimmed input. Underscores and hyphens match as spaces."""
    patterns = {
        name: "|".join(keywords).replace(" ", "[ _-]")
        for name, keywords in EMPLOYMENT_TYPES.items()
    }
    clauses = (
        f"WHEN {value} RLIKE '(?i){pattern}' THEN '{name}'"
        for name, pattern in patterns.items()
    )
    return f"CASE {' '.join(clauses)} ELSE {trim(value)} END"


def loan_type(value: str) -> str:
    """Normalize a loan type, falling back to the trimmed input in title case."""
    entries = (
        f"'{alias}', '{name}'"
        for name, aliases in LOAN_TYPES.items()
        for alias in aliases
    )
    return f"coalesce(try_element_at(map({', '.join(entries)}), lower({trim(value)})), {title_case(trim(value))})"


def title_case(value: str) -> str:
    """Convert to title case, treating any non-letter as a word boundary; ``initcap`` only splits on spaces."""
    words = rf"regexp_extract_all({value}, r'\p{{L}}+|\P{{L}}+', 0)"
    capitalized = r"IF(word RLIKE r'^\p{L}', initcap(word), word)"
    return f"array_join(transform({words}, word -> {capitalized}), '')"


def level(value: str) -> str:
    """Cast a category to string, replacing null with ``MISSING_LEVEL``."""
    return f"coalesce(CAST({value} AS STRING), '{MISSING_LEVEL}')"


def cross_categories(left: str, right: str) -> str:
    """Concatenate two categories with an underscore. The result is null only if both are missing."""
    return f"nullif(concat({level(left)}, '_', {level(right)}), '{MISSING_LEVEL}_{MISSING_LEVEL}')"
