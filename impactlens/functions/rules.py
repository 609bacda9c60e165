"""Rule tables behind the analyses, stated as data.

The values below decide results, so they are kept verbatim, including two
misspelt vocabulary terms and one misspelt segment label that downstream
reports already use.
"""

from __future__ import annotations

# Machine-learning vocabulary, matched exactly (case, spaces and spelling
# matter). "artifical intelligence" and "logisitic regression" are spelt as
# the corpus analyses have always spelt them, so the correct spellings do
# not match.
ML_VOCABULARY: tuple[str, ...] = (
    "ML",
    "AI",
    "machine learning",
    "artifical intelligence",
    "neural network",
    "NLP",
    "natural language processing",
    "regression",
    "linear regression",
    "logisitic regression",
    "decision tree",
    "classifier",
    "computer vision",
    "clustering",
    "supervised learning",
    "unsupervised learning",
    "random forest",
    "deep learning",
    "artificial neural networks",
    "convolutional neural network",
    "support vector machine",
    "naive bayes",
    "generative AI",
)

# Licence severity, from 1 (open) to 7; anything unmatched is 8. Patterns are
# SQL LIKE patterns over the licence name upper-cased with every '-' replaced
# by a space; the first matching rank wins.
LICENCE_RULES: tuple[tuple[int, tuple[str, ...]], ...] = (
    (1, ("%CC0%", "CC PDDC", "ODC%", "PUBLIC DOMAIN")),
    (2, ("CC BY _.0", "CC BY", "GPL%", "OGL%", "APACHE%", "MIT")),
    (3, ("CC BY SA _.0",)),
    (4, ("CC BY NC _.0", "%(CC BY NC)")),
    (5, ("CC BY NC SA _.0",)),
    (6, ("CC BY ND _.0",)),
    (7, ("CC BY NC ND _.0",)),
)
UNRECOGNISED_LICENCE = 8

# Accessibility score from licence severity: (highest severity, score).
ACCESSIBILITY_BANDS: tuple[tuple[int, int], ...] = ((2, 4), (4, 3), (6, 2), (8, 1))

# Patent legal status groups; any other status, NULL included, is unknown.
STATUS_GROUPS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Active", ("Active", "Granted")),
    ("Pending", ("Pending", "Published Application")),
)
UNKNOWN_STATUS = "Patent unknown"

# Patent office codes to jurisdiction groups; anything else is "Other".
JURISDICTION_GROUPS: tuple[tuple[str, str], ...] = (
    ("WO", "Worldwide"),
    ("CN", "China"),
    ("EP", "Europe"),
    ("US", "US"),
    ("KR", "S. Korea"),
)
OTHER_JURISDICTION = "Other"
ALL_JURISDICTION_GROUPS: tuple[str, ...] = tuple(g for _, g in JURISDICTION_GROUPS) + (
    OTHER_JURISDICTION,
)

# Classification (CPC) section letters to subject names; other letters map to NULL.
CPC_SECTIONS: tuple[tuple[str, str], ...] = (
    ("A", "Human Necessities"),
    ("B", "Performing Operations"),
    ("C", "Chemistry / Metallurgy"),
    ("D", "Textiles"),
    ("E", "Fixed Constructions"),
    ("F", "Mechanical Engineering"),
    ("G", "Physics"),
    ("H", "Electricity"),
    ("Y", "Cross-sectional"),
)

# Organisation types counted per publication, matched exactly.
ORGANISATION_TYPES: tuple[str, ...] = (
    "Nonprofit",
    "Company",
    "Education",
    "Facility",
    "Government",
    "Healthcare",
    "Archive",
    "Other",
)

# Year ends at which a patent is tested for being in force.
COHORT_YEARS: tuple[int, ...] = tuple(range(2023, 2034))

# Separator when joining inventor and assignee names.
NAME_SEPARATOR = ", "

# Dataset segment labels (the "irrelavent" spelling is the established label).
GOLD_STAR = "Gold star"
SILVER_STAR = "Silver star"
DIFFICULT_TO_ACCESS = "Difficult to access"
ACCESSIBLE_BUT_IRRELEVANT = "Accessible but irrelavent"
NOT_VERY_PROMISING = "Not very promising"
NOT_WORTHWHILE = "Not worthwhile"

# Category label for a NULL health-research-area element.
UNSPECIFIED_CATEGORY = "Not specified"
