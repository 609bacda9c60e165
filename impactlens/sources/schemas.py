"""Declared schemas of the five corpus tables.

Every job reads its inputs through these declarations: the columns a job
needs must be present with a compatible type, extra columns are ignored,
and nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

_STR = T.StringType()
_LONG = T.LongType()
_DOUBLE = T.DoubleType()


def _array(element: T.DataType) -> T.ArrayType:
    return T.ArrayType(element, containsNull=True)


def _struct(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields.items()])


CONCEPTS = _array(_struct(concept=_STR, relevance=_DOUBLE))

PUBLICATIONS = T.StructType(
    [
        T.StructField("id", _STR, True),
        T.StructField("title", _struct(preferred=_STR), True),
        T.StructField("journal", _struct(id=_STR, title=_STR), True),
        T.StructField("publisher", _struct(name=_STR), True),
        T.StructField("type", _STR, True),
        T.StructField("date", _STR, True),
        T.StructField("altmetrics", _struct(score=_LONG), True),
        T.StructField("metrics", _struct(recent_citations=_LONG), True),
        T.StructField("citations_count", _LONG, True),
        T.StructField("category_hra", _struct(values=_array(_STR)), True),
        T.StructField("concepts", CONCEPTS, True),
        T.StructField("authors", _array(_struct(researcher_id=_STR)), True),
        T.StructField("researcher_ids", _array(_STR), True),
        T.StructField("research_orgs", _array(_STR), True),
        T.StructField("research_org_countries", _array(_STR), True),
        T.StructField("funder_countries", _array(_STR), True),
        T.StructField("supporting_grant_ids", _array(_STR), True),
        T.StructField("patent_ids", _array(_STR), True),
        T.StructField("clinical_trial_ids", _array(_STR), True),
    ]
)

GRANTS = T.StructType(
    [
        T.StructField("id", _STR, True),
        T.StructField("title", _STR, True),
        T.StructField("funder_org_id", _STR, True),
        T.StructField("active_years", _array(_LONG), True),
        T.StructField("funding_eur", _DOUBLE, True),
    ]
)

ORGANISATIONS = T.StructType(
    [
        T.StructField("id", _STR, True),
        T.StructField("name", _STR, True),
        T.StructField("types", _array(_STR), True),
        T.StructField("country_code", _STR, True),
    ]
)

PATENTS = T.StructType(
    [
        T.StructField("id", _STR, True),
        T.StructField("title", _STR, True),
        T.StructField("legal_status", _STR, True),
        T.StructField("jurisdiction", _STR, True),
        T.StructField("granted_date", _STR, True),
        T.StructField("expiration_date", _STR, True),
        T.StructField("claims_amount", _LONG, True),
        T.StructField("cpc", _array(_STR), True),
        T.StructField("concepts", CONCEPTS, True),
        T.StructField("inventor_names", _array(_STR), True),
        T.StructField("current_assignee", _array(_struct(name=_STR)), True),
        T.StructField("funder_orgs", _array(_STR), True),
        T.StructField("publication_ids", _array(_STR), True),
    ]
)

DATASETS = T.StructType(
    [
        T.StructField("id", _STR, True),
        T.StructField("title", _STR, True),
        T.StructField("date", _STR, True),
        T.StructField("repository_url", _STR, True),
        T.StructField("license", _struct(name=_STR), True),
        T.StructField("associated_publication_id", _STR, True),
        T.StructField("associated_grant_ids", _array(_STR), True),
        T.StructField("research_org_countries", _array(_STR), True),
        T.StructField("concepts", CONCEPTS, True),
    ]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "publications": PUBLICATIONS,
    "grants": GRANTS,
    "organisations": ORGANISATIONS,
    "patents": PATENTS,
    "datasets": DATASETS,
}

TABLE_NAMES = tuple(TABLE_SCHEMAS)
