"""Input table schemas and column groups shared across jobs."""

# A run is one keyword searched on one date; an installation stores each run as one document.
RUN_KEY = ("run_date", "keyword")
DOCUMENT_KEY = ("folder", *RUN_KEY)
RUN_LINK_KEY = (*RUN_KEY, "link")

# Identifies a stored record, and orders records from the earliest sighting to the latest.
SIGHTING_KEY = (*RUN_KEY, "first_seen")

# The twelve posting fields, in JSON document order.
POSTING_FIELDS = (
    "job_id",
    "date_logged",
    "company",
    "job_title",
    "level",
    "job_type",
    "industry1",
    "industry2",
    "descriptions",
    "degree",
    "experience",
    "link",
)

# The same fields, in report and spreadsheet column order.
REPORT_FIELDS = (
    "job_id",
    "date_logged",
    "company",
    "job_title",
    "level",
    "job_type",
    "experience",
    "degree",
    "descriptions",
    "industry1",
    "industry2",
    "link",
)

# Column names for a page's first four criteria.
CRITERIA_FIELDS = ("level", "job_type", "industry1", "industry2")

# Each of these fields holds the description blocks that contain the field's name.
SNIPPET_FIELDS = ("degree", "experience")

# A record is considered empty if all of these fields are null.
ESSENTIAL_FIELDS = ("company", "job_title", "level", "descriptions")

# Deduplication key: records matching on all of these are the same advertisement, regardless of ID or link.
ADVERTISEMENT_FIELDS = (
    "company",
    "job_title",
    "level",
    "job_type",
    "descriptions",
    "industry1",
)


def _fields_to_ddl(fields: tuple[str, ...]) -> str:
    return ", ".join(
        f"{name} {'DATE' if name == 'date_logged' else 'STRING'}" for name in fields
    )


TABLE_SCHEMAS = {
    "searches": "keyword STRING, pages INT",
    "watch_terms": "term STRING, topic STRING",
    "run_log": "run_id BIGINT, started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ",
    "captures": (
        "capture_id BIGINT, run_date DATE, keyword STRING, kind STRING, url STRING, page_seq INT, "
        "attempt INT, captured_at TIMESTAMP_NTZ, stored_at TIMESTAMP_NTZ, html STRING"
    ),
    "past_postings": f"run_date DATE, keyword STRING, first_seen BIGINT, {_fields_to_ddl(POSTING_FIELDS)}",
    "run_files": "upload_id BIGINT, object_key STRING, uploaded_at TIMESTAMP_NTZ, body STRING",
    "sheet_rows": f"sheet_id BIGINT, sheet_date DATE, row_no INT, {_fields_to_ddl(REPORT_FIELDS)}",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "labelled_titles": "title_id BIGINT, held_out BOOLEAN, job_title STRING, role STRING",
    "labelled_descriptions": (
        "example_id BIGINT, held_out BOOLEAN, descriptions STRING, "
        "demands ARRAY<STRUCT<start:INT,kind:STRING,subject:STRING,min_years:INT,is_optional:BOOLEAN>>"
    ),
}
