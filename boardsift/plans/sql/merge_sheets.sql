WITH earliest AS (
    SELECT *, count(DISTINCT sheet_id) OVER ad AS n_sheets
    FROM sheet_rows
    WHERE coalesce(company, job_title, level, descriptions) IS NOT NULL
    WINDOW ad AS (PARTITION BY company, job_title, level, job_type, descriptions, industry1)
    QUALIFY row_number() OVER (ad ORDER BY sheet_date, sheet_id, row_no) = 1
)
SELECT
    row_number() OVER (ORDER BY company, job_title, level, sheet_date, sheet_id, row_no) AS main_no,
    sheet_id, row_no, n_sheets, * EXCLUDE (sheet_id, sheet_date, row_no, n_sheets)
FROM earliest
