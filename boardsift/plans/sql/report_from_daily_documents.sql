-- uses: report_from_captures, search_links
SELECT 'home' AS folder, run_date, keyword, row_no, idx, report_from_captures.* EXCLUDE (run_date, keyword, row_no)
FROM report_from_captures JOIN search_links USING (run_date, keyword, link)
-- A document whose name has no keyword is misnamed.
WHERE keyword <> ''
