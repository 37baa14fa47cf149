-- needs: active_term_selection
SELECT page_id, run_id, term_code, page, fetched_at FROM course_pages
WHERE http_status = 200 AND term_code IN (SELECT strm FROM active_term_selection)
