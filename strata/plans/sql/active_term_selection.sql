-- needs: _term_loaded, current_term_anchor, term_neighbors
-- Anchor, complete neighbours at -1 and +1, and a fourth by the summer rule.
WITH f AS (
  SELECT a.acad_career, a.strm AS anchor_strm,
         CASE WHEN a.descr IS NULL OR contains(lower(a.descr), 'summer') THEN NULL
              WHEN EXISTS (SELECT 1 FROM term_neighbors n WHERE n.acad_career = a.acad_career AND n."offset" = -1
                           AND n.complete AND contains(lower(n.descr), 'summer')) THEN -2
              WHEN EXISTS (SELECT 1 FROM term_neighbors n WHERE n.acad_career = a.acad_career AND n."offset" = 1) THEN 2
         END AS fourth
  FROM current_term_anchor a
), chosen AS (
  SELECT acad_career, anchor_strm AS strm FROM f
  UNION
  SELECT n.acad_career, n.strm FROM term_neighbors n JOIN f ON f.acad_career = n.acad_career
  WHERE n.complete AND (n."offset" IN (-1, 1) OR n."offset" = f.fourth)
)
SELECT 'active_terms' AS service, t.acad_career, t.strm, t.descr, t.term_begin_dt, t.term_end_dt, t.current_ind, t.bu_cur_future_term, t.bu_future_term_1, t.bu_past_term_1, t.old_term, t.acad_year, t.rownumber
FROM _term_loaded t JOIN chosen c ON c.acad_career = t.acad_career AND c.strm = t.strm
