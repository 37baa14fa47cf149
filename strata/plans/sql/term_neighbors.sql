-- needs: _term_loaded, current_term_anchor
SELECT a.acad_career, (t.rownumber - a.rownumber)::INT AS "offset", t.strm, t.rownumber, t.descr,
       (t.acad_career IS NOT NULL AND t.strm IS NOT NULL AND t.descr IS NOT NULL AND t.term_begin_dt IS NOT NULL AND t.term_end_dt IS NOT NULL AND t.current_ind IS NOT NULL AND t.bu_cur_future_term IS NOT NULL AND t.bu_future_term_1 IS NOT NULL AND t.bu_past_term_1 IS NOT NULL AND t.old_term IS NOT NULL AND t.acad_year IS NOT NULL AND t.rownumber IS NOT NULL) AS complete
FROM current_term_anchor a JOIN _term_loaded t
  ON t.acad_career = a.acad_career AND t.rownumber - a.rownumber IN (-2, -1, 1, 2)
