-- needs: _term_snapshot
-- Every NOT NULL, length and key violation of the chosen snapshot.
SELECT position, 'null:acad_career' AS reason, acad_career, strm, rownumber FROM _term_snapshot WHERE acad_career IS NULL
UNION ALL
SELECT position, 'null:strm' AS reason, acad_career, strm, rownumber FROM _term_snapshot WHERE strm IS NULL
UNION ALL
SELECT position, 'null:rownumber' AS reason, acad_career, strm, rownumber FROM _term_snapshot WHERE rownumber IS NULL
UNION ALL
SELECT position, 'length:acad_career', acad_career, strm, rownumber FROM _term_snapshot WHERE length(acad_career) > 4
UNION ALL
SELECT position, 'length:strm', acad_career, strm, rownumber FROM _term_snapshot WHERE length(strm) > 4
UNION ALL
SELECT position, 'length:descr', acad_career, strm, rownumber FROM _term_snapshot WHERE length(descr) > 20
UNION ALL
SELECT position, 'length:term_begin_dt', acad_career, strm, rownumber FROM _term_snapshot WHERE length(term_begin_dt) > 8
UNION ALL
SELECT position, 'length:term_end_dt', acad_career, strm, rownumber FROM _term_snapshot WHERE length(term_end_dt) > 8
UNION ALL
SELECT position, 'length:current_ind', acad_career, strm, rownumber FROM _term_snapshot WHERE length(current_ind) > 1
UNION ALL
SELECT position, 'length:bu_cur_future_term', acad_career, strm, rownumber FROM _term_snapshot WHERE length(bu_cur_future_term) > 1
UNION ALL
SELECT position, 'length:bu_future_term_1', acad_career, strm, rownumber FROM _term_snapshot WHERE length(bu_future_term_1) > 4
UNION ALL
SELECT position, 'length:bu_past_term_1', acad_career, strm, rownumber FROM _term_snapshot WHERE length(bu_past_term_1) > 4
UNION ALL
SELECT position, 'length:old_term', acad_career, strm, rownumber FROM _term_snapshot WHERE length(old_term) > 5
UNION ALL
SELECT position, 'length:acad_year', acad_career, strm, rownumber FROM _term_snapshot WHERE length(acad_year) > 4
UNION ALL
SELECT position, 'duplicate_key', acad_career, strm, rownumber FROM (
  SELECT *, count(*) OVER (PARTITION BY acad_career, strm, rownumber) AS n FROM _term_snapshot
  WHERE acad_career IS NOT NULL AND strm IS NOT NULL AND rownumber IS NOT NULL) WHERE n > 1
