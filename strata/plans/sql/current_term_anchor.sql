-- needs: _term_loaded
SELECT acad_career, arg_min(strm, (rownumber, position)) AS strm, min(rownumber) AS rownumber,
       arg_min(descr, (rownumber, position)) AS descr
FROM _term_loaded WHERE current_ind = 'Y' GROUP BY acad_career
