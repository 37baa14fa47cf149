-- needs: _term_elements
SELECT response_id, position,
       CASE WHEN json_type(e, '$.ACAD_CAREER') = 'VARCHAR' THEN json_extract_string(e, '$.ACAD_CAREER') ELSE '' END AS acad_career,
       CASE WHEN json_type(e, '$.STRM') = 'VARCHAR' THEN json_extract_string(e, '$.STRM') ELSE '' END AS strm,
       e::VARCHAR AS term_data
FROM _term_elements
