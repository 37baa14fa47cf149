-- needs: _term_elements
SELECT response_id, fetched_at, position, e::VARCHAR AS element FROM _term_elements
