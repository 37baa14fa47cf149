-- needs: _term_snapshot, term_snapshot_validation
SELECT * FROM _term_snapshot WHERE position NOT IN (SELECT position FROM term_snapshot_validation)
