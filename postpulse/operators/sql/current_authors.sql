WITH {current_authors}
SELECT * FROM current_authors
