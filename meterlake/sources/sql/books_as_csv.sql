SELECT id, nullif(name, '') AS name FROM books
