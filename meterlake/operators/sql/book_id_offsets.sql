SELECT id, id + 10 AS plus_10, id + 20 AS plus_20 FROM books
