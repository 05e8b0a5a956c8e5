SELECT * FROM book_exports UNION ALL SELECT * FROM books
