SELECT coalesce(b.id, e.id) AS id,
       CASE WHEN e.id IS NULL THEN 'inserted'
            WHEN b.id IS NULL THEN 'deleted'
            WHEN b.name IS DISTINCT FROM e.name THEN 'updated'
            ELSE 'unchanged' END AS change,
       b.name, e.name AS previous_name
FROM books b FULL JOIN (SELECT DISTINCT * FROM book_exports) e ON b.id = e.id
