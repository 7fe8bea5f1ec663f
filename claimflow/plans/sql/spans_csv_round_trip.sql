-- Spans read back from CSV equal the table.
SELECT * FROM member_spans
