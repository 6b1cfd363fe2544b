-- Whether each document holds a benchmark item letter for letter, stated for DuckDB.
SELECT
    doc_id,
    EXISTS (FROM benchmark WHERE contains(documents.text, benchmark.text)) AS contaminated
FROM documents
