"""DuckDB SQL that restates jobs of this package."""

# Exact counts of sites and different texts for every line, where the job estimates most of them.
DOCUMENTS_WITHOUT_BOILERPLATE = """
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, source, text, string_split(text, chr(10)) AS lines,
           md5(text) AS text_key
    FROM documents
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS trimmed
    FROM (SELECT row_no, source, text_key, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM docs)
), boilerplate AS (
    SELECT trimmed FROM lines WHERE trimmed <> '' GROUP BY trimmed
    HAVING least(count(DISTINCT [source]), count(DISTINCT text_key))
        >= CASE WHEN length(trimmed) < 10 THEN 15 ELSE 10 END
), kept AS (
    SELECT row_no, count(*) AS n_kept, string_agg(line, chr(10) ORDER BY place) AS rest
    FROM lines ANTI JOIN boilerplate USING (trimmed) GROUP BY row_no
)
SELECT doc_id, coalesce(len(lines), 0) AS n_lines, coalesce(len(lines), 0) - coalesce(n_kept, 0) AS n_removed,
       CASE WHEN text IS NOT NULL THEN coalesce(rest, '') END AS text
FROM docs LEFT JOIN kept USING (row_no)
"""
