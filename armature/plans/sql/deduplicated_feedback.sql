-- One parsed document per object id, from its first export line.
WITH lines AS (
    SELECT export_file, line_number, document FROM feedback_lines
    WHERE json_valid(document) AND json_type(document::JSON) = 'OBJECT'
), parsed AS (
    SELECT export_file, line_number, document,
        document ->> '$.user_pseudo_id' AS user_pseudo_id,
        document ->> '$.test_version' AS test_version,
        document ->> '$.comment_text' AS comment_text,
        TRY_CAST(round(CASE WHEN json_type(document, '$.star_rating') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                            THEN CAST(document ->> '$.star_rating' AS DOUBLE)
                            WHEN json_type(document, '$.star_rating') = 'VARCHAR'
                            THEN TRY_CAST(document ->> '$.star_rating' AS DOUBLE) END) AS INTEGER) AS star_rating,
        CASE WHEN json_type(document, '$.time_to_convert_seconds') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
             THEN CAST(document ->> '$.time_to_convert_seconds' AS DOUBLE)
             WHEN json_type(document, '$.time_to_convert_seconds') = 'VARCHAR'
             THEN TRY_CAST(document ->> '$.time_to_convert_seconds' AS DOUBLE) END AS time_to_convert_seconds,
        CASE WHEN json_type(document, '$.tags') = 'ARRAY' THEN json_extract_string(document, '$.tags[*]') END AS tags,
        CASE WHEN json_type(document, '$.timestamp') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
             THEN DATE '1970-01-01' + CAST(floor(CAST(document ->> '$.timestamp' AS DOUBLE) / 86400) AS INTEGER) END AS feedback_day,
        document ->> '$._id."$oid"' AS oid
    FROM lines
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY oid ORDER BY export_file, line_number) AS rn FROM parsed WHERE oid IS NOT NULL
)
SELECT oid, user_pseudo_id, test_version, comment_text, star_rating, time_to_convert_seconds, tags FROM ranked WHERE rn = 1
