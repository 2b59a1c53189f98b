-- uses: messages
WITH RECURSIVE requests AS (
    SELECT record_id, fixlog_session, tag_35, tag_11, tag_41,
           row_number() OVER (ORDER BY ms, record_id) AS place
    FROM messages WHERE tag_35 IN ('D', 'G', 'F') AND ms IS NOT NULL AND fixlog_session IS NOT NULL
), linked AS (
    SELECT c.record_id, c.fixlog_session, c.tag_35, arg_max(p.record_id, p.place) AS parent
    FROM requests AS c LEFT JOIN requests AS p
      ON p.fixlog_session = c.fixlog_session AND p.place < c.place
     AND p.tag_11 = if(c.tag_35 = 'D', NULL, c.tag_41)
    GROUP BY ALL
), traced AS (
    SELECT *, record_id AS root_record_id, 0 AS depth, tag_35 = 'D' AS rooted
    FROM linked WHERE parent IS NULL
    UNION ALL
    SELECT linked.*, root_record_id, depth + 1, rooted
    FROM traced JOIN linked ON linked.parent = traced.record_id
)
SELECT record_id, fixlog_session, tag_35 AS type_code, root_record_id, depth, rooted
FROM traced WHERE tag_35 <> 'D'
