WITH RECURSIVE trimmed AS (
    SELECT DISTINCT
        sid,
        nullif(nullif(trim(COLUMNS(['msku', 'asin', 'fnsku']), {{white_space}}), ''), '-')
    FROM wh_order_daily
),
members AS (
    SELECT struct_pack(sid, msku) AS member, asin, fnsku
    FROM trimmed
    WHERE sid IS NOT NULL AND msku IS NOT NULL
),
links(here, there) AS (
    SELECT a.member, b.member FROM members AS a JOIN members AS b USING (asin)
    UNION
    SELECT a.member, b.member FROM members AS a JOIN members AS b USING (fnsku)
),
reach AS (
    SELECT member, member AS reached FROM members
    UNION
    SELECT member, there FROM reach JOIN links ON here = reached
),
rooted AS (SELECT member, min(reached) AS root, count(*) AS group_size FROM reach GROUP BY member)
SELECT member.*, root.sid AS group_sid, root.msku AS group_msku, group_size FROM rooted
