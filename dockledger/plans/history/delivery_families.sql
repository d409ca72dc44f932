WITH RECURSIVE
contents AS (SELECT DISTINCT delivery_id, cells FROM dated_lines),
links AS (
    SELECT DISTINCT one.delivery_id, other.delivery_id AS neighbour
    FROM contents AS one JOIN contents AS other USING (cells)
),
reach AS (
    SELECT delivery_id, delivery_id AS reached FROM links
    UNION
    SELECT neighbour, reached FROM reach JOIN links USING (delivery_id) WHERE reached < neighbour
),
members AS (SELECT delivery_id, min(reached) AS family_id FROM reach GROUP BY ALL),
families AS (
    SELECT
        family_id,
        count(DISTINCT delivery_id) AS family_size,
        count(DISTINCT cells) AS family_records
    FROM members JOIN contents USING (delivery_id)
    GROUP BY ALL
)
SELECT * FROM members JOIN families USING (family_id)
