-- Two keys within one edit become equal when each loses at most one character. Lost at the same
-- place it was replaced, lost by one key only it was inserted or deleted, and the same character
-- lost at neighbouring places was swapped.
WITH keys AS (
    SELECT match_key, list(report_group) AS holders,
           upper(regexp_replace(match_key, '[^A-Za-z0-9]', '', 'g')) AS plain
    FROM source_keys
    GROUP BY match_key),
shortened AS (
    SELECT *, md5(left(plain, cut) || substr(plain, cut + 2)) AS rest, plain[cut + 1] AS lost
    FROM (SELECT *, unnest(range(length(plain) + 1)) AS cut FROM keys WHERE plain <> ''))
SELECT DISTINCT o.match_key AS orphan_key, c.match_key AS candidate_key,
       o.holders[1] AS orphan_source, (o.plain <> c.plain)::INT AS distance
FROM shortened o
JOIN shortened c USING (rest)
WHERE len(o.holders) = 1 AND len(c.holders) > 1 AND NOT list_contains(c.holders, o.holders[1])
  AND (o.cut = c.cut OR '' IN (o.lost, c.lost) OR (abs(o.cut - c.cut) = 1 AND o.lost = c.lost))
