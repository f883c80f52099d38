-- uses: sites, site_distances
WITH RECURSIVE linked AS (FROM site_distances WHERE distance_km <= 40),
reached AS (
    SELECT name, name AS member FROM sites
    UNION
    SELECT reached.name, linked.neighbour FROM reached JOIN linked ON linked.name = reached.member
)
SELECT name, min(member) AS cluster_name, count(*) AS cluster_size,
    (SELECT count(*) FROM linked WHERE linked.name = reached.name) AS links
FROM reached
GROUP BY name
