WITH RECURSIVE supplies AS (
    SELECT DISTINCT pos_id, dc_id FROM fact_pos_activity
    WHERE dc_id IN (SELECT dc_id FROM dim_distribution_centers)
      AND region IN (SELECT region FROM cfg_regions)
), links AS (
    SELECT DISTINCT a.dc_id AS origin, b.dc_id AS target FROM supplies a JOIN supplies b USING (pos_id)
), reachable (dc_id, other) AS (
    SELECT origin, target FROM links
    UNION
    SELECT dc_id, target FROM reachable JOIN links ON origin = other
), members AS (
    SELECT dc_id, min(other) AS territory_id FROM reachable GROUP BY dc_id
), sizes AS (
    SELECT territory_id, count(DISTINCT dc_id) AS centers, count(DISTINCT pos_id) AS outlets
    FROM members JOIN supplies USING (dc_id) GROUP BY territory_id
)
SELECT dc_id, territory_id, centers, outlets FROM members JOIN sizes USING (territory_id)
