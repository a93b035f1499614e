-- Each dataset's group and the longest chain of groups that leads to it.
-- uses: ordered_runs, run_inputs, downstream_impact
WITH RECURSIVE peers AS (
    SELECT dataset, dataset AS peer FROM ordered_runs
    UNION SELECT input, input FROM run_inputs WHERE is_current
    UNION (SELECT source_dataset, affected_dataset FROM downstream_impact
           INTERSECT SELECT affected_dataset, source_dataset FROM downstream_impact)
), members AS (
    SELECT dataset, min(peer) AS group_id FROM peers GROUP BY dataset
), edges AS (
    SELECT DISTINCT s.group_id, t.group_id AS next_id
    FROM run_inputs r JOIN members s ON s.dataset = r.input JOIN members t ON t.dataset = r.dataset
    WHERE is_current AND s.group_id <> t.group_id
), chains AS (
    SELECT group_id, 0 AS wave FROM members
    UNION
    SELECT next_id, wave + 1 FROM chains JOIN edges USING (group_id)
)
SELECT dataset, group_id, max(wave) AS wave FROM members JOIN chains USING (group_id) GROUP BY ALL
