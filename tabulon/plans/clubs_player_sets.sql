WITH p AS (SELECT clubs_name, unnest(players_famous) AS player FROM club_rosters),
names AS (SELECT DISTINCT clubs_name FROM club_rosters),
agg AS (
    SELECT clubs_name, list_sort(list(DISTINCT player)) AS player_set, list_sort(list(player)) AS player_list
    FROM p WHERE player IS NOT NULL GROUP BY clubs_name
)
SELECT n.clubs_name, coalesce(a.player_set, []::VARCHAR[]) AS player_set, coalesce(a.player_list, []::VARCHAR[]) AS player_list
FROM names n LEFT JOIN agg a ON n.clubs_name IS NOT DISTINCT FROM a.clubs_name
