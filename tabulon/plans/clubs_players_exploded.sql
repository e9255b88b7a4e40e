SELECT club_id, clubs_name, CAST(generate_subscripts(players_famous, 1) - 1 AS INTEGER) AS pos,
       unnest(players_famous) AS player
FROM club_rosters
